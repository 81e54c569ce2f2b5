"""Grouping spelling variants: words that differ by one letter from a much more frequent one.

Words within one edit are found with asymmetric chunks. One word is cut into two disjoint chunks, the
other offers its grams of those sizes with their positions. A single edit changes one chunk only, so the other one is found whole in the
partner, shifted by one place at most. Of the changed chunk, one half is whole, too: it is part of the join key,
since beginnings and endings alone are shared by very many words. Candidates are then verified.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Scratch, by_bytes, texts

#: In Latin-1: small letters for A-Z, letters (and the two signs between the accented ones) as they are, spaces for all else.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of Latin letters in a UTF-8 text, in Latin-1; only A-Z are put in lower case."""
    return text.decode("utf-8", "replace").encode("latin-1", "replace").translate(LETTERS).split()


def _counted(shortest: int, slips: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            total: Counter = Counter()
            for name, text in zip(batch.column("id").to_pylist(), texts(batch), strict=True):
                found = Counter([w for w in words_of(text) if len(w) >= shortest])
                start = zlib.crc32(f"{name}:".encode())
                for word in found if slips else ():
                    drawn = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                    if not drawn % slips:
                        at, n = drawn % len(word), found[word]
                        total[word] -= n
                        total[word[:at] + word[at + 1 :]] += n
                total.update(found)
            kept = {w: n for w, n in total.items() if n and len(w) >= shortest}
            yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in kept], pa.string()), pa.array(list(kept.values()), pa.int64())], names=["word", "n"])

    return run


def vocabulary(df: DataFrame, shortest: int = 5, least: int = 3, slips: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its count over all texts, of words with at least ``shortest`` letters and ``least`` occurrences.

    With ``slips``, every distinct word of a text has lost one letter with a chance of one in ``slips``: the
    hash of id and word decides, and also on the place, so a repeated run gives the same words.

    Null texts have no words; a null id counts as an empty one. Repeated rows are counted as often as they occur.
    """
    rows = df.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = rows.mapInArrow(_counted(shortest, slips), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _keys(word: Column, length: Column, longer: Column) -> Column:
    """The keys of ``word`` as the partner of words with ``length`` letters, of which it has ``longer`` (0 or 1) more.

    A key is the hash of a whole chunk and a whole half of the other one; what follows the edit stands ``longer`` places further on.
    """
    head, tail = F.floor(length / 2).cast("int"), F.ceil(length / 2).cast("int")  # the letters of both chunks
    early, late = F.floor(head / 2).cast("int"), F.floor(tail / 2).cast("int")  # of their first halves

    def gram(at: Column, size: Column) -> Column:
        return F.substring(word, (at + 1).cast("int"), size)

    first, second = gram(F.lit(0), head), gram(head + longer, tail)
    keys = (first, gram(head, late)), (first, gram(head + late + longer, tail - late)), (second, gram(F.lit(0), early)), (second, gram(early + longer, head - early))
    return F.array(*(F.xxhash64(F.lit(k), length, *grams) for k, grams in enumerate(keys)))


def near_words(words: DataFrame) -> DataFrame:
    """``a``, ``n_a``, ``b``, ``n_b``: all pairs of distinct words that one inserted, deleted or replaced letter turns into each other.

    Each pair comes once or more, ``a`` being the shorter word, or the smaller of two with equal length. ``words`` has
    distinct words of two letters or more and their counts ``n``.
    """
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(_keys(F.col("word"), size, F.lit(0))).alias("key"))
    grams = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")).withColumn("length", size - F.col("longer"))
    grams = grams.select(F.col("word").alias("b"), F.col("n").alias("n_b"), "longer", F.explode(_keys(F.col("word"), F.col("length"), F.col("longer"))).alias("key"))
    one_edit = ((F.col("longer") == 1) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return chunks.join(grams, "key").where(one_edit).select("a", "n_a", "b", "n_b")


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word with the form that it is a variant of.

    ``words`` has distinct words ``word`` and their counts ``n``. Columns: ``word``, ``form`` (the most frequent word within one edit, ties: the first in
    code-point order, if it is at least ``ratio`` times as frequent; else null), ``root`` (the end of the chain of forms),
    ``n``, ``n_near`` (words within one edit) and ``form_n``. ``ratio`` is above 1, so chains end. Null words are left out.
    An empty table gives an empty result.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    words = scratch.store(words.where(F.col("word").isNotNull()).select("word", "n"), "words")
    pairs = near_words(words)
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")),
    ))
    near = pairs.select(both.alias("p")).select("p.*").repartition("word").distinct()  # an edit within a run of equal letters fits several keys
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    forms = scratch.store(forms, "forms")
    ends = scratch.store(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "ends-0")
    k = 0
    while True:  # each step doubles the length of the chains followed
        k += 1
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = scratch.store(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"ends-{k}")
        moved = not ends.where("moved").isEmpty()
        ends = ends.drop("moved")
        scratch.drop(f"ends-{k - 1}")
        if not moved:
            break
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
