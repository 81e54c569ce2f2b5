"""Packing token sequences into rows of fixed length by hierarchical best fit.

Every input partition tokenizes its documents and packs them locally, longest first,
each into the fullest row that still has room. Nearly full rows are done. The
underfull ones become items themselves, meet in fewer partitions and are
packed again, until one partition holds what is left or merging saves nothing more.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Scratch, by_bytes, texts

END = np.array([1], "<u4").tobytes()
#: Words whose ids a worker remembers. Half of them are from the latest texts; words that keep coming stay.
REMEMBERED = 1_200_000
#: Signs after a word that are a token of their own; an apostrophe may belong to the word.
SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Words of small Latin letters only, accented ones in composed form.
LETTERS = re.compile("[a-zß-öø-ÿ]+").fullmatch
ITEMS_PER_TASK = 20_000
PIECE = pa.struct([(n, pa.int64()) for n in ("id", "piece", "start", "length", "crc", "offset")])
BINS = "length int, items array<struct<id: bigint, piece: bigint, start: bigint, length: bigint, crc: bigint, offset: bigint>>"


class WordTokenizer:
    """Ids of whole texts, each word encoded once while it is remembered.

    For tokenizers that ignore case, encode runs of letters, of other signs and the parts
    between white space independently, and mark the last token of each run.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        # For words that neither normalising nor splitting would change, many at a time: the last token of each is marked as such.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.letters.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _unknown(self, words: Iterable[bytes]) -> list[bytes]:
        """The words that were never encoded; others are remembered anew."""
        words = set(words).difference(self.known)
        again = words.intersection(self.before)
        self.known.update(zip(again, map(self.before.__getitem__, again), strict=True))
        return list(words - again)

    def _learn(self, new: Iterable[bytes]) -> None:
        """Adds the ids of words to those known."""
        known, signed, plain, other = self.known, [], [], []
        for word in self._unknown(new):
            if word.isalpha() and word.islower():  # of bytes, this tells a-z
                plain.append(word)
                continue
            stem = word.rstrip(SIGNS)
            if not LETTERS(stem.decode("utf-8", "replace")):
                other.append(word)
            elif len(stem) == len(word):
                plain.append(word)
            else:
                signed.append((word, stem, word[len(stem) :]))
        plain = list(set(plain).union(self._unknown([s for _, s, _ in signed])))
        other = list(set(other).union(self._unknown([s for _, _, s in signed])))
        for at in range(0, len(plain), 10_000):
            part = plain[at : at + 10_000]
            ids = np.array(self.letters.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)[0].ids, "<u4")
            start, raw = 0, ids.tobytes()
            for word, end in zip(part, (4 * np.flatnonzero(self.last[ids]) + 4).tolist(), strict=True):
                known[word] = raw[start:end]
                start = end
        for at in range(0, len(other), 10_000):
            part = other[at : at + 10_000]
            for word, e in zip(part, self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False), strict=True):
                known[word] = np.array(e.ids, "<u4").tobytes()
        for word, stem, signs in signed:
            known[word] = known[stem] + known[signs]

    def encode(self, docs: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [(d if b"<|" in d else d.lower()).split() for d in docs]  # special tokens keep their case
        distinct = set().union(*split)
        if len(self.known) + len(distinct) > REMEMBERED // 2:
            self.known, self.before = {}, self.known
        self._learn(distinct)
        for found in split:
            yield b"".join(map(self.known.__getitem__, found))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items by bin: longest first, each into the bin with the least room that suffices."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r: a bin with room r exists
    bins: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[item]
        fits = free >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            at = room[r].pop()
            if not room[r]:
                free ^= 1 << r
            bins[at].append(item)
        else:
            r, at = capacity, len(bins)
            bins.append([item])
        if r > size:
            room[r - size].append(at)
            free |= 1 << (r - size)
    return bins


def _packed(items: list[tuple[int, list[tuple]]], capacity: int) -> Iterator[pa.RecordBatch]:
    """Items are ``(length, pieces)``; their order does not matter, so that a repeated task gives the same result."""
    items.sort(key=lambda x: (-x[0], x[1][0][:3] if x[1][0][0] is not None else (-1, *x[1][0][1:3])))
    lengths, rows = [], []
    for chosen in best_fit([n for n, _ in items], capacity):
        at, row = 0, []
        for i in chosen:
            row += [(*p[:5], p[5] + at) for p in items[i][1]]
            at += items[i][0]
        lengths.append(at)
        rows.append([dict(zip((f.name for f in PIECE), p, strict=True)) for p in row])
    for k in range(0, len(rows), 5000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(lengths[k : k + 5000], pa.int32()), pa.array(rows[k : k + 5000], pa.list_(PIECE))], names=["length", "items"]
        )


def _first(capacity: int, path: str | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        items = []
        for batch in by_bytes(batches, most=4 << 20):
            for doc, ids in zip(batch.column("id").to_pylist(), tokenizer.encode(texts(batch)), strict=True):
                ids += END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    items.append((len(part) // 4, [(doc, piece, at // 4, len(part) // 4, zlib.crc32(part), 0)]))
        yield from _packed(items, capacity)

    return run


def _again(capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = []
        for batch in batches:
            for length, pieces in zip(batch.column("length").to_pylist(), batch.column("items").to_pylist(), strict=True):
                items.append((length, [tuple(p.values()) for p in pieces]))
        yield from _packed(items, capacity)

    return run


def pack(
    df: DataFrame, capacity: int = 4096, tokenizer_file: str | None = None, full: float = 0.99, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each piece of a document and the place it gets in a sequence of at most ``capacity`` tokens.

    Columns: ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A document is its token ids and an end token, id 1; only one that is longer
    than ``capacity`` is cut. Rows filled to the share ``full`` are final after a round.
    ``tokenizer_file`` is a file on every executor, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.

    A null or empty text is its end token alone. ``id_col`` holds integers or nulls; repeated rows are
    packed as often as they occur. An empty table gives an empty result. Other columns are ignored.
    """
    scratch = Scratch(df.sparkSession, "packing")
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    bins = scratch.store(rows.mapInArrow(_first(capacity, tokenizer_file), BINS), "bins-0")
    enough = int(full * capacity)
    done = bins.where(F.col("length") >= enough)
    left, before, k = bins.where(F.col("length") < enough), None, 0
    while True:
        count = left.count()
        tasks = -(-count // ITEMS_PER_TASK)
        if count < 2 or (before is not None and count > 0.99 * before):
            break
        k += 1
        bins = scratch.store(left.repartition(tasks).mapInArrow(_again(capacity), BINS), f"bins-{k}")
        if tasks == 1:
            left = bins
            break
        done, left, before = done.union(bins.where(F.col("length") >= enough)), bins.where(F.col("length") < enough), count
    packed = done.union(left).select(F.monotonically_increasing_id().alias("sequence_id"), "items")
    packed = packed.select("sequence_id", F.explode("items").alias("p"))
    return packed.select(
        F.col("p.id").alias(id_col), F.col("p.piece").cast("int").alias("piece"), "p.start", "p.length",
        F.col("p.crc").alias("ids_crc32"), "sequence_id", "p.offset",
    )
