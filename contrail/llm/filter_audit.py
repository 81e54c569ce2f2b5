"""How text filters overlap, and what each removes in every order of application.

Documents are range-partitioned by the beginnings of their texts, at splitters that Spark adapts to the data: a
beginning that would fill several partitions is split further, by id. Each partition inserts its texts, in order,
into compressed tries, whose terminals hold the smallest id and the filters that the text fails. The smallest ids of equal texts are then
compared across partitions. What remains of a document is a mask of failed filters; masks are counted, and the counts
are followed through all orders of the filters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import Scratch, by_bytes, texts

#: Filters by letter, as bits of a mask: few words, repeated words, many capitals, special signs, a copy of another text.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
CAPITALS, SIGNS = bytes(range(65, 91)), b"#$%&*|"
#: Bytes of a text's beginning that tell partitions apart.
PREFIX_BYTES = 128


def failed(text: bytes) -> int:
    """The mask of the filters A to D that a text fails."""
    words = text.split()
    points = len(text) if text.isascii() else len(text.decode("utf-8", "replace"))
    return (
        (len(words) < 200) * FILTERS["A"]
        | (100 * len(set(words)) < 50 * len(words)) * FILTERS["B"]
        | (100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * points) * FILTERS["C"]
        | (len(text.translate(None, SIGNS)) < len(text)) * FILTERS["D"]
    )


class Node:
    """A node of a compressed trie: the bytes that lead to it, and what it holds if a text ends here."""

    __slots__ = ("label", "next", "least", "mask", "digest")

    def __init__(self, label: bytes):
        self.label, self.next, self.digest = label, {}, None


def _shared(a: bytes, b: bytes) -> int:
    """The number of bytes that two different byte strings have in common at the beginning."""
    n = min(len(a), len(b))
    differs = np.frombuffer(a, "u1", n) != np.frombuffer(b, "u1", n)
    return int(differs.argmax()) if differs.any() else n


def insert(root: Node, text: bytes, id_: int | None) -> Node:
    """The terminal of ``text``, which then holds the smallest id inserted with it; null is larger than any id."""
    node, at = root, 0
    while at < len(text):
        child = node.next.get(text[at])
        if child is None:
            child = node.next[text[at]] = Node(text[at:])
        elif not text.startswith(child.label, at):
            upper = Node(child.label[: _shared(child.label, text[at : at + len(child.label)])])
            child.label = child.label[len(upper.label) :]
            upper.next[child.label[0]] = child
            child = node.next[text[at]] = upper
        node, at = child, at + len(child.label)
    if node.digest is None:
        node.least, node.mask, node.digest = id_, failed(text), hashlib.sha256(text).digest()
    elif id_ is not None and (node.least is None or id_ < node.least):
        node.least = id_
    return node


def _masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of rows sorted by text and id. A trie holds a batch; the last text, which the next batch may go on with, is taken along."""
    last = None
    for batch in by_bytes(batches):
        if not batch.num_rows:
            continue
        found, ids = texts(batch, "body"), batch.column("id").to_pylist()
        root = Node(b"")
        if last is not None:
            insert(root, *last)
        ends = [insert(root, text, i) for text, i in zip(found, ids, strict=True)]
        last = found[-1], ends[-1].least
        copies = [i is not None and e.least < i for e, i in zip(ends, ids, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), batch.column("part"), pa.array([e.mask | FILTERS["E"] * c for e, c in zip(ends, copies, strict=True)], pa.int32()),
                pa.array([None if c else e.digest for e, c in zip(ends, copies, strict=True)], pa.binary()),
            ],
            names=["id", "part", "mask", "digest"],
        )


def filter_masks(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id``, ``part`` and ``mask`` (the filters failed, as in :data:`FILTERS`) for each row.

    Null texts count as empty and null parts as the empty string. A row fails E if a smaller id has the same text; null is not smaller
    than any id, and fails E never. An empty table gives an empty result. Other columns are ignored.
    """
    body = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), body.alias("body"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = rows.repartitionByRange(parts, F.substring("body", 1, PREFIX_BYTES), "id").sortWithinPartitions("body", F.col("id").asc_nulls_last())
    masks = Scratch(df.sparkSession, "filter-audit").store(near.mapInArrow(_masks, "id long, part string, mask int, digest binary"), "masks")
    # Of each text, a partition leaves one id open: its smallest.
    open_ = masks.where("digest IS NOT NULL").withColumn("least", F.min("id").over(Window.partitionBy("digest")))
    copy = F.coalesce(F.col("id") > F.col("least"), F.lit(False))
    settled = masks.where("digest IS NULL").select("id", "part", "mask")
    return settled.union(open_.select("id", "part", F.when(copy, F.col("mask").bitwiseOR(FILTERS["E"])).otherwise(F.col("mask"))))


def steps_of_all_orders() -> list[tuple[str, int, str, int, int]]:
    """Order, step, letter and bit of the step's filter, and the mask of those before it."""
    out = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            out.append(("".join(order), step, letter, FILTERS[letter], before))
            before |= FILTERS[letter]
    return out


def filter_audit(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What each filter removes at each step of each order, for every value of ``part_col``.

    Columns: ``part``, ``filter_order``, ``step``, and counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing the
    filter, but removed before), ``unique_fails`` (failing this filter alone), ``good_lost`` and ``toxic_lost`` (removed here, with label ``quality`` or ``toxic`` 1) and
    ``shapley`` (removed by the filter, summed over all orders). Rows with only zeros are included. For nulls see :func:`filter_masks`; documents without
    label are neither good nor toxic, and of repeated labels one with 1 counts.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id"))
    known = known.agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = filter_masks(df, id_col, text_col, part_col).join(known, "id", "left")
    cells = masks.groupBy("part", "mask").agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    names = ("filter_order", "step", "letter", "bit", "before")
    steps = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(names, row, strict=True))) for row in steps_of_all_orders()))
    each = cells.select("*", F.explode(steps).alias("s")).select("part", "mask", "n", "good", "toxic", "s.*")
    reaches, fails = F.col("mask").bitwiseAND(F.col("before")) == 0, F.col("mask").bitwiseAND(F.col("bit")) != 0

    def total(condition, of="n"):
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    audit = each.groupBy("part", "filter_order", "step", "letter").agg(
        total(reaches & ~fails).alias("kept"), total(reaches & fails).alias("removed"), total(~reaches & fails).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"), total(reaches & fails, "good").alias("good_lost"), total(reaches & fails, "toxic").alias("toxic_lost"),
    )
    return audit.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")
