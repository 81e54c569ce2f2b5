"""Exact duplicates by sorting contents.

Rows are range-partitioned at sampled splitters of (first bytes, hash, id) and
sorted externally, so equal texts become neighbours; each row is then compared
with its neighbour in full. The id is the last part of the range key: a text
with very many copies is spread over several partitions instead of filling one,
and the few groups that cross a partition's edge are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.common import Scratch

PREFIX_BYTES = 48


def _runs(batches: Iterable[pa.RecordBatch], heads_only: bool) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with equal bodies, as one run each; a run is emitted when it ends."""
    part = TaskContext.get().partitionId()
    held: list[pa.RecordBatch] = []  # of the open run: its rows without their bodies
    body = None
    first = True

    def close(rows: pa.Table, starts: np.ndarray, bodies: list[bytes], last: bool) -> pa.RecordBatch:
        nonlocal first
        sizes = np.diff(np.append(starts, rows.num_rows))
        edge = np.zeros(len(starts), bool)
        edge[0] |= first
        edge[-1] |= last
        first = False
        ids = rows.column("id").combine_chunks()
        head = np.zeros(rows.num_rows, bool)
        head[starts] = True
        of = np.arange(len(starts)) if heads_only else np.repeat(np.arange(len(starts)), sizes)
        out = rows.take(pa.array(starts)) if heads_only else rows
        made = {
            "sha": pa.array([hashlib.sha256(x).digest() for x in bodies], pa.binary()).take(pa.array(of)),
            "keep": ids.take(pa.array(starts[of])),
            "size": pa.array(sizes[of].astype("int64")),
            "head": pa.array(head[starts] if heads_only else head),
            "edge": pa.array(edge[of]),
            "part": pa.array(np.full(len(of), part, "int32")),
        }
        for name, values in made.items():
            out = out.append_column(name, values)
        return out.combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        bodies = batch.column("body")
        rows = batch.drop_columns(["body"])
        new = np.ones(batch.num_rows, bool)
        if batch.num_rows > 1:
            new[1:] = pc.not_equal(bodies.slice(1), bodies.slice(0, batch.num_rows - 1)).to_numpy(zero_copy_only=False)
        new[0] = body is None or bodies[0].as_py() != body
        starts = np.flatnonzero(new)
        if not len(starts):
            held.append(rows)
            continue
        done = ([body] if held else []) + [bodies[int(i)].as_py() for i in starts[:-1]]
        before = sum(x.num_rows for x in held)
        ends = int(starts[-1])
        if done:
            table = pa.Table.from_batches([*held, rows.slice(0, ends)])
            yield close(table, np.concatenate([[0] if held else [], starts[:-1] + before]).astype("int64"), done, False)
        held, body = [rows.slice(ends)], bodies[ends].as_py()
    if held:
        yield close(pa.Table.from_batches(held), np.zeros(1, "int64"), [body], True)


def content_sort(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalised: Column | None = None,
    keep: str = "smallest",
    carry: list[str] | None = None,
) -> DataFrame:
    """Groups of rows with equal texts, and the row of each group that stays.

    Without ``carry``, one row for each input row: ``id_col``, ``keep_id`` (the
    smallest or largest id of the group, by ``keep``), ``group_size``, ``kept``
    and ``text_sha256``. With ``carry``, only the rows that stay, with exactly the
    columns it names.

    ``normalised`` is the text to compare, by default ``text_col`` unchanged. A
    null text equals the empty one. Rows with the same id and text are copies,
    too: all are reported, and one of them is carried. A null id sorts as the
    smallest, and ``kept`` compares ids null-safely. An empty table gives an empty
    result. Other columns are neither read nor returned unless carried.
    """
    down = {"smallest": False, "largest": True}[keep]
    text = F.coalesce(F.col(text_col) if normalised is None else normalised, F.lit("")).cast("binary")
    rows = df.select(
        F.col(id_col).alias("id"),
        text.alias("body"),
        *([F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row")] if carry else []),
    ).select("*", F.substring("body", 1, PREFIX_BYTES).alias("prefix"), F.xxhash64("body").alias("hash"))
    order = F.col("id").desc() if down else F.col("id").asc()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (
        rows.repartitionByRange(parts, "prefix", "hash", order)
        .sortWithinPartitions("prefix", "hash", "body", order)
        .drop("prefix", "hash")
    )
    made = [
        T.StructField("sha", T.BinaryType()), T.StructField("keep", rows.schema["id"].dataType),
        T.StructField("size", T.LongType()), T.StructField("head", T.BooleanType()),
        T.StructField("edge", T.BooleanType()), T.StructField("part", T.IntegerType()),
    ]
    schema = T.StructType([f for f in near.schema.fields if f.name != "body"] + made)
    heads = carry is not None
    runs = Scratch(df.sparkSession, "content-sort").store(near.mapInArrow(lambda b: _runs(b, heads), schema), "runs")
    best = F.max if down else F.min
    spans = (  # at most two runs a partition touch an edge, so this is bounded by the number of partitions
        runs.where("edge AND head").groupBy("sha")
        .agg(best("keep").alias("all_keep"), F.sum("size").alias("all_size"), F.min("part").alias("all_part"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    whole = runs.join(F.broadcast(spans), "sha", "left")
    if heads:
        return whole.where(F.col("all_part").isNull() | (F.col("part") == F.col("all_part"))).select("row.*")
    keep_id = F.when(F.col("all_part").isNull(), F.col("keep")).otherwise(F.col("all_keep"))
    return whole.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
