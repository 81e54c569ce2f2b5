"""Helpers shared by the corpus operators: tokens, stored intermediate tables and null handling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from contrail.sources.sinks import new_run_dir


class Scratch:
    """Intermediate tables of one run, under one fresh folder of ``spark.checkpoint.dir``.

    A stored table cuts the lineage, so a lost executor costs a reread and not a
    recomputation. :meth:`drop` deletes only tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_run_dir(spark, label)
        self._made: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = f"{self.path}/{name}"
            if path in self._made:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
                self._made.discard(path)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes; null counts as empty."""
    values = batch.column(batch.schema.get_field_index(column))
    return [x or b"" for x in values.cast(pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than ASCII white space, with A-Z in lower case (other letters stay as they are)."""
    return text.lower().split()


def by_bytes(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so that many long texts don't fill a worker's memory."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(1, batch.nbytes)) if batch.nbytes > most else max(1, batch.num_rows)
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
