"""Writing tables and documents.

Jobs write into a run folder of their own under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never into a machine-local
temporary folder. A run folder is new for every run, so replacing a table
only ever replaces output that the same run wrote; paths handed in by a caller
are never deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under :func:`work_root` for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/contrail/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


class RunFolder:
    """Tables written by one run, under one fresh folder.

    Writing a name again in the same run replaces that run's own earlier output.
    """

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        self.path = root.rstrip("/") if root else new_run_dir(spark, label)
        self._written: set[str] = set()

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write_partitioned(self, df: DataFrame, name: str, by: Sequence[str] = ("Year", "Month")) -> str:
        path = self.table_path(name)
        mode = "overwrite" if name in self._written else "errorifexists"
        write_partitioned(df, path, by, mode)
        self._written.add(name)
        return path

    def write(self, df: DataFrame, name: str, fmt: str = "parquet") -> str:
        path = self.table_path(name)
        mode = "overwrite" if name in self._written else "errorifexists"
        df.write.mode(mode).format(fmt).save(path)
        self._written.add(name)
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str] = ("Year", "Month"), mode: str = "errorifexists", deal: bool = True
) -> None:
    """Write ``df`` as Parquet partitioned by ``by``.

    The ``rebalance`` hint lets AQE cluster rows by the partition columns while
    splitting oversized partitions and merging small ones, so a busy month is
    written by several tasks and a quiet one does not produce many tiny files.
    Rows that mostly lie together already, as in monthly files, need no such shuffle: without ``deal`` each task writes the partitions it has rows of.
    Without columns to partition by, the rows are written where they are, too.
    """
    if not by:
        df.write.mode(mode).parquet(path)
        return
    (df.hint("rebalance", *by) if deal else df).write.mode(mode).partitionBy(*by).parquet(path)
