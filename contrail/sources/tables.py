"""Readers for raw files and stored tables."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.files import files_under, lines_of


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Fields in double quotes may hold commas, line breaks and doubled quotes.
CSV_OPTIONS = {"multiLine": "true", "escape": '"', "encoding": "UTF-8", "mode": "PERMISSIVE"}


def csv_scan(spark: SparkSession, paths: str | Sequence[str], comment: str | None = None, suffix: str = ".csv") -> DataFrame:
    """Read CSV files with a header, every column as text; empty fields are null.

    ``paths`` are files, or folders of files whose names end in ``suffix``; none at all is an error. Columns are matched by each file's own header, so files may
    order them differently; a column that a file lacks is null for its rows. Only the top of each file is read to find
    its header, and files with the same header are scanned together.

    ``comment`` is what lines above the header start with, if there are any. Below the header it has no meaning. A row that
    repeats the header or one of those lines in every field is left out.
    """
    files = [f for p in ([paths] if isinstance(paths, str) else paths) for f in files_under(spark, p, suffix)]
    if not files:
        raise FileNotFoundError(f"no {suffix} files in {paths}")
    by_header: dict[str, list[str]] = {}
    above: dict[str, set[str]] = {}
    for file in files:
        skipped = []
        for line in lines_of(spark, file):
            if line.strip("\ufeff ") and not (comment and line.startswith(comment)):
                by_header.setdefault(line, []).append(file)
                above.setdefault(line, set()).update(skipped)
                break
            skipped.append(line)
    if not by_header:
        raise ValueError(f"no header in any file of {paths}")
    out = None
    for header, same in by_header.items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = spark.read.schema(schema).options(header=not comment, **CSV_OPTIONS).csv(same)
        if comment:
            lines = spark.createDataFrame([(x,) for x in sorted({header, *above[header]})], "line string")
            parsed = F.from_csv("line", F.lit(schema.toDDL()), CSV_OPTIONS)
            no_data = lines.select(parsed.alias("r")).select(*(F.col("r")[n].alias(f"_{i}") for i, n in enumerate(names)))
            same_row = [F.col(f"`{n}`").eqNullSafe(F.col(f"_{i}")) for i, n in enumerate(names)]
            rows = rows.join(F.broadcast(no_data), same_row, "left_anti")  # a few lines a file
        rows = rows.select(*(F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def csv_scan_commented(spark: SparkSession, paths: str | Sequence[str], comment: str = "#") -> DataFrame:
    """As :func:`csv_scan`, for files with comment lines above the header."""
    return csv_scan(spark, paths, comment=comment)


def parquet_scan(
    spark: SparkSession,
    path: str,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Read a table partitioned by ``Year`` and ``Month``, pruned to the given values.

    The filters are plain predicates on partition columns, so the scan lists
    only the matching folders.
    """
    df = spark.read.parquet(path)
    if years is not None:
        df = df.where(F.col("Year").isin(list(years)))
    if months is not None:
        df = df.where(F.col("Month").isin(list(months)))
    return df


def json_scan(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read JSON (by default one multi-line array per file) with a declared schema."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def select_existing(df: DataFrame, wanted: Sequence[str], fill_missing: bool = True) -> DataFrame:
    """Keep the wanted columns in declared order.

    Absent columns are added as typed string nulls when ``fill_missing`` is true
    (raw files are all text), otherwise they are left out.
    """
    present = set(df.columns)
    cols = []
    for name in wanted:
        if name in present:
            cols.append(F.col(name))
        elif fill_missing:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def missing_columns(df: DataFrame, wanted: Sequence[str]) -> list[str]:
    """The wanted columns that ``df`` lacks."""
    present = set(df.columns)
    return [c for c in wanted if c not in present]
