"""Data-quality profiles of the cleaning steps and the feature table.

Each profile is a single aggregation pass that returns a small table, instead
of one Spark job per printed number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_funnel(df: DataFrame, stages: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows left and removed after each cumulative stage, in one pass.

    ``stages`` pairs a stage name with its condition; each stage keeps the rows
    that pass its own and every earlier condition. The first stage's condition
    is usually ``lit(True)``.
    """
    conds, acc = [], None
    for _, c in stages:
        acc = c if acc is None else (acc & c)
        conds.append(F.count_if(F.coalesce(acc, F.lit(False))).alias(f"s{len(conds)}"))
    counts = df.agg(*conds)
    stacked = ", ".join(f"'{name}', {i + 1}, s{i}" for i, (name, _) in enumerate(stages))
    w = Window.orderBy("step")
    return (
        counts.select(F.expr(f"stack({len(stages)}, {stacked}) AS (stage, step, rows_left)"))
        .select(
            "stage",
            F.col("step").cast("int").alias("step"),
            F.col("rows_left").cast("bigint").alias("rows_left"),
        )
        .withColumn(
            "rows_removed",
            F.coalesce(F.lag("rows_left").over(w) - F.col("rows_left"), F.lit(0)).cast("bigint"),
        )
    )


def null_profile(df: DataFrame, source: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Null count and percent (2 places) per column; NaN is not null."""
    cols = list(cols or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    stacked = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return agg.select(
        F.lit(source).alias("source"),
        F.expr(f"stack({len(cols)}, {stacked}) AS (column_name, null_count)"),
        "_n",
    ).select(
        "source",
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.round(F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_n")), 2).alias("null_pct"),
    )


def date_range(df: DataFrame, col: str, source: str) -> DataFrame:
    """Earliest and latest value of a date column."""
    return df.agg(F.lit(source).alias("source"), F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def value_counts(df: DataFrame, col: str, k: int, source: str) -> DataFrame:
    """The ``k`` most frequent values (count descending, then value), ranked from 1.

    The counts are a partial aggregate; the top ``k`` is a bounded top-k before
    the (k-row) ranking window.
    """
    top = (
        df.groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_last())
        .limit(k)
    )
    w = Window.orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_last())
    return top.select(
        F.lit(source).alias("source"),
        F.row_number().over(w).alias("rank"),
        F.col("value").cast("string").alias("value"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def parse_failure_rate(df: DataFrame, parsed: str) -> DataFrame:
    """Rows whose ``parsed`` column is null, as a count and a percent (2 places)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(parsed).isNull()).alias("failed_rows"),
    ).withColumn("failed_pct", F.round(F.try_divide(F.col("failed_rows") * F.lit(100.0), F.col("total_rows")), 2))


def join_match_rate(df: DataFrame, matched: Column, subset: Column, subset_name: str = "hub") -> DataFrame:
    """Match rate overall ('all') and over a subset of rows, one row each (1 place)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("f_all"),
        F.count_if(matched).alias("m_all"),
        F.count_if(subset).alias("f_sub"),
        F.count_if(subset & matched).alias("m_sub"),
    )
    return agg.select(
        F.expr(f"stack(2, 'all', f_all, m_all, '{subset_name}', f_sub, m_sub) AS (scope, flights, matched)")
    ).select(
        "scope",
        F.col("flights").cast("bigint"),
        F.col("matched").cast("bigint"),
        F.round(F.try_divide(F.col("matched") * F.lit(100.0), F.col("flights")), 1).alias("match_pct"),
    )


def feature_coverage(features: DataFrame) -> DataFrame:
    """Rows per ``has_weather_data`` value and how many of them have a leg number."""
    return (
        features.groupBy("has_weather_data")
        .agg(F.count(F.lit(1)).alias("flights"), F.count("flight_leg").alias("with_leg"))
        .orderBy("has_weather_data")
    )


def table_size(df: DataFrame, name: str) -> DataFrame:
    """Row and column count of a table as read back."""
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )
