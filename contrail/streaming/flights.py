"""Structured Streaming jobs over arriving flight files.

Each job reads a folder of raw flight files as a file stream and keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped and
processes every file exactly once. Sinks are either Spark's exactly-once file
sink or ``foreachBatch`` writes keyed by the micro-batch id, which a retried
batch overwrites with identical content. Those batch folders are the only
things a job ever replaces; it never removes the folders it is given.

Late rows are never dropped (no watermark): a row corrected months later is
cleaned into its own ``FlightDate`` month, added to its carrier's running
sums, and triggers a recomputation of its date's rotations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.cleaning import clean_flights
from contrail.operators.ripple import ripple_features
from contrail.schema import CLEAN_FLIGHT_COLUMNS, ON_TIME_MAX_MINUTES, RAW_FLIGHT_COLUMNS
from contrail.streaming.common import latest_versions, run_stream

RAW_FLIGHT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_FLIGHT_COLUMNS] + [T.StructField("source_file", T.StringType())]
)

CARRIER_SUM_CAUSES = [
    ("avg_carrier_delay", "CarrierDelay"), ("avg_weather_delay", "WeatherDelay"), ("avg_nas_delay", "NASDelay"),
    ("avg_security_delay", "SecurityDelay"), ("avg_late_aircraft_delay", "LateAircraftDelay"),
]


def raw_flight_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw flight files (Parquet, all text) arriving in ``source``, oldest first."""
    reader = spark.readStream.schema(RAW_FLIGHT_SCHEMA).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", True).parquet(source)


def stream_clean_flights(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Clean arriving flight files and append them to a table partitioned by Year and Month.

    Returns the table as read back. Rerunning with the same checkpoint resumes
    without loss or repeats (the file sink commits each batch once).
    """
    cleaned = clean_flights(raw_flight_stream(spark, source, files_per_batch))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("Year", "Month")
        .outputMode("append")
    )
    run_stream(writer, stop_after_batches)
    return spark.read.parquet(table).select(*CLEAN_FLIGHT_COLUMNS)


# ---------------------------------------------------------------- carrier report from running sums


def carrier_sums(flights: DataFrame) -> DataFrame:
    """Mergeable per-carrier sums and counts behind the carrier report."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("ArrDelay").cast("double")).alias("s_arr"), F.count("ArrDelay").alias("n_arr"),
        F.sum(F.col("DepDelay").cast("double")).alias("s_dep"), F.count("DepDelay").alias("n_dep"),
        F.count_if(F.col("ArrDelay") <= ON_TIME_MAX_MINUTES).alias("n_on_time"),
    ]
    for i, (_, col) in enumerate(CARRIER_SUM_CAUSES):
        aggs += [F.sum(F.col(col).cast("double")).alias(f"s_c{i}"), F.count(col).alias(f"n_c{i}")]
    return flights.groupBy(F.col("Reporting_Airline").alias("airline")).agg(*aggs)


def carrier_report_from_sums(sums: DataFrame) -> DataFrame:
    """The carrier report computed from :func:`carrier_sums` (same rounding and order)."""

    def mean(s: str, n: str):
        return F.round(F.when(F.col(n) > 0, F.col(s) / F.col(n)), 2)

    return sums.select(
        "airline",
        F.col("n").alias("total_flights"),
        mean("s_arr", "n_arr").alias("avg_arr_delay_min"),
        mean("s_dep", "n_dep").alias("avg_dep_delay_min"),
        F.round(F.try_divide(F.col("n_on_time") * F.lit(100.0), F.col("n")), 2).alias("on_time_rate_pct"),
        *[mean(f"s_c{i}", f"n_c{i}").alias(name) for i, (name, _) in enumerate(CARRIER_SUM_CAUSES)],
    ).orderBy(F.col("on_time_rate_pct").desc_nulls_last(), "airline")


def stream_carrier_report(spark: SparkSession, source: str, sums_table: str, checkpoint: str,
                          files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Keep per-carrier running sums current as flight files arrive; returns the report.

    The streaming aggregate keeps the sums in checkpointed state. Each batch
    writes the updated carriers' sums under its batch id; the report reads the
    latest sums per carrier.
    """
    sums = carrier_sums(clean_flights(raw_flight_stream(spark, source, files_per_batch)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sums_table}/batch={batch_id}")

    run_stream(sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink),
               stop_after_batches)
    latest = latest_versions(spark.read.parquet(sums_table), ["airline"], "batch")
    return carrier_report_from_sums(latest)


# ---------------------------------------------------------------- rotations


def stream_rotation_ripple(spark: SparkSession, source: str, work: str, checkpoint: str,
                           files_per_batch: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Delay-propagation columns per aircraft-day, corrected when a late leg arrives.

    Each batch appends its clean rows to a row store (per batch, partitioned by
    date so that dynamic partition pruning reads only touched dates), then recomputes the
    rotations of every date it touched from all stored rows of that date and writes
    them under the batch id. The result takes each date's latest version, so rows are
    shuffled for the rotations alone.
    """
    cleaned = clean_flights(raw_flight_stream(spark, source, files_per_batch))
    rows_path, out_path = f"{work}/rows", f"{work}/ripple"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("FlightDate").parquet(f"{rows_path}/batch={batch_id}")
        stored = spark.read.parquet(rows_path).where(F.col("batch") <= batch_id)
        touched = stored.where(F.col("batch") == batch_id).select("FlightDate").distinct()
        days = stored.join(F.broadcast(touched), "FlightDate", "left_semi").select(*CLEAN_FLIGHT_COLUMNS)
        ripple_features(days.repartition("FlightDate")).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    run_stream(cleaned.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink), stop_after_batches)
    return rotation_ripple_result(spark, out_path)


def rotation_ripple_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest version of every date's flights."""
    versions = spark.read.parquet(out_path)
    newest = versions.groupBy("FlightDate").agg(F.max("batch").alias("batch"))
    return versions.join(F.broadcast(newest), ["FlightDate", "batch"], "left_semi").select(*(c for c in versions.columns if c != "batch"))
