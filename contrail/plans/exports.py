"""Export jobs: analysis documents and the result store."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.documents import analysis_documents
from contrail.plans import inputs
from contrail.schema import ANALYSIS_REPORT_NAMES
from contrail.sources import store
from contrail.sources.sinks import RunFolder

# Run time stamped on stored documents when the caller gives none, so reruns repeat.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _documents(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Analysis documents over clean flights; the clean rows are persisted while the
    eleven report aggregates read them."""
    flights = inputs.flights(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return analysis_documents(flights), flights


def export_analysis_reports(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """Write one JSON document per report name and return (name, row_count) read back from storage."""
    run = run or RunFolder(spark, "analysis-export")
    docs, flights = _documents(spark, data_dir)
    path = run.table_path("analysis")
    docs.select("name", "payload").write.mode("errorifexists").partitionBy("name").text(path)
    counts = run.write(docs.select("name", "row_count"), "analysis_counts")
    flights.unpersist()
    return spark.read.parquet(counts)


def refresh_result_store(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Upsert fresh analysis documents into the result store; returns the new snapshot.

    The snapshot is written to a new folder, so the store that was read stays readable. How many documents were
    computed or missing is written beside it, see :func:`write_store`.
    """
    docs, flights = _documents(spark, data_dir)
    new, _ = write_store(RunFolder(spark, "result-store"), inputs.result_store(spark, data_dir), docs, at)
    flights.unpersist()
    return new


def write_store(run: RunFolder, target: DataFrame, found: DataFrame, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Import the analysis documents ``found`` and write the new store, the outcome per name and its ``counts`` per action; returns the first two."""
    new, outcome = store.import_documents(target, found, ANALYSIS_REPORT_NAMES, "analysis", at)
    spark = target.sparkSession
    new, outcome = spark.read.parquet(run.write(new, "result_store")), spark.read.parquet(run.write(outcome, "outcome"))
    run.write(outcome.groupBy("action").agg(F.count(F.lit(1)).alias("documents")), "counts")
    return new, outcome


def import_report_documents(spark: SparkSession, folder: str, target: DataFrame, at: dt.datetime = DEFAULT_RUN_TIME, run: RunFolder | None = None) -> DataFrame:
    """Import the documents that an earlier export left in ``folder`` into the store ``target``; returns what became of each expected name.

    A document is a text file in a subfolder ``name=<report>``. Missing ones are skipped and counted.
    """
    files = spark.read.option("wholetext", True).text(folder)
    found = files.select("name", F.regexp_replace("value", r"\n$", "").alias("payload"))
    return write_store(run or RunFolder(spark, "report-import"), target, found, at)[1]


def seed_result_store(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Seed the allow-listed analysis documents only into a store without analysis rows; else no report is computed."""
    stored = inputs.result_store(spark, data_dir)
    if not stored.where("store = 'analysis'").isEmpty():
        return stored.select(*store.STORE_COLUMNS)
    docs = analysis_documents(inputs.flights(spark, data_dir)).select("name", "payload")
    return store.seed_if_empty(stored, docs, ANALYSIS_REPORT_NAMES, "analysis", at)
