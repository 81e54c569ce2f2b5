"""Streaming jobs equal their batch versions, also after a stop and restart; archives round-trip."""

from __future__ import annotations

import io
import os
import re
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from contrail.operators import cleaning, reports, ripple
from contrail.schema import RAW_FLIGHT_COLUMNS
from contrail.sources.archives import zip_csv_scan
from contrail.sources.tables import read_table
from contrail.streaming import flights as sflights
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def small_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    """Raw flight files, one folder per monthly source file."""
    folder = tempfile.mkdtemp(prefix="contrail-landing-")
    raw = read_table(spark, small_dir, "flight_records")
    raw.withColumn("_f", F.col("source_file")).write.mode("overwrite").partitionBy("_f").parquet(folder + "/in")
    return folder + "/in"


def _same(a, b):
    ra = sorted((tuple(r) for r in a.collect()), key=repr)
    rb = sorted((tuple(r) for r in b.select(*a.columns).collect()), key=repr)
    assert ra == rb


def test_stream_clean_flights_resumes_without_loss_or_repeats(spark, small_dir, landing):
    work = tempfile.mkdtemp(prefix="contrail-stream-")
    table, ckpt = work + "/table", work + "/ckpt"
    sflights.stream_clean_flights(spark, landing, table, ckpt, files_per_batch=5, stop_after_batches=2)
    partial = spark.read.parquet(table).count()
    out = sflights.stream_clean_flights(spark, landing, table, ckpt, files_per_batch=5)
    batch = cleaning.clean_flights(read_table(spark, small_dir, "flight_records"))
    assert partial <= out.count()
    _same(batch, out)


def test_stream_carrier_report_equals_batch(spark, small_dir, landing):
    work = tempfile.mkdtemp(prefix="contrail-stream-")
    sflights.stream_carrier_report(spark, landing, work + "/sums", work + "/ckpt", files_per_batch=9,
                                   stop_after_batches=1)
    out = sflights.stream_carrier_report(spark, landing, work + "/sums", work + "/ckpt", files_per_batch=9)
    batch = reports.carrier_report(cleaning.clean_flights(read_table(spark, small_dir, "flight_records")))
    assert out.collect() == batch.collect()


def test_stream_rotation_ripple_equals_batch(spark, small_dir, landing):
    work = tempfile.mkdtemp(prefix="contrail-stream-")
    sflights.stream_rotation_ripple(spark, landing, work + "/w", work + "/ckpt", files_per_batch=18,
                                    stop_after_batches=1)
    out = sflights.stream_rotation_ripple(spark, landing, work + "/w", work + "/ckpt", files_per_batch=18)
    batch = ripple.ripple_features(cleaning.clean_flights(read_table(spark, small_dir, "flight_records")))
    _same(batch, out)


def test_rotations_of_a_stream_are_read_without_shuffling_the_flights(spark, small_dir, landing, capsys):
    work = tempfile.mkdtemp(prefix="contrail-stream-")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many rotations
    try:
        sflights.stream_rotation_ripple(spark, landing, work + "/w", work + "/ckpt", files_per_batch=40).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("CRSArrTime" in columns for columns in shuffled)


def test_zip_archives_round_trip(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="contrail-zip-")
    pdf = read_table(spark, small_dir, "flight_records").toPandas()
    cols = RAW_FLIGHT_COLUMNS + ["source_file"]
    for name, part in pdf.groupby("source_file"):
        buf = io.StringIO()
        buf.write(",".join(cols) + "\n")
        import csv

        w = csv.writer(buf, lineterminator="\n")
        for rec in part[cols].itertuples(index=False):
            w.writerow(["" if v is None else v for v in rec])
        with zipfile.ZipFile(os.path.join(folder, name.replace(".csv", ".zip")), "w") as zf:
            zf.writestr(name, buf.getvalue())
            zf.writestr("notes.txt", "not a csv")
    got = zip_csv_scan(spark, folder, cols)
    want = read_table(spark, small_dir, "flight_records").select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols])
    _same(want, got)
    empty = tempfile.mkdtemp(prefix="contrail-zip-")
    with pytest.raises(FileNotFoundError):
        zip_csv_scan(spark, empty, cols)
