"""File readers and writers: CSV (with comment lines), JSON arrays, partitioned writes and run folders."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators import cleaning
from contrail.plans import features
from contrail.schema import RAW_FLIGHT_COLUMNS
from contrail.sources import dimensions as dims
from contrail.sources.sinks import RunFolder, write_partitioned
from contrail.sources.versions import VersionedTable
from contrail.sources.tables import csv_scan, csv_scan_commented, json_scan, parquet_scan, read_table
from tests.conftest import sf_dir


def test_csv_scan_reads_text_and_empty_as_null(spark):
    small = read_table(spark, sf_dir("sf0.001"), "flight_records")
    folder = tempfile.mkdtemp(prefix="contrail-csv-")
    small.write.option("header", True).csv(folder + "/csv")
    got = csv_scan(spark, folder + "/csv")
    assert set(got.columns) == set(small.columns)
    assert all(f.dataType == T.StringType() for f in got.schema.fields)
    want = small.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in small.columns])
    a = sorted((tuple(r) for r in got.select(*small.columns).collect()), key=repr)
    b = sorted((tuple(r) for r in want.collect()), key=repr)
    assert a == b
    assert cleaning.clean_flights(got).count() == cleaning.clean_flights(small).count()


def test_csv_scan_skips_comment_lines(spark):
    folder = tempfile.mkdtemp(prefix="contrail-csv-")
    # Made-up weather reports for the test.
    with open(os.path.join(folder, "asos.csv"), "w") as fh:
        fh.write("#DEBUG: made-up header comment\n#DEBUG: another\n")
        fh.write("station,valid,tmpf,dwpf,relh,drct,sknt,p01i,vsby,wxcodes\n")
        fh.write("JFK,2024-01-01 00:51,50.0,40.0,70,180,10,T,10,\n")
        fh.write("JFK,2024/1/1 1:51,M,40.0,70,180,10,0.01,2,-RA BR\n")
    got = csv_scan_commented(spark, folder)
    assert got.count() == 2
    clean = cleaning.clean_weather(got, None).orderBy("obs_time").collect()
    assert [r["obs_hour"] for r in clean] == [0, 1]
    assert clean[0]["p01i"] == 0.0 and clean[0]["wxcodes"] is None and clean[1]["tmpf"] is None


def test_json_scan_routes(spark):
    folder = tempfile.mkdtemp(prefix="contrail-json-")
    # Made-up route distances for the test.
    doc = [{"Origin": " jfk", "Dest": "LAX ", "avg_distance_miles": 2475},
           {"Origin": "SFO", "Dest": "BOS", "avg_distance_miles": None}]
    with open(os.path.join(folder, "routes.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    schema = T.StructType([T.StructField("Origin", T.StringType()), T.StructField("Dest", T.StringType()),
                           T.StructField("avg_distance_miles", T.DoubleType())])
    routes = dims.route_distances(json_scan(spark, folder, schema)).collect()
    assert [(r["Origin"], r["Dest"], r["avg_distance_miles"]) for r in routes] == [("JFK", "LAX", 2475.0)]


def test_partitioned_write_and_pruned_read(spark):
    flights = cleaning.clean_flights(read_table(spark, sf_dir("sf0.001"), "flight_records"))
    run = RunFolder(spark, "sources-test", root=tempfile.mkdtemp(prefix="contrail-run-") + "/run")
    path = run.write_partitioned(flights, "flights_clean")
    assert spark.read.parquet(path).count() == flights.count()
    again = run.write_partitioned(flights.where("Year = 2024"), "flights_clean")
    assert spark.read.parquet(again).count() == flights.where("Year = 2024").count()
    pruned = parquet_scan(spark, path, years=[2024], months=[1])
    assert pruned.count() == flights.where("Year = 2024 AND Month = 1").count()
    with pytest.raises(Exception):
        write_partitioned(flights, path)


def test_select_existing_fills_missing_columns(spark):
    from contrail.sources.tables import missing_columns, select_existing

    raw = spark.createDataFrame([("2024-01-01", "AA")], "FlightDate string, Reporting_Airline string")
    assert "Tail_Number" in missing_columns(raw, RAW_FLIGHT_COLUMNS)
    filled = select_existing(raw, RAW_FLIGHT_COLUMNS)
    assert filled.columns == RAW_FLIGHT_COLUMNS and filled.first()["Tail_Number"] is None


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_columns_follow_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="contrail-csv-")
    _write(folder, "a.csv", 'Origin,Dest,City\nJFK,LAX,"New York, NY"\n')
    _write(folder, "b.csv", '\ufeffDest,Origin,More\nJFK,LAX,"two\nlines ""quoted"""\n\n')
    _write(folder, "only_header.csv", "Dest,Origin\n")
    _write(folder, "_hidden.csv", "Dest,Origin\nX,Y\n")
    _write(folder, "notes.txt", "not,a,table\n")
    got = {(r["Origin"], r["Dest"], r["City"], r["More"]) for r in csv_scan(spark, folder).collect()}
    assert got == {("JFK", "LAX", "New York, NY", None), ("LAX", "JFK", None, 'two\nlines "quoted"')}
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, tempfile.mkdtemp(prefix="contrail-csv-"))


def test_comment_sign_below_the_header_is_data(spark):
    folder = tempfile.mkdtemp(prefix="contrail-csv-")
    _write(folder, "a.csv", "#made up, for the test\n#NAME? is a broken cell\nstation,valid,tmpf\n#NAME?,2024-01-01 00:51,50\nJFK,2024-01-01 00:51,#NAME?\n#x,,\n")
    _write(folder, "b.csv", "#made up\nvalid,station,tmpf\n2024-01-01 00:51,#DEN,51\n")
    got = csv_scan_commented(spark, folder)
    assert {tuple(r) for r in got.select("station", "tmpf").collect()} == {("#NAME?", "50"), ("JFK", "#NAME?"), ("#x", None), ("#DEN", "51")}


def test_failed_replacement_leaves_the_old_table(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="contrail-table-") + "/t", by=("k",))
    with pytest.raises(FileNotFoundError):
        table.read()
    old = spark.range(10).select("id", (F.col("id") % 3).alias("k"))
    assert table.replace(old, {"size": lambda stored: stored.groupBy().count()}).count() == 10
    first = table.version()
    bad = old.withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("long"))
    for rows, reports in ((bad, {}), (old.limit(3), {"size": lambda stored: stored.select("absent")})):
        with pytest.raises(Exception):
            table.replace(rows, reports)
        assert table.version() == first and table.read().count() == 10 and table.report("size").first()[0] == 10
    kept = [f"{first}/data/k=0", f"{first}/data/k=2"]
    new = table.replace(old.where("k = 1").withColumn("id", F.col("id") + 100), keep=kept)
    assert sorted(r["id"] for r in new.collect()) == [0, 2, 3, 5, 6, 8, 9, 101, 104, 107]
    assert table.replace(old.limit(0)).count() == 0


def test_clean_jobs_write_their_reports(spark):
    folder = sf_dir("sf0.001")
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="contrail-table-") + "/flights")
    flights = features.write_clean_flights(read_table(spark, folder, "flight_records"), table)
    funnel = {r["stage"]: r["rows_left"] for r in table.report("funnel").collect()}
    assert funnel["required"] == flights.count() == table.report("size").first()["row_count"] < funnel["read"]
    assert table.report("nulls").count() == 27 and table.report("size").first()["column_count"] == 27
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="contrail-table-") + "/weather")
    features.write_clean_weather(read_table(spark, folder, "weather_obs"), dims.airport_dim(read_table(spark, folder, "airport_list")), table)
    assert table.report("unparsed").first()["failed_rows"] > 0 and table.report("stations").count() == 2


def test_reissued_files_replace_their_first_issue(spark):
    raw = read_table(spark, sf_dir("sf0.001"), "flight_records")
    late = raw.where("source_file LIKE '%2024_0%'")
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="contrail-table-") + "/flights")
    first = features.write_flights_by_file(raw.unionByName(late), table)
    before = {values: tuple(folders) for values, folders in table.partitions().items()}
    want, twice = cleaning.clean_flights(raw), cleaning.clean_flights(late)

    with pytest.raises(Exception):
        features.take_in_reissued_files(late.withColumn("DepDelay", F.raise_error(F.lit("broken file")).cast("string")), table)
    assert table.read().count() == first.count() == want.count() + twice.count()

    months = {(r["Year"], r["Month"]): r for r in features.take_in_reissued_files(late, table).collect()}
    got = table.read().select(*want.columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert sum(r["rows_before"] for r in months.values()) == first.count() and sum(r["rows_after"] for r in months.values()) == want.count()
    flown = {tuple(r) for r in twice.select("Year", "Month").distinct().collect()}
    assert {m for m, r in months.items() if r["rewritten"]} == flown
    after = table.partitions()
    for (year, month), folders in before.items():
        assert (tuple(after.get((year, month), ())) == folders) == ((int(year), int(month)) not in flown)
    assert tuple(table.report("size").first())[1:] == (want.count(), 27)

    again = features.take_in_reissued_files(late, table)
    assert again.where("rows_before <> rows_after").isEmpty() and table.read().select(*want.columns).exceptAll(want).isEmpty()
    emptied = features.take_in_reissued_files(late.withColumn("Cancelled", F.lit("1.00")), table)
    assert {(r["Year"], r["Month"]) for r in emptied.where("rewritten").collect()} == flown
    assert table.read().count() == want.count() - twice.count()


def test_a_table_without_partition_columns_is_written_without_a_shuffle(spark, tmp_path):
    rows = spark.range(0, 90, 1, 3).withColumn("Year", F.lit(2020))
    stored = VersionedTable(spark, str(tmp_path / "table"), by=()).replace(rows)
    assert stored.columns == ["id", "Year"] and stored.count() == 90
    assert len(stored.inputFiles()) == 3  # one file a task, as the rows came


def test_monthly_files_are_not_dealt_by_month_again(spark, tmp_path):
    flights = read_table(spark, sf_dir("sf0.001"), "flight_records").where("source_file LIKE 'ontime_2021%'")
    for k in range(3):  # three files of the same months
        flights.where(F.pmod(F.xxhash64("FlightDate", "Tail_Number"), F.lit(3)) == k).coalesce(1).write.mode("append").csv(f"{tmp_path}/in", header=True)
    table = VersionedTable(spark, str(tmp_path / "table"))
    with_small_splits = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # a task for each file
    try:
        got = features.clean_flights_from_csv(spark, f"{tmp_path}/in", table)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", with_small_splits)
    june = [f for f in got.inputFiles() if "Year=2021/Month=6/" in f]
    assert len(june) == 3 and got.count() == cleaning.clean_flights(flights).count()
