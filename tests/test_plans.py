"""Physical plans: pushdown, pruning, partition pruning, shuffles and no Python in the hot paths."""

from __future__ import annotations

import tempfile

import pytest

from contrail.operators import reports
from contrail.plans import analysis, dashboard, features, inputs, operations
from contrail.sources.tables import parquet_scan


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(analysis.top_delayed_origins(spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(Cancelled)" in text
    read = text.split("ReadSchema: struct<")[1].split(">")[0]
    assert "OriginCityName" not in read and "CarrierDelay" not in read and "ArrDelay" in read
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("job", [
    analysis.carrier_report, analysis.route_report, features.feature_table, features.flights_with_weather,
    features.ripple_features, dashboard.reverse_route_compare, dashboard.worst_routes_per_origin,
])
def test_no_python_in_plan(spark, data_dir, job):
    text = plan_text(job(spark, data_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert op not in text


def test_partition_pruning_on_stored_table(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="contrail-plan-")
    inputs.flights(spark, data_dir).write.partitionBy("Year", "Month").parquet(folder + "/t")
    df = parquet_scan(spark, folder + "/t", years=[2024], months=[1, 2])
    text = plan_text(reports.carrier_report(df))
    assert "PartitionFilters: [" in text and "Year" in text.split("PartitionFilters: [")[1].split("]")[0]


@pytest.mark.parametrize("job", [features.ripple_features, features.cumulative_delay_prior])
def test_rotations_shuffle_once(spark, data_dir, job):
    text = plan_text(job(spark, data_dir))
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("Window [") == 1


def test_delay_chains_shuffle_legs_once_and_totals_once(spark, data_dir):
    text = plan_text(operations.delay_chain_origins(spark, data_dir))
    assert text.count("Exchange hashpartitioning") == 2


def test_leg_reports_read_only_the_columns_of_legs(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(features.delay_by_flight_leg(spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = text.split("ReadSchema: struct<")[1].split(">")[0]
    assert "Tail_Number" in read and "OriginCityName" not in read and "CarrierDelay" not in read


def test_histories_do_not_read_flights_again(spark, data_dir):
    text = plan_text(features.attach_history(spark, data_dir))
    assert text.count("flight_records.parquet") == 1


def test_named_report(spark, data_dir):
    analysis.register_flights(spark, inputs.flights(spark, data_dir))
    assert analysis.named_report(spark, "carriers").count() > 0
    with pytest.raises(KeyError):
        analysis.named_report(spark, "nonexistent")
