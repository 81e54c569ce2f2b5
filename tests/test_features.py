"""Feature, dimension and data-quality jobs against their DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from contrail.operators import history, weather
from contrail.plans import features, inputs
from contrail.plans import features_sql as sql
from tests.conftest import assert_same, sf_dir

CASES = [
    ("clean_weather", features.clean_weather),
    ("clean_airport_dim", features.clean_airport_dim),
    ("load_route_distances", features.load_route_distances),
    ("hub_timezone_table", features.hub_timezone_table),
    ("weather_hourly", features.weather_hourly),
    ("departure_utc", features.departure_utc),
    ("flights_with_weather", features.flights_with_weather),
    ("ripple_features", features.ripple_features),
    ("cumulative_delay_prior", features.cumulative_delay_prior),
    ("rotation_trace", features.rotation_trace),
    ("route_history", features.route_history),
    ("carrier_history", features.carrier_history),
    ("origin_history", features.origin_history),
    ("attach_history", features.attach_history),
    ("feature_coverage", features.feature_coverage),
    ("hub_weather_match_rate", features.hub_weather_match_rate),
    ("weather_condition_delay_report", features.weather_condition_delay_report),
    ("delay_by_flight_leg", features.delay_by_flight_leg),
    ("carrier_turnaround_recovery", features.carrier_turnaround_recovery),
    ("flight_filter_funnel", features.flight_filter_funnel),
    ("weather_filter_funnel", features.weather_filter_funnel),
    ("weather_parse_failures", features.weather_parse_failures),
    ("null_profile", features.null_profile),
    ("date_range", features.date_range),
    ("value_counts", features.value_counts),
]


@pytest.mark.parametrize("name,job", CASES, ids=[n for n, _ in CASES])
def test_matches_reference(spark, duck, data_dir, name, job):
    assert_same(job(spark, data_dir), duck, sql.ORACLES[name])


def test_feature_table_values(spark, duck, data_dir):
    ft = features.feature_table(spark, data_dir)
    assert len(ft.columns) == 57
    columns = ", ".join(ft.columns)
    assert_same(ft, duck, f"SELECT {columns} FROM ({sql.FEATURE_TABLE_SQL})")


def test_ripple_laws(spark, data_dir):
    r = features.ripple_features(spark, data_dir)
    prior = features.cumulative_delay_prior(spark, data_dir)
    assert r.count() == prior.count()
    bad_leg1 = r.where((F.col("flight_leg") == 1) & (F.col("prev_arr_delay").isNotNull() | (F.col("inherited_delay") != 0)))
    assert bad_leg1.count() == 0
    # cumulative_delay = running sum, so cumulative_delay - ArrDelay summed equals the prior total
    a = r.agg(F.sum(F.col("cumulative_delay") - F.col("ArrDelay"))).first()[0]
    b = prior.where(F.col("Tail_Number").isNotNull() & (F.col("Tail_Number") != "")).agg(
        F.sum("cumulative_delay_prior")).first()[0]
    assert abs(a - b) < 1e-6


def test_verify_tables_match_reference(spark, duck, data_dir):
    assert_same(features.verify_tables(spark, data_dir), duck, sql.VERIFY_TABLES_SQL)


def test_only_hub_flights_take_part_in_the_weather_join(spark, monkeypatch):
    seen, join, folder = [], weather.attach_weather, sf_dir("sf0.001")
    monkeypatch.setattr(weather, "attach_weather", lambda flights, hourly: seen.append(flights) or join(flights, hourly))
    got = features.flights_with_weather(spark, folder)
    assert seen[0].where("origin_tz IS NULL").isEmpty() and not seen[0].isEmpty()
    assert got.where("origin_tz IS NULL").count() == features.departure_utc(spark, folder).where("origin_tz IS NULL").count() > 0


def test_feature_table_shuffles_its_flights_once(spark, monkeypatch, data_dir, capsys):
    attach = history.attach_history
    monkeypatch.setattr(history, "attach_history", lambda flights, *tables: attach(flights, *map(F.broadcast, tables)))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if hourly weather were too large to broadcast
    try:
        zones = F.broadcast(inputs.zones(spark, data_dir))
        features.build_feature_table(inputs.flights(spark, data_dir), zones, features.hourly_weather(spark, data_dir)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum("CRSArrTime" in columns for columns in shuffled) == 1


def test_weather_by_day_finds_the_same_hours(spark):
    day, clocks = dt.date(2021, 3, 13), [0, 30, 1359, 1900, 2359, 2400, 2459, 4830]  # the last one is not a time, yet it counts as two days later
    flights = spark.createDataFrame(
        [(day + dt.timedelta(k), o, c, 1, "N1") for k in range(3) for o in ("AAA", "BBB", "CCC") for c in clocks],
        "FlightDate date, Origin string, CRSDepTime int, Flight_Number_Reporting_Airline int, Tail_Number string",
    )
    zones = spark.createDataFrame([("AAA", "America/New_York"), ("BBB", "Asia/Kolkata")], "origin_iata string, origin_tz string")
    hourly = spark.createDataFrame(
        [(o, day + dt.timedelta(k), h, *[float(100 * k + h)] * 7, o) for k in range(-1, 6) for o in ("AAA", "BBB", "CCC") for h in range(24) if h % 5],
        ", ".join(f"{c} {'string' if c in ('iata_code', 'weather_codes') else 'date' if c == 'obs_date' else 'int' if c == 'obs_hour' else 'double'}"
                  for c in weather.HOURLY_COLUMNS),
    )
    timed = weather.departure_utc(flights, zones)
    want = weather.attach_weather(timed, hourly)
    got = weather.attach_weather_by_day(timed, weather.weather_by_day(timed, hourly))
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert 0 < got.where("temperature IS NOT NULL").count() < got.where("origin_tz IS NOT NULL").count()
