"""Dashboard jobs against their DuckDB reference SQL, plus operator edge cases on built rows."""

from __future__ import annotations

import pytest

from contrail.operators import insights
from contrail.plans import dashboard
from contrail.plans import dashboard_sql as sql
from tests.conftest import assert_same

ORDERED = {"airport_codes", "airports_in_box"}
CASES = sorted(sql.ORACLES)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, duck, data_dir, name):
    job = getattr(dashboard, name)
    assert_same(job(spark, data_dir), duck, sql.ORACLES[name], order_matters=name in ORDERED)


def test_thresholds_reach_rows_at_low_volume(spark, data_dir):
    # At this scale no airport reaches the 10,000-departure default, so check a lower bound too.
    listing = dashboard.airport_listing(spark, data_dir, limit=5, min_flights=500).collect()
    assert 0 < len(listing) <= 5
    assert [r["rank"] for r in listing] == list(range(1, len(listing) + 1))
    top = dashboard.top_airports(spark, data_dir, k=3, min_flights=500).collect()
    assert {r["metric"] for r in top} == set(insights.TOP_AIRPORT_METRICS)


def test_reverse_route_edge_cases(spark):
    # Made-up routes and figures for the test.
    routes = spark.createDataFrame(
        [("AAA", "BBB", 1.25, 2.35, 80.0), ("BBB", "AAA", 3.0, 4.0, 80.0), ("AAA", "CCC", 1.0, 1.0, 50.0)],
        "Origin string, Dest string, avg_arr_delay_min double, avg_dep_delay_min double, on_time_rate_pct double",
    )
    got = {(r["Origin"], r["Dest"]): r for r in insights.reverse_route_compare(routes).collect()}
    assert got[("AAA", "BBB")]["better"] == "return"
    assert got[("AAA", "BBB")]["out_avg_arr_delay_min"] == 1.3
    assert got[("AAA", "BBB")]["out_avg_dep_delay_min"] == 2.4
    assert got[("AAA", "CCC")]["better"] is None
    assert got[("AAA", "CCC")]["ret_avg_arr_delay_min"] is None


def test_carrier_profile_rounds_true_ties_up(spark):
    # A made-up carrier whose figures sit exactly on rounding ties.
    carriers = spark.createDataFrame(
        [("X1", 77.65, 10.05, 9.0, None, None, None, None, None)],
        "airline string, on_time_rate_pct double, avg_dep_delay_min double, avg_arr_delay_min double, "
        "avg_carrier_delay double, avg_weather_delay double, avg_nas_delay double, avg_security_delay double, "
        "avg_late_aircraft_delay double",
    )
    r = insights.carrier_profile(carriers).first()
    assert (r["frequency"], r["severity"], r["recovery"]) == (22.4, 0.0, 1.1)


def test_prefix_and_search_ignore_case(spark, data_dir):
    a = dashboard.airport_prefix_match(spark, data_dir, prefix="b").collect()
    b = dashboard.airport_prefix_match(spark, data_dir, prefix="B").collect()
    assert a == b and len(a) <= 8
    assert dashboard.airport_prefix_match(spark, data_dir, prefix="").count() == 0
    s1 = sorted(dashboard.airport_search(spark, data_dir, text="VILLE").collect())
    s2 = sorted(dashboard.airport_search(spark, data_dir, text="ville").collect())
    assert s1 == s2
