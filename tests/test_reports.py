"""Analysis reports against their DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import analysis
from contrail.plans import analysis_sql as sql
from tests.conftest import assert_same

ORDERED = [
    (analysis.overview_report, sql.OVERVIEW_SQL),
    (analysis.carrier_report, sql.CARRIER_REPORT_SQL),
    (analysis.airport_report, sql.AIRPORT_REPORT_SQL),
    (analysis.monthly_report, sql.MONTHLY_REPORT_SQL),
    (analysis.weekday_report, sql.WEEKDAY_REPORT_SQL),
    (analysis.hourly_report, sql.HOURLY_REPORT_SQL),
    (analysis.cause_attribution, sql.CAUSE_ATTRIBUTION_SQL),
    (analysis.ripple_overall, sql.RIPPLE_OVERALL_SQL),
    (analysis.ripple_by_carrier, sql.RIPPLE_BY_CARRIER_SQL),
    (analysis.route_report, sql.ROUTE_REPORT_SQL),
    (analysis.top_delayed_origins, sql.TOP_DELAYED_ORIGINS_SQL),
    (analysis.yearly_carrier_trend, sql.YEARLY_CARRIER_TREND_SQL),
    (analysis.monthly_trend, sql.MONTHLY_TREND_SQL),
]


def test_clean_flights_matches_reference(spark, duck, data_dir):
    from contrail.plans import inputs

    assert_same(inputs.flights(spark, data_dir), duck, sql.CLEAN_FLIGHTS_SQL)


@pytest.mark.parametrize("job,query", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_report_matches_reference(spark, duck, data_dir, job, query):
    assert_same(job(spark, data_dir), duck, query, order_matters=True)


def test_group_totals_reconcile(spark, data_dir):
    total = analysis.overview_report(spark, data_dir).first()["total_flights"]
    for job in (analysis.carrier_report, analysis.monthly_report, analysis.weekday_report,
                analysis.hourly_report, analysis.route_report, analysis.yearly_carrier_trend):
        assert job(spark, data_dir).agg(F.sum("total_flights")).first()[0] == total


def test_report_unchanged_after_repartition(spark, data_dir):
    from contrail.operators import reports
    from contrail.plans import inputs

    flights = inputs.flights(spark, data_dir)
    a = reports.carrier_report(flights).collect()
    b = reports.carrier_report(flights.repartition(13, "Tail_Number")).collect()
    assert a == b


def test_percentiles_within_rank_error(spark, data_dir):
    from contrail.plans import inputs

    flights = inputs.flights(spark, data_dir).select("Reporting_Airline", "ArrDelay").toPandas()
    got = analysis.delay_percentiles_by_carrier(spark, data_dir).toPandas().set_index("airline")
    for airline, grp in flights.groupby("Reporting_Airline"):
        vals = sorted(grp["ArrDelay"].tolist())
        n = len(vals)
        assert got.loc[airline, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[airline, col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{airline} {col} is not a value of the group"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_aircraft_within_five_percent(spark, data_dir):
    from contrail.plans import inputs

    flights = inputs.flights(spark, data_dir)
    exact = (
        flights.where(F.col("Tail_Number").isNotNull() & (F.col("Tail_Number") != ""))
        .groupBy(F.col("Reporting_Airline").alias("airline"))
        .agg(F.countDistinct("Tail_Number").alias("exact"))
    )
    got = analysis.distinct_aircraft_by_carrier(spark, data_dir)
    for r in got.join(exact, "airline", "left").collect():
        assert abs(r["aircraft_estimate"] - (r["exact"] or 0)) <= 0.05 * (r["exact"] or 0)


def test_added_reports_match_reference(spark, duck, data_dir):
    from contrail.plans import features
    from contrail.plans import features_sql as fsql

    assert_same(analysis.cause_trend_by_carrier(spark, data_dir), duck, sql.CAUSE_TREND_BY_CARRIER_SQL,
                order_matters=True)
    assert_same(features.rotation_delay_growth(spark, data_dir), duck, fsql.ROTATION_DELAY_GROWTH_SQL)
    assert_same(features.route_weather_sensitivity(spark, data_dir), duck, fsql.ROUTE_WEATHER_SENSITIVITY_SQL)
