"""Analysis report jobs: each reads a folder of input tables and returns one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import reports
from contrail.plans import inputs


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview(inputs.flights(spark, data_dir))


def carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_report(inputs.flights(spark, data_dir))


def airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_report(inputs.flights(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_report(inputs.flights(spark, data_dir))


def weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_report(inputs.flights(spark, data_dir))


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_report(inputs.flights(spark, data_dir))


def cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cause_attribution(inputs.flights(spark, data_dir))


def ripple_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ripple_overall(inputs.flights(spark, data_dir))


def ripple_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ripple_by_carrier(inputs.flights(spark, data_dir))


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_report(inputs.flights(spark, data_dir))


def top_delayed_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_delayed_origins(inputs.flights(spark, data_dir))


def yearly_carrier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_carrier_trend(inputs.flights(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(inputs.flights(spark, data_dir))


def delay_percentiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_percentiles_by_carrier(inputs.flights(spark, data_dir))


def distinct_aircraft_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_aircraft_by_carrier(inputs.flights(spark, data_dir))


# Report builders by published name, over a table of clean flights.
REPORTS = {
    "overview": reports.overview,
    "carriers": reports.carrier_report,
    "airports": reports.airport_report,
    "monthly": reports.monthly_report,
    "weekdays": reports.weekday_report,
    "hours": reports.hourly_report,
    "attribution": reports.cause_attribution,
    "ripple": reports.ripple_overall,
    "ripple_by_carrier": reports.ripple_by_carrier,
    "routes": reports.route_report,
    "top_delayed_origins": reports.top_delayed_origins,
}


def register_flights(spark: SparkSession, table: DataFrame, view: str = "flights") -> None:
    """Expose a clean flight (or feature) table to SQL under ``view``."""
    table.createOrReplaceTempView(view)


def named_report(spark: SparkSession, name: str, view: str = "flights") -> DataFrame:
    """The report ``name`` over the table registered as ``view``; an unknown name is an error."""
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}; known: {', '.join(sorted(REPORTS))}")
    return REPORTS[name](spark.table(view))


def cause_trend_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cause_trend_by_carrier(inputs.flights(spark, data_dir))
