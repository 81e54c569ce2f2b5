"""Dashboard jobs: rankings, quadrants, searches and lookups over the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import insights, reports
from contrail.plans import inputs


def _carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_report(inputs.flights(spark, data_dir))


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_report(inputs.flights(spark, data_dir))


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_report(inputs.flights(spark, data_dir))


def _coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.coordinates(spark, data_dir)


def carrier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.carrier_profile(_carriers(spark, data_dir))


def carrier_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.carrier_quadrants(insights.carrier_profile(_carriers(spark, data_dir)))


def carrier_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    carriers = _carriers(spark, data_dir)
    return insights.carrier_extremes(carriers, insights.carrier_profile(carriers))


def carrier_cause_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.carrier_cause_matrix(_carriers(spark, data_dir))


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.carrier_ranking(_carriers(spark, data_dir))


def attach_carrier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.attach_carrier_names(_carriers(spark, data_dir), inputs.carriers(spark, data_dir))


def airport_summary(spark: SparkSession, data_dir: str, min_flights: int = 10_000) -> DataFrame:
    return insights.airport_summary(_airports(spark, data_dir), min_flights)


def airport_listing(spark: SparkSession, data_dir: str, limit: int = 50, min_flights: int = 10_000) -> DataFrame:
    return insights.airport_listing(_airports(spark, data_dir), _coords(spark, data_dir), limit, min_flights)


def top_airports(spark: SparkSession, data_dir: str, k: int = 5, min_flights: int = 10_000) -> DataFrame:
    return insights.top_airports(_airports(spark, data_dir), k, min_flights)


def airports_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.airports_in_box(_airports(spark, data_dir), _coords(spark, data_dir))


def airport_search(spark: SparkSession, data_dir: str, text: str = "ville") -> DataFrame:
    return insights.airport_search(_airports(spark, data_dir), text)


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.attach_coordinates(_airports(spark, data_dir), _coords(spark, data_dir)).select(
        "airport_code", "total_departures", "lat", "lon"
    )


def ranked_page(spark: SparkSession, data_dir: str, by: str = "total_departures", page: int = 2,
                size: int = 20) -> DataFrame:
    return insights.ranked_page(_airports(spark, data_dir), by, "airport_code", page, size)


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.severity_bands(_airports(spark, data_dir))


def route_month_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.route_month_bands(_routes(spark, data_dir), reports.monthly_report(inputs.flights(spark, data_dir)))


def worst_routes_per_origin(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return insights.worst_routes_per_origin(_routes(spark, data_dir), k)


def reverse_route_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.reverse_route_compare(_routes(spark, data_dir))


def airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.airport_codes(_routes(spark, data_dir))


def airport_prefix_match(spark: SparkSession, data_dir: str, prefix: str = "b", k: int = 8) -> DataFrame:
    return insights.airport_prefix_match(insights.airport_codes(_routes(spark, data_dir)), prefix, k)


def route_search(spark: SparkSession, data_dir: str, text: str = " lyr") -> DataFrame:
    return insights.route_search(_routes(spark, data_dir), text)


def route_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.route_lookup(_routes(spark, data_dir), inputs.requests(spark, data_dir))


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = inputs.flights(spark, data_dir)
    return insights.calendar_labels(
        reports.monthly_report(flights), reports.weekday_report(flights), reports.hourly_report(flights)
    )
