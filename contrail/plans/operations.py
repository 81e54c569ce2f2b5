"""Airline operations jobs: where delays start, which connections they break, and what was known before departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import airportstate, connections, pointintime, reports, ripple, weather
from contrail.operators.cleaning import dropped_flights, typed_flights
from contrail.plans import inputs
from contrail.plans.features import hourly_weather
from contrail.schema import HISTORY_COLUMNS, WEATHER_MEAN_COLUMNS

KNOWN_FLIGHT = ["FlightDate", "Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime", "ArrDelay"]


def delay_chain_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return ripple.delay_chain_origins(inputs.flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.missed_connections(inputs.flights(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with the weather and the delay history known at its scheduled departure."""
    flights = inputs.flights(spark, data_dir).select(*KNOWN_FLIGHT, "DepDelay")
    known = weather.departure_utc(pointintime.running_history(flights), inputs.zones(spark, data_dir))
    seen = inputs.weather(spark, data_dir, "hub_weather")
    return pointintime.latest_report(known, seen).select(*KNOWN_FLIGHT, "report_age_sec", *WEATHER_MEAN_COLUMNS, *HISTORY_COLUMNS)


def disruption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.disruption_report(typed_flights(inputs.raw_flights(spark, data_dir)))


def like_for_like_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.like_for_like_carriers(inputs.flights(spark, data_dir))


def recent_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with the recent departures and overdue flights of its origin at scheduled departure."""
    flights = inputs.flights(spark, data_dir).select(*KNOWN_FLIGHT[:-1], "DepDelay")
    return airportstate.recent_airport_delay(flights).drop("DepDelay")


def rotation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ripple.rotation_gaps(inputs.flights(spark, data_dir), dropped_flights(typed_flights(inputs.raw_flights(spark, data_dir))))


def weather_at_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_at_both_ends(inputs.flights(spark, data_dir), inputs.zones(spark, data_dir), hourly_weather(spark, data_dir, "hub_weather"))
