"""Loaders that turn a folder of input tables into the cleaned frames jobs start from.

A folder holds one Parquet table per input: ``flight_records``, ``weather_obs``, ``hub_weather``,
``delay_requests``, ``airport_list``, ``hub_zones``, ``carrier_names``,
``route_distances``, ``airport_coords`` and ``result_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.cleaning import clean_flights, clean_weather
from contrail.sources import dimensions as dims
from contrail.sources.tables import read_table


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def raw_weather(spark: SparkSession, data_dir: str, table: str = "weather_obs") -> DataFrame:
    return read_table(spark, data_dir, table)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights (27 columns) from the raw flight records."""
    return clean_flights(raw_flights(spark, data_dir))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension, one row per code."""
    return dims.airport_dim(read_table(spark, data_dir, "airport_list"))


def weather(spark: SparkSession, data_dir: str, table: str = "weather_obs") -> DataFrame:
    """Clean weather (17 columns) with station metadata, from the reports in ``table``."""
    return clean_weather(raw_weather(spark, data_dir, table), airports(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.hub_timezones(read_table(spark, data_dir, "hub_zones"))


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.route_distances(read_table(spark, data_dir, "route_distances"))


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.carrier_names(read_table(spark, data_dir, "carrier_names"))


def coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.airport_coordinates(read_table(spark, data_dir, "airport_coords"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delay_requests")


def result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_store")
