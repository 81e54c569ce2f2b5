"""Small reference tables: airports, hub time zones, routes, carriers, coordinates.

They carry no join hint: Spark broadcasts them while their measured size is
small, and an unexpectedly large file gets a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def airport_dim(raw: DataFrame) -> DataFrame:
    """Airport dimension from the raw airport file: one row per code.

    Keeps codes that are neither null nor blank (output as given, case kept),
    ``name`` as ``airport_name`` and float coordinates (null when unparsable).
    A code listed more than once keeps its smallest (name, latitude, longitude)
    row, picked by a partial aggregate rather than a sort.
    """
    typed = raw.where(F.col("iata_code").isNotNull() & (F.trim(F.col("iata_code")) != "")).select(
        "iata_code",
        F.col("name").alias("airport_name"),
        F.col("latitude_deg").try_cast("float").alias("latitude_deg"),
        F.col("longitude_deg").try_cast("float").alias("longitude_deg"),
    )
    picked = typed.groupBy("iata_code").agg(
        F.min(F.struct("airport_name", "latitude_deg", "longitude_deg")).alias("_row")
    )
    return picked.select("iata_code", "_row.*")


def hub_timezones(zones: DataFrame) -> DataFrame:
    """Hub airports with their IANA zones (``origin_iata``, ``origin_tz``), as given."""
    return zones.select(F.col("origin_iata").cast("string"), F.col("origin_tz").cast("string"))


def normalize_code(col: str) -> F.Column:
    """Airport code trimmed of spaces and upper-cased (null stays null)."""
    return F.upper(F.trim(F.col(col)))


def route_distances(raw: DataFrame) -> DataFrame:
    """Typed route table: normalized ``Origin``/``Dest`` and a double distance.

    Rows without a distance are dropped; repeated pairs stay as separate rows.
    """
    return raw.where(F.col("avg_distance_miles").isNotNull()).select(
        normalize_code("Origin").alias("Origin"),
        normalize_code("Dest").alias("Dest"),
        F.col("avg_distance_miles").cast("double").alias("avg_distance_miles"),
    )


def unique_route_distances(routes: DataFrame) -> DataFrame:
    """One distance per normalized pair (the smallest when a pair repeats)."""
    return routes.groupBy("Origin", "Dest").agg(F.min("avg_distance_miles").alias("avg_distance_miles"))


def carrier_names(raw: DataFrame) -> DataFrame:
    """Carrier code to display name."""
    return raw.select(F.col("code").cast("string"), F.col("name").cast("string"))


def airport_coordinates(raw: DataFrame) -> DataFrame:
    """Airport code to ``lat``/``lon`` doubles from the ``coords`` struct."""
    return raw.select(
        F.col("code").cast("string").alias("code"),
        F.col("coords.lat").cast("double").alias("lat"),
        F.col("coords.lon").cast("double").alias("lon"),
    )
