"""Features as they were known at a flight's scheduled departure.

The hourly weather may hold reports made after departure, and the histories cover whole years. Here a flight sees the latest
report before it leaves and the flights of earlier days only, so adding later data never changes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.timeutil import utc_seconds
from contrail.operators.weather import UNMATCHED_SALTS
from contrail.schema import HOURLY_MEANS, ON_TIME_MAX_MINUTES

HOUR = 3600


def latest_report(flights_utc: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``report_age_sec`` and the seven measures of the origin's latest report at or before departure.

    ``flights_utc`` has ``dep_utc_ts``, ``reports`` is clean weather. A report counts for less than an hour. Reports of the same instant are averaged; a measure
    that is null in the latest report stays null. Flights without a UTC departure, or without such a report, get nulls.

    Both sides are distributed by airport and hour, where a report also serves the hour after its own: so
    even the busiest airport is spread over as many groups as it has hours. Within a group, one ordered pass carries the last report on.
    """
    means = [F.avg(F.col(raw).cast("double")).alias(name) for name, raw in HOURLY_MEANS]
    instants = reports.groupBy(F.col("iata_code").alias("_code"), F.unix_timestamp("obs_time").alias("_at")).agg(*means)
    instants = instants.select(
        "_code", "_at", F.explode(F.array(F.floor(F.col("_at") / HOUR), F.floor(F.col("_at") / HOUR) + 1)).alias("_hour"),
        F.struct("_at", *(n for n, _ in HOURLY_MEANS)).alias("_report"),
    )
    salt = -1 - F.pmod(F.xxhash64(*flights_utc.columns), F.lit(UNMATCHED_SALTS))  # no report falls in these hours
    at = utc_seconds(F.col("dep_utc_ts"))
    departures = flights_utc.select(
        F.col("Origin").alias("_code"), at.alias("_at"), F.coalesce(F.floor(at / HOUR), salt).alias("_hour"), F.struct(*flights_utc.columns).alias("_flight")
    )
    order = Window.partitionBy("_code", "_hour").orderBy("_at", F.col("_flight").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = departures.unionByName(instants, allowMissingColumns=True).withColumn("_last", F.last("_report", ignorenulls=True).over(order))
    age = F.col("_at") - F.col("_last._at")
    fresh = F.coalesce(age < HOUR, F.lit(False))
    return seen.where(F.col("_flight").isNotNull()).select(
        "_flight.*", F.when(fresh, age).alias("report_age_sec"), *(F.when(fresh, F.col(f"_last.{n}")).alias(n) for n, _ in HOURLY_MEANS)
    )


def _earlier(days: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Per key and date, the sums over all earlier dates; a key has one row a date."""
    before = Window.partitionBy(*keys).orderBy("FlightDate").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.groupBy(*keys, "FlightDate").agg(*(F.sum(s).alias(s) for s in sums))
    return totals.select(*keys, "FlightDate", *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"_{s}") for s in sums))


def running_history(flights: DataFrame) -> DataFrame:
    """Add the seven history columns over flights of earlier dates than the row's own.

    Sums per route, carrier and day are small; they are carried forward day by day and joined on key and date. A route without
    earlier flights has ``route_total_flights`` 0 and nulls otherwise.
    """
    arr, dep = F.col("ArrDelay").cast("double"), F.col("DepDelay").cast("double")
    days = flights.groupBy("Origin", "Dest", "Reporting_Airline", "FlightDate").agg(
        F.count(F.lit(1)).alias("n"), F.sum(arr).alias("arr"), F.count_if(arr <= ON_TIME_MAX_MINUTES).alias("on_time"),
        F.sum(dep).alias("dep"), F.sum(dep * dep).alias("squares"),
    )

    def per_flight(total: str) -> Column:
        return F.try_divide(F.col(total), F.col("_n"))

    route = _earlier(days, ["Origin", "Dest"], ["n", "arr", "on_time"]).select(
        "Origin", "Dest", "FlightDate", F.col("_n").alias("route_total_flights"),
        per_flight("_arr").alias("route_avg_delay"), per_flight("_on_time").alias("route_on_time_rate"),
    )
    carrier = _earlier(days, ["Reporting_Airline"], ["n", "arr", "on_time"]).select(
        "Reporting_Airline", "FlightDate", per_flight("_arr").alias("carrier_avg_delay"), per_flight("_on_time").alias("carrier_on_time_rate")
    )
    spread = F.greatest(F.col("_squares") - F.col("_dep") * per_flight("_dep"), F.lit(0.0))
    origin = _earlier(days, ["Origin"], ["n", "dep", "squares"]).select(
        "Origin", "FlightDate", per_flight("_dep").alias("origin_avg_dep_delay"),
        F.when(F.col("_n") > 1, F.sqrt(F.try_divide(spread, F.col("_n") - 1))).alias("origin_std_dep_delay"),
    )
    return (
        flights.join(route, ["Origin", "Dest", "FlightDate"], "left")
        .join(carrier, ["Reporting_Airline", "FlightDate"], "left")
        .join(origin, ["Origin", "FlightDate"], "left")
        .select(*flights.columns, *route.columns[3:], *carrier.columns[2:], *origin.columns[2:])
    )
