"""Hourly weather, UTC alignment of departures and the hour-bucket weather join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.timeutil import hhmm_to_local, local_to_utc
from contrail.schema import (
    HIGH_WIND_KNOTS,
    HOURLY_MEANS,
    LATE_THRESHOLD_MINUTES,
    LOW_VISIBILITY_MILES,
    PRECIPITATION_CODES,
)

HOURLY_COLUMNS = ["iata_code", "obs_date", "obs_hour"] + [n for n, _ in HOURLY_MEANS] + ["weather_codes"]

# Number of distinct join-key salts given to flights that cannot match any weather hour.
UNMATCHED_SALTS = 4096


def weather_hourly(weather: DataFrame) -> DataFrame:
    """One row per (station, UTC date, UTC hour): means of the seven measures and the hour's codes.

    Means ignore nulls (wind direction is averaged as plain numbers and
    precipitation is averaged, not summed). ``weather_codes`` joins the distinct
    non-null code strings sorted by code point with ',' ('' when there are none).
    The distinct set is bounded by the codes reported in one hour, and the
    aggregate combines map-side before its shuffle.
    """
    aggs = [F.avg(F.col(raw).cast("double")).alias(name) for name, raw in HOURLY_MEANS]
    aggs.append(F.concat_ws(",", F.array_sort(F.collect_set("wxcodes"))).alias("weather_codes"))
    return weather.groupBy("iata_code", "obs_date", "obs_hour").agg(*aggs).select(*HOURLY_COLUMNS)


def attach_timezone(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``origin_tz`` from the hub zone table on ``Origin``; non-hubs get null.

    ``zones`` is a small dimension with one row per hub.
    """
    z = zones.select(F.col("origin_iata").alias("_hub"), F.col("origin_tz"))
    return flights.join(z, flights["Origin"] == z["_hub"], "left").drop("_hub")


def departure_utc(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``origin_tz``, ``dep_utc_ts`` (UTC wall clock), ``dep_utc_date`` and ``dep_utc_hour``.

    The local departure is ``FlightDate`` at ``CRSDepTime`` (24xx rolls to the
    next day), converted with the hub's daylight-saving rules. Non-hubs get null
    in all four. ``Year``, ``Month`` and ``DepHour`` are unchanged.
    """
    with_tz = attach_timezone(flights, zones)
    utc = local_to_utc(hhmm_to_local("FlightDate", "CRSDepTime"), F.col("origin_tz"))
    return with_tz.withColumn("dep_utc_ts", utc).withColumns(
        {"dep_utc_date": F.to_date("dep_utc_ts"), "dep_utc_hour": F.hour("dep_utc_ts")}
    )


def weather_flags(df: DataFrame, vis: float = LOW_VISIBILITY_MILES, wind: float = HIGH_WIND_KNOTS) -> DataFrame:
    """``has_weather_data`` (temperature known), ``is_low_visibility``, ``is_high_wind``.

    The last two are null on null input.
    """
    return df.withColumns(
        {
            "has_weather_data": F.col("temperature").isNotNull().cast("int"),
            "is_low_visibility": (F.col("visibility") < vis).cast("int"),
            "is_high_wind": (F.col("wind_speed") > wind).cast("int"),
        }
    )


def precipitation_flag(df: DataFrame) -> DataFrame:
    """``has_precipitation``: null without codes, else 1 if any precipitation marker occurs anywhere.

    The match is unanchored and case-sensitive, so ``FZFG`` and ``VCTS`` count.
    """
    pattern = "|".join(PRECIPITATION_CODES)
    codes = F.col("weather_codes")
    return df.withColumn(
        "has_precipitation",
        F.when(codes.isNull() | (codes == ""), F.lit(None).cast("int")).otherwise(codes.rlike(pattern).cast("int")),
    )


def attach_weather(flights_utc: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left-join the origin's hourly weather by (Origin, UTC date, UTC hour); keeps every flight.

    This is an hour-bucket join, not an as-of join: the bucket may hold reports
    made after departure. Flights without a UTC hour (non-hubs) cannot match;
    their hour key is replaced by a negative salt so that they spread over all
    shuffle partitions instead of hashing to one. AQE may turn the join into a
    broadcast when the hourly side is measured small, and splits skewed
    partitions of the flight side otherwise.
    """
    salt = -1 - F.pmod(
        F.xxhash64("Origin", "FlightDate", "CRSDepTime", "Flight_Number_Reporting_Airline", "Tail_Number"),
        F.lit(UNMATCHED_SALTS),
    )
    left = flights_utc.withColumn(
        "_hour_key", F.coalesce(F.col("dep_utc_hour").cast("long"), salt)
    )
    right = hourly.select(
        F.col("iata_code").alias("_w_code"),
        F.col("obs_date").alias("_w_date"),
        F.col("obs_hour").cast("long").alias("_w_hour"),
        *[c for c in HOURLY_COLUMNS if c not in ("iata_code", "obs_date", "obs_hour")],
    )
    cond = (
        (left["Origin"] == right["_w_code"])
        & (left["dep_utc_date"] == right["_w_date"])
        & (left["_hour_key"] == right["_w_hour"])
    )
    return left.join(right, cond, "left").drop("_hour_key", "_w_code", "_w_date", "_w_hour")


def attach_hub_weather(flights_utc: DataFrame, hourly: DataFrame) -> DataFrame:
    """As :func:`attach_weather`, but only flights from hubs take part in the join, so the others are never shuffled.

    The flights are read twice for it, which pays where reading them is cheap and their rows are wide.
    """
    hubs = attach_weather(flights_utc.where(F.col("origin_tz").isNotNull()), hourly)
    others = flights_utc.where(F.col("origin_tz").isNull())
    return hubs.unionByName(others.withColumns({f.name: F.lit(None).cast(f.dataType) for f in hubs.schema if f.name not in others.columns}))


def _hour_of_day() -> F.Column:
    """The UTC hour of a departure, counted from midnight (UTC) of its ``FlightDate``."""
    return F.date_diff("dep_utc_date", "FlightDate") * 24 + F.col("dep_utc_hour")


def weather_by_day(flights_utc: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row per ``FlightDate``: the weather of the hours in which its flights leave from hubs, as a map by airport and hour.

    A row is bounded by the hubs and the hours of a day, however many flights there are.
    """
    hours = flights_utc.where(F.col("dep_utc_hour").isNotNull()).select("FlightDate", "Origin", "dep_utc_date", "dep_utc_hour").distinct()
    at = (F.col("Origin") == F.col("iata_code")) & (F.col("dep_utc_date") == F.col("obs_date")) & (F.col("dep_utc_hour") == F.col("obs_hour"))
    known = hours.join(hourly, at).select("FlightDate", "Origin", _hour_of_day().alias("_hour"), F.struct(*HOURLY_COLUMNS[3:]).alias("_weather"))
    airports = known.groupBy("FlightDate", "Origin").agg(F.map_from_entries(F.collect_list(F.struct("_hour", "_weather"))).alias("_hours"))
    return airports.groupBy("FlightDate").agg(F.map_from_entries(F.collect_list(F.struct("Origin", "_hours"))).alias("_airports"))


def attach_weather_by_day(flights_utc: DataFrame, days: DataFrame, day: str = "FlightDate") -> DataFrame:
    """As :func:`attach_weather`, with the weather from :func:`weather_by_day`.

    The join is by ``day`` alone, the date or a column of both tables that stands for it. So flights that are already distributed by it are not
    shuffled.
    """
    found = F.col("_airports")[F.col("Origin")][_hour_of_day()]
    return flights_utc.join(days.select(day, "_airports"), day, "left").select(*flights_utc.columns, *(found[c].alias(c) for c in HOURLY_COLUMNS[3:]))


def flights_with_weather(flights: DataFrame, zones: DataFrame, hourly: DataFrame, attach=attach_weather) -> DataFrame:
    """Clean flights + UTC alignment + hourly weather + the four weather flags (43 columns).

    ``hourly`` has the form that ``attach`` takes.
    """
    return (
        departure_utc(flights, zones)
        .transform(lambda d: attach(d, hourly))
        .transform(weather_flags)
        .transform(precipitation_flag)
    )


def arrival_utc(flights_utc: DataFrame, zones: DataFrame) -> DataFrame:
    """Flights between hubs with ``arr_utc_ts``, the UTC wall clock of their scheduled arrival.

    Records hold only the arrival's local time of day. Its date is the earliest one that puts the arrival after the departure, which may be
    the day before the flight's own when it crosses time zones westward.
    """
    z = zones.select(F.col("origin_iata").alias("_hub"), F.col("origin_tz").alias("_dest_tz"))
    between = flights_utc.where(F.col("origin_tz").isNotNull()).join(z, F.col("Dest") == F.col("_hub"))
    there = F.to_date(F.convert_timezone(F.lit("UTC"), F.col("_dest_tz"), F.col("dep_utc_ts")))  # the date at the destination on departure
    days = F.array(*(local_to_utc(hhmm_to_local(F.date_add(there, k), "CRSArrTime"), F.col("_dest_tz")) for k in (-1, 0, 1)))
    return between.withColumn("arr_utc_ts", F.get(F.filter(days, lambda at: at > F.col("dep_utc_ts")), F.lit(0))).drop("_hub", "_dest_tz")


def hour_conditions(hourly: DataFrame) -> DataFrame:
    """Per station and UTC hour with known weather: ``condition``, which is ``adverse`` if any weather flag is set, else ``clear``."""
    flagged = hourly.transform(weather_flags).transform(precipitation_flag).where("has_weather_data = 1")
    bad = F.greatest("is_low_visibility", "is_high_wind", "has_precipitation") == 1
    return flagged.select("iata_code", "obs_date", "obs_hour", F.when(bad, "adverse").otherwise("clear").alias("condition"))


def weather_at_both_ends(flights: DataFrame, zones: DataFrame, hourly: DataFrame) -> DataFrame:
    """Delays of flights between hubs by the weather at departure and at arrival (``clear``, ``adverse`` or ``unknown``).

    Both joins are keyed by airport and hour, so a busy airport is spread over its hours.
    """
    legs = flights.where(F.col("CRSArrTime").isNotNull()).select("FlightDate", "Origin", "Dest", "CRSDepTime", "CRSArrTime", "ArrDelay")
    timed = arrival_utc(departure_utc(legs, zones), zones).select("Origin", "Dest", "dep_utc_ts", "arr_utc_ts", F.col("ArrDelay").cast("double").alias("delay"))
    known = hour_conditions(hourly)

    def at_end(df: DataFrame, airport: str, at: str, name: str) -> DataFrame:
        seen = known.select(F.col("iata_code").alias(airport), F.col("obs_date").alias("_date"), F.col("obs_hour").alias("_hour"), F.col("condition").alias(name))
        keyed = df.withColumns({"_date": F.to_date(at), "_hour": F.hour(at)})
        return keyed.join(seen, [airport, "_date", "_hour"], "left").drop("_date", "_hour").fillna("unknown", [name])

    both = at_end(at_end(timed, "Origin", "dep_utc_ts", "origin_weather"), "Dest", "arr_utc_ts", "dest_weather")
    late = F.count_if(F.col("delay") > LATE_THRESHOLD_MINUTES)
    return both.groupBy("origin_weather", "dest_weather").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("avg_arr_delay_min"), (late * 100 / F.count(F.lit(1))).alias("late_pct")
    )
