"""Cleaning of raw flight and weather records into typed tables.

Each step is a ``DataFrame -> DataFrame`` function; the pipelines
:func:`clean_flights` and :func:`clean_weather` chain them with
``DataFrame.transform`` into one lazy plan, so all casts of a step collapse
into a single projection and filters reach the scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.parsing import (
    lenient_date,
    lenient_float,
    lenient_int,
    parse_utc_wall_clock,
    sentinel_numeric,
    sentinel_string,
    utc_instant,
)
from contrail.schema import (
    CLEAN_FLIGHT_COLUMNS,
    CLEAN_WEATHER_COLUMNS,
    FLIGHT_FLOAT_COLUMNS,
    FLIGHT_INT_COLUMNS,
    RAW_FLIGHT_COLUMNS,
    REQUIRED_FLIGHT_COLUMNS,
    WEATHER_MEASURES,
)
from contrail.sources.tables import select_existing

# Cleaning keeps observations dated inside this window (inclusive).
WEATHER_START = "2019-01-01"
WEATHER_END = "2024-12-31"


# ---------------------------------------------------------------- flights


def lenient_cast(df: DataFrame) -> DataFrame:
    """Type raw flight text: the date, seven whole-number and eight float columns.

    Junk becomes null instead of failing under ANSI mode. Other columns are kept as text.
    """
    typed: dict[str, Column] = {"FlightDate": lenient_date("FlightDate")}
    typed.update({c: lenient_int(c) for c in FLIGHT_INT_COLUMNS})
    typed.update({c: lenient_float(c) for c in FLIGHT_FLOAT_COLUMNS})
    return df.withColumns({k: v for k, v in typed.items() if k in df.columns})


def completed_flights(df: DataFrame) -> DataFrame:
    """Keep flights with ``Cancelled = 0`` and ``Diverted = 0``; a null flag drops the row."""
    return df.where((F.col("Cancelled") == 0) & (F.col("Diverted") == 0))


def _present(c: str, numeric: bool) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if numeric else col.isNotNull()


def _complete(df: DataFrame, cols: list[str]) -> Column:
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("float", "double")}
    return reduce(and_, (_present(c, c in numeric) for c in cols))


def require_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN, for numbers) in any required field."""
    return df.where(_complete(df, cols or REQUIRED_FLIGHT_COLUMNS))


def dropped_flights(typed: DataFrame) -> DataFrame:
    """The typed flights that cleaning leaves out: cancelled, diverted, without a flag or without a required field."""
    kept = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & _complete(typed, REQUIRED_FLIGHT_COLUMNS)
    return typed.where(~F.coalesce(kept, F.lit(False)))


def calendar_features(df: DataFrame, date: str = "FlightDate", hhmm: str = "CRSDepTime") -> DataFrame:
    """Add ``Year``, ``Month``, ``DayOfWeek`` (1 = Sunday) and ``DepHour`` = HHMM div 100.

    2400 gives ``DepHour`` 24; the UTC alignment rolls it to the next day instead.
    """
    return df.withColumns(
        {
            "Year": F.year(date),
            "Month": F.month(date),
            "DayOfWeek": F.dayofweek(date),
            "DepHour": F.floor(F.col(hhmm) / 100).cast("int"),
        }
    )


def typed_flights(raw: DataFrame, *more: str) -> DataFrame:
    """Raw flight text with every used column typed, before any filter. The columns ``more`` are carried along."""
    used = [c for c in RAW_FLIGHT_COLUMNS if c not in ("OriginState", "DestState")]
    return select_existing(raw, [*used, *more]).transform(lenient_cast)


def clean_flights(raw: DataFrame, *more: str) -> DataFrame:
    """Raw flight records to the 27-column clean flight table, and the columns ``more`` of the records.

    Types the text, keeps completed flights, drops rows missing a required
    field and adds calendar columns. Repeated rows are kept.
    """
    return (
        typed_flights(raw, *more)
        .transform(completed_flights)
        .transform(require_columns)
        .transform(calendar_features)
        .select(*CLEAN_FLIGHT_COLUMNS, *more)
    )


# ---------------------------------------------------------------- weather


def rename_weather(df: DataFrame) -> DataFrame:
    """``station`` becomes ``iata_code`` and ``valid`` becomes ``obs_time_text``."""
    return df.withColumnsRenamed({"station": "iata_code", "valid": "obs_time_text"})


def parse_weather(df: DataFrame) -> DataFrame:
    """Parse the report time and the sentinel-coded measures and weather codes.

    ``obs_time`` is the UTC instant; ``obs_date`` and ``obs_hour`` come from its
    UTC wall clock, so the session time zone does not matter.
    """
    wall = parse_utc_wall_clock("obs_time_text")
    cols = {
        "obs_time": utc_instant(wall),
        "obs_date": F.to_date(wall),
        "obs_hour": F.hour(wall),
        "wxcodes": sentinel_string("wxcodes") if "wxcodes" in df.columns else F.lit(None).cast("string"),
    }
    for m in WEATHER_MEASURES:
        cols[m] = sentinel_numeric(m) if m in df.columns else F.lit(None).cast("float")
    return df.withColumns(cols)


def valid_observations(df: DataFrame, start: str = WEATHER_START, end: str = WEATHER_END) -> DataFrame:
    """Keep reports with a parsed time, a station and a UTC date inside [start, end].

    ``obs_date`` is non-null exactly when the time parsed, so the date range
    test alone covers both conditions. Keeping a single reference to the parse
    matters: the optimizer pushes this filter below the projection and inlines
    every referenced parse into it.
    """
    return df.where(
        F.col("iata_code").isNotNull()
        & F.col("obs_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def attach_station_metadata(weather: DataFrame, airports: DataFrame | None) -> DataFrame:
    """Add ``airport_name`` and float coordinates on ``iata_code`` (left join).

    ``airports`` is an airport dimension with one row per code, so the row count
    never grows. Without a dimension the three columns are typed nulls.
    """
    if airports is None:
        return weather.withColumns(
            {
                "airport_name": F.lit(None).cast("string"),
                "latitude_deg": F.lit(None).cast("float"),
                "longitude_deg": F.lit(None).cast("float"),
            }
        )
    return weather.join(airports, "iata_code", "left")


def parsed_weather(raw: DataFrame) -> DataFrame:
    """Raw weather reports renamed and parsed, before the validity filter."""
    return raw.transform(rename_weather).transform(parse_weather)


def clean_weather(raw: DataFrame, airports: DataFrame | None) -> DataFrame:
    """Raw weather reports to the 17-column clean weather table."""
    return (
        parsed_weather(raw)
        .transform(valid_observations)
        .withColumns({"Year": F.year("obs_date"), "Month": F.month("obs_date")})
        .transform(lambda d: attach_station_metadata(d, airports))
        .select(*CLEAN_WEATHER_COLUMNS)
    )
