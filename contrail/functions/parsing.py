"""ANSI-safe parsing of text columns.

Spark 4 runs with ANSI mode on, where ``cast('0.00' as int)`` or
``cast('abc' as float)`` raise. Every parser here goes through ``try_cast``
or ``try_*`` builtins so that junk becomes null and the plan stays inside
whole-stage codegen (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schema import WEATHER_NULL_SENTINELS, WEATHER_TRACE


def lenient_int(col: str | Column) -> Column:
    """Parse text as a decimal number truncated toward zero ('7.90' -> 7, '0005' -> 5).

    Unparsable text, NaN, infinities and out-of-range values give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double").try_cast("int")


def lenient_float(col: str | Column) -> Column:
    """Parse text as a 32-bit float; unparsable text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("float")


def lenient_date(col: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date in ``fmt``; anything else gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, fmt)


def sentinel_numeric(col: str) -> Column:
    """Weather measure: null sentinels -> null, trace 'T' -> 0.0, else a float or null."""
    c = F.col(col)
    return (
        F.when(c.isNull() | c.isin(*WEATHER_NULL_SENTINELS), F.lit(None).cast("float"))
        .when(c == WEATHER_TRACE, F.lit(0.0).cast("float"))
        .otherwise(c.try_cast("float"))
    )


def sentinel_string(col: str) -> Column:
    """Weather code text: the null sentinels become null; anything else ('T' too) is kept."""
    c = F.col(col)
    return F.when(c.isin(*WEATHER_NULL_SENTINELS), F.lit(None).cast("string")).otherwise(c)


# Accepted observation-time shape: year-month-day (with '-' or '/') hour:minute,
# optional seconds, fields padded or not.
OBS_TIME_PATTERN = r"^\d{4}[-/]\d{1,2}[-/]\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?$"


def parse_utc_wall_clock(col: str) -> Column:
    """Parse a UTC report time ('2019-01-01 00:51', '2019/1/1 0:51', optional ':ss').

    Returns a ``timestamp_ntz`` holding the UTC wall clock, or null when the
    text has another shape or names an impossible date or time. The shape is
    checked first (the cast alone would also accept a bare date); the cast to
    ``timestamp_ntz`` accepts unpadded fields and never consults the session
    time zone. One regex test and one cast keep the parse cheap even where the
    optimizer repeats it inside a pushed-down filter.
    """
    text = F.col(col)
    return F.when(text.rlike(OBS_TIME_PATTERN), F.translate(text, "/", "-").try_cast("timestamp_ntz"))


def utc_instant(wall: Column) -> Column:
    """The ``timestamp`` instant of a UTC wall clock, independent of the session time zone."""
    return F.try_make_timestamp(
        F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.minute(wall), F.second(wall), F.lit("UTC")
    )


def parse_utc_instant(col: str) -> Column:
    """As :func:`parse_utc_wall_clock`, but as a ``timestamp`` instant read in UTC."""
    return utc_instant(parse_utc_wall_clock(col))
