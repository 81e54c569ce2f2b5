"""Local clock times and time-zone conversion.

All arithmetic is done on ``timestamp_ntz`` values with ``convert_timezone``,
so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hhmm_to_local(date_col: str | Column, hhmm_col: str | Column) -> Column:
    """Local wall-clock ``timestamp_ntz`` from a date and an HHMM clock integer.

    ``5`` is 00:05. An hour of 24 or more rolls over to the following day with the
    minutes kept (``2400`` is 00:00 the next day). Impossible minutes give null.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(hhmm_col) if isinstance(hhmm_col, str) else hhmm_col
    hour = F.floor(t / 100).cast("int")
    minute = (t % 100).cast("int")
    day = F.date_add(d, F.floor(hour / 24).cast("int"))
    return F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hour % 24, minute, F.lit(0)
    )


def local_to_utc(local_ts: Column, tz: Column) -> Column:
    """Convert a local wall clock in IANA zone ``tz`` to the UTC wall clock.

    A local time skipped by a spring change moves forward by the gap; a repeated
    autumn time takes its earlier instant. A null zone gives null.
    """
    return F.when(tz.isNotNull(), F.convert_timezone(tz, F.lit("UTC"), local_ts))


def utc_seconds(wall: Column) -> Column:
    """Seconds since 1970 of a UTC wall clock, independent of the session time zone."""
    midnight = F.unix_date(F.to_date(wall)).cast("long") * 86400
    return midnight + F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)
