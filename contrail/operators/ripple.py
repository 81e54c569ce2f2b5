"""Delay propagation along each aircraft's day ("ripple" features).

A rotation is the flights of one non-blank tail number on one local date,
ordered by scheduled departure, then flight number, origin, destination, arrival
delay and carrier (remaining columns break any further tie). Legs therefore keep
their order when a job passes only :data:`LEG_COLUMNS`, which keeps scans and shuffles narrow.

All columns come from one window over the rotation, which is the only shuffle. Repeated rows are legs of their own; the
window reads them as a stream and spills, so a rotation with very many rows costs time but not memory.

Rows with a null or empty tail number get null ripple columns; they are keyed
by a hash of the row so they never pile up in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from contrail.schema import LATE_THRESHOLD_MINUTES

ROTATION_ORDER = ["CRSDepTime", "Flight_Number_Reporting_Airline", "Origin", "Dest", "ArrDelay", "Reporting_Airline"]

# All that numbering the legs and following their delays needs.
LEG_COLUMNS = ["Tail_Number", "FlightDate", *ROTATION_ORDER]


def has_tail() -> Column:
    """Rows that belong to a rotation: a non-null, non-empty tail number."""
    t = F.col("Tail_Number")
    return t.isNotNull() & (t != "")


def mixed_day(date: str = "FlightDate") -> Column:
    """A number for each date that runs through the days of the month first, so that even a short run of rows in its order holds every year."""
    return F.dayofmonth(date) * 10_000_000 + F.unix_date(F.col(date))


def rotation(df: DataFrame, day: str = "FlightDate") -> WindowSpec:
    """The legs of each aircraft's day in order; rows without a tail number stand alone, repeated ones together.

    The day comes first, so rows leave the window in its order and can be joined by day without another sort. ``day`` is the date or
    a column that stands for it (see :func:`mixed_day`).
    """
    columns = [c for c in df.columns if c not in ROTATION_ORDER and c not in ("FlightDate", "Tail_Number", day)]
    alone = F.xxhash64(*df.columns)
    order = [F.col(c).asc_nulls_first() for c in (*ROTATION_ORDER, *columns)]
    return Window.partitionBy(day, F.when(has_tail(), F.col("Tail_Number")), F.when(~has_tail(), alone)).orderBy(*order)


def ripple_features(df: DataFrame, with_prior: bool = False, with_ripple: bool = True, day: str = "FlightDate") -> DataFrame:
    """Add ``flight_leg``, ``prev_origin``, ``prev_dest``, ``prev_arr_delay``,
    ``inherited_delay``, ``delay_recovery`` and ``cumulative_delay``.

    ``with_prior`` also adds ``cumulative_delay_prior``, the arrival delay of
    the earlier legs only (0.0 on leg 1 and for rows without a tail), computed
    in the same window pass. ``with_ripple=False`` leaves out the seven ripple
    columns. ``day`` is passed on to :func:`rotation`. The row count never changes.
    """
    w = rotation(df, day)
    until, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    arr = F.col("ArrDelay").cast("double")
    passed = {"_leg": F.row_number().over(w), "_prev": F.lag(F.struct("Origin", "Dest", "ArrDelay")).over(w)} if with_ripple else {}
    passed |= {"_until": F.sum(arr).over(until)} if with_ripple else {}
    passed |= {"_before": F.sum(arr).over(before)} if with_prior else {}
    steps = df.withColumns(passed)  # together, so that they share the window's shuffle

    tailed, prev_arr = has_tail(), F.col("_prev.ArrDelay")
    out: dict[str, Column] = {}
    if with_ripple:
        out = {
            "flight_leg": F.when(tailed, F.col("_leg")),
            "prev_origin": F.when(tailed, F.col("_prev.Origin")),
            "prev_dest": F.when(tailed, F.col("_prev.Dest")),
            "prev_arr_delay": F.when(tailed, prev_arr).cast("float"),
            "inherited_delay": F.when(
                tailed, F.when(F.col("_leg") == 1, F.lit(0.0)).otherwise(F.greatest(prev_arr, F.lit(0.0)))
            ).cast("float"),
            "delay_recovery": F.when(tailed, prev_arr - F.col("ArrDelay")).cast("float"),
            "cumulative_delay": F.when(tailed, F.col("_until")),
        }
    if with_prior:
        out["cumulative_delay_prior"] = F.when(tailed, F.coalesce("_before", F.lit(0.0))).otherwise(F.lit(0.0))
    return steps.select(*[F.col(c) for c in df.columns], *[c.alias(n) for n, c in out.items()])


def cumulative_delay_prior(df: DataFrame) -> DataFrame:
    """Add only ``cumulative_delay_prior`` (earlier legs' arrival delay; 0.0 on leg 1 and without a tail)."""
    return ripple_features(df, with_prior=True, with_ripple=False)


TRACE_COLUMNS = [
    "Tail_Number", "FlightDate", "flight_leg", "Origin", "Dest", "CRSDepTime", "ArrDelay",
    "prev_arr_delay", "inherited_delay", "delay_recovery", "cumulative_delay",
]


def rotation_trace(ripple: DataFrame, min_legs: int = 4) -> DataFrame:
    """The legs of the earliest (by date, then tail) rotation with at least ``min_legs`` legs.

    Rotation sizes come from one aggregate; the chosen rotation is a one-row
    top-k, joined back with a broadcast semi join.
    """
    sized = (
        ripple.where(F.col("flight_leg").isNotNull())
        .groupBy("Tail_Number", "FlightDate")
        .agg(F.count(F.lit(1)).alias("_legs"))
        .where(F.col("_legs") >= min_legs)
        .orderBy("FlightDate", "Tail_Number")
        .limit(1)
        .select("Tail_Number", "FlightDate")
    )
    return (
        ripple.join(F.broadcast(sized), ["Tail_Number", "FlightDate"], "left_semi")
        .select(*TRACE_COLUMNS)
        .orderBy("flight_leg")
    )


def delay_chain_origins(flights: DataFrame, late_after: int = LATE_THRESHOLD_MINUTES) -> DataFrame:
    """Airports where knock-on delays begin, and what each start costs later in the aircraft's day.

    A chain is an unbroken run of late legs within one rotation; it belongs to the airport its first leg left from. Per
    airport: ``chains``, ``spreading_chains`` (of two or more legs), ``knock_on_flights`` and ``knock_on_minutes``
    (of all legs but the first) and ``longest_chain`` in legs.

    A leg's chain is the number of late legs so far that follow one in time. Numbering and summing the
    chains use the same distribution by aircraft and day, so only the airports' totals are shuffled again.
    """
    legs = flights.where(has_tail()).select(*LEG_COLUMNS)
    w = Window.partitionBy("Tail_Number", "FlightDate").orderBy(*(F.col(c).asc_nulls_first() for c in ROTATION_ORDER))
    late = F.col("ArrDelay") > late_after
    starts = late & ~F.coalesce(F.lag(late).over(w), F.lit(False))
    chains = (
        legs.withColumns({"_starts": starts.cast("int"), "_leg": F.row_number().over(w)})
        .withColumn("_chain", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .where(late)
        .groupBy("Tail_Number", "FlightDate", "_chain")
        .agg(
            F.min_by("Origin", "_leg").alias("airport_code"),
            F.count(F.lit(1)).alias("_legs"),
            F.sum(F.when(F.col("_starts") == 0, F.col("ArrDelay").cast("double")).otherwise(0.0)).alias("_minutes"),
        )
    )
    return chains.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if(F.col("_legs") > 1).alias("spreading_chains"),
        F.sum(F.col("_legs") - 1).alias("knock_on_flights"),
        F.sum("_minutes").alias("knock_on_minutes"),
        F.max("_legs").cast("int").alias("longest_chain"),
    )


def rotation_gaps(flights: DataFrame, dropped: DataFrame) -> DataFrame:
    """How each leg follows on the one before, per carrier: ``legs`` and the ``inherited_minutes`` they are charged with.

    ``flights`` are clean flights, ``dropped`` those that cleaning left out. A ``link`` is ``joined`` where the aircraft leaves from where it landed and
    ``repeated`` for a second record of the same leg. Any other gap is put down to a dropped flight that left the last
    destination in between (``cancelled``, ``diverted`` or ``incomplete``), or is ``unexplained``.

    The dropped flights of an aircraft's day are gathered as distinct times per airport and join the legs on the distribution that
    ordered them, so legs are shuffled once.
    """
    day = ["Tail_Number", "FlightDate"]
    w = Window.partitionBy(*day).orderBy(*(F.col(c).asc_nulls_first() for c in ROTATION_ORDER))
    legs = flights.where(has_tail()).select(*LEG_COLUMNS).withColumn("_prev", F.lag(F.struct("Origin", "Dest", "CRSDepTime", "ArrDelay")).over(w))
    cause = F.when(F.col("Cancelled") == 1, "cancelled").when(F.col("Diverted") == 1, "diverted").otherwise("incomplete")
    lost = dropped.where(has_tail()).groupBy(*day).agg(F.collect_set(F.struct("Origin", "CRSDepTime", cause.alias("cause"))).alias("_lost"))
    between = F.filter("_lost", lambda f: (f["Origin"] == F.col("_prev.Dest")) & f["CRSDepTime"].between(F.col("_prev.CRSDepTime"), F.col("CRSDepTime")))
    same = (F.col("_prev.Origin") == F.col("Origin")) & (F.col("_prev.Dest") == F.col("Dest")) & (F.col("_prev.CRSDepTime") == F.col("CRSDepTime"))
    link = (
        F.when(F.col("_prev.Dest") == F.col("Origin"), "joined")
        .when(same, "repeated")
        .otherwise(F.coalesce(F.array_min(F.transform(between, lambda f: f["cause"])), F.lit("unexplained")))  # the causes rank in alphabetical order
    )
    return (
        legs.where(F.col("_prev").isNotNull())
        .join(lost, day, "left")
        .groupBy(F.col("Reporting_Airline").alias("airline"), link.alias("link"))
        .agg(F.count(F.lit(1)).alias("legs"), F.sum(F.greatest(F.col("_prev.ArrDelay"), F.lit(0)).cast("double")).alias("inherited_minutes"))
    )
