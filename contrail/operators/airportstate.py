"""How an airport is doing when a flight is due to leave: a live signal from the flights before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.connections import minute_of_day

DAY = 24 * 60
COUNTS = ["recent", "delay", "overdue"]


def _change(at: Column, recent: Column | int = 0, delay: Column | float = 0.0, overdue: Column | int = 0) -> Column:
    values = {"recent": (recent, "long"), "delay": (delay, "double"), "overdue": (overdue, "long")}
    return F.struct(at.alias("at"), *((v if isinstance(v, Column) else F.lit(v)).cast(t).alias(n) for n, (v, t) in values.items()))


def recent_airport_delay(flights: DataFrame, within: int = 60) -> DataFrame:
    """Add ``recent_departures``, ``recent_avg_dep_delay`` and ``overdue_flights`` as of each flight's scheduled departure.

    Only flights of the same airport with an earlier schedule count: as recent if they left in the last ``within`` minutes, as overdue if they
    have yet to leave. Times are local and ignore clock changes. The mean is null without recent departures.

    A flight changes these counts at three moments at most: when it is due, when it leaves and when that is no longer recent. Changes are summed per
    airport and minute, then added up within each day, on top of the totals of the days before. No flights are paired, and
    the largest group is one airport's day in minutes.
    """
    due = (F.unix_date("FlightDate") * DAY + minute_of_day("CRSDepTime")).cast("double")
    timed = flights.withColumn("_due", due)
    delay = F.col("DepDelay").cast("double")
    left = F.col("_due") + delay
    late, counts = left > F.col("_due"), left + within > F.col("_due")
    changes = F.array(
        _change(F.col("_due"), overdue=late.cast("int")),
        F.when(counts, _change(F.greatest("_due", left), F.lit(1), delay, -late.cast("int"))),
        F.when(counts, _change(left + within, F.lit(-1), -delay)),
    )
    minutes = timed.select("Origin", F.explode(F.array_compact(changes)).alias("_c")).groupBy("Origin", F.col("_c.at").alias("_due")).agg(
        *(F.sum(f"_c.{c}").alias(c) for c in COUNTS)
    ).withColumn("_day", F.floor(F.col("_due") / DAY))
    earlier_days = Window.partitionBy("Origin").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("Origin", "_day").agg(*(F.sum(c).alias(c) for c in COUNTS))
    days = days.select("Origin", "_day", *(F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"_{c}") for c in COUNTS))
    earlier = Window.partitionBy("Origin", "_day").orderBy("_due").rowsBetween(Window.unboundedPreceding, -1)
    today = minutes.select("Origin", "_day", "_due", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in COUNTS))
    state = today.join(days, ["Origin", "_day"]).select("Origin", "_due", *((F.col(c) + F.col(f"_{c}")).alias(f"_{c}") for c in COUNTS))
    return timed.join(state, ["Origin", "_due"]).select(
        *flights.columns,
        F.col("_recent").alias("recent_departures"),
        F.when(F.col("_recent") > 0, F.col("_delay") / F.col("_recent")).alias("recent_avg_dep_delay"),
        F.col("_overdue").alias("overdue_flights"),
    )
