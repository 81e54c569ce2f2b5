"""Onward flights that late arrivals miss.

The first later flight is found in one ordered pass over the arrivals and departures of a carrier at an airport on one day, never by
pairing arrivals with departures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Minutes that a passenger needs between two flights.
CONNECTION_MINUTES = 45

BANK = ["airport_code", "airline", "FlightDate"]


def minute_of_day(hhmm: str | Column) -> Column:
    """Minutes since midnight of an HHMM clock (2400 is 1440)."""
    t = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    return F.floor(t / 100).cast("int") * 60 + t % 100


def departure_minutes(flights: DataFrame) -> DataFrame:
    """Per airport, carrier, date and scheduled minute: what an arrival from any origin finds there.

    ``best`` is the flight (``delay``, ``dest``) with the largest delay, ``second`` the one with the largest delay to another
    destination. ``later`` serves arrivals from the only destination of a minute: it is the next minute with
    a flight to anywhere else.
    """
    per_dest = flights.groupBy(
        F.col("Origin").alias("airport_code"), F.col("Reporting_Airline").alias("airline"), "FlightDate", minute_of_day("CRSDepTime").alias("minute"), "Dest"
    ).agg(F.max(F.col("DepDelay").cast("double")).alias("delay"))
    top = F.slice(F.sort_array(F.collect_list(F.struct("delay", F.col("Dest").alias("dest"))), asc=False), 1, 2)  # as many as there are destinations
    minutes = per_dest.groupBy(*BANK, "minute").agg(top.alias("top"))
    minutes = minutes.select(*BANK, "minute", F.col("top")[0].alias("best"), F.get("top", F.lit(1)).alias("second"))
    backwards = Window.partitionBy(*BANK).orderBy(F.desc("minute"))
    only = F.when(F.col("second").isNull(), F.col("best.dest"))
    # The first of a run of minutes that all go to one place is where the search of an arrival from elsewhere than there may go on.
    first_of_run = ~F.coalesce(only == F.lead(only).over(backwards), F.lit(False))
    runs = minutes.withColumn("_first", F.when(first_of_run, F.struct("minute", "best", "second")))
    later = F.last("_first", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    return runs.withColumn("later", later).drop("_first")


def missed_connections(flights: DataFrame, least: int = CONNECTION_MINUTES) -> DataFrame:
    """Per connecting airport and carrier: how often a late arrival misses the next onward flight.

    An arrival connects to the carrier's first flight that leaves the airport on the same date, ``least`` minutes or more after the scheduled
    arrival, for somewhere other than where the arrival came from (of several at that minute, the most delayed one). Flights that land the next
    day, and arrivals without onward flight, do not count.
    """
    at = minute_of_day("CRSArrTime")
    arrivals = flights.where(F.col("CRSArrTime").isNotNull() & (at >= minute_of_day("CRSDepTime"))).select(
        F.col("Dest").alias("airport_code"), F.col("Reporting_Airline").alias("airline"), "FlightDate",
        (at + least).alias("minute"), F.struct("Origin", F.col("ArrDelay").cast("double").alias("delay")).alias("arrival"),
    )
    departures = departure_minutes(flights).select(*BANK, "minute", F.struct("minute", "best", "second", "later").alias("departure"))
    board = departures.unionByName(arrivals, allowMissingColumns=True)
    backwards = Window.partitionBy(*BANK).orderBy(F.desc("minute"), F.col("arrival").isNotNull())
    board = board.withColumn("next", F.last("departure", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    found = board.where(F.col("arrival").isNotNull())

    def onward(stop: str) -> Column:
        """The most delayed flight of a minute that does not go back, and that minute."""
        back = F.col(f"{stop}.best.dest") == F.col("arrival.Origin")
        flight = F.when(back, F.col(f"{stop}.second")).otherwise(F.col(f"{stop}.best"))
        return F.when(flight.isNotNull(), F.struct(F.col(f"{stop}.minute").alias("minute"), flight["delay"].alias("delay")))

    found = found.select(*BANK, "minute", "arrival", F.coalesce(onward("next"), onward("next.later")).alias("onward")).where(F.col("onward").isNotNull())
    missed = F.col("minute") + F.col("arrival.delay") > F.col("onward.minute") + F.col("onward.delay")
    return found.groupBy("airport_code", "airline").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(missed).alias("missed"),
        (F.count_if(missed) * 100 / F.count(F.lit(1))).alias("missed_pct"),
        F.avg(F.col("onward.minute") - F.col("minute") + least).alias("avg_layover_min"),
    )
