"""Historical route, carrier and origin features over the training years.

History is computed only from years up to the cutoff, so the held-out year
never changes it, and then attached to flights of every year. The three
history tables are bounded by the number of routes, carriers and airports;
they are joined without a hint so that AQE broadcasts them once their
measured size is known (and falls back to a shuffle join otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.schema import ON_TIME_MAX_MINUTES, TRAIN_THROUGH_YEAR


def _training(df: DataFrame, through: int) -> DataFrame:
    return df.where(F.col("Year") <= through)


def _on_time_share() -> F.Column:
    return F.avg((F.col("ArrDelay") <= ON_TIME_MAX_MINUTES).cast("double"))


def route_history(df: DataFrame, through: int = TRAIN_THROUGH_YEAR) -> DataFrame:
    """Per (Origin, Dest): flights, mean arrival delay and on-time share (0 to 1), unrounded."""
    return _training(df, through).groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("route_total_flights"),
        F.avg("ArrDelay").alias("route_avg_delay"),
        _on_time_share().alias("route_on_time_rate"),
    )


def carrier_history(df: DataFrame, through: int = TRAIN_THROUGH_YEAR) -> DataFrame:
    """Per carrier: mean arrival delay and on-time share, unrounded."""
    return _training(df, through).groupBy("Reporting_Airline").agg(
        F.avg("ArrDelay").alias("carrier_avg_delay"),
        _on_time_share().alias("carrier_on_time_rate"),
    )


def origin_history(df: DataFrame, through: int = TRAIN_THROUGH_YEAR) -> DataFrame:
    """Per origin: mean departure delay and its sample standard deviation (null for one row)."""
    return _training(df, through).groupBy("Origin").agg(
        F.avg("DepDelay").alias("origin_avg_dep_delay"),
        F.stddev_samp("DepDelay").alias("origin_std_dep_delay"),
    )


def route_carrier_sums(df: DataFrame, through: int = TRAIN_THROUGH_YEAR) -> DataFrame:
    """Counts and sums per route and carrier, from which :func:`histories` derives all three tables.

    Delays are whole minutes, so the sums are exact in any order.
    """
    arr, dep = F.col("ArrDelay").cast("double"), F.col("DepDelay").cast("double")
    return _training(df, through).groupBy("Origin", "Dest", "Reporting_Airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(arr).alias("arrivals"),
        F.sum(arr).alias("arr_delay"),
        F.count_if(arr <= ON_TIME_MAX_MINUTES).alias("on_time"),
        F.count(dep).alias("departures"),
        F.sum(dep).alias("dep_delay"),
        F.sum(dep * dep).alias("dep_delay_squares"),
    )


def histories(sums: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Route, carrier and origin history from the sums of :func:`route_carrier_sums`.

    The sums have one row per route and carrier. Store them first, and the flights are read only once.
    """
    avg_arr = F.try_divide(F.sum("arr_delay"), F.sum("arrivals"))
    on_time = F.try_divide(F.sum("on_time"), F.sum("arrivals"))
    n, total = F.sum("departures"), F.sum("dep_delay")
    spread = F.greatest(F.sum("dep_delay_squares") - total * F.try_divide(total, n), F.lit(0.0))
    route = sums.groupBy("Origin", "Dest").agg(
        F.sum("flights").alias("route_total_flights"), avg_arr.alias("route_avg_delay"), on_time.alias("route_on_time_rate")
    )
    carrier = sums.groupBy("Reporting_Airline").agg(
        avg_arr.alias("carrier_avg_delay"), on_time.alias("carrier_on_time_rate")
    )
    origin = sums.groupBy("Origin").agg(
        F.try_divide(total, n).alias("origin_avg_dep_delay"),
        F.when(n > 1, F.sqrt(F.try_divide(spread, n - 1))).alias("origin_std_dep_delay"),
    )
    return route, carrier, origin


def attach_history(df: DataFrame, route: DataFrame, carrier: DataFrame, origin: DataFrame) -> DataFrame:
    """Add the seven history columns to every row; keys unseen in training get nulls."""
    return (
        df.join(route, ["Origin", "Dest"], "left")
        .join(carrier, ["Reporting_Airline"], "left")
        .join(origin, ["Origin"], "left")
        .select(
            *df.columns,
            "route_total_flights", "route_avg_delay", "route_on_time_rate",
            "carrier_avg_delay", "carrier_on_time_rate",
            "origin_avg_dep_delay", "origin_std_dep_delay",
        )
    )
