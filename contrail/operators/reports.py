"""Analysis reports over clean flights.

Every report is one ``groupBy().agg()`` built from the shared measure
expressions below, so Spark plans a partial (map-side) aggregate, one shuffle
of at most one row per group and task, and a final aggregate. Skewed keys
(one hub airport or one large carrier) cost nothing extra: each task combines
its rows before the shuffle. Averages ignore nulls; rates are percentages of
the group's row count; values are rounded half up (Spark's ``round``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.schema import ATTRIBUTION_CAUSES, LATE_THRESHOLD_MINUTES, ON_TIME_MAX_MINUTES


def rows() -> Column:
    """Row count of the group, repeated rows counted each time."""
    return F.count(F.lit(1))


def mean(col: str, places: int | None = 2) -> Column:
    """Null-ignoring mean, rounded half up to ``places`` (unrounded when ``None``)."""
    m = F.avg(F.col(col))
    return F.round(m, places) if places is not None else m


def rate_pct(cond: Column, places: int | None = 2) -> Column:
    """Percentage of the group's rows where ``cond`` holds; null over zero rows."""
    r = F.try_divide(F.count_if(cond) * F.lit(100.0), rows())
    return F.round(r, places) if places is not None else r


def on_time(col: str = "ArrDelay") -> Column:
    """An arrival within the on-time allowance."""
    return F.col(col) <= ON_TIME_MAX_MINUTES


def late(col: str) -> Column:
    """A delay past the late threshold."""
    return F.col(col) > LATE_THRESHOLD_MINUTES


def overview(flights: DataFrame) -> DataFrame:
    """One row of headline figures: volume, mean delays and four rates."""
    return flights.agg(
        rows().alias("total_flights"),
        mean("ArrDelay").alias("avg_arr_delay_min"),
        mean("DepDelay").alias("avg_dep_delay_min"),
        rate_pct(on_time()).alias("on_time_rate_pct"),
        rate_pct(F.col("Cancelled") == 1).alias("cancellation_rate_pct"),
        rate_pct(F.col("Diverted") == 1).alias("diversion_rate_pct"),
    )


def carrier_report(flights: DataFrame) -> DataFrame:
    """Per carrier: volume, mean delays, on-time rate and mean minutes per cause.

    Cause means cover only attributed flights (the others hold nulls), so
    they are never zero-filled. Best on-time rate first.
    """
    return (
        flights.groupBy(F.col("Reporting_Airline").alias("airline"))
        .agg(
            rows().alias("total_flights"),
            mean("ArrDelay").alias("avg_arr_delay_min"),
            mean("DepDelay").alias("avg_dep_delay_min"),
            rate_pct(on_time()).alias("on_time_rate_pct"),
            mean("CarrierDelay").alias("avg_carrier_delay"),
            mean("WeatherDelay").alias("avg_weather_delay"),
            mean("NASDelay").alias("avg_nas_delay"),
            mean("SecurityDelay").alias("avg_security_delay"),
            mean("LateAircraftDelay").alias("avg_late_aircraft_delay"),
        )
        .orderBy(F.col("on_time_rate_pct").desc_nulls_last(), "airline")
    )


def airport_report(flights: DataFrame) -> DataFrame:
    """Per origin airport: departures, mean delays and delay rates; worst departure delay first."""
    return (
        flights.groupBy(F.col("Origin").alias("airport_code"))
        .agg(
            F.min("OriginCityName").alias("city"),
            rows().alias("total_departures"),
            mean("DepDelay").alias("avg_dep_delay_min"),
            mean("ArrDelay").alias("avg_arr_delay_min"),
            rate_pct(late("DepDelay")).alias("dep_delay_rate_pct"),
            rate_pct(late("ArrDelay")).alias("arr_delay_rate_pct"),
        )
        .orderBy(F.col("avg_dep_delay_min").desc_nulls_last(), "airport_code")
    )


def _calendar(flights: DataFrame, key: Column, name: str) -> DataFrame:
    return (
        flights.groupBy(key.alias(name))
        .agg(
            rows().alias("total_flights"),
            mean("ArrDelay").alias("avg_arr_delay_min"),
            rate_pct(on_time()).alias("on_time_rate_pct"),
        )
        .orderBy(name)
    )


def monthly_report(flights: DataFrame) -> DataFrame:
    """Per calendar month pooled over years: volume, mean arrival delay, on-time rate."""
    return _calendar(flights, F.col("Month"), "Month")


def weekday_report(flights: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday): volume, mean arrival delay, on-time rate."""
    return _calendar(flights, F.col("DayOfWeek"), "DayOfWeek")


def hourly_report(flights: DataFrame) -> DataFrame:
    """Per scheduled departure hour floor(CRSDepTime / 100), 0 to 24: volume and mean delays."""
    return (
        flights.where(F.col("CRSDepTime").isNotNull())
        .groupBy(F.floor(F.col("CRSDepTime") / 100).alias("dep_hour"))
        .agg(
            rows().alias("total_flights"),
            mean("DepDelay").alias("avg_dep_delay_min"),
            mean("ArrDelay").alias("avg_arr_delay_min"),
        )
        .orderBy("dep_hour")
    )


def cause_attribution(flights: DataFrame) -> DataFrame:
    """Minutes and share of arrival delay per cause over flights that arrived late.

    One aggregate computes the five sums; ``stack`` turns them into five rows.
    A null sum counts as 0 and a zero total gives shares of 0.
    """
    sums = flights.where(F.col("ArrDelay") > 0).agg(
        *[
            F.coalesce(F.round(F.sum(col), 0), F.lit(0.0)).cast("bigint").alias(f"c{i}")
            for i, (_, col) in enumerate(ATTRIBUTION_CAUSES)
        ]
    )
    stacked = ", ".join(f"'{label}', c{i}" for i, (label, _) in enumerate(ATTRIBUTION_CAUSES))
    total = " + ".join(f"c{i}" for i in range(len(ATTRIBUTION_CAUSES)))
    return (
        sums.select(
            F.expr(f"stack({len(ATTRIBUTION_CAUSES)}, {stacked}) AS (cause, total_min)"),
            F.expr(total).alias("total_delay_minutes"),
        )
        .select(
            "cause",
            "total_min",
            F.when(F.col("total_delay_minutes") == 0, F.lit(0.0))
            .otherwise(F.round(F.col("total_min") * 100.0 / F.col("total_delay_minutes"), 2))
            .alias("share_pct"),
            "total_delay_minutes",
        )
        .orderBy(F.col("share_pct").desc(), F.col("total_min").desc(), "cause")
    )


def _ripple_measures(with_count: bool) -> list[Column]:
    ripple = F.col("LateAircraftDelay") > 0
    cols = [rows().alias("delayed_flights")]
    if with_count:
        cols.append(F.count_if(ripple).alias("ripple_flights"))
    cols += [
        F.round(F.try_divide(F.count_if(ripple) * F.lit(100.0), rows()), 2).alias("propagation_rate_pct"),
        F.round(F.avg(F.when(ripple, F.col("DepDelay") - F.col("ArrDelay"))), 2).alias("avg_recovery_min"),
    ]
    return cols


def ripple_overall(flights: DataFrame) -> DataFrame:
    """Late-arriving flights, those that inherited delay from the previous leg
    (``LateAircraftDelay > 0``), the propagation rate and their mean recovery
    ``DepDelay - ArrDelay``."""
    return flights.where(F.col("ArrDelay") > 0).agg(*_ripple_measures(True))


def ripple_by_carrier(flights: DataFrame) -> DataFrame:
    """:func:`ripple_overall` per carrier, without the ripple count; highest propagation first."""
    return (
        flights.where(F.col("ArrDelay") > 0)
        .groupBy(F.col("Reporting_Airline").alias("airline"))
        .agg(*_ripple_measures(False))
        .orderBy(F.col("propagation_rate_pct").desc_nulls_last(), "airline")
    )


def route_report(flights: DataFrame) -> DataFrame:
    """Per directed route: volume, mean delays, on-time rate, mean distance; busiest first."""
    return (
        flights.groupBy("Origin", "Dest")
        .agg(
            rows().alias("total_flights"),
            mean("ArrDelay").alias("avg_arr_delay_min"),
            mean("DepDelay").alias("avg_dep_delay_min"),
            rate_pct(on_time()).alias("on_time_rate_pct"),
            mean("Distance", 1).alias("avg_distance_miles"),
        )
        .select(
            "Origin",
            "Dest",
            F.concat_ws("-", "Origin", "Dest").alias("route"),
            "total_flights",
            "avg_arr_delay_min",
            "avg_dep_delay_min",
            "on_time_rate_pct",
            "avg_distance_miles",
        )
        .orderBy(F.col("total_flights").desc(), "Origin", "Dest")
    )


def top_delayed_origins(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` origins with the highest mean arrival delay (rounded before ranking).

    No minimum volume. ``orderBy().limit()`` plans as a top-k
    (``TakeOrderedAndProject``): each task keeps only its best ``k`` rows.
    """
    return (
        flights.groupBy("Origin")
        .agg(mean("ArrDelay").alias("avg_arr_delay_min"))
        .orderBy(F.col("avg_arr_delay_min").desc_nulls_last(), "Origin")
        .limit(k)
    )


def yearly_carrier_trend(flights: DataFrame) -> DataFrame:
    """Per year and carrier: volume, mean arrival delay, on-time rate."""
    return (
        flights.groupBy("Year", F.col("Reporting_Airline").alias("airline"))
        .agg(
            rows().alias("total_flights"),
            mean("ArrDelay").alias("avg_arr_delay_min"),
            rate_pct(on_time()).alias("on_time_rate_pct"),
        )
        .orderBy("Year", "airline")
    )


def monthly_trend(flights: DataFrame) -> DataFrame:
    """Month-by-month series over all years: volume, mean delays, on-time rate."""
    return (
        flights.groupBy("Year", "Month")
        .agg(
            rows().alias("total_flights"),
            mean("ArrDelay").alias("avg_arr_delay_min"),
            mean("DepDelay").alias("avg_dep_delay_min"),
            rate_pct(on_time()).alias("on_time_rate_pct"),
        )
        .orderBy("Year", "Month")
    )


def delay_by_flight_leg(ripple: DataFrame) -> DataFrame:
    """How arrival and inherited delay grow with the leg number of an aircraft's day."""
    return (
        ripple.where(F.col("flight_leg").isNotNull())
        .groupBy("flight_leg")
        .agg(
            rows().alias("total_flights"),
            mean("ArrDelay").alias("avg_arr_delay_min"),
            mean("inherited_delay").alias("avg_inherited_delay_min"),
            rate_pct(on_time()).alias("on_time_rate_pct"),
        )
        .orderBy("flight_leg")
    )


def weather_condition_delay_report(flights_with_weather: DataFrame) -> DataFrame:
    """Arrival delay and on-time rate of flights with weather, per condition-flag combination.

    Null flags form their own groups.
    """
    keys = ["is_low_visibility", "is_high_wind", "has_precipitation"]
    return (
        flights_with_weather.where(F.col("has_weather_data") == 1)
        .groupBy(*keys)
        .agg(
            rows().alias("total_flights"),
            mean("ArrDelay").alias("avg_arr_delay_min"),
            rate_pct(on_time()).alias("on_time_rate_pct"),
        )
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    )


def delay_percentiles_by_carrier(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier.

    ``percentile_approx`` keeps a mergeable quantile sketch per group and task,
    so a dominant carrier is summarized map-side instead of sorted in one task.
    With ``accuracy`` 10,000 the rank error is at most ``n / 10,000``.
    """
    q = F.percentile_approx(F.col("ArrDelay").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        flights.groupBy(F.col("Reporting_Airline").alias("airline"))
        .agg(rows().alias("n"), q.alias("_q"))
        .select(
            "airline",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy("airline")
    )


def distinct_aircraft_by_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct aircraft (non-blank tail numbers) per carrier.

    HyperLogLog++ sketches merge map-side; ``rsd`` is the relative standard deviation.
    """
    tail = F.when(F.col("Tail_Number").isNotNull() & (F.col("Tail_Number") != ""), F.col("Tail_Number"))
    return (
        flights.groupBy(F.col("Reporting_Airline").alias("airline"))
        .agg(F.approx_count_distinct(tail, rsd).cast("double").alias("aircraft_estimate"))
        .orderBy("airline")
    )


def cause_trend_by_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier and year, over late arrivals: minutes per delay cause and its share of the year's total.

    One aggregate per (carrier, year) sums the five causes; ``stack`` gives five
    rows each. Shares are 0 when the total is 0.
    """
    sums = (
        flights.where(F.col("ArrDelay") > 0)
        .groupBy(F.col("Reporting_Airline").alias("airline"), "Year")
        .agg(*[
            F.coalesce(F.round(F.sum(col), 0), F.lit(0.0)).cast("bigint").alias(f"c{i}")
            for i, (_, col) in enumerate(ATTRIBUTION_CAUSES)
        ])
    )
    stacked = ", ".join(f"'{label}', c{i}" for i, (label, _) in enumerate(ATTRIBUTION_CAUSES))
    total = " + ".join(f"c{i}" for i in range(len(ATTRIBUTION_CAUSES)))
    return (
        sums.select("airline", "Year", F.expr(f"stack({len(ATTRIBUTION_CAUSES)}, {stacked}) AS (cause, total_min)"),
                    F.expr(total).alias("_total"))
        .select(
            "airline", "Year", "cause", "total_min",
            F.when(F.col("_total") == 0, F.lit(0.0))
            .otherwise(F.round(F.col("total_min") * 100.0 / F.col("_total"), 2)).alias("share_pct"),
        )
        .orderBy("airline", "Year", F.col("share_pct").desc(), "cause")
    )


def rotation_delay_growth(ripple: DataFrame) -> DataFrame:
    """Per carrier of the first leg: rotations of two or more legs, mean first- and last-leg
    arrival delay, and the share of rotations whose last leg arrives later than the first.

    Rotation summaries are one partial aggregate on (tail, date); the carrier
    summary aggregates those.
    """
    rotations = (
        ripple.where(F.col("flight_leg").isNotNull())
        .groupBy("Tail_Number", "FlightDate")
        .agg(
            F.count(F.lit(1)).alias("_legs"),
            F.min_by("Reporting_Airline", "flight_leg").alias("airline"),
            F.min_by("ArrDelay", "flight_leg").alias("_first"),
            F.max_by("ArrDelay", "flight_leg").alias("_last"),
        )
        .where(F.col("_legs") >= 2)
    )
    return (
        rotations.groupBy("airline")
        .agg(
            rows().alias("rotations"),
            mean("_first").alias("avg_first_leg_delay_min"),
            mean("_last").alias("avg_last_leg_delay_min"),
            rate_pct(F.col("_last") > F.col("_first")).alias("growth_rate_pct"),
        )
        .orderBy(F.col("growth_rate_pct").desc_nulls_last(), "airline")
    )


def carrier_turnaround_recovery(ripple: DataFrame) -> DataFrame:
    """How much of a late aircraft's delay each carrier regains at each airport.

    Turnarounds (the aircraft arrived late at the airport it leaves from) are grouped by carrier, airport and
    size of the delay: up to 15 minutes (band 1), up to 30 (2) or more (3). ``recovery_rank`` orders the groups
    of a band by the share regained.
    """
    late = F.col("inherited_delay")
    by_ground_crew = (
        ripple.where((late > 0) & (F.col("prev_dest") == F.col("Origin")))
        .groupBy(
            F.col("Reporting_Airline").alias("airline"), "Origin",
            F.when(late <= 15, 1).when(late <= 30, 2).otherwise(3).alias("band"),
        )
        .agg(
            rows().alias("turnarounds"),
            mean("inherited_delay", None).alias("avg_inherited_min"),
            mean("delay_recovery", None).alias("avg_recovery_min"),
            (F.sum("delay_recovery") * 100 / F.sum("inherited_delay")).alias("recovered_pct"),
        )
    )
    best_first = Window.partitionBy("band").orderBy(F.desc("recovered_pct"))
    return by_ground_crew.withColumn("recovery_rank", F.rank().over(best_first))


def route_weather_sensitivity(flights_with_weather: DataFrame) -> DataFrame:
    """Per route, over flights with weather: on-time rate in adverse hours (low visibility,
    high wind or precipitation) against clear hours, and the gap between them."""
    fw = flights_with_weather.where(F.col("has_weather_data") == 1)
    adverse = (
        (F.coalesce(F.col("is_low_visibility"), F.lit(0)) == 1)
        | (F.coalesce(F.col("is_high_wind"), F.lit(0)) == 1)
        | (F.coalesce(F.col("has_precipitation"), F.lit(0)) == 1)
    )
    ok = on_time()
    agg = fw.groupBy("Origin", "Dest").agg(
        F.count_if(adverse).alias("adverse_flights"),
        F.count_if(adverse & ok).alias("_adverse_ok"),
        F.count_if(~adverse).alias("clear_flights"),
        F.count_if(~adverse & ok).alias("_clear_ok"),
    )
    adverse_pct = F.round(F.try_divide(F.col("_adverse_ok") * F.lit(100.0), F.col("adverse_flights")), 2)
    clear_pct = F.round(F.try_divide(F.col("_clear_ok") * F.lit(100.0), F.col("clear_flights")), 2)
    return agg.select(
        "Origin", "Dest", "adverse_flights", adverse_pct.alias("adverse_on_time_pct"),
        "clear_flights", clear_pct.alias("clear_on_time_pct"),
        F.round(clear_pct - adverse_pct, 2).alias("on_time_gap_pct"),
    ).orderBy(F.col("on_time_gap_pct").desc_nulls_last(), "Origin", "Dest")


# What a cancellation code stands for: (output column, code).
CANCELLATION_CAUSES = [("by_carrier", "A"), ("by_weather", "B"), ("by_nas", "C"), ("by_security", "D")]


def disruption_report(typed: DataFrame) -> DataFrame:
    """Per carrier and month: scheduled, cancelled and diverted flights, their rates and the causes of cancellation.

    ``typed`` are the raw flights with types, before any is dropped; clean flights hold no disrupted ones. Rows without a valid date are left out.
    """
    cancelled, diverted = F.col("Cancelled") == 1, F.col("Diverted") == 1
    return (
        typed.where(F.col("FlightDate").isNotNull())
        .groupBy(F.col("Reporting_Airline").alias("airline"), F.year("FlightDate").alias("Year"), F.month("FlightDate").alias("Month"))
        .agg(
            rows().alias("scheduled_flights"),
            F.count_if(cancelled).alias("cancelled"),
            F.count_if(diverted).alias("diverted"),
            rate_pct(F.coalesce(cancelled, F.lit(False))).alias("cancellation_rate_pct"),
            rate_pct(F.coalesce(diverted, F.lit(False))).alias("diversion_rate_pct"),
            *(F.count_if(cancelled & (F.col("CancellationCode") == code)).alias(name) for name, code in CANCELLATION_CAUSES),
        )
    )


def like_for_like_carriers(flights: DataFrame) -> DataFrame:
    """Rank carriers by how their on-time rate differs from that of their rivals on the same routes in the same year.

    Flights are counted per carrier, route and year first. The rivals' share of a route is its total less the carrier's own flights, so
    flights are never paired.
    """
    own = flights.groupBy(F.col("Reporting_Airline").alias("airline"), "Origin", "Dest", "Year").agg(
        rows().alias("_n"), F.count_if(on_time()).alias("_ok")
    )
    route = Window.partitionBy("Origin", "Dest", "Year")
    others, others_ok = F.sum("_n").over(route) - F.col("_n"), F.sum("_ok").over(route) - F.col("_ok")
    met = own.withColumns({"_others": others, "_rate": F.try_divide(others_ok * 100.0, others)})
    compared = F.when(F.col("_others") > 0, F.col("_n"))
    actual = F.try_divide(F.sum(F.when(F.col("_others") > 0, F.col("_ok"))) * 100.0, F.sum(compared))
    expected = F.try_divide(F.sum(compared * F.col("_rate")), F.sum(compared))
    rated = met.groupBy("airline").agg(
        F.sum("_n").alias("total_flights"), F.coalesce(F.sum(compared), F.lit(0)).alias("compared_flights"),
        F.round(actual, 2).alias("on_time_rate_pct"), F.round(expected, 2).alias("expected_rate_pct"), F.round(actual - expected, 2).alias("difference_pct"),
    )
    best = Window.orderBy(F.col("difference_pct").desc_nulls_last(), "airline")  # one row a carrier
    return rated.withColumn("fair_rank", F.when(F.col("difference_pct").isNotNull(), F.row_number().over(best)))
