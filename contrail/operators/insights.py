"""Derived views over the carrier, airport and route reports.

These are the rankings, quadrants, searches and lookups a dashboard shows.
Their inputs are report tables with one row per carrier, airport or route,
so every operator works on a small, bounded frame; global means over carriers
are one-row aggregates joined back with a broadcast (never a collect).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.schema import (
    CAUSE_MATRIX_CAUSES,
    CONTIGUOUS_BOX,
    DELAY_BAND_CUTS,
    MONTH_DELAY_CUTS,
    MONTH_LABELS,
    RATE_BAND_CUTS,
    ROUTE_RATE_CUTS,
    WEEKDAY_LABELS,
)

CAUSE_MEANS = [
    "avg_carrier_delay", "avg_weather_delay", "avg_nas_delay", "avg_security_delay", "avg_late_aircraft_delay",
]

# Report values carry two decimals; arithmetic on them is done in exact decimals
# so that half-up rounding of a derived value sees true ties (100 - 77.65 is 22.35,
# not 22.349999...).
REPORT_DECIMAL = "decimal(20,2)"


def dec(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(REPORT_DECIMAL)


def round1(value: Column) -> Column:
    """Half-up rounding to one place of an exact decimal, returned as a double."""
    return F.round(value, 1).cast("double")


def _severity_sum() -> Column:
    total = None
    for c in CAUSE_MEANS:
        term = F.coalesce(dec(c), F.lit(0).cast(REPORT_DECIMAL))
        total = term if total is None else total + term
    return total


# ---------------------------------------------------------------- carriers


def carrier_profile(carriers: DataFrame) -> DataFrame:
    """Per carrier: frequency = 100 - on-time %, severity = sum of cause means (null as 0),
    recovery = mean departure delay - mean arrival delay; each to 1 place."""
    return carriers.select(
        "airline",
        round1(F.lit(100).cast(REPORT_DECIMAL) - dec("on_time_rate_pct")).alias("frequency"),
        round1(_severity_sum()).alias("severity"),
        round1(dec("avg_dep_delay_min") - dec("avg_arr_delay_min")).alias("recovery"),
    )


def carrier_quadrants(profile: DataFrame) -> DataFrame:
    """Quadrant of each carrier against the unweighted mean carrier (means to 1 place; a tie is low)."""
    means = profile.agg(
        round1(F.avg(dec("frequency"))).alias("mean_frequency"),
        round1(F.avg(dec("severity"))).alias("mean_severity"),
    )
    joined = profile.crossJoin(F.broadcast(means))
    hi_f = F.col("frequency") > F.col("mean_frequency")
    hi_s = F.col("severity") > F.col("mean_severity")
    quadrant = (
        F.when(hi_f & hi_s, "Worst")
        .when(hi_f & ~hi_s, "Frequent but Mild")
        .when(~hi_f & hi_s, "Rare but Severe")
        .otherwise("Best")
    )
    return joined.select("airline", "frequency", "severity", "mean_frequency", "mean_severity",
                         quadrant.alias("quadrant"))


def carrier_extremes(carriers: DataFrame, profile: DataFrame) -> DataFrame:
    """Best and worst carrier by on-time rate and by severity; ties go to the smallest code."""
    on_time = carriers.agg(
        F.min_by("airline", F.struct(-F.col("on_time_rate_pct"), F.col("airline"))).alias("best_on_time"),
        F.min_by("airline", F.struct(F.col("on_time_rate_pct"), F.col("airline"))).alias("worst_on_time"),
        round1(F.avg(dec("on_time_rate_pct"))).alias("avg_on_time_rate_pct"),
    )
    severity = profile.agg(
        F.min_by("airline", F.struct(F.col("severity"), F.col("airline"))).alias("least_severe"),
        F.min_by("airline", F.struct(-F.col("severity"), F.col("airline"))).alias("most_severe"),
    )
    return on_time.crossJoin(severity).select(
        "best_on_time", "worst_on_time", "least_severe", "most_severe", "avg_on_time_rate_pct"
    )


def carrier_cause_matrix(carriers: DataFrame) -> DataFrame:
    """Five rows per carrier: mean minutes per cause (1 place, null as 0), most severe carrier first."""
    w = Window.orderBy(F.col("_sev").desc(), F.col("airline"))
    ordered = carriers.select("airline", *CAUSE_MEANS, _severity_sum().alias("_sev")).withColumn(
        "carrier_order", F.row_number().over(w)
    )
    stacked = ", ".join(f"'{label}', {col}" for label, col in CAUSE_MATRIX_CAUSES)
    return (
        ordered.select(
            "airline",
            "carrier_order",
            F.expr(f"stack({len(CAUSE_MATRIX_CAUSES)}, {stacked}) AS (cause, _v)"),
        )
        .select(
            "airline",
            "cause",
            round1(F.coalesce(dec("_v"), F.lit(0).cast(REPORT_DECIMAL))).alias("avg_minutes"),
            F.col("carrier_order").cast("int"),
        )
        .orderBy("carrier_order", "cause")
    )


def carrier_ranking(carriers: DataFrame, k: int = 10) -> DataFrame:
    """Modes 'top' (k best on-time), 'bottom' (k worst, worst first) and 'all', ranked from 1."""
    best = Window.orderBy(F.col("on_time_rate_pct").desc_nulls_last(), "airline")
    worst = Window.orderBy(F.col("on_time_rate_pct").asc_nulls_last(), "airline")
    base = carriers.select("airline", "on_time_rate_pct")
    ranked = base.select(
        "airline", "on_time_rate_pct",
        F.row_number().over(best).alias("_best"),
        F.row_number().over(worst).alias("_worst"),
    )
    top = ranked.where(F.col("_best") <= k).select(F.lit("top").alias("mode"), F.col("_best").alias("rank"),
                                                   "airline", "on_time_rate_pct")
    bottom = ranked.where(F.col("_worst") <= k).select(F.lit("bottom").alias("mode"),
                                                       F.col("_worst").alias("rank"), "airline", "on_time_rate_pct")
    every = ranked.select(F.lit("all").alias("mode"), F.col("_best").alias("rank"), "airline", "on_time_rate_pct")
    return top.unionByName(bottom).unionByName(every).withColumn("rank", F.col("rank").cast("int"))


def attach_carrier_names(carriers: DataFrame, names: DataFrame) -> DataFrame:
    """Display name per carrier, falling back to the code when the name table lacks it."""
    n = names.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    return carriers.join(n, carriers["airline"] == n["_code"], "left").select(
        "airline", F.coalesce(F.col("_name"), F.col("airline")).alias("carrier_name")
    )


# ---------------------------------------------------------------- airports


def airport_summary(airports: DataFrame, min_flights: int = 10_000) -> DataFrame:
    """Count of airports and the unweighted mean arrival delay of those with enough departures (0 if none)."""
    big = F.col("total_departures") >= min_flights
    return airports.agg(
        F.count(F.lit(1)).alias("airport_count"),
        F.coalesce(F.avg(F.when(big, F.col("avg_arr_delay_min"))), F.lit(0.0)).alias("high_volume_avg_arr_delay"),
    )


def attach_coordinates(airports: DataFrame, coords: DataFrame) -> DataFrame:
    """Add ``lat``/``lon`` by exact code; unknown codes get null."""
    c = coords.select(F.col("code").alias("_code"), "lat", "lon")
    return airports.join(c, airports["airport_code"] == c["_code"], "left").drop("_code")


def airport_listing(airports: DataFrame, coords: DataFrame, limit: int = 50, min_flights: int = 10_000) -> DataFrame:
    """High-volume airports in airport-report order (worst departure delay first), first ``limit``, with coordinates."""
    w = Window.orderBy(F.col("avg_dep_delay_min").desc_nulls_last(), "airport_code")
    top = (
        airports.where(F.col("total_departures") >= min_flights)
        .orderBy(F.col("avg_dep_delay_min").desc_nulls_last(), "airport_code")
        .limit(limit)
    )
    return (
        attach_coordinates(top, coords)
        .withColumn("rank", F.row_number().over(w))
        .select("rank", "airport_code", "city", "total_departures", "avg_dep_delay_min", "avg_arr_delay_min",
                "dep_delay_rate_pct", "arr_delay_rate_pct", "lat", "lon")
    )


TOP_AIRPORT_METRICS = ["avg_arr_delay_min", "arr_delay_rate_pct", "avg_dep_delay_min"]


def top_airports(airports: DataFrame, k: int = 5, min_flights: int = 10_000,
                 metrics: Sequence[str] = TOP_AIRPORT_METRICS) -> DataFrame:
    """The ``k`` worst high-volume airports for each metric, ties by code."""
    big = airports.where(F.col("total_departures") >= min_flights)
    stacked = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
    long = big.select("airport_code", F.expr(f"stack({len(metrics)}, {stacked}) AS (metric, value)"))
    w = Window.partitionBy("metric").orderBy(F.col("value").desc_nulls_last(), "airport_code")
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("metric", F.col("rank").cast("int"), "airport_code", "value")
    )


def airports_in_box(airports: DataFrame, coords: DataFrame, box: dict = CONTIGUOUS_BOX) -> DataFrame:
    """Airports strictly inside the longitude/latitude box, busiest first."""
    (lon_lo, lon_hi), (lat_lo, lat_hi) = box["lon"], box["lat"]
    return (
        attach_coordinates(airports, coords)
        .where((F.col("lon") > lon_lo) & (F.col("lon") < lon_hi) & (F.col("lat") > lat_lo) & (F.col("lat") < lat_hi))
        .select("airport_code", "total_departures", "lat", "lon")
        .orderBy(F.col("total_departures").desc(), "airport_code")
    )


def airport_search(airports: DataFrame, text: str) -> DataFrame:
    """Airports whose code or city contains ``text``, ignoring case; empty text keeps all."""
    t = text.lower()
    cond = F.lower(F.col("airport_code")).contains(t) | F.lower(F.coalesce(F.col("city"), F.lit(""))).contains(t)
    out = airports if t == "" else airports.where(cond)
    return out.select("airport_code", "city", "total_departures")


def ranked_page(report: DataFrame, by: str, key: str = "airport_code", page: int = 2, size: int = 20,
                descending: bool = True) -> DataFrame:
    """One page of a report sorted by ``by`` (ties by ``key``), ranked from 1.

    Only ``page * size`` rows are kept by the top-k before ranking.
    """
    order = [F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last(), F.col(key)]
    w = Window.orderBy(*order)
    head = report.orderBy(*order).limit(page * size)
    return (
        head.select(F.row_number().over(w).alias("rank"), F.col(key), F.col(by).cast("double").alias("value"))
        .where(F.col("rank") > (page - 1) * size)
        .select(F.col("rank").cast("int"), key, "value")
    )


def _band(col: str, cuts: Sequence[float]) -> Column:
    c = F.col(col)
    total = None
    for cut in cuts:
        term = (c >= cut).cast("int")
        total = term if total is None else total + term
    return F.when(c.isNotNull(), total)


def severity_bands(airports: DataFrame, delay_cuts: Sequence[float] = DELAY_BAND_CUTS,
                   rate_cuts: Sequence[float] = RATE_BAND_CUTS) -> DataFrame:
    """Bands with inclusive lower bounds: how many delay cuts (3, 8, 15) and rate cuts (20, 30) are reached."""
    return airports.select(
        "airport_code",
        _band("avg_arr_delay_min", delay_cuts).cast("int").alias("delay_band"),
        _band("arr_delay_rate_pct", rate_cuts).cast("int").alias("rate_band"),
    )


def route_month_bands(routes: DataFrame, months: DataFrame, rate_cuts: Sequence[float] = ROUTE_RATE_CUTS,
                      delay_cuts: Sequence[float] = MONTH_DELAY_CUTS) -> DataFrame:
    """Routes banded by on-time rate (a high band is good) and months by mean arrival delay (a high band is bad)."""
    by_route = routes.select(
        F.lit("route").alias("view"), "Origin", "Dest", F.lit(None).cast("int").alias("Month"),
        F.col("on_time_rate_pct").alias("value"), _band("on_time_rate_pct", rate_cuts).cast("int").alias("band"),
    )
    by_month = months.select(
        F.lit("month").alias("view"), F.lit(None).cast("string").alias("Origin"), F.lit(None).cast("string").alias("Dest"), "Month",
        F.col("avg_arr_delay_min").alias("value"), _band("avg_arr_delay_min", delay_cuts).cast("int").alias("band"),
    )
    return by_route.unionByName(by_month)


# ---------------------------------------------------------------- routes


def worst_routes_per_origin(routes: DataFrame, k: int = 10) -> DataFrame:
    """Each origin's ``k`` routes with the highest mean arrival delay (ties by destination).

    ``row_number() <= k`` plans as a per-group limit before the window sort.
    """
    w = Window.partitionBy("Origin").orderBy(F.col("avg_arr_delay_min").desc_nulls_last(), "Dest")
    return (
        routes.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("Origin", F.col("rank").cast("int"), "Dest", "avg_arr_delay_min", "total_flights")
    )


def reverse_route_compare(routes: DataFrame) -> DataFrame:
    """Each route beside its reverse: both directions' mean delays (1 place), on-time difference and the better side."""
    rev = routes.select(
        F.col("Origin").alias("_r_dest"),
        F.col("Dest").alias("_r_origin"),
        F.col("avg_arr_delay_min").alias("_r_arr"),
        F.col("avg_dep_delay_min").alias("_r_dep"),
        F.col("on_time_rate_pct").alias("_r_ot"),
    )
    j = routes.join(rev, (routes["Origin"] == rev["_r_origin"]) & (routes["Dest"] == rev["_r_dest"]), "left")
    diff = F.col("on_time_rate_pct") - F.col("_r_ot")
    return j.select(
        "Origin",
        "Dest",
        round1(dec("avg_arr_delay_min")).alias("out_avg_arr_delay_min"),
        round1(dec("avg_dep_delay_min")).alias("out_avg_dep_delay_min"),
        round1(dec("_r_arr")).alias("ret_avg_arr_delay_min"),
        round1(dec("_r_dep")).alias("ret_avg_dep_delay_min"),
        diff.alias("on_time_diff_pct"),
        F.when(F.col("_r_origin").isNull(), F.lit(None).cast("string"))
        .when(diff > 0, "outbound").otherwise("return").alias("better"),
    )


def airport_codes(routes: DataFrame) -> DataFrame:
    """Sorted distinct airport codes appearing as an origin or a destination."""
    codes = routes.select(F.explode(F.array("Origin", "Dest")).alias("code")).where(F.col("code").isNotNull())
    return codes.distinct().orderBy("code")


def airport_prefix_match(codes: DataFrame, prefix: str, k: int = 8) -> DataFrame:
    """The first ``k`` codes (ascending) that start with the upper-cased prefix; empty prefix gives none."""
    p = prefix.upper()
    hits = codes.where(F.col("code").startswith(p) & F.lit(p != "")).orderBy("code").limit(k)
    w = Window.orderBy("code")
    return hits.select(F.row_number().over(w).cast("int").alias("rank"), "code")


def route_search(routes: DataFrame, text: str) -> DataFrame:
    """Routes whose origin or destination equals the trimmed upper-cased text, or whose label contains it."""
    t = text.strip(" ").upper()
    cond = (F.col("Origin") == t) | (F.col("Dest") == t) | F.col("route").contains(t)
    out = routes if t == "" else routes.where(cond)
    return out.select("Origin", "Dest", "route", "total_flights")


def route_lookup(routes: DataFrame, pairs: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Statistics for requested (Origin, Dest) pairs, with a status per pair.

    Codes are trimmed and upper-cased. Status is 'blank', 'same_airport',
    'unknown' or 'found'. The route report is bounded by the number of routes
    and is joined without a hint, so AQE picks broadcast or shuffle by its
    measured size.
    """
    o = F.upper(F.trim(F.col("Origin")))
    d = F.upper(F.trim(F.col("Dest")))
    req = pairs.select(F.col(id_col), o.alias("Origin"), d.alias("Dest"))
    stats = routes.select(
        F.col("Origin").alias("_o"), F.col("Dest").alias("_d"),
        "total_flights", "avg_arr_delay_min", "avg_dep_delay_min", "on_time_rate_pct",
    )
    j = req.join(stats, (req["Origin"] == stats["_o"]) & (req["Dest"] == stats["_d"]), "left")
    blank = F.col("Origin").isNull() | F.col("Dest").isNull() | (F.col("Origin") == "") | (F.col("Dest") == "")
    status = (
        F.when(blank, "blank")
        .when(F.col("Origin") == F.col("Dest"), "same_airport")
        .when(F.col("_o").isNull(), "unknown")
        .otherwise("found")
    )
    found = status == "found"
    return j.select(
        id_col, "Origin", "Dest", status.alias("status"),
        *[F.when(found, F.col(c)).alias(c) for c in
          ("total_flights", "avg_arr_delay_min", "avg_dep_delay_min", "on_time_rate_pct")],
    )


# ---------------------------------------------------------------- calendar labels


def calendar_labels(monthly: DataFrame, weekday: DataFrame, hourly: DataFrame) -> DataFrame:
    """Human labels for the month, weekday and hour views; hour 24 is dropped."""
    months = F.array(*[F.lit(m) for m in MONTH_LABELS])
    days = F.array(*[F.lit(d) for d in WEEKDAY_LABELS])
    m = monthly.select(F.lit("month").alias("view"), F.col("Month").cast("int").alias("position"),
                       F.element_at(months, F.col("Month")).alias("label"), "total_flights")
    wd = weekday.select(F.lit("weekday").alias("view"), F.col("DayOfWeek").cast("int").alias("position"),
                        F.element_at(days, F.col("DayOfWeek")).alias("label"), "total_flights")
    h = hourly.where(F.col("dep_hour") != 24).select(
        F.lit("hour").alias("view"), F.col("dep_hour").cast("int").alias("position"),
        F.format_string("%02d:00", F.col("dep_hour").cast("int")).alias("label"), "total_flights",
    )
    return m.unionByName(wd).unionByName(h)
