"""Feature pipeline jobs: cleaning with write-back, UTC alignment, weather, ripple, history.

``feature_table`` chains everything into the 57-column table, one row per
clean flight: the 27 clean columns, 4 time-zone, 8 weather, 4 flag, 7 ripple
and 7 history columns.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import history, quality, reports, ripple, weather
from contrail.operators.cleaning import clean_flights as clean_flight_rows
from contrail.operators.cleaning import clean_weather as clean_weather_rows
from contrail.operators.cleaning import parsed_weather, typed_flights
from contrail.plans import inputs
from contrail.schema import (
    CLEAN_FLIGHT_COLUMNS,
    CLEAN_WEATHER_COLUMNS,
    HISTORY_COLUMNS,
    HOURLY_MEANS,
    RIPPLE_COLUMNS,
    TIMEZONE_COLUMNS,
    WEATHER_FLAG_COLUMNS,
)
from contrail.sources import dimensions as dims
from contrail.sources.sinks import RunFolder, work_root
from contrail.sources.tables import csv_scan, csv_scan_commented, read_table
from contrail.sources.versions import VersionedTable

# ---------------------------------------------------------------- pipelines


def hourly_weather(spark: SparkSession, data_dir: str, table: str = "weather_obs") -> DataFrame:
    return weather.weather_hourly(inputs.weather(spark, data_dir, table))


def with_weather(spark: SparkSession, data_dir: str, table: str = "weather_obs") -> DataFrame:
    """The 43-column frame: clean flights with UTC alignment, hourly weather (from the reports in ``table``) and flags."""
    zones = inputs.zones(spark, data_dir)
    return weather.flights_with_weather(inputs.flights(spark, data_dir), zones, hourly_weather(spark, data_dir, table))


FEATURE_COLUMNS = (
    CLEAN_FLIGHT_COLUMNS + TIMEZONE_COLUMNS + [n for n, _ in HOURLY_MEANS] + ["weather_codes"]
    + WEATHER_FLAG_COLUMNS + RIPPLE_COLUMNS + HISTORY_COLUMNS
)


def stored_histories(flights: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Route, carrier and origin history, for which the flights are read once: their sums are written at once."""
    sums = history.route_carrier_sums(flights)
    path = RunFolder(flights.sparkSession, "history").write(sums, "route_carrier_sums")
    return history.histories(flights.sparkSession.read.schema(sums.schema).parquet(path))


def legs(flights: DataFrame, *more: str) -> DataFrame:
    """Rotations of the flights for reports: only the columns of the legs, and ``more``."""
    return ripple.ripple_features(flights.select(*ripple.LEG_COLUMNS, *more))


def build_feature_table(flights: DataFrame, zones: DataFrame, hourly: DataFrame, with_prior: bool = False) -> DataFrame:
    """The 57-column feature table (58 with ``cumulative_delay_prior``), one row per clean flight.

    Flights are shuffled once, by date and with their 27 clean columns: rotations lie within a date, and the weather is joined by date as well.
    Rows come in an order in which the years are mixed, so the first rows of a stored table show all of them.
    """
    day = {"_day": ripple.mixed_day()}
    rippled = ripple.ripple_features(flights.withColumns(day).repartition("_day"), with_prior=with_prior, day="_day")
    days = weather.weather_by_day(weather.departure_utc(flights, zones), hourly).withColumns(day)
    enriched = weather.flights_with_weather(rippled, zones, days, partial(weather.attach_weather_by_day, day="_day"))
    out = history.attach_history(enriched, *stored_histories(flights))
    return out.select(*FEATURE_COLUMNS, *(["cumulative_delay_prior"] if with_prior else []))


def features(spark: SparkSession, data_dir: str, with_prior: bool = False, table: str = "weather_obs") -> DataFrame:
    zones = inputs.zones(spark, data_dir)
    return build_feature_table(inputs.flights(spark, data_dir), zones, hourly_weather(spark, data_dir, table), with_prior)


# ---------------------------------------------------------------- cleaning jobs with write-back


def flight_stages():
    typed_ok = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
    required = F.lit(True)
    for c in ("FlightDate", "Reporting_Airline", "Origin", "Dest", "CRSDepTime"):
        required = required & F.col(c).isNotNull()
    for c in ("DepDelay", "ArrDelay"):
        required = required & F.col(c).isNotNull() & ~F.isnan(c)
    return [("read", F.lit(True)), ("completed", typed_ok), ("required", required)]


def weather_stages():
    valid = (
        F.col("obs_time").isNotNull()
        & F.col("iata_code").isNotNull()
        & F.col("obs_date").between(F.lit("2019-01-01").cast("date"), F.lit("2024-12-31").cast("date"))
    )
    return [("read", F.lit(True)), ("valid", valid)]


def clean_table(spark: SparkSession, source: str, name: str) -> VersionedTable:
    """Where the clean table ``name`` of the input folder ``source`` is kept, unless a caller has a place for it."""
    return VersionedTable(spark, f"{work_root(spark)}/contrail/tables/{hashlib.sha1(source.encode()).hexdigest()[:12]}/{name}")


def write_clean_flights(raw: DataFrame, table: VersionedTable, deal: bool = True) -> DataFrame:
    """Clean the raw flights, replace ``table`` with them and return them as read back. Flights read from monthly files need no ``deal`` by month.

    Written with the table: rows left after each filter (``funnel``), nulls per column (``nulls``) and its size as read back (``size``).
    """
    return table.replace(clean_flight_rows(raw), {
        "funnel": lambda stored: quality.filter_funnel(typed_flights(raw), flight_stages()),
        "nulls": lambda stored: quality.null_profile(stored, "flights", CLEAN_FLIGHT_COLUMNS),
        "size": lambda stored: quality.table_size(stored, "flights_clean"),
    }, deal=deal).select(*CLEAN_FLIGHT_COLUMNS)


def write_flights_by_file(raw: DataFrame, table: VersionedTable) -> DataFrame:
    """As :func:`write_clean_flights`, and the table also keeps the ``source_file`` of every flight, so that reissued files can be taken in."""
    return table.replace(clean_flight_rows(raw, "source_file"), {
        "funnel": lambda stored: quality.filter_funnel(typed_flights(raw), flight_stages()),
        "size": lambda stored: quality.table_size(stored.drop("source_file"), "flights_clean"),
    }).select(*CLEAN_FLIGHT_COLUMNS)


def take_in_reissued_files(reissued: DataFrame, table: VersionedTable) -> DataFrame:
    """Replace the flights of files that were issued anew, and return the flights per month before and after.

    ``reissued`` holds the raw records of whole files, ``table`` clean flights with their ``source_file``. All that a file gave before is
    replaced, whatever month it flew in. Only months that lose or gain such flights are written (``rewritten``); the others
    keep their files. Readers see the old table until the new one is complete. A file without any record names itself nowhere and is left as it was.
    """
    old, files = table.read(), reissued.select("source_file").distinct()
    new = clean_flight_rows(reissued, "source_file")
    months = old.join(files, "source_file", "left_semi").select("Year", "Month").union(new.select("Year", "Month")).distinct()
    touched = {(r["Year"], r["Month"]) for r in months.collect()}  # as many as the table has months
    keep = [folder for (year, month), folders in table.partitions().items() if (int(year), int(month)) not in touched for folder in folders]
    here = F.struct("Year", "Month").isin([F.struct(F.lit(y).alias("Year"), F.lit(m).alias("Month")) for y, m in sorted(touched)])
    others = old.where(here).join(files, "source_file", "left_anti").select(*old.columns)
    now = table.replace(others.unionByName(new), {
        "funnel": lambda stored: quality.filter_funnel(typed_flights(reissued), flight_stages()),
        "size": lambda stored: quality.table_size(old.where(~here).unionByName(stored).drop("source_file"), "flights_clean"),
    }, keep)
    counts = old.select("Year", "Month", F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(
        now.select("Year", "Month", F.lit(0).alias("before"), F.lit(1).alias("after"))
    )
    return counts.groupBy("Year", "Month").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.first(here).alias("rewritten")
    )


def write_clean_weather(raw: DataFrame, airports: DataFrame, table: VersionedTable) -> DataFrame:
    """Clean the raw reports, replace ``table`` with them and return them as read back.

    Written with the table: times that failed to parse (``unparsed``), reports of stations with metadata (``stations``) and its size as read back (``size``).
    """
    known = F.col("airport_name").isNotNull()
    return table.replace(clean_weather_rows(raw, airports), {
        "unparsed": lambda stored: quality.parse_failure_rate(parsed_weather(raw), "obs_time"),
        "stations": lambda stored: quality.join_match_rate(stored, known, F.lit(True), subset_name="stations"),
        "size": lambda stored: quality.table_size(stored, "weather_clean"),
    }).select(*CLEAN_WEATHER_COLUMNS)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flight table as written and read back (27 columns)."""
    return write_clean_flights(inputs.raw_flights(spark, data_dir), clean_table(spark, data_dir, "flights_clean"))


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weather table as written and read back (17 columns)."""
    table = clean_table(spark, data_dir, "weather_clean")
    return write_clean_weather(inputs.raw_weather(spark, data_dir), inputs.airports(spark, data_dir), table)


def clean_flights_from_csv(spark: SparkSession, csv_folder: str, table: VersionedTable | None = None) -> DataFrame:
    """Clean flight table from a folder of monthly CSV files, as written and read back."""
    return write_clean_flights(csv_scan(spark, csv_folder), table or clean_table(spark, csv_folder, "flights_clean"), deal=False)


def clean_weather_from_csv(spark: SparkSession, csv_folder: str, airports: DataFrame, table: VersionedTable | None = None) -> DataFrame:
    """Clean weather table from a folder of CSV files with comment lines above their headers, as written and read back."""
    return write_clean_weather(csv_scan_commented(spark, csv_folder), airports, table or clean_table(spark, csv_folder, "weather_clean"))


def verify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean flight, clean weather and feature tables, then report their sizes as read back."""
    run = RunFolder(spark, "verify")
    flights, reports_ = (VersionedTable(spark, run.table_path(n)) for n in ("flights_clean", "weather_clean"))
    features_ = VersionedTable(spark, run.table_path("features"), by=())  # as the rotations leave its wide rows, which saves a shuffle
    clean = write_clean_flights(inputs.raw_flights(spark, data_dir), flights)
    hourly = weather.weather_hourly(write_clean_weather(inputs.raw_weather(spark, data_dir), inputs.airports(spark, data_dir), reports_))
    features_.replace(build_feature_table(clean, inputs.zones(spark, data_dir), hourly), {"size": lambda stored: quality.table_size(stored, "features")})
    return flights.report("size").unionByName(reports_.report("size")).unionByName(features_.report("size"))


# ---------------------------------------------------------------- dimension jobs


def clean_airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.airport_dim(read_table(spark, data_dir, "airport_list"))


def load_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.routes(spark, data_dir)


def hub_timezone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.zones(spark, data_dir)


# ---------------------------------------------------------------- feature jobs


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_weather(spark, data_dir)


def departure_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = inputs.zones(spark, data_dir)
    return weather.departure_utc(inputs.flights(spark, data_dir), zones)


def flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    zones, hourly = inputs.zones(spark, data_dir), hourly_weather(spark, data_dir)
    return weather.flights_with_weather(inputs.flights(spark, data_dir), zones, hourly, weather.attach_hub_weather)


def ripple_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ripple.ripple_features(inputs.flights(spark, data_dir))


def cumulative_delay_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return ripple.cumulative_delay_prior(inputs.flights(spark, data_dir))


def rotation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return ripple.rotation_trace(legs(inputs.flights(spark, data_dir)))


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.route_history(inputs.flights(spark, data_dir))


def carrier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.carrier_history(inputs.flights(spark, data_dir))


def origin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.origin_history(inputs.flights(spark, data_dir))


def attach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = inputs.flights(spark, data_dir)
    return history.attach_history(flights, *stored_histories(flights))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feature_coverage(legs(with_weather(spark, data_dir), "has_weather_data"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 57-column feature table."""
    return features(spark, data_dir)


def hub_weather_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flights that found weather in their hour. Hub reports cover nearly every hour with departures, so a low share of hub flights points to wrong time zones."""
    fw = with_weather(spark, data_dir, "hub_weather")
    return quality.join_match_rate(fw, F.col("has_weather_data") == 1, F.col("origin_tz").isNotNull())


def weather_condition_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weather_condition_delay_report(with_weather(spark, data_dir))


def delay_by_flight_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_flight_leg(legs(inputs.flights(spark, data_dir)))


# ---------------------------------------------------------------- quality jobs


def flight_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filter_funnel(typed_flights(inputs.raw_flights(spark, data_dir)), flight_stages())


def weather_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filter_funnel(parsed_weather(inputs.raw_weather(spark, data_dir)), weather_stages())


def weather_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_failure_rate(parsed_weather(inputs.raw_weather(spark, data_dir)), "obs_time")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(inputs.flights(spark, data_dir), "flights").unionByName(
        quality.null_profile(inputs.weather(spark, data_dir), "weather")
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_range(inputs.flights(spark, data_dir), "FlightDate", "flights").unionByName(
        quality.date_range(inputs.weather(spark, data_dir), "obs_date", "weather")
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_counts(inputs.flights(spark, data_dir), "Reporting_Airline", 10, "flights").unionByName(
        quality.value_counts(inputs.weather(spark, data_dir), "iata_code", 30, "weather")
    )


def rotation_delay_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rotation_delay_growth(legs(inputs.flights(spark, data_dir)))


def route_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_weather_sensitivity(with_weather(spark, data_dir))


def carrier_turnaround_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_turnaround_recovery(legs(inputs.flights(spark, data_dir)))
