"""Reference SQL (DuckDB dialect) for the cleaning step and the analysis reports.

Each constant is one self-contained query over the raw tables registered as
views under their own names (``flight_records`` and so on). They restate the
cleaning rules and report definitions independently of the Spark code, and
round with exact integer arithmetic, so the tests can compare the two.
Delay minutes and distances are whole numbers in the source files, which is
what makes the integer rounding exact.
"""

from __future__ import annotations


def _int(col: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({col} AS DOUBLE)) AS INTEGER) AS {col}"


def _flt(col: str) -> str:
    return f"TRY_CAST({col} AS FLOAT) AS {col}"


def round_mean(col: str, places: int = 2) -> str:
    """Half-up rounded mean of a whole-number column, in exact integer arithmetic."""
    scale = 10**places
    s = f"CAST(sum({col}) AS HUGEINT)"
    n = f"count({col})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign({s}) * (({2 * scale} * abs({s}) + {n}) // (2 * {n})) "
        f"AS DOUBLE) / {scale} END)"
    )


def round_rate(cond: str, places: int = 2) -> str:
    """Half-up rounded percentage of rows where ``cond`` holds."""
    scale = 10**places
    k = f"count_if({cond})"
    n = "count(*)"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST(({200 * scale} * {k} + {n}) // (2 * {n}) AS DOUBLE) / {scale} END)"


CLEAN_FLIGHTS_BODY = f"""
typed AS (
  SELECT
    CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) AS FlightDate,
    Reporting_Airline, Tail_Number, {_int('Flight_Number_Reporting_Airline')},
    Origin, OriginCityName, Dest, DestCityName,
    {_int('CRSDepTime')}, {_int('DepTime')}, {_flt('DepDelay')}, {_int('CRSArrTime')}, {_int('ArrTime')},
    {_flt('ArrDelay')}, {_int('Cancelled')}, CancellationCode, {_int('Diverted')}, {_flt('Distance')},
    {_flt('CarrierDelay')}, {_flt('WeatherDelay')}, {_flt('NASDelay')}, {_flt('SecurityDelay')},
    {_flt('LateAircraftDelay')}
  FROM flight_records
),
clean_flights AS (
  SELECT *,
    CAST(year(FlightDate) AS INTEGER) AS Year,
    CAST(month(FlightDate) AS INTEGER) AS Month,
    CAST(dayofweek(FlightDate) + 1 AS INTEGER) AS DayOfWeek,
    CAST(CRSDepTime // 100 AS INTEGER) AS DepHour
  FROM typed
  WHERE Cancelled = 0 AND Diverted = 0
    AND FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL AND Origin IS NOT NULL
    AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL
    AND DepDelay IS NOT NULL AND NOT isnan(DepDelay)
    AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)
)
"""

WITH_CLEAN_FLIGHTS = "WITH " + CLEAN_FLIGHTS_BODY

CLEAN_FLIGHTS_SQL = WITH_CLEAN_FLIGHTS + "SELECT * FROM clean_flights"

OVERVIEW_SQL = WITH_CLEAN_FLIGHTS + f"""
SELECT count(*) AS total_flights,
  {round_mean('ArrDelay')} AS avg_arr_delay_min,
  {round_mean('DepDelay')} AS avg_dep_delay_min,
  {round_rate('ArrDelay <= 15')} AS on_time_rate_pct,
  {round_rate('Cancelled = 1')} AS cancellation_rate_pct,
  {round_rate('Diverted = 1')} AS diversion_rate_pct
FROM clean_flights
"""

CARRIER_REPORT_SELECT = f"""
SELECT Reporting_Airline AS airline, count(*) AS total_flights,
  {round_mean('ArrDelay')} AS avg_arr_delay_min,
  {round_mean('DepDelay')} AS avg_dep_delay_min,
  {round_rate('ArrDelay <= 15')} AS on_time_rate_pct,
  {round_mean('CarrierDelay')} AS avg_carrier_delay,
  {round_mean('WeatherDelay')} AS avg_weather_delay,
  {round_mean('NASDelay')} AS avg_nas_delay,
  {round_mean('SecurityDelay')} AS avg_security_delay,
  {round_mean('LateAircraftDelay')} AS avg_late_aircraft_delay
FROM clean_flights GROUP BY Reporting_Airline
"""

CARRIER_REPORT_SQL = WITH_CLEAN_FLIGHTS + CARRIER_REPORT_SELECT + "ORDER BY on_time_rate_pct DESC, airline"

AIRPORT_REPORT_SELECT = f"""
SELECT Origin AS airport_code, min(OriginCityName) AS city, count(*) AS total_departures,
  {round_mean('DepDelay')} AS avg_dep_delay_min,
  {round_mean('ArrDelay')} AS avg_arr_delay_min,
  {round_rate('DepDelay > 15')} AS dep_delay_rate_pct,
  {round_rate('ArrDelay > 15')} AS arr_delay_rate_pct
FROM clean_flights GROUP BY Origin
"""

AIRPORT_REPORT_SQL = WITH_CLEAN_FLIGHTS + AIRPORT_REPORT_SELECT + "ORDER BY avg_dep_delay_min DESC, airport_code"

MONTHLY_REPORT_SQL = WITH_CLEAN_FLIGHTS + f"""
SELECT Month, count(*) AS total_flights, {round_mean('ArrDelay')} AS avg_arr_delay_min,
  {round_rate('ArrDelay <= 15')} AS on_time_rate_pct
FROM clean_flights GROUP BY Month ORDER BY Month
"""

WEEKDAY_REPORT_SQL = WITH_CLEAN_FLIGHTS + f"""
SELECT DayOfWeek, count(*) AS total_flights, {round_mean('ArrDelay')} AS avg_arr_delay_min,
  {round_rate('ArrDelay <= 15')} AS on_time_rate_pct
FROM clean_flights GROUP BY DayOfWeek ORDER BY DayOfWeek
"""

HOURLY_REPORT_SQL = WITH_CLEAN_FLIGHTS + f"""
SELECT CAST(floor(CRSDepTime / 100) AS BIGINT) AS dep_hour, count(*) AS total_flights,
  {round_mean('DepDelay')} AS avg_dep_delay_min, {round_mean('ArrDelay')} AS avg_arr_delay_min
FROM clean_flights WHERE CRSDepTime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

_CAUSES = [
    ("Carrier", "CarrierDelay"), ("Weather", "WeatherDelay"), ("Nas", "NASDelay"),
    ("Security", "SecurityDelay"), ("Late Aircraft", "LateAircraftDelay"),
]

CAUSE_ATTRIBUTION_SQL = WITH_CLEAN_FLIGHTS + """,
sums AS (
  SELECT """ + ",\n    ".join(
    f"CAST(coalesce(round(sum({col})), 0) AS BIGINT) AS c{i}" for i, (_, col) in enumerate(_CAUSES)
) + """
  FROM clean_flights WHERE ArrDelay > 0
),
causes AS (
  """ + "\n  UNION ALL ".join(f"SELECT '{label}' AS cause, c{i} AS total_min, c0 + c1 + c2 + c3 + c4 AS total FROM sums"
                           for i, (label, _) in enumerate(_CAUSES)) + """
)
SELECT cause, total_min,
  CASE WHEN total = 0 THEN 0.0 ELSE CAST((20000 * total_min + total) // (2 * total) AS DOUBLE) / 100 END AS share_pct,
  total AS total_delay_minutes
FROM causes ORDER BY share_pct DESC, total_min DESC, cause
"""

_RIPPLE = """count(*) AS delayed_flights{extra},
  CASE WHEN count(*) = 0 THEN NULL
       ELSE CAST((20000 * count_if(LateAircraftDelay > 0) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
    AS propagation_rate_pct,
  {recovery} AS avg_recovery_min"""

_RECOVERY = round_mean("CASE WHEN LateAircraftDelay > 0 THEN DepDelay - ArrDelay END")

RIPPLE_OVERALL_SQL = WITH_CLEAN_FLIGHTS + "SELECT " + _RIPPLE.format(
    extra=",\n  count_if(LateAircraftDelay > 0) AS ripple_flights", recovery=_RECOVERY
) + "\nFROM clean_flights WHERE ArrDelay > 0"

RIPPLE_BY_CARRIER_SQL = WITH_CLEAN_FLIGHTS + "SELECT Reporting_Airline AS airline, " + _RIPPLE.format(
    extra="", recovery=_RECOVERY
) + "\nFROM clean_flights WHERE ArrDelay > 0 GROUP BY Reporting_Airline ORDER BY propagation_rate_pct DESC, airline"

ROUTE_REPORT_SELECT = f"""
SELECT Origin, Dest, Origin || '-' || Dest AS route, count(*) AS total_flights,
  {round_mean('ArrDelay')} AS avg_arr_delay_min,
  {round_mean('DepDelay')} AS avg_dep_delay_min,
  {round_rate('ArrDelay <= 15')} AS on_time_rate_pct,
  {round_mean('Distance', 1)} AS avg_distance_miles
FROM clean_flights GROUP BY Origin, Dest
"""

ROUTE_REPORT_SQL = WITH_CLEAN_FLIGHTS + ROUTE_REPORT_SELECT + "ORDER BY total_flights DESC, Origin, Dest"

TOP_DELAYED_ORIGINS_SQL = WITH_CLEAN_FLIGHTS + f"""
SELECT Origin, {round_mean('ArrDelay')} AS avg_arr_delay_min
FROM clean_flights GROUP BY Origin ORDER BY avg_arr_delay_min DESC, Origin LIMIT 20
"""

YEARLY_CARRIER_TREND_SQL = WITH_CLEAN_FLIGHTS + f"""
SELECT Year, Reporting_Airline AS airline, count(*) AS total_flights,
  {round_mean('ArrDelay')} AS avg_arr_delay_min, {round_rate('ArrDelay <= 15')} AS on_time_rate_pct
FROM clean_flights GROUP BY Year, Reporting_Airline ORDER BY Year, airline
"""

MONTHLY_TREND_SQL = WITH_CLEAN_FLIGHTS + f"""
SELECT Year, Month, count(*) AS total_flights,
  {round_mean('ArrDelay')} AS avg_arr_delay_min, {round_mean('DepDelay')} AS avg_dep_delay_min,
  {round_rate('ArrDelay <= 15')} AS on_time_rate_pct
FROM clean_flights GROUP BY Year, Month ORDER BY Year, Month
"""

CAUSE_TREND_BY_CARRIER_SQL = WITH_CLEAN_FLIGHTS + """,
sums AS (
  SELECT Reporting_Airline AS airline, Year, """ + ",\n    ".join(
    f"CAST(coalesce(round(sum({col})), 0) AS BIGINT) AS c{i}" for i, (_, col) in enumerate(_CAUSES)
) + """
  FROM clean_flights WHERE ArrDelay > 0 GROUP BY Reporting_Airline, Year
),
causes AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT airline, Year, '{label}' AS cause, c{i} AS total_min, c0 + c1 + c2 + c3 + c4 AS total FROM sums"
    for i, (label, _) in enumerate(_CAUSES)) + """
)
SELECT airline, Year, cause, total_min,
  CASE WHEN total = 0 THEN 0.0 ELSE CAST((20000 * total_min + total) // (2 * total) AS DOUBLE) / 100 END AS share_pct
FROM causes ORDER BY airline, Year, share_pct DESC, cause
"""
