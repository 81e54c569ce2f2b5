"""Reference SQL (DuckDB dialect) for the dashboard jobs.

Derived values of two-place report numbers are computed on DECIMAL(20,2)
so half-up rounding sees exact ties, as in the Spark operators.
"""

from __future__ import annotations

from contrail.plans.analysis_sql import (
    AIRPORT_REPORT_SELECT,
    CARRIER_REPORT_SELECT,
    CLEAN_FLIGHTS_BODY,
    ROUTE_REPORT_SELECT,
    round_mean,
    round_rate,
)

D = "DECIMAL(20,2)"


def r1(expr: str) -> str:
    return f"CAST(round({expr}, 1) AS DOUBLE)"


def d(col: str) -> str:
    return f"CAST({col} AS {D})"


_SEV = " + ".join(f"coalesce({d(c)}, 0)" for c in (
    "avg_carrier_delay", "avg_weather_delay", "avg_nas_delay", "avg_security_delay", "avg_late_aircraft_delay"))

WITH_REPORTS = (
    "WITH " + CLEAN_FLIGHTS_BODY
    + ", carrier_report AS (" + CARRIER_REPORT_SELECT + ")"
    + ", airport_report AS (" + AIRPORT_REPORT_SELECT + ")"
    + ", route_report AS (" + ROUTE_REPORT_SELECT + ")"
)

_PROFILE = f""", carrier_profile AS (
  SELECT airline, {r1(f"100 - {d('on_time_rate_pct')}")} AS frequency, {r1(_SEV)} AS severity,
    {r1(f"{d('avg_dep_delay_min')} - {d('avg_arr_delay_min')}")} AS recovery
  FROM carrier_report
)
"""

CARRIER_PROFILE_SQL = WITH_REPORTS + _PROFILE + "SELECT * FROM carrier_profile"


def _mean1(col: str) -> str:
    """Half-up mean to one place of a one-place column, in integers."""
    s = f"CAST(round(sum({col}) * 10) AS HUGEINT)"
    n = "count(*)"
    return f"CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 10"


def _mean_of_2place_to_1(col: str) -> str:
    s = f"CAST(round(sum({col}) * 100) AS HUGEINT)"
    n = "count(*)"
    return f"CAST(sign({s}) * ((2 * abs({s}) + 10 * {n}) // (20 * {n})) AS DOUBLE) / 10"


CARRIER_QUADRANTS_SQL = WITH_REPORTS + _PROFILE + f""",
m AS (SELECT {_mean1('frequency')} AS mean_frequency, {_mean1('severity')} AS mean_severity FROM carrier_profile)
SELECT airline, frequency, severity, mean_frequency, mean_severity,
  CASE WHEN frequency > mean_frequency AND severity > mean_severity THEN 'Worst'
       WHEN frequency > mean_frequency THEN 'Frequent but Mild'
       WHEN severity > mean_severity THEN 'Rare but Severe'
       ELSE 'Best' END AS quadrant
FROM carrier_profile, m
"""

CARRIER_EXTREMES_SQL = WITH_REPORTS + _PROFILE + f"""
SELECT
  (SELECT airline FROM carrier_report ORDER BY on_time_rate_pct DESC, airline LIMIT 1) AS best_on_time,
  (SELECT airline FROM carrier_report ORDER BY on_time_rate_pct ASC, airline LIMIT 1) AS worst_on_time,
  (SELECT airline FROM carrier_profile ORDER BY severity ASC, airline LIMIT 1) AS least_severe,
  (SELECT airline FROM carrier_profile ORDER BY severity DESC, airline LIMIT 1) AS most_severe,
  (SELECT {_mean_of_2place_to_1('on_time_rate_pct')} FROM carrier_report) AS avg_on_time_rate_pct
"""

_MATRIX = [("Carrier", "avg_carrier_delay"), ("Late Aircraft", "avg_late_aircraft_delay"), ("NAS", "avg_nas_delay"),
           ("Weather", "avg_weather_delay"), ("Security", "avg_security_delay")]

CARRIER_CAUSE_MATRIX_SQL = WITH_REPORTS + f""",
o AS (SELECT *, CAST(row_number() OVER (ORDER BY {_SEV} DESC, airline) AS INTEGER) AS carrier_order FROM carrier_report)
""" + "\nUNION ALL ".join(
    f"SELECT airline, '{label}' AS cause, {r1(f'coalesce({d(col)}, 0)')} AS avg_minutes, carrier_order FROM o"
    for label, col in _MATRIX
)

CARRIER_RANKING_SQL = WITH_REPORTS + """,
r AS (
  SELECT airline, on_time_rate_pct,
    CAST(row_number() OVER (ORDER BY on_time_rate_pct DESC, airline) AS INTEGER) AS best,
    CAST(row_number() OVER (ORDER BY on_time_rate_pct ASC, airline) AS INTEGER) AS worst
  FROM carrier_report
)
SELECT 'top' AS mode, best AS rank, airline, on_time_rate_pct FROM r WHERE best <= 10
UNION ALL SELECT 'bottom', worst, airline, on_time_rate_pct FROM r WHERE worst <= 10
UNION ALL SELECT 'all', best, airline, on_time_rate_pct FROM r
"""

ATTACH_CARRIER_NAMES_SQL = WITH_REPORTS + """
SELECT c.airline, coalesce(n.name, c.airline) AS carrier_name
FROM carrier_report c LEFT JOIN carrier_names n ON c.airline = n.code
"""

AIRPORT_SUMMARY_SQL = WITH_REPORTS + """
SELECT count(*) AS airport_count,
  coalesce(avg(CASE WHEN total_departures >= 10000 THEN avg_arr_delay_min END), 0.0) AS high_volume_avg_arr_delay
FROM airport_report
"""

_COORDS = "(SELECT code, coords.lat AS lat, coords.lon AS lon FROM airport_coords)"

AIRPORT_LISTING_SQL = WITH_REPORTS + f"""
SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay_min DESC, airport_code) AS INTEGER) AS rank,
  airport_code, city, total_departures, avg_dep_delay_min, avg_arr_delay_min, dep_delay_rate_pct,
  arr_delay_rate_pct, c.lat, c.lon
FROM (SELECT * FROM airport_report WHERE total_departures >= 10000
      ORDER BY avg_dep_delay_min DESC, airport_code LIMIT 50) a
LEFT JOIN {_COORDS} c ON a.airport_code = c.code
"""

TOP_AIRPORTS_SQL = WITH_REPORTS + """,
long AS (
  SELECT airport_code, 'avg_arr_delay_min' AS metric, avg_arr_delay_min AS value FROM airport_report WHERE total_departures >= 10000
  UNION ALL SELECT airport_code, 'arr_delay_rate_pct', arr_delay_rate_pct FROM airport_report WHERE total_departures >= 10000
  UNION ALL SELECT airport_code, 'avg_dep_delay_min', avg_dep_delay_min FROM airport_report WHERE total_departures >= 10000
)
SELECT metric, rank, airport_code, value FROM (
  SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC, airport_code) AS INTEGER) AS rank,
    airport_code, value FROM long
) WHERE rank <= 5
"""

AIRPORTS_IN_BOX_SQL = WITH_REPORTS + f"""
SELECT airport_code, total_departures, c.lat, c.lon
FROM airport_report a JOIN {_COORDS} c ON a.airport_code = c.code
WHERE c.lon > -128 AND c.lon < -65 AND c.lat > 24 AND c.lat < 50
ORDER BY total_departures DESC, airport_code
"""

AIRPORT_SEARCH_SQL = WITH_REPORTS + """
SELECT airport_code, city, total_departures FROM airport_report
WHERE contains(lower(airport_code), 'ville') OR contains(lower(coalesce(city, '')), 'ville')
"""

ATTACH_COORDINATES_SQL = WITH_REPORTS + f"""
SELECT airport_code, total_departures, c.lat, c.lon
FROM airport_report a LEFT JOIN {_COORDS} c ON a.airport_code = c.code
"""

RANKED_PAGE_SQL = WITH_REPORTS + """
SELECT rank, airport_code, value FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_departures DESC, airport_code) AS INTEGER) AS rank,
    airport_code, CAST(total_departures AS DOUBLE) AS value FROM airport_report
) WHERE rank > 20 AND rank <= 40
"""

SEVERITY_BANDS_SQL = WITH_REPORTS + """
SELECT airport_code,
  CASE WHEN avg_arr_delay_min IS NULL THEN NULL ELSE
    CAST((avg_arr_delay_min >= 3) AS INTEGER) + CAST((avg_arr_delay_min >= 8) AS INTEGER)
    + CAST((avg_arr_delay_min >= 15) AS INTEGER) END AS delay_band,
  CASE WHEN arr_delay_rate_pct IS NULL THEN NULL ELSE
    CAST((arr_delay_rate_pct >= 20) AS INTEGER) + CAST((arr_delay_rate_pct >= 30) AS INTEGER) END AS rate_band
FROM airport_report
"""

ROUTE_MONTH_BANDS_SQL = WITH_REPORTS + f"""
SELECT 'route' AS view, Origin, Dest, CAST(NULL AS INTEGER) AS Month, on_time_rate_pct AS value,
  CASE WHEN on_time_rate_pct >= 85 THEN 2 WHEN on_time_rate_pct >= 80 THEN 1 ELSE 0 END AS band FROM route_report
UNION ALL
SELECT 'month', NULL, NULL, Month, value, CASE WHEN value >= 8 THEN 2 WHEN value >= 4 THEN 1 ELSE 0 END
FROM (SELECT Month, {round_mean('ArrDelay')} AS value FROM clean_flights GROUP BY Month)
"""

WORST_ROUTES_PER_ORIGIN_SQL = WITH_REPORTS + """
SELECT Origin, rank, Dest, avg_arr_delay_min, total_flights FROM (
  SELECT Origin, CAST(row_number() OVER (PARTITION BY Origin ORDER BY avg_arr_delay_min DESC, Dest) AS INTEGER) AS rank,
    Dest, avg_arr_delay_min, total_flights FROM route_report
) WHERE rank <= 10
"""

REVERSE_ROUTE_COMPARE_SQL = WITH_REPORTS + f"""
SELECT a.Origin, a.Dest,
  {r1(d('a.avg_arr_delay_min'))} AS out_avg_arr_delay_min, {r1(d('a.avg_dep_delay_min'))} AS out_avg_dep_delay_min,
  {r1(d('b.avg_arr_delay_min'))} AS ret_avg_arr_delay_min, {r1(d('b.avg_dep_delay_min'))} AS ret_avg_dep_delay_min,
  a.on_time_rate_pct - b.on_time_rate_pct AS on_time_diff_pct,
  CASE WHEN b.Origin IS NULL THEN NULL WHEN a.on_time_rate_pct - b.on_time_rate_pct > 0 THEN 'outbound'
       ELSE 'return' END AS better
FROM route_report a LEFT JOIN route_report b ON a.Origin = b.Dest AND a.Dest = b.Origin
"""

_CODES = "(SELECT DISTINCT code FROM (SELECT Origin AS code FROM route_report UNION ALL SELECT Dest FROM route_report) WHERE code IS NOT NULL)"

AIRPORT_CODES_SQL = WITH_REPORTS + f"SELECT code FROM {_CODES} ORDER BY code"

AIRPORT_PREFIX_MATCH_SQL = WITH_REPORTS + f"""
SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS rank, code
FROM (SELECT code FROM {_CODES} WHERE starts_with(code, 'B') ORDER BY code LIMIT 8)
"""

ROUTE_SEARCH_SQL = WITH_REPORTS + """
SELECT Origin, Dest, route, total_flights FROM route_report
WHERE Origin = 'LYR' OR Dest = 'LYR' OR contains(route, 'LYR')
"""

ROUTE_LOOKUP_SQL = WITH_REPORTS + """,
q AS (SELECT request_id, upper(trim(Origin, ' ')) AS Origin, upper(trim(Dest, ' ')) AS Dest FROM delay_requests),
j AS (
  SELECT q.*, r.Origin AS ro, r.total_flights, r.avg_arr_delay_min, r.avg_dep_delay_min, r.on_time_rate_pct
  FROM q LEFT JOIN route_report r ON q.Origin = r.Origin AND q.Dest = r.Dest
),
s AS (
  SELECT *, CASE WHEN Origin IS NULL OR Dest IS NULL OR Origin = '' OR Dest = '' THEN 'blank'
                 WHEN Origin = Dest THEN 'same_airport' WHEN ro IS NULL THEN 'unknown' ELSE 'found' END AS status
  FROM j
)
SELECT request_id, Origin, Dest, status,
  CASE WHEN status = 'found' THEN total_flights END AS total_flights,
  CASE WHEN status = 'found' THEN avg_arr_delay_min END AS avg_arr_delay_min,
  CASE WHEN status = 'found' THEN avg_dep_delay_min END AS avg_dep_delay_min,
  CASE WHEN status = 'found' THEN on_time_rate_pct END AS on_time_rate_pct
FROM s
"""

CALENDAR_LABELS_SQL = "WITH " + CLEAN_FLIGHTS_BODY + """
SELECT 'month' AS view, Month AS position,
  ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][Month] AS label, count(*) AS total_flights
FROM clean_flights GROUP BY Month
UNION ALL
SELECT 'weekday', DayOfWeek, ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][DayOfWeek], count(*)
FROM clean_flights GROUP BY DayOfWeek
UNION ALL
SELECT 'hour', CAST(CRSDepTime // 100 AS INTEGER), lpad(CAST(CRSDepTime // 100 AS VARCHAR), 2, '0') || ':00', count(*)
FROM clean_flights WHERE CRSDepTime // 100 <> 24 GROUP BY CRSDepTime // 100
"""

ORACLES: dict[str, str] = {
    "carrier_profile": CARRIER_PROFILE_SQL,
    "carrier_quadrants": CARRIER_QUADRANTS_SQL,
    "carrier_extremes": CARRIER_EXTREMES_SQL,
    "carrier_cause_matrix": CARRIER_CAUSE_MATRIX_SQL,
    "carrier_ranking": CARRIER_RANKING_SQL,
    "attach_carrier_names": ATTACH_CARRIER_NAMES_SQL,
    "airport_summary": AIRPORT_SUMMARY_SQL,
    "airport_listing": AIRPORT_LISTING_SQL,
    "top_airports": TOP_AIRPORTS_SQL,
    "airports_in_box": AIRPORTS_IN_BOX_SQL,
    "airport_search": AIRPORT_SEARCH_SQL,
    "attach_coordinates": ATTACH_COORDINATES_SQL,
    "ranked_page": RANKED_PAGE_SQL,
    "severity_bands": SEVERITY_BANDS_SQL,
    "route_month_bands": ROUTE_MONTH_BANDS_SQL,
    "worst_routes_per_origin": WORST_ROUTES_PER_ORIGIN_SQL,
    "reverse_route_compare": REVERSE_ROUTE_COMPARE_SQL,
    "airport_codes": AIRPORT_CODES_SQL,
    "airport_prefix_match": AIRPORT_PREFIX_MATCH_SQL,
    "route_search": ROUTE_SEARCH_SQL,
    "route_lookup": ROUTE_LOOKUP_SQL,
    "calendar_labels": CALENDAR_LABELS_SQL,
}

# Kept for reuse by other reference queries.
__all__ = ["ORACLES", "WITH_REPORTS", "round_mean", "round_rate"]
