"""Reference SQL (DuckDB dialect) for the feature, dimension and data-quality jobs.

Each query restates its job over the raw tables registered as views under
their own names; the tests compare them with the Spark jobs.
"""

from __future__ import annotations

from contrail.plans.analysis_sql import CLEAN_FLIGHTS_BODY, round_mean, round_rate

_SENTINELS = "('M', '#NAME?', '#NAME!', '')"
_MEASURES = ["tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "vsby"]
_SHAPE = r"'^\d{4}[-/]\d{1,2}[-/]\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?$'"


def _measure(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN {_SENTINELS} THEN NULL WHEN {c} = 'T' THEN CAST(0.0 AS FLOAT) "
            f"ELSE TRY_CAST({c} AS FLOAT) END AS {c}")


AIRPORT_DIM_BODY = """
airport_dim AS (
  SELECT iata_code, r.n AS airport_name, r.la AS latitude_deg, r.lo AS longitude_deg
  FROM (
    SELECT iata_code,
      min({'n': name, 'la': TRY_CAST(latitude_deg AS FLOAT), 'lo': TRY_CAST(longitude_deg AS FLOAT)}) AS r
    FROM airport_list WHERE iata_code IS NOT NULL AND trim(iata_code, ' ') <> '' GROUP BY iata_code
  )
)
"""

PARSED_WEATHER_BODY = f"""
parsed_weather AS (
  SELECT station AS iata_code,
    CASE WHEN regexp_matches(valid, {_SHAPE})
         THEN try_strptime(replace(valid, '/', '-'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS obs_time,
    {', '.join(_measure(c) for c in _MEASURES)},
    CASE WHEN wxcodes IN {_SENTINELS} THEN NULL ELSE wxcodes END AS wxcodes
  FROM weather_obs
)
"""

CLEAN_WEATHER_BODY = AIRPORT_DIM_BODY + "," + PARSED_WEATHER_BODY + """,
clean_weather AS (
  SELECT w.iata_code, w.obs_time, tmpf, dwpf, relh, drct, sknt, p01i, vsby, wxcodes,
    CAST(w.obs_time AS DATE) AS obs_date, CAST(hour(w.obs_time) AS INTEGER) AS obs_hour,
    a.airport_name, a.latitude_deg, a.longitude_deg,
    CAST(year(w.obs_time) AS INTEGER) AS Year, CAST(month(w.obs_time) AS INTEGER) AS Month
  FROM parsed_weather w LEFT JOIN airport_dim a ON w.iata_code = a.iata_code
  WHERE w.obs_time IS NOT NULL AND w.iata_code IS NOT NULL
    AND CAST(w.obs_time AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
)
"""

_HOURLY_MEANS = [("temperature", "tmpf"), ("dewpoint", "dwpf"), ("humidity", "relh"), ("wind_direction", "drct"),
                 ("wind_speed", "sknt"), ("visibility", "vsby"), ("precipitation", "p01i")]

HOURLY_BODY = """,
weather_hourly AS (
  SELECT iata_code, obs_date, obs_hour, """ + ", ".join(
    f"avg(CAST({raw} AS DOUBLE)) AS {name}" for name, raw in _HOURLY_MEANS
) + """,
    coalesce(string_agg(DISTINCT wxcodes, ',' ORDER BY wxcodes), '') AS weather_codes
  FROM clean_weather GROUP BY iata_code, obs_date, obs_hour
)
"""

DEPARTURE_BODY = """,
local_dep AS (
  SELECT f.*, z.origin_tz,
    CASE WHEN CRSDepTime % 100 < 60 THEN
      make_timestamp(year(FlightDate + CAST(CRSDepTime // 2400 AS INTEGER)),
                     month(FlightDate + CAST(CRSDepTime // 2400 AS INTEGER)),
                     day(FlightDate + CAST(CRSDepTime // 2400 AS INTEGER)),
                     (CRSDepTime // 100) % 24, CRSDepTime % 100, 0) END AS _loc
  FROM clean_flights f LEFT JOIN hub_zones z ON f.Origin = z.origin_iata
),
departure_utc AS (
  SELECT * EXCLUDE (_loc, _inst),
    CAST(dep_utc_ts AS DATE) AS dep_utc_date, CAST(hour(dep_utc_ts) AS INTEGER) AS dep_utc_hour
  FROM (
    SELECT *,
      CASE WHEN _inst IS NULL THEN NULL
           WHEN timezone(origin_tz, _inst - INTERVAL 1 HOUR) = _loc THEN timezone('UTC', _inst - INTERVAL 1 HOUR)
           ELSE timezone('UTC', _inst) END AS dep_utc_ts
    FROM (SELECT *, CASE WHEN origin_tz IS NOT NULL THEN timezone(origin_tz, _loc) END AS _inst FROM local_dep)
  )
)
"""

WITH_WEATHER_BODY = """,
flights_with_weather AS (
  SELECT d.*, """ + ", ".join(f"h.{name}" for name, _ in _HOURLY_MEANS) + """, h.weather_codes,
    CASE WHEN h.temperature IS NOT NULL THEN 1 ELSE 0 END AS has_weather_data,
    CAST(h.visibility < 3 AS INTEGER) AS is_low_visibility,
    CAST(h.wind_speed > 25 AS INTEGER) AS is_high_wind,
    CASE WHEN h.weather_codes IS NULL OR h.weather_codes = '' THEN NULL
         WHEN regexp_matches(h.weather_codes, 'RA|SN|TS|DZ|FZ|GR|GS') THEN 1 ELSE 0 END AS has_precipitation
  FROM departure_utc d LEFT JOIN weather_hourly h
    ON d.Origin = h.iata_code AND d.dep_utc_date = h.obs_date AND d.dep_utc_hour = h.obs_hour
)
"""

_ROTATION_ORDER = [
    "CRSDepTime", "Flight_Number_Reporting_Airline", "Origin", "Dest", "ArrDelay", "Reporting_Airline",
    "OriginCityName", "DestCityName", "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "Cancelled",
    "CancellationCode", "Diverted", "Distance", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay", "Year", "Month", "DayOfWeek", "DepHour",
]
_W = "PARTITION BY Tail_Number, FlightDate ORDER BY " + ", ".join(f"{c} NULLS FIRST" for c in _ROTATION_ORDER)
_TAILED = "(Tail_Number IS NOT NULL AND Tail_Number <> '')"


def ripple_select(source: str, extra: str = "") -> str:
    return f"""
SELECT *{extra},
  CASE WHEN {_TAILED} THEN CAST(row_number() OVER w AS INTEGER) END AS flight_leg,
  CASE WHEN {_TAILED} THEN lag(Origin) OVER w END AS prev_origin,
  CASE WHEN {_TAILED} THEN lag(Dest) OVER w END AS prev_dest,
  CASE WHEN {_TAILED} THEN lag(ArrDelay) OVER w END AS prev_arr_delay,
  CAST(CASE WHEN {_TAILED} THEN CASE WHEN row_number() OVER w = 1 THEN 0.0
       ELSE greatest(lag(ArrDelay) OVER w, 0.0) END END AS FLOAT) AS inherited_delay,
  CAST(CASE WHEN {_TAILED} THEN lag(ArrDelay) OVER w - ArrDelay END AS FLOAT) AS delay_recovery,
  CASE WHEN {_TAILED} THEN sum(CAST(ArrDelay AS DOUBLE)) OVER (w ROWS UNBOUNDED PRECEDING) END AS cumulative_delay
FROM {source}
WINDOW w AS ({_W})
"""


WITH_CLEAN = "WITH " + CLEAN_FLIGHTS_BODY
WITH_CLEAN_WEATHER = "WITH " + CLEAN_WEATHER_BODY
WITH_ALL = "WITH " + CLEAN_FLIGHTS_BODY + "," + CLEAN_WEATHER_BODY + HOURLY_BODY + DEPARTURE_BODY + WITH_WEATHER_BODY

CLEAN_WEATHER_SQL = WITH_CLEAN_WEATHER + "SELECT * FROM clean_weather"
CLEAN_AIRPORT_DIM_SQL = "WITH " + AIRPORT_DIM_BODY + "SELECT * FROM airport_dim"
LOAD_ROUTE_DISTANCES_SQL = """
SELECT upper(trim(Origin, ' ')) AS Origin, upper(trim(Dest, ' ')) AS Dest, CAST(avg_distance_miles AS DOUBLE) AS avg_distance_miles
FROM route_distances WHERE avg_distance_miles IS NOT NULL
"""
HUB_TIMEZONE_TABLE_SQL = "SELECT origin_iata, origin_tz FROM hub_zones"

WEATHER_HOURLY_SQL = WITH_CLEAN_WEATHER + HOURLY_BODY + "SELECT * FROM weather_hourly"
DEPARTURE_UTC_SQL = WITH_CLEAN + DEPARTURE_BODY + "SELECT * FROM departure_utc"
FLIGHTS_WITH_WEATHER_SQL = WITH_ALL + "SELECT * FROM flights_with_weather"

RIPPLE_FEATURES_SQL = WITH_CLEAN + ripple_select("clean_flights")
CUMULATIVE_DELAY_PRIOR_SQL = WITH_CLEAN + f"""
SELECT *,
  CASE WHEN {_TAILED} THEN coalesce(sum(CAST(ArrDelay AS DOUBLE)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)
       ELSE 0.0 END AS cumulative_delay_prior
FROM clean_flights
WINDOW w AS ({_W})
"""

ROTATION_TRACE_SQL = WITH_CLEAN + ", ripple AS (" + ripple_select("clean_flights") + """),
chosen AS (
  SELECT Tail_Number, FlightDate FROM ripple WHERE flight_leg IS NOT NULL
  GROUP BY Tail_Number, FlightDate HAVING count(*) >= 4
  ORDER BY FlightDate, Tail_Number LIMIT 1
)
SELECT r.Tail_Number, r.FlightDate, flight_leg, Origin, Dest, CRSDepTime, ArrDelay, prev_arr_delay,
  inherited_delay, delay_recovery, cumulative_delay
FROM ripple r JOIN chosen c ON r.Tail_Number = c.Tail_Number AND r.FlightDate = c.FlightDate
ORDER BY flight_leg
"""

_HISTORY_BODY = """,
route_history AS (
  SELECT Origin, Dest, count(*) AS route_total_flights, avg(CAST(ArrDelay AS DOUBLE)) AS route_avg_delay,
    avg(CASE WHEN ArrDelay <= 15 THEN 1.0 ELSE 0.0 END) AS route_on_time_rate
  FROM clean_flights WHERE Year <= 2023 GROUP BY Origin, Dest
),
carrier_history AS (
  SELECT Reporting_Airline, avg(CAST(ArrDelay AS DOUBLE)) AS carrier_avg_delay,
    avg(CASE WHEN ArrDelay <= 15 THEN 1.0 ELSE 0.0 END) AS carrier_on_time_rate
  FROM clean_flights WHERE Year <= 2023 GROUP BY Reporting_Airline
),
origin_history AS (
  SELECT Origin, avg(CAST(DepDelay AS DOUBLE)) AS origin_avg_dep_delay,
    stddev_samp(CAST(DepDelay AS DOUBLE)) AS origin_std_dep_delay
  FROM clean_flights WHERE Year <= 2023 GROUP BY Origin
)
"""

ROUTE_HISTORY_SQL = WITH_CLEAN + _HISTORY_BODY + "SELECT * FROM route_history"
CARRIER_HISTORY_SQL = WITH_CLEAN + _HISTORY_BODY + "SELECT * FROM carrier_history"
ORIGIN_HISTORY_SQL = WITH_CLEAN + _HISTORY_BODY + "SELECT * FROM origin_history"
ATTACH_HISTORY_SQL = WITH_CLEAN + _HISTORY_BODY + """
SELECT f.*, r.route_total_flights, r.route_avg_delay, r.route_on_time_rate,
  c.carrier_avg_delay, c.carrier_on_time_rate, o.origin_avg_dep_delay, o.origin_std_dep_delay
FROM clean_flights f
LEFT JOIN route_history r ON f.Origin = r.Origin AND f.Dest = r.Dest
LEFT JOIN carrier_history c ON f.Reporting_Airline = c.Reporting_Airline
LEFT JOIN origin_history o ON f.Origin = o.Origin
"""

FEATURE_TABLE_SQL = WITH_ALL + _HISTORY_BODY + ", rippled AS (" + ripple_select("flights_with_weather") + """)
SELECT f.*, r.route_total_flights, r.route_avg_delay, r.route_on_time_rate,
  c.carrier_avg_delay, c.carrier_on_time_rate, o.origin_avg_dep_delay, o.origin_std_dep_delay
FROM rippled f
LEFT JOIN route_history r ON f.Origin = r.Origin AND f.Dest = r.Dest
LEFT JOIN carrier_history c ON f.Reporting_Airline = c.Reporting_Airline
LEFT JOIN origin_history o ON f.Origin = o.Origin
"""

FEATURE_COVERAGE_SQL = WITH_ALL + ", rippled AS (" + ripple_select("flights_with_weather") + """)
SELECT has_weather_data, count(*) AS flights, count(flight_leg) AS with_leg
FROM rippled GROUP BY has_weather_data ORDER BY has_weather_data
"""

# The same steps with the hub reports as weather.
WITH_ALL_HUB = WITH_ALL.replace("FROM weather_obs", "FROM hub_weather")

HUB_WEATHER_MATCH_RATE_SQL = WITH_ALL_HUB + """,
m AS (
  SELECT count(*) AS f_all, count_if(has_weather_data = 1) AS m_all,
    count_if(origin_tz IS NOT NULL) AS f_hub, count_if(origin_tz IS NOT NULL AND has_weather_data = 1) AS m_hub
  FROM flights_with_weather
)
SELECT 'all' AS scope, f_all AS flights, m_all AS matched,
  CASE WHEN f_all = 0 THEN NULL ELSE CAST((2000 * m_all + f_all) // (2 * f_all) AS DOUBLE) / 10 END AS match_pct FROM m
UNION ALL
SELECT 'hub', f_hub, m_hub,
  CASE WHEN f_hub = 0 THEN NULL ELSE CAST((2000 * m_hub + f_hub) // (2 * f_hub) AS DOUBLE) / 10 END FROM m
"""

WEATHER_CONDITION_DELAY_REPORT_SQL = WITH_ALL + f"""
SELECT is_low_visibility, is_high_wind, has_precipitation, count(*) AS total_flights,
  {round_mean('ArrDelay')} AS avg_arr_delay_min, {round_rate('ArrDelay <= 15')} AS on_time_rate_pct
FROM flights_with_weather WHERE has_weather_data = 1
GROUP BY is_low_visibility, is_high_wind, has_precipitation
ORDER BY is_low_visibility NULLS FIRST, is_high_wind NULLS FIRST, has_precipitation NULLS FIRST
"""

DELAY_BY_FLIGHT_LEG_SQL = WITH_CLEAN + ", rippled AS (" + ripple_select("clean_flights") + f""")
SELECT flight_leg, count(*) AS total_flights, {round_mean('ArrDelay')} AS avg_arr_delay_min,
  {round_mean('inherited_delay')} AS avg_inherited_delay_min, {round_rate('ArrDelay <= 15')} AS on_time_rate_pct
FROM rippled WHERE flight_leg IS NOT NULL GROUP BY flight_leg ORDER BY flight_leg
"""

TYPED_ONLY = "WITH " + CLEAN_FLIGHTS_BODY.split("clean_flights AS")[0].rstrip().rstrip(",") + "\n"

FLIGHT_FILTER_FUNNEL_SQL = TYPED_ONLY + """,
c AS (
  SELECT count(*) AS s0,
    count_if(Cancelled = 0 AND Diverted = 0) AS s1,
    count_if(Cancelled = 0 AND Diverted = 0 AND FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL
             AND Origin IS NOT NULL AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL
             AND DepDelay IS NOT NULL AND NOT isnan(DepDelay) AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)) AS s2
  FROM typed
)
SELECT 'read' AS stage, 1 AS step, s0 AS rows_left, 0 AS rows_removed FROM c
UNION ALL SELECT 'completed', 2, s1, s0 - s1 FROM c
UNION ALL SELECT 'required', 3, s2, s1 - s2 FROM c
"""

_VALID = ("obs_time IS NOT NULL AND iata_code IS NOT NULL "
          "AND CAST(obs_time AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'")

WEATHER_FILTER_FUNNEL_SQL = "WITH " + PARSED_WEATHER_BODY + f""",
c AS (SELECT count(*) AS s0, count_if({_VALID}) AS s1 FROM parsed_weather)
SELECT 'read' AS stage, 1 AS step, s0 AS rows_left, 0 AS rows_removed FROM c
UNION ALL SELECT 'valid', 2, s1, s0 - s1 FROM c
"""

WEATHER_PARSE_FAILURES_SQL = "WITH " + PARSED_WEATHER_BODY + """
SELECT count(*) AS total_rows, count_if(obs_time IS NULL) AS failed_rows,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE CAST((20000 * count_if(obs_time IS NULL) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS failed_pct
FROM parsed_weather
"""

_FLIGHT_COLS = [
    "FlightDate", "Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline", "Origin", "OriginCityName",
    "Dest", "DestCityName", "CRSDepTime", "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay", "Cancelled",
    "CancellationCode", "Diverted", "Distance", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay", "Year", "Month", "DayOfWeek", "DepHour",
]
_WEATHER_COLS = [
    "iata_code", "obs_time", "tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "vsby", "wxcodes", "obs_date",
    "obs_hour", "airport_name", "latitude_deg", "longitude_deg", "Year", "Month",
]


def _nulls(source: str, table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        k = f"count_if({c} IS NULL)"
        parts.append(
            f"SELECT '{source}' AS source, '{c}' AS column_name, {k} AS null_count, "
            f"CAST((20000 * {k} + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS null_pct FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = ("WITH " + CLEAN_FLIGHTS_BODY + "," + CLEAN_WEATHER_BODY + "\n"
                    + _nulls("flights", "clean_flights", _FLIGHT_COLS) + "\nUNION ALL "
                    + _nulls("weather", "clean_weather", _WEATHER_COLS))

DATE_RANGE_SQL = "WITH " + CLEAN_FLIGHTS_BODY + "," + CLEAN_WEATHER_BODY + """
SELECT 'flights' AS source, min(FlightDate) AS min_date, max(FlightDate) AS max_date FROM clean_flights
UNION ALL SELECT 'weather', min(obs_date), max(obs_date) FROM clean_weather
"""

VALUE_COUNTS_SQL = "WITH " + CLEAN_FLIGHTS_BODY + "," + CLEAN_WEATHER_BODY + """,
fc AS (SELECT Reporting_Airline AS value, count(*) AS row_count FROM clean_flights GROUP BY 1),
wc AS (SELECT iata_code AS value, count(*) AS row_count FROM clean_weather GROUP BY 1)
SELECT * FROM (
  SELECT 'flights' AS source, CAST(row_number() OVER (ORDER BY row_count DESC, value) AS INTEGER) AS rank, value, row_count FROM fc
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'weather' AS source, CAST(row_number() OVER (ORDER BY row_count DESC, value) AS INTEGER) AS rank, value, row_count
  FROM wc
) WHERE rank <= 30
"""

_WITH_FEATURES = WITH_ALL + ", rippled AS (" + ripple_select("flights_with_weather") + ")"

VERIFY_TABLES_SQL = _WITH_FEATURES + """
SELECT 'flights_clean' AS table_name, count(*) AS row_count, 27 AS column_count FROM clean_flights
UNION ALL SELECT 'weather_clean', count(*), 17 FROM clean_weather
UNION ALL SELECT 'features', count(*), 57 FROM rippled
"""

ORACLES: dict[str, str] = {
    "verify_tables": VERIFY_TABLES_SQL,
    "stream_rotation_ripple": RIPPLE_FEATURES_SQL,
    "clean_weather": CLEAN_WEATHER_SQL,
    "clean_airport_dim": CLEAN_AIRPORT_DIM_SQL,
    "load_route_distances": LOAD_ROUTE_DISTANCES_SQL,
    "hub_timezone_table": HUB_TIMEZONE_TABLE_SQL,
    "weather_hourly": WEATHER_HOURLY_SQL,
    "departure_utc": DEPARTURE_UTC_SQL,
    "flights_with_weather": FLIGHTS_WITH_WEATHER_SQL,
    "ripple_features": RIPPLE_FEATURES_SQL,
    "cumulative_delay_prior": CUMULATIVE_DELAY_PRIOR_SQL,
    "rotation_trace": ROTATION_TRACE_SQL,
    "route_history": ROUTE_HISTORY_SQL,
    "carrier_history": CARRIER_HISTORY_SQL,
    "origin_history": ORIGIN_HISTORY_SQL,
    "attach_history": ATTACH_HISTORY_SQL,
    "feature_coverage": FEATURE_COVERAGE_SQL,
    "hub_weather_match_rate": HUB_WEATHER_MATCH_RATE_SQL,
    "weather_condition_delay_report": WEATHER_CONDITION_DELAY_REPORT_SQL,
    "delay_by_flight_leg": DELAY_BY_FLIGHT_LEG_SQL,
    "flight_filter_funnel": FLIGHT_FILTER_FUNNEL_SQL,
    "weather_filter_funnel": WEATHER_FILTER_FUNNEL_SQL,
    "weather_parse_failures": WEATHER_PARSE_FAILURES_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "date_range": DATE_RANGE_SQL,
    "value_counts": VALUE_COUNTS_SQL,
}

ROTATION_DELAY_GROWTH_SQL = WITH_CLEAN + ", rippled AS (" + ripple_select("clean_flights") + f"""),
rot AS (
  SELECT Tail_Number, FlightDate, count(*) AS legs, arg_min(Reporting_Airline, flight_leg) AS airline,
    arg_min(ArrDelay, flight_leg) AS first_d, arg_max(ArrDelay, flight_leg) AS last_d
  FROM rippled WHERE flight_leg IS NOT NULL GROUP BY Tail_Number, FlightDate HAVING count(*) >= 2
)
SELECT airline, count(*) AS rotations, {round_mean('first_d')} AS avg_first_leg_delay_min,
  {round_mean('last_d')} AS avg_last_leg_delay_min, {round_rate('last_d > first_d')} AS growth_rate_pct
FROM rot GROUP BY airline ORDER BY growth_rate_pct DESC, airline
"""

ROUTE_WEATHER_SENSITIVITY_SQL = WITH_ALL + """,
fw AS (
  SELECT Origin, Dest, ArrDelay <= 15 AS ok,
    coalesce(is_low_visibility, 0) = 1 OR coalesce(is_high_wind, 0) = 1 OR coalesce(has_precipitation, 0) = 1 AS adverse
  FROM flights_with_weather WHERE has_weather_data = 1
),
g AS (
  SELECT Origin, Dest, count_if(adverse) AS a, count_if(adverse AND ok) AS a_ok,
    count_if(NOT adverse) AS c, count_if(NOT adverse AND ok) AS c_ok
  FROM fw GROUP BY Origin, Dest
),
p AS (
  SELECT Origin, Dest, a, c,
    CASE WHEN a = 0 THEN NULL ELSE CAST((20000 * a_ok + a) // (2 * a) AS DOUBLE) / 100 END AS ap,
    CASE WHEN c = 0 THEN NULL ELSE CAST((20000 * c_ok + c) // (2 * c) AS DOUBLE) / 100 END AS cp
  FROM g
)
SELECT Origin, Dest, a AS adverse_flights, ap AS adverse_on_time_pct, c AS clear_flights, cp AS clear_on_time_pct,
  CAST(round(CAST(cp AS DECIMAL(20,2)) - CAST(ap AS DECIMAL(20,2)), 2) AS DOUBLE) AS on_time_gap_pct
FROM p
"""

ORACLES["rotation_delay_growth"] = ROTATION_DELAY_GROWTH_SQL
ORACLES["route_weather_sensitivity"] = ROUTE_WEATHER_SENSITIVITY_SQL

CARRIER_TURNAROUND_RECOVERY_SQL = WITH_CLEAN + ", rippled AS (" + ripple_select("clean_flights") + """),
turned AS (
  SELECT Reporting_Airline AS airline, Origin, inherited_delay AS late, delay_recovery AS regained,
    CASE WHEN inherited_delay <= 15 THEN 1 WHEN inherited_delay <= 30 THEN 2 ELSE 3 END AS band
  FROM rippled WHERE inherited_delay > 0 AND prev_dest = Origin
),
g AS (
  SELECT airline, Origin, band, count(*) AS turnarounds, avg(CAST(late AS DOUBLE)) AS avg_inherited_min,
    avg(CAST(regained AS DOUBLE)) AS avg_recovery_min,
    100 * sum(CAST(regained AS DOUBLE)) / sum(CAST(late AS DOUBLE)) AS recovered_pct
  FROM turned GROUP BY airline, Origin, band
)
SELECT *, CAST(rank() OVER (PARTITION BY band ORDER BY recovered_pct DESC) AS INTEGER) AS recovery_rank FROM g
"""

ORACLES["carrier_turnaround_recovery"] = CARRIER_TURNAROUND_RECOVERY_SQL
