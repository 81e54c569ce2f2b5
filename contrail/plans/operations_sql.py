"""Reference SQL (DuckDB dialect) for the airline operations jobs, over the raw tables registered as views."""

from __future__ import annotations

from contrail.plans.features_sql import TYPED_ONLY, WITH_ALL_HUB, WITH_CLEAN

DELAY_CHAIN_ORIGINS_SQL = WITH_CLEAN + """,
legs AS (
  SELECT Tail_Number, FlightDate, Origin, ArrDelay, ArrDelay > 15 AS late,
    row_number() OVER w AS leg, row_number() OVER w - sum(CASE WHEN ArrDelay > 15 THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS island
  FROM clean_flights WHERE Tail_Number <> ''
  WINDOW w AS (PARTITION BY Tail_Number, FlightDate
    ORDER BY CRSDepTime, Flight_Number_Reporting_Airline NULLS FIRST, Origin, Dest, ArrDelay, Reporting_Airline)
),
chains AS (
  SELECT arg_min(Origin, leg) AS airport_code, count(*) AS legs, sum(CAST(ArrDelay AS DOUBLE)) - arg_min(ArrDelay, leg) AS minutes
  FROM legs WHERE late GROUP BY Tail_Number, FlightDate, island
)
SELECT airport_code, count(*) AS chains, count_if(legs > 1) AS spreading_chains, CAST(sum(legs - 1) AS BIGINT) AS knock_on_flights,
  sum(minutes) AS knock_on_minutes, CAST(max(legs) AS INTEGER) AS longest_chain
FROM chains GROUP BY airport_code
"""

MISSED_CONNECTIONS_SQL = WITH_CLEAN + """,
timed AS (
  SELECT row_number() OVER () AS id, *, CRSDepTime // 100 * 60 + CRSDepTime % 100 AS dep, CRSArrTime // 100 * 60 + CRSArrTime % 100 AS arr FROM clean_flights
),
onward AS (
  SELECT a.id, a.Dest AS airport_code, a.Reporting_Airline AS airline, a.arr, a.ArrDelay, d.dep, d.DepDelay,
    row_number() OVER (PARTITION BY a.id ORDER BY d.dep, d.DepDelay DESC) AS nth
  FROM timed a JOIN timed d ON d.Origin = a.Dest AND d.Reporting_Airline = a.Reporting_Airline AND d.FlightDate = a.FlightDate
    AND d.dep >= a.arr + 45 AND d.Dest <> a.Origin
  WHERE a.arr >= a.dep
)
SELECT airport_code, airline, count(*) AS connections, count_if(arr + ArrDelay + 45 > dep + DepDelay) AS missed,
  100.0 * count_if(arr + ArrDelay + 45 > dep + DepDelay) / count(*) AS missed_pct, avg(dep - arr) AS avg_layover_min
FROM onward WHERE nth = 1 GROUP BY airport_code, airline
"""

_MEASURES = {"temperature": "tmpf", "dewpoint": "dwpf", "humidity": "relh", "wind_direction": "drct", "wind_speed": "sknt",
             "visibility": "vsby", "precipitation": "p01i"}
_EARLIER = "ORDER BY FlightDate RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"

POINT_IN_TIME_FEATURES_SQL = WITH_ALL_HUB + f""",
instants AS (
  SELECT iata_code, obs_time, {', '.join(f'avg(CAST({raw} AS DOUBLE)) AS {name}' for name, raw in _MEASURES.items())}
  FROM clean_weather GROUP BY iata_code, obs_time
),
history AS (
  SELECT *, count(*) OVER route AS route_total_flights, avg(CAST(ArrDelay AS DOUBLE)) OVER route AS route_avg_delay,
    avg(CASE WHEN ArrDelay <= 15 THEN 1.0 ELSE 0.0 END) OVER route AS route_on_time_rate,
    avg(CAST(ArrDelay AS DOUBLE)) OVER carrier AS carrier_avg_delay,
    avg(CASE WHEN ArrDelay <= 15 THEN 1.0 ELSE 0.0 END) OVER carrier AS carrier_on_time_rate,
    avg(CAST(DepDelay AS DOUBLE)) OVER origin AS origin_avg_dep_delay,
    stddev_samp(CAST(DepDelay AS DOUBLE)) OVER origin AS origin_std_dep_delay
  FROM departure_utc
  WINDOW route AS (PARTITION BY Origin, Dest {_EARLIER}), carrier AS (PARTITION BY Reporting_Airline {_EARLIER}), origin AS (PARTITION BY Origin {_EARLIER})
),
known AS (
  SELECT h.*, epoch(h.dep_utc_ts - i.obs_time) AS age, {', '.join(f'i.{name}' for name in _MEASURES)}
  FROM history h ASOF LEFT JOIN instants i ON h.Origin = i.iata_code AND h.dep_utc_ts >= i.obs_time
)
SELECT FlightDate, Reporting_Airline, Tail_Number, Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime, ArrDelay,
  CASE WHEN age < 3600 THEN CAST(age AS BIGINT) END AS report_age_sec, {', '.join(f'CASE WHEN age < 3600 THEN {name} END AS {name}' for name in _MEASURES)},
  route_total_flights, route_avg_delay, route_on_time_rate, carrier_avg_delay, carrier_on_time_rate, origin_avg_dep_delay, origin_std_dep_delay
FROM known
"""

DISRUPTION_REPORT_SQL = TYPED_ONLY + """
SELECT Reporting_Airline AS airline, CAST(year(FlightDate) AS INTEGER) AS Year, CAST(month(FlightDate) AS INTEGER) AS Month, count(*) AS scheduled_flights,
  count_if(Cancelled = 1) AS cancelled, count_if(Diverted = 1) AS diverted,
  CAST((20000 * count_if(Cancelled = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS cancellation_rate_pct,
  CAST((20000 * count_if(Diverted = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS diversion_rate_pct,
  count_if(Cancelled = 1 AND CancellationCode = 'A') AS by_carrier, count_if(Cancelled = 1 AND CancellationCode = 'B') AS by_weather,
  count_if(Cancelled = 1 AND CancellationCode = 'C') AS by_nas, count_if(Cancelled = 1 AND CancellationCode = 'D') AS by_security
FROM typed WHERE FlightDate IS NOT NULL GROUP BY ALL
"""

LIKE_FOR_LIKE_CARRIERS_SQL = WITH_CLEAN + """,
counted AS (
  SELECT Reporting_Airline AS airline, Origin, Dest, Year, count(*) AS n, count_if(ArrDelay <= 15) AS ok FROM clean_flights GROUP BY ALL
),
met AS (
  SELECT a.airline, a.n, a.ok, sum(b.n) AS others, 100.0 * sum(b.ok) / sum(b.n) AS rate
  FROM counted a LEFT JOIN counted b ON a.Origin = b.Origin AND a.Dest = b.Dest AND a.Year = b.Year AND a.airline <> b.airline
  GROUP BY a.airline, a.Origin, a.Dest, a.Year, a.n, a.ok
),
rated AS (
  SELECT airline, CAST(sum(n) AS BIGINT) AS total_flights, CAST(coalesce(sum(n) FILTER (others > 0), 0) AS BIGINT) AS compared_flights,
    100.0 * sum(ok) FILTER (others > 0) / sum(n) FILTER (others > 0) AS actual, sum(n * rate) FILTER (others > 0) / sum(n) FILTER (others > 0) AS expected
  FROM met GROUP BY airline
),
rounded AS (
  SELECT airline, total_flights, compared_flights, round(actual, 2) AS on_time_rate_pct, round(expected, 2) AS expected_rate_pct, round(actual - expected, 2) AS difference_pct
  FROM rated
)
SELECT *, CASE WHEN difference_pct IS NOT NULL THEN CAST(row_number() OVER (ORDER BY difference_pct DESC NULLS LAST, airline) AS INTEGER) END AS fair_rank FROM rounded
"""

RECENT_AIRPORT_DELAY_SQL = WITH_CLEAN + """,
timed AS (
  SELECT row_number() OVER () AS id, *, date_diff('day', DATE '1970-01-01', FlightDate) * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS due,
    due + DepDelay::DOUBLE AS gone
  FROM clean_flights
)
SELECT any_value(a.FlightDate), any_value(a.Reporting_Airline), any_value(a.Tail_Number), any_value(a.Flight_Number_Reporting_Airline), any_value(a.Origin),
  any_value(a.Dest), any_value(a.CRSDepTime), coalesce(count_if(b.gone < a.due AND b.gone >= a.due - 60), 0) AS recent_departures,
  avg(b.DepDelay::DOUBLE) FILTER (b.gone < a.due AND b.gone >= a.due - 60) AS recent_avg_dep_delay, coalesce(count_if(b.gone >= a.due), 0) AS overdue_flights
FROM timed a LEFT JOIN timed b ON a.Origin = b.Origin AND b.due < a.due GROUP BY a.id
"""

ROTATION_GAPS_SQL = WITH_CLEAN + """,
dropped AS (
  SELECT Tail_Number, FlightDate, Origin, CRSDepTime, Cancelled, Diverted FROM typed
  WHERE NOT coalesce(Cancelled = 0 AND Diverted = 0 AND FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
    AND CRSDepTime IS NOT NULL AND DepDelay IS NOT NULL AND NOT isnan(DepDelay) AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay), false)
),
legs AS (
  SELECT row_number() OVER () AS id, *, lag(Origin) OVER w AS o, lag(Dest) OVER w AS d, lag(CRSDepTime) OVER w AS t, lag(ArrDelay) OVER w AS late
  FROM clean_flights WHERE Tail_Number <> ''
  WINDOW w AS (PARTITION BY Tail_Number, FlightDate
    ORDER BY CRSDepTime, Flight_Number_Reporting_Airline NULLS FIRST, Origin, Dest, ArrDelay, Reporting_Airline)
),
linked AS (
  SELECT any_value(l.Reporting_Airline) AS airline, greatest(any_value(l.late), 0)::DOUBLE AS minutes,
    CASE WHEN any_value(l.d = l.Origin) THEN 'joined' WHEN any_value(l.o = l.Origin AND l.d = l.Dest AND l.t = l.CRSDepTime) THEN 'repeated'
      WHEN count_if(x.Cancelled = 1) > 0 THEN 'cancelled' WHEN count_if(x.Diverted = 1) > 0 THEN 'diverted'
      WHEN count(x.Origin) > 0 THEN 'incomplete' ELSE 'unexplained' END AS link
  FROM legs l LEFT JOIN dropped x ON x.Tail_Number = l.Tail_Number AND x.FlightDate = l.FlightDate AND x.Origin = l.d AND x.CRSDepTime BETWEEN l.t AND l.CRSDepTime
  WHERE l.d IS NOT NULL GROUP BY l.id
)
SELECT airline, link, count(*) AS legs, sum(minutes) AS inherited_minutes FROM linked GROUP BY ALL
"""

WEATHER_AT_BOTH_ENDS_SQL = WITH_ALL_HUB + """,
hub_flights AS (
  SELECT row_number() OVER () AS id, f.*, z.origin_tz AS dest_tz FROM flights_with_weather f JOIN hub_zones z ON f.Dest = z.origin_iata
  WHERE f.origin_tz IS NOT NULL AND CRSArrTime IS NOT NULL
),
local_arrivals AS (
  SELECT id, dest_tz, dep_utc_ts, FlightDate + CAST(k AS INTEGER) + to_hours(CRSArrTime // 100) + to_minutes(CRSArrTime % 100) AS clock
  FROM hub_flights, range(-2, 4) days(k)
),
arrivals AS (
  SELECT id, min(landed) AS arr_utc_ts FROM (
    SELECT id, dep_utc_ts, timezone('UTC', CASE WHEN timezone(dest_tz, timezone(dest_tz, clock) - INTERVAL 1 HOUR) = clock
      THEN timezone(dest_tz, clock) - INTERVAL 1 HOUR ELSE timezone(dest_tz, clock) END) AS landed FROM local_arrivals
  ) WHERE landed > dep_utc_ts GROUP BY id
),
ends AS (
  SELECT f.ArrDelay, CASE WHEN f.has_weather_data = 0 THEN 'unknown' WHEN f.is_low_visibility = 1 OR f.is_high_wind = 1 OR f.has_precipitation = 1
      THEN 'adverse' ELSE 'clear' END AS origin_weather,
    CASE WHEN h.temperature IS NULL THEN 'unknown' WHEN h.visibility < 3 OR h.wind_speed > 25 OR regexp_matches(h.weather_codes, 'RA|SN|TS|DZ|FZ|GR|GS')
      THEN 'adverse' ELSE 'clear' END AS dest_weather
  FROM hub_flights f LEFT JOIN arrivals a ON f.id = a.id
  LEFT JOIN weather_hourly h ON h.iata_code = f.Dest AND h.obs_date = CAST(a.arr_utc_ts AS DATE) AND h.obs_hour = hour(a.arr_utc_ts)
)
SELECT origin_weather, dest_weather, count(*) AS flights, avg(ArrDelay::DOUBLE) AS avg_arr_delay_min, 100.0 * count_if(ArrDelay > 15) / count(*) AS late_pct
FROM ends GROUP BY ALL
"""
