"""Reference SQL (DuckDB dialect) for request normalization and distance resolution."""

from __future__ import annotations

_REQUIRED = ["Reporting_Airline", "Origin", "Dest", "Month", "DayOfWeek", "DepHour", "CRSDepTime"]
_WEATHER = ["temperature", "dewpoint", "humidity", "wind_direction", "wind_speed", "visibility", "precipitation"]
_ZERO_DOUBLE = ["prev_arr_delay", "cumulative_delay_prior", "inherited_delay"]
_ZERO_INT = ["has_weather_data", "is_low_visibility", "is_high_wind", "has_precipitation"]
_HISTORY = ["route_total_flights", "route_avg_delay", "route_on_time_rate", "carrier_avg_delay",
            "carrier_on_time_rate", "origin_avg_dep_delay", "origin_std_dep_delay"]

_MISSING = " OR ".join(f"{c} IS NULL" for c in _REQUIRED)
_CODE = "upper(trim({c}, ' '))"
_BAD = (f"NOT regexp_matches(coalesce({_CODE.format(c='Origin')}, ''), '^[A-Z]{{3}}$') "
        f"OR NOT regexp_matches(coalesce({_CODE.format(c='Dest')}, ''), '^[A-Z]{{3}}$')")

NORMALIZED_BODY = f"""
normalized AS (
  SELECT request_id,
    CASE WHEN {_MISSING} OR {_BAD} THEN 'rejected' ELSE 'ok' END AS status,
    CASE WHEN {_MISSING} THEN 'missing_field' WHEN {_BAD} THEN 'bad_airport' END AS reject_reason,
    variant, Reporting_Airline, {_CODE.format(c='Origin')} AS Origin, {_CODE.format(c='Dest')} AS Dest,
    Month, DayOfWeek, DepHour, CRSDepTime,
    CAST(coalesce(flight_leg, 1) AS INTEGER) AS flight_leg,
    {', '.join(f'CAST(coalesce({c}, 0.0) AS DOUBLE) AS {c}' for c in _ZERO_DOUBLE)},
    {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _WEATHER)},
    {', '.join(f'CAST(coalesce({c}, 0) AS INTEGER) AS {c}' for c in _ZERO_INT)},
    {', '.join(f'CAST(coalesce({c}, 0.0) AS DOUBLE) AS {c}' for c in _HISTORY)},
    CASE WHEN variant = 'post' THEN coalesce(DepDelay, 0.0) ELSE DepDelay END AS DepDelay
  FROM delay_requests
)
"""

NORMALIZE_REQUESTS_SQL = "WITH " + NORMALIZED_BODY + "SELECT * FROM normalized"

RESOLVE_DISTANCE_SQL = "WITH " + NORMALIZED_BODY + """,
routes AS (
  SELECT upper(trim(Origin, ' ')) AS Origin, upper(trim(Dest, ' ')) AS Dest, min(avg_distance_miles) AS d
  FROM route_distances WHERE avg_distance_miles IS NOT NULL GROUP BY 1, 2
)
SELECT n.request_id, n.Origin, n.Dest,
  CASE WHEN r.Origin IS NULL OR n.Origin = n.Dest THEN NULL ELSE CAST(r.d AS DOUBLE) END AS Distance,
  CASE WHEN r.Origin IS NULL OR n.Origin = n.Dest THEN 'unknown_route' ELSE 'resolved' END AS status
FROM normalized n LEFT JOIN routes r ON n.Origin = r.Origin AND n.Dest = r.Dest
WHERE n.status = 'ok'
"""

ORACLES: dict[str, str] = {
    "normalize_requests": NORMALIZE_REQUESTS_SQL,
    "resolve_distance": RESOLVE_DISTANCE_SQL,
}
