"""Column lists, thresholds and fixed labels shared by the operators."""

from __future__ import annotations

# Raw flight file columns, in file order; every value is text.
RAW_FLIGHT_COLUMNS = [
    "FlightDate", "Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline",
    "Origin", "OriginCityName", "OriginState", "Dest", "DestCityName", "DestState",
    "CRSDepTime", "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay",
    "Cancelled", "CancellationCode", "Diverted", "Distance",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Flight columns parsed as whole numbers (through a decimal, truncated toward zero).
FLIGHT_INT_COLUMNS = [
    "Flight_Number_Reporting_Airline", "CRSDepTime", "DepTime", "CRSArrTime", "ArrTime",
    "Cancelled", "Diverted",
]

# Flight columns parsed as 32-bit floats.
FLIGHT_FLOAT_COLUMNS = [
    "DepDelay", "ArrDelay", "Distance",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# The five delay-cause columns.
CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

# Fields a clean flight must have (null or NaN drops the row).
REQUIRED_FLIGHT_COLUMNS = [
    "FlightDate", "Reporting_Airline", "Origin", "Dest", "CRSDepTime", "DepDelay", "ArrDelay",
]

# The 27 columns of the clean flight table, in order.
CLEAN_FLIGHT_COLUMNS = [
    "FlightDate", "Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline",
    "Origin", "OriginCityName", "Dest", "DestCityName",
    "CRSDepTime", "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay",
    "Cancelled", "CancellationCode", "Diverted", "Distance",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "Year", "Month", "DayOfWeek", "DepHour",
]

# Raw weather measure columns and the sentinels that mean "no reading".
WEATHER_MEASURES = ["tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "vsby"]
WEATHER_NULL_SENTINELS = ["M", "#NAME?", "#NAME!", ""]
WEATHER_TRACE = "T"

# The 17 columns of the clean weather table, in order.
CLEAN_WEATHER_COLUMNS = [
    "iata_code", "obs_time", "tmpf", "dwpf", "relh", "drct", "sknt", "p01i", "vsby",
    "wxcodes", "obs_date", "obs_hour", "airport_name", "latitude_deg", "longitude_deg",
    "Year", "Month",
]

# Hourly weather means: (output column, raw measure).
HOURLY_MEANS = [
    ("temperature", "tmpf"), ("dewpoint", "dwpf"), ("humidity", "relh"),
    ("wind_direction", "drct"), ("wind_speed", "sknt"), ("visibility", "vsby"),
    ("precipitation", "p01i"),
]
WEATHER_MEAN_COLUMNS = [name for name, _ in HOURLY_MEANS]

# Precipitation markers searched anywhere in the hour's weather codes.
PRECIPITATION_CODES = ["RA", "SN", "TS", "DZ", "FZ", "GR", "GS"]

LOW_VISIBILITY_MILES = 3.0
HIGH_WIND_KNOTS = 25.0

# Delay thresholds in minutes: on time is ArrDelay <= 15; late is > 15.
ON_TIME_MAX_MINUTES = 15
LATE_THRESHOLD_MINUTES = 15

# Feature-table column groups added on top of the clean flight columns.
TIMEZONE_COLUMNS = ["origin_tz", "dep_utc_ts", "dep_utc_date", "dep_utc_hour"]
WEATHER_FLAG_COLUMNS = ["has_weather_data", "is_low_visibility", "is_high_wind", "has_precipitation"]
RIPPLE_COLUMNS = [
    "flight_leg", "prev_origin", "prev_dest", "prev_arr_delay",
    "inherited_delay", "delay_recovery", "cumulative_delay",
]
HISTORY_COLUMNS = [
    "route_total_flights", "route_avg_delay", "route_on_time_rate",
    "carrier_avg_delay", "carrier_on_time_rate",
    "origin_avg_dep_delay", "origin_std_dep_delay",
]

# Last year used for history features and model training; the next year is held out.
TRAIN_THROUGH_YEAR = 2023
TEST_YEAR = 2024

# Model feature lists. Numeric inputs of the post-departure variant, in order.
POST_NUMERIC_FEATURES = [
    "Month", "DayOfWeek", "DepHour", "CRSDepTime", "Distance", "DepDelay",
    "flight_leg", "prev_arr_delay", "cumulative_delay_prior", "inherited_delay",
    "temperature", "dewpoint", "humidity", "wind_direction", "wind_speed", "visibility",
    "precipitation",
    "has_weather_data", "is_low_visibility", "is_high_wind", "has_precipitation",
    "route_total_flights", "route_avg_delay", "route_on_time_rate",
    "carrier_avg_delay", "carrier_on_time_rate", "origin_avg_dep_delay", "origin_std_dep_delay",
]
PRE_NUMERIC_FEATURES = [c for c in POST_NUMERIC_FEATURES if c != "DepDelay"]
CATEGORICAL_FEATURES = ["Reporting_Airline", "Origin", "Dest"]

# Columns filled with training means before assembling (the rest must be present).
IMPUTED_COLUMNS = [
    "prev_arr_delay", "cumulative_delay_prior", "inherited_delay",
    "temperature", "dewpoint", "humidity", "wind_direction", "wind_speed", "visibility",
    "precipitation",
    "route_avg_delay", "route_on_time_rate", "carrier_avg_delay", "carrier_on_time_rate",
    "origin_avg_dep_delay", "origin_std_dep_delay",
]

VARIANTS = ("pre", "post")
MODEL_NAMES = {"pre": "pre_departure", "post": "post_departure"}

# Gradient-boosted tree settings per model: (trees, depth, step size).
CLASSIFIER_PARAMS = {"pre": (150, 6, 0.05), "post": (150, 6, 0.05)}
REGRESSOR_PARAMS = {"pre": (150, 6, 0.05), "post": (50, 6, 0.1)}
MAX_BINS = 512
SEED = 42
# Raise it whenever the same flights would get other feature values or another order: stored features and models are then built anew.
FEATURE_VERSION = 3

# Delay-cause labels used by the attribution report: (label, column).
ATTRIBUTION_CAUSES = [
    ("Carrier", "CarrierDelay"), ("Weather", "WeatherDelay"), ("Nas", "NASDelay"),
    ("Security", "SecurityDelay"), ("Late Aircraft", "LateAircraftDelay"),
]

# Carrier-by-cause matrix labels: (label, carrier_report column).
CAUSE_MATRIX_CAUSES = [
    ("Carrier", "avg_carrier_delay"), ("Late Aircraft", "avg_late_aircraft_delay"),
    ("NAS", "avg_nas_delay"), ("Weather", "avg_weather_delay"),
    ("Security", "avg_security_delay"),
]

# Calendar labels: month abbreviations Jan..Dec and weekday abbreviations Sun..Sat (1 = Sunday).
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Dashboard cut points (inclusive lower bounds).
DELAY_BAND_CUTS = [3, 8, 15]
RATE_BAND_CUTS = [20, 30]
ROUTE_RATE_CUTS = [80, 85]
MONTH_DELAY_CUTS = [4, 8]

# Map box of the contiguous states: longitude and latitude bounds, exclusive.
CONTIGUOUS_BOX = {"lon": (-128.0, -65.0), "lat": (24.0, 50.0)}

# Report names the analysis store accepts.
ANALYSIS_REPORT_NAMES = ["overview", "carriers", "airports", "temporal", "attribution", "ripple", "routes"]
