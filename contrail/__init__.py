"""contrail: flight-delay analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators that clean raw on-time flight
records and airport weather reports, align departures to UTC, trace delay
propagation along each aircraft's day, build historical features, compute the
analysis reports, and train, evaluate and batch-score gradient-boosted delay
models with Spark MLlib.

Layout:

- ``contrail.sources``   readers, dimension tables and sinks
- ``contrail.functions`` column-level helpers (parsing, time, labels)
- ``contrail.operators`` DataFrame operators (cleaning, weather, ripple,
  history, reports, dashboard insights, data quality, request handling)
- ``contrail.models``    MLlib preprocessing, training, metrics and scoring
- ``contrail.plans``     end-to-end jobs over a folder of input tables
- ``contrail.streaming`` Structured Streaming versions of the jobs

Operators never create sessions, print or collect; every result stays a lazy
plan up to its sink, so Catalyst can prune columns and push filters into the
Parquet scans.
"""

__version__ = "0.1.0"
