"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

Input tables come from the folder named by the ``TEST_DATA_DIR`` environment
variable, which holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` subfolders.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "flight_records", "weather_obs", "hub_weather", "delay_requests", "airport_list", "hub_zones",
    "carrier_names", "route_distances", "airport_coords", "result_store",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("contrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="contrail-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, order_matters: bool):
    out = [tuple(_norm(x) for x in r) for r in df.collect()]
    return out if order_matters else sorted(out, key=repr)


def rows_of_duck(con, sql: str, order_matters: bool):
    out = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    return out if order_matters else sorted(out, key=repr)


def assert_same(df, con, sql: str, order_matters: bool = False):
    """The Spark frame and the DuckDB query give the same rows (floats to 6 places)."""
    got = rows_of_spark(df, order_matters)
    want = rows_of_duck(con, sql, order_matters)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: widths differ"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), f"row {i}: {g} != {w}"
            else:
                assert a == b, f"row {i}: {g} != {w}"
