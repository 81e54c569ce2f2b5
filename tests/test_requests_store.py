"""Request validation, distance resolution, risk bands and the result store, on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

# Made-up prediction requests for the tests.
REQ_SCHEMA = (
    "request_id long, variant string, Reporting_Airline string, Origin string, Dest string, Month int, "
    "DayOfWeek int, DepHour int, CRSDepTime int, Distance double, flight_leg int, DepDelay double"
)
REQUESTS = [
    (1, "post", "AA", " jfk ", "lax", 5, 2, 14, 1400, 999.0, None, None),
    (2, "pre", "AA", "JFK", "LAXX", 5, 2, 14, 1400, None, 3, 12.0),
    (3, "post", None, "JFK", "LAX", 5, 2, 14, 1400, None, None, None),
    (4, "post", "ZZ", "JFK", "JFK", 5, 2, 14, 1400, None, None, None),
    (5, "pre", "AA", "SFO", "BOS", 5, 2, 14, None, None, None, None),
    (6, "post", "AA", "SFO", "BOS", 5, 2, 14, 1400, None, None, 7.5),
]


STORE_SCHEMA = "store string, name string, payload string, stored_at timestamp"


def test_cause_attribution_all_null_causes(spark):
    from contrail.operators import reports

    df = spark.createDataFrame([(10.0, None, None, None, None, None)] * 3,
                               "ArrDelay float, CarrierDelay float, WeatherDelay float, NASDelay float, "
                               "SecurityDelay float, LateAircraftDelay float")
    rows = reports.cause_attribution(df).collect()
    assert len(rows) == 5 and all(r["total_min"] == 0 and r["share_pct"] == 0.0 for r in rows)
    assert all(r["total_delay_minutes"] == 0 for r in rows)
    assert reports.overview(df.withColumns({"DepDelay": F.lit(1.0), "Cancelled": F.lit(0), "Diverted": F.lit(0)})
                            .where("ArrDelay < 0")).first()["on_time_rate_pct"] is None


def test_normalize_and_resolve_match_reference(spark, duck, data_dir):
    from contrail.plans import modeling
    from contrail.plans import modeling_sql
    from tests.conftest import assert_same

    assert_same(modeling.normalize_requests(spark, data_dir), duck, modeling_sql.NORMALIZE_REQUESTS_SQL)
    assert_same(modeling.resolve_distance(spark, data_dir), duck, modeling_sql.RESOLVE_DISTANCE_SQL)


def test_refresh_result_store_is_repeatable(spark, data_dir):
    from contrail.plans import exports, inputs

    a = sorted((tuple(r) for r in exports.refresh_result_store(spark, data_dir).collect()), key=repr)
    b = sorted((tuple(r) for r in exports.refresh_result_store(spark, data_dir).collect()), key=repr)
    assert a == b
    new = [r for r in a if r[0] == "analysis" and r[3] is not None
           and r[3].replace(tzinfo=None) == exports.DEFAULT_RUN_TIME.replace(tzinfo=None)]
    assert sorted(r[1] for r in new) == sorted(["overview", "carriers", "airports", "temporal", "attribution",
                                                "ripple", "routes"])
    old = inputs.result_store(spark, data_dir)
    kept = old.where(~((F.col("store") == "analysis") & F.col("name").isin(
        "overview", "carriers", "airports", "temporal", "attribution", "ripple", "routes")) |
        F.col("name").isNull())
    assert len(a) == kept.count() + 7


def test_seed_job_leaves_a_store_with_analysis_unchanged(spark, data_dir):
    from contrail.plans import exports, inputs

    before = inputs.result_store(spark, data_dir)
    assert before.where("store = 'analysis'").count() > 0
    after = exports.seed_result_store(spark, data_dir)
    key = lambda r: repr(tuple(r))
    assert sorted(before.collect(), key=key) == sorted(after.collect(), key=key)


def test_import_skips_missing_documents_and_keeps_their_old_ones(spark):
    import os
    import tempfile

    from contrail.plans import exports
    from contrail.sources.sinks import RunFolder

    folder = tempfile.mkdtemp(prefix="contrail-docs-")
    made_up = {"overview": '{"a": 1}', "carriers": '[{"x": "ü"}]', "draft": "{}"}
    for name, text in made_up.items():
        os.makedirs(f"{folder}/name={name}")
        with open(f"{folder}/name={name}/part-0.txt", "w", encoding="utf-8") as fh:
            fh.write(text + "\n")
    old = spark.createDataFrame([("analysis", "overview", "old", None), ("analysis", "overview", "older", None), ("analysis", "Overview ", "kept", None),
                                 ("analysis", "routes", "kept", None), ("other", "carriers", "kept", None), ("analysis", None, "kept", None)], STORE_SCHEMA)
    run = RunFolder(spark, "import-test")
    got = {r["name"]: (r["action"], r["replaced_rows"]) for r in exports.import_report_documents(spark, folder, old, run=run).collect()}
    assert len(got) == 7 and got["overview"] == ("replaced", 2) and got["carriers"] == ("inserted", 0) and got["routes"] == ("skipped", 0)
    new = run.read("result_store")
    assert {(r["name"], r["payload"]) for r in new.where("payload != 'kept'").collect()} == {(n, made_up[n]) for n in ("overview", "carriers")}
    assert new.where("payload = 'kept'").count() == 4
    assert {r["action"]: r["documents"] for r in run.read("counts").collect()} == {"replaced": 1, "inserted": 1, "skipped": 5}
    again = RunFolder(spark, "import-test")
    exports.import_report_documents(spark, folder, new, run=again)
    assert again.read("result_store").exceptAll(new).isEmpty() and new.exceptAll(again.read("result_store")).isEmpty()


def test_seeded_store_needs_no_flights(spark, data_dir, tmp_path):
    from contrail.plans import exports

    spark.read.parquet(f"{data_dir}/result_store.parquet").write.parquet(f"{tmp_path}/result_store.parquet")
    assert exports.seed_result_store(spark, str(tmp_path)).count() > 0  # the folder holds no flights
