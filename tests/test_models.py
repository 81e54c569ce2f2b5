"""Model preprocessing, metrics and trained-model laws."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.ml.feature import Imputer, StringIndexer
from pyspark.sql import functions as F

from contrail import schema
from contrail.models import metrics
from contrail.models import preprocess as pp
from contrail.plans import modeling
from contrail.schema import CATEGORICAL_FEATURES, IMPUTED_COLUMNS
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def feats(spark, data_dir):
    return modeling.model_features(spark, data_dir)[1]


def test_feature_lists_hold_no_target():
    for v in ("pre", "post"):
        names = pp.feature_names(v)
        assert not {"ArrDelay", "cumulative_delay", "delay_recovery"} & set(names)
    assert "DepDelay" not in pp.feature_names("pre")
    assert "DepDelay" in pp.feature_names("post")
    assert len(pp.feature_names("post")) == 31 and len(pp.feature_names("pre")) == 30


def test_training_means_match_imputer(spark, feats):
    train, _ = pp.temporal_split(feats)
    ours = {r["column_name"]: r["train_mean"] for r in pp.training_means(train).collect()}
    typed = train.select([F.col(c).cast("double").alias(c) for c in IMPUTED_COLUMNS])
    model = Imputer(strategy="mean", inputCols=IMPUTED_COLUMNS, outputCols=IMPUTED_COLUMNS).fit(typed)
    theirs = model.surrogateDF.first().asDict()
    for c in IMPUTED_COLUMNS:
        assert math.isclose(ours[c], theirs[c], rel_tol=1e-9, abs_tol=1e-9)


def test_category_index_matches_string_indexer(spark, feats):
    train, _ = pp.temporal_split(feats)
    ours = pp.category_index(train).collect()
    model = StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[c + "_i" for c in CATEGORICAL_FEATURES],
                          stringOrderType="frequencyDesc").fit(train)
    for col, labels in zip(CATEGORICAL_FEATURES, model.labelsArray):
        mine = sorted((r["idx"], r["value"]) for r in ours if r["column_name"] == col)
        assert [v for _, v in mine] == list(labels)


def test_test_year_never_changes_fitted_statistics(spark, feats):
    shifted = feats.withColumn(
        "ArrDelay", F.when(F.col("Year") == 2024, F.col("ArrDelay") + 500).otherwise(F.col("ArrDelay"))
    ).withColumn("DepDelay", F.when(F.col("Year") == 2024, F.lit(-99.0)).otherwise(F.col("DepDelay")))
    for frame_a, frame_b in ((feats, shifted),):
        ta, _ = pp.temporal_split(frame_a)
        tb, _ = pp.temporal_split(frame_b)
        assert sorted(pp.training_means(ta).collect()) == sorted(pp.training_means(tb).collect())
        assert sorted(pp.category_index(ta).collect()) == sorted(pp.category_index(tb).collect())


def test_roc_auc_is_exact_with_ties(spark):
    # Built scores with ties and both classes; checked against all positive-negative pairs.
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.7), (0, 0.7), (1, 0.2), (0, None), (1, 0.9)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = metrics.roc_auc(df, "label", "score", buckets=3).first()["auc"]
    pos = [s for y, s in rows if y == 1 and s is not None]
    neg = [s for y, s in rows if y == 0 and s is not None]
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert math.isclose(got, credit / (len(pos) * len(neg)))
    one_class = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert metrics.roc_auc(one_class, "label", "score").first()["auc"] is None


def test_classification_and_regression_metrics(spark):
    rows = [(1, 1, 10.0, 12.0), (0, 1, -5.0, 0.0), (1, 0, 30.0, 20.0), (0, 0, 0.0, 1.0), (1, 1, 16.0, 16.0)]
    df = spark.createDataFrame(rows, "y int, p int, a double, b double")
    cm = metrics.classification_metrics(df, "y", "p").first()
    tp, fp, fn, tn = 2, 1, 1, 1
    f1_pos, f1_neg = 2 * tp / (2 * tp + fp + fn), 2 * tn / (2 * tn + fn + fp)
    assert math.isclose(cm["accuracy"], 3 / 5)
    assert math.isclose(cm["f1"], 3 / 5 * f1_pos + 2 / 5 * f1_neg)
    rm = metrics.regression_metrics(df, "a", "b").first()
    errs = [b - a for _, _, a, b in rows]
    mean_a = sum(a for _, _, a, _ in rows) / 5
    sst = sum((a - mean_a) ** 2 for _, _, a, _ in rows)
    assert math.isclose(rm["rmse"], math.sqrt(sum(e * e for e in errs) / 5))
    assert math.isclose(rm["mae"], sum(abs(e) for e in errs) / 5)
    assert math.isclose(rm["r2"], 1 - sum(e * e for e in errs) / sst)


def test_fit_preprocessor_counts(spark, data_dir):
    rows = {(r["variant"], r["split"]): r for r in modeling.fit_preprocessor(spark, data_dir).collect()}
    assert set(rows) == {(v, s) for v in ("pre", "post") for s in ("train", "test")}
    for r in rows.values():
        assert 0 < r["rows_kept"] <= r["rows_in"]


def test_features_follow_inputs_and_settings(spark, tmp_path, monkeypatch):
    source, folder = sf_dir("sf0.001"), str(tmp_path)
    for name in (*modeling.MODEL_INPUTS, modeling.WEATHER):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    table = modeling.model_features(spark, folder)[1]
    before = table.count()
    assert modeling.model_features(spark, folder)[1] is table

    monkeypatch.setattr(schema, "FEATURE_VERSION", schema.FEATURE_VERSION + 1)
    newer = modeling.model_features(spark, folder)[1]
    assert newer is not table
    monkeypatch.setattr(schema, "MAX_BINS", 64)
    assert modeling.model_features(spark, folder)[1] is not newer

    fewer = spark.read.parquet(f"{source}/flight_records.parquet").where("Reporting_Airline < 'M'")
    fewer.write.mode("overwrite").parquet(f"{folder}/flight_records.parquet")
    assert 0 < modeling.model_features(spark, folder)[1].count() < before


def test_stored_features_are_not_dealt_by_month(spark, data_dir, feats):
    """Dealing the wide rows by month would shuffle them once more, for the features and again for the filled splits."""
    from contrail.sources.sinks import RunFolder

    run = RunFolder(spark, "layout-test")
    modeling.mean_impute(spark, data_dir, run)
    for table in (feats, run.read("train"), run.read("test")):
        assert table.inputFiles() and not any("Month=" in file for file in table.inputFiles())


def test_a_job_trains_no_model_but_its_own(spark, data_dir, monkeypatch):
    monkeypatch.setitem(schema.CLASSIFIER_PARAMS, "post", (2, 2, 0.3))  # small models, kept apart from the full ones
    assert modeling.train_classifier_post(spark, data_dir).count() > 0
    bundle = modeling.prepared(spark, data_dir, "post")
    assert bundle.classifier.getNumTrees == 2 and bundle.regressor is None
    modeling._BUNDLES.clear()
    again = modeling.fitted(spark, data_dir, "post", ["classifier"])
    assert again is not bundle and again.classifier.toDebugString.split("\n")[1:] == bundle.classifier.toDebugString.split("\n")[1:]


def test_training_rows_come_in_one_part_per_core(spark):
    from contrail.models import training

    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, 5 * cores).select(F.col("id").alias("features"), F.lit(1).alias("label_cls"), "id")
    with training.training_parts(rows, "label_cls") as (parts, n):
        assert (parts.columns, parts.rdd.getNumPartitions(), n) == (["features", "label_cls"], cores, 1000)
        assert parts.count() == 1000
    assert training.task_count(3_000_000 * cores, cores) == 3 * cores


def test_models_trained_side_by_side_share_the_cores(spark, data_dir, monkeypatch):
    from contrail.models import training

    parts, cores = [], spark.sparkContext.defaultParallelism
    for kind in training.KINDS:
        monkeypatch.setattr(training, f"train_{kind}", lambda rows, variant: parts.append(rows.rdd.getNumPartitions()))
    bundles = [training.prepare_variant(modeling.model_features(spark, data_dir)[1].repartition(2 * cores), v) for v in ("pre", "post")]
    training.fit_models([(b, kind) for b in bundles for kind in training.KINDS])
    assert parts == [-(-cores // 4)] * 4


@pytest.mark.slow
def test_trained_models(spark, data_dir):
    report = {r["variant"]: r for r in modeling.evaluation_report(spark, data_dir).collect()}
    assert report["post"]["auc"] > report["pre"]["auc"] > 0.5
    assert report["post"]["top_features"][0] in pp.feature_names("post")
    ours, base = _regressor_rmse(spark, data_dir, "post", modeling.train_regressor_post)
    assert ours < base
    for r in modeling.model_roundtrip(spark, data_dir).collect():
        assert r["identical"], r
    imp = modeling.feature_importance(spark, data_dir).collect()
    for v in ("pre", "post"):
        vals = [r["importance"] for r in imp if r["variant"] == v]
        assert len(vals) == 15 and all(x >= 0 for x in vals) and sum(vals) <= 1 + 1e-9


def _regressor_rmse(spark, data_dir, variant, job):
    b = modeling.fitted(spark, data_dir, variant)
    mean = b.train.agg(F.avg("label_reg")).first()[0]
    scored = job(spark, data_dir)
    ours = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label_reg")) ** 2))).first()[0]
    base = scored.agg(F.sqrt(F.avg((F.lit(mean) - F.col("label_reg")) ** 2))).first()[0]
    return ours, base


@pytest.mark.slow
@pytest.mark.xfail(strict=True, reason="with its fixed 150-tree, depth-6 settings the pre-departure regressor "
                   "overfits the few hundred rows that keep every feature and does not beat the training mean")
def test_pre_regressor_beats_training_mean(spark, data_dir):
    ours, base = _regressor_rmse(spark, data_dir, "pre", modeling.train_regressor_pre)
    assert ours < base


@pytest.mark.slow
def test_batch_scoring_returns_every_request(spark, data_dir):
    from contrail.plans import inputs

    out = modeling.batch_score_requests(spark, data_dir)
    n = inputs.requests(spark, data_dir).count()
    assert out.count() == n and out.select("request_id").distinct().count() == n
    reasons = {r["reject_reason"] for r in out.where("status = 'rejected'").collect()}
    assert reasons <= {"missing_field", "bad_airport", "same_airport", "unknown_route"}
    scored = out.where("status = 'scored'")
    assert scored.where(F.col("delay_probability").isNull() | F.col("risk_level").isNull()).count() == 0
    assert out.where("status = 'rejected' AND delay_probability IS NOT NULL").count() == 0


def test_mean_impute_fills_both_splits(spark, data_dir, feats):
    from contrail.sources.sinks import RunFolder

    run = RunFolder(spark, "impute-test")
    means = {r["column_name"]: r["train_mean"] for r in modeling.mean_impute(spark, data_dir, run).collect()}
    assert set(means) == set(IMPUTED_COLUMNS)
    for name, split in zip(("train", "test"), pp.temporal_split(feats), strict=True):
        filled = run.read(name)
        assert filled.count() == split.count()
        gaps = filled.agg(*(F.count_if(F.col(c).isNull() | F.isnan(c)) for c in IMPUTED_COLUMNS)).first()
        assert sum(gaps) == 0
        gap = split.where("temperature IS NULL").count()
        assert gap and filled.where(F.col("temperature") == means["temperature"]).count() >= gap


def test_no_row_is_dropped_when_gaps_are_filled(spark, feats):
    """Columns without any training value are filled with 0, and unknown codes are kept."""
    odd = feats.limit(2000).withColumns({"humidity": F.lit(None).cast("double"), "dewpoint": F.lit(float("nan"))})
    train, test = odd.where("Year <= 2022"), odd.where("Year > 2022").withColumn("Origin", F.lit("new")).withColumn("Dest", F.lit(None).cast("string"))
    for v in ("pre", "post"):
        model = pp.fit_preprocessor(train, v, keep_all=True)
        assert pp.transform(model, train, v).count() == train.count()
        rows = pp.transform(model, test, v)
        at = pp.feature_names(v).index("humidity")
        assert {r["features"][at] for r in rows.select("features").collect()} == {0.0}
        assert rows.count() == test.count() > 0


def test_served_drift_covers_every_numeric_feature(spark, data_dir):
    rows = modeling.served_feature_drift(spark, data_dir).collect()
    assert len(rows) == 27 + 28 and {r["feature"] for r in rows if r["variant"] == "pre"} == set(pp.numeric_features("pre"))
    by = {(r["variant"], r["feature"]): r for r in rows}
    assert by["post", "DepDelay"]["served_missing_pct"] == 0 and by["pre", "Month"]["train_missing_pct"] == 0
    assert all(r["served_mean"] is not None for r in rows)


@pytest.mark.slow
def test_models_of_all_rows(spark, data_dir):
    from contrail.plans import inputs
    from contrail.sources.sinks import RunFolder

    run = RunFolder(spark, "all-rows-test")
    got = {r["variant"]: r for r in modeling.train_on_all_rows(spark, data_dir, run).collect()}
    years = inputs.flights(spark, data_dir).agg(F.count_if(F.col("Year") <= 2023), F.count_if(F.col("Year") == 2024)).first()
    for r in got.values():
        assert (r["train_rows"], r["test_rows"]) == tuple(years)
        assert r["auc"] > 0.5
    assert got["post"]["auc"] > got["pre"]["auc"] and got["post"]["rmse"] < got["pre"]["rmse"]
    models = modeling.training.load_bundle_models({a: f"{run.path}/models/pre/{a}" for a in ("preprocessor", "classifier", "regressor")})
    test = pp.temporal_split(pp.delay_labels(modeling.model_features(spark, data_dir, "hub_weather")[1]))[1]
    assert models[2].transform(pp.transform(models[0], test, "pre")).count() == years[1]
    six = modeling.risk_calibration(spark, data_dir)
    assert six.count() == 6


@pytest.mark.slow
def test_train_and_evaluate_keeps_models_report_and_metrics(spark, data_dir, monkeypatch):
    from contrail.sources.sinks import RunFolder

    runs = []
    monkeypatch.setattr(modeling, "RunFolder", lambda *a: runs.append(RunFolder(*a)) or runs[-1])
    metrics = {r["variant"]: r for r in modeling.train_and_evaluate(spark, data_dir).collect()}
    assert set(metrics) == {"pre", "post"}
    run = next(r for r in runs if "train-and-evaluate" in r.path)
    stored = run.read("result_store").where("store = 'model_metrics' AND stored_at = TIMESTAMP '2026-01-01 00:00:00'").collect()
    assert {r["name"] for r in stored} == {"pre", "post"}
    for r in stored:
        assert f'"auc":{metrics[r["name"]]["auc"]}' in r["payload"]
    assert spark.read.json(run.table_path("evaluation_report")).count() == 2
    for v in ("pre", "post"):
        assert modeling.training.load_bundle_models({a: f"{run.path}/models/{v}/{a}" for a in ("preprocessor", "classifier", "regressor")})[1].getNumTrees == 150


def test_backtest_learns_nothing_from_later_years(spark, tmp_path):
    from contrail.plans import inputs

    source, few = sf_dir("sf0.001"), (3, 3, 0.3)
    for name in (*modeling.MODEL_INPUTS, "hub_weather"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    late = F.when(F.col("FlightDate") >= "2022", F.lit("99.00")).otherwise(F.col("ArrDelay"))
    spark.read.parquet(f"{source}/flight_records.parquet").withColumn("ArrDelay", late).write.mode("overwrite").parquet(f"{tmp_path}/flight_records.parquet")

    plain = {r["test_year"]: r for r in modeling.walk_forward_backtest(spark, source, few).collect()}
    changed = {r["test_year"]: r for r in modeling.walk_forward_backtest(spark, str(tmp_path), few).collect()}
    years = {r["Year"]: r["count"] for r in inputs.flights(spark, source).groupBy("Year").count().collect()}
    assert sorted(plain) == [2020, 2021, 2022, 2023, 2024]
    for year, row in plain.items():
        assert row["test_rows"] == years[year] and row["train_rows"] == sum(n for y, n in years.items() if y < year)
        assert (row == changed[year]) == (year < 2022)
    assert changed[2022]["auc"] is None and changed[2022]["late_pct"] == 100 and plain[2022]["auc"] is not None


@pytest.mark.slow
def test_backtest_beats_chance(spark, data_dir):
    rows = modeling.walk_forward_backtest(spark, data_dir).collect()
    assert sum(r["auc"] for r in rows) / len(rows) > 0.5
