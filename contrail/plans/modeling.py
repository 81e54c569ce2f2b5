"""Model jobs: preprocessing statistics, training, evaluation, persistence and scoring.

The feature table of a folder is built once and written to the run folder
(cutting its lineage), and each variant is fitted once. Later jobs reuse them until
the input files, the model settings or the feature version change.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schema
from contrail.models import preprocess as pp
from contrail.models import training
from contrail.models.backtest import predict_year, year_quality
from contrail.models.monitoring import calibration, drift
from contrail.models.training import VariantBundle
from contrail.operators import history
from contrail.operators import requests as req
from contrail.operators.documents import KEEP_NULLS
from contrail.plans import features as feature_jobs
from contrail.plans import inputs
from contrail.schema import MODEL_NAMES, TEST_YEAR, TRAIN_THROUGH_YEAR, VARIANTS
from contrail.sources import dimensions as dims
from contrail.sources import store
from contrail.sources.sinks import RunFolder, work_root

# What this application has built or loaded, by application and cache folder (and variant).
_FEATURES: dict[tuple[str, str], tuple[RunFolder, DataFrame]] = {}
_BUNDLES: dict[tuple[str, str, str], VariantBundle] = {}

# Input tables whose content determines the feature table and the models, besides the weather reports.
MODEL_INPUTS = ["flight_records", "airport_list", "hub_zones"]
WEATHER = "weather_obs"


def _key(spark: SparkSession, data_dir: str, weather: str = WEATHER) -> tuple[str, str]:
    return spark.sparkContext.applicationId, _cache_dir(spark, data_dir, weather)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def input_fingerprint(spark: SparkSession, data_dir: str, weather: str = WEATHER) -> str:
    """Hash of the model input files (names, sizes, modification times), the model settings and the feature version."""
    parts = [repr((schema.FEATURE_VERSION, schema.CLASSIFIER_PARAMS, schema.REGRESSOR_PARAMS, schema.MAX_BINS, schema.SEED,
                   *(pp.feature_names(v) for v in VARIANTS)))]
    for name in (*MODEL_INPUTS, weather):
        fs, root = _fs(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        files = fs.listFiles(root, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def _cache_dir(spark: SparkSession, data_dir: str, weather: str = WEATHER) -> str:
    return f"{work_root(spark)}/contrail/model-cache/{input_fingerprint(spark, data_dir, weather)}"


def _read_pointer(spark: SparkSession, pointer: str) -> str | None:
    """The completed artifact folder a pointer file names, if the pointer exists."""
    fs, p = _fs(spark, pointer)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_pointer(spark: SparkSession, pointer: str, target: str) -> None:
    """Record a completed artifact folder; an existing pointer (another writer won) is left alone."""
    fs, p = _fs(spark, pointer)
    if fs.exists(p):
        return
    out = fs.create(p, False)
    try:
        out.write(bytearray(target.encode("utf-8")))
    finally:
        out.close()


def model_features(spark: SparkSession, data_dir: str, weather: str = WEATHER) -> tuple[RunFolder, DataFrame]:
    """The feature table with ``cumulative_delay_prior`` and the reports of table ``weather``, written once per fingerprint.

    The written table is found again by later applications through a pointer
    in the model cache (see :func:`input_fingerprint`), so lineage is
    cut and the table is not rebuilt. It is written as the rotations leave it: models read nearly all years, and dealing its wide rows by month
    would shuffle them once more.
    """
    k = _key(spark, data_dir, weather)
    if k not in _FEATURES:
        pointer = f"{_cache_dir(spark, data_dir, weather)}/features.path"
        path = _read_pointer(spark, pointer)
        run = RunFolder(spark, "model-features")
        if path is None:
            path = run.write(feature_jobs.features(spark, data_dir, with_prior=True, table=weather), "features")
            _write_pointer(spark, pointer, path)
        _FEATURES[k] = (run, spark.read.parquet(path))
    return _FEATURES[k]


def _pointer(spark: SparkSession, data_dir: str, weather: str, name: str, artifact: str) -> str:
    return f"{_cache_dir(spark, data_dir, weather)}/{name}-{artifact}.path"


def prepared(spark: SparkSession, data_dir: str, variant: str, keep_all: bool = False, weather: str = WEATHER) -> VariantBundle:
    """The variant's preprocessor and both splits, with the models fitted so far."""
    name = f"{variant}-all" if keep_all else variant
    k = _key(spark, data_dir, weather) + (name,)
    if k not in _BUNDLES:
        features = model_features(spark, data_dir, weather)[1]
        saved = _read_pointer(spark, _pointer(spark, data_dir, weather, name, "preprocessor"))
        _BUNDLES[k] = (
            training.bundle_from_models(features, variant, training.LOADERS["preprocessor"].load(saved)) if saved
            else training.prepare_variant(features, variant, keep_all)
        )
    return _BUNDLES[k]


def fitted_variants(
    spark: SparkSession, data_dir: str, variants=VARIANTS, kinds=training.KINDS, keep_all: bool = False, weather: str = WEATHER
) -> dict[str, VariantBundle]:
    """Bundles with the models of these ``kinds``, each trained once per fingerprint. Only what is still missing is trained, and all of it at once.

    With ``keep_all`` the models learn from every flight, with gaps filled. Models saved by an earlier application under the same fingerprint are
    loaded instead of retrained (reloaded models score identically).
    """
    bundles = {v: prepared(spark, data_dir, v, keep_all, weather) for v in variants}

    def pointer(variant: str, artifact: str) -> str:
        return _pointer(spark, data_dir, weather, f"{variant}-all" if keep_all else variant, artifact)

    missing = []
    for v, b in bundles.items():
        for kind in (k for k in kinds if getattr(b, k) is None):
            saved = _read_pointer(spark, pointer(v, kind))
            if saved is None:
                missing.append((b, kind))
            else:
                setattr(b, kind, training.LOADERS[kind].load(saved))
    if missing:
        training.fit_models(missing)
        run = RunFolder(spark, "models")
        for v in dict.fromkeys(b.variant for b, _ in missing):
            for artifact, path in training.save_bundle(bundles[v], run.path).items():
                _write_pointer(spark, pointer(v, artifact), path)
    return bundles


def fitted(spark: SparkSession, data_dir: str, variant: str, kinds=training.KINDS) -> VariantBundle:
    """One variant of :func:`fitted_variants`."""
    return fitted_variants(spark, data_dir, [variant], kinds)[variant]


def measured(spark: SparkSession, bundle: VariantBundle) -> DataFrame:
    """Metrics of both models on the test rows, whose predictions are stored before they are measured."""
    if bundle.metrics is None:
        run = RunFolder(spark, "test-scores")
        scored = spark.read.parquet(run.write(training.score_both(bundle), "scored"))
        bundle.metrics = spark.read.parquet(run.write(training.evaluate(bundle, scored), "metrics"))
    return bundle.metrics


# ---------------------------------------------------------------- preprocessing jobs


def mean_impute(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """Fill the ripple, weather and history features of both splits with their training means.

    The filled splits are written as tables ``train`` and ``test`` of ``run``; returns the means.
    """
    run = run or RunFolder(spark, "mean-impute")
    train, test = pp.temporal_split(model_features(spark, data_dir)[1])
    means = spark.read.parquet(run.write(pp.training_means(train), "means"))
    filler = pp.gap_filler({r["column_name"]: r["train_mean"] for r in means.collect() if r["train_mean"] is not None})  # one row a column
    for name, split in (("train", train), ("test", test)):
        run.write(filler.transform(split), name)
    return means


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = pp.temporal_split(model_features(spark, data_dir)[1])
    return pp.category_index(train)


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and rows kept after preprocessing, per variant and split."""
    out = None
    for v in VARIANTS:
        b = prepared(spark, data_dir, v)
        for split, before, after in (("train", b.train_in, b.train), ("test", b.test_in, b.test)):
            row = before.agg(F.count(F.lit(1)).alias("rows_in")).crossJoin(
                after.agg(F.count(F.lit(1)).alias("rows_kept"))
            ).select(F.lit(v).alias("variant"), F.lit(split).alias("split"), "rows_in", "rows_kept")
            out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- training jobs


def train_classifier_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.score_classifier(fitted(spark, data_dir, "post", ["classifier"]))


def train_classifier_pre(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.score_classifier(fitted(spark, data_dir, "pre", ["classifier"]))


def train_regressor_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.score_regressor(fitted(spark, data_dir, "post", ["regressor"]))


def train_regressor_pre(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.score_regressor(fitted(spark, data_dir, "pre", ["regressor"]))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    bundles = fitted_variants(spark, data_dir, kinds=["classifier"])
    return training.feature_importance(bundles["post"]).unionByName(training.feature_importance(bundles["pre"]))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunFolder(spark, "model-roundtrip")
    out = None
    for b in fitted_variants(spark, data_dir).values():
        r = training.roundtrip(b, run.path)
        out = r if out is None else out.unionByName(r)
    return out


def evaluation_report(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """Per variant: split years, feature list, top 15 features and test metrics; also written as documents."""
    out = None
    for v, b in fitted_variants(spark, data_dir).items():
        top = training.feature_importance(b).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "feature"))), lambda x: x["feature"])
            .alias("top_features")
        )
        m = measured(spark, b)
        row = m.crossJoin(top).select(
            F.lit(v).alias("variant"),
            F.lit(f"2019-{TRAIN_THROUGH_YEAR}").alias("train_years"),
            F.lit(TEST_YEAR).cast("int").alias("test_year"),
            F.array(*[F.lit(f) for f in b.features]).alias("features"),
            "top_features", "auc", "f1", "accuracy", "r2", "rmse", "mae",
        )
        out = row if out is None else out.unionByName(row)
    run = run or RunFolder(spark, "evaluation")
    path = run.table_path("evaluation_report")
    out.write.mode("errorifexists").partitionBy("variant").json(path)
    return spark.read.schema(out.schema).json(path).select(*out.columns)


def train_and_evaluate(spark: SparkSession, data_dir: str,
                       at: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Train both variants, save their artifacts, write the evaluation report and
    upsert the metrics into the result store (a new snapshot); returns the metrics."""
    run = RunFolder(spark, "train-and-evaluate")
    metrics = None
    for b in fitted_variants(spark, data_dir).values():
        training.save_bundle(b, run.table_path("models"))
        m = measured(spark, b)
        metrics = m if metrics is None else metrics.unionByName(m)
    metrics_path = run.write(metrics, "metrics")
    metrics = spark.read.parquet(metrics_path)
    evaluation_report(spark, data_dir, run)
    updates = metrics.select(
        F.lit("model_metrics").alias("store"), F.col("variant").alias("name"),
        F.to_json(F.struct(*metrics.columns), KEEP_NULLS).alias("payload"),
    )
    run.write(store.keyed_upsert(inputs.result_store(spark, data_dir), updates, ("store", "name"), at), "result_store")
    return metrics


def train_on_all_rows(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """Train and evaluate both variants on every clean flight, with hub weather and every gap filled.

    The preprocessor (with its fill values), classifier and regressor of each variant are saved under ``models``.
    """
    run = run or RunFolder(spark, "train-on-all-rows")
    metrics = None
    for b in fitted_variants(spark, data_dir, keep_all=True, weather="hub_weather").values():
        training.save_bundle(b, run.table_path("models"))
        m = measured(spark, b)
        metrics = m if metrics is None else metrics.unionByName(m)
    return spark.read.parquet(run.write(metrics, "metrics"))


def walk_forward_backtest(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """Quality of the pre-departure delay classifier on every year but the first, trained on the years before it.

    On few flights the years are trained side by side. Their predictions are stored before they are measured.
    """
    run, table = RunFolder(spark, "backtest"), model_features(spark, data_dir, "hub_weather")[1]
    flights = {r["Year"]: r["count"] for r in table.groupBy("Year").count().collect()}  # one row a year
    tested = sorted(flights)[1:]
    models = training.at_once(spark, max(1, len(tested)), sum(flights.values()))

    def one(year: int) -> DataFrame:
        sums = history.route_carrier_sums(table, through=year - 1)
        stored = spark.read.schema(sums.schema).parquet(run.write(sums, f"history-{year}"))
        scores = predict_year(table, history.histories(stored), year, params=params, models=models)
        predicted = spark.read.parquet(run.write(scores, f"predicted-{year}"))
        earlier = sum(n for y, n in flights.items() if y < year)
        return year_quality(predicted).select(F.lit(year).alias("test_year"), F.lit(earlier).cast("long").alias("train_rows"), "*")

    with ThreadPool(models) as pool:
        years = pool.map(inheritable_thread_target(spark)(one), tested, chunksize=1)
    return reduce(DataFrame.unionByName, years)


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the test flights of each risk level really arrived late, per variant."""
    scored = None
    for v, b in fitted_variants(spark, data_dir, kinds=["classifier"]).items():
        one = training.score_classifier(b).select(F.lit(v).alias("variant"), "probability", "label_cls")
        scored = one if scored is None else scored.unionByName(one)
    return calibration(scored)


# ---------------------------------------------------------------- scoring


def with_distance(normalized: DataFrame, routes: DataFrame) -> DataFrame:
    """Each request with its route's ``Distance`` and ``_reason``, why it cannot be scored (else null).

    Rejections in order: missing_field, bad_airport, same_airport, unknown_route. ``routes`` has one distance per normalized pair.
    """
    r = routes.select(F.col("Origin").alias("_ro"), F.col("Dest").alias("_rd"),
                      F.col("avg_distance_miles").alias("Distance"))
    joined = normalized.join(r, (normalized["Origin"] == r["_ro"]) & (normalized["Dest"] == r["_rd"]), "left")
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("Origin") == F.col("Dest"), "same_airport"),
        F.when(F.col("_ro").isNull(), "unknown_route"),
    )
    return joined.withColumn("_reason", reason).drop("_ro", "_rd")


def score_requests(normalized: DataFrame, routes: DataFrame, bundles: dict[str, VariantBundle]) -> DataFrame:
    """Score every valid request with its variant's models; rejected requests keep null scores."""
    base = with_distance(normalized, routes)
    model_name = F.when(F.col("variant") == "pre", MODEL_NAMES["pre"]).otherwise(MODEL_NAMES["post"])
    out_cols = ["request_id", "model", "status", "reject_reason", "delay_probability",
                "is_delayed_predicted", "estimated_delay_minutes", "risk_level"]
    rejected = base.where(F.col("_reason").isNotNull() | ~F.col("variant").isin(*bundles.keys())).select(
        "request_id", model_name.alias("model"), F.lit("rejected").alias("status"),
        F.coalesce(F.col("_reason"), F.lit("unknown_variant")).alias("reject_reason"),
        F.lit(None).cast("double").alias("delay_probability"),
        F.lit(None).cast("boolean").alias("is_delayed_predicted"),
        F.lit(None).cast("double").alias("estimated_delay_minutes"),
        F.lit(None).cast("string").alias("risk_level"),
    )
    out = rejected
    for v, b in bundles.items():
        rows = base.where(F.col("_reason").isNull() & (F.col("variant") == v))
        prepped = pp.transform(b.preprocessor, rows, v)
        cls = b.classifier.copy().setPredictionCol("_cls_pred").setProbabilityCol("_prob") \
            .setRawPredictionCol("_raw")
        scored = b.regressor.transform(cls.transform(prepped))
        p = training.class_probability(scored, "_prob")
        out = out.unionByName(
            scored.select(
                "request_id", F.lit(MODEL_NAMES[v]).alias("model"), F.lit("scored").alias("status"),
                F.lit(None).cast("string").alias("reject_reason"),
                F.round(p, 4).alias("delay_probability"),
                (p > 0.5).alias("is_delayed_predicted"),
                F.round(F.col("prediction"), 1).alias("estimated_delay_minutes"),
                req.risk_level(F.round(p, 4)).alias("risk_level"),
            )
        )
    return out.select(*out_cols)


def request_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One distance per normalized route pair."""
    return dims.unique_route_distances(inputs.routes(spark, data_dir))


def batch_score_requests(spark: SparkSession, data_dir: str, requests_df: DataFrame | None = None,
                         log: RunFolder | None = None) -> DataFrame:
    """Validate, resolve, score and log every request; one result row per request.

    The prediction log gets each result with its resolved input, the model
    name and the UTC time it was logged.
    """
    requests_df = requests_df if requests_df is not None else inputs.requests(spark, data_dir)
    normalized = req.normalize_requests(requests_df)
    bundles = fitted_variants(spark, data_dir)
    results = score_requests(normalized, request_routes(spark, data_dir), bundles)
    log = log or RunFolder(spark, "prediction-log")
    append_prediction_log(results, normalized, request_routes(spark, data_dir), log.table_path("predictions"))
    return spark.read.parquet(log.table_path("predictions")).select(*results.columns)


def append_prediction_log(results: DataFrame, normalized: DataFrame, routes: DataFrame, path: str) -> None:
    """Append results with their resolved input and the UTC log time.

    Inputs are re-derived by joining the request rows with the
    routes, and meet the results by ``request_id`` (each request once).
    """
    r = routes.select(F.col("Origin").alias("_ro"), F.col("Dest").alias("_rd"),
                      F.col("avg_distance_miles").alias("Distance"))
    inputs_ = normalized.join(r, (normalized["Origin"] == r["_ro"]) & (normalized["Dest"] == r["_rd"]), "left")
    inputs_ = inputs_.select(
        F.col("request_id").alias("_iid"),
        F.struct(*[c for c in normalized.columns if c != "request_id"], "Distance").alias("input"),
    )
    logged = results.join(inputs_, results["request_id"] == inputs_["_iid"], "left").drop("_iid")
    logged.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(path)


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.normalize_requests(inputs.requests(spark, data_dir))


def resolve_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.resolve_distance(req.normalize_requests(inputs.requests(spark, data_dir)),
                                request_routes(spark, data_dir))


def served_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric model feature as served in scorable requests against the training data, before imputation."""
    train, _ = pp.temporal_split(model_features(spark, data_dir)[1])
    served = with_distance(req.normalize_requests(inputs.requests(spark, data_dir)), request_routes(spark, data_dir)).where("_reason IS NULL")
    return drift(train, served, {v: pp.numeric_features(v) for v in VARIANTS})
