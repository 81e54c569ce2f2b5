"""Training, evaluating and persisting the gradient-boosted delay models.

Two variants are trained on the feature table (with ``cumulative_delay_prior``):
``post`` (after departure, uses ``DepDelay``) and ``pre`` (at booking time).
Each variant has a preprocessor, a classifier of late arrival and a regressor
of arrival minutes. The hour-bucket weather and the previous leg's actual
delay may postdate a booking; the ``pre`` variant still uses them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.models import metrics
from contrail.models import preprocess as pp
from contrail.schema import CLASSIFIER_PARAMS, MAX_BINS, REGRESSOR_PARAMS, SEED

KINDS = ("classifier", "regressor")

# Most training rows in one task, and rows per core up to which the binned rows of several models fit in memory together.
ROWS_PER_TASK = 1_000_000
FEW_ROWS_PER_CORE = 250_000

SCORE_KEYS = ["FlightDate", "Tail_Number", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime"]


def _keys() -> list:
    """Row identifiers of scored flights, with ``CRSDepTime`` back to its integer type."""
    return [F.col(c).cast("int").alias(c) if c == "CRSDepTime" else F.col(c) for c in SCORE_KEYS]


def train_classifier(train: DataFrame, variant: str, params=None) -> GBTClassificationModel:
    trees, depth, step = params or CLASSIFIER_PARAMS[variant]
    gbt = GBTClassifier(
        featuresCol=pp.FEATURES_COL, labelCol="label_cls", maxIter=trees, maxDepth=depth, stepSize=step,
        maxBins=MAX_BINS, seed=SEED, lossType="logistic",
    )
    return gbt.fit(train.withColumn("label_cls", F.col("label_cls").cast("double")))


def train_regressor(train: DataFrame, variant: str, params=None) -> GBTRegressionModel:
    trees, depth, step = params or REGRESSOR_PARAMS[variant]
    gbt = GBTRegressor(
        featuresCol=pp.FEATURES_COL, labelCol="label_reg", maxIter=trees, maxDepth=depth, stepSize=step,
        maxBins=MAX_BINS, seed=SEED, lossType="squared",
    )
    return gbt.fit(train)


@dataclass
class VariantBundle:
    """Fitted artifacts and prepared splits of one model variant."""

    variant: str
    preprocessor: PipelineModel
    train_in: DataFrame
    test_in: DataFrame
    train: DataFrame
    test: DataFrame
    classifier: GBTClassificationModel | None = None
    regressor: GBTRegressionModel | None = None
    metrics: DataFrame | None = None

    @property
    def features(self) -> list[str]:
        return pp.feature_names(self.variant)


def prepare_variant(features: DataFrame, variant: str, keep_all: bool = False) -> VariantBundle:
    """Label, split, fit the preprocessor on training rows and transform both splits; ``keep_all`` fills gaps instead of dropping rows."""
    train_in, _ = pp.temporal_split(pp.delay_labels(features))
    return bundle_from_models(features, variant, pp.fit_preprocessor(train_in, variant, keep_all))


def bundle_from_models(features: DataFrame, variant: str, preprocessor: PipelineModel,
                       classifier: GBTClassificationModel | None = None,
                       regressor: GBTRegressionModel | None = None) -> VariantBundle:
    """A bundle around already fitted artifacts, with both splits transformed."""
    train_in, test_in = pp.temporal_split(pp.delay_labels(features))
    train, test = (pp.transform(preprocessor, split, variant) for split in (train_in, test_in))
    return VariantBundle(variant, preprocessor, train_in, test_in, train, test, classifier, regressor)


def task_count(rows: int, cores: int) -> int:
    """How many parts to train on: one per core, or several if they would exceed :data:`ROWS_PER_TASK`."""
    return cores * max(1, math.ceil(rows / (cores * ROWS_PER_TASK)))


@contextmanager
def training_parts(train: DataFrame, *labels: str, models: int = 1) -> Iterator[tuple[DataFrame, int]]:
    """The features and labels to train on, and the number of rows.

    For every level of every tree, each part of the rows sends counts per node, feature and bin, however few rows it has. So the rows are brought
    into as few parts as keep all cores busy while so many ``models`` are trained side by side. They wait on disk, which leaves the memory to the
    binned rows that MLlib keeps.
    """
    rows = train.select(pp.FEATURES_COL, *labels).persist(StorageLevel.DISK_ONLY)
    try:
        n = rows.count()
        yield rows.coalesce(task_count(n, cores_each(rows.sparkSession, models))), n
    finally:
        rows.unpersist()


def cores_each(spark: SparkSession, models: int) -> int:
    """Cores for each of so many models that are trained side by side."""
    return math.ceil(spark.sparkContext.defaultParallelism / models)


def at_once(spark: SparkSession, models: int, rows: int) -> int:
    """How many models to train side by side: all while their rows fit in memory together, else one.

    Side by side, each model gets by with fewer parts, and one computes while another waits for its next level.
    """
    return models if rows <= spark.sparkContext.defaultParallelism * FEW_ROWS_PER_CORE else 1


def fit_models(wanted: Sequence[tuple[VariantBundle, str]]) -> None:
    """Fit the wanted models, each given as its bundle and one of :data:`KINDS`."""
    spark = wanted[0][0].train.sparkSession
    with ExitStack() as stack:
        parts = {b.variant: stack.enter_context(training_parts(b.train, "label_cls", "label_reg")) for b in {b.variant: b for b, _ in wanted}.values()}
        models = at_once(spark, len(wanted), max(n for _, n in parts.values()))

        def fit(one: tuple[VariantBundle, str]) -> None:
            bundle, kind = one
            train = train_classifier if kind == "classifier" else train_regressor
            rows, n = parts[bundle.variant]
            setattr(bundle, kind, train(rows.coalesce(task_count(n, cores_each(spark, models))), bundle.variant))

        with ThreadPool(models) as pool:
            pool.map(inheritable_thread_target(spark)(fit), wanted, chunksize=1)


def class_probability(df: DataFrame, col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def score_classifier(bundle: VariantBundle, rows: DataFrame | None = None) -> DataFrame:
    """Probability of a late arrival and the 0/1 prediction (probability > 0.5)."""
    rows = bundle.test if rows is None else rows
    out = bundle.classifier.transform(rows)
    p = class_probability(out)
    return out.select(
        *_keys(), "label_cls", p.alias("probability"), (p > 0.5).cast("double").alias("prediction")
    )


def score_regressor(bundle: VariantBundle, rows: DataFrame | None = None) -> DataFrame:
    rows = bundle.test if rows is None else rows
    out = bundle.regressor.transform(rows)
    return out.select(*_keys(), "label_reg", F.col("prediction").cast("double").alias("prediction"))


def feature_importance(bundle: VariantBundle, k: int = 15) -> DataFrame:
    """The classifier's ``k`` most important features by name (importance descending, ties by name)."""
    spark = bundle.train.sparkSession
    imp = bundle.classifier.featureImportances.toArray().tolist()
    rows = sorted(zip(bundle.features, imp), key=lambda t: (-t[1], t[0]))[:k]
    data = [(bundle.variant, i + 1, name, float(v)) for i, (name, v) in enumerate(rows)]
    return spark.createDataFrame(data, "variant string, rank int, feature string, importance double")


def score_both(bundle: VariantBundle) -> DataFrame:
    """Both models' predictions of the test rows, in one pass: ``probability``, ``late`` (0/1) and ``minutes`` beside the labels."""
    classifier = bundle.classifier.copy().setPredictionCol("_late")
    out = bundle.regressor.transform(classifier.transform(bundle.test))
    p = class_probability(out)
    return out.select("label_cls", "label_reg", p.alias("probability"), (p > 0.5).cast("double").alias("late"), F.col("prediction").alias("minutes"))


def evaluate(bundle: VariantBundle, scored: DataFrame | None = None) -> DataFrame:
    """One row of test metrics: kept rows, AUC, accuracy, weighted F1, RMSE, MAE and R².

    Every metric reads the predictions; pass them as ``scored`` (see :func:`score_both`) once they are stored.
    """
    scored = score_both(bundle) if scored is None else scored
    auc = metrics.roc_auc(scored, "label_cls", "probability")
    cm = metrics.classification_metrics(scored, "label_cls", "late")
    rm = metrics.regression_metrics(scored, "label_reg", "minutes")
    counts = bundle.train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(
        scored.agg(F.count(F.lit(1)).alias("test_rows"))
    )
    return (
        counts.crossJoin(auc).crossJoin(cm).crossJoin(rm)
        .select(
            F.lit(bundle.variant).alias("variant"), "train_rows", "test_rows",
            F.round("auc", 4).alias("auc"), F.round("accuracy", 4).alias("accuracy"),
            F.round("f1", 4).alias("f1"), F.round("rmse", 2).alias("rmse"),
            F.round("mae", 2).alias("mae"), F.round("r2", 4).alias("r2"),
        )
    )


def save_bundle(bundle: VariantBundle, path: str) -> dict[str, str]:
    """Save the fitted artifacts of a variant under ``path``; returns their locations."""
    out = {a: f"{path}/{bundle.variant}/{a}" for a in ("preprocessor", *KINDS) if getattr(bundle, a) is not None}
    for artifact, location in out.items():
        getattr(bundle, artifact).write().overwrite().save(location)
    return out


LOADERS = {"preprocessor": PipelineModel, "classifier": GBTClassificationModel, "regressor": GBTRegressionModel}


def load_bundle_models(paths: dict[str, str]):
    return tuple(loader.load(paths[artifact]) for artifact, loader in LOADERS.items())


def roundtrip(bundle: VariantBundle, path: str) -> DataFrame:
    """Save and reload each artifact and check that both score the kept test rows identically."""
    spark: SparkSession = bundle.train.sparkSession
    pre2, cls2, reg2 = load_bundle_models(save_bundle(bundle, path))
    test_in = pp.as_model_input(bundle.test_in, bundle.variant)

    a = bundle.preprocessor.transform(test_in).select(vector_to_array(pp.FEATURES_COL).alias("_a"))
    b = pre2.transform(test_in).select(vector_to_array(pp.FEATURES_COL).alias("_b"))
    same_pre = _same_sets(a, b, "_a", "_b")

    def same_model(m1, m2, cols):
        s1 = m1.transform(bundle.test)
        renamed = s1.select(*[F.col(c).alias(f"_o_{c}") for c in cols], pp.FEATURES_COL)
        s2 = m2.transform(renamed)
        cond = None
        for c in cols:
            left = vector_to_array(f"_o_{c}") if c != "prediction" else F.col(f"_o_{c}")
            right = vector_to_array(c) if c != "prediction" else F.col(c)
            eq = left.eqNullSafe(right)
            cond = eq if cond is None else cond & eq
        return s2.agg(F.coalesce(F.bool_and(cond), F.lit(True)).alias("identical"))

    same_cls = same_model(bundle.classifier, cls2, ["rawPrediction", "probability", "prediction"])
    same_reg = same_model(bundle.regressor, reg2, ["prediction"])
    v = bundle.variant
    return (
        same_pre.select(F.lit(v).alias("variant"), F.lit("preprocessor").alias("artifact"), "identical")
        .unionByName(same_cls.select(F.lit(v).alias("variant"), F.lit("classifier").alias("artifact"), "identical"))
        .unionByName(same_reg.select(F.lit(v).alias("variant"), F.lit("regressor").alias("artifact"), "identical"))
    )


def _same_sets(a: DataFrame, b: DataFrame, ca: str, cb: str) -> DataFrame:
    """True when two single-column frames hold the same multiset of values."""
    ka = a.groupBy(F.col(ca).alias("_v")).agg(F.count(F.lit(1)).alias("_na"))
    kb = b.groupBy(F.col(cb).alias("_v")).agg(F.count(F.lit(1)).alias("_nb"))
    j = ka.join(kb, "_v", "full_outer")
    return j.agg(F.coalesce(F.bool_and(F.col("_na").eqNullSafe(F.col("_nb"))), F.lit(True)).alias("identical"))
