"""Preparing feature rows for the delay models.

Preprocessing is an MLlib ``Pipeline`` fitted on training rows only:
mean imputation of the ripple, weather and history columns, frequency-ordered
indexing of carrier and airport codes (unseen and null codes share one extra
index), and a vector assembler that skips rows still missing a feature.
Flags, ``flight_leg`` and ``route_total_flights`` are not imputed, so rows from
non-hub origins, hours without weather codes or tail-less aircraft are dropped.

Fitted with ``keep_all``, the preprocessor fills every gap instead and drops no row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.schema import (
    CATEGORICAL_FEATURES,
    IMPUTED_COLUMNS,
    LATE_THRESHOLD_MINUTES,
    POST_NUMERIC_FEATURES,
    PRE_NUMERIC_FEATURES,
    TEST_YEAR,
    TRAIN_THROUGH_YEAR,
)

INDEX_SUFFIX = "_idx"
FEATURES_COL = "features"


def numeric_features(variant: str) -> list[str]:
    if variant == "post":
        return list(POST_NUMERIC_FEATURES)
    if variant == "pre":
        return list(PRE_NUMERIC_FEATURES)
    raise ValueError(f"unknown variant {variant!r}")


def feature_names(variant: str) -> list[str]:
    """Model inputs in assembler order; indexed codes appear under their column name."""
    return numeric_features(variant) + list(CATEGORICAL_FEATURES)


def temporal_split(df: DataFrame, through: int = TRAIN_THROUGH_YEAR, test: int = TEST_YEAR):
    """Train on ``Year <= through``, test on ``Year = test`` (partition-pruned when stored by Year)."""
    return df.where(F.col("Year") <= through), df.where(F.col("Year") == test)


def delay_labels(df: DataFrame, threshold: int = LATE_THRESHOLD_MINUTES) -> DataFrame:
    """``label_cls`` = ArrDelay > threshold (0/1); ``label_reg`` = ArrDelay."""
    return df.withColumns(
        {
            "label_cls": (F.col("ArrDelay") > threshold).cast("int"),
            "label_reg": F.col("ArrDelay").cast("double"),
        }
    )


def as_model_input(df: DataFrame, variant: str) -> DataFrame:
    """Cast every numeric feature to double (the imputer keeps input types, so an
    integer column's mean would otherwise be truncated)."""
    return df.withColumns({c: F.col(c).cast("double") for c in numeric_features(variant) if c in df.columns})


def gap_filler(values: dict[str, float]) -> SQLTransformer:
    """A stage that puts a fixed value for null and NaN in each of the named columns; it is saved with its values."""
    filled = ", ".join(f"coalesce(nanvl({c}, NULL), {float(v)!r}D) AS {c}" for c, v in values.items())
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(values)}), {filled} FROM __THIS__")


def gap_values(train: DataFrame, variant: str) -> dict[str, float]:
    """What fills each numeric feature: the training mean for the imputed columns, 0 for the others and for columns without any value."""
    means = {r["column_name"]: r["train_mean"] for r in training_means(train).collect()}  # one row a column
    return {c: means.get(c) or 0.0 for c in numeric_features(variant)}


def build_preprocessor(variant: str, values: dict[str, float] | None = None) -> Pipeline:
    """Stages to fit. With ``values`` every gap is filled with them, else the imputer learns means and rows with other gaps are skipped."""
    if values is None:
        imputed = [c for c in IMPUTED_COLUMNS if c in numeric_features(variant)]
        filler = Imputer(strategy="mean", inputCols=imputed, outputCols=imputed)
    else:
        filler = gap_filler(values)
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCols=[c + INDEX_SUFFIX for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    assembler = VectorAssembler(
        inputCols=numeric_features(variant) + [c + INDEX_SUFFIX for c in CATEGORICAL_FEATURES],
        outputCol=FEATURES_COL,
        handleInvalid="skip" if values is None else "error",
    )
    return Pipeline(stages=[filler, indexer, assembler])


def fit_preprocessor(train: DataFrame, variant: str, keep_all: bool = False) -> PipelineModel:
    """Fit imputation, indexing and assembly on training rows only; with ``keep_all`` no row is ever dropped."""
    values = gap_values(train, variant) if keep_all else None
    return build_preprocessor(variant, values).fit(as_model_input(train, variant))


def transform(model: PipelineModel, df: DataFrame, variant: str) -> DataFrame:
    return model.transform(as_model_input(df, variant))


def training_means(train: DataFrame, cols=IMPUTED_COLUMNS) -> DataFrame:
    """Per-column mean over training rows, ignoring null and NaN (one row per column)."""
    agg = train.agg(
        *[F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(f"m{i}")
          for i, c in enumerate(cols)]
    )
    stacked = ", ".join(f"'{c}', m{i}" for i, c in enumerate(cols))
    return agg.select(F.expr(f"stack({len(cols)}, {stacked}) AS (column_name, train_mean)"))


def category_index(train: DataFrame, cols=CATEGORICAL_FEATURES) -> DataFrame:
    """Index of each seen code per column: descending training frequency, ties by code.

    The counts are one partial aggregate; the ranking window runs per column
    over distinct codes only.
    """
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_e")
    ).select("_e.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("column_name").orderBy(F.col("_n").desc(), F.col("value"))
    return counts.select(
        "column_name", "value", (F.row_number().over(w) - 1).cast("double").alias("idx")
    )
