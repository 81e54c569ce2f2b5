"""Model metrics as DataFrame aggregates.

Each metric is one distributed aggregation returning a one-row frame, so no
prediction ever travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", buckets: int | None = None) -> DataFrame:
    """Exact area under the ROC curve; ties count one half. Null when a class is empty.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N).
    Positives and negatives are first counted per distinct score (a partial
    aggregate). The "negatives below" prefix sum is distributed: the distinct
    scores are range-partitioned into ``buckets`` ordered ranges, each range
    gets the total of the ranges before it from a tiny per-range table, and a
    window inside each range adds the rest.
    """
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    per_score = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("s"))
        .agg(
            F.count_if(F.col(label) == 1).cast("double").alias("pos"),
            F.count_if(F.col(label) != 1).cast("double").alias("neg"),
        )
    )
    cuts = per_score.approxQuantile("s", [k / n_buckets for k in range(1, n_buckets)], 0.001)  # fixed, so each use sees the same ranges
    ranged = per_score.withColumn("b", F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("s"))) if cuts else F.lit(0))
    bucket_totals = ranged.groupBy("b").agg(F.sum("neg").alias("bneg"))
    offsets = bucket_totals.select(
        "b",
        F.coalesce(
            F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        ).alias("off"),
    )
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    credited = ranged.join(F.broadcast(offsets), "b").select(
        "pos",
        "neg",
        (F.col("off") + F.coalesce(F.sum("neg").over(within), F.lit(0.0))).alias("below"),
    )
    return credited.agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0)).alias("credit"),
    ).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("credit") / (F.col("P") * F.col("N"))).alias("auc")
    )


def classification_metrics(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Accuracy and support-weighted F1 over classes 0 and 1, from one confusion-matrix aggregate."""
    y, p = F.col(label).cast("int"), F.col(predicted).cast("int")
    cm = df.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.count_if((y == 1) & (p == 1)).cast("double").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("double").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("double").alias("fn"),
        F.count_if((y == 0) & (p == 0)).cast("double").alias("tn"),
    )

    def f1(tp, fp, fn):
        denom = 2 * F.col(tp) + F.col(fp) + F.col(fn)
        return F.when(denom > 0, 2 * F.col(tp) / denom).otherwise(F.lit(0.0))

    pos_share = (F.col("tp") + F.col("fn")) / F.col("n")
    neg_share = (F.col("tn") + F.col("fp")) / F.col("n")
    return cm.select(
        F.when(F.col("n") > 0, (F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
        F.when(F.col("n") > 0, pos_share * f1("tp", "fp", "fn") + neg_share * f1("tn", "fn", "fp")).alias("f1"),
    )


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R-squared (1 - SSE / total sum of squares about the label mean)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = p - y
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )
