"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int):
    """``crc32`` of the id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", folds: int = 0, held_out: int = 0
) -> DataFrame:
    """The documents of at most ``per_class`` ids for each value 0 and 1 of ``label``, with the columns of ``docs`` and ``label``.

    Which ids are taken depends on a hash of the id alone. With ``folds``, ids in
    the fold ``held_out`` are never taken. Ids with a null label, or with both
    labels, are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
    if folds:
        known = known.where(fold(id_col, folds) != held_out)
    known = (
        known.groupBy(id_col).agg(F.min(label).cast("int").alias("low"), F.max(label).cast("int").alias("high")).where("low = high")
        .join(docs.select(id_col).distinct(), id_col, "left_semi")
        .select(id_col, F.col("low").alias("_label"))
    )
    order = F.xxhash64(id_col, F.lit(17))
    taken = [known.where(F.col("_label") == k).orderBy(order, id_col).limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(taken[0].union(taken[1]))  # 2 * per_class ids at most
    return docs.drop(label).join(chosen, id_col).withColumnRenamed("_label", label)
