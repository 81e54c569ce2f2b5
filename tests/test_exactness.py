"""Values that must not depend on the size of the input or on the order of its parts."""

from __future__ import annotations

import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.models.metrics import roc_auc
from contrail.sources.archives import zip_csv_scan


def test_auc_of_many_distinct_scores(spark):
    rows = spark.range(0, 400_000, 1, 8).select(
        ((F.col("id") * 7919) % 400_009 / 400_009.0).alias("score"), ((F.col("id") * 31) % 97 < 30).cast("int").alias("noise")
    ).select("score", F.when(F.col("score") + F.col("noise") > 0.9, 1).otherwise(0).alias("label"))
    frame = rows.toPandas().sort_values("score")
    positive = frame["label"].to_numpy() == 1
    ranks = np.arange(1, len(frame) + 1)
    want = (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
    for _ in range(2):
        assert roc_auc(rows, "label", "score").first()[0] == pytest.approx(want, abs=1e-9)


def test_first_csv_in_archive_order(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:  # made-up members
        z.writestr("readme.txt", "x")
        z.writestr("ontime.csv", "a,b\n1,2\n")
        z.writestr("extra.csv", "a,b\n3,4\n")
    assert [tuple(r) for r in zip_csv_scan(spark, str(tmp_path), ["a", "b"]).collect()] == [("1", "2")]
    with zipfile.ZipFile(tmp_path / "b.zip", "w") as z:
        z.writestr("readme.txt", "x")
    with pytest.raises(Exception, match="no .csv member"):
        zip_csv_scan(spark, str(tmp_path), ["a", "b"]).collect()
