"""The corpus pipeline stage by stage, on documents made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from contrail.llm import mixing, surrogates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, verdict string, _row string, topic string, mix int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, with exact and near copies, bad texts, odd ones and columns that stages use for themselves."""
    rng, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    words = [a + b for a in "ba de fi go lu ma ne pi ro su".split() for b in "ren tal mok vis der".split()]
    clean = [" ".join(rng.choice(words) for _ in range(rng.randrange(60, 200))) for _ in range(240)]
    texts = {100 + i: t for i, t in enumerate(clean)}
    texts |= {1000 + i: texts[100 + i] for i in range(30)}  # exact copies
    texts |= {10 + i: texts[140 + i] + " and more" for i in range(30)}  # near copies with smaller ids
    texts |= {2000 + i: " ".join(f"{w}***" for w in clean[i].split()) for i in range(80)}  # bad
    texts |= {3000: None, 3001: "", 3002: "few words"}
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b"]), len(t or ""), "v", "r", "t", 5) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    known = [(i, int(i < 2000), 0) for i in texts if i % 2 == 0]
    spark.createDataFrame(known, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_one_of_each_text_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    good = pipeline.quality_rules(spark, docs, folder)
    ids = {r["doc_id"] for r in good.collect()}
    assert not ids & {3000, 3001, 3002} and sum(i >= 2000 for i in ids) <= 2 and len(ids) >= 295
    exact = pipeline.exact_dedup(spark, good, folder)
    assert sorted(r["doc_id"] for r in exact.collect()) == sorted(i for i in ids if not 1000 <= i < 2000)
    near = pipeline.near_dedup(spark, exact, folder)
    left = {r["doc_id"] for r in near.collect()}
    assert left == {i for i in ids if i < 1000 or i >= 2000} - {140 + i for i in range(30) if 10 + i in ids}
    mixed = pipeline.mix_sources(spark, near, folder)
    rows = mixed.collect()
    assert 0 < len(rows) < len(left)
    for stage in (good, exact, near, mixed):
        assert stage.columns == docs.columns
    assert all(r == before[r["doc_id"]] for r in rows)
    packed = pipeline.packing(spark, mixed, folder)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in rows}


def test_whole_run_and_empty_tables(spark, folder):
    packed = pipeline.run(spark, folder)
    assert packed.count() > 0 and "sequence_id" in packed.columns
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_raking_reaches_slow_targets(spark):
    """Nearly monolingual sources bind languages to sources, so weights come closer in many small steps."""
    cells = spark.createDataFrame([("a", "x", 1_000_000), ("a", "y", 3000), ("b", "x", 3000), ("b", "y", 1_000_000)], "source string, lang string, tokens long")
    budget = 5000.0
    out = mixing.rake(cells, {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.7, "y": 0.3}}, budget)
    for column, value, share in (("source", "a", 0.5), ("lang", "x", 0.7)):
        assert abs(out.where(F.col(column) == value).agg(F.sum("weight")).first()[0] / budget - share) <= 0.001


def test_more_names_than_short_surrogates(spark):
    """45,000 made-up Cyrillic surnames, where names of four syllables give 38,416 surrogates."""
    letters = F.array(*map(F.lit, "абвгдежзик"))
    name = F.concat(F.lit("Господин Щ"), *(F.element_at(letters, (F.col("id") / 10**k).cast("int") % 10 + 1) for k in range(5)))
    out = surrogates.with_surrogates(spark.range(45_000).select(name.alias("text")), "key")
    assert out.select("text").distinct().count() == 45_000 and out.where("n_replaced != 1").isEmpty()


def test_long_keys_are_replaced(spark):
    key = "0123456789abcdef" * 8  # made up
    assert key not in surrogates.with_surrogates(spark.createDataFrame([(f"see {key} there",)], "text string"), "key").first()["text"]
