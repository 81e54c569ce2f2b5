"""The corpus operators applied to the tables of a folder, each as a function of ``(spark, folder)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.exact_dedup import content_sort
from contrail.llm.filter_audit import filter_audit
from contrail.llm.hidden_markov import score_texts
from contrail.llm.labelled import fold
from contrail.llm.mixing import mixture, topic_of
from contrail.llm.near_dup import near_duplicates
from contrail.llm.packing import pack
from contrail.llm.quality_rules import judge
from contrail.llm.spelling import spelling_forms, vocabulary
from contrail.llm.subword_quality import subword_quality
from contrail.llm.surrogates import with_surrogates
from contrail.llm.toxic_compression import compression_toxicity
from contrail.llm.url_filter import judge_urls


#: Kinds of text that the mixture balances, by phrases that mark them.
TOPICS = {"licensing": "licensed under;Licensed under;the MIT License", "tables": " | ", "contact": "@;+1 ("}
#: Sources and topics are evened out, languages get fixed proportions.
MIXTURE = {"source": 0.5, "lang": {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, "topic": 0.7}
#: Sites and sections of sites whose pages are taken or left.
ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _with_fold(scored: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", "predicted")


def compression_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    return _with_fold(compression_toxicity(documents(spark, folder), labels(spark, folder), folds=5, held_out=0), 5, 0)


def subword_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from training."""
    return _with_fold(subword_quality(documents(spark, folder), labels(spark, folder), folds=3, held_out=1), 3, 1)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the fixed and the learned rules keep it."""
    judged = judge(documents(spark, folder), labels(spark, folder))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
    return judged.select("doc_id", *(F.col(f"verdict.{c}") for c in columns))


def content_sort_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the one with the largest id stays."""
    return content_sort(documents(spark, folder), keep="largest")


def lsh_forest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents over four-word shingles."""
    return near_duplicates(documents(spark, folder), width=4)


def balanced_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its sampling probability, raked to source, language and topic, and whether it is taken."""
    docs = documents(spark, folder).withColumn("topic", topic_of(F.col("text"), TOPICS))
    return mixture(docs, MIXTURE).select("doc_id", "source", "lang", "topic", "mix.tokens", "mix.probability", "mix.selected")


def hidden_markov_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents; a fifth of the ids is held out from training."""
    held_out = fold("doc_id", 5) == 1
    scored = score_texts(documents(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def surrogate_texts(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents, with surrogates for the personal data in their texts.

    Give the same secret ``key`` to get the same surrogates in several runs; without one, a run makes up its own.
    """
    return with_surrogates(documents(spark, folder), key or secrets.token_hex(32))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack(documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by a rule or by a model of the URLs that rules decide."""
    judged = judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.score")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, some with a letter left out, and the frequent word that each is a variant of."""
    return spelling_forms(vocabulary(documents(spark, folder), slips=97))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    return filter_audit(documents(spark, folder), labels(spark, folder))
