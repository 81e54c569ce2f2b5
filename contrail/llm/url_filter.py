"""Allowing and blocking URLs by rules, and by a learned model where no rule fits.

The model is a set of gradient-boosted trees over lexical features: length, depth, share of digits, entropy
of the host, number of parameters, and how often URLs with the same suffix were blocked. It learns from labelled URLs.

Only DataFrame functions and Spark's own trees are used, so no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Scratch

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "host_length", "depth", "labels", "hyphens", "digit_ratio", "entropy", "parameters", "suffix_rate", "site_rate"]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to parameters or fragment."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain, and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, start = rule.split("/", 1)
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.when(size > 0, -F.aggregate(F.filter(counts, lambda p: p > 0), F.lit(0.0), lambda s, p: s + p * F.log2(p))).otherwise(0.0)


def with_lexical(urls: DataFrame, url_col: str) -> DataFrame:
    """Adds the features that a URL has by itself, its ``suffix`` (last label of the host) and ``site`` (the last three)."""
    url, host, path = F.coalesce(F.col(url_col), F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": F.regexp_count(path, F.lit("[^/]+")).cast("double"),
        "labels": F.regexp_count(host, F.lit("[^.]+")).cast("double"),
        "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
        "suffix": F.substring_index(host, ".", -1),
        "site": F.substring_index(host, ".", -3),
    })


class UrlModel:
    """Gradient-boosted trees and the block rates of suffixes and sites, learned from labelled URLs."""

    def __init__(self, trees: GBTClassificationModel | None, rates: dict[str, DataFrame], rate: float):
        self.trees, self.rates, self.rate = trees, rates, rate

    def vectors(self, lexical: DataFrame) -> DataFrame:
        for name, rates in self.rates.items():
            lexical = lexical.join(F.broadcast(rates), name, "left").withColumn(f"{name}_rate", F.coalesce(f"{name}_rate", F.lit(self.rate)))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lexical)

    def with_score(self, urls: DataFrame, url_col: str, score_col: str) -> DataFrame:
        """Adds the chance that a URL is to be blocked. ``urls`` has the columns ``host`` and ``path``."""
        if self.trees is None:
            return urls.withColumn(score_col, F.lit(self.rate))
        scored = self.trees.transform(self.vectors(with_lexical(urls, url_col)))
        return scored.select(*(F.col(f"`{c}`") for c in urls.columns), vector_to_array("probability")[1].alias(score_col))


def train(labelled: DataFrame, url_col: str, per_class: int = 20_000, trees: int = 20, depth: int = 4, seed: int = 7) -> UrlModel:
    """A model of ``labelled`` (``host``, ``path``, the URL and ``blocked``, 0 or 1).

    It learns from the ``per_class`` URLs of each class that come first by a hash of the URL. That also bounds the tables of block rates. With
    only one class, every score is that class; without any URL it is 0.
    """
    scratch = Scratch(labelled.sparkSession, "url-filter")
    order = F.xxhash64(url_col)
    taken = [labelled.where(F.col("blocked") == k).orderBy(order, url_col).limit(per_class) for k in (0, 1)]
    sample = scratch.store(with_lexical(taken[0].union(taken[1]), url_col).withColumn("half", F.pmod(F.xxhash64(url_col, F.lit(seed)), F.lit(2))), "sample")
    counts = dict(sample.groupBy("blocked").count().collect())
    if len(counts) < 2:
        return UrlModel(None, {}, float(next(iter(counts), 0)))
    # Both classes weigh the same: how often the labels say "blocked" is no evidence on other URLs.
    sample = sample.withColumn("weight", F.lit(0.5 * sum(counts.values())) / F.when(F.col("blocked") == 1, counts[1]).otherwise(counts[0]))

    def rates(of: DataFrame, name: str) -> DataFrame:
        return of.groupBy(name).agg(((F.sum(F.col("blocked") * F.col("weight")) + 5) / (F.sum("weight") + 10)).alias(f"{name}_rate"))

    # A URL's own label must not show in its rates, so each half of the sample learns with the rates of the other half.
    crossed = None
    for k in (0, 1):
        other = sample.where(F.col("half") != k)
        part = UrlModel(None, {name: rates(other, name) for name in ("suffix", "site")}, 0.5).vectors(sample.where(F.col("half") == k))
        crossed = part if crossed is None else crossed.unionByName(part)
    learn = scratch.store(crossed.select("features", "weight", F.col("blocked").cast("double").alias("label")), "learn")
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed, weightCol="weight").fit(learn)
    return UrlModel(boosted, {name: scratch.store(rates(sample, name), f"{name}-rates") for name in ("suffix", "site")}, 0.5)


def judge_urls(df: DataFrame, allow: Sequence[str], block: Sequence[str], labelled: DataFrame | None = None, url_col: str = "url", most: float = 0.5) -> DataFrame:
    """``df`` with a struct ``judged``: ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``).

    Rules are written ``host/path`` and fit the host and all its subdomains, where the path begins with the rule's; the longest one
    decides. URLs without a rule are blocked if the model's ``score`` is above ``most``. The model learns from ``labelled`` (``url_col`` and
    ``blocked``, 0 or 1), by default from the URLs of ``df`` that a rule decides.

    Null and empty URLs have an empty host and path, and are judged by the model. Repeated rows stay and are treated alike. An empty
    table gives an empty result. A column ``judged`` of ``df`` is replaced.
    """
    df = df.drop("judged")
    parts = {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), F.col(f"`{url_col}`").cast("string").alias("url")).withColumns(parts)
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), [*allow, *block]))
    blocked = F.col("rule").isin(*block) if block else F.lit(False)
    if labelled is None:
        known = rows.where("rule IS NOT NULL").withColumn("blocked", blocked.cast("int"))
    else:
        known = labelled.select(F.col(f"`{url_col}`").cast("string").alias("url"), "blocked").where("url IS NOT NULL").withColumns(parts)
    model = train(known.select("url", "host", "path", "blocked"), "url")
    scored = model.with_score(rows, "url", "score")
    bad = F.when(F.col("rule").isNotNull(), blocked).otherwise(F.col("score") > most)
    return scored.select("row.*", F.struct("host", "path", "rule", "score", F.when(bad, F.lit("block")).otherwise(F.lit("allow")).alias("verdict")).alias("judged"))
