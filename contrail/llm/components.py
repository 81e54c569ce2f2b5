"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Scratch


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for each node that has a link.

    Alternates the large-star and small-star steps, which turn every component
    into a star around its smallest node in about log(n) rounds. Each step
    is one aggregation and one join over the links, and its result is stored.
    Links of a node with itself or with null are left out; repeated links count once.
    """
    scratch = Scratch(links.sparkSession, "components")
    low, high = F.least(a, b), F.greatest(a, b)
    edges = links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct()
    edges = scratch.store(edges, "links-0")
    state, k = None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = scratch.store(large, f"large-{k}")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        small = small.where("u != v").distinct()
        k += 1
        small = scratch.store(small, f"links-{k}")
        new = small.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        scratch.drop(f"links-{k - 1}", f"large-{k - 1}")
        edges = small
        if new == state:
            break
        state = new
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
