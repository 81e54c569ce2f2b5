"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed for each combination of source, language and topic. The weights
of these cells are raked to one target marginal after another until all hold. The
weight of a cell then calibrates the probability with which each of its documents is sampled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import Scratch

#: A target: proportions of the values it names (others keep their share of the corpus), or a power below 1 that evens out the shares found.
Target = Mapping[str, float] | float


def token_count(text: Column) -> Column:
    """Words set apart by ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def topic_of(text: Column, topics: Mapping[str, str], other: str = "other") -> Column:
    """The first topic, one of whose phrases (set apart by ``;``) is in the text."""
    out = F.lit(other)
    for name, phrases in reversed(topics.items()):
        has = [F.contains(text, F.lit(p)) for p in phrases.split(";")]
        out = F.when(F.greatest(*has) if len(has) > 1 else has[0], F.lit(name)).otherwise(out)
    return out


def _with_target(cells: DataFrame, column: str, target: Target) -> DataFrame:
    """Adds the share of all tokens that the cell's value of ``column`` is to have; shares sum to 1 over the values found."""
    found = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("sum"))
    if isinstance(target, Mapping):
        fixed = F.lit(None).cast("double")
        for value, share in target.items():
            fixed = F.when(F.col(column) == value, F.lit(float(share))).otherwise(fixed)
        found = found.withColumn("fixed", fixed)
        rest = found.agg(F.sum(F.when(F.col("fixed").isNull(), F.col("sum"))), F.sum("sum"), F.sum("fixed")).first()
        named = ((rest[1] or 0.0) - (rest[0] or 0.0)) / (rest[2] or 1.0)
        wanted = F.coalesce(F.col("fixed") * named, "sum")
    else:
        wanted = F.pow("sum", F.lit(float(target)))
    found = found.select(F.col(column).alias("value"), wanted.alias("wanted"))
    total = found.agg(F.sum("wanted")).first()[0] or 1.0
    found = found.select("value", (F.col("wanted") / total).alias(f"{column}_target"))
    return cells.join(found, F.col(column).eqNullSafe(F.col("value")), "left").drop("value")


def rake(cells: DataFrame, targets: Mapping[str, Target], budget: float, tolerance: float = 0.001) -> DataFrame:
    """``cells`` with ``weight``: the tokens to take of each, never more than it has.

    Every sweep scales the weights to each marginal in turn. Sweeps end when no marginal
    is off by more than ``tolerance`` of the budget, however slowly they come closer. Where a target asks for more tokens than there
    are, the error stops falling (by a thousandth in three sweeps), and the nearest weights remain.
    """
    scratch = Scratch(cells.sparkSession, "raking")
    for column, target in targets.items():
        cells = _with_target(cells, column, target)
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    state = scratch.store(cells.withColumn("weight", F.col("tokens") * F.lit(budget / max(1, total))), "sweep-0")
    off, sweep, step = None, 0, 3
    while True:
        now = state
        for _ in range(step):
            for column in targets:
                have = F.sum("weight").over(Window.partitionBy(column))
                scale = F.when(have > 0, F.col(f"{column}_target") * budget / have).otherwise(0.0)
                now = now.withColumn("weight", F.least(F.col("weight") * scale, F.col("tokens").cast("double")))
        now = scratch.store(now, f"sweep-{sweep + step}")
        errors = None
        for c in targets:
            one = now.groupBy(c).agg(F.abs(F.sum("weight") - F.first(f"{c}_target") * budget).alias("off")).select("off")
            errors = one if errors is None else errors.union(one)
        worst = errors.agg(F.max("off")).first()[0] or 0.0
        scratch.drop(f"sweep-{sweep}")
        state, sweep = now, sweep + step
        if worst <= tolerance * budget or (off is not None and worst > 0.999 * off):
            break
        off = worst
    return state


def mixture(
    df: DataFrame, targets: Mapping[str, Target], share: float = 0.5, tokens: Column | None = None, id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """``df`` with a struct ``mix``: ``tokens``, ``probability`` and ``selected``.

    ``targets`` names the columns to balance. ``share`` is the part of all tokens to take. A document is
    selected if a hash of its id, text and ``seed`` falls below its cell's probability, so
    a repeated run takes the same ones, and repeated rows go together.

    Null is a value like any other in a balanced column. Texts without tokens are selected with
    their cell. An empty table gives an empty result. A column ``mix`` of ``df`` is replaced.
    """
    df = df.drop("mix")
    counted = df.select(
        F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"),
        *(F.col(c).cast("string").alias(f"k{i}") for i, c in enumerate(targets)),
        (token_count(F.col("text")) if tokens is None else tokens).alias("tokens"),
    )
    keys = [f"k{i}" for i in range(len(targets))]
    cells = Scratch(df.sparkSession, "mixture").store(counted.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    raked = rake(cells, dict(zip(keys, targets.values(), strict=True)), share * total)
    chance = F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") / F.col("tokens"))).otherwise(1.0)
    raked = raked.select(*(F.col(k).alias(f"{k}_cell") for k in keys), chance.alias("probability"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_cell"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), f"row.{id_col}", "row.text"), F.lit(1 << 40)) / float(1 << 40)
    return counted.join(raked, same, "left").select(
        "row.*", F.struct("tokens", "probability", (drawn < F.col("probability")).alias("selected")).alias("mix")
    )
