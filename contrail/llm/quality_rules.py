"""Quality rules: a learned decision list over text statistics.

Sequential covering finds one rule after another, each a conjunction of thresholds
on a document's statistics that marks bad documents. A rule is grown on
one part of the labelled sample and pruned on the other. The result is an ordered Spark
conditional expression that a person can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import by_bytes, texts
from contrail.llm.labelled import labelled_sample

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_distinct", "n_lines"]
#: Statistics that rules are made of, as expressions over the counts.
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "distinct_share": "n_distinct / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
}
LETTERS = bytes(range(65, 91))


def repeated_words(found: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more in the text, the first occurrence included."""
    if len(found) <= WINDOW:
        return 0
    each = np.fromiter(map(hash, found), "int64", len(found)).astype("uint64")
    size = len(each) - WINDOW + 1
    rolled = np.zeros(size, "uint64")
    for k in range(WINDOW):
        rolled = (rolled ^ (rolled >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + each[k : k + size]
    _, where, count = np.unique(rolled, return_inverse=True, return_counts=True)
    again = np.append(count[where] > 1, np.zeros(WINDOW - 1, bool)).astype("int32")
    total = np.cumsum(again)
    return int((total - np.concatenate([np.zeros(WINDOW, "int32"), total[:-WINDOW]]) > 0).sum())


def counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text."""
    found = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    gaps = len(text) - sum(map(len, found))
    return (
        len(found),
        len(text.decode("utf-8", "replace")) - gaps,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(found),
        text.count(b"!") + text.count(b"?"),
        len(text) - len(text.translate(None, LETTERS)),
        len(set(found)),
        len(lines),
    )


def with_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with the columns ``COUNTS`` in a struct ``counts``; a null text counts as empty. A column of this name is replaced."""
    df = df.drop("counts")
    kinds = [(name, pa.int64()) for name in COUNTS]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            made = list(zip(*map(counts, texts(batch, text_col)), strict=True)) or [()] * len(COUNTS)
            struct = pa.StructArray.from_arrays([pa.array(v, k) for v, (_, k) in zip(made, kinds, strict=True)], names=COUNTS)
            yield batch.append_column("counts", struct)

    made = df.selectExpr("*", f"CAST(NULL AS struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>) AS counts").schema
    return df.mapInArrow(run, made)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        values = x[:, list(FEATURES).index(self.feature)]
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(x) for c in rule]) if rule else np.ones(len(x), bool)


def _grow(x: np.ndarray, bad: np.ndarray, cuts: int, longest: int) -> Rule:
    """Adds the condition with the largest information gain until only bad documents are covered."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while len(rule) < longest and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, found = 1e-9, None
        for k, name in enumerate(FEATURES):
            values = np.unique(np.quantile(x[inside, k], np.linspace(0, 1, cuts)))
            for cut in (values[1:] + values[:-1]) / 2:
                high = inside & (x[:, k] > cut)
                for above, now in ((True, high), (False, inside & ~high)):
                    p1, n1 = (now & bad).sum(), (now & ~bad).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0
                    if gain > best:
                        best, found = gain, (Condition(name, above, float(cut)), now)
        if found is None:
            break
        rule, inside = (*rule, found[0]), found[1]
    return rule


def learn_rules(
    x: np.ndarray, bad: np.ndarray, precision: float = 0.98, least: int = 5, most_rules: int = 12, cuts: int = 33, longest: int = 4, seed: int = 1
) -> list[Rule]:
    """An ordered list of rules for bad documents.

    Two thirds of the rows grow a rule and one third prunes it: final conditions go as long as that
    does not lower its worth there. Learning ends when a rule covers fewer than
    ``least`` bad documents, or is right in fewer than ``precision`` of all documents it covers.
    """
    rules: list[Rule] = []
    part = np.random.default_rng(seed).permutation(len(x)) % 3 == 0
    left = np.ones(len(x), bool)
    while len(rules) < most_rules and (bad & left).sum() >= least:
        grow, prune = left & ~part, left & part
        rule = _grow(x[grow], bad[grow], cuts, longest)

        def worth(r: Rule, at: np.ndarray = prune) -> float:
            inside = _covers(r, x[at])
            p, n = (inside & bad[at]).sum(), (inside & ~bad[at]).sum()
            return (p - 5 * n) / max(1, p + n)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        inside = _covers(rule, x) & left
        right = (inside & bad).sum()
        if not rule or right < least or right < precision * inside.sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def decision(rules: list[Rule]) -> Column:
    """The number of the first rule (from 1) that rejects a document with the columns ``FEATURES``, else null."""
    out = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        out = F.when(F.expr(" AND ".join(c.sql() for c in rules[k - 1])), k).otherwise(out)
    return out


def with_features(df: DataFrame) -> DataFrame:
    """Adds the columns ``FEATURES`` from the struct ``counts``; a share of nothing is 0."""
    def of(rule: str) -> Column:
        top, _, below = rule.partition(" / ")
        value = F.col(f"counts.{top}").cast("double")
        return value if not below else F.when(F.col(f"counts.{below}") > 0, value / F.col(f"counts.{below}")).otherwise(0.0)

    return df.select("*", *(of(rule).alias(name) for name, rule in FEATURES.items()))


def judge(
    docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 5000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with a struct ``verdict``: the counts, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` is true below 10 words, or if over 20 % of the words repeat
    (see :func:`repeated_words`). ``rule`` is the number of the learned rule that
    rejects the document, null if none does. ``kept`` is true if neither rejects it. The rules
    are learned from the statistics of at most ``per_class`` documents of each label (0: bad); without labels
    of both kinds there are none. Null texts count as empty. Repeated rows are judged
    alike. A column ``verdict`` of ``docs`` is replaced.
    """
    sample = labelled_sample(docs.select(id_col, F.col(text_col).alias("text")), labels, label, per_class, id_col)
    known = with_features(with_counts(sample)).select(label, id_col, *FEATURES).toPandas().sort_values([id_col, *FEATURES])
    rules = learn_rules(known[list(FEATURES)].to_numpy(float), known[label].to_numpy() == 0) if len(known) else []
    names = docs.drop("verdict").columns
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.col(text_col).alias("text")) if names else docs
    judged = with_features(with_counts(rows).drop("text")).withColumn("rule", decision(rules))
    failed = (F.col("counts.n_words") < 10) | (100 * F.col("counts.n_repeat_words") > 20 * F.col("counts.n_words"))
    return judged.select(
        "row.*",
        F.struct("counts.*", failed.alias("base_failed"), "rule", (~failed & F.col("rule").isNull()).alias("kept")).alias("verdict"),
    )
