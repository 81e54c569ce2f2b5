"""A quality classifier on learned subword embeddings.

Every word, pair of neighbouring words and character n-gram of 3 to 5 bytes is
hashed to a bucket with a learned vector. A document is the mean of its vectors,
followed by a softmax. Both layers are trained by stochastic gradient descent in
numpy on a bounded labelled sample. As the output is linear in the mean,
scoring needs one number for each bucket: the whole corpus is scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import by_bytes, texts
from contrail.llm.labelled import labelled_sample

GRAMS = (3, 4, 5)
#: Empty features that every document's mean includes, so that a few odd n-grams don't decide on a short text.
EMPTY = 40
PRIME = np.uint32(16777619)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def hashed(docs: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: the bucket of each one, and where each document's features start.

    A bucket of -1 is no feature. Case counts, and words are marked off by white space.
    """
    data = np.frombuffer(b" " + b"".join(d + b" " for d in docs), "uint8")
    starts = np.cumsum([0] + [len(d) + 1 for d in docs])[:-1]
    gap = SPACE[data]
    data = np.where(gap, np.uint8(32), data).astype("uint32")
    gaps = np.concatenate([[0], np.cumsum(gap)])
    for n in GRAMS:
        if len(data) <= n:
            continue
        size = len(data) - n + 1
        mixed = np.full(size, n, "uint32")
        for k in range(n):
            mixed = (mixed ^ data[k : k + size]) * PRIME
        inside = gaps[n - 1 : n - 1 + size] - gaps[1 : 1 + size] == 0
        index = ((mixed ^ (mixed >> np.uint32(15))) % np.uint32(buckets)).astype("int32")
        index[~inside] = -1
        full = np.full(len(data), -1, "int32")
        full[:size] = index
        yield full, starts
    heads = np.flatnonzero(~gap[1:] & gap[:-1]) + 1
    if not len(heads):
        return
    position = np.arange(len(data)) - np.maximum.accumulate(np.where(gap, np.arange(len(data)), 0))
    powers = np.cumprod(np.full(64, 0x01000193 + 2, "uint32"), dtype="uint32")
    word = np.add.reduceat(np.where(gap, np.uint32(0), (data + np.uint32(1)) * powers[position % 64]), heads, dtype="uint32")
    word = (word ^ (word >> np.uint32(16))) * np.uint32(0x7FEB352D)
    pair = (word[:-1] * PRIME) ^ word[1:]
    for found in (word, pair):
        full = np.full(len(data), -1, "int32")
        full[heads[: len(found)]] = ((found ^ (found >> np.uint32(13))) % np.uint32(buckets)).astype("int32")
        if found is pair:  # a word that follows itself is the same feature for all words
            full[heads[: len(found)][word[:-1] == word[1:]]] = 0
        if found is pair:  # not across two documents
            last = np.searchsorted(heads, starts[1:]) - 1
            full[heads[last[last >= 0]]] = -1
        yield full, starts


@dataclass(frozen=True)
class SubwordModel:
    weights: np.ndarray  # of each bucket: what its vector adds to the logit of label 1
    bias: float

    def score(self, docs: list[bytes]) -> np.ndarray:
        total, count = np.zeros(len(docs)), np.zeros(len(docs))
        padded = np.append(self.weights, 0).astype("float32")
        for index, starts in hashed(docs, len(self.weights)):
            total += np.add.reduceat(padded[index], starts, dtype="float64")
            count += np.add.reduceat(index >= 0, starts, dtype="int64")
        return 1 / (1 + np.exp(-np.clip(total / (count + EMPTY) + self.bias, -30, 30)))


def train_subword_model(
    docs: list[bytes], labels: list[int], buckets: int = 1 << 17, size: int = 16, epochs: int = 5, rate: float = 2.0, seed: int = 1
) -> SubwordModel:
    """Embeddings and softmax weights by stochastic gradient descent, one document a step; repeated texts count once.

    Without documents of both labels the score is the share of label 1, or 0.5 without any.
    """
    seen = dict(zip(docs, labels, strict=True))
    docs, y = list(seen), np.array(list(seen.values()), int)
    if len(set(y.tolist())) < 2:
        return SubwordModel(np.zeros(buckets, "float32"), 0.0 if not len(y) else (6.0 if y[0] else -6.0))
    features = []
    for doc in docs:
        index = np.concatenate([x for x, _ in hashed([doc], buckets)] or [np.zeros(0, "int32")])
        unique, count = np.unique(index[index >= 0], return_counts=True)
        features.append((unique, (count / (count.sum() + EMPTY)).astype("float32")[:, None]))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (buckets, size)).astype("float32")
    out, bias = np.zeros((size, 2), "float32"), np.zeros(2, "float32")
    weight = len(y) / (2 * np.bincount(y, minlength=2))
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            index, share = features[i]
            step = rate * (1 - done / steps) * weight[y[i]]
            done += 1
            mean = (vectors[index] * share).sum(axis=0)
            logit = mean @ out + bias
            chance = np.exp(logit - logit.max())
            error = chance / chance.sum()
            error[y[i]] -= 1
            vectors[index] -= step * share * (out @ error)
            out -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
    return SubwordModel(vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def score_documents(df: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, the probability of label 1) and ``predicted`` for each row and its whole text.

    Null and empty texts have no features and get the score of the bias alone. Other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # one number for each bucket

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch_list(batch), most=1 << 20):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.score(texts(part)))], names=["id", "score"])

    def batch_list(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [batch] if batch.num_rows else []

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def subword_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500, folds: int = 0, held_out: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Trains on at most ``per_class`` labelled documents of each class outside the fold ``held_out``, and scores all documents."""
    sample = labelled_sample(docs.select(id_col, "text"), labels, label, per_class, id_col, folds, held_out)
    rows = sorted(sample.select(id_col, "text", label).collect(), key=lambda r: (str(r[0]), r[1] or ""))
    model = train_subword_model([(r[1] or "").encode() for r in rows], [r[2] for r in rows])
    return score_documents(docs, model, id_col)
