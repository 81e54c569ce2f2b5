"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one that also
holds what a dictionary trained on toxic passages has learned. A window of a text
that compresses better with the second one repeats toxic language. Windows are compared with
both, and thresholds on the saved bytes are calibrated on labelled documents.

Labels belong to whole documents, most of whose text is ordinary. The toxic
passages to train on are therefore the words found significantly more often in toxic
documents, with their spacing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import by_bytes, texts, words
from contrail.llm.labelled import labelled_sample

WINDOW_BYTES = 96
#: Thresholds: a window counts at each number of saved bytes that it reaches.
SAVED_BYTES = (1, 2, 3, 4, 6, 8, 12)
#: A clean document taken for toxic costs as much as so many toxic ones that are missed.
CLEAN_WEIGHT = 3
ORDINARY_BYTES = 100_000
TOXIC_BYTES = 4_096


def windows(text: bytes, size: int = WINDOW_BYTES) -> list[bytes]:
    """The words of a text in windows of at least ``size`` bytes, except for the last one."""
    out, held, length = [], [], 0
    for word in words(text):
        held.append(word)
        length += len(word) + 1
        if length >= size:
            out.append(b" " + b" ".join(held) + b" ")
            held, length = [], 0
    if held:
        out.append(b" " + b" ".join(held) + b" ")
    return out


def _passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words of toxic documents that are significantly more frequent there, as often as they occur."""
    in_toxic, in_ordinary = Counter(), Counter()
    for docs, count in ((toxic, in_toxic), (ordinary, in_ordinary)):
        for doc in docs:
            count.update(set(words(doc)))
    found = {}
    for word, n in in_toxic.items():
        p, q = n / len(toxic), in_ordinary[word] / len(ordinary)
        both = (n + in_ordinary[word]) / (len(toxic) + len(ordinary))
        spread = np.sqrt(both * (1 - both) * (1 / len(toxic) + 1 / len(ordinary))) or 1e-9
        if n >= 4 and p > 8 * q and (p - q) / spread > 4:
            found[word] = n
    return [b" " + word + b" " for word, n in sorted(found.items(), key=lambda x: (x[1], x[0])) for _ in range(n)]


def _trained(samples: list[bytes], size: int) -> bytes:
    """The content of a trained dictionary; too small samples are taken as they are."""
    try:
        made = zstandard.train_dictionary(size + 2048, samples).as_bytes()
    except zstandard.ZstdError:
        made = b"".join(dict.fromkeys(samples))
    return made[-size:]


class CompressionModel:
    """Two dictionaries and the calibrated weight of each threshold; compressors are made where they are used."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = ordinary, toxic
        self.weights, self.bias = np.zeros(len(SAVED_BYTES) + 1), 0.0
        self._both = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_both": None}

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        if self._both is None:
            how = zstandard.ZstdCompressionParameters(
                window_log=17, chain_log=16, hash_log=17, search_log=4, min_match=5, target_length=32,
                strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0,
            )
            self._both = []
            for content in (self.ordinary, self.toxic + self.ordinary):
                made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                made.precompute_compress(compression_params=how)
                self._both.append(zstandard.ZstdCompressor(dict_data=made))
        return self._both

    def evidence(self, text: bytes) -> np.ndarray:
        """The logarithm of 1 plus the number of windows that reach each threshold, and of 1 plus that of all windows."""
        plain, toxic = (c.compress for c in self.compressors())
        saved = np.array([len(plain(w)) - len(toxic(w)) for w in windows(text)] or [0])
        return np.log1p([*((saved >= k).sum() for k in SAVED_BYTES), len(saved)])

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.evidence(text) @ self.weights + self.bias, -30, 30))))


def train_compression_model(docs: list[bytes], labels: list[int], ordinary_windows: int = 80_000) -> CompressionModel:
    """Dictionaries from half of the distinct texts, thresholds from the other half (whose words the dictionaries don't know).

    The ordinary dictionary learns from ``ordinary_windows`` windows at most, drawn at random from all texts.
    Without documents of both labels the dictionaries are equal and the score is the only label's, or 0.
    """
    seen = dict(zip(docs, labels, strict=True))
    docs, y = list(seen), np.array(list(seen.values()), int)
    if len(set(y.tolist())) < 2 or len(docs) < 8:
        model = CompressionModel(b" " * 64, b"")
        model.bias = 6.0 if len(y) and y.min() == 1 else -6.0
        return model
    order = np.random.default_rng(1).permutation(len(docs))
    learn, tune = order[len(docs) // 3 :], order[: len(docs) // 3]
    toxic, plain = ([docs[i] for i in learn if y[i] == k] for k in (1, 0))
    found = _passages(toxic, plain) if toxic and plain else []
    mixed = [found[i] for i in np.random.default_rng(2).permutation(len(found))]
    joined = [b"".join(mixed[i : i + 6]) for i in range(0, len(mixed), 6)]
    known = [w for doc in plain for w in windows(doc)]
    if len(known) > ordinary_windows:
        known = [known[i] for i in np.random.default_rng(3).permutation(len(known))[:ordinary_windows]]
    model = CompressionModel(_trained(known, ORDINARY_BYTES) or b" " * 64, _trained(joined, TOXIC_BYTES) if joined else b"")
    x, t = np.array([model.evidence(docs[i]) for i in tune]), y[tune]
    share = np.where(t == 1, 1.0, CLEAN_WEIGHT * t.sum() / max(1, (1 - t).sum()))
    w = np.zeros(len(SAVED_BYTES) + 2)
    x1 = np.column_stack([x, np.ones(len(x))])
    for _ in range(30):  # Newton steps of a slightly damped logistic regression
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        slope = x1.T @ (share * (t - p)) - 0.1 * w
        curve = (x1 * (share * p * (1 - p))[:, None]).T @ x1 + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curve, slope)
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def score_documents(df: DataFrame, model: CompressionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, the calibrated probability of toxicity) and ``predicted`` for each row and its whole text.

    A null or empty text has no window that saves bytes, and gets the lowest evidence. Other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # about 0.1 MB

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            scores = [shared.value.score(text) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], names=["id", "score"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compression_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2500, folds: int = 0, held_out: int = 0, id_col: str = "doc_id",
    ordinary_windows: int = 80_000,
) -> DataFrame:
    """Trains on at most ``per_class`` labelled documents of each class outside the fold ``held_out``, and scores all documents.

    ``ordinary_windows`` bounds the passages that the dictionary of ordinary text learns from. Null and empty texts are scored as
    such, repeated rows alike; without documents the result is empty.
    """
    sample = labelled_sample(docs.select(id_col, "text"), labels, label, per_class, id_col, folds, held_out)
    rows = sorted(sample.select(id_col, "text", label).collect(), key=lambda r: (str(r[0]), r[1] or ""))
    model = train_compression_model([(r[1] or "").encode() for r in rows], [r[2] for r in rows], ordinary_windows)
    return score_documents(docs, model, id_col)
