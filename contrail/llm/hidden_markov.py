"""A hidden Markov language model of whole documents.

A latent state emits the class of a word (its short form: a hash of the ending, or
of the whole word if that is short), and the class emits the word with its smoothed share of
the class in the training corpus. The states, a few thousand classes wide, are trained by
Baum-Welch: partitions compute expected counts, Spark adds them up. The word counts, which grow
with the corpus, stay a table. The scaled forward recursion gives a text's exact likelihood:

    P(text) = sum over state paths of P(path) * P(classes | path), times the product of P(word | class)
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Scratch, by_bytes, texts, words

END = 0  # the class of the end of a text, which holds nothing else
LAST = np.array([END], "<u2").tobytes()
#: Long texts train as segments of so many tokens; they are scored in one piece.
SEGMENT = 512
#: Words whose class a worker remembers, besides the frequent ones, before it starts anew.
REMEMBERED = 300_000


class Classes(dict):
    """The class of each word, computed once.

    Of ``frequent`` words, which are never forgotten, it also tells the place: a word's number is its class, plus ``size`` times
    its place among them (from 1; 0 for all other words).
    """

    def __init__(self, size: int, frequent: Iterable[tuple[bytes, int]] = ()):
        self.size = size
        self.kept = {word: place * size + found for place, (word, found) in enumerate(frequent, 1)}
        self.most = len(self.kept) + REMEMBERED
        super().__init__(self.kept)

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.most:
            self.clear()
            self.update(self.kept)
        form = word if len(word) <= 4 else word[:1] + b"~" + word[-3:]
        found = self[word] = 1 + zlib.crc32(form) % (self.size - 1)
        return found


@dataclass(frozen=True)
class HiddenMarkov:
    start: np.ndarray  # of each state
    moves: np.ndarray  # from state to state
    emits: np.ndarray  # of each class (row) by each state

    def _forward(self, docs: list[np.ndarray], keep: bool):
        """Texts side by side, longest first. Gives log likelihoods, and with ``keep`` all that the backward pass needs."""
        order = np.argsort([-len(d) for d in docs], kind="stable")
        sizes = np.array([len(docs[i]) for i in order])
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        at = np.concatenate([[0], np.cumsum(active)])
        flat, first = np.concatenate([docs[i] for i in order]), np.concatenate([[0], np.cumsum(sizes)[:-1]])
        logs, alpha, ones = np.zeros(len(docs)), None, np.ones(len(self.start))
        classes = np.empty(at[-1], "int64") if keep else None
        alphas, scales = (np.empty((at[-1], len(self.start))), np.empty(at[-1])) if keep else (None, None)
        for t, n in enumerate(active):
            now = flat[first[:n] + t]
            alpha = np.take(self.emits, now, axis=0) * (self.start if t == 0 else alpha[:n] @ self.moves)
            scale = alpha @ ones
            alpha /= scale[:, None]
            logs[:n] += np.log(scale)
            if keep:
                classes[at[t] : at[t + 1]], alphas[at[t] : at[t + 1]], scales[at[t] : at[t + 1]] = now, alpha, scale
        out = np.empty(len(docs))
        out[order] = logs
        return out, (active, at, classes, alphas, scales)

    def log_likelihood(self, docs: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of the probability of each sequence of classes."""
        return self._forward(docs, False)[0]

    def expected(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected starts, moves and emissions over the sequences, and their log likelihood."""
        logs, (active, at, classes, alphas, scales) = self._forward(docs, True)
        states = len(self.start)
        moves, beta = np.zeros((states, states)), np.ones((0, states))
        gamma = alphas
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            if len(beta) < n:
                beta = np.concatenate([beta, np.ones((n - len(beta), states))])
            here = slice(at[t], at[t + 1])
            back = np.take(self.emits, classes[here], axis=0)
            back *= beta
            back /= scales[here, None]
            gamma[here] *= beta
            if t:
                before = alphas[at[t - 1] : at[t - 1] + n]
                moves += before.T @ back
                beta = back @ self.moves.T
        cells = classes[:, None] * states + np.arange(states)
        emits = np.bincount(cells.ravel(), gamma.ravel(), self.emits.size).reshape(self.emits.shape)
        return gamma[: active[0]].sum(axis=0), moves * self.moves, emits, float(logs.sum())


def initial(shares: np.ndarray, states: int, seed: int = 3) -> HiddenMarkov:
    """States that tend to last and differ from the corpus at random."""
    rng = np.random.default_rng(seed)
    emits = (shares[:, None] + 1e-9) * np.exp(rng.normal(0, 0.7, (len(shares), states)))
    moves = np.full((states, states), 0.04 / max(1, states - 1)) + np.eye(states) * 0.96
    return HiddenMarkov(np.full(states, 1 / states), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def updated(shares: np.ndarray, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> HiddenMarkov:
    """The most likely parameters for expected counts, lightly smoothed with the corpus shares."""
    emits = emits + 10 * (shares[:, None] + 1e-9)
    return HiddenMarkov((start + 0.1) / (start + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _counted(size: int, most: int = 400_000):
    """Word counts, given out when a task has ``most`` distinct words, so that frequent words come rarely."""
    def rows(found: Counter) -> pa.RecordBatch:
        classes = Classes(size)
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array([classes[w] for w in found], pa.int32()), pa.array(list(found.values()), pa.int64())],
            names=["word", "class", "n"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in by_bytes(batches, most=4 << 20):
            for text in texts(batch):
                found.update(words(text))
            if len(found) >= most:
                yield rows(found)
                found = Counter()
        yield rows(found)

    return run


def _encoded(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = Classes(size)
        for batch in by_bytes(batches, most=4 << 20):
            found = [words(t) for t in texts(batch)]
            rows = [np.fromiter(map(classes.__getitem__, f), "<u2", len(f)).tobytes() + LAST for f in found]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["classes"])

    return run


def _expectation(model, tokens: int = 400_000):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm, total, held, size = model.value, None, [], 0

        def add() -> None:
            nonlocal total, held, size
            if held:
                found = hmm.expected(held)
                total = found if total is None else tuple(a + b for a, b in zip(total, found, strict=True))
            held, size = [], 0

        for batch in batches:
            for row in batch.column("classes").to_pylist():
                found = np.frombuffer(row, "<u2").astype("int64")
                for at in range(0, len(found), SEGMENT):
                    held.append(found[at : at + SEGMENT])
                    size += len(held[-1])
                if size >= tokens:
                    add()
        add()
        if total is not None:
            start, moves, emits, logs = total
            rows = np.concatenate([[start], moves, emits])
            keys = [*range(-1 - len(start), 0), *range(len(emits))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int32()), *(pa.array(rows[:, k]) for k in range(len(start))), pa.array([logs] + [0.0] * (len(keys) - 1))],
                names=["key", *(f"s{k}" for k in range(len(start))), "logs"],
            )

    return run


def _scored(model, frequent, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (hmm, room), (known, classes, counts) = model.value, frequent.value
        lexicon, logs_of = Classes(size, zip(known, classes, strict=True)), np.log10(np.append(0.5, counts + 0.5))
        for batch in by_bytes(batches):
            coded, n_known, sums, rare, times, ends = [], [], [], [], [], [0]
            for text in texts(batch):
                found = words(text)
                numbers = np.fromiter(map(lexicon.__getitem__, found), "int64", len(found))
                places = numbers // size
                coded.append(np.append(numbers - places * size, END))
                seen = places[places > 0]
                n_known.append(len(seen))
                sums.append(float(logs_of[seen].sum()))
                unseen = Counter([found[i] for i in np.flatnonzero(places == 0).tolist()])
                rare += unseen
                times += unseen.values()
                ends.append(len(rare))
            logs = hmm.log_likelihood(coded) / math.log(10) if coded else []
            pairs = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int64())], names=["word", "n"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array([len(c) for c in coded], pa.int64()), pa.array(n_known, pa.int64()), pa.array(sums, pa.float64()),
                    pa.array([a - room[c].sum() for a, c in zip(logs, coded, strict=True)], pa.float64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
                ],
                names=["id", "n_tokens", "n_known", "sum", "model", "rare"],
            )

    return run


def score_texts(
    df: DataFrame, training: Column, states: int = 8, classes: int = 8192, rounds: int = 6, frequent: int = 200_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probabilities of all whole texts under a model of those for which ``training`` is true.

    Columns: ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (under smoothed word shares alone) and ``score`` (under the hidden Markov model). At most ``frequent`` words with
    their counts are sent to the workers; the counts of all others are joined.

    A null or empty text is its end alone. Repeated rows are scored and counted as often as they
    occur. An empty table gives an empty result; without training texts all words are unknown. Other columns are ignored.
    """
    spark, scratch = df.sparkSession, Scratch(df.sparkSession, "hidden-markov")
    share = spark.sparkContext.broadcast
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learn = rows.where("training").select("text")
    counts = learn.mapInArrow(_counted(classes), "word binary, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))
    counts = scratch.store(counts, "counts")
    coded = scratch.store(learn.mapInArrow(_encoded(classes), "classes binary"), "coded")
    ends = coded.count()

    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()  # one row a class
    n, v = np.zeros(classes), np.zeros(classes)
    for r in by_class:
        n[r["class"]], v[r["class"]] = r["n"], r["v"]
    n[END], v[END] = ends, min(ends, 1)
    total, distinct = int(n.sum()), int(v.sum())
    room = np.log10(n + 0.5 * (v + 1))  # the denominators of P(word | class)
    room[END] = 0.0  # certain
    shares = n / max(1, total)

    hmm = initial(shares, states)
    schema = "key int, " + ", ".join(f"s{k} double" for k in range(states)) + ", logs double"
    for _ in range(rounds if ends else 0):
        found = coded.mapInArrow(_expectation(share(hmm)), schema).groupBy("key").agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in range(states)))
        table = np.zeros((1 + states + classes, states))
        for r in found.collect():  # one row a class and state
            table[r[0] + 1 + states] = r[1:]
        hmm = updated(shares, table[0], table[1 : 1 + states], table[1 + states :])

    often = sorted((r for r in counts.groupBy("n").count().where(f"n > {total // max(1, frequent) // 50}").collect()), reverse=True)
    least, taken = None, 0
    for count, many in often:
        taken += many
        if taken > frequent:
            break
        least = count
    known = [tuple(r) for r in counts.where(F.col("n") >= least).select("word", "class", "n").collect()] if least else []
    known = [bytes(r[0]) for r in known], [r[1] for r in known], np.array([r[2] for r in known], "int64")
    scored = rows.select("id", "text").mapInArrow(
        _scored(share((hmm, room)), share(known), classes),
        f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, sum double, model double, rare array<struct<word: binary, n: bigint>>",
    )
    scored = scratch.store(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
    seen = counts.where(F.col("n") < least) if least else counts
    rare = rare.join(seen.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
    )
    words_sum = F.col("sum") + F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (words_sum + math.log10(ends + 0.5) - F.col("n_tokens") * math.log10(total + 0.5 * (distinct + 1))).alias("base_score"),
        (words_sum + F.col("model")).alias("score"),
    )
