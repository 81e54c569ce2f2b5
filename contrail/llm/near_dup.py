"""Near-duplicate documents by an LSH forest over word shingles.

1. Each text becomes the set of its distinct word shingles (64-bit hashes) and a
   MinHash signature, cut into one label for each tree. Texts with equal sets
   collapse into one class, so copies cost nothing further.
2. In each tree the classes are sorted by label. Runs of neighbours with a long
   common prefix are the candidates. The depth adapts to the region: it starts at
   ``min_depth`` and grows only where more than ``region_size`` classes share a prefix.
3. Each distinct region is checked on the full shingle sets. One member after another
   is compared with all others, until those not yet compared lie in one component: a
   region yields at most one link a member, and all its members' connections.
4. Members of regions that were cut, by size or at a partition's edge, are also searched exactly: two similar sets share one of
   their rarest shingles. Only pairs that the links so far leave apart are looked at.
5. Links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Scratch, by_bytes, texts, words
from contrail.llm.components import connected_components

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles are ordered by how often their bucket occurs; any order gives the same links.
BUCKETS = 1 << 16


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles; a shorter text is one shingle, one without words has none."""
    found = words(text)
    if not found:
        return np.zeros(0, "uint64")
    if len(found) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], "uint64")
    digest = xxhash.xxh3_64_intdigest
    each = np.fromiter(map(digest, found), "uint64", len(found))
    rolled = each[: len(each) - width + 1].copy()
    for k in range(1, width):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * MIX + each[k : len(each) - width + 1 + k]
    return np.unique(rolled)


def _signature(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """16 bits of the minimum of each of ``len(a)`` hash functions."""
    low = (shingles ^ (shingles >> np.uint64(32))).astype("uint32")
    least = np.full(len(a), 0xFFFFFFFF, "uint32")
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[at : at + 2048, None] * a + b).min(axis=0), out=least)
    return ((least * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(">u2")


def _signed(width: int, trees: int, depth: int):
    rng = np.random.default_rng(7)
    a = rng.integers(1, 2**32, trees * depth, "uint32") | np.uint32(1)
    b = rng.integers(0, 2**32, trees * depth, "uint32")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            sizes, prints, labels = [], [], []
            for text in texts(batch):
                found = shingle_set(text, width)
                sizes.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                labels.append(_signature(found, a, b).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(labels, pa.binary())],
                names=["id", "n", "print", "labels"],
            )

    return run


def regions_of(labels: np.ndarray, min_depth: int, region_size: int) -> Iterator[tuple[int, int]]:
    """Runs ``(start, end)`` of two or more sorted labels that share a prefix, each as shallow as its size allows."""
    if len(labels) < 2:
        return
    common = np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1)
    todo = [(0, len(labels), min_depth)]
    while todo:
        start, end, depth = todo.pop()
        cuts = start + 1 + np.flatnonzero(common[start : end - 1] < depth)
        edges = np.concatenate([[start], cuts, [end]])
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if hi - lo < 2:
                continue
            if hi - lo <= region_size:
                yield lo, hi
            elif depth < labels.shape[1]:
                todo.append((lo, hi, depth + 1))
            else:  # equal to the last hash: overlapping windows of neighbours keep the run connected
                for at in range(lo, hi - 1, region_size // 2):
                    yield at, min(hi, at + region_size)


def _regions(depth: int, min_depth: int, region_size: int):
    """Regions by a hash of their members; under null, the members of runs that are too large for one region or touch a partition's edge."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        tree = table.column("tree").to_numpy()
        ids = table.column("id").to_numpy()
        labels = np.frombuffer(b"".join(table.column("label").to_pylist()), ">u2").reshape(-1, depth)
        keys, members = [], []
        ends = np.concatenate([[0], 1 + np.flatnonzero(tree[1:] != tree[:-1]), [len(tree)]])
        for first, last in zip(ends[:-1], ends[1:], strict=True):
            for lo, hi in regions_of(labels[first:last], min_depth, region_size):
                found = np.sort(ids[first + lo : first + hi])
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                members.append(found)
        new = (tree[1:] != tree[:-1]) | (labels[1:, :min_depth] != labels[:-1, :min_depth]).any(axis=1)
        run_of = np.concatenate([[0], np.cumsum(new)])
        crowded = np.bincount(run_of) > region_size
        crowded[[0, -1]] = True  # these may go on in the partitions before and after
        rest = np.unique(ids[crowded[run_of]])
        for at in range(0, len(rest), region_size):
            keys.append(None)
            members.append(rest[at : at + region_size])
        if keys:
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(members, pa.list_(pa.int64()))], names=["region", "members"]
            )

    return run


def _sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            sets = [shingle_set(t, width).tobytes() for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return run


def region_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links ``(i, j)`` with ``100 * |i & j| >= percent * |i | j|`` that connect all members which such links connect."""
    sizes = np.array([len(s) for s in sets])
    _, where = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    often = np.bincount(where)
    central = np.add.reduceat(often[where], starts) / sizes
    component = np.arange(len(sets))
    has = np.zeros(len(often), bool)
    links = []
    order = np.argsort(-central, kind="stable")  # members not yet compared
    while len(np.unique(component[order])) > 1:
        outside = component[order] != np.bincount(component[order]).argmax()
        at = outside.argmax() if len(order) < len(sets) else 0
        i, order = order[at], np.delete(order, at)
        has[where[starts[i] : starts[i] + sizes[i]]] = True
        shared = np.add.reduceat(has[where].astype("int32"), starts)
        has[:] = False
        for j in np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared)):
            if component[j] != component[i]:
                links.append((int(i), int(j)))
                component[component == component[j]] = component[i]
    return links


def _links(percent: int):
    def check(ids: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
        order = np.argsort(ids)
        return [
            (ids[order[i]], ids[order[j]])
            for i, j in region_links([np.frombuffer(sets[k], "uint64") for k in order], percent)
        ]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, sets = None, [], []

        def out(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], names=["a", "b"]
            )

        for batch in batches:
            found = []
            for key, member, shingles in zip(*(batch.column(c).to_pylist() for c in ("region", "id", "shingles")), strict=True):
                if key != region:
                    if len(ids) > 1:
                        found += check(ids, sets)
                    region, ids, sets = key, [], []
                ids.append(member)
                sets.append(shingles)
            yield out(found)
        if len(ids) > 1:
            yield out(check(ids, sets))

    return run


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall into each of ``BUCKETS``."""
    total = np.zeros(BUCKETS, "int64")
    for batch in batches:
        for shingles in batch.column("shingles").to_pylist():
            total += np.bincount((np.frombuffer(shingles, "uint64") % np.uint64(BUCKETS)).astype("int64"), minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def _rarest(often: np.ndarray, percent: int):
    """The first shingles of each set, rarest first: two sets with ``percent`` per cent in common share one of these.

    ``after`` counts the shingles from this one on, which bounds what two sets can share if it is the first they have in common.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, components, tokens, sizes, after = [], [], [], [], []
            for i, component, shingles in zip(*(batch.column(c).to_pylist() for c in ("id", "component", "shingles")), strict=True):
                found = np.frombuffer(shingles, "uint64")
                n = len(found)
                first = np.lexsort((found, often[found % np.uint64(BUCKETS)]))[: n + 1 + -percent * n // 100]
                tokens.append(found[first].view("int64"))
                after.append(n - np.arange(len(first)))
                for out, x in ((ids, i), (components, component), (sizes, n)):
                    out.append(np.full(len(first), x, "int64"))
            if ids:
                columns = [pa.array(np.concatenate(x)) for x in (tokens, ids, components, sizes, after)]
                yield pa.RecordBatch.from_arrays(columns, names=["token", "id", "component", "n", "after"])

    return run


def _similar(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                x, y = np.frombuffer(x, "uint64"), np.frombuffer(y, "uint64")
                shared = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def links_between(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """All links ``a``, ``b`` between different components of ``sets`` (``id``, ``component``, ``shingles``).

    For each rare shingle, sets outside the component that has it most often are paired with all others that have
    it, so a large group whose members are already connected costs nothing.
    """
    often = np.zeros(BUCKETS, "int64")
    for bucket, n in sets.mapInArrow(_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        often[bucket] = n
    rare = scratch.store(sets.mapInArrow(_rarest(often, percent), "token long, id long, component long, n long, after long"), "rare")
    main = rare.groupBy("token", "component").agg(F.count("*").alias("times")).groupBy("token")
    main = main.agg(F.max_by("component", F.struct("times", "component")).alias("main"), F.count("*").alias("several")).where("several > 1")
    rare = scratch.store(rare.join(main.drop("several"), "token"), "shared")
    x, y = rare.where("component != main").alias("x"), rare.alias("y")
    fits = F.expr(f"x.component != y.component AND {100 + percent} * least(x.after, y.after) >= {percent} * (x.n + y.n)")
    pairs = x.join(y, (F.col("x.token") == F.col("y.token")) & fits).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    pairs = scratch.store(pairs.distinct(), "pairs")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    links = scratch.store(both.select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long"), "links-between")
    scratch.drop("rare", "shared", "pairs")
    return links


def near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    trees: int = 24,
    depth: int = 8,
    min_depth: int = 4,
    region_size: int = 1024,
) -> DataFrame:
    """One row for each document: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when they share at least ``percent`` per cent of the
    union of their distinct ``width``-word shingles. ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the document that has this id. With 24 trees
    and depth 4, a pair at exactly 80 % becomes a candidate with a probability of
    0.999997, and in regions of more than ``region_size`` texts always; every candidate is decided on the full sets.

    ``id_col`` holds integers. A text that is null, empty or without words has no
    shingles, links with nothing and is kept; one with fewer words than ``width`` is one
    shingle. Rows that repeat an id count as copies of one document; null ids are left out. An empty table
    gives an empty result. Other columns are ignored.
    """
    spark = df.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    signed = docs.mapInArrow(_signed(width, trees, depth), "id long, n long, print binary, labels binary")
    signed = scratch.store(signed, "signed")
    classes = signed.where("n > 0").groupBy("print").agg(F.min(F.struct("id", "labels")).alias("x"), F.count("*").alias("copies"))
    classes = scratch.store(classes.select("print", "x.id", "x.labels", "copies"), "classes")

    cut = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.substring("labels", t * (2 * depth) + 1, F.lit(2 * depth)))
    orders = classes.select("id", F.posexplode(cut).alias("tree", "label"))
    runs = (
        orders.repartitionByRange(parts, "tree", "label", "id").sortWithinPartitions("tree", "label", "id")
        .mapInArrow(_regions(depth, min_depth, region_size), "region binary, members array<long>")
    )
    runs = scratch.store(runs, "runs")
    crowded = scratch.store(runs.where("region IS NULL").select(F.explode("members").alias("id")).distinct(), "crowded")
    regions = runs.where("region IS NOT NULL").groupBy("region").agg(F.first("members").alias("members"))
    members = scratch.store(regions.select("region", F.explode("members").alias("id")), "members")
    near = docs.join(members.select("id").union(crowded).distinct(), "id", "left_semi")
    sets = scratch.store(near.mapInArrow(_sets(width), "id long, shingles binary").dropDuplicates(["id"]), "sets")
    links = (
        members.join(sets, "id").repartition(parts, "region").sortWithinPartitions("region")
        .mapInArrow(_links(percent), "a long, b long")
    )
    found = connected_components(scratch.store(links.distinct(), "links"))
    if not crowded.isEmpty():
        cut = sets.join(crowded, "id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "shingles")
        more = links_between(scratch.store(cut, "cut"), percent, scratch)
        if not more.isEmpty():
            found = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    scratch.drop("runs", "members", "sets", "cut")

    moved = classes.join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component"), "copies")
    moved = moved.where("copies > 1 OR component IS NOT NULL").select("print", "component")
    signed = signed.select("id", "n", F.coalesce("print", F.col("id").cast("string").cast("binary")).alias("print"))
    component = F.coalesce("component", "id")
    return signed.join(moved, "print", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
