"""Spelling variants, URL verdicts and the filter audit against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from contrail.llm import filter_audit as audit
from contrail.llm import spelling, url_filter

SCHEMA = "doc_id long, text string, source string, part string, mask string"


@pytest.fixture(scope="module")
def docs(spark):
    """Words of few syllables with many near misses; copies, null, empty, blank and very long texts, null ids and clashing names."""
    rng = random.Random(11)
    syllables = "an te ri Ko lu ß é× ma".split()

    def text(n):
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5))) + rng.choice(["", "", ".", "#", "-x"]) for _ in range(n))

    texts = [text(rng.randrange(1, 260)) for _ in range(120)]
    texts += texts[:30] + texts[:10] + [None, "", "", " \n", "one", "Ω mega ünïcödé 漢字", text(30000), "A" * 70000, "A" * 70001]
    rows = [(i if i % 50 else None, t, ["a", "b", None][i % 3], "x", "y") for i, t in enumerate(texts)]
    rows.append(rows[3])
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def within_one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_forms_equal_brute_force(docs):
    counts: Counter = Counter()
    for r in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            drawn = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{word}".encode())
            if drawn % 7 == 0:
                word = word[: drawn % len(word)] + word[drawn % len(word) + 1 :]
            counts[word] += 1
    counts = Counter({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    near = {w: [v for v in counts if within_one_edit(v, w)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    want = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]]))
    got = spelling.spelling_forms(spelling.vocabulary(docs, slips=7)).collect()
    assert len(want) > 100 and sum(w[1] is not None and w[1] != w[2] for w in want) > 5
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_spelling_of_empty_and_odd_vocabularies(spark):
    words = spark.createDataFrame([(None, 5), ("abcde", 9), ("abcdf", 1), ("漢字漢字漢", 4), ("漢字漢字", 2)], "word string, n long")
    got = {r.word: (r.form, r.n_near) for r in spelling.spelling_forms(words).collect()}
    assert got == {"abcde": (None, 1), "abcdf": ("abcde", 1), "漢字漢字漢": (None, 1), "漢字漢字": ("漢字漢字漢", 1)}
    assert spelling.spelling_forms(words.where("n < 0")).count() == 0


def fails(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return {k for k, v in checks.items() if v}


def test_filter_audit_equals_brute_force(docs, spark):
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(1, 100)] + [(None, 1, 1), (120, None, 1)], "doc_id long, quality int, toxic int")
    known = {r.doc_id: r for r in labels.collect() if r.doc_id is not None}
    least: dict[str, int] = {}
    rows = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    for i, text, _ in rows:
        if i is not None:
            least[text] = min(i, least.get(text, i))
    masks = [(i, part, fails(text) | ({"E"} if i is not None and i > least[text] else set())) for i, text, part in rows]
    want: dict = {}
    for order in map("".join, permutations("ABCDE")):
        for step, letter in enumerate(order, 1):
            for part in {p for _, p, _ in masks}:
                want[part, order, step] = [0] * 7
            for i, part, failed in masks:
                c, before, here = want[part, order, step], failed & set(order[: step - 1]), letter in failed
                removed = here and not before
                c[0] += not failed & set(order[:step])
                c[1] += removed
                c[2] += here and bool(before)
                c[3] += failed == {letter}
                c[4] += bool(removed and i in known and known[i].quality == 1)
                c[5] += bool(removed and i in known and known[i].toxic == 1)
    shapley: Counter = Counter()
    for (part, order, step), c in want.items():
        shapley[part, order[step - 1]] += c[1]
    for (part, order, step), c in want.items():
        c[6] = shapley[part, order[step - 1]]
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in audit.filter_audit(docs, labels).collect()}
    assert got == want


def test_one_text_over_many_partitions_has_one_original(spark):
    same = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"), F.lit("s").alias("source"))
    masks = audit.filter_masks(same.repartition(4))
    assert [r.id for r in masks.where(F.col("mask").bitwiseAND(16) == 0).collect()] == [0]


def test_trie_keeps_texts_apart():
    root, texts = audit.Node(b""), [b"abcd", b"ab", b"", b"abce", b"b", b"abcdef", b"ab", b"abcd"]
    ends = [audit.insert(root, t, i) for i, t in reversed(list(enumerate(texts)))][::-1]
    assert [e.least for e in ends] == [0, 1, 2, 3, 4, 5, 1, 0]


def test_filter_audit_of_an_empty_table(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.filter_audit(docs.limit(0), labels).count() == 0
    assert audit.filter_audit(docs, labels).agg(F.sum("good_lost")).first()[0] == 0


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def by_rule(url: str | None):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for rule in RULES:
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_rules_equal_brute_force(spark):
    urls = [
        "http://a.example.com/en/1", "https://WWW.Example.com/en/1?x=/es/", "http://xexample.com/en/", "http://com/", "http://a.com", "http://a.com?/en/", "HTTP://m.b.net/es/2#top",
        "http://b.net/fr/2", None, "", "no url", "://", "ftp://É.NET/es/ß", "http://a.net/es", "x://y://z.com/", "http://a.com\n/en/", "http://" + "a" * 50000 + ".com/",
    ]
    frame = spark.createDataFrame([(i, u, "old", 1) for i, u in enumerate(urls * 2)], "page_id long, url string, judged string, score int")
    out = url_filter.judge_urls(frame, [r for r, v in RULES.items() if v == "allow"], [r for r, v in RULES.items() if v == "block"])
    assert out.columns == ["page_id", "url", "score", "judged"]
    rows = out.collect()
    assert len(rows) == len(urls) * 2
    for r in rows:
        assert (r.judged.host, r.judged.path, r.judged.rule) == by_rule(r.url), r.url
        assert r.judged.verdict == RULES[r.judged.rule] if r.judged.rule else r.judged.verdict in ("allow", "block")
    assert url_filter.judge_urls(frame.limit(0), ["com/"], ["net/"]).count() == 0


def test_model_tells_held_out_urls_apart(spark):
    """Made-up URLs: bad ones have long, mixed hosts and many parameters."""
    rng, rows = random.Random(2), []
    for i in range(1500):
        bad = i % 3 == 0
        host = "".join(rng.choice("abcdefghijkmnpqrstuvwxyz0123456789-") for _ in range(18)) if bad else rng.choice(["news", "shop", "library", "museum"]) + str(i % 7)
        query = "&".join(f"k{k}={rng.randrange(10**6)}" for k in range(rng.randrange(2, 5) if bad else rng.randrange(2)))
        rows.append((f"http://{host}.test/{'a/' * rng.randrange(3)}{i}?{query}", int(bad)))
    known = spark.createDataFrame(rows, "url string, blocked int").withColumn("train", F.crc32(F.col("url").cast("binary")) % 3 != 0)
    out = url_filter.judge_urls(known.where("NOT train"), [], [], labelled=known.where("train"))
    right = out.select(((F.col("judged.verdict") == "block") == (F.col("blocked") == 1)).cast("int").alias("ok")).agg(F.avg("ok")).first()[0]
    assert right > 0.95


def test_entropy_by_hand(spark):
    got = spark.createDataFrame([("aabb",), ("a",), ("abcd",), ("",)], "t string").select(url_filter.entropy(F.col("t"))).collect()
    assert [round(r[0], 6) for r in got] == [1.0, 0.0, 2.0, 0.0]
