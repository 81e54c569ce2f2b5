"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import hidden_markov, licenses, mixing, packing, quality_rules, subword_quality, surrogates, toxic_compression
from contrail.llm.components import connected_components
from contrail.llm.exact_dedup import content_sort
from contrail.llm.near_dup import near_duplicates, region_links

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score string"


def made_up(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice("the of river stone green light walks under seven doors".split()) + str(rng.randrange(60)) for _ in range(rng.randrange(5, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts with exact copies, near copies, null, empty, blank and very long texts, null columns and clashing names."""
    rng, texts = random.Random(5), made_up(60)
    texts += texts[:15] + texts[:5]
    for text in texts[20:40]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", "", "  \n\t", "one", "One two", " ".join(made_up(300, 9))]
    rows = [(i, t, None if i % 7 == 0 else "en", "big" if i % 3 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labelled(spark):
    """Every fourth text holds made-up insults and signs, and is labelled as toxic and bad."""
    rng, rows = random.Random(3), []
    for i, text in enumerate(made_up(600, 4)):
        words = text.split()
        if i % 4 == 0:
            words = [w + "***" for w in words]
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zzgrumpf", "blorkface", "snarkwit"]))
        rows.append((i, " ".join(words), int(i % 4 == 0), int(i % 4 != 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "toxic", "quality")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_content_sort_equals_grouping(docs, keep):
    groups: dict[str, list[int]] = {}
    for r in docs.collect():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    best = min if keep == "smallest" else max
    want = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in content_sort(docs, keep=keep).collect()} == want
    carried = content_sort(docs, keep=keep, carry=docs.columns)
    assert carried.columns == docs.columns
    assert sorted(r.doc_id for r in carried.collect()) == sorted(best(ids) for ids in groups.values())


def test_one_text_over_many_partitions(spark):
    same = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    found = content_sort(same).groupBy("keep_id", "group_size").agg(F.sum(F.col("kept").cast("int"))).collect()
    assert [tuple(r) for r in found] == [(0, 5000, 1)]


def test_near_duplicates_equal_brute_force(docs):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    root = {i: i for i in sets}
    for _ in sets:  # spreads the smallest id along the links
        for a, x in sets.items():
            for b, y in sets.items():
                if root[b] < root[a] and x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b]
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width=4).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_region_keeps_links_of_members_whose_component_was_overtaken():
    blocks, at = {}, 0
    for name, size in {"D": 100, "E": 15, "R": 15, "T": 14, "V": 12, "U": 3}.items():
        blocks[name], at = range(at, at + size), at + size
    sets = [np.array([x for b in made for x in blocks[b]], "uint64") for made in ("D", "DE", "DERT", "DERV", "DERTU")]
    root = list(range(5))
    for i, j in region_links(sets, 80):
        root = [root[i] if r == root[j] else r for r in root]
    assert len(set(root)) == 1


def test_near_duplicates_in_crowded_regions(spark):
    """Pairs with 90 of 110 words in common, while all texts share 70 words."""
    rows = []
    for i in range(120):
        words = [f"all{k}" for k in range(70)] + [f"pair{i % 60}-{k}" for k in range(20)] + [f"own{i}-{k}" for k in range(10)]
        rows.append((i, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, trees=4, min_depth=1, region_size=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 60 for i in range(120)}


def test_near_duplicates_of_a_small_table_over_many_partitions(spark):
    text = made_up(1, 8)[0] + " and" * 3 + " ".join(map(str, range(100)))
    rows = [(0, text), (1, text + " more"), (2, "something else entirely")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 0, 2: 2}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_packing_round_trip(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.WordTokenizer(path)
    odd = ["It's. A-b, c!, THE end.", "déjà vu, ÉCOLE. x§y §", "a.b.c, 3.5. (ok).", "tab\there,\nnext.", "<|endoftext|> A. Abc ABC, abc.", "Ñandú! ñandú!? $$$. x_y_ don't. 's. l'eau, e\u0301te\u0301.", "a<|endoftext|>. (b)", ""]
    for text, ids in zip(odd, tokenizer.encode([t.encode() for t in odd]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, text
    monkeypatch.setattr(packing, "REMEMBERED", 60)  # so small that words are forgotten and learned again
    texts = [r.text or "" for r in docs.collect()]
    for text in texts * 2:
        assert np.frombuffer(next(tokenizer.encode([text.encode()])), "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    rows = packing.pack(docs, capacity=64).collect()
    places, pieces = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
    for spans in places.values():
        ends = 0
        for at, length in sorted(spans):
            assert at == ends
            ends += length
        assert ends <= 64
    for r in docs.collect():
        ids = np.array([*tokenizer.tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(k, a, len(ids[a : a + 64]), zlib.crc32(ids[a : a + 64].tobytes())) for k, a in enumerate(range(0, len(ids), 64))]
        assert sorted(pieces[r.doc_id]) == want
    assert len(places) <= 1.05 * sum(r.length for r in rows) / 64 + 1


def test_mixture_reaches_its_targets(spark):
    rows = [(i, "a b c d e f g h i j", "big" if i % 10 else "small", "en" if i % 3 else None) for i in range(20000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixing.mixture(frame, {"source": {"big": 0.8, "small": 0.2}, "lang": 0.0}, share=0.3)
    taken = mixed.where("mix.selected").select("source", "lang").collect()
    assert abs(len(taken) / 20000 - 0.3) < 0.02
    assert abs(sum(r.source == "small" for r in taken) / len(taken) - 0.2) < 0.03
    assert abs(sum(r.lang is None for r in taken) / len(taken) - 0.5) < 0.03


def test_likelihood_is_exact_and_beats_word_shares(docs):
    rng = np.random.default_rng(0)
    model = hidden_markov.initial(np.full(5, 0.2), 3)
    chain, total = rng.integers(0, 5, 6), 0.0
    for path in np.ndindex(*(3,) * 6):
        p = model.start[path[0]] * model.emits[chain[0], path[0]]
        for t in range(1, 6):
            p *= model.moves[path[t - 1], path[t]] * model.emits[chain[t], path[t]]
        total += p
    assert math.isclose(model.log_likelihood([chain[:2], chain])[1], math.log(total), rel_tol=1e-9)
    rows = {r.doc_id: r for r in hidden_markov.score_texts(docs, F.col("doc_id") % 2 == 0, states=2, classes=256, rounds=2, frequent=20).collect()}
    count, texts = Counter(), {r.doc_id: (r.text or "").lower().split() + [0] for r in docs.collect()}
    for i, words in texts.items():
        count.update(words if i % 2 == 0 else [])
    n, v = sum(count.values()), len(count)
    for i, words in texts.items():
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(count[w] > 0 for w in words), n)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and rows[i].score < 0


@pytest.mark.parametrize(("score", "label"), [(toxic_compression.compression_toxicity, "toxic"), (subword_quality.subword_quality, "quality")])
def test_held_out_accuracy(labelled, score, label):
    texts, labels = labelled
    scored = score(texts, labels, label, folds=5, held_out=0).join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    right = scored.select((F.col("predicted") == F.col(label)).cast("int").alias("ok")).agg(F.avg("ok")).first()[0]
    assert right > 0.9


def test_rules_reject_bad_texts_and_keep_good_ones(labelled):
    texts, labels = labelled
    judged = quality_rules.judge(texts, labels).join(labels, "doc_id").where("NOT verdict.base_failed")
    assert judged.where("verdict.kept != (quality = 1)").count() <= 0.02 * judged.count()


def test_repeated_words_by_hand():
    assert quality_rules.repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert quality_rules.repeated_words(b"a a a a a a a".split()) == 7
    assert quality_rules.counts(b"a #b\n\na #b\n c") == (5, 7, 2, 1, 0, 0, 0, 3, 3)


def test_surrogates_hide_and_tell_apart(spark):
    texts = [  # all values are made up
        "Write to jo.doe@mail.example.com or JO.DOE@mail.example.com, call +1 (663) 555-6869.",
        "jo.doe@mail.example.com, jo.roe@mail.example.com, 4316522678525456 from 203.0.113.9", None, "", "Nothing here, v1.2 of 12.",
        'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0" of Mrs. Jane Doe, and Mrs. Jane Doe again.',
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.with_surrogates(frame, "key").collect()}
    assert [out[i].n_replaced for i in range(6)] == [3, 4, 0, 0, 0, 3]
    assert [out[i].text for i in (2, 3, 4)] == texts[2:5]
    for secret in ("doe@", "roe@", "555-6869", "4316522678525456", "203.0.113.9", "0f1e2d3c", "Jane"):
        assert not any(secret in (r.text or "") for r in out.values())
    first, second = out[1].text.split(", ")[:2]
    assert out[0].text.count(first) == 2 and first != second


def test_phone_surrogates_are_one_to_one_in_every_format(spark):
    numbers = spark.range(40000).select(F.format_string("+290 %02d %03d %03d", F.col("id") % 90, F.expr("id div 90"), F.col("id") % 7).alias("text"))  # made up
    assert surrogates.with_surrogates(numbers, "key").distinct().count() == 40000
    formats = ["+1 663 555 6869", "+16635556869", "+1 (663) 555-6869"]  # one made-up number
    out = surrogates.with_surrogates(spark.createDataFrame([(t,) for t in formats], "text string"), "key").collect()
    made = {"".join(c for c in r.text if c.isdigit()) for r in out}
    assert len(made) == 1 and made != {"16635556869"} and made.pop().startswith("1")


def test_secrets_in_capitals_and_names_without_title_are_replaced(spark):
    texts = [  # all values are made up
        "API_KEY=abcdefghij", "AWS_SECRET_ACCESS_KEY=klmnopqrst", "Password: uvwxyzabcd",
        "Jane Doe came. Mrs. Jane Doe spoke; Jane\nDoe left, Jane Doering stayed.", "Frau Roe met Mr. John Poe.",
    ]
    out = [r for r in surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert [r.n_replaced for r in out] == [1, 1, 1, 3, 2]
    assert not any(x in r.text for r in out for x in ("abcdefghij", "klmnopqrst", "uvwxyzabcd", "Jane Doe ", "Jane Doe;", "Jane\nDoe"))
    name = out[3].text.split(" came")[0]
    assert out[3].text == f"{name} came. Mrs. {name} spoke; {name.replace(' ', chr(10))} left, Jane Doering stayed."


def test_licences_are_found_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/c/x.py", "code"), ("a/b/LICENSE-MIT", "Released under the MIT License."),
        ("a/y.py", None), ("z.py", ""), ("a/b/own.py", "words\nLicensed under CC BY-NC 4.0.\nwords"), (None, "text"), ("ab/x.py", "A licence to drive a car is useful"),
    ]
    found = licenses.licence_scan(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: (r.license, r.origin) for r in found if r.path in ("a/b/c/x.py", "a/y.py", "z.py", "a/b/own.py", "ab/x.py")} == {
        "a/b/c/x.py": ("MIT", "inherited"), "a/y.py": ("Apache-2.0", "inherited"), "z.py": (None, "none"),
        "a/b/own.py": ("CC-BY-NC-4.0", "notice"), "ab/x.py": (None, "none"),
    }
    assert len(found) == len(rows)


def test_wrapped_notices_and_licence_files():
    best = licenses.Notices().best
    assert best(b"    GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n Copyright (C) 2007")[0] == "GPL-3.0"
    assert best(b"# This file is licensed under the GNU General\n# Public License, version 3.\ncode")[0] == "GPL-3.0"
    for name, clause in (("BSD-2-Clause", ""), ("BSD-3-Clause", licenses.BSD_NAMES)):
        body = textwrap.fill(licenses.BSD_START + clause + licenses.BSD_END, 76)
        assert best(f"Copyright (c) 2020, Someone\n\n{body}.\n".encode())[0] == name
        assert best(textwrap.indent(body, " * ").encode() + b"\n */\nint main() {}\n")[0] == name


def test_odd_and_empty_tables(docs, empty, spark):
    labels = spark.createDataFrame([(1, 0, 1), (2, 1, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    for frame in (docs, empty):
        n = frame.count()
        assert subword_quality.subword_quality(frame, labels).count() == n
        assert toxic_compression.compression_toxicity(frame, labels).count() == n
        assert quality_rules.judge(frame, labels).count() == n
        assert mixing.mixture(frame, {"source": 0.5, "lang": {"en": 1.0}}).count() == n
        assert surrogates.with_surrogates(frame, "key").count() == n
        assert licenses.licence_scan(frame, path_col="source").count() == n
    assert content_sort(empty).count() == near_duplicates(empty).count() == packing.pack(empty).count() == 0
    assert hidden_markov.score_texts(empty, F.lit(True), states=2, classes=64, rounds=1).count() == 0
