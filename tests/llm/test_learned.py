"""Operators that learn or approximate: held-out accuracy, recall against brute force, and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyscan.llm import language, near_duplicates, toxicity
from skyscan.llm.common import prepare
from skyscan.llm.near_duplicates import fine_sketches, drop_near_duplicates, duplicate_classes, order_sketches, similarity
from skyscan.llm.vector_search import nearest_vectors

SYLLABLES = {"xx": "ka lo mi ta ru", "yy": "schu er ung bä gei"}


def _text(rng, kind="xx", words=120):
    return " ".join("".join(rng.choices(SYLLABLES[kind].split(), k=3)) for _ in range(words))


@pytest.fixture(autouse=True)
def _session(spark):
    prepare(spark)


def test_language(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, k, 20), k) for i in range(60) for k in SYLLABLES]
    model = language.learn(spark.createDataFrame([*rows[:80], (1, "x", None), (2, None, "xx")], "id long, text string, lang string"))
    held = spark.createDataFrame([*rows[80:], (900, None, None), (901, " 12 !", "xx"), (902, "", None)],
                                 "id long, text string, score string")
    got = {(r.id, r.text): r for r in language.identify(held, model).collect()}
    assert all(got[i, t].lang_pred == k and 0.5 < got[i, t].score <= 1 for i, t, k in rows[80:])
    assert {r.lang_pred for r in got.values() if r.id >= 900} == {"und"}
    nothing = language.learn(held.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify(held, nothing).collect()} == {None, "und"}


def test_toxicity(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, words=60) + (f" grobk{rng.choice('abcdef')} snarlo" if i % 3 == 0 else ""), int(i % 3 == 0))
            for i in range(300)]  # made-up insults
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 200] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.7) == bool(toxic) for i, _, toxic in rows)
    assert model.score(None) == model.score("") < 0.5
    assert toxicity.learn(docs, labels.where("toxic = 0")).score(rows[0][1]) < 0.01


def test_alignment():
    assert similarity("a b c d e f g h i j", "a b c x e f g h i j") == 0.9
    assert similarity("a b c d e", "b c d e a") == 0.8 and similarity("a b c d", "d c b a") == 0 == similarity("a", "")


def test_near_duplicates(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for group in range(12):
        words = _text(rng).split()
        for copy in range(group + 1):
            edited = [rng.choice(words) if copy and rng.random() < 0.04 else w for w in words]
            rows.append((100 * group + copy, " ".join(edited)))
            want[100 * group + copy] = 100 * group
    odd = [(5000, None), (5001, ""), (5002, "!"), (5003, "!"), (5004, "two words"), (5005, "Two, words"), (5006, "one")]
    want |= {5000: 5000, 5001: 5000, 5002: 5002, 5003: 5002, 5004: 5004, 5005: 5004, 5006: 5006}
    docs = spark.createDataFrame([*rows, *odd, rows[0], rows[0]], "doc_id long, text string").withColumn("class_id", F.lit("x"))
    got = duplicate_classes(docs).collect()
    assert len(got) == docs.count() and {r.doc_id: r.class_id for r in got} == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert duplicate_classes(docs.limit(0)).isEmpty() and drop_near_duplicates(docs.limit(0)).isEmpty()


def test_copies_similar_only_to_their_original(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(240)]
    copies = [list(words) for _ in range(300)]
    for i, copy in enumerate(copies):
        for place in rng.sample(range(240), 29):
            copy[place] = f"own{i}x{place}"
    rows = [(i, " ".join(text)) for i, text in enumerate([*copies, words])]
    got = duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0}


def test_copies_among_texts_of_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", 100)  # so that busy buckets are cut
    rng = random.Random(6)
    passages = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(30)]
    texts = [" ".join(rng.sample(passages, 4)) for _ in range(1000)]
    for i in range(100):
        words = texts[i].split()
        words[rng.randrange(120)], words[rng.randrange(120, 240)] = "other", "words"
        texts.append(" ".join(words))
    got = {r.doc_id: r.class_id for r in duplicate_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(got[i] == got[1000 + i] for i in range(100)) and len(set(got.values())) > 800


@pytest.mark.parametrize("sketches", [order_sketches, fine_sketches])
@pytest.mark.parametrize("length", [5, 10, 20, 28, 45, 200, 1000])
def test_similar_texts_share_a_sketch(length, sketches):
    rng, missed = np.random.default_rng(7), 0
    for _ in range(400):
        words = rng.integers(1, 1 << 60, length).astype(np.uint64)
        other = words.copy()
        other[rng.choice(length, length // 5, replace=False)] = rng.integers(1, 1 << 60, length // 5).astype(np.uint64)
        missed += not (set(sketches(words).tolist()) & set(sketches(other).tolist())) - {0}
    assert missed <= 8


def test_texts_with_a_common_passage_seldom_share_a_fine_sketch():
    rng, met = np.random.default_rng(8), 0
    passage = rng.integers(1, 1 << 60, 100).astype(np.uint64)
    for _ in range(400):
        a, b = (fine_sketches(np.concatenate([passage, rng.integers(1, 1 << 60, 100).astype(np.uint64)])) for _ in range(2))
        met += bool((set(a.tolist()) & set(b.tolist())) - {0})
    assert met <= 20


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.standard_normal((3000, 24)), 3)
    x[1000:1500] = x[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(3001, None), (3002, [0.0] * 24), (3003, [float("nan")] * 24), (3004, [1.0]), (None, x[1].tolist()), rows[7]]
    found = nearest_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    got = found.orderBy("query_id", "rank").toPandas().groupby("query_id")["vec_id"].apply(list)
    hits = 0
    for q in range(0, 3000, 50):
        scores = (x * x[q]).sum(1)
        scores[q] = -np.inf
        hits += len(set(got[q]) & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert list(got.index) == list(range(0, 3000, 50)) and hits >= 0.9 * 20 * 60
    few = spark.createDataFrame(rows[:5], "vec_id long, embedding array<double>")
    assert nearest_vectors(few, F.col("vec_id") == 0).count() == 4
    assert nearest_vectors(few.limit(0), F.col("vec_id") == 0).isEmpty()


def test_a_query_whose_lists_hold_few_vectors_searches_further(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(200)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0,
                            probes=1, lists=40)
    counts = {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()}
    assert counts == {i: 20 for i in range(0, 200, 10)}


def test_a_crowd_of_one_class_meets_only_the_others(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", 10)
    classes = [1] * 300 + [2] * 40 + list(range(3, 8))
    members = spark.createDataFrame([(5, 0, node, 1, c, 0, 0) for node, c in enumerate(classes)],
                                    "bucket long, slot int, node long, words long, class long, own int, band int")
    rows = near_duplicates._meetings(members).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["group"], []).append(r)
    met = Counter(frozenset((a.node, b.node)) for g in groups.values() for i, a in enumerate(g) for b in g[:i]
                  if a["class"] != b["class"] and (a.side != b.side or a.side == 0))
    apart = {frozenset((a, b)) for a in range(len(classes)) for b in range(a) if classes[a] != classes[b]}
    assert set(met) == apart and set(met.values()) == {1}
    assert len(rows) < 300 * 6 + 45 * 40  # cut evenly, the 345 texts would take 345 * 35 rows
