"""Lexical search, whitening and toxicity on rows that the tests build, against plain versions of the same results."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import search, toxicity, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, best):
    bags = [(i, Counter(plain_terms(t))) for i, t in docs]
    n, total, df = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags), Counter(t for _, b in bags for t in b)
    out = {}
    for item, text in items.items():
        scores = []
        for i, bag in bags:
            shrink = 50 + 50 * bag.total() * n // total
            value = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * shrink)) for t in set(plain_terms(text)) & set(bag))
            scores.append((-value, i is None, i or 0, i))
        out[item] = [(-s, i) for s, _, _, i in sorted(scores)[:best] if s]
    return out


@pytest.mark.parametrize("block", [search.BLOCK_BYTES, 200])
def test_search_equals_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)  # so that items are searched in several blocks
    monkeypatch.setattr(search, "HELD", 20)  # so that tasks drop documents on the way
    rng = random.Random(3)
    words = ["the", "Of", "river", "été", "ÉTÉ", "日本", "x1", "stone", "a", "it's", "under_score", "semi;colon"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 40)))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "...;"), (903, "river " * 5000), (None, "stone river"), (7, docs[7][1]), (905, "STONE\x00river\nthe")]
    items = {1: "river of stone", 2: "the THE the", 3: "absent words", 4: None, 5: "", 6: "été 日本 it's", None: "x1 a"}
    asked = [(k, v, "x") for k, v in items.items()] + [(1, "river of stone", "again"), (1, None, "x")]
    found = search.search(spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int").repartition(5), spark.createDataFrame(asked, "item_id long, text string, score string"), 12)
    got = {k: [] for k in items}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got[r.item_id].append((r.score, r.doc_id))
        assert r["rank"] == len(got[r.item_id])
    assert got == plain_search(docs, items, 12)


def test_search_in_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "river")], "doc_id long, text string")
    items = one.withColumnRenamed("doc_id", "item_id")
    assert search.search(none, items).count() == search.search(one, items.limit(0)).count() == search.search(none, items.limit(0)).count() == 0


def test_spectrum_follows_single_vectors():
    rng = np.random.default_rng(4)
    x = np.round(rng.standard_normal((200, 12)) * np.arange(12) * 5) + 1000  # the first entry never changes
    x[:, 5] = x[:, 6]
    parts = [whitening.Spectrum.empty(12) for _ in range(3)]
    for i, row in enumerate(x):
        parts[i % 2].add(row)
    for part in parts[:2]:
        parts[2].merge(part)
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    whole = parts[2]
    assert whole.n == 200 and np.allclose(whole.mean, x.mean(0))
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-10)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-6)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 20)) * np.linspace(0.5, 3, 20)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(i, x[0].tolist(), "copy") for i in (0, 400, None)]
    odd = [(900, None, "a"), (901, [None] * 20, "a"), (902, [float("nan")] * 20, "a"), (903, [float("inf")] * 20, "a"), (904, [], "a"), (905, [1.0, 2.0], "a")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string").repartition(4)).toPandas()
    assert len(found) == 16 * len(rows) and set(found.vec_id.dropna()) == {*range(300), 400}
    whole = np.floor(64 * x).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - whole.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    for r in found[found.vec_id != 0].dropna().itertuples():
        i = 0 if r.vec_id == 400 else int(r.vec_id)
        assert abs(r.whitened) == pytest.approx(abs(want[i, r.component - 1]), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert (r.n, r.deviation) == (300, ((300 * whole[i] - whole.sum(0)) ** 2).sum())
    assert found.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in whitening.whiten(rows).orderBy("vec_id", "component").collect()] == [(i, c, 1, 0, None, None) for i in (1, 2) for c in (1, 2)]
    assert whitening.whiten(rows.limit(0)).count() == whitening.whiten(rows.selectExpr("vec_id", "CAST(NULL AS array<double>) AS embedding")).count() == 0


@pytest.fixture(scope="module")
def rated(spark):
    """Texts invented for the test; those with 'grumble' or 'snarl' count as toxic."""
    rng = random.Random(6)
    clean = lambda: " ".join(rng.choice(["river", "stone", "house", "walk", "under", "green", "tree"]) for _ in range(8)) + "."
    texts = []
    for i in range(400):
        sentences = [clean() for _ in range(rng.randrange(1, 12))]
        if i % 5 == 0:
            sentences.insert(rng.randrange(len(sentences) + 1), f"You {rng.choice(['grumble', 'snarl'])} {clean()}")
        texts.append(" ".join(sentences))
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, score long"), spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")


def test_toxic_sentences_are_found_from_document_labels(spark, rated):
    docs, labels = rated
    model = toxicity.fit(docs, labels.where("doc_id % 4 <> 0"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in toxicity.score(docs, model).collect():
        assert r.predicted == int(r.doc_id % 5 == 0) and 0 <= r.score <= 1
        offending = [texts[r.doc_id][s.start : s.end] for s in r.offending]
        assert len(offending) == r.predicted and all("grumble" in s or "snarl" in s for s in offending)


def test_toxicity_of_odd_texts(spark, rated):
    docs, labels = rated
    model = toxicity.fit(docs, labels.unionAll(spark.createDataFrame([(None, 1), (5000, 1), (3, None)], labels.schema)))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "...\n!"), (4, "grumble " * 50_000), (4, "grumble " * 50_000), (None, "river")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.predicted) for r in toxicity.score(odd, model).collect())
    assert found == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 1), (4, 1)]
    assert toxicity.score(odd.limit(0), model).count() == 0
    for nothing in (labels.limit(0), labels.where("toxic = 0")):
        assert toxicity.score(odd, toxicity.fit(docs, nothing)).select("score").distinct().count() == 1
