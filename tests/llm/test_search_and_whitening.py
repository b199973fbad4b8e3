"""Search and whitening against brute force on small made-up tables, odd rows included."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from layerline.llm import search, whitening


def brute_force_search(docs, items, results=10):
    """Rankings by plain Python: {item: [(doc, score), ...]}."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    counts = [(key, Counter(terms(t))) for key, t in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    found = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for t, k in found.items()}
    ranked = {}
    for item, text in items:
        scores = []
        for key, c in counts:
            if key is not None and c:
                m = 25 + 75 * sum(c.values()) * n // total
                score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
                if score > 0:
                    scores.append((-score, key))
        ranked[item] = [(key, -s) for s, key in sorted(scores)[:results]]
    return ranked


@pytest.mark.parametrize("block_postings", [7, 500_000])
def test_rankings_match_brute_force(spark, monkeypatch, block_postings):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["The", "THE", "é", "Éa", "a1", "x²", "😀"]
    words = lambda n: " ".join(draw.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=n))
    docs = [(2**60 + i, words(draw.randrange(1, 40)).replace(" ", draw.choice([" ", "-", "\n"]))) for i in range(300)]
    docs += [(1, docs[0][1]), (2, docs[0][1]), (3, ""), (4, None), (5, "--- !"), (6, words(20_000)), (None, words(50))]
    items = [(i, words(12)) for i in range(30)] + [(40, None), (41, ""), (42, "nowhere"), (43, "w1 " * 9 + "w1")]
    monkeypatch.setattr(search, "BUNDLE", 8)
    monkeypatch.setattr(search, "RARE_SHARE", 0.2)
    monkeypatch.setattr(search.index, "__defaults__", (block_postings,))
    expected = brute_force_search(docs, items)
    found = search.search(
        spark.createDataFrame([(k, t, "clash", 1) for k, t in docs], "doc_id long, text string, item_id string, rank int"),
        spark.createDataFrame([(k, t, 0) for k, t in [*items, items[0]]], "item_id long, text string, doc_id long")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["item_id"], r["rank"])):
        got.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(got[r["item_id"]])
    assert got == {k: v for k, v in expected.items() if v}


def test_search_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, item_id long, text string")
    full = spark.createDataFrame([(1, 1, "some words")], empty.schema)
    assert [search.search(a, b).count() for a, b in ((empty, full), (full, empty), (empty, empty), (full, full))] == [0, 0, 0, 1]


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [1, 1, 1, 1], [3, 3, 3, 1, 1e-9], [1, 1 + 1e-9, 1 + 2e-9, 0.5, 0.5 + 1e-8] + [0.1] * 20,
    [2.0 ** -k for k in range(40)], [0, 0, 0], [7]])
def test_eigenvectors_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    a = (turn * np.array(values, dtype=np.longdouble)) @ turn.T
    a = (a + a.T) / 2
    found, vectors = whitening.eigenvectors(a)
    assert np.abs(found - sorted(values, reverse=True)).max() < 1e-14 * max(1, *values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(a @ vectors - vectors * found).max() < 1e-14 * max(1, *values)


def test_single_vectors_of_close_eigenvalues_are_right():
    """Values that single precision can't tell apart still give the true vectors, not just their plane."""
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0].astype(np.longdouble)
    for _ in range(5):  # to extended precision
        turn = turn @ (3 * np.eye(6, dtype=np.longdouble) - turn.T @ turn) / 2
    a = (turn * np.array([1 + 2e-8, 1 + 1e-8, 1, 0.5, 0.4, 0.3], dtype=np.longdouble)) @ turn.T
    vectors = whitening.eigenvectors((a + a.T) / 2)[1]
    assert np.abs(np.abs(turn.T @ vectors) - np.eye(6)).max() < 1e-9


def test_whitening_matches_exact_arithmetic(spark):
    draw = np.random.default_rng(2)
    mixing = draw.normal(size=(5, 5))
    good = [(2**60 + i, (draw.normal(size=5) @ mixing).round(3).tolist()) for i in range(200)]
    rows = good + [(7, good[0][1]), (7, good[0][1]), (None, good[1][1]), (8, None), (9, []), (10, [1.0] * 4),
                   (11, [1.0, None, 1.0, 1.0, 1.0]), (12, [float("nan")] * 5), (13, [float("inf")] + [0.0] * 4),
                   (14, [-0.0] * 5), (15, [1e30] * 5)]
    kept = good + [rows[i] for i in (200, 201, 202, 209)]
    steps = lambda v: tuple(math.floor(256 * c) for c in v)
    fitted = sorted({steps(v) for _, v in kept})
    n, totals = len(fitted), [sum(c) for c in zip(*fitted)]
    covariance = np.array([[float(sum((Fraction(x[i]) - Fraction(totals[i], n)) * (x[j] - Fraction(totals[j], n))
                                      for x in fitted) / n) for j in range(5)] for i in range(5)])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]

    table = spark.createDataFrame([(k, v, "clash", 0.0) for k, v in rows],
                                  "vec_id long, embedding array<double>, component string, whitened double")
    found = whitening.whiten(table).collect()
    assert len(found) == 4 * len(kept)
    exact = {k: v for k, v in kept}
    signs = {}
    for r in found:
        x = steps(exact[r["vec_id"]])
        c = r["component"] - 1
        assert r["n"] == n and r["deviation"] == sum((n * a - t) ** 2 for a, t in zip(x, totals))
        wanted = (np.array(x) - np.array(totals) / n) @ vectors[:, c] / math.sqrt(values[c])
        if abs(wanted) > 1e-6:
            assert signs.setdefault(c, np.sign(wanted * r["whitened"])) == np.sign(wanted * r["whitened"])
        assert abs(r["whitened"]) == pytest.approx(abs(wanted), abs=1e-9)
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r["whitened"], r["explained"], r["identity_error"], r["deviation"]) for r in same] == [(None, None, None, 0)] * 4
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted((r["component"], abs(r["whitened"]) if r["whitened"] is not None else None) for r in line) == [
        (1, 1.0), (1, 1.0), (2, None), (2, None)]
