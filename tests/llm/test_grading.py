"""The quality classifier on made-up texts, and its parts against plain versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from layerline.llm import grading

WORDS = "the river runs past old houses and people walk home along its quiet banks when evening comes again".split()


def prose(draw):
    return " ".join(" ".join(draw.choices(WORDS, k=draw.randrange(6, 14))).capitalize() + "." for _ in range(draw.randrange(2, 9)))


def junk(draw):
    """Made-up page debris: menus, counters and signs."""
    return "\n".join(draw.choice(["Home | About | Login", "### $$$ 100 % >>>", "click click click click", "404 12:30 77 %"])
                     for _ in range(draw.randrange(3, 20)))


def test_held_out_documents_are_graded_right(spark):
    draw = random.Random(4)
    docs = [(i, prose(draw) if i % 3 else junk(draw), "clash") for i in range(600)]
    labels = [(i, int(i % 3 > 0)) for i in range(600)]
    docs += [(1001, None, ""), (1002, "", ""), (1003, " \n", ""), (None, prose(draw), ""), (None, None, ""),
             (1004, prose(draw) * 3000, ""), (5, docs[5][1], "")]
    labels += [(None, 0), (1001, None), (5, 1), (7777, 0)]
    found = grading.grade(spark.createDataFrame(docs, "doc_id long, text string, score string"),
                          spark.createDataFrame(labels, "doc_id long, quality int"), F.col("doc_id") % 4 != 2).collect()
    assert len(found) == len(docs)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["learned"] for r in found if r["doc_id"] is None or r["doc_id"] % 4 == 2} == {False}
    held = [(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in found if not r["learned"] and (r["doc_id"] or 1000) < 600]
    assert len(held) == 150 and np.mean(held) > 0.97
    assert len({r["score"] for r in found if r["doc_id"] in (1001, 1002, 1003)}) == 1
    assert len({r["score"] for r in found if r["doc_id"] == 5}) == 1


def test_labels_of_held_out_documents_are_not_read(spark):
    draw = random.Random(6)
    docs = spark.createDataFrame([(i, prose(draw) if i % 3 else junk(draw)) for i in range(200)], "doc_id long, text string")
    scores = []
    for turned in (False, True):
        labels = spark.createDataFrame([(i, int(i % 3 > 0) ^ int(turned and i % 4 == 2)) for i in range(200)], "doc_id long, quality int")
        scores.append({r["doc_id"]: r["score"] for r in grading.grade(docs, labels, F.col("doc_id") % 4 != 2).collect()})
    assert max(abs(scores[0][k] - scores[1][k]) for k in scores[0]) < 1e-9


def test_grades_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    scores = lambda rows: {r["score"] for r in grading.grade(docs, labels(rows), F.lit(True)).collect()}
    assert scores([]) == {0.5} and scores([(1, 1), (2, 1)]) == {1.0} and scores([(1, 0)]) == {0.0}
    assert grading.grade(docs.limit(0), labels([]), F.lit(True)).count() == 0


def test_random_features_approximate_the_gaussian_kernel(monkeypatch):
    monkeypatch.setattr(grading, "FEATURES", 20_000)
    x = np.random.default_rng(0).normal(size=(30, 6))
    waves = grading.Kernel(np.zeros(6), np.ones(6)).features(x)[:, :-1]
    distance = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    assert np.abs(waves @ waves.T - np.exp(-distance / 2 / grading.WIDTH**2)).max() < 0.05


def test_increasing_is_the_closest_increasing_sequence():
    """By the min-max formula: the least over later ends of the greatest over earlier starts of a mean."""
    draw = np.random.default_rng(1)
    for n in (1, 2, 5, 40):
        v, w = draw.normal(size=n), draw.integers(1, 9, n).astype(float)
        mean = lambda a, b: (v[a:b] * w[a:b]).sum() / w[a:b].sum()
        wanted = [min(max(mean(a, b) for a in range(i + 1)) for b in range(i + 1, n + 1)) for i in range(n)]
        assert np.allclose(grading.increasing(v, w), wanted)
