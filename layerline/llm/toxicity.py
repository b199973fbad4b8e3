"""Toxicity classifier learned from confirmed toxic texts and unlabelled ones.

A text without a toxic label isn't proof of a clean text, so the classifier is
trained by non-negative positive-unlabelled learning: the risk on clean texts
is the risk on all texts less the toxic share of it, known from the class
prior.  Where that difference turns negative, which only overfitting can
cause, the step goes the other way.

The score adds weights of the distinct words of a text, whatever its length.
Weights are never negative: harmless words around an insult don't excuse it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from layerline.llm.store import drawn

BITS = 20

_LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in bytes(range(256)).lower())


def word_numbers(text: str | None) -> list[int]:
    """Hashes of the distinct words of a text, ASCII letters lower-cased."""
    words = set((text or "").encode().translate(_LETTERS).split())
    return sorted({zlib.crc32(w) >> (32 - BITS) for w in words})


@pandas_udf(ArrayType(IntegerType()))
def numbers_of(texts: pd.Series) -> pd.Series:
    return pd.Series([word_numbers(t) for t in texts], dtype=object)


class Sparse:
    """Texts as rows of word numbers, restricted to the features in use."""

    def __init__(self, rows: Iterable[np.ndarray], columns: np.ndarray):
        rows = [columns[np.asarray(r, dtype=np.int64)] for r in rows]
        rows = [r[r >= 0] for r in rows]
        self.n = len(rows)
        self.row = np.repeat(np.arange(self.n), [len(r) for r in rows])
        self.column = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.n) + bias

    def slope(self, by_row: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.column, by_row[self.row], size)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.1,
        sparsity: float = 2e-4, least_texts: int = 3) -> tuple[np.ndarray, float]:
    """Weights for every word number, and a bias, by the non-negative risk estimator with logistic loss."""
    in_texts = lambda rows: np.bincount(np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64), minlength=1 << BITS)
    # Words that toxic texts share with all others only carry chance differences.
    expected = in_texts(unlabelled) * len(toxic) / max(1, len(unlabelled))
    used = np.flatnonzero(in_texts(toxic) >= 2 * expected + least_texts)
    columns = np.full(1 << BITS, -1)
    columns[used] = np.arange(len(used))
    p, u = Sparse(toxic, columns), Sparse(unlabelled, columns)
    weights, bias = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    state = [np.zeros(len(used) + 1), np.zeros(len(used) + 1)]
    chance = lambda s: 1 / (1 + np.exp(-np.clip(s, -30, 30)))
    for step in range(1, steps + 1):
        sp, su = p.scores(weights, bias), u.scores(weights, bias)
        clean_risk = np.logaddexp(0, su).mean() - prior * np.logaddexp(0, sp).mean()
        as_clean = u.slope(chance(su) / u.n, len(used)) - p.slope(prior * chance(sp) / p.n, len(used))
        bias_clean = chance(su).mean() - prior * chance(sp).mean()
        if clean_risk >= 0:
            slope = as_clean + p.slope(prior * (chance(sp) - 1) / p.n, len(used))
            bias_slope = bias_clean + prior * (chance(sp) - 1).mean()
        else:
            slope, bias_slope = -as_clean, -bias_clean
        slope = np.append(slope + sparsity, bias_slope)
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-6)
        weights = np.maximum(0, weights - move[:-1])
        bias -= move[-1]
    full = np.zeros(1 << BITS, dtype=np.float32)
    full[used] = weights
    return full, bias


def train(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
          max_toxic: int = 6_000, max_unlabelled: int = 12_000) -> tuple[np.ndarray, float]:
    """Fit to at most ``max_toxic`` toxic and ``max_unlabelled`` other texts of the rows where ``learn`` holds.

    ``labels`` has ``key`` and ``toxic`` (1, 0 or NULL); a text with any toxic
    label counts as toxic.  Clean labels serve only to estimate the prior.
    Rows are chosen by a hash of their key.  Without toxic texts every score is low.
    """
    marks = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max("toxic").alias("toxic"))
    rows = docs.where(learn & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    labelled, toxic_count = rows.select("key").join(marks, "key").agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    collect = lambda df: [np.array(r[0], dtype=np.int64) for r in df.select(numbers_of("text")).toLocalIterator()]
    # About max_toxic keys, so they go to the texts and not the texts to them.
    toxic_keys = drawn(marks.where("toxic = 1"), max_toxic, int(toxic_count), "key").select("key")
    toxic = collect(rows.join(F.broadcast(toxic_keys), "key", "left_semi").limit(2 * max_toxic + 100)) if toxic_count else []
    if not toxic:
        return np.zeros(1 << BITS, dtype=np.float32), -5.0
    return fit(toxic, collect(drawn(rows, max_unlabelled, rows.count(), "key")), min(0.9, toxic_count / labelled))


def scorer(docs: DataFrame, model: tuple[np.ndarray, float]):
    """Column function: probability that a text is toxic; empty and NULL texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, bias = shared.value
        sums = np.array([weights[word_numbers(t)].sum() for t in texts], dtype=float) + bias
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score
