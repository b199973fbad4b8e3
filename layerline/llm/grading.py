"""Quality classifier: a Gaussian kernel over statistics of a text, by random features.

Every text is read once and reduced to the numbers in ``STATISTICS``, which
need no word list and hold for any language.  Random cosine features stand for
the kernel, so a ridge regression on them only needs sums of products; each
task adds up its own, whatever the number of labelled texts.  An increasing
function of the regression's result, fitted to a part of the labelled texts
that the regression doesn't use, turns it into a probability.

NULL and empty texts have statistics of zero and are scored like any other.
Repeated texts get equal scores.  Very long texts are read whole.  Without
labels of both kinds every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from layerline.llm.store import saved

STATISTICS = ("characters", "words", "lines", "word length", "spread of word lengths", "upper case", "digits",
              "ASCII signs", "signs that prose lacks", "words without letters", "words ending in a sign",
              "commonest word", "words like the one before", "distinct words", "repeated lines", "line length",
              "compressed size")

FEATURES = 256
#: Distance, in standard deviations of all statistics together, over which texts stop being alike.
WIDTH = 4.0
RIDGE = 1e-3
BINS = 2048

_KINDS = bytes(1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 0 if b > 127 or 97 <= b <= 122 or b in b" \t\n\r\v\f"
               else 4 if b in b"#$%&*+/<=>@[\\]^_`{|}~" else 3 for b in range(256))
_ENDS = frozenset(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def statistics(text: str | None, press: zstandard.ZstdCompressor) -> list[float]:
    """The values of ``STATISTICS`` for a text."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    kinds = raw.translate(_KINDS)
    upper, digits, prose, odd = (kinds.count(k) for k in (1, 2, 3, 4))
    sizes = np.fromiter(map(len, words), dtype=np.float64, count=len(words))
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, size = len(words), len(raw)
    return [
        math.log1p(size), math.log1p(n), math.log1p(len(lines)), math.log1p(sizes.mean()), math.log1p(sizes.std()),
        upper / size, digits / size, (prose + odd) / size, odd / size,
        sum(c for w, c in counts.items() if w.isdigit() or not w.strip(bytes(_ENDS))) / n,
        sum(c for w, c in counts.items() if w[-1] in _ENDS) / n,
        max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        math.log(len(counts)) / math.log(n + 1), 1 - len(set(lines)) / len(lines), math.log1p(n / len(lines)),
        len(press.compress(raw)) / (size + 20)]


def measure(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``x``, the statistics of every text."""
    @pandas_udf("array<float>")
    def measured(texts):
        press = zstandard.ZstdCompressor(level=1)
        return texts.map(lambda t: statistics(t, press))

    return docs.select(F.col(key).alias("key"), measured(F.col(text)).alias("x"))


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, of) -> np.ndarray:
    """Sum of ``of(x, y)`` over all rows: one array for each task, added up entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + of(rows_of(batch), batch.column("y").to_numpy().astype(np.float64))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    parts = rows.select("x", "y").mapInArrow(run, "part array<double>").select(F.posexplode("part"))
    return np.array([r[1] for r in sorted(parts.groupBy("pos").agg(F.sum("col")).collect())])


class Kernel:
    """Random cosine features of standardised statistics, and their weights."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 13):
        draw = np.random.default_rng(seed)
        self.mean = mean
        self.turn = draw.normal(size=(len(mean), FEATURES)) / WIDTH / np.where(deviation > 1e-9, deviation, np.inf)[:, None]
        self.shift = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) @ self.turn + self.shift) * math.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(x), 1))])

    def fit(self, products: np.ndarray, n: float) -> None:
        """Ridge regression from the sums of products of features and labels."""
        products = products.reshape(FEATURES + 1, FEATURES + 2)
        ridge = RIDGE * n / FEATURES * np.eye(FEATURES + 1)
        ridge[-1, -1] = 1e-9 * n  # the constant is free
        self.weights = np.linalg.solve(products[:, :-1] + ridge, products[:, -1])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights


def increasing(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``, weighted by ``counts``."""
    blocks: list[list[float]] = []
    for v, c in zip(values, counts):
        blocks.append([v, c, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b = blocks.pop()
            a = blocks[-1]
            blocks[-1] = [(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def calibration(places: np.ndarray, good: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of an increasing line from raw results to probabilities; each level counts at its middle."""
    levels = increasing(good / counts, counts)
    starts = np.flatnonzero(np.diff(levels, prepend=-1))
    weights = np.add.reduceat(counts, starts)
    middles = np.add.reduceat(places * counts, starts) / weights
    # A level of few texts isn't certain: one text of each kind is added.
    return middles, np.maximum.accumulate((np.add.reduceat(good, starts) + 0.5) / (weights + 1))


def grade(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
          label: str = "quality") -> DataFrame:
    """``key``, ``learned`` and ``score`` of every document: how likely its label is 1.

    ``learned`` is the value of ``learn``: labels of other documents are
    never read.  A document with several labels has their least one; NULL
    labels and labels of NULL keys count for nothing.
    """
    sized = measure(docs.withColumn("learned", F.coalesce(learn, F.lit(False))).select(
        F.struct(F.col(key).alias("key"), "learned").alias("id"), F.col(text).alias("text")), "id", "text")
    measured = saved(sized.select("key.key", "key.learned", "x"), "text-statistics")
    marks = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.min(label).cast("double").alias("y"))
    known = saved(measured.where("learned").join(marks, "key").select(
        "x", "y", (F.pmod(F.xxhash64("key"), F.lit(4)) == 0).alias("calibrates")), "labelled-statistics")

    moments = summed(known, lambda x, y: np.stack([x, x**2, np.repeat(y[:, None], x.shape[1], 1), np.ones_like(x)]).sum(axis=1))
    sums, squares, good, count = moments.reshape(4, -1) if len(moments) else np.zeros((4, len(STATISTICS)))
    n = max(count[0], 1)
    kernel = Kernel(sums / n, np.sqrt(np.maximum(0, squares / n - (sums / n) ** 2)))
    points = np.zeros(1), np.full(1, good[0] / n if count[0] else 0.5)
    if 0 < good[0] < count[0]:
        def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            z = kernel.features(x)
            return z.T @ np.column_stack([z, y])

        fitted = summed(known.where("not calibrates"), products)
        if len(fitted):
            kernel.fit(fitted, fitted[-2])

        def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            raw = kernel.raw(x)
            at = np.clip((raw + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
            return np.stack([np.bincount(at, w, BINS) for w in (raw, y, np.ones_like(y))])

        held = summed(known.where("calibrates"), binned)
        if len(held):
            places, good, counts = held.reshape(3, BINS)
            seen = counts > 0
            points = calibration(places[seen] / counts[seen], good[seen], counts[seen])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("learned"), pa.array(np.interp(kernel.raw(rows_of(batch)), *points))],
                    ["key", "learned", "score"])

    kind = measured.schema["key"].dataType.simpleString()
    return measured.mapInArrow(score, f"key {kind}, learned boolean, score double").withColumnRenamed("key", key)
