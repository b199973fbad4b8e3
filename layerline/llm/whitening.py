"""Whitened principal components of embeddings.

Entries are put on a grid of 1/256.  Every distinct grid vector counts once,
so copies don't bend the components.  Tasks sum centred products of their
vectors, and only the covariance matrix reaches the driver.

Eigenvectors of that matrix are computed in single precision and corrected by
Ogita and Aishima's iteration, which needs matrix products alone.  Eigenvalues
too close for the current precision are told apart by a small eigenproblem of
their own.  The last correction runs in extended precision, so the result is
right to double precision.

A vector is dropped if it is NULL or empty, holds a NULL, NaN, infinite or huge
entry (beyond ``LARGEST``), or differs in length from most distinct vectors.
Repeated rows get a result each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.llm.store import saved

STEPS = 256
#: Entries below this keep all steps of the grid apart in double precision.
LARGEST = 2.0**44


def on_grid(vector: str) -> Column:
    """Entries as whole numbers of steps; NULL for a vector that can't be used."""
    number = lambda c: c.cast("double")
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(number(c)) < LARGEST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(number(c) * STEPS)))


def matrix(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``of(rows)`` over all vectors: one array for each task, added up entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(matrix(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = vectors.select("x").mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part"))
    return np.array([r[1] for r in sorted(parts.groupBy("pos").agg(F.sum("col")).collect())])


def refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors ``x`` of ``a``: eigenvalues, eigenvectors, size of the correction."""
    norm = lambda m: float(np.linalg.norm(m.astype(np.float64), 2))
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ a @ x
    s = (s + s.T) / 2  # a difference between the halves would grow in the division by small gaps
    values = np.diag(s) / (1 - np.diag(r))
    unsure = 2 * (norm(s - np.diag(values)) + norm(a) * norm(r))
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= unsure
    change = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gaps))
    x = x + x @ change
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1):
        if len(cluster) > 1:
            part = x[:, cluster]
            middle = values[cluster].mean() * np.eye(len(a), dtype=a.dtype)
            within = (part.T @ (a - middle) @ part).astype(np.float64)
            x[:, cluster] = part @ np.linalg.eigh((within + within.T) / 2)[1].astype(a.dtype)
    return values, x, norm(change)


def eigenvectors(a: np.ndarray, most_steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns of a symmetric matrix in extended precision."""
    size = np.abs(a).max() or 1
    a = a / size
    low = a.astype(np.float64)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(most_steps):
        _, x, change = refine(low, x)
        if change < 1e-12:
            break
    x = x.astype(np.longdouble)
    for _ in range(most_steps):
        _, x, change = refine(a, x)
        if change < 1e-9:  # its square, which is what stays wrong, is below the precision
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values)
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return (values[order] * size).astype(np.float64), x.astype(np.float64)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Every usable vector's value on each of the first ``components`` components, scaled to unit variance.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (sum of (n * entry - total)^2 over the
    grid entries, exact), ``whitened``, ``explained`` (share of the variance)
    and ``identity_error`` (how far the covariance of ``whitened`` over the
    distinct vectors is from the identity).  ``whitened`` is NULL for
    components without variance.
    """
    rows = vectors.select(F.col(key).alias("key"), on_grid(vector).alias("x")).where("x is not null")
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    widths = distinct.groupBy(F.size("x").alias("width")).count().collect()
    width, n = max(widths, key=lambda w: (w[1], w[0])) if widths else (0, 0)
    has_width = F.size("x") == width
    fitted = distinct.where(has_width)

    totals = summed(fitted, lambda x: x.sum(axis=0), "long") if n else np.zeros(0, dtype=np.int64)
    # Whole numbers next to the means keep the products exact; what they miss is less than a step.
    middle = np.array([round(int(t) / n) for t in totals], dtype=np.int64)
    rest = totals - n * middle
    offset = rest.astype(np.longdouble) / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(np.float64)
        return centred.T @ centred

    if n:
        covariance = summed(fitted, products, "double").reshape(width, width).astype(np.longdouble) / n
        covariance -= np.outer(offset, offset)
        values, directions = eigenvectors(covariance)
        trace = float(np.trace(covariance))
    else:
        values, directions, trace = np.zeros(0), np.zeros((0, 0)), 0.0
    count = min(components, width)
    varied = int((values[:count] > trace * 1e-14).sum())
    scale = directions[:, :varied] / np.sqrt(values[:varied])
    shift = offset.astype(np.float64)
    project = lambda x: (x - middle - shift) @ scale

    error = None
    if varied:
        spread = summed(fitted, lambda x: project(x).T @ project(x), "double").reshape(varied, varied) / n
        error = float(np.abs(spread - np.eye(varied)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch, 1)
                y = x - middle
                found = np.full((len(x), count), np.nan)
                found[:, :varied] = project(x)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * count,
                                                 pa.array(found.ravel(), from_pandas=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array((y * y).sum(axis=1)), pa.array(y @ rest), lists],
                    ["key", "squares", "cross", "whitened"])

    kind = rows.schema["key"].dataType.simpleString()
    found = rows.where(has_width).mapInArrow(
        run, f"key {kind}, squares long, cross long, whitened array<double>")
    whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    # n * x - total is n * y - rest for entries y next to the means; written out, its square needs three sums.
    deviation = (whole(n * n) * F.col("squares") - whole(2 * n) * F.col("cross")
                 + whole(sum(int(r) ** 2 for r in rest))).cast("decimal(38,0)")
    shares = F.array(*[F.lit(float(v / trace) if trace else None).cast("double") for v in values[:count]])
    return found.select("key", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
