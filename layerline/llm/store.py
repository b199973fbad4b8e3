"""Intermediate results on the storage that all executors share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of this run and read back.

    Cuts the lineage: later steps reread the files when an executor is lost
    instead of repeating the work, and see the table's true size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(rows: DataFrame, wanted: int, total: int, *by: str | Column) -> DataFrame:
    """About ``wanted`` of ``total`` rows, chosen by a hash of ``by``; never more than twice as many, and a hundred.

    The share isn't rounded, so it stays above zero for any total.  The limit
    only matters where many rows have one hash, such as repeated rows.
    """
    if total <= wanted:
        return rows
    least = -(1 << 63) + (wanted << 64) // total
    return rows.where(F.xxhash64(*by) < F.lit(least)).limit(2 * wanted + 100)


def summed(arrays: DataFrame, size: int) -> np.ndarray:
    """Entry-by-entry sum of the only column, arrays of ``size`` whole numbers: one array for each task, then all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += batch.column(0).flatten().to_numpy().reshape(-1, size).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    found = np.zeros(size, dtype=np.int64)
    parts = arrays.mapInArrow(run, "part array<long>").select(F.posexplode("part"))
    for at, n in parts.where("col > 0").groupBy("pos").agg(F.sum("col")).collect():
        found[at] = n
    return found
