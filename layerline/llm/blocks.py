"""Documents packed into blocks, so that tasks exchange facts about blocks instead of single words or bytes.

What a block needs to know from the rest of the corpus is sent to it once,
however many of its documents ask for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.llm.store import saved

BLOCK_BYTES = 4_000_000


def pack(docs: DataFrame, key: str, text: str, name: str, mark: Column | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``block``, ``keys`` and ``sizes`` of its documents, and ``data``: their compressed UTF-8 texts in a row.

    A block ends with the document that reaches ``block_bytes``; NULL texts
    are empty.  ``keyed`` tells which documents have a key (the others have 0
    in ``keys``, as numbers beside a NULL would lose digits), ``marked`` for
    which ``mark`` holds.  The result is stored, so a block keeps its
    documents when a task is repeated.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = iter(range(TaskContext.get().partitionId() << 32, 1 << 62))
        keys, marks, texts, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            data = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
            return pa.RecordBatch.from_arrays(
                [pa.array([next(names)], pa.int64()), pa.array([[k or 0 for k in keys]], pa.list_(pa.int64())),
                 pa.array([[k is not None for k in keys]]), pa.array([marks]),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                ["block", "keys", "keyed", "marked", "sizes", "data"])

        for batch in batches:
            for k, t, m in zip(*batch.columns):
                keys.append(k.as_py())
                marks.append(m.as_py())
                texts.append((t.as_py() or "").encode())
                size += len(texts[-1])
                if size >= block_bytes:
                    yield block()
                    keys, marks, texts, size = [], [], [], 0
        if keys:
            yield block()

    columns = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"),
                          F.coalesce(F.lit(False) if mark is None else mark, F.lit(False)).alias("mark"))
    return saved(columns.mapInArrow(packed, "block long, keys array<long>, keyed array<boolean>, marked array<boolean>, "
                                            "sizes array<long>, data binary"), name)


def contents(row) -> tuple[list, np.ndarray, bytes]:
    """Keys (None where there is none), the offsets where documents begin and the last one ends, and the texts in a row."""
    keys = [int(k) if has else None for k, has in zip(row.keys, row.keyed)]
    return keys, np.concatenate([[0], np.cumsum(row.sizes)]).astype(np.int64), zstandard.ZstdDecompressor().decompress(
        row.data, max_output_size=int(sum(row.sizes)) or 1)


def per_block(blocks: DataFrame, work: Callable[..., pd.DataFrame | Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Results of ``work(block, keys, offsets, texts)`` for every block."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                yield work(row.block, *contents(row))

    return blocks.mapInPandas(run, schema)


def with_facts(blocks: DataFrame, facts: DataFrame, work: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """Results of ``work(facts, block, keys, offsets, texts)``, where ``facts`` has the rows of that ``block``."""
    def run(own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        row = next(own.itertuples(index=False))
        return work(known, row.block, *contents(row))

    return blocks.groupBy("block").cogroup(facts.groupBy("block")).applyInPandas(run, schema)
