"""Layered loads: staging -> persistent staging -> warehouse.

Every layer runs the same upsert with the previous layer's table as its
source.  Its interval filter reads the stamps that layer wrote, so a
downstream layer sees load time, not event time: a run that loads interval
``[d, d+1)`` picks up what the layer before it changed on day ``d``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from layerline.context import LoadSpec
from layerline.plans.incremental import LoadResult, load_table
from layerline.sources.tables import VersionedTable


def layered_load(
    spark: SparkSession,
    runs: Sequence[tuple],
    layers: Sequence[tuple[VersionedTable, LoadSpec]],
) -> list[list[LoadResult]]:
    """Run each entry of ``runs`` through every layer in order.

    ``runs`` holds ``(source, ctx_layer_0, ctx_layer_1, ...)``: the first
    layer reads ``source``, each later layer reads the table before it.  A
    layer whose table does not exist yet gets a first (unfiltered) load.
    """
    out = []
    for run in runs:
        source, contexts = run[0], run[1:]
        if len(contexts) != len(layers):
            raise ValueError("one run context per layer is needed")
        results = []
        upstream: DataFrame = source
        for (table, spec), ctx in zip(layers, contexts):
            results.append(load_table(spark, upstream, table, spec, ctx))
            upstream = table.read(spark)
        out.append(results)
    return out
