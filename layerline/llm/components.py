"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.llm.store import saved


def _to_least(near: DataFrame) -> DataFrame:
    """Every pair ``(u, v)`` with the least value linked to ``u``, or ``u`` itself."""
    least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return near.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (``a``, ``b``), named by its least node.

    Alternates two steps until nothing changes: link a node's larger
    neighbours to its least neighbour, then link its smaller neighbours and
    itself to the least one.  Each keeps all components and never adds links,
    so no round handles more rows than the first, and rounds grow with the
    logarithm of the longest chain.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "component-links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _to_least(large)
        edges = saved(near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            near.select("u", F.col("m").alias("v"))).distinct(), "component-links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
