"""Comparison of two tables by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_by_key(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose values differ, in one pass over both tables.

    Returns the keys, ``n_a`` and ``n_b`` (rows of each side), ``a`` and ``b``
    (structs of the columns that both sides have) and ``differing``, the names
    of the columns that aren't equal.  NULLs equal NULLs, in keys as well.  A
    key on one side only has NULL on the other and no names.  A key that
    repeats on a side is always returned and shows the greatest of its rows.
    """
    values = [c for c in a.columns if c in b.columns and c not in keys]
    side = lambda df, name: df.select(*keys, F.lit(name).alias("_side"), F.struct(*values).alias("_row"))
    of = lambda name: F.when(F.col("_side") == name, F.col("_row"))
    both = side(a, "a").unionByName(side(b, "b")).groupBy(*keys).agg(
        F.count(of("a")).alias("n_a"), F.count(of("b")).alias("n_b"), F.max(of("a")).alias("a"), F.max(of("b")).alias("b"))
    names = F.array_compact(F.array(*[F.when(~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")), c) for c in values]))
    paired = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    found = both.withColumn("differing", F.when(paired, names).otherwise(F.array().cast("array<string>")))
    return found.where((F.col("n_a") != 1) | (F.col("n_b") != 1) | (F.size("differing") > 0))
