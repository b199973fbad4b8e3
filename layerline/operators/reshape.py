"""Union by name, pivot and unpivot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_relations(named: Mapping[str, DataFrame] | Sequence[tuple[str, DataFrame]],
                    source_col: str = "source_relation") -> DataFrame:
    """Union by column name, NULL for columns a relation lacks, each row tagged with its origin.

    Columns appear in first-seen order across the relations.  A column present
    in several relations with different types is widened by Spark's usual
    rules; align types first when exact types matter.
    """
    items = list(named.items()) if isinstance(named, Mapping) else list(named)
    if not items:
        raise ValueError("nothing to union")
    out = None
    for name, df in items:
        tagged = df.withColumn(source_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    cols = []
    for _, df in items:
        cols += [c for c in df.columns if c not in cols]
    return out.select(*cols, source_col)


def pivot_values(df: DataFrame, keys: Sequence[str], col: str | Column, values: Sequence,
                 agg: Column, names: Sequence[str] | None = None, fill=None) -> DataFrame:
    """Long to wide: one row per key, one column per listed value of ``col``.

    The values are given, so Spark does not run a distinct job to find them,
    and the pivot is a single aggregate with one conditional column per value.
    """
    pcol = F.col(col) if isinstance(col, str) else col
    staged = df.withColumn("_pivot", pcol)
    wide = staged.groupBy(*keys).pivot("_pivot", list(values)).agg(agg)
    names = list(names or [str(v) for v in values])
    renamed = wide.select(*keys, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])
    if fill is not None:
        renamed = renamed.fillna(fill, subset=names)
    return renamed


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Mapping[str, str] | Sequence[str],
                    variable: str = "metric", value: str = "value", drop_nulls: bool = True) -> DataFrame:
    """Wide to long: one row per id and listed column, named by the mapping's keys."""
    mapping = dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}
    renamed = df.select(*ids, *[F.col(src).alias(name) for name, src in mapping.items()])
    long = renamed.unpivot(list(ids), list(mapping), variable, value)
    if drop_nulls:
        long = long.where(F.col(value).isNotNull())
    return long
