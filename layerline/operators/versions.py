"""One row per key: pick the current version.

``deduplicate`` is an aggregation, not a window: ``max_by`` over a struct of
the ordering columns keeps, for each key, the row that is greatest in that
order (NULL lowest in every field, since struct ordering puts NULL first).
As an aggregate it combines map-side before the shuffle, so a key repeated
millions of times (a file landed twice, a hot key) collapses to one row per
task before any data moves, instead of sorting every copy into one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], fn: str) -> DataFrame:
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    order = "struct(" + ", ".join(f"`{c}`" for c in order_by) + ")"
    payload = "struct(" + ", ".join(f"`{c}`" for c in others) + ")"
    # Ties in the order are broken by the whole row, so the pick is deterministic
    # (maps have no ordering; with a map column ties keep an arbitrary row).
    if all(_orderable(df.schema[c].dataType) for c in others):
        order = f"struct({order}, {payload})"
    picked = df.groupBy(*keys).agg(F.expr(f"{fn}({payload}, {order})").alias("_row"))
    return picked.selectExpr(*[f"`{k}`" for k in keys], "_row.*").select(*df.columns)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest in ``order_by`` (compared left to right, NULL lowest)."""
    return _pick(df, keys, order_by, "max_by")


def earliest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the least in ``order_by`` (NULL lowest, so NULL wins)."""
    return _pick(df, keys, order_by, "min_by")


def latest_version(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Current version of each key in a survey-platform export.

    Greatest ``modified_ts``, then ``created_ts``, then ``file_name``, NULL
    lowest in each.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return deduplicate(df, keys, ["modified_ts", "created_ts", "file_name"])
