"""Upsert of a change set into the current state.

The next state is ``target`` without the changed keys, plus the change set.
Columns listed in ``preserve`` keep their stored value on update (a stored
NULL included, so this is a ``when``, not a ``coalesce``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.operators.changes import KEY, STORED_PREFIX


def merged_type(stored: T.DataType, new: T.DataType) -> T.DataType:
    """``stored`` with the fields that only ``new`` has, at any depth; otherwise the stored type wins."""
    if isinstance(stored, T.StructType) and isinstance(new, T.StructType):
        theirs, own = {f.name.lower(): f.dataType for f in new}, {f.name.lower() for f in stored}
        fields = [T.StructField(f.name, merged_type(f.dataType, theirs[f.name.lower()]) if f.name.lower() in theirs else f.dataType)
                  for f in stored]
        return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in new if f.name.lower() not in own])
    if isinstance(stored, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(merged_type(stored.elementType, new.elementType))
    return stored


def to_type(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """``value`` as ``want``: fields it lacks are NULL, and a NULL struct stays NULL."""
    if have.simpleString() == want.simpleString():
        return value
    if isinstance(have, T.StructType) and isinstance(want, T.StructType):
        known = {f.name.lower(): f for f in have}
        fields = [(to_type(value[known[f.name.lower()].name], known[f.name.lower()].dataType, f.dataType)
                   if f.name.lower() in known else F.lit(None).cast(f.dataType)).alias(f.name) for f in want]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(have, T.ArrayType) and isinstance(want, T.ArrayType):
        return F.transform(value, lambda x: to_type(x, have.elementType, want.elementType))
    return value.cast(want)


def append_new_columns(target: DataFrame, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Add columns the target lacks as typed NULLs; no column is dropped."""
    present = {c.lower() for c in target.columns}
    add = {name: F.lit(None).cast(dtype) for name, dtype in columns if name.lower() not in present}
    return target.withColumns(add) if add else target


def merge_preserve_columns(changes: DataFrame, preserve: Sequence[str]) -> DataFrame:
    """On update rows, take ``preserve`` columns from the stored row."""
    is_update = F.col("change_type") == F.lit("update")
    out = changes
    for c in preserve:
        stored = STORED_PREFIX + c
        if stored in changes.columns:
            inserted = F.col(c) if c in changes.columns else F.lit(None).cast(changes.schema[stored].dataType)
            out = out.withColumn(c, F.when(is_update, F.col(stored)).otherwise(inserted))
    return out


def merge_upsert(
    target: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    key: str = KEY,
    preserve: Sequence[str] = ("created_ts", "created_by"),
) -> DataFrame:
    """Next state: matched keys updated, new keys inserted, all other rows kept."""
    applied = merge_preserve_columns(changes, preserve)
    kept = target.join(changes.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(applied.select(*columns))
