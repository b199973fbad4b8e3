"""Deterministic, NULL-safe row hashes.

The key hash and the payload hash use the same rule: every column is cast to
string, NULL becomes a fixed sentinel, the strings are joined with ``-`` and
the result is hashed with MD5 (lower-case hex).  The hash is never NULL, so
NULL keys match each other and ``!=`` between hashes is safe.  Column order
matters, and because ``-`` may occur inside values, ``('a-b', 'c')`` and
``('a', 'b-c')`` collide; :func:`prefixed_hash` is a collision-free variant.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stand-in for NULL inside the hash input (the value the surrogate-key
# convention of the load template uses).
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hash_input_sql(cols: list[str]) -> str:
    parts = ", ".join(f"coalesce(cast(`{c}` as string), '{NULL_SENTINEL}')" for c in cols)
    return f"concat_ws('{SEPARATOR}', {parts})"


def hash_input(cols: Iterable[str | Column]) -> Column:
    """The string that is hashed: casts, sentinel for NULL, joined by ``-``."""
    cols = list(cols)
    if not cols:
        raise ValueError("a hash needs at least one column")
    if all(isinstance(c, str) for c in cols):
        # One expression string instead of one call per column when building the plan.
        return F.expr(_hash_input_sql(cols))
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.concat_ws(SEPARATOR, *parts)


def _md5(cols: list) -> Column:
    if cols and all(isinstance(c, str) for c in cols):
        return F.expr(f"md5({_hash_input_sql(cols)})")
    return F.md5(hash_input(cols))


def surrogate_key(cols: Iterable[str | Column]) -> Column:
    """MD5 hex of the business key; the merge matches on this value."""
    return _md5(list(cols))


def data_hash(cols: Iterable[str | Column], schema: T.StructType | None = None) -> Column:
    """MD5 hex of the tracked payload; a difference means the row changed.

    With the ``schema``, nested columns are hashed as JSON, which shows where
    each of their values ends.
    """
    nested = {f.name for f in schema or () if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))}
    return _md5([F.to_json(c, {"ignoreNullFields": "false"}) if c in nested else c for c in cols])


def prefixed_hash(cols: Iterable[str | Column]) -> Column:
    """Collision-free variant: each value is prefixed with its length.

    NULL is encoded as ``-1:`` so it differs from every string, including the
    sentinel text itself.
    """
    parts = []
    for c in cols:
        s = _col(c).cast("string")
        parts.append(
            F.when(s.isNull(), F.lit("-1:")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s))
        )
    if not parts:
        raise ValueError("a hash needs at least one column")
    return F.md5(F.concat(*parts))
