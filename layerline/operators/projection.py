"""Projections, filters and stamps of the load.

Every function here is narrow (no shuffle) and built from Spark expressions,
so the interval predicate reaches the Parquet scan as timestamp ranges.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.context import RunContext, parse_bound
from layerline.functions.dates import timestamp_literal

AUDIT_COLUMNS = (
    "tech_key_hash",
    "dbt_loaded_at",
    "data_interval_start",
    "data_interval_end",
    "job_id",
    "created_ts",
    "created_by",
    "modified_ts",
    "modified_by",
)


def project_business_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the key, payload and ``file_name`` columns; drop the source's own stamps."""
    return df.select(*[F.col(c) for c in cols])


def _day_start(day: _dt.date, dtype: T.DataType) -> Column:
    text = day.isoformat()
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(text).cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return F.lit(text).cast("date")
    return F.lit(text).cast("date").cast("timestamp")


def in_interval(df: DataFrame, col: str, start: _dt.date, end: _dt.date) -> Column:
    """``start <= date(col) < end`` written as a raw range on the column.

    For timestamps ``date(ts) >= d`` is ``ts >= d 00:00`` in the session time
    zone, so this is the same predicate in a form the Parquet reader can use
    for row-group skipping.  A NULL stamp fails its own arm only.
    """
    dtype = df.schema[col].dataType
    return (F.col(col) >= _day_start(start, dtype)) & (F.col(col) < _day_start(end, dtype))


def interval_filter(
    df: DataFrame, start: str | _dt.date, end: str | _dt.date, ts_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose date of any ``ts_cols`` column lies in ``[start, end)``.

    The interval is half-open and compared by date, so bounds within one day
    select nothing.  An empty ``ts_cols`` returns ``df`` unchanged.
    """
    if not ts_cols:
        return df
    s = start if isinstance(start, _dt.date) else parse_bound(start, "interval_start")
    e = end if isinstance(end, _dt.date) else parse_bound(end, "interval_end")
    cond = None
    for c in ts_cols:
        arm = in_interval(df, c, s, e)
        cond = arm if cond is None else (cond | arm)
    return df.where(cond)


def stamp_run_metadata(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Add the load time and both interval bounds, stored as the strings given."""
    return df.withColumns(
        {
            "dbt_loaded_at": timestamp_literal(ctx.run_ts),
            "data_interval_start": F.lit(ctx.interval_start).cast("string"),
            "data_interval_end": F.lit(ctx.interval_end).cast("string"),
        }
    )


def stamp_audit_columns(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Add ``job_id`` and the created/modified stamps of this run."""
    ts = timestamp_literal(ctx.run_ts)
    return df.withColumns(
        {
            "job_id": F.lit(ctx.job_id).cast("string"),
            "created_ts": ts,
            "created_by": F.lit(ctx.actor).cast("string"),
            "modified_ts": ts,
            "modified_by": F.lit(ctx.actor).cast("string"),
        }
    )


def resolve_modified_stamps(
    joined: DataFrame,
    matched: str = "_stored_key",
    stored_hash: str = "_stored_hash",
    batch_hash: str = "data_hash",
    stored_modified_ts: str = "_stored_modified_ts",
    stored_modified_by: str = "_stored_modified_by",
) -> DataFrame:
    """Modification stamps of a batch row joined to its stored row.

    New row: the creation stamps.  Changed row: this run's stamps.  Otherwise
    the stored stamps (unreachable after change detection, useful alone).
    """
    new = F.col(matched).isNull()
    changed = F.col(stored_hash) != F.col(batch_hash)
    return joined.withColumns(
        {
            "modified_ts": F.when(new, F.col("created_ts"))
            .when(changed, F.col("modified_ts"))
            .otherwise(F.col(stored_modified_ts)),
            "modified_by": F.when(new, F.col("created_by"))
            .when(changed, F.col("modified_by"))
            .otherwise(F.col(stored_modified_by)),
        }
    )


def exclude_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All columns except those listed."""
    return df.drop(*cols)


def apply_casts(df: DataFrame, casts: Sequence[tuple[str, str]]) -> DataFrame:
    """Cast columns to their stored types; a value that does not fit fails the load."""
    if not casts:
        return df
    return df.withColumns({c: F.col(c).cast(t) for c, t in casts if c in df.columns})
