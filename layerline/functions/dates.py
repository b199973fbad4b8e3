"""Date helpers.  Timestamps are read in the session time zone, pinned to UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_load_date(c: str | Column) -> Column:
    """Truncate a timestamp, or cast a bound string, to a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col)


def utc_day(c: str | Column) -> Column:
    """Calendar day of a timestamp (session time zone, which jobs pin to UTC)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def utc_month(c: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(utc_day(c), "month")


def day_start_ntz(c: str | Column) -> Column:
    """Midnight of a date as ``timestamp_ntz``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("timestamp_ntz")


def timestamp_literal(value: _dt.datetime) -> Column:
    """A UTC instant as a Spark ``timestamp`` literal."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value.astimezone(_dt.timezone.utc)).cast("timestamp")


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in hours, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
