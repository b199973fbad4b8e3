"""Date spines and the calendar dimension.

Spines are generated with ``sequence`` and ``explode`` from the bounds, so
they cost no scan and no join, and scale with the number of periods only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAIN_INTERVALS = {"hour": "1 hour", "day": "1 day", "week": "1 week", "month": "1 month", "quarter": "3 months", "year": "1 year"}


def _date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def date_spine_column(start, end_inclusive, grain: str = "day") -> Column:
    """Array of period starts from ``start`` to ``end_inclusive``."""
    return F.sequence(_date_lit(start), _date_lit(end_inclusive), F.expr(f"INTERVAL {GRAIN_INTERVALS[grain]}"))


def period_of(ts: Column, grain: str = "day") -> Column:
    """Start of the period that holds ``ts``: a timestamp for hours, a date for longer ones (weeks begin on Monday)."""
    start = F.date_trunc(grain, ts)
    return start if grain == "hour" else F.to_date(start)


def period_starts(start, end_inclusive, grain: str = "day") -> Column:
    """Array of the periods that hold the days from ``start`` to ``end_inclusive``, as ``period_of`` names them."""
    first = period_of(_date_lit(start).cast("timestamp"), grain)
    last = F.date_add(_date_lit(end_inclusive), 1).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
    return F.sequence(first, period_of(last, grain), F.expr(f"INTERVAL {GRAIN_INTERVALS[grain]}"))


def date_spine(spark: SparkSession, start, end, grain: str = "day", col: str = "day",
               end_inclusive: bool = False) -> DataFrame:
    """One row per period start in ``[start, end)`` (or ``[start, end]``)."""
    spine = spark.range(1).select(F.explode(date_spine_column(start, end, grain)).alias(col))
    if not end_inclusive:
        spine = spine.where(F.col(col) < _date_lit(end))
    return spine


def spine_between(df: DataFrame, lo: Column, hi: Column, col: str = "day") -> DataFrame:
    """Every day from the least to the greatest of two date expressions over ``df``.

    The bounds are one global aggregate; the days are generated from them.
    """
    bounds = df.agg(F.min(lo).alias("_lo"), F.max(hi).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(col))


def date_dimension(spark: SparkSession, start, end, fiscal_start_month: int = 1) -> DataFrame:
    """Calendar table for ``[start, end)``: ISO week, month, quarter, fiscal year, period bounds."""
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError("fiscal_start_month must be 1..12")
    d = F.col("date_day")
    shifted = F.add_months(d, 12 - fiscal_start_month + 1) if fiscal_start_month != 1 else d
    return date_spine(spark, start, end, col="date_day").select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        F.extract(F.lit("YEAROFWEEK"), d).alias("iso_year"),
        F.date_trunc("week", d).cast("date").alias("week_start"),
        F.date_add(F.date_trunc("week", d).cast("date"), 6).alias("week_end"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.quarter(d).alias("quarter"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end"),
        F.year(shifted).alias("fiscal_year"),
        F.quarter(shifted).alias("fiscal_quarter"),
        (F.dayofweek(d).isin(1, 7)).alias("is_weekend"),
    )
