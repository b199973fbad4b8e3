"""Daily summaries that longer periods are answered from.

Distinct counts and quantiles can't be added up, but their sketches can be
merged: a HyperLogLog sketch of the distinct values, and a KLL sketch of the
distribution.  Their sizes don't depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Settings of the sketches: about 0.8 % standard error of counts, and 1 % of all rows for quantiles.
COUNT_BITS, QUANTILE_SIZE = 14, 400
PERIODS = ("week", "month", "quarter")


def daily_summaries(rows: DataFrame, group: Sequence[str], stamp: str, distinct: str, measure: str) -> DataFrame:
    """One row per group and ``day`` of ``stamp``: ``n`` rows, and sketches of two columns, whose NULLs don't count."""
    value = F.col(measure).cast("long")
    return rows.groupBy(*group, F.to_date(stamp).alias("day")).agg(
        F.count("*").alias("n"), F.count(value).alias("n_values"), F.count(distinct).alias("n_distinct"),
        F.hll_sketch_agg(distinct, F.lit(COUNT_BITS)).alias("distinct_sketch"),
        F.kll_sketch_agg_bigint(value, F.lit(QUANTILE_SIZE)).alias("value_sketch"))


def by_period(days: DataFrame, group: Sequence[str], periods: Sequence[str] = PERIODS) -> DataFrame:
    """Summaries of weeks (from Monday), months and quarters: ``n``, estimated ``distinct`` values and ``median``."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("type"), F.trunc("day", p).alias("start")) for p in periods]))
    merged = days.withColumn("period", starts).groupBy(*group, "period").agg(
        F.sum("n").alias("n"), F.sum("n_values").alias("n_values"), F.sum("n_distinct").alias("n_distinct"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.kll_merge_agg_bigint(F.when(F.col("n_values") > 0, F.col("value_sketch"))).alias("value_sketch"))
    median = F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_bigint("value_sketch", F.lit(0.5)))
    return merged.select(
        *group, F.col("period.type").alias("period_type"), F.col("period.start").alias("period_start"), "n",
        F.when(F.col("n_distinct") > 0, F.hll_sketch_estimate("distinct_sketch")).otherwise(0).cast("double").alias("distinct"),
        median.cast("double").alias("median"))
