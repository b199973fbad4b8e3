"""Anomaly monitors over per-bucket series.

A monitor first reduces raw rows to one value per (series, bucket) with an
aggregate, and only then applies the trailing-baseline window, so the window
sees one row per bucket, never raw rows.  Output schema:

``bucket_start timestamp_ntz, dimension string, metric string, value double,
baseline_mean double, baseline_stddev double, z_score double, is_anomaly boolean``

The baseline of a bucket is the mean and sample deviation of the same
series' non-NULL values in the ``n`` preceding buckets.  With fewer than two
such values there is no baseline and no anomaly; with zero deviation any
different value is an anomaly.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.operators.spine import GRAIN_INTERVALS, period_of, period_starts

MONITOR_COLUMNS = ("bucket_start", "dimension", "metric", "value", "baseline_mean",
                   "baseline_stddev", "z_score", "is_anomaly")


def with_baseline(series: DataFrame, n: int = 14, z_threshold: float = 3.0) -> DataFrame:
    """Add baseline, z-score and anomaly flag to rows of (bucket_start, dimension, metric, value)."""
    w = Window.partitionBy("dimension", "metric").orderBy("bucket_start").rowsBetween(-n, -1)
    v = F.col("value")
    staged = series.select(
        F.col("bucket_start").cast("timestamp_ntz").alias("bucket_start"),
        F.col("dimension").cast("string").alias("dimension"),
        F.col("metric").cast("string").alias("metric"),
        v.cast("double").alias("value"),
        F.count(v).over(w).alias("_n"),
        F.avg(v).over(w).alias("_mean"),
        F.stddev_samp(v).over(w).alias("_sd"),
        F.min(v.cast("double")).over(w).alias("_least"),
        F.max(v.cast("double")).over(w).alias("_most"),
    )
    # The mean of equal values can miss them in the last digit, so a constant
    # window is described by the value itself.
    constant = F.col("_least") == F.col("_most")
    staged = staged.withColumns({
        "_mean": F.when(constant, F.col("_least")).otherwise(F.col("_mean")),
        "_sd": F.when(constant & (F.col("_n") >= 2), F.lit(0.0)).otherwise(F.col("_sd"))})
    has = F.col("_n") >= 2
    mean = F.when(has, F.col("_mean"))
    sd = F.when(has, F.col("_sd"))
    z = F.when(has & (F.col("_sd") != 0), (F.col("value") - F.col("_mean")) / F.col("_sd"))
    flag = F.when(~has, F.lit(False)).when(
        F.col("_sd") == 0, F.coalesce(F.col("value") != F.col("_mean"), F.lit(False))
    ).otherwise(F.coalesce(F.abs(z) > z_threshold, F.lit(False)))
    return staged.select("bucket_start", "dimension", "metric", "value",
                         mean.alias("baseline_mean"), sd.alias("baseline_stddev"),
                         z.alias("z_score"), flag.alias("is_anomaly"))


def monitor_volume(
    df: DataFrame,
    ts: str,
    start,
    end_inclusive,
    dimension: Column | None = None,
    dimensions: DataFrame | None = None,
    n: int = 14,
    metric: str = "row_count",
    grain: str = "day",
) -> DataFrame:
    """Row counts per dimension value and period, empty periods counted as 0, against a trailing baseline.

    ``dimensions`` lists the series to report (a column named ``dimension``);
    without it the series are the dimension values seen in the data.  Counts
    are a hash aggregate with map-side combine, so a dimension value holding a
    large share of the rows costs one partial count per task.
    """
    dim = dimension if dimension is not None else F.lit(None).cast("string")
    counts = df.groupBy(dim.cast("string").alias("dimension"), period_of(F.col(ts), grain).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("value"))
    if dimensions is None:
        dimensions = counts.select("dimension").distinct()
    grid = dimensions.select(F.col("dimension").cast("string"), F.explode(period_starts(start, end_inclusive, grain)).alias("bucket_start"))
    counts = counts.toDF("_of", "_start", "_count")
    same = [F.col("dimension").eqNullSafe(F.col("_of")), F.col("bucket_start") == F.col("_start")]
    series = grid.join(counts, same, "left").select(
        "bucket_start", "dimension", F.lit(metric).alias("metric"), F.coalesce("_count", F.lit(0)).alias("value"))
    return with_baseline(series, n)


def monitor_freshness(df: DataFrame, ts: str, start, end_inclusive, n: int = 14,
                      metric: str = "freshness_hours", grain: str = "day") -> DataFrame:
    """Hours from each period's end back to the newest row stamped at or before it.

    Rows are reduced to the newest stamp per period (a row stamped exactly at
    a period's end counts for that period); a running maximum over the periods
    then carries the newest stamp forward, including rows before ``start``.
    """
    stamp = F.col(ts)
    per_period = df.where(stamp.isNotNull()).groupBy(
        period_of(stamp - F.expr("INTERVAL 1 MICROSECOND"), grain).alias("bucket_start")).agg(F.max(stamp).alias("_newest"))
    spine = df.sparkSession.range(1).select(F.explode(period_starts(start, end_inclusive, grain)).alias("bucket_start"), F.lit(True).alias("_asked"))
    periods = spine.join(per_period, "bucket_start", "full").withColumn("_series", F.lit(0))
    w = Window.partitionBy("_series").orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    running = periods.withColumn("_latest", F.max("_newest").over(w))
    period_end = F.col("bucket_start").cast("timestamp") + F.expr(f"INTERVAL {GRAIN_INTERVALS[grain]}")
    value = (F.unix_micros(period_end) - F.unix_micros(F.col("_latest"))) / F.lit(3_600_000_000.0)
    series = running.where("_asked").select(
        "bucket_start", F.lit(None).cast("string").alias("dimension"),
        F.lit(metric).alias("metric"), value.alias("value"))
    return with_baseline(series, n)


def monitor_columns(df: DataFrame, ts: str, metrics: Mapping[tuple[str, str], Column], n: int = 14,
                    grain: str = "day") -> DataFrame:
    """Column metrics per period, one series per (dimension, metric), each against its own baseline.

    ``metrics`` maps (column name, metric name) to an aggregate expression.
    Only periods with rows are buckets; rows with a NULL ``ts`` are ignored.
    """
    names = list(metrics)
    aliases = [f"_m{i}" for i in range(len(names))]
    agg = df.where(F.col(ts).isNotNull()).groupBy(period_of(F.col(ts), grain).alias("bucket_start")).agg(
        *[expr.cast("double").alias(a) for a, expr in zip(aliases, metrics.values())])
    entries = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.lit(m).alias("metric"), F.col(a).alias("value"))
        for (d, m), a in zip(names, aliases)
    ])
    series = agg.select("bucket_start", F.inline(entries))
    return with_baseline(series, n)


def monitor_series(series: DataFrame, n: int = 14) -> DataFrame:
    """Baseline for an arbitrary series of (bucket_start, dimension, metric, value) rows."""
    return with_baseline(series, n)


def schema_changes(current: T.StructType, baseline: T.StructType) -> list[tuple]:
    """(column_name, change, old_type, new_type): columns added, removed or retyped.

    Names compare case-insensitively and are reported in lower case.
    """
    cur = {f.name.lower(): f.dataType.simpleString() for f in current}
    old = {f.name.lower(): f.dataType.simpleString() for f in baseline}
    out = []
    for name, t in cur.items():
        if name not in old:
            out.append((name, "added", None, t))
        elif old[name] != t:
            out.append((name, "type_changed", old[name], t))
    for name, t in old.items():
        if name not in cur:
            out.append((name, "removed", t, None))
    return out


SCHEMA_CHANGE_DDL = "column_name string, change string, old_type string, new_type string"


def schema_changes_frame(spark, current: T.StructType, baseline: T.StructType) -> DataFrame:
    return spark.createDataFrame(schema_changes(current, baseline), SCHEMA_CHANGE_DDL)


def store_schema(spark, schema: T.StructType, path: str) -> None:
    """Store a schema (as JSON text in a one-row table) for the next comparison."""
    spark.createDataFrame([(schema.json(),)], "schema_json string").coalesce(1).write.mode("overwrite").parquet(path)


def load_schema(spark, path: str) -> T.StructType | None:
    """The schema stored at ``path``, or None if there is none yet."""
    try:
        row = spark.read.parquet(path).first()
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return T.StructType.fromJson(json.loads(row["schema_json"]))
