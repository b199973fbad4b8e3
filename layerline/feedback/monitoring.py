"""Anomaly monitors and schema-change detection over the survey exports.

Daily buckets span the activity period 2024-01-01 .. 2024-06-30 (UTC); each
value is compared with the same series' 14 preceding buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.feedback import specs
from layerline.functions.dates import hours_between
from layerline.functions.text import CHANNEL_GROUP_NAMES, channel_group, code_points
from layerline.operators.monitors import (
    load_schema,
    monitor_columns,
    monitor_freshness,
    monitor_series,
    monitor_volume,
    schema_changes_frame,
    store_schema,
)
from layerline.session import prepare, run_folder

FIRST_DAY = "2024-01-01"
LAST_DAY = "2024-06-30"
BASELINE_BUCKETS = 14


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return specs.read_raw(spark, data_dir, "survey_responses")


def monitor_response_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of response export rows against a trailing baseline."""
    responses = _responses(spark, data_dir)
    single = spark.createDataFrame([(None,)], "dimension string")
    return monitor_volume(responses, "recorded_ts", FIRST_DAY, LAST_DAY, dimensions=single, n=BASELINE_BUCKETS)


def monitor_volume_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily response counts per channel group, each group its own series."""
    responses = _responses(spark, data_dir)
    groups = spark.createDataFrame([(g,) for g in CHANNEL_GROUP_NAMES], "dimension string")
    return monitor_volume(responses, "recorded_ts", FIRST_DAY, LAST_DAY, dimension=channel_group("channel"),
                          dimensions=groups, n=BASELINE_BUCKETS)


def monitor_volume_by_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily response counts per catalog survey; the hot survey is summed map-side like any other."""
    responses = _responses(spark, data_dir)
    surveys = specs.read_raw(spark, data_dir, "surveys").select(F.col("survey_id").alias("dimension")).distinct()
    return monitor_volume(responses, "recorded_ts", FIRST_DAY, LAST_DAY, dimension=F.col("survey_id"),
                          dimensions=surveys, n=BASELINE_BUCKETS)


def monitor_response_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in hours of the newest exported response at each day's end."""
    return monitor_freshness(_responses(spark, data_dir), "created_ts", FIRST_DAY, LAST_DAY, n=BASELINE_BUCKETS)


def monitor_response_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily null rates, mean NPS and longest comment, each against a trailing baseline."""
    responses = _responses(spark, data_dir)
    nps, comment = F.col("nps_score"), F.col("comment")
    metrics = {
        ("nps_score", "null_rate"): F.avg(F.when(nps.isNull(), 1.0).otherwise(0.0)),
        ("nps_score", "mean"): F.avg(nps),
        ("comment", "null_rate"): F.avg(F.when(comment.isNull(), 1.0).otherwise(0.0)),
        ("comment", "max_length"): F.max(code_points(comment)),
    }
    return monitor_columns(responses, "created_ts", metrics, n=BASELINE_BUCKETS)


def monitor_contact_columns_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shares of missing contact details and of opt-outs, each against its 12 months before.

    All exported versions count, in the month in which they were modified or,
    failing that, created.
    """
    prepare(spark)
    details = ("email", "phone", "language", "segment")
    contacts = specs.read_raw(spark, data_dir, "contacts").select(
        *details, "opted_out", F.coalesce("modified_ts", "created_ts").alias("changed_ts"))
    metrics = {(c, "null_rate"): F.avg(F.col(c).isNull().cast("int")) for c in details}
    metrics["opted_out", "true_rate"] = F.avg(F.col("opted_out").cast("int"))
    return monitor_columns(contacts, "changed_ts", metrics, n=12, grain="month")


MONITOR_CONTACT_COLUMNS_BY_MONTH_SQL = """
WITH d AS (SELECT date_trunc('month', coalesce(modified_ts, created_ts) AT TIME ZONE 'UTC') AS month,
                  avg((email IS NULL)::INT) AS email, avg((phone IS NULL)::INT) AS phone,
                  avg((language IS NULL)::INT) AS language, avg((segment IS NULL)::INT) AS segment,
                  avg(opted_out::INT) AS opted_out
           FROM contacts WHERE coalesce(modified_ts, created_ts) IS NOT NULL GROUP BY 1),
s AS (FROM d UNPIVOT INCLUDE NULLS (value FOR dimension IN (email, phone, language, segment, opted_out))),
w AS (SELECT *, count(value) OVER p AS k, avg(value) OVER p AS m, stddev_samp(value) OVER p AS sd,
             min(value) OVER p = max(value) OVER p AS flat, min(value) OVER p AS least
      FROM s WINDOW p AS (PARTITION BY dimension ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT month AS bucket_start, dimension, CASE dimension WHEN 'opted_out' THEN 'true_rate' ELSE 'null_rate' END AS metric, value,
       CASE WHEN k >= 2 THEN CASE WHEN flat THEN least ELSE m END END AS baseline_mean,
       CASE WHEN k >= 2 THEN CASE WHEN flat THEN 0 ELSE sd END END AS baseline_stddev,
       CASE WHEN k >= 2 AND NOT flat THEN (value - m) / sd END AS z_score,
       CASE WHEN k < 2 THEN false WHEN flat THEN coalesce(value <> least, false)
            ELSE coalesce(abs((value - m) / sd) > 3, false) END AS is_anomaly
FROM w
"""


def monitor_landing_lag_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean delay between a file's export and its landing, per feed."""
    prepare(spark)
    files = specs.read_raw(spark, data_dir, "response_files").where(F.col("landed_ts").isNotNull())
    series = files.groupBy(F.col("feed_id").alias("dimension"), F.to_date("export_ts").alias("bucket_start")).agg(
        F.avg(hours_between(F.col("landed_ts"), F.col("export_ts"))).alias("value"))
    return monitor_series(series.withColumn("metric", F.lit("landing_lag_hours")), n=BASELINE_BUCKETS)


def launch_baseline(current: T.StructType) -> T.StructType:
    """Flat export schema as stored at launch: no ces_score or tags, int durations, a survey_version."""
    fields = []
    for f in current:
        if f.name in ("ces_score", "tags"):
            continue
        fields.append(T.StructField(f.name, T.IntegerType(), True) if f.name == "duration_seconds" else f)
    fields.append(T.StructField("survey_version", T.StringType(), True))
    return T.StructType(fields)


def detect_schema_changes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Columns added, removed or retyped since the stored baseline; the current schema becomes the next baseline.

    The first run in a ``folder`` compares with the schema agreed at launch,
    a later one with the schema that the run before it saw.
    """
    current = _responses(spark, data_dir).schema
    path = f"{folder or run_folder(spark, 'detect_schema_changes')}/baseline_schema"
    changes = schema_changes_frame(spark, current, load_schema(spark, path) or launch_baseline(current))
    store_schema(spark, current, path)
    return changes


# Reference SQL (DuckDB) for the volume monitors.
def _volume_sql(dimension_sql: str, dims_sql: str) -> str:
    return f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
dims AS ({dims_sql}),
counts AS (SELECT {dimension_sql} AS dimension, CAST(recorded_ts AS DATE) AS day, count(*) AS n
           FROM survey_responses GROUP BY ALL),
dense AS (SELECT dims.dimension, days.day, CAST(coalesce(counts.n, 0) AS DOUBLE) AS value
          FROM dims CROSS JOIN days LEFT JOIN counts
          ON counts.dimension IS NOT DISTINCT FROM dims.dimension AND counts.day = days.day),
w AS (SELECT *, count(value) OVER p AS k, avg(value) OVER p AS m, stddev_samp(value) OVER p AS sd
      FROM dense WINDOW p AS (PARTITION BY dimension ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT CAST(day AS TIMESTAMP) AS bucket_start, dimension, 'row_count' AS metric, value,
       CASE WHEN k >= 2 THEN m END AS baseline_mean, CASE WHEN k >= 2 THEN sd END AS baseline_stddev,
       CASE WHEN k >= 2 AND sd <> 0 THEN (value - m) / sd END AS z_score,
       CASE WHEN k < 2 THEN false WHEN sd = 0 THEN value <> m ELSE abs((value - m) / sd) > 3 END AS is_anomaly
FROM w
"""


MONITOR_RESPONSE_VOLUME_SQL = _volume_sql("CAST(NULL AS VARCHAR)", "SELECT CAST(NULL AS VARCHAR) AS dimension")
MONITOR_VOLUME_BY_SURVEY_SQL = _volume_sql("survey_id", "SELECT DISTINCT survey_id AS dimension FROM surveys")
MONITOR_VOLUME_BY_CHANNEL_SQL = _volume_sql(
    """CASE lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g'))
  WHEN 'email' THEN 'email' WHEN 'sms' THEN 'sms' WHEN 'app' THEN 'app' WHEN 'in-app' THEN 'app'
  WHEN 'anonymous link' THEN 'link' WHEN 'web' THEN 'link' WHEN 'qr' THEN 'link' WHEN 'qr code' THEN 'link'
  WHEN 'social' THEN 'link' ELSE 'other' END""",
    "SELECT unnest(['email', 'sms', 'app', 'link', 'other']) AS dimension")

MONITOR_LANDING_LAG_BY_FEED_SQL = """
WITH s AS (SELECT feed_id AS dimension, CAST(export_ts AS DATE) AS day,
                  avg((epoch_us(landed_ts) - epoch_us(export_ts)) / 3600000000.0) AS value
           FROM response_files WHERE landed_ts IS NOT NULL GROUP BY ALL),
w AS (SELECT *, count(value) OVER p AS k, avg(value) OVER p AS m, stddev_samp(value) OVER p AS sd
      FROM s WINDOW p AS (PARTITION BY dimension ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT CAST(day AS TIMESTAMP) AS bucket_start, dimension, 'landing_lag_hours' AS metric, value,
       CASE WHEN k >= 2 THEN m END AS baseline_mean, CASE WHEN k >= 2 THEN sd END AS baseline_stddev,
       CASE WHEN k >= 2 AND sd <> 0 THEN (value - m) / sd END AS z_score,
       CASE WHEN k < 2 THEN false WHEN sd = 0 THEN value <> m ELSE abs((value - m) / sd) > 3 END AS is_anomaly
FROM w
"""

MONITOR_RESPONSE_FRESHNESS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
v AS (SELECT day, (SELECT (epoch_us(CAST(day + 1 AS TIMESTAMPTZ)) - epoch_us(max(created_ts))) / 3600000000.0
                   FROM survey_responses WHERE created_ts <= CAST(day + 1 AS TIMESTAMPTZ)) AS value FROM days),
w AS (SELECT *, count(value) OVER p AS k, avg(value) OVER p AS m, stddev_samp(value) OVER p AS sd
      FROM v WINDOW p AS (ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT CAST(day AS TIMESTAMP) AS bucket_start, CAST(NULL AS VARCHAR) AS dimension, 'freshness_hours' AS metric, value,
       CASE WHEN k >= 2 THEN m END AS baseline_mean, CASE WHEN k >= 2 THEN sd END AS baseline_stddev,
       CASE WHEN k >= 2 AND sd <> 0 THEN (value - m) / sd END AS z_score,
       CASE WHEN k < 2 THEN false WHEN sd = 0 THEN coalesce(value <> m, false)
            ELSE coalesce(abs((value - m) / sd) > 3, false) END AS is_anomaly
FROM w
"""

DETECT_SCHEMA_CHANGES_SQL = """
SELECT * FROM (VALUES ('ces_score', 'added', NULL, 'int'), ('tags', 'added', NULL, 'array<string>'),
                      ('duration_seconds', 'type_changed', 'int', 'bigint'),
                      ('survey_version', 'removed', 'string', NULL)) t(column_name, change, old_type, new_type)
"""

MONITOR_RESPONSE_COLUMNS_SQL = """
WITH d AS (SELECT CAST(created_ts AS DATE) AS day,
                  avg(CASE WHEN nps_score IS NULL THEN 1.0 ELSE 0.0 END) AS nps_null,
                  avg(nps_score) AS nps_mean,
                  avg(CASE WHEN comment IS NULL THEN 1.0 ELSE 0.0 END) AS comment_null,
                  max(length(comment)) AS comment_len
           FROM survey_responses WHERE created_ts IS NOT NULL GROUP BY 1),
s AS (SELECT day, 'nps_score' AS dimension, 'null_rate' AS metric, nps_null AS value FROM d
      UNION ALL SELECT day, 'nps_score', 'mean', nps_mean FROM d
      UNION ALL SELECT day, 'comment', 'null_rate', comment_null FROM d
      UNION ALL SELECT day, 'comment', 'max_length', CAST(comment_len AS DOUBLE) FROM d),
w AS (SELECT *, count(value) OVER p AS k, avg(value) OVER p AS m, stddev_samp(value) OVER p AS sd
      FROM s WINDOW p AS (PARTITION BY dimension, metric ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT CAST(day AS TIMESTAMP) AS bucket_start, dimension, metric, CAST(value AS DOUBLE) AS value,
       CASE WHEN k >= 2 THEN m END AS baseline_mean, CASE WHEN k >= 2 THEN sd END AS baseline_stddev,
       CASE WHEN k >= 2 AND sd <> 0 THEN (value - m) / sd END AS z_score,
       CASE WHEN k < 2 THEN false WHEN sd = 0 THEN coalesce(value <> m, false)
            ELSE coalesce(abs((value - m) / sd) > 3, false) END AS is_anomaly
FROM w
"""
