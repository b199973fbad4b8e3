"""Current-state views, reshaping and reporting over the survey exports.

"Current" means the latest version of each key: greatest ``modified_ts``,
then ``created_ts``, then ``file_name``, NULL lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.feedback import specs
from layerline.functions.dates import hours_between, utc_day, utc_month
from layerline.functions.text import CHANNEL_GROUP_NAMES, channel_group
from layerline.operators.reshape import pivot_values, union_relations, unpivot_columns
from layerline.operators.spine import spine_between
from layerline.operators.versions import latest_version
from layerline.session import prepare

PAYLOAD = ["survey_id", "contact_id", "channel", "status", "progress", "nps_score", "csat_score", "comment"]


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return specs.read_raw(spark, data_dir, name)


def current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_version(_raw(spark, data_dir, "survey_responses"), "response_id")


def dedupe_response_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per response from all export versions and repeats."""
    return current_responses(spark, data_dir)


def dedupe_contact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per contact; a stale replay in a later file loses to the newer version."""
    return latest_version(_raw(spark, data_dir, "contacts"), "contact_id")


def union_response_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online and offline responses unioned by name, each row tagged with its table."""
    online = _raw(spark, data_dir, "survey_responses")
    offline = specs.read_raw(spark, data_dir, "offline_responses")
    return union_relations([("survey_responses", online), ("offline_responses", offline)])


def late_rows_missed_by_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose file landed after the daily run for every day their stamps fall on.

    A daily run loads ``[d, d+1)`` at d+1 06:00 UTC; a row is missed when its
    file's ``landed_ts`` is after the run of each non-NULL stamp's day.
    """
    responses = _raw(spark, data_dir, "survey_responses")
    files = specs.read_raw(spark, data_dir, "response_files").where(F.col("landed_ts").isNotNull()).select(
        "file_name", "landed_ts")

    def run_of(c: str):
        return (F.date_add(utc_day(c), 1).cast("timestamp") + F.expr("INTERVAL 6 HOURS"))

    runs = responses.where(F.col("created_ts").isNotNull() | F.col("modified_ts").isNotNull()).select(
        "response_id", "file_name",
        F.greatest(run_of("created_ts"), run_of("modified_ts")).alias("last_run_ts"))
    joined = runs.join(files, "file_name", "inner")
    return joined.where(F.col("landed_ts") > F.col("last_run_ts")).select(
        "response_id", "file_name", "landed_ts", "last_run_ts",
        hours_between(F.col("landed_ts"), F.col("last_run_ts")).alias("lag_hours"))


def duplicate_export_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses exported more than once: rows, files, distinct rows and distinct payloads."""
    responses = _raw(spark, data_dir, "survey_responses")
    row = F.struct(*[F.col(c) for c in responses.columns])
    payload = F.struct(*[F.col(c) for c in PAYLOAD])
    # Distinct counts over structs treat NULLs as equal and compare lists element by element.
    counts = responses.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct(row).alias("n_distinct_rows"),
        F.count_distinct(payload).alias("n_payloads"),
    )
    return counts.where(F.col("n_rows") > 1)


def _month(c: str):
    return utc_month(c)


def pivot_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current responses per survey and month, one count column per channel group."""
    current = current_responses(spark, data_dir).select(
        "survey_id", _month("recorded_ts").alias("month"), channel_group("channel").alias("grp"))
    return pivot_values(current, ["survey_id", "month"], "grp", list(CHANNEL_GROUP_NAMES),
                        F.count(F.lit(1)), fill=0)


def pivot_answers_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per response with the numeric answers to QID1..QID5 as columns."""
    answers = latest_version(_raw(spark, data_dir, "response_answers"), ["response_id", "question_id"])
    qids = ["QID1", "QID2", "QID3", "QID4", "QID5"]
    wide = answers.groupBy("response_id").agg(
        F.min("survey_id").alias("survey_id"),
        *[F.max(F.when(F.col("question_id") == q, F.col("answer_number"))).alias(q.lower()) for q in qids],
    )
    return wide


def unpivot_response_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score columns of each current response as (metric, score) rows; NULL scores dropped."""
    current = current_responses(spark, data_dir)
    return unpivot_columns(current, ["response_id", "survey_id"],
                           {"nps": "nps_score", "csat": "csat_score", "ces": "ces_score"},
                           variable="metric", value="score")


def response_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every UTC day from the first to the last recorded response, gaps included."""
    responses = _raw(spark, data_dir, "survey_responses")
    return spine_between(responses, utc_day("recorded_ts"), utc_day("recorded_ts"), "day")


def _nps(promoters, detractors, n):
    return F.when(n > 0, F.lit(100.0) * (promoters - detractors) / n)


def nps_by_survey_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net promoter score per survey and month from current, completed responses."""
    current = current_responses(spark, data_dir)
    nps = F.col("nps_score")
    scored = current.where((F.col("status") == "Complete") & nps.between(0, 10))
    agg = scored.groupBy("survey_id", _month("recorded_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(F.when(nps >= 9, 1)).alias("promoters"),
        F.count(F.when(nps.between(7, 8), 1)).alias("passives"),
        F.count(F.when(nps <= 6, 1)).alias("detractors"),
    )
    return agg.withColumn("nps", _nps(F.col("promoters"), F.col("detractors"), F.col("n_scored")))


def nps_all_sources_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net promoter score per survey and month over online and offline responses together."""
    current = current_responses(spark, data_dir)
    online = current.where((F.col("status") == "Complete") & F.col("nps_score").between(0, 10)).select(
        "survey_id", _month("recorded_ts").alias("month"), "nps_score", F.lit(1).alias("online"))
    offline = latest_version(specs.read_raw(spark, data_dir, "offline_responses"), "response_id")
    offline = offline.where(F.col("nps_score").between(0, 10)).select(
        "survey_id", _month("collected_ts").alias("month"), "nps_score", F.lit(0).alias("online"))
    both = online.unionByName(offline)
    nps = F.col("nps_score")
    agg = both.groupBy("survey_id", "month").agg(
        F.sum("online").cast("bigint").alias("n_online"),
        F.sum(1 - F.col("online")).cast("bigint").alias("n_offline"),
        F.count(F.when(nps >= 9, 1)).alias("_p"),
        F.count(F.when(nps <= 6, 1)).alias("_d"),
    )
    return agg.select("survey_id", "month", "n_online", "n_offline",
                      _nps(F.col("_p"), F.col("_d"), F.col("n_online") + F.col("n_offline")).alias("nps"))


def response_rate_by_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey: delivered sends, sends with a response, and their ratio."""
    sends = latest_version(_raw(spark, data_dir, "distributions"), "distribution_id")
    answered = specs.read_raw(spark, data_dir, "survey_responses").where(
        F.col("distribution_id").isNotNull()).select("distribution_id").distinct().withColumn("_hit", F.lit(1))
    delivered = ~F.col("delivery_status").isin("bounced", "failed") | F.col("delivery_status").isNull()
    joined = sends.join(answered, "distribution_id", "left")
    agg = joined.groupBy("survey_id").agg(
        F.count(F.when(delivered, 1)).alias("sends"),
        F.count(F.when(delivered & F.col("_hit").isNotNull(), 1)).alias("responded"),
    )
    return agg.withColumn("response_rate", F.when(F.col("sends") > 0, F.col("responded") / F.col("sends")))


def completion_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started, completed, partial and screened-out current responses per channel group."""
    current = current_responses(spark, data_dir).withColumn("channel_group", channel_group("channel"))
    st = F.col("status")
    agg = current.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("started"),
        F.count(F.when(st == "Complete", 1)).alias("completed"),
        F.count(F.when(st == "Partial", 1)).alias("partial"),
        F.count(F.when(st == "Screened Out", 1)).alias("screened_out"),
        F.count(F.when(~st.isin("Complete", "Partial", "Screened Out") | st.isNull(), 1)).alias("other_status"),
    )
    return agg.withColumn("completion_rate", F.col("completed") / F.col("started"))


def response_fact_with_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current responses enriched with the current contact's segment, language, country and opt-out."""
    current = current_responses(spark, data_dir)
    contacts = latest_version(specs.read_raw(spark, data_dir, "contacts"), "contact_id").select(
        "contact_id",
        F.upper(F.trim("segment")).alias("segment"),
        F.lower(F.trim("language")).alias("language"),
        "country_code",
        "opted_out",
    )
    return current.join(contacts, "contact_id", "left").select(
        "response_id", "survey_id", "contact_id", "recorded_ts", "nps_score",
        "segment", "language", "country_code", "opted_out")


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified respondents per day (HyperLogLog++, 1% relative error)."""
    responses = _raw(spark, data_dir, "survey_responses")
    return responses.groupBy(utc_day("recorded_ts").alias("day")).agg(
        F.approx_count_distinct("contact_id", 0.01).cast("double").alias("respondents"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current response durations per survey."""
    current = current_responses(spark, data_dir).where(
        F.col("duration_seconds").isNotNull() & (F.col("duration_seconds") > 0))
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], 10000)
    agg = current.groupBy("survey_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("survey_id", "n", *[F.col("_q")[i].cast("double").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])])


def manifest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed response files against the manifest: missing entries and count mismatches."""
    landed = _raw(spark, data_dir, "survey_responses").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landed_rows"))
    manifest = specs.read_raw(spark, data_dir, "response_files").select(
        "file_name", "declared_rows", F.lit(True).alias("_listed"))
    joined = manifest.join(landed, "file_name", "full")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    issue = F.when(F.col("_listed").isNull(), F.lit("not_in_manifest")).when(
        F.col("declared_rows").isNull() | (F.col("declared_rows") != landed_rows), F.lit("count_mismatch"))
    return joined.select("file_name", "declared_rows", landed_rows.alias("landed_rows"), issue.alias("issue")).where(
        F.col("issue").isNotNull())


def loadable_rows(rows: DataFrame, issues: DataFrame) -> DataFrame:
    """Rows whose file has no manifest issue: what the next load may read."""
    return rows.join(issues.select("file_name"), "file_name", "left_anti")


def reconcile_export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with the manifest, note issues for audit, and load the files that have none."""
    from layerline.plans.incremental import load_table
    from layerline.session import run_folder
    from layerline.sources.tables import ChangeTable, append_to_table

    folder = run_folder(spark, "reconcile_export_manifest")
    spark.sql("DROP TABLE IF EXISTS audit_survey.manifest_issues")
    append_to_table(manifest_issues(spark, data_dir), "audit_survey.manifest_issues", f"{folder}/manifest_issues")
    spark.catalog.refreshTable("audit_survey.manifest_issues")
    issues = spark.table("audit_survey.manifest_issues")
    table = ChangeTable("psa_survey.responses_reconciled", f"{folder}/psa_survey/responses_reconciled")
    table.drop_definition(spark)
    load_table(spark, loadable_rows(_raw(spark, data_dir, "survey_responses"), issues), table, specs.RESPONSES, specs.FULL_REFRESH)
    return issues


# Reference SQL (DuckDB) for the reports above, over the raw tables as views.
_LATEST = ("(SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY modified_ts DESC NULLS LAST, "
           "created_ts DESC NULLS LAST, file_name DESC NULLS LAST) = 1)")
_LATEST_RESPONSES = _LATEST.format(t="survey_responses", k="response_id")
_CHANNEL_GROUP_SQL = """CASE lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g'))
  WHEN 'email' THEN 'email' WHEN 'sms' THEN 'sms' WHEN 'app' THEN 'app' WHEN 'in-app' THEN 'app'
  WHEN 'anonymous link' THEN 'link' WHEN 'web' THEN 'link' WHEN 'qr' THEN 'link' WHEN 'qr code' THEN 'link'
  WHEN 'social' THEN 'link' ELSE 'other' END"""

DEDUPE_RESPONSE_EXPORTS_SQL = f"SELECT * FROM {_LATEST_RESPONSES}"
DEDUPE_CONTACT_VERSIONS_SQL = "SELECT * FROM " + _LATEST.format(t="contacts", k="contact_id")

UNION_RESPONSE_SOURCES_SQL = """
SELECT * EXCLUDE (source_relation), source_relation FROM (
  SELECT *, 'survey_responses' AS source_relation FROM survey_responses
    UNION ALL BY NAME
  SELECT *, 'offline_responses' AS source_relation FROM offline_responses)
"""

LATE_ROWS_MISSED_BY_INTERVALS_SQL = """
WITH r AS (
  SELECT response_id, file_name,
         greatest(CAST(CAST(created_ts AS DATE) + 1 AS TIMESTAMP) + INTERVAL 6 HOUR,
                  CAST(CAST(modified_ts AS DATE) + 1 AS TIMESTAMP) + INTERVAL 6 HOUR) AS last_run_ts
  FROM survey_responses WHERE created_ts IS NOT NULL OR modified_ts IS NOT NULL)
SELECT r.response_id, r.file_name, f.landed_ts, r.last_run_ts,
       (epoch_us(f.landed_ts) - epoch_us(CAST(r.last_run_ts AS TIMESTAMPTZ))) / 3600000000.0 AS lag_hours
FROM r JOIN response_files f ON r.file_name = f.file_name
WHERE f.landed_ts IS NOT NULL AND f.landed_ts > CAST(r.last_run_ts AS TIMESTAMPTZ)
"""

PIVOT_CHANNEL_COUNTS_SQL = f"""
WITH c AS (SELECT survey_id, CAST(date_trunc('month', recorded_ts) AS DATE) AS month, {_CHANNEL_GROUP_SQL} AS g
           FROM {_LATEST_RESPONSES})
SELECT survey_id, month, count(*) FILTER (WHERE g = 'email') AS email, count(*) FILTER (WHERE g = 'sms') AS sms,
       count(*) FILTER (WHERE g = 'app') AS app, count(*) FILTER (WHERE g = 'link') AS link,
       count(*) FILTER (WHERE g = 'other') AS other
FROM c GROUP BY survey_id, month
"""

PIVOT_ANSWERS_WIDE_SQL = """
WITH a AS (SELECT * FROM response_answers QUALIFY row_number() OVER (PARTITION BY response_id, question_id
           ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC NULLS LAST) = 1)
SELECT response_id, min(survey_id) AS survey_id,
       max(answer_number) FILTER (WHERE question_id = 'QID1') AS qid1,
       max(answer_number) FILTER (WHERE question_id = 'QID2') AS qid2,
       max(answer_number) FILTER (WHERE question_id = 'QID3') AS qid3,
       max(answer_number) FILTER (WHERE question_id = 'QID4') AS qid4,
       max(answer_number) FILTER (WHERE question_id = 'QID5') AS qid5
FROM a GROUP BY response_id
"""

UNPIVOT_RESPONSE_SCORES_SQL = f"""
SELECT response_id, survey_id, 'nps' AS metric, nps_score AS score FROM {_LATEST_RESPONSES} WHERE nps_score IS NOT NULL
UNION ALL SELECT response_id, survey_id, 'csat', csat_score FROM {_LATEST_RESPONSES} WHERE csat_score IS NOT NULL
UNION ALL SELECT response_id, survey_id, 'ces', ces_score FROM {_LATEST_RESPONSES} WHERE ces_score IS NOT NULL
"""

RESPONSE_DAY_SPINE_SQL = """
SELECT CAST(d AS DATE) AS day FROM (
  SELECT unnest(generate_series(min(CAST(recorded_ts AS DATE)), max(CAST(recorded_ts AS DATE)), INTERVAL 1 DAY)) AS d
  FROM survey_responses)
"""

NPS_BY_SURVEY_MONTH_SQL = f"""
SELECT survey_id, CAST(date_trunc('month', recorded_ts) AS DATE) AS month, count(*) AS n_scored,
       count(*) FILTER (WHERE nps_score >= 9) AS promoters,
       count(*) FILTER (WHERE nps_score BETWEEN 7 AND 8) AS passives,
       count(*) FILTER (WHERE nps_score <= 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)) / count(*) AS nps
FROM {_LATEST_RESPONSES} WHERE status = 'Complete' AND nps_score BETWEEN 0 AND 10
GROUP BY survey_id, month
"""

NPS_ALL_SOURCES_BY_MONTH_SQL = f"""
WITH u AS (
  SELECT survey_id, CAST(date_trunc('month', recorded_ts) AS DATE) AS month, nps_score, 1 AS online
  FROM {_LATEST_RESPONSES} WHERE status = 'Complete' AND nps_score BETWEEN 0 AND 10
  UNION ALL
  SELECT survey_id, CAST(date_trunc('month', collected_ts) AS DATE), nps_score, 0
  FROM (SELECT DISTINCT ON (response_id) * FROM offline_responses) WHERE nps_score BETWEEN 0 AND 10)
SELECT survey_id, month, CAST(sum(online) AS BIGINT) AS n_online, CAST(sum(1 - online) AS BIGINT) AS n_offline,
       100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)) / count(*) AS nps
FROM u GROUP BY survey_id, month
"""

RESPONSE_RATE_BY_DISTRIBUTION_SQL = """
WITH d AS (SELECT * FROM distributions QUALIFY row_number() OVER (PARTITION BY distribution_id
           ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC NULLS LAST) = 1),
s AS (SELECT d.survey_id, (d.delivery_status IS NULL OR d.delivery_status NOT IN ('bounced', 'failed')) AS sent,
             EXISTS (SELECT 1 FROM survey_responses r WHERE r.distribution_id = d.distribution_id) AS hit FROM d)
SELECT survey_id, count(*) FILTER (WHERE sent) AS sends, count(*) FILTER (WHERE sent AND hit) AS responded,
       CASE WHEN count(*) FILTER (WHERE sent) > 0
            THEN count(*) FILTER (WHERE sent AND hit) / count(*) FILTER (WHERE sent) END AS response_rate
FROM s GROUP BY survey_id
"""

COMPLETION_FUNNEL_BY_CHANNEL_SQL = f"""
SELECT {_CHANNEL_GROUP_SQL} AS channel_group, count(*) AS started,
       count(*) FILTER (WHERE status = 'Complete') AS completed, count(*) FILTER (WHERE status = 'Partial') AS partial,
       count(*) FILTER (WHERE status = 'Screened Out') AS screened_out,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Complete', 'Partial', 'Screened Out')) AS other_status,
       count(*) FILTER (WHERE status = 'Complete') / count(*) AS completion_rate
FROM {_LATEST_RESPONSES} GROUP BY 1
"""

RESPONSE_FACT_WITH_CONTACT_SQL = f"""
SELECT r.response_id, r.survey_id, r.contact_id, r.recorded_ts, r.nps_score,
       upper(trim(c.segment)) AS segment, lower(trim(c.language)) AS language, c.country_code, c.opted_out
FROM {_LATEST_RESPONSES} r LEFT JOIN {_LATEST.format(t="contacts", k="contact_id")} c ON r.contact_id = c.contact_id
"""

RECONCILE_EXPORT_MANIFEST_SQL = """
WITH l AS (SELECT file_name, count(*) AS landed_rows FROM survey_responses GROUP BY file_name),
j AS (SELECT coalesce(m.file_name, l.file_name) AS file_name, m.declared_rows,
             CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows, m.file_name IS NULL AS unlisted
      FROM response_files m FULL JOIN l ON m.file_name = l.file_name)
SELECT file_name, declared_rows, landed_rows,
       CASE WHEN unlisted THEN 'not_in_manifest' ELSE 'count_mismatch' END AS issue
FROM j WHERE unlisted OR declared_rows <> landed_rows
"""


def near_duplicate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of current responses whose comments are near copies of each other.

    Comments are compared after lower-casing and collapsing white space, on
    character 5-gram sets; a group joins comments with Jaccard similarity of
    at least 0.8 to a linked member.  Comments of every length are judged.  Output: one row per response in a group of two or more responses.
    """
    from layerline.operators.similarity import near_duplicate_groups
    from layerline.session import run_folder

    folder = run_folder(spark, "near_duplicate_comments")
    # Current comments are read several times below: they are chosen once, without the columns not needed.
    exports = _raw(spark, data_dir, "survey_responses").select(
        "response_id", "survey_id", "comment", "modified_ts", "created_ts", "file_name")
    latest_version(exports, "response_id").where("comment is not null").select(
        "response_id", "survey_id", "comment").write.parquet(f"{folder}/current")
    current = spark.read.parquet(f"{folder}/current")
    members = near_duplicate_groups(current, "response_id", "comment", folder)
    sizes = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.count_distinct("text_id").alias("distinct_texts"))
    out = members.join(sizes.where(F.col("group_size") >= 2), "group_id").join(
        current.select("response_id", "survey_id", F.char_length("comment").alias("comment_length")), "response_id")
    return out.select(F.format_string("%016x", F.col("group_id")).alias("group_id"), "response_id", "survey_id",
                      F.col("comment_length").cast("int").alias("comment_length"), "group_size", "distinct_texts",
                      F.round("similarity", 4).alias("similarity"))

DUPLICATE_EXPORT_ROWS_REPORT_SQL = """
SELECT response_id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(DISTINCT survey_responses) AS n_distinct_rows,
       count(DISTINCT (survey_id, contact_id, channel, status, progress, nps_score, csat_score, comment)) AS n_payloads
FROM survey_responses GROUP BY response_id HAVING count(*) > 1
"""
