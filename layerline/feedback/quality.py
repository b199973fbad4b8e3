"""Data checks over the raw survey exports.

Every check returns its failing rows or groups; an empty result is a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.feedback import specs
from layerline.feedback.rules import comment_rules, contact_string_rules, response_value_rules
from layerline.functions.text import code_points
from layerline.operators.checks import (
    check_aggregates,
    check_outliers,
    check_period_coverage,
    check_relationships,
    check_sequence_gaps,
    check_sequence_order,
    check_strings,
    check_table_shape,
    check_tables_equal,
    check_unique,
    check_values,
)
from layerline.operators.intervals import overlapping_pairs
from layerline.operators.versions import latest_version
from layerline.session import prepare

RESPONSE_PAYLOAD = ["response_id", "survey_id", "contact_id", "channel", "status", "progress",
                    "nps_score", "csat_score", "comment", "file_name"]


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return specs.read_raw(spark, data_dir, name)


def check_unique_response_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response ids on more than one raw export row, with their row count."""
    return check_unique(_raw(spark, data_dir, "survey_responses"), ["response_id"])


def check_unique_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(response_id, question_id) pairs on more than one answer row, with row and file counts."""
    answers = _raw(spark, data_dir, "response_answers")
    return check_unique(answers, ["response_id", "question_id"],
                        {"n_files": F.count_distinct("file_name")})


def check_response_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses naming a contact that no directory export contains."""
    responses = _raw(spark, data_dir, "survey_responses")
    contacts = specs.read_raw(spark, data_dir, "contacts")
    return check_relationships(responses, contacts, ["contact_id"]).select("response_id", "file_name", "contact_id")


def check_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers whose (survey_id, question_id) is in no version of the question catalog."""
    answers = _raw(spark, data_dir, "response_answers")
    questions = specs.read_raw(spark, data_dir, "survey_questions")
    return check_relationships(answers, questions, ["survey_id", "question_id"]).select(
        "response_id", "survey_id", "question_id", "file_name")


def check_response_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online responses, offline responses and sends whose survey is not in the catalog."""
    surveys = _raw(spark, data_dir, "surveys")
    parts = []
    for name, row_id in (("survey_responses", "response_id"), ("offline_responses", "response_id"),
                         ("distributions", "distribution_id")):
        child = specs.read_raw(spark, data_dir, name)
        parts.append(check_relationships(child, surveys, ["survey_id"]).select(
            F.lit(name).alias("source_relation"), F.col(row_id).cast("string").alias("row_id"),
            "survey_id", "file_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_psa_equals_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistent table after the standard loads against the latest source versions, both ways."""
    from layerline.feedback.loads import incremental_load_responses

    psa = incremental_load_responses(spark, data_dir).select(*RESPONSE_PAYLOAD)
    latest = latest_version(specs.read_raw(spark, data_dir, "survey_responses"), "response_id")
    return check_tables_equal(psa, latest.select(*RESPONSE_PAYLOAD))


def check_export_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing export sequence numbers per feed and survey in the landing manifest."""
    files = _raw(spark, data_dir, "response_files")
    return check_sequence_gaps(files, ["feed_id", "survey_id"], "export_seq")


def check_overlapping_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a contact's current responses whose sessions overlap in time."""
    latest = latest_version(_raw(spark, data_dir, "survey_responses"), "response_id")
    return overlapping_pairs(latest, "contact_id", "response_id", "start_ts", "end_ts")


def check_contact_version_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact versions whose stamp is older than one in an earlier daily file (stale replays)."""
    contacts = _raw(spark, data_dir, "contacts").distinct()
    stamp = F.coalesce(F.col("modified_ts"), F.col("created_ts"))
    rows = contacts.select("contact_id", "file_name", stamp.alias("stamp")).where(F.col("stamp").isNotNull())
    out = check_sequence_order(rows, ["contact_id"], "file_name", F.col("stamp"))
    return out.select("contact_id", "file_name", "stamp", "prior_max_stamp")


def check_response_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw response row and value rule it breaks."""
    responses = _raw(spark, data_dir, "survey_responses")
    return check_values(responses, response_value_rules(), ["response_id", "file_name"])


def check_answer_scale_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer numbers outside their question's scale or choice list."""
    answers = _raw(spark, data_dir, "response_answers")
    questions = specs.read_raw(spark, data_dir, "survey_questions").groupBy("survey_id", "question_id").agg(
        F.min("question_type").alias("question_type"),
        F.min("scale_min").alias("scale_min"),
        F.min("scale_max").alias("scale_max"),
        F.max(F.size("choices")).alias("n_choices"),
    )
    joined = answers.join(questions, ["survey_id", "question_id"], "inner")
    x = F.col("answer_number")
    scaled = F.col("question_type").isin("nps", "csat", "ces", "rating") & x.isNotNull() & (
        (x < F.col("scale_min")) | (x > F.col("scale_max")))
    choice = (F.col("question_type") == "single_choice") & x.isNotNull() & (
        (x != F.floor(x)) | (x < 1) | (x > F.col("n_choices")))
    return joined.where(scaled | choice).select(
        "response_id", "question_id", "file_name", "question_type", "answer_number")


def check_contact_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contact export row and string rule it breaks."""
    contacts = _raw(spark, data_dir, "contacts")
    return check_strings(contacts, contact_string_rules(), ["contact_id", "file_name"])


def check_comment_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, padded, over-long or non-NFC comments, one row per row and rule."""
    responses = _raw(spark, data_dir, "survey_responses").where(F.col("comment").isNotNull())
    out = check_strings(responses, comment_rules(), ["response_id", "file_name", "comment"])
    return out.select("response_id", "file_name", "rule", code_points("comment").cast("int").alias("comment_length"))


def launch_schema(current: T.StructType) -> T.StructType:
    """The flat export schema agreed at launch: no ces_score, duration_seconds as int."""
    fields = []
    for f in current:
        if f.name == "ces_score":
            continue
        if f.name == "duration_seconds":
            fields.append(T.StructField(f.name, T.IntegerType(), True))
        else:
            fields.append(f)
    return T.StructType(fields)


def check_export_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat export schema against the launch schema, and a row count in [1, 1e9]."""
    responses = _raw(spark, data_dir, "survey_responses")
    expected = launch_schema(responses.schema)
    issues = check_table_shape(responses, expected, 1, 1_000_000_000)
    return issues.withColumn(
        "expected_type", F.when(F.col("issue") == "row_count", F.lit(None).cast("string")).otherwise(F.col("expected_type"))
    ).withColumn(
        "actual_type", F.when(F.col("issue") == "row_count", F.lit(None).cast("string")).otherwise(F.col("actual_type")))


def check_survey_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey: enough responses, plausible mean NPS, enough completions."""
    latest = latest_version(_raw(spark, data_dir, "survey_responses"), "response_id")
    nps = F.col("nps_score")
    metrics = {
        "n": F.count(F.lit(1)),
        "mean_nps": F.avg(F.when(nps.between(0, 10), nps)),
        "completion": F.avg(F.when(F.col("status") == "Complete", 1.0).otherwise(0.0)),
    }
    rules = {
        "min_responses": ("n", F.col("n") < 30),
        "mean_nps": ("mean_nps", F.col("mean_nps").isNotNull() & ((F.col("mean_nps") < 5) | (F.col("mean_nps") > 10))),
        "completion_rate": ("completion", F.col("completion") < 0.6),
    }
    return check_aggregates(latest, ["survey_id"], metrics, rules)


def check_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current responses whose duration is over three deviations from their survey's mean."""
    latest = latest_version(_raw(spark, data_dir, "survey_responses"), "response_id")
    timed = latest.where(F.col("duration_seconds").isNotNull() & (F.col("duration_seconds") > 0))
    out = check_outliers(timed, "duration_seconds", 3.0, ["survey_id"])
    return out.select("response_id", "survey_id", "duration_seconds", "group_mean", "group_stddev")


def check_missing_response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the first half of 2024 on which an active survey recorded no response."""
    surveys = _raw(spark, data_dir, "surveys").where(F.col("status") == "active")
    responses = specs.read_raw(spark, data_dir, "survey_responses")
    return check_period_coverage(responses, "recorded_ts", "2024-01-01", "2024-06-30",
                                 expected=surveys, dims=["survey_id"]).select("survey_id", "day")


# Reference SQL (DuckDB) for the checks above, over the raw tables as views.
_LATEST_RESPONSES = (
    "(SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id "
    "ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC NULLS LAST) = 1)"
)

CHECK_UNIQUE_RESPONSE_IDS_SQL = """
SELECT response_id, count(*) AS n FROM survey_responses GROUP BY response_id HAVING count(*) > 1
"""

CHECK_UNIQUE_ANSWER_KEYS_SQL = """
SELECT response_id, question_id, count(*) AS n, count(DISTINCT file_name) AS n_files
FROM response_answers GROUP BY response_id, question_id HAVING count(*) > 1
"""

CHECK_RESPONSE_CONTACTS_SQL = """
SELECT response_id, file_name, contact_id FROM survey_responses r
WHERE contact_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.contact_id = r.contact_id)
"""

CHECK_ANSWER_QUESTIONS_SQL = """
SELECT response_id, survey_id, question_id, file_name FROM response_answers a
WHERE NOT EXISTS (SELECT 1 FROM survey_questions q WHERE q.survey_id = a.survey_id AND q.question_id = a.question_id)
"""

CHECK_RESPONSE_SURVEYS_SQL = """
SELECT 'survey_responses' AS source_relation, response_id AS row_id, survey_id, file_name FROM survey_responses x
WHERE survey_id IS NOT NULL AND survey_id NOT IN (SELECT survey_id FROM surveys)
UNION ALL
SELECT 'offline_responses', response_id, survey_id, file_name FROM offline_responses x
WHERE survey_id IS NOT NULL AND survey_id NOT IN (SELECT survey_id FROM surveys)
UNION ALL
SELECT 'distributions', CAST(distribution_id AS VARCHAR), survey_id, file_name FROM distributions x
WHERE survey_id IS NOT NULL AND survey_id NOT IN (SELECT survey_id FROM surveys)
"""

CHECK_EXPORT_SEQUENCE_GAPS_SQL = """
WITH v AS (SELECT DISTINCT feed_id, survey_id, export_seq FROM response_files WHERE export_seq IS NOT NULL),
p AS (SELECT *, coalesce(lag(export_seq) OVER (PARTITION BY feed_id, survey_id ORDER BY export_seq), 0) AS prev FROM v)
SELECT feed_id, survey_id, CAST(prev + 1 AS INTEGER) AS missing_from, CAST(export_seq - 1 AS INTEGER) AS missing_to
FROM p WHERE export_seq > prev + 1
"""

CHECK_OVERLAPPING_RESPONSES_SQL = f"""
WITH r AS (SELECT response_id, contact_id, start_ts, end_ts FROM {_LATEST_RESPONSES}
           WHERE contact_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts)
SELECT a.contact_id, a.response_id, b.response_id AS other_response_id,
       CAST(floor(epoch_us(least(a.end_ts, b.end_ts)) / 1e6 - epoch_us(greatest(a.start_ts, b.start_ts)) / 1e6) AS BIGINT)
         AS overlap_seconds
FROM r a JOIN r b ON a.contact_id = b.contact_id AND a.response_id < b.response_id
WHERE a.start_ts < b.end_ts AND b.start_ts < a.end_ts
"""

CHECK_CONTACT_VERSION_ORDER_SQL = """
WITH d AS (SELECT DISTINCT contact_id, file_name, coalesce(modified_ts, created_ts) AS stamp FROM contacts),
j AS (SELECT x.contact_id, x.file_name, x.stamp,
             (SELECT max(y.stamp) FROM d y WHERE y.contact_id = x.contact_id AND y.file_name < x.file_name) AS prior_max_stamp
      FROM d x WHERE x.stamp IS NOT NULL)
SELECT * FROM j WHERE stamp < prior_max_stamp
"""

CHECK_RESPONSE_VALUES_SQL = """
SELECT response_id, file_name, 'nps_range' AS rule FROM survey_responses WHERE nps_score < 0 OR nps_score > 10
UNION ALL SELECT response_id, file_name, 'csat_range' FROM survey_responses WHERE csat_score < 1 OR csat_score > 5
UNION ALL SELECT response_id, file_name, 'ces_range' FROM survey_responses WHERE ces_score < 1 OR ces_score > 7
UNION ALL SELECT response_id, file_name, 'progress_range' FROM survey_responses WHERE progress < 0 OR progress > 100
UNION ALL SELECT response_id, file_name, 'status_set' FROM survey_responses
  WHERE status NOT IN ('Complete', 'Partial', 'Screened Out')
UNION ALL SELECT response_id, file_name, 'created_not_null' FROM survey_responses WHERE created_ts IS NULL
UNION ALL SELECT response_id, file_name, 'end_after_start' FROM survey_responses WHERE end_ts < start_ts
UNION ALL SELECT response_id, file_name, 'finished_status' FROM survey_responses
  WHERE (finished AND status <> 'Complete') OR (NOT finished AND status = 'Complete')
"""

CHECK_ANSWER_SCALE_RANGES_SQL = """
WITH q AS (SELECT survey_id, question_id, min(question_type) AS question_type, min(scale_min) AS scale_min,
                  min(scale_max) AS scale_max, max(len(choices)) AS n_choices
           FROM survey_questions GROUP BY survey_id, question_id)
SELECT a.response_id, a.question_id, a.file_name, q.question_type, a.answer_number
FROM response_answers a JOIN q ON a.survey_id = q.survey_id AND a.question_id = q.question_id
WHERE a.answer_number IS NOT NULL AND (
  (q.question_type IN ('nps', 'csat', 'ces', 'rating') AND (a.answer_number < q.scale_min OR a.answer_number > q.scale_max))
  OR (q.question_type = 'single_choice' AND (a.answer_number <> floor(a.answer_number) OR a.answer_number < 1
                                            OR a.answer_number > q.n_choices)))
"""

CHECK_CONTACT_STRINGS_SQL = r"""
SELECT contact_id, file_name, 'email_form' AS rule FROM contacts
  WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
UNION ALL SELECT contact_id, file_name, 'email_padded' FROM contacts
  WHERE email <> regexp_replace(email, '^\s+|\s+$', '', 'g')
UNION ALL SELECT contact_id, file_name, 'language_form' FROM contacts
  WHERE language IS NOT NULL AND NOT regexp_full_match(language, '[a-z]{2}(-[A-Z]{2})?')
UNION ALL SELECT contact_id, file_name, 'segment_form' FROM contacts
  WHERE segment NOT IN ('B2C', 'B2B', 'VIP', 'staff')
UNION ALL SELECT contact_id, file_name, 'first_name_nfc' FROM contacts WHERE first_name <> nfc_normalize(first_name)
"""

CHECK_COMMENT_STRINGS_SQL = r"""
WITH c AS (SELECT response_id, file_name, comment, regexp_replace(comment, '^\s+|\s+$', '', 'g') AS s,
                  CAST(length(comment) AS INTEGER) AS comment_length
           FROM survey_responses WHERE comment IS NOT NULL)
SELECT response_id, file_name, 'blank' AS rule, comment_length FROM c WHERE s = ''
UNION ALL SELECT response_id, file_name, 'padded', comment_length FROM c WHERE s <> '' AND comment <> s
UNION ALL SELECT response_id, file_name, 'too_long', comment_length FROM c WHERE comment_length > 10000
UNION ALL SELECT response_id, file_name, 'not_nfc', comment_length FROM c WHERE comment <> nfc_normalize(comment)
"""

CHECK_SURVEY_AGGREGATES_SQL = f"""
WITH a AS (SELECT survey_id, count(*) AS n,
                  avg(CASE WHEN nps_score BETWEEN 0 AND 10 THEN nps_score END) AS mean_nps,
                  avg(CASE WHEN status = 'Complete' THEN 1.0 ELSE 0.0 END) AS completion
           FROM {_LATEST_RESPONSES} GROUP BY survey_id)
SELECT survey_id, 'min_responses' AS rule, CAST(n AS DOUBLE) AS value FROM a WHERE n < 30
UNION ALL SELECT survey_id, 'mean_nps', mean_nps FROM a WHERE mean_nps < 5 OR mean_nps > 10
UNION ALL SELECT survey_id, 'completion_rate', completion FROM a WHERE completion < 0.6
"""

CHECK_DURATION_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM {_LATEST_RESPONSES} WHERE duration_seconds > 0),
s AS (SELECT survey_id, avg(duration_seconds) AS group_mean, stddev_samp(duration_seconds) AS group_stddev
      FROM r GROUP BY survey_id)
SELECT r.response_id, r.survey_id, r.duration_seconds, s.group_mean, s.group_stddev
FROM r JOIN s USING (survey_id)
WHERE s.group_stddev > 0 AND abs(r.duration_seconds - s.group_mean) > 3 * s.group_stddev
"""

CHECK_MISSING_RESPONSE_DAYS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d))
SELECT s.survey_id, days.day FROM surveys s, days
WHERE s.status = 'active' AND NOT EXISTS (
  SELECT 1 FROM survey_responses r WHERE r.survey_id = s.survey_id AND CAST(r.recorded_ts AS DATE) = days.day)
"""

CHECK_EXPORT_SHAPE_SQL = """
SELECT * FROM (VALUES ('duration_seconds', 'type_mismatch', 'int', 'bigint'),
                      ('ces_score', 'unexpected', NULL, 'int')) t(column_name, issue, expected_type, actual_type)
"""


def record_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard raw-export checks as job chk_1; results and samples join those of other jobs."""
    from layerline.context import RunContext
    from layerline.plans.results import Check
    from layerline.plans.results import record_check_results as record
    from layerline.session import run_folder

    responses = _raw(spark, data_dir, "survey_responses")
    contacts = specs.read_raw(spark, data_dir, "contacts")
    answers = specs.read_raw(spark, data_dir, "response_answers")
    questions = specs.read_raw(spark, data_dir, "survey_questions")
    nps = F.col("nps_score")
    checks = [
        Check("survey_responses", "unique_response_id", check_unique(responses, ["response_id"])),
        Check("survey_responses", "not_null_created_ts",
              responses.where(F.col("created_ts").isNull()).select("response_id", "file_name")),
        Check("survey_responses", "nps_score_range",
              responses.where(nps.isNotNull() & ((nps < 0) | (nps > 10))).select("response_id", "file_name", "nps_score")),
        Check("survey_responses", "contact_exists",
              check_relationships(responses, contacts, ["contact_id"]).select("response_id", "file_name", "contact_id")),
        Check("contacts", "unique_contact_id", check_unique(contacts, ["contact_id"])),
        Check("response_answers", "question_exists",
              check_relationships(answers, questions, ["survey_id", "question_id"]).select(
                  "response_id", "survey_id", "question_id", "file_name")),
    ]
    ctx = RunContext(specs.utc(2024, 7, 1, 6), None, None, "chk_1", "checks")
    root = run_folder(spark, "record_check_results")
    return record(spark, checks, ctx, "checks_survey.check_results", "checks_survey.check_samples", root)


def check_result_history(spark: SparkSession, data_dir: str, folder: str | None = None,
                         first: str = "2024-01-08", last: str = "2024-07-01") -> DataFrame:
    """Weekly checks of new responses, kept from run to run, and how each rule's status changed.

    Runs take place on the Mondays from ``first`` to ``last`` and judge the
    rows recorded in the week before.  A call with the ``folder`` of an
    earlier one adds to its results.
    """
    from layerline.plans.results import keep_results, with_changes
    from layerline.session import run_folder

    rules = response_value_rules()
    rows = _raw(spark, data_dir, "survey_responses").withColumn("run_date", F.next_day(F.to_date("recorded_ts"), "Mon"))
    weeks = rows.where(F.col("run_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("run_date").agg(
        F.count("*").alias("rows_checked"), *[F.count(F.when(broken, 1)).alias(name) for name, broken in rules.items()])
    runs = spark.range(1).select(F.explode(F.expr(f"sequence(DATE'{first}', DATE'{last}', INTERVAL 7 DAYS)")).alias("run_date"))
    count = lambda c: F.coalesce(c, F.lit(0))
    found = runs.join(weeks, "run_date", "left").select("run_date", count(F.col("rows_checked")).alias("rows_checked"), F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), count(F.col(name)).alias("failures")) for name in rules])).alias("r"))
    results = found.select("run_date", "r.rule", "rows_checked", "r.failures",
                           F.when(F.col("r.failures") > 0, "fail").otherwise("pass").alias("status"))
    root = folder or run_folder(spark, "check_result_history")
    table = "checks_survey.response_rules"
    if folder is None:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    keep_results(results, table, root)
    return with_changes(spark.table(table)).select("run_date", "rule", "rows_checked", "failures", "status", "change")


CHECK_RESULT_HISTORY_SQL = """
WITH runs AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2024-01-08', DATE '2024-07-02', INTERVAL 7 DAY) t(d)),
rules AS (SELECT unnest(['nps_range', 'csat_range', 'ces_range', 'progress_range', 'status_set', 'created_not_null',
                         'end_after_start', 'finished_status']) AS rule),
judged AS (SELECT run_date, [
    nps_score NOT BETWEEN 0 AND 10, csat_score NOT BETWEEN 1 AND 5, ces_score NOT BETWEEN 1 AND 7,
    progress NOT BETWEEN 0 AND 100, status NOT IN ('Complete', 'Partial', 'Screened Out'), created_ts IS NULL,
    end_ts < start_ts, finished <> (status = 'Complete')] AS broken
  FROM survey_responses JOIN runs ON CAST(recorded_ts AS DATE) >= run_date - 7 AND CAST(recorded_ts AS DATE) < run_date),
counted AS (
  SELECT run_date, rule, (SELECT count(*) FROM judged j WHERE j.run_date = runs.run_date) AS rows_checked,
    (SELECT count(*) FROM judged j WHERE j.run_date = runs.run_date AND broken[list_position(['nps_range', 'csat_range',
       'ces_range', 'progress_range', 'status_set', 'created_not_null', 'end_after_start', 'finished_status'], rule)]) AS failures
  FROM runs, rules),
marked AS (SELECT *, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM counted)
SELECT *, CASE WHEN status = lag(status, 1, 'pass') OVER (PARTITION BY rule ORDER BY run_date) THEN 'unchanged'
               WHEN status = 'fail' THEN 'new_failure' ELSE 'fixed' END AS change
FROM marked
"""


def reconcile_scores_with_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores that differ between the flat response export and its twin file of answers, or stand in one of them only."""
    from layerline.operators.compare import compare_by_key

    key = ["response_id", "survey_id", "file_name", "question_id"]
    questions = latest_version(_raw(spark, data_dir, "survey_questions"), ["survey_id", "question_id"]).where(
        F.col("question_type").isin("nps", "csat", "ces")).select("survey_id", "question_id", "question_type")
    scores = F.create_map(*[x for t in ("nps", "csat", "ces") for x in (F.lit(t), F.col(f"{t}_score"))])
    flat = specs.read_raw(spark, data_dir, "survey_responses").select(*key[:3], scores.alias("scores")).join(
        questions, "survey_id").select(*key, F.element_at("scores", F.col("question_type")).cast("double").alias("score"))
    answers = specs.read_raw(spark, data_dir, "response_answers").join(questions, ["survey_id", "question_id"]).select(
        *key[:2], F.regexp_replace("file_name", r"_answers\.json\z", ".csv").alias("file_name"), "question_id",
        F.col("answer_number").alias("score"))
    found = compare_by_key(flat, answers, key).where("n_a > 0 AND NOT (a.score <=> b.score)").join(
        questions, ["survey_id", "question_id"])
    issue = F.when(F.col("a.score").isNull(), "only_in_answers").when(F.col("b.score").isNull(), "only_in_flat").otherwise("different")
    return found.select("response_id", "file_name", "question_id", "question_type", F.col("a.score").cast("int").alias("flat_score"),
                        F.col("b.score").alias("answer_number"), issue.alias("issue"))


RECONCILE_SCORES_WITH_ANSWERS_SQL = """
WITH q AS (SELECT * FROM survey_questions QUALIFY row_number() OVER (PARTITION BY survey_id, question_id
    ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC NULLS LAST) = 1),
f AS (SELECT DISTINCT r.response_id, r.survey_id, r.file_name, q.question_id, q.question_type,
        CASE q.question_type WHEN 'nps' THEN nps_score WHEN 'csat' THEN csat_score ELSE ces_score END AS flat_score
      FROM survey_responses r JOIN q USING (survey_id) WHERE q.question_type IN ('nps', 'csat', 'ces')),
a AS (SELECT DISTINCT response_id, survey_id, question_id, file_name, answer_number FROM response_answers)
SELECT f.response_id, f.file_name, f.question_id, f.question_type, f.flat_score, a.answer_number,
  CASE WHEN f.flat_score IS NULL THEN 'only_in_answers' WHEN a.answer_number IS NULL THEN 'only_in_flat' ELSE 'different' END AS issue
FROM f LEFT JOIN a ON a.response_id = f.response_id AND a.survey_id = f.survey_id AND a.question_id = f.question_id
  AND a.file_name = regexp_replace(f.file_name, '\\.csv$', '_answers.json')
WHERE f.flat_score IS DISTINCT FROM a.answer_number
"""


def quarantine_invalid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged responses into fit rows (loaded) and a quarantine with the rules each breaks."""
    from layerline.feedback.loads import PSA_COLUMN_DOCS, PSA_DESCRIPTION
    from layerline.operators.checks import failed_rules
    from layerline.plans.incremental import load_table
    from layerline.session import run_folder
    from layerline.sources.tables import VersionedTable, append_to_table

    from pyspark.sql import Observation

    responses = _raw(spark, data_dir, "survey_responses")
    root = run_folder(spark, "quarantine_invalid_responses")
    flagged_path = f"{root}/flagged"
    seen = Observation("quarantine_counts")
    rules = F.array_sort(failed_rules(response_value_rules()))
    responses.withColumn("_rules", rules).observe(
        seen,
        F.count(F.when(F.size("_rules") == 0, 1)).alias("fit_rows"),
        F.count(F.when(F.size("_rules") > 0, 1)).alias("unfit_rows"),
    ).write.parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    quarantine = flagged.where(F.size("_rules") > 0).select("response_id", "file_name", F.col("_rules").alias("rules"))
    fit = flagged.where(F.size("_rules") == 0).drop("_rules")
    for name in ("quarantine_survey.responses", "quarantine_survey.load_counts"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    append_to_table(quarantine, "quarantine_survey.responses", f"{root}/quarantine/responses")
    table = VersionedTable("psa_quarantine.responses", f"{root}/psa_quarantine/responses")
    table.drop_definition(spark)
    load_table(spark, fit, table, specs.RESPONSES, specs.FULL_REFRESH, full_refresh=True,
               description=PSA_DESCRIPTION, column_docs=PSA_COLUMN_DOCS)
    counts = seen.get
    append_to_table(
        spark.sql(f"SELECT 'survey_responses' AS table_name, CAST({counts['fit_rows']} AS BIGINT) AS fit_rows, "
                  f"CAST({counts['unfit_rows']} AS BIGINT) AS unfit_rows"),
        "quarantine_survey.load_counts", f"{root}/quarantine/load_counts")
    return spark.table("quarantine_survey.responses")

RECORD_CHECK_RESULTS_SQL = """
WITH c AS (
  SELECT 1 AS o, 'survey_responses' AS table_name, 'unique_response_id' AS check_name,
         (SELECT count(*) FROM (SELECT response_id FROM survey_responses GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 2, 'survey_responses', 'not_null_created_ts',
         (SELECT count(*) FROM survey_responses WHERE created_ts IS NULL)
  UNION ALL SELECT 3, 'survey_responses', 'nps_score_range',
         (SELECT count(*) FROM survey_responses WHERE nps_score < 0 OR nps_score > 10)
  UNION ALL SELECT 4, 'survey_responses', 'contact_exists',
         (SELECT count(*) FROM survey_responses r WHERE contact_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.contact_id = r.contact_id))
  UNION ALL SELECT 5, 'contacts', 'unique_contact_id',
         (SELECT count(*) FROM (SELECT contact_id FROM contacts GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 6, 'response_answers', 'question_exists',
         (SELECT count(*) FROM response_answers a WHERE NOT EXISTS (SELECT 1 FROM survey_questions q
            WHERE q.survey_id = a.survey_id AND q.question_id = a.question_id)))
SELECT 'chk_1' AS job_id, TIMESTAMP '2024-07-01 06:00:00' AS run_ts, table_name, check_name,
       CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status, CAST(failures AS BIGINT) AS failures
FROM c
"""

QUARANTINE_INVALID_RESPONSES_SQL = """
WITH r AS (SELECT response_id, file_name, list_sort(list_filter([
    CASE WHEN nps_score < 0 OR nps_score > 10 THEN 'nps_range' END,
    CASE WHEN csat_score < 1 OR csat_score > 5 THEN 'csat_range' END,
    CASE WHEN ces_score < 1 OR ces_score > 7 THEN 'ces_range' END,
    CASE WHEN progress < 0 OR progress > 100 THEN 'progress_range' END,
    CASE WHEN status NOT IN ('Complete', 'Partial', 'Screened Out') THEN 'status_set' END,
    CASE WHEN created_ts IS NULL THEN 'created_not_null' END,
    CASE WHEN end_ts < start_ts THEN 'end_after_start' END,
    CASE WHEN (finished AND status <> 'Complete') OR (NOT finished AND status = 'Complete') THEN 'finished_status' END
  ], lambda x: x IS NOT NULL)) AS rules FROM survey_responses)
SELECT * FROM r WHERE len(rules) > 0
"""
