"""Jobs that keep the survey exports complete: late and reduced loads, history, coverage and delivery."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.context import RunContext
from layerline.feedback import specs
from layerline.operators.checks import check_period_coverage
from layerline.operators.monitors import monitor_columns, monitor_volume
from layerline.operators.projection import exclude_columns
from layerline.operators.versions import latest_version
from layerline.plans.backfill import backfill
from layerline.plans.incremental import load_table
from layerline.session import prepare, run_folder
from layerline.sources.tables import ChangeTable

LATE_RERUN = specs.utc(2024, 4, 9, 6)
VERSION_COLUMNS = ("email", "first_name", "last_name", "segment", "opted_out")


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return specs.read_raw(spark, data_dir, name)


def incremental_load_dropped_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two standard loads, the second without csat_score: the table keeps the column and its values."""
    source = _raw(spark, data_dir, "survey_responses")
    name = "responses_reduced"
    table = ChangeTable(f"psa_survey.{name}", f"{run_folder(spark, name)}/psa_survey/{name}")
    table.drop_definition(spark)
    load_table(spark, specs.stamped_before(source, specs.SNAPSHOT_CUTOFF), table, specs.RESPONSES, specs.LOAD_0)
    columns = table.read(spark).columns
    reduced = specs.RESPONSES.with_columns(data_cols=tuple(c for c in specs.RESPONSES.data_cols if c != "csat_score"))
    load_table(spark, exclude_columns(source, ["csat_score"]), table, reduced, specs.LOAD_1)
    return table.snapshot(spark).select(*columns)


def incremental_load_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two standard loads, the first from exports whose geo had two fields: the table's geo gains the others."""
    source = _raw(spark, data_dir, "survey_responses")
    name = "responses_nested"
    spec = specs.RESPONSES.with_columns(data_cols=("survey_id", "status", "tags", "geo", "file_name"))
    table = ChangeTable(f"psa_survey.{name}", f"{run_folder(spark, name)}/psa_survey/{name}")
    table.drop_definition(spark)
    older = source.withColumn("geo", F.when(F.col("geo").isNotNull(), F.struct("geo.country_code", "geo.region")))
    load_table(spark, specs.stamped_before(older, specs.SNAPSHOT_CUTOFF), table, spec, specs.LOAD_0)
    load_table(spark, source, table, spec, specs.LOAD_1)
    return table.snapshot(spark)


def incremental_load_responses_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two standard loads, each seeing only files landed by then, and a rerun of the days whose files came late."""
    landed = _raw(spark, data_dir, "response_files").select("file_name", "landed_ts")
    source = specs.read_raw(spark, data_dir, "survey_responses").join(landed, "file_name", "left")
    by = lambda run: source.where(F.coalesce(F.col("landed_ts") <= F.lit(run), F.lit(True)))
    root = run_folder(spark, "responses_late")
    table = ChangeTable("psa_survey.responses_late", f"{root}/psa_survey/responses_late")
    table.drop_definition(spark)
    load_table(spark, specs.stamped_before(by(specs.LOAD_0.run_ts), specs.SNAPSHOT_CUTOFF), table, specs.RESPONSES, specs.LOAD_0)
    load_table(spark, by(specs.LOAD_1.run_ts), table, specs.RESPONSES, specs.LOAD_1)
    day = F.to_date(F.coalesce("modified_ts", "created_ts"))
    covered = F.when(day < F.lit(specs.SNAPSHOT_CUTOFF.date()), F.lit(specs.LOAD_0.run_ts)).when(
        day < F.lit(_dt.date(2024, 4, 8)), F.lit(specs.LOAD_1.run_ts))
    days = by(LATE_RERUN).where(F.col("landed_ts") > covered).select(day.alias("day")).distinct().orderBy("day").collect()
    reruns = [RunContext(LATE_RERUN, str(d), str(d + _dt.timedelta(days=1)), f"late_{d:%Y%m%d}", "loader_r") for d, in days]
    if reruns:
        backfill(by(LATE_RERUN), table, specs.RESPONSES, reruns, f"{root}/_progress")
    return table.snapshot(spark)


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a contact with the period in which it was valid; repeats and stale replays add nothing."""
    stamp = F.coalesce("modified_ts", "created_ts")
    rows = _raw(spark, data_dir, "contacts").select("contact_id", stamp.alias("stamp"), "file_name", F.struct(*VERSION_COLUMNS).alias("version"))
    states = rows.groupBy("contact_id", "stamp").agg(F.max_by("version", "file_name").alias("version"))
    order = Window.partitionBy("contact_id").orderBy("stamp")
    before = states.withColumn("before", F.lag("version").over(order)).withColumn("n", F.row_number().over(order))
    starts = before.where((F.col("n") == 1) | ~F.col("version").eqNullSafe(F.col("before")))
    history = starts.select("contact_id", "version.*", F.col("stamp").alias("valid_from"), F.lead("stamp").over(order).alias("valid_to"))
    path = run_folder(spark, "contact_history")
    history.withColumn("is_current", F.col("valid_to").isNull()).write.parquet(path)
    return spark.read.parquet(path)


CONTACT_HISTORY_SQL = """
WITH s AS (SELECT *, coalesce(modified_ts, created_ts) AS stamp FROM contacts),
d AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY contact_id, stamp ORDER BY file_name DESC) = 1),
v AS (SELECT *, lag({'e': email, 'f': first_name, 'l': last_name, 's': segment, 'o': opted_out}) OVER w AS before,
      row_number() OVER w AS n FROM d WINDOW w AS (PARTITION BY contact_id ORDER BY stamp)),
c AS (SELECT * FROM v WHERE n = 1 OR before IS DISTINCT FROM
      {'e': email, 'f': first_name, 'l': last_name, 's': segment, 'o': opted_out})
SELECT contact_id, email, first_name, last_name, segment, opted_out, stamp AS valid_from, lead(stamp) OVER w AS valid_to,
       lead(stamp) OVER w IS NULL AS is_current FROM c WINDOW w AS (PARTITION BY contact_id ORDER BY stamp)
"""


def choice_shares_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each choice of every single- and multiple-choice question was picked, from current answers."""
    questions = latest_version(_raw(spark, data_dir, "survey_questions").select(
        "survey_id", "question_id", "question_type", "choices", "modified_ts", "created_ts", "file_name"),
        ["survey_id", "question_id"]).where(F.col("question_type").isin("single_choice", "multi_choice"))
    answers = latest_version(_raw(spark, data_dir, "response_answers").select(
        "response_id", "survey_id", "question_id", "answer_number", "selected_choices", "modified_ts", "created_ts", "file_name"),
        ["response_id", "question_id"])
    listed = questions.select("survey_id", "question_id", "question_type", F.size("choices").alias("n"))
    picked = F.when(F.col("question_type") == "single_choice", F.array(F.col("answer_number"))).otherwise(
        F.array_distinct(F.col("selected_choices").cast("array<double>")))
    valid = answers.join(listed, ["survey_id", "question_id"]).select(
        "survey_id", "question_id", F.filter(picked, lambda x: (x >= 1) & (x <= F.col("n")) & (x == F.floor(x))).alias("picked")
    ).where(F.size("picked") > 0)
    # One pass: number 0 counts the answers, the others their picks.
    counts = valid.select("survey_id", "question_id", F.explode(
        F.concat(F.array(F.lit(0)), F.col("picked").cast("array<int>"))).alias("choice_number")).groupBy("survey_id", "question_id", "choice_number").agg(F.count(F.lit(1)).alias("picks"))
    answered = counts.where("choice_number = 0").select("survey_id", "question_id", F.col("picks").alias("answered"))
    choices = questions.select("survey_id", "question_id", F.posexplode("choices").alias("at", "choice")).withColumn(
        "choice_number", F.col("at") + 1)
    out = choices.join(counts, ["survey_id", "question_id", "choice_number"], "left").join(
        answered, ["survey_id", "question_id"], "left").fillna(0, ["picks", "answered"])
    return out.select("survey_id", "question_id", "choice_number", "choice", "picks", "answered",
                      F.when(F.col("answered") > 0, F.col("picks") / F.col("answered")).alias("share"))


CHOICE_SHARES_BY_QUESTION_SQL = """
WITH q AS (SELECT * FROM survey_questions QUALIFY row_number() OVER (PARTITION BY survey_id, question_id
           ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC) = 1),
a AS (SELECT * FROM response_answers QUALIFY row_number() OVER (PARTITION BY response_id, question_id
      ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC) = 1),
c AS (SELECT survey_id, question_id, question_type, unnest(range(1, len(choices) + 1)) AS n, unnest(choices) AS choice
      FROM q WHERE question_type IN ('single_choice', 'multi_choice')),
p AS (SELECT c.survey_id, c.question_id, c.n, a.response_id FROM c JOIN a USING (survey_id, question_id)
      WHERE CASE question_type WHEN 'single_choice' THEN answer_number = c.n ELSE list_contains(selected_choices, c.n) END),
t AS (SELECT survey_id, question_id, count(DISTINCT response_id) AS answered FROM p GROUP BY ALL),
k AS (SELECT survey_id, question_id, n, count(*) AS picks FROM p GROUP BY ALL)
SELECT c.survey_id, c.question_id, c.n, c.choice, coalesce(picks, 0), coalesce(answered, 0), coalesce(picks, 0) / answered
FROM c LEFT JOIN k USING (survey_id, question_id, n) LEFT JOIN t USING (survey_id, question_id)
"""


def check_missing_export_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks, from Monday on, in which a feed exported no file for one of its surveys."""
    files = _raw(spark, data_dir, "response_files")
    return check_period_coverage(files, "export_ts", "2024-01-08", "2024-07-01", files, ("feed_id", "survey_id"), "week_start", "week")


CHECK_MISSING_EXPORT_WEEKS_SQL = """
SELECT feed_id, survey_id, w::DATE FROM (SELECT DISTINCT feed_id, survey_id FROM response_files),
       range(DATE '2024-01-08', DATE '2024-07-02', INTERVAL 7 DAY) r(w)
EXCEPT SELECT feed_id, survey_id, date_trunc('week', export_ts)::DATE FROM response_files
"""


def _sends(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("distribution_id", "channel", "sent_ts", "delivery_status", "modified_ts", "created_ts", "file_name")
    return latest_version(_raw(spark, data_dir, "distributions").select(*columns), "distribution_id")


def monitor_distribution_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of bounced and of failed sends, each against its 14 days before."""
    share = lambda status: F.avg(F.coalesce(F.col("delivery_status") == status, F.lit(False)).cast("int"))
    return monitor_columns(_sends(spark, data_dir), "sent_ts", {(s, "share"): share(s) for s in ("bounced", "failed")})


def monitor_send_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends per channel and hour, empty hours included, each against its 14 days before."""
    return monitor_volume(_sends(spark, data_dir), "sent_ts", "2024-01-01", "2024-06-30", F.col("channel"), n=336, grain="hour")


MONITOR_SEND_VOLUME_BY_HOUR_SQL = """
WITH s AS (SELECT * FROM distributions QUALIFY row_number() OVER (PARTITION BY distribution_id
           ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC) = 1),
g AS (SELECT h, channel FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) r(h), (SELECT DISTINCT channel FROM s)),
v AS (SELECT g.h, g.channel, count(distribution_id)::DOUBLE AS value FROM g LEFT JOIN s ON s.channel IS NOT DISTINCT FROM g.channel
      AND date_trunc('hour', s.sent_ts AT TIME ZONE 'UTC') = g.h GROUP BY ALL),
b AS (SELECT *, count(*) OVER w AS n, avg(value) OVER w AS m, stddev_samp(value) OVER w AS d, min(value) OVER w AS lo, max(value) OVER w AS hi
      FROM v WINDOW w AS (PARTITION BY channel ORDER BY h ROWS BETWEEN 336 PRECEDING AND 1 PRECEDING))
SELECT h, channel, 'row_count', value, CASE WHEN n >= 2 THEN m END, CASE WHEN n >= 2 THEN CASE WHEN lo = hi THEN 0 ELSE d END END,
       CASE WHEN n >= 2 AND lo < hi THEN (value - m) / d END,
       CASE WHEN n < 2 THEN false WHEN lo = hi THEN value <> lo ELSE abs((value - m) / d) > 3 END FROM b
"""
