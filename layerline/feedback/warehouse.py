"""Warehouse tables of the survey platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.feedback import specs
from layerline.operators.summaries import by_period, daily_summaries
from layerline.operators.versions import latest_version
from layerline.session import prepare, run_folder
from layerline.sources.bucketed import write_bucketed
from layerline.sources.tables import VersionedTable


def answer_fact(answers: DataFrame, responses: DataFrame, questions: DataFrame, surveys: DataFrame) -> DataFrame:
    """Every answer with its question, the catalog's labels of the choices it picked, its survey and its response."""
    number = F.when(F.col("answer_number") == F.floor("answer_number"), F.col("answer_number").cast("int"))
    picked = F.when(F.col("question_type") == "single_choice", F.array(number)).when(
        F.col("question_type") == "multi_choice", F.col("selected_choices"))
    inside = F.filter(picked, lambda i: i.between(1, F.size("choices")))
    labels = F.when(F.size(inside) > 0, F.transform(inside, lambda i: F.get("choices", i - 1)))
    joined = answers.join(responses.select("response_id", "status", "recorded_ts"), "response_id", "left").join(
        questions.select("survey_id", "question_id", "question_type", "question_text", "choices"),
        ["survey_id", "question_id"], "left").join(surveys.select("survey_id", "brand"), "survey_id", "left")
    return joined.select("response_id", "question_id", "survey_id", "brand", "question_type", "question_text",
                         "answer_number", labels.alias("labels"), "status", "recorded_ts")


def answer_fact_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of all current answers, written in the warehouse layer.

    Current answers and responses, the two largest tables, are kept in
    buckets of their response, so that the fact is joined without an exchange.
    """
    prepare(spark)
    root = run_folder(spark, "answer_fact_with_labels")
    raw = lambda name: specs.read_raw(spark, data_dir, name)
    answers = latest_version(raw("response_answers").select(
        "response_id", "question_id", "survey_id", "answer_number", "selected_choices", "modified_ts", "created_ts", "file_name"),
        ["response_id", "question_id"])
    responses = latest_version(raw("survey_responses").select(
        "response_id", "status", "recorded_ts", "modified_ts", "created_ts", "file_name"), "response_id")
    fact = answer_fact(write_bucketed(answers, "dwh_survey.current_answers", f"{root}/current_answers", "response_id"),
                       write_bucketed(responses, "dwh_survey.current_responses", f"{root}/current_responses", "response_id"),
                       latest_version(raw("survey_questions"), ["survey_id", "question_id"]), raw("surveys"))
    table = VersionedTable("dwh_survey.answer_fact", f"{root}/answer_fact")
    table.drop_definition(spark)
    table.publish(fact, "first", "Current answers with question, labels, survey and response")
    return table.snapshot(spark)


ANSWER_FACT_WITH_LABELS_SQL = """
WITH a AS (SELECT * FROM response_answers QUALIFY row_number() OVER (PARTITION BY response_id, question_id
    ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC NULLS LAST) = 1),
q AS (SELECT * FROM survey_questions QUALIFY row_number() OVER (PARTITION BY survey_id, question_id
    ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC NULLS LAST) = 1),
r AS (SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id
    ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, file_name DESC NULLS LAST) = 1),
p AS (SELECT a.response_id, a.question_id, a.survey_id, s.brand, q.question_type, q.question_text, a.answer_number,
        CASE q.question_type WHEN 'single_choice' THEN [a.answer_number] WHEN 'multi_choice' THEN a.selected_choices END AS picks,
        q.choices, r.status, r.recorded_ts
      FROM a LEFT JOIN q USING (survey_id, question_id) LEFT JOIN surveys s USING (survey_id) LEFT JOIN r USING (response_id))
SELECT response_id, question_id, survey_id, brand, question_type, question_text, answer_number,
  nullif(list_transform(list_filter(picks, lambda i: i >= 1 AND i <= len(choices) AND i = floor(i)), lambda i: choices[CAST(i AS INT)]), []) AS labels,
  status, recorded_ts
FROM p
"""


def respondent_summaries_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents and typical response time per survey and week, month or quarter, from stored daily summaries."""
    prepare(spark)
    root = run_folder(spark, "respondent_summaries_by_period")
    responses = latest_version(specs.read_raw(spark, data_dir, "survey_responses").select(
        "response_id", "survey_id", "contact_id", "recorded_ts", "duration_seconds", "modified_ts", "created_ts", "file_name"), "response_id")
    taken = responses.withColumn("seconds", F.when(F.col("duration_seconds") > 0, F.col("duration_seconds")))
    table = VersionedTable("dwh_survey.daily_summaries", f"{root}/daily_summaries")
    table.drop_definition(spark)
    table.publish(daily_summaries(taken, ["survey_id"], "recorded_ts", "contact_id", "seconds"), "first",
                  "Respondents and response times per survey and day, as sketches that can be merged")
    return by_period(table.snapshot(spark), ["survey_id"]).select(
        "survey_id", "period_type", "period_start", F.col("n").alias("responses"), F.col("distinct").alias("respondents"),
        F.col("median").alias("median_seconds"))
