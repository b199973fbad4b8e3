"""Load specifications and run contexts of the survey-platform tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.context import LoadSpec, RunContext
from layerline.sources.tables import scan_model

# Version order of every export: greatest modified_ts, then created_ts, then file_name.
VERSION_ORDER = ("modified_ts", "created_ts", "file_name")

RESPONSES = LoadSpec(
    key_cols=("response_id",),
    data_cols=("survey_id", "contact_id", "channel", "status", "progress",
               "nps_score", "csat_score", "comment", "file_name"),
    order_by=VERSION_ORDER,
)
RESPONSES_WITH_CES = RESPONSES.with_columns(
    data_cols=("survey_id", "contact_id", "channel", "status", "progress",
               "nps_score", "csat_score", "comment", "ces_score", "file_name"),
)
CONTACTS = LoadSpec(
    key_cols=("contact_id",),
    data_cols=("email", "first_name", "last_name", "segment", "opted_out", "file_name"),
    order_by=VERSION_ORDER,
)
QUESTIONS = LoadSpec(
    key_cols=("survey_id", "question_id"),
    data_cols=("question_type", "question_text", "scale_min", "scale_max", "file_name"),
    order_by=VERSION_ORDER,
)
ANSWERS = LoadSpec(
    key_cols=("response_id", "question_id"),
    data_cols=("survey_id", "answer_text", "answer_number", "file_name"),
    order_by=VERSION_ORDER,
    casts=(("answer_number", "decimal(18,2)"),),
)
DISTRIBUTIONS = LoadSpec(
    key_cols=("distribution_id",),
    data_cols=("survey_id", "contact_id", "channel", "delivery_status", "reminder_count", "file_name"),
    order_by=VERSION_ORDER,
)
SURVEYS = LoadSpec(
    key_cols=("survey_id",),
    data_cols=("survey_name", "status", "owner_team", "file_name"),
    order_by=VERSION_ORDER,
)
OFFLINE = LoadSpec(
    key_cols=("response_id",),
    data_cols=("survey_id", "kiosk_code", "store_code", "nps_score", "comment", "file_name"),
    order_by=("created_ts", "file_name"),
)


def utc(y: int, m: int, d: int, h: int = 0, mi: int = 0) -> _dt.datetime:
    return _dt.datetime(y, m, d, h, mi, tzinfo=_dt.timezone.utc)


# The two standard runs: a first load of everything stamped before April,
# then the first week of April as an incremental interval.
SNAPSHOT_CUTOFF = utc(2024, 4, 1)
LOAD_0 = RunContext(utc(2024, 4, 1, 6), "2024-03-25", "2024-04-01", "run_0", "loader_a")
LOAD_1 = RunContext(utc(2024, 4, 8, 6), "2024-04-01", "2024-04-08", "run_1", "loader_b")
FULL_REFRESH = RunContext(utc(2024, 7, 1, 6), "2024-01-01", "2024-07-01", "full_1", "loader_a")
SPAN_START = _dt.date(2024, 1, 1)
SPAN_END = _dt.date(2024, 7, 1)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of the survey platform."""
    return scan_model(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def stamped_before(df: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Rows whose ``modified_ts``, else ``created_ts``, is before ``cutoff``.

    The state of the source as a first load would have seen it.
    """
    return df.where(F.coalesce(F.col("modified_ts"), F.col("created_ts")) < F.lit(cutoff).cast("timestamp"))
