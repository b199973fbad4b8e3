"""Each job against its reference SQL (DuckDB over the same Parquet tables)."""

import importlib

import pytest

from tests import oracle

CASES = [
    ("loads", "incremental_load_responses", "reference_sql", "RESPONSES_AFTER_TWO_LOADS_SQL"),
    ("loads", "incremental_load_contacts", "reference_sql", "CONTACTS_AFTER_TWO_LOADS_SQL"),
    ("loads", "incremental_load_questions", "reference_sql", "QUESTIONS_AFTER_TWO_LOADS_SQL"),
    ("loads", "incremental_load_answers", "reference_sql", "ANSWERS_AFTER_TWO_LOADS_SQL"),
    ("loads", "incremental_load_distributions", "reference_sql", "DISTRIBUTIONS_AFTER_TWO_LOADS_SQL"),
    ("loads", "incremental_load_surveys", "reference_sql", "SURVEYS_AFTER_TWO_LOADS_SQL"),
    ("loads", "rerun_responses_no_change", "reference_sql", "RESPONSES_AFTER_TWO_LOADS_SQL"),
    ("loads", "initial_load_responses", "reference_sql", "RESPONSES_FULL_REFRESH_SQL"),
    ("loads", "compute_row_hashes", "reference_sql", "RESPONSE_ROW_HASHES_SQL"),
    ("loads", "response_change_set", "reference_sql", "RESPONSE_CHANGE_SET_SQL"),
    ("loads", "new_response_records", "reference_sql", "NEW_RESPONSE_RECORDS_SQL"),
    ("loads", "changed_response_records", "reference_sql", "CHANGED_RESPONSE_RECORDS_SQL"),
    ("loads", "schema_evolution_responses", "reference_sql", "SCHEMA_EVOLUTION_RESPONSES_SQL"),
    ("loads", "load_offline_responses", "reference_sql", "LOAD_OFFLINE_RESPONSES_SQL"),
    ("loads", "full_refresh_contacts", "reference_sql", "FULL_REFRESH_CONTACTS_SQL"),
    ("loads", "replay_stale_contact_export", "reference_sql", "REPLAY_STALE_CONTACT_EXPORT_SQL"),
    ("quality", "check_psa_equals_source", "reference_sql", "CHECK_PSA_EQUALS_SOURCE_SQL"),
    ("quality", "record_check_results", "quality", "RECORD_CHECK_RESULTS_SQL"),
    ("quality", "quarantine_invalid_responses", "quality", "QUARANTINE_INVALID_RESPONSES_SQL"),
    ("reports", "duplicate_export_rows_report", "reports", "DUPLICATE_EXPORT_ROWS_REPORT_SQL"),
    ("monitoring", "monitor_response_columns", "monitoring", "MONITOR_RESPONSE_COLUMNS_SQL"),
] + [
    ("quality", name, "quality", name.upper() + "_SQL") for name in [
        "check_unique_response_ids", "check_unique_answer_keys", "check_response_contacts",
        "check_answer_questions", "check_response_surveys", "check_export_sequence_gaps",
        "check_overlapping_responses", "check_contact_version_order", "check_response_values",
        "check_answer_scale_ranges", "check_contact_strings", "check_comment_strings", "check_export_shape",
        "check_survey_aggregates", "check_duration_outliers", "check_missing_response_days", "check_result_history", "reconcile_scores_with_answers"]
] + [
    ("reports", name, "reports", name.upper() + "_SQL") for name in [
        "dedupe_response_exports", "dedupe_contact_versions", "union_response_sources",
        "late_rows_missed_by_intervals", "pivot_channel_counts", "pivot_answers_wide",
        "unpivot_response_scores", "response_day_spine", "nps_by_survey_month", "nps_all_sources_by_month",
        "response_rate_by_distribution", "completion_funnel_by_channel", "response_fact_with_contact",
        "reconcile_export_manifest"]
] + [
    ("monitoring", name, "monitoring", name.upper() + "_SQL") for name in [
        "monitor_response_volume", "monitor_volume_by_channel", "monitor_volume_by_survey",
        "monitor_response_freshness", "monitor_landing_lag_by_feed", "monitor_contact_columns_by_month", "detect_schema_changes"]
] + [
    ("operations", name, "operations", name.upper() + "_SQL") for name in [
        "contact_history", "choice_shares_by_question", "check_missing_export_weeks", "monitor_send_volume_by_hour"]
]


@pytest.mark.parametrize("module,fn,sql_module,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, module, fn, sql_module, sql_name):
    job = getattr(importlib.import_module(f"layerline.feedback.{module}"), fn)
    sql = getattr(importlib.import_module(f"layerline.feedback.{sql_module}"), sql_name)
    oracle.assert_same(job(spark, sf001), oracle.duck(sf001), sql)
