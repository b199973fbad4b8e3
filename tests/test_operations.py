"""Late and reduced loads against what the tables say must come out."""

from pyspark.sql import functions as F

from layerline.feedback import loads, operations, specs
from layerline.operators.projection import exclude_columns
from layerline.sources.tables import scan_model, staging_view


def test_late_rows_reach_the_table(spark, sf001):
    state = operations.incremental_load_responses_late_rows(spark, sf001)
    assert state.count() == state.select("response_id").distinct().count()
    landed = specs.read_raw(spark, sf001, "response_files").select("file_name", "landed_ts")
    stamp = F.coalesce("modified_ts", "created_ts")
    late = specs.read_raw(spark, sf001, "survey_responses").join(landed, "file_name").where(
        (stamp < "2024-04-01") & (F.col("landed_ts") > "2024-04-01 06:00") & (F.col("landed_ts") <= "2024-04-09 06:00"))
    assert late.count() > 0
    assert late.join(state, "response_id", "left_anti").count() == 0


def test_lost_column_keeps_stored_scores(spark, sf001):
    reduced = operations.incremental_load_dropped_column(spark, sf001)
    full = loads.incremental_load_responses(spark, sf001)
    assert reduced.columns == full.columns and reduced.count() == full.count()
    assert reduced.where("job_id = 'run_1' and created_by = 'loader_b' and csat_score is not null").count() == 0
    same = full.where("job_id = 'run_0'").select("response_id", "csat_score")
    assert same.exceptAll(reduced.select("response_id", "csat_score")).count() == 0


def test_models_are_read_by_path_or_by_name(spark, sf001):
    by_path = scan_model(spark, f"{sf001}/surveys.parquet")
    staging_view(by_path, "stg_surveys_by_name")
    by_name = scan_model(spark, "stg_surveys_by_name")
    assert by_name.schema == by_path.schema and by_name.exceptAll(by_path).count() == 0 < by_name.count() == by_path.count()
    kept = exclude_columns(by_path, [by_path.columns[1], "no_such_column"])
    assert kept.columns == [by_path.columns[0], *by_path.columns[2:]]
