"""Runs over several tables, results kept between runs, and comparison by key."""

import datetime as dt

from pyspark.sql import functions as F

from layerline.feedback.loads import incremental_load_all_tables
from layerline.feedback.monitoring import detect_schema_changes
from layerline.feedback.quality import check_result_history, record_check_results
from layerline.feedback.reports import reconcile_export_manifest
from layerline.operators.checks import check_tables_equal
from layerline.operators.compare import compare_by_key
from layerline.plans.project import TableLoad, load_tables
from layerline.session import run_folder
from layerline.sources.tables import ChangeTable, replace_in_table
from tests.test_incremental import RUN0, RUN1
from tests.test_incremental import SPEC as spec
from tests.test_table_changes import _rows


def test_failed_load_stays_with_its_table(spark):
    root = run_folder(spark, "test-project")
    first = _rows(spark, ("1", "x", 2), ("2", "y", 2))
    second = _rows(spark, ("1", "new", 2), ("2", "y", 2), ("3", "z", 2))

    def source(fails_at, ctx):
        if ctx == fails_at:
            return first.withColumn("v", F.raise_error(F.lit("no export")))
        return first if ctx == RUN0 else second

    loads = []
    for name, fails_at in (("good", None), ("late", RUN1), ("bad", RUN0)):
        table = ChangeTable(f"test_project.{name}", f"{root}/{name}")
        table.drop_definition(spark)
        loads.append(TableLoad(name, table, spec, lambda ctx, f=fails_at: source(f, ctx)))
    found = load_tables(spark, loads, [RUN0, RUN1], "test_project.summary", root).collect()
    counts = {(r["table_name"], r["job_id"]): tuple(r)[2:7] for r in found}
    assert counts == {("good", RUN0.job_id): (2, 2, 0, 0, 2), ("good", RUN1.job_id): (3, 1, 1, 1, 3),
                      ("late", RUN0.job_id): (2, 2, 0, 0, 2), ("late", RUN1.job_id): (None,) * 5,
                      ("bad", RUN0.job_id): (None,) * 5}
    assert {r["table_name"] for r in found if r["error"]} == {"late", "bad"}
    assert loads[1].table.read(spark).count() == 2 and not loads[2].table.exists(spark)
    assert spark.table("test_project.summary").count() == 5


def test_all_tables_agree_with_their_own_loads(spark, sf001):
    from layerline.feedback.loads import incremental_load_contacts, incremental_load_responses

    found = {(r["table_name"], r["job_id"]): r for r in incremental_load_all_tables(spark, sf001).collect()}
    assert len(found) == 12
    for (table, job), r in found.items():
        before = found[table, "run_0"]["table_rows"] if job == "run_1" else 0
        assert r["table_rows"] == before + r["inserted"]
    for table, single in (("survey_responses", incremental_load_responses), ("contacts", incremental_load_contacts)):
        rows = single(spark, sf001)
        assert rows.count() == found[table, "run_1"]["table_rows"]
        assert rows.where("job_id = 'run_1'").count() == found[table, "run_1"]["inserted"] + found[table, "run_1"]["updated"]


def test_repeated_check_run_replaces_its_results(spark, sf001):
    folder = run_folder(spark, "test-history")
    spark.sql("DROP TABLE IF EXISTS checks_survey.response_rules")
    whole = sorted(map(tuple, check_result_history(spark, sf001).collect()))
    spark.sql("DROP TABLE IF EXISTS checks_survey.response_rules")
    check_result_history(spark, sf001, folder, last="2024-03-04")
    check_result_history(spark, sf001, folder, first="2024-02-05", last="2024-02-12")
    assert sorted(map(tuple, check_result_history(spark, sf001, folder, first="2024-03-04").collect())) == whole
    assert len(whole) == 26 * 8 and whole[0][0] == dt.date(2024, 1, 8)


def test_comparison_by_key_names_differing_columns(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (2, "x", None), (3, "x", 1.0), (None, "n", 1.0), (5, "r", 1.0), (5, "s", 1.0)],
                              "k int, t string, v double")
    b = spark.createDataFrame([(1, "x", 1.0, 0), (2, "y", 2.0, 0), (4, "x", 1.0, 0), (None, "n", None, 0), (5, "s", 1.0, 0)],
                              "k int, t string, v double, other int")
    found = {r["k"]: (r["n_a"], r["n_b"], r["differing"]) for r in compare_by_key(a, b, ["k"]).collect()}
    assert found == {2: (1, 1, ["t", "v"]), 3: (1, 0, []), 4: (0, 1, []), None: (1, 1, ["v"]), 5: (2, 1, [])}


def test_tables_are_compared_in_one_pass_with_repeats(spark):
    df = lambda *rows: spark.createDataFrame([(r,) for r in rows], "v int")
    found = check_tables_equal(df(1, 1, 1, 2, None), df(1, 2, 2, None, None, 3))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["v"] or 0, r["side"]) for r in found.collect()) == [
        (0, "b_only"), (1, "a_only"), (1, "a_only"), (2, "b_only"), (3, "b_only")]


def test_next_run_compares_with_the_schema_seen_before(spark, sf001):
    folder = run_folder(spark, "test-schema")
    assert detect_schema_changes(spark, sf001, folder).count() > 0
    assert detect_schema_changes(spark, sf001, folder).count() == 0


def test_files_with_manifest_issues_are_not_loaded(spark, sf001):
    issues = {r["file_name"] for r in reconcile_export_manifest(spark, sf001).collect()}
    loaded = {r["file_name"] for r in spark.table("psa_survey.responses_reconciled").select("file_name").distinct().collect()}
    assert issues and loaded and not issues & loaded


def test_check_results_of_other_jobs_stay(spark, sf001):
    first = record_check_results(spark, sf001).count()
    job = "SELECT 'other' AS job_id, run_ts, table_name, check_name, status, failures FROM checks_survey.check_results WHERE job_id = 'chk_1'"
    replace_in_table(spark.sql(job), "checks_survey.check_results", run_folder(spark, "test-results"), "job_id", "other")
    assert record_check_results(spark, sf001).count() == first
    assert spark.table("checks_survey.check_results").where("job_id = 'other'").count() == first
