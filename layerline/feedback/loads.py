"""Persistent-staging loads of the survey exports.

The standard scenario loads a first snapshot (everything stamped before
2024-04-01) and then the interval 2024-04-01 .. 2024-04-08 incrementally.
Tables live in catalog namespaces per layer, with versioned storage under
the shared checkpoint folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.context import LoadSpec, RunContext
from layerline.feedback import specs
from layerline.operators.changes import KEY, changed_records, new_records
from layerline.operators.versions import earliest
from layerline.plans.backfill import backfill, completed_intervals, daily_contexts, monthly_contexts
from layerline.plans.incremental import (
    align_to_target,
    change_set,
    initial_load,
    load_table,
    output_columns,
    prepare_batch,
    public_change_set,
)
from layerline.plans.layered import layered_load
from layerline.plans.project import TableLoad, load_tables
from layerline.session import prepare, run_folder
from layerline.sources.tables import ChangeTable, VersionedTable, describe_columns, staging_view

PSA_DESCRIPTION = "Persistent staging of survey responses"
PSA_COLUMN_DOCS = {
    "response_id": "Survey platform response id",
    "tech_key_hash": "MD5 of the business key",
    "created_ts": "First load time",
    "modified_ts": "Last load time that changed the payload",
}


def _table(spark: SparkSession, job: str, namespace: str, name: str, root: str | None = None,
           kind: type[VersionedTable] = ChangeTable) -> VersionedTable:
    """A fresh table for one job run (an earlier definition of the name is dropped).

    Persistent tables only gain the rows a run inserts or updates.
    """
    root = root or run_folder(spark, job)
    table = kind(f"{namespace}.{name}", f"{root}/{namespace}/{name}")
    table.drop_definition(spark)
    return table


def two_loads(spark: SparkSession, source: DataFrame, table: VersionedTable, spec: LoadSpec,
              spec_1: LoadSpec | None = None) -> None:
    """The standard scenario: first load of the pre-April snapshot, then the first April week."""
    load_table(spark, specs.stamped_before(source, specs.SNAPSHOT_CUTOFF), table, spec, specs.LOAD_0)
    load_table(spark, source, table, spec_1 or spec, specs.LOAD_1)


def _two_load_job(spark: SparkSession, data_dir: str, raw: str, spec: LoadSpec, job: str) -> DataFrame:
    prepare(spark)
    table = _table(spark, job, "psa_survey", raw)
    two_loads(spark, specs.read_raw(spark, data_dir, raw), table, spec)
    return table.snapshot(spark)


def incremental_load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two hash-based incremental upserts of survey responses; the state after the second."""
    return _two_load_job(spark, data_dir, "survey_responses", specs.RESPONSES, "incremental_load_responses")


def incremental_load_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact directory versions upserted into the persistent contacts table."""
    return _two_load_job(spark, data_dir, "contacts", specs.CONTACTS, "incremental_load_contacts")


def incremental_load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question catalog upserted on the two-column key (survey_id, question_id)."""
    return _two_load_job(spark, data_dir, "survey_questions", specs.QUESTIONS, "incremental_load_questions")


def incremental_load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-format answers, the largest table, upserted on (response_id, question_id)."""
    return _two_load_job(spark, data_dir, "response_answers", specs.ANSWERS, "incremental_load_answers")


def incremental_load_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey sends, whose later exports change the delivery status."""
    return _two_load_job(spark, data_dir, "distributions", specs.DISTRIBUTIONS, "incremental_load_distributions")


def incremental_load_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey catalog snapshot upserted on survey_id."""
    return _two_load_job(spark, data_dir, "surveys", specs.SURVEYS, "incremental_load_surveys")


def initial_load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the persistent response table from every source row."""
    prepare(spark)
    table = _table(spark, "initial_load_responses", "psa_survey", "responses_full", kind=VersionedTable)
    load_table(spark, specs.read_raw(spark, data_dir, "survey_responses"), table, specs.RESPONSES,
               specs.FULL_REFRESH, full_refresh=True, description=PSA_DESCRIPTION, column_docs=PSA_COLUMN_DOCS)
    return table.snapshot(spark)


def load_offline_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of kiosk and paper responses, one row per response."""
    prepare(spark)
    table = _table(spark, "load_offline_responses", "psa_survey", "offline_responses", kind=VersionedTable)
    ctx = specs.RunContext(specs.utc(2024, 7, 1, 6), "2024-01-01", "2024-07-01", "offline_1", "loader_k")
    load_table(spark, specs.read_raw(spark, data_dir, "offline_responses"), table, specs.OFFLINE, ctx,
               full_refresh=True)
    return table.snapshot(spark)


def rerun_responses_no_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads 0 and 1, then load 1 again under another job: the state must not move."""
    prepare(spark)
    table = _table(spark, "rerun_responses_no_change", "psa_survey", "responses_rerun")
    source = specs.read_raw(spark, data_dir, "survey_responses")
    two_loads(spark, source, table, specs.RESPONSES)
    rerun = specs.LOAD_1.with_run(run_ts=specs.utc(2024, 4, 8, 7), job_id="run_1b", actor="loader_c")
    load_table(spark, source, table, specs.RESPONSES, rerun)
    return table.snapshot(spark)


def full_refresh_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental loads of contacts, then a full refresh that restarts every stamp."""
    prepare(spark)
    table = _table(spark, "full_refresh_contacts", "psa_survey", "contacts_refresh")
    source = specs.read_raw(spark, data_dir, "contacts")
    two_loads(spark, source, table, specs.CONTACTS)
    ctx = specs.FULL_REFRESH.with_run(actor="loader_c")
    load_table(spark, source, table, specs.CONTACTS, ctx, full_refresh=True)
    return table.snapshot(spark)


def schema_evolution_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 1 adds ces_score to the tracked columns; the table gains it as a column."""
    prepare(spark)
    table = _table(spark, "schema_evolution_responses", "psa_survey", "responses_evolving", kind=VersionedTable)
    two_loads(spark, specs.read_raw(spark, data_dir, "survey_responses"), table,
              specs.RESPONSES, specs.RESPONSES_WITH_CES)
    return table.snapshot(spark)


def replay_stale_contact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloading each contact's earliest row after the current ones: the upsert has no recency test."""
    prepare(spark)
    table = _table(spark, "replay_stale_contact_export", "psa_survey", "contacts_replay")
    source = specs.read_raw(spark, data_dir, "contacts")
    load_table(spark, source, table, specs.CONTACTS, specs.FULL_REFRESH, full_refresh=True)
    oldest = earliest(source, ["contact_id"], specs.VERSION_ORDER)
    ctx = RunContext(specs.utc(2024, 7, 2, 6), "2024-01-01", "2024-07-01", "replay_1", "loader_r")
    load_table(spark, oldest, table, specs.CONTACTS, ctx)
    return table.snapshot(spark)


def _batch_and_target(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Load 1's prepared batch and the stored state after load 0."""
    prepare(spark)
    table = _table(spark, job, "psa_survey", "responses_load0", kind=VersionedTable)
    source = specs.read_raw(spark, data_dir, "survey_responses")
    load_table(spark, specs.stamped_before(source, specs.SNAPSHOT_CUTOFF), table, specs.RESPONSES, specs.LOAD_0)
    target = table.read(spark)
    batch = prepare_batch(source, specs.RESPONSES, specs.LOAD_1, filtered=True)
    batch, target, _ = align_to_target(batch, target, specs.RESPONSES)
    return batch, target


def response_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows load 1 writes, with resolved stamps and change_type, before the merge."""
    batch, target = _batch_and_target(spark, data_dir, "response_change_set")
    changes = change_set(batch, target, specs.RESPONSES)
    cols = output_columns(specs.RESPONSES) + ["change_type"]
    return public_change_set(changes, specs.RESPONSES).select(*cols)


def new_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch responses whose key hash the target has never seen."""
    batch, target = _batch_and_target(spark, data_dir, "new_response_records")
    return new_records(batch, target).select("response_id", "survey_id", "file_name", KEY)


def changed_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch responses stored with a different tracked payload hash."""
    batch, target = _batch_and_target(spark, data_dir, "changed_response_records")
    return changed_records(batch, target, specs.RESPONSES).select(
        "response_id",
        KEY,
        "stored_hash",
        F.col("data_hash").alias("batch_hash"),
        "stored_file_name",
        F.col("file_name").alias("batch_file_name"),
    )


def compute_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and payload hashes of every response export row (repeats kept)."""
    from layerline.functions.hashing import data_hash, surrogate_key

    prepare(spark)
    df = specs.read_raw(spark, data_dir, "survey_responses")
    return df.select(
        "response_id",
        "file_name",
        surrogate_key(specs.RESPONSES.key_cols).alias(KEY),
        data_hash(specs.RESPONSES.data_cols).alias("data_hash"),
    )


def _backfilled(spark: SparkSession, data_dir: str, raw: str, name: str, spec: LoadSpec, contexts: list[RunContext],
                folder: str | None) -> ChangeTable:
    """The table under ``folder`` after a backfill: as an earlier call left it, or new and empty, then all intervals."""
    prepare(spark)
    root = folder or run_folder(spark, f"backfill_{name}")
    source = specs.read_raw(spark, data_dir, raw)
    table = ChangeTable(f"psa_backfill.{name}", f"{root}/psa_backfill/{name}")
    if not (table.location(spark) or "").removeprefix("file:").startswith(table.root.removeprefix("file://")):
        table.drop_definition(spark)
        table.create_empty(spark, initial_load(source.limit(0), spec, contexts[0]).schema)
    backfill(source, table, spec, contexts, f"{root}/_progress")
    return table


def _response_days(spark: SparkSession, data_dir: str, folder: str | None) -> ChangeTable:
    return _backfilled(spark, data_dir, "survey_responses", "responses_daily", specs.RESPONSES,
                       daily_contexts(specs.SPAN_START, specs.SPAN_END, "bf_", "backfill"), folder)


def backfill_response_days(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Daily intervals over the whole span, in order.

    A call with the ``folder`` of one that was stopped goes on at the first
    interval not completed.
    """
    return _response_days(spark, data_dir, folder).snapshot(spark)


def backfill_response_days_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """What each daily interval of the response backfill read, inserted, updated and left alone."""
    log = completed_intervals(spark, _response_days(spark, data_dir, folder))
    return log.select(F.to_date("interval_start").alias("day"), "selected_rows", "inserted", "updated", "unchanged",
                      "table_rows", "seconds")


def backfill_contact_months(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Monthly intervals January to June, each applied to the previous month's state; ``folder`` as for days."""
    return _backfilled(spark, data_dir, "contacts", "contacts_monthly", specs.CONTACTS,
                       monthly_contexts(specs.SPAN_START, specs.SPAN_END, "bm_", "backfill"), folder).snapshot(spark)


def layered_response_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view, persistent staging, warehouse: each layer filters on the stamps of the one before."""
    prepare(spark)
    root = run_folder(spark, "layered_response_load")
    raw = specs.read_raw(spark, data_dir, "survey_responses")
    staged = staging_view(raw, "stg_survey_responses")
    psa = _table(spark, "layered_response_load", "psa_layered", "responses", root)
    dwh = _table(spark, "layered_response_load", "dwh_layered", "responses", root)
    dwh_0 = RunContext(specs.utc(2024, 4, 1, 7), "2024-03-25", "2024-04-01", "dwh_0", "loader_dwh")
    dwh_1 = RunContext(specs.utc(2024, 4, 8, 7), "2024-04-08", "2024-04-09", "dwh_1", "loader_dwh")
    layered_load(
        spark,
        [
            (specs.stamped_before(staged, specs.SNAPSHOT_CUTOFF), specs.LOAD_0, dwh_0),
            (staged, specs.LOAD_1, dwh_1),
        ],
        [(psa, specs.RESPONSES), (dwh, specs.RESPONSES)],
    )
    return dwh.snapshot(spark)


def documented_psa_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistent response tables written with descriptions; the catalog read back.

    The full refresh is written as ``psa_responses.responses``; the two
    standard loads go to a second table written the same way, whose
    descriptions must survive the upsert.  Returns that table's columns.
    """
    prepare(spark)
    root = run_folder(spark, "documented_psa_tables")
    source = specs.read_raw(spark, data_dir, "survey_responses")
    full = VersionedTable("psa_responses.responses", f"{root}/psa_responses/responses")
    full.drop_definition(spark)
    load_table(spark, source, full, specs.RESPONSES, specs.FULL_REFRESH, full_refresh=True,
               description=PSA_DESCRIPTION, column_docs=PSA_COLUMN_DOCS)
    table = VersionedTable("psa_responses.responses_upserted", f"{root}/psa_responses/responses_upserted")
    table.drop_definition(spark)
    load_table(spark, specs.stamped_before(source, specs.SNAPSHOT_CUTOFF), table, specs.RESPONSES,
               specs.LOAD_0, description=PSA_DESCRIPTION, column_docs=PSA_COLUMN_DOCS)
    load_table(spark, source, table, specs.RESPONSES, specs.LOAD_1)
    return describe_columns(spark, table.name)


def incremental_load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two standard loads of all six persistent tables, side by side, with the counts of every load."""
    prepare(spark)
    job = "incremental_load_all_tables"
    root = run_folder(spark, job)
    tables = {"surveys": specs.SURVEYS, "survey_questions": specs.QUESTIONS, "contacts": specs.CONTACTS,
              "distributions": specs.DISTRIBUTIONS, "survey_responses": specs.RESPONSES, "response_answers": specs.ANSWERS}

    def source(name: str, ctx: RunContext) -> DataFrame:
        rows = specs.read_raw(spark, data_dir, name)
        return specs.stamped_before(rows, specs.SNAPSHOT_CUTOFF) if ctx == specs.LOAD_0 else rows

    loads = [TableLoad(name, _table(spark, job, "psa_all", name, root), spec, partial(source, name))
             for name, spec in tables.items()]
    return load_tables(spark, loads, [specs.LOAD_0, specs.LOAD_1], "psa_all.load_summary", root).drop("error")
