"""Backfill and layered loads: staging, restarts and sequential equivalence."""

import datetime as dt
import itertools
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from layerline.context import LoadSpec, RunContext
from layerline.plans.backfill import backfill, completed_intervals, daily_contexts, monthly_contexts
from layerline.plans.incremental import initial_load, load_table
from layerline.plans.layered import layered_load
from layerline.session import run_folder
from layerline.sources.tables import ChangeTable
from tests.helpers import fresh_table, rows

SPEC = LoadSpec(key_cols=("k",), data_cols=("v", "file_name"), order_by=("modified_ts", "created_ts", "file_name"))
SCHEMA = "k string, v string, file_name string, created_ts timestamp, modified_ts timestamp"
COLS = ("k", "v", "file_name", "job_id", "created_ts", "created_by", "modified_ts", "modified_by")


def _source(spark):
    d = lambda day, h=9: dt.datetime(2024, 1, day, h)
    data = [("a", "1", "f1", d(1), None), ("b", "1", "f1", d(1), d(1)), ("a", "2", "f2", d(1), d(3)),
            ("c", "1", "f3", None, d(4)), ("b", "1", "f4", d(1), d(4)), ("d", "9", "f5", None, None),
            ("c", "2", "f6", d(4), d(4, 23)), ("e", "1", "f7", d(2), d(2))]
    return spark.createDataFrame(data, SCHEMA)


def _change_table(spark, name, src, ctx):
    table = ChangeTable(f"test_ns.{name}", f"{run_folder(spark, 'bf')}/{name}")
    table.drop_definition(spark)
    table.create_empty(spark, initial_load(src.limit(0), SPEC, ctx).schema)
    return table


def _run_by_run(spark, src, spec, ctxs):
    """Final rows, and the inserted and updated counts of each run, by single loads."""
    table = fresh_table(spark, "bf_single")
    table.create_empty(spark, initial_load(src.limit(0), spec, ctxs[0]).schema)
    results = [load_table(spark, src, table, spec, ctx) for ctx in ctxs]
    return rows(table.read(spark), *COLS), [(r.inserted, r.updated) for r in results]


def test_backfill_in_one_pass_equals_single_runs(spark):
    """Random versions, late stamps and returning values; odd rows included."""
    draw = random.Random(3)
    day = lambda: draw.choice([None, *[dt.datetime(2024, 1, d, draw.randrange(24)) for d in range(1, 9)]])
    data = [(draw.choice("abcdefgh"), draw.choice(["1", "2", None]), f"f{i % 3}", day(), day()) for i in range(80)]
    src = spark.createDataFrame(data + data[:10], SCHEMA)
    ctxs = daily_contexts(dt.date(2024, 1, 1), dt.date(2024, 1, 8), "bf_", "backfill")
    expected, counts = _run_by_run(spark, src, SPEC, ctxs)
    for together in (200, 3):
        table = _change_table(spark, f"bf_{together}", src, ctxs[0])
        backfill(src, table, SPEC, ctxs, f"{run_folder(spark, 'bf')}/log", together=together)
        assert rows(table.read(spark), *COLS) == rows(table.snapshot(spark), *COLS) == expected
        log = completed_intervals(spark, table).orderBy("run").collect()
        assert [(r["inserted"], r["updated"]) for r in log] == counts
        for r, ctx in zip(log, ctxs):
            start, end = ctx.bounds()
            mine = [x for x in data + data[:10] if any(s and start <= s.date() < end for s in x[3:])]
            assert (r["job_id"], r["selected_rows"]) == (ctx.job_id, len(mine))
            assert r["inserted"] + r["updated"] + r["unchanged"] == len({x[0] for x in mine})
        assert [r["table_rows"] for r in log] == list(itertools.accumulate(i for i, _ in counts))


def test_backfill_resumes_after_a_stop(spark):
    src = _source(spark)
    ctxs = daily_contexts(dt.date(2024, 1, 1), dt.date(2024, 1, 6), "bf_", "backfill")
    expected, _ = _run_by_run(spark, src, SPEC, ctxs)
    table, log = _change_table(spark, "bf_resumed", src, ctxs[0]), f"{run_folder(spark, 'bf')}/log"
    jobs = [c.job_id for c in ctxs]
    assert backfill(src, table, SPEC, ctxs, log, stop_after=2) == jobs[:2]
    table.compact(spark)
    with pytest.raises(RuntimeError), mock.patch.object(ChangeTable, "add_runs", side_effect=RuntimeError):
        backfill(src, table, SPEC, ctxs, log)  # stops after the log is written, before the runs count
    assert completed_intervals(spark, table).count() == 2
    assert backfill(src, table, SPEC, ctxs, log) == jobs[2:]
    assert backfill(src, table, SPEC, ctxs, log) == []
    assert rows(table.read(spark), *COLS) == expected
    assert {r[0] for r in expected} == {"a", "b", "c", "e"}
    assert completed_intervals(spark, table).count() == 5


def test_backfill_into_filled_table_keeps_lost_columns(spark):
    src = _source(spark)
    table = _change_table(spark, "bf_filled", src.withColumn("extra", F.lit(1)), RunContext(dt.datetime(2024, 1, 1)))
    wide = SPEC.with_columns(data_cols=("v", "extra", "file_name"))
    ctxs = daily_contexts(dt.date(2024, 1, 1), dt.date(2024, 1, 6), "bf_", "backfill")
    load_table(spark, src.withColumn("extra", F.lit(1)), table, wide, ctxs[0])
    backfill(src, table, SPEC, ctxs[1:], f"{run_folder(spark, 'bf')}/log")
    assert rows(table.read(spark), "k", "v", "extra", "created_by") == [
        ("a", "2", 1, "backfill"), ("b", "1", 1, "backfill"), ("c", "2", None, "backfill"), ("e", "1", None, "backfill")]


def test_monthly_contexts_cover_the_span():
    ctxs = monthly_contexts(dt.date(2024, 1, 1), dt.date(2024, 7, 1), "bm_", "backfill")
    assert [c.job_id for c in ctxs] == [f"bm_2024{m:02d}" for m in range(1, 7)]
    assert ctxs[1].interval_start == "2024-02-01" and ctxs[1].interval_end == "2024-03-01"
    assert ctxs[-1].run_ts == dt.datetime(2024, 7, 1, 6, tzinfo=dt.timezone.utc)


def test_layers_filter_on_the_stamps_of_the_layer_before(spark):
    src = _source(spark)
    psa, dwh = fresh_table(spark, "psa"), fresh_table(spark, "dwh")
    day0 = RunContext(dt.datetime(2024, 1, 2, 6, tzinfo=dt.timezone.utc), "2024-01-01", "2024-01-02", "p0", "psa")
    dwh0 = RunContext(dt.datetime(2024, 1, 2, 7, tzinfo=dt.timezone.utc), "2024-01-01", "2024-01-02", "d0", "dwh")
    day1 = RunContext(dt.datetime(2024, 1, 5, 6, tzinfo=dt.timezone.utc), "2024-01-02", "2024-01-05", "p1", "psa")
    dwh1 = RunContext(dt.datetime(2024, 1, 5, 7, tzinfo=dt.timezone.utc), "2024-01-05", "2024-01-06", "d1", "dwh")
    early = src.where(F.coalesce("modified_ts", "created_ts") < F.lit("2024-01-02").cast("timestamp"))
    layered_load(spark, [(early, day0, dwh0), (src, day1, dwh1)], [(psa, SPEC), (dwh, SPEC)])
    business = lambda t: rows(t.read(spark), "k", "v", "file_name")
    assert business(dwh) == business(psa)
    assert {r["job_id"] for r in dwh.read(spark).collect()} <= {"d0", "d1"}


def test_documented_table_keeps_descriptions_across_loads(spark, sf001):
    from layerline.feedback.loads import PSA_COLUMN_DOCS, PSA_DESCRIPTION, documented_psa_tables

    out = {r["column_name"]: r for r in documented_psa_tables(spark, sf001).collect()}
    assert list(out)[:2] == ["response_id", "survey_id"] and len(out) == 19
    assert {r["table_comment"] for r in out.values()} == {PSA_DESCRIPTION}
    assert {c: r["comment"] for c, r in out.items() if r["comment"]} == PSA_COLUMN_DOCS
    assert out["created_ts"]["data_type"] == "timestamp" and out["contact_id"]["data_type"] == "bigint"
