"""Behaviour of the incremental load on small, made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerline.context import LoadSpec, RunContext
from layerline.operators.projection import resolve_modified_stamps
from layerline.plans.incremental import DuplicateKeyError, incremental_load, initial_load, load_table
from tests.helpers import EDGE_SCHEMA, fresh_table, rows, ts

SPEC = LoadSpec(key_cols=("k1", "k2"), data_cols=("v", "file_name"), extra_cols=("note",), order_by=())
SPEC_ORDERED = SPEC.with_columns(order_by=("modified_ts", "created_ts", "file_name"))
RUN0 = RunContext(ts(2024, 1, 1, 6), "2023-12-31", "2024-01-01", "run_0", "loader_a")
RUN1 = RunContext(ts(2024, 1, 3, 6), "2024-01-02", "2024-01-03", "run_1", "loader_b")


def _src(spark, data):
    return spark.createDataFrame(data, EDGE_SCHEMA)


def _base(spark):
    stamp = ts(2023, 12, 31, 12)
    return _src(spark, [("1", "A", "x", "n", "f0", stamp, stamp), ("2", "B", "y", "n", "f0", stamp, stamp)])


def test_interval_within_one_day_selects_nothing(spark):
    table = fresh_table(spark)
    load_table(spark, _base(spark), table, SPEC, RUN0)
    src = _src(spark, [("1", "A", "changed", "n", "f1", ts(2024, 1, 2, 1, 30), ts(2024, 1, 2, 1, 30))])
    ctx = RunContext(ts(2024, 1, 3), "2024-01-02T01:00", "2024-01-02T02:00", "r", "a")
    res = load_table(spark, src, table, SPEC, ctx)
    assert (res.inserted, res.updated, res.written) == (0, 0, False)


def test_rows_without_stamps_are_skipped_by_incremental_runs(spark):
    table = fresh_table(spark)
    load_table(spark, _base(spark), table, SPEC, RUN0)
    res = load_table(spark, _src(spark, [("9", "Z", "v", "n", "f1", None, None)]), table, SPEC, RUN1)
    assert res.inserted == 0


def test_first_load_takes_every_row(spark):
    table = fresh_table(spark)
    src = _src(spark, [("1", "A", "x", "n", "f", ts(2020, 1, 1), None), ("2", "B", "y", "n", "f", None, None)])
    res = load_table(spark, src, table, SPEC, RUN0)
    assert res.inserted == 2
    out = table.read(spark)
    assert rows(out, "modified_ts") == rows(out, "created_ts")


@pytest.mark.parametrize("start,end", [("", "2024-01-02"), ("2024-01-01", ""), ("x", "2024-01-02")])
def test_bad_bounds_rejected_before_any_job(spark, start, end):
    table = fresh_table(spark)
    load_table(spark, _base(spark), table, SPEC, RUN0)
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    with pytest.raises(ValueError):
        load_table(spark, _base(spark), table, SPEC, RunContext(ts(2024, 1, 3), start, end))
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == jobs_before


def test_untracked_change_is_not_an_update(spark):
    table = fresh_table(spark)
    load_table(spark, _base(spark), table, SPEC, RUN0)
    src = _src(spark, [("1", "A", "x", "other note", "f0", ts(2024, 1, 2), ts(2024, 1, 2))])
    res = load_table(spark, src, table, SPEC, RUN1)
    assert (res.inserted, res.updated) == (0, 0)


def test_duplicate_keys_raise_without_order_and_settle_with_it(spark):
    table = fresh_table(spark)
    load_table(spark, _base(spark), table, SPEC, RUN0)
    src = _src(spark, [("1", "A", "p", "n", "f1", ts(2024, 1, 2, 1), ts(2024, 1, 2, 1)),
                       ("1", "A", "q", "n", "f2", ts(2024, 1, 2, 2), ts(2024, 1, 2, 2))])
    with pytest.raises(DuplicateKeyError):
        load_table(spark, src, table, SPEC, RUN1)
    res = load_table(spark, src, table, SPEC_ORDERED, RUN1)
    assert res.updated == 1
    assert dict(rows(table.read(spark), "k1", "v"))["1"] == "q"
    again = load_table(spark, src, table, SPEC_ORDERED, RUN1.with_run(job_id="run_1b"))
    assert (again.inserted, again.updated, again.written) == (0, 0, False)


def test_older_version_replayed_overwrites_and_empty_source_changes_nothing(spark):
    table = fresh_table(spark)
    load_table(spark, _base(spark), table, SPEC, RUN0)
    newer = _src(spark, [("1", "A", "new", "n", "f1", ts(2024, 1, 2), ts(2024, 1, 2))])
    load_table(spark, newer, table, SPEC, RUN1)
    older = _src(spark, [("1", "A", "old", "n", "f0", ts(2024, 1, 2), ts(2024, 1, 2))])
    load_table(spark, older, table, SPEC, RUN1.with_run(job_id="replay"))
    assert dict(rows(table.read(spark), "k1", "v"))["1"] == "old"
    before = rows(table.read(spark), "k1", "v", "job_id")
    res = load_table(spark, _src(spark, []), table, SPEC, RUN1.with_run(job_id="empty"))
    assert not res.written and rows(table.read(spark), "k1", "v", "job_id") == before


def test_stamps_identical_across_evaluations(spark):
    state = initial_load(_base(spark), SPEC, RUN0)
    assert rows(state, "dbt_loaded_at", "created_ts") == rows(state, "dbt_loaded_at", "created_ts")
    assert {r["created_ts"] for r in state.collect()} == {dt.datetime(2024, 1, 1, 6)}


def test_value_stored_in_another_type_is_not_a_change(spark):
    table = fresh_table(spark)
    stored = spark.createDataFrame([("1", 5, "f", ts(2023, 12, 31), None)],
                                   "k string, v int, file_name string, created_ts timestamp, modified_ts timestamp")
    spec = LoadSpec(key_cols=("k",), data_cols=("v", "file_name"), order_by=(),
                    casts=(("v", "decimal(18,2)"),))
    load_table(spark, stored, table, spec, RUN0)
    assert table.read(spark).schema["v"].dataType.simpleString() == "decimal(18,2)"
    again = stored.withColumn("created_ts", F.lit(ts(2024, 1, 2)).cast("timestamp"))
    res = load_table(spark, again, table, spec.with_columns(casts=()), RUN1)
    assert (res.inserted, res.updated) == (0, 0)


@pytest.mark.parametrize("partitioned", [False, True])
def test_new_tracked_column_added_before_hashing(spark, partitioned):
    from layerline.session import run_folder
    from layerline.sources.tables import PartitionedTable

    table = fresh_table(spark)
    if partitioned:
        table = PartitionedTable("test_ns.evolving", f"{run_folder(spark, 'test-evolve')}/t")
        table.drop_definition(spark)
    load_table(spark, _base(spark), table, SPEC, RUN0)
    src = spark.createDataFrame(
        [("1", "A", "x", "n", "f0", 7, ts(2024, 1, 2), ts(2024, 1, 2)),
         ("2", "B", "y", "n", "f0", None, ts(2024, 1, 2), ts(2024, 1, 2))],
        "k1 string, k2 string, v string, note string, file_name string, score int, "
        "created_ts timestamp, modified_ts timestamp")
    spec = SPEC.with_columns(data_cols=("v", "score", "file_name"))
    res = load_table(spark, src, table, spec, RUN1)
    assert res.columns_added == ("score",) and res.updated == 1
    out = {r["k1"]: (r["score"], r["job_id"]) for r in table.read(spark).collect()}
    assert out == {"1": (7, "run_1"), "2": (None, "run_0")}


def test_defaults_and_quotes_stored_as_given(spark):
    ctx = RunContext(ts(2024, 1, 1), "2024-01-01", "2024-01-02", job_id=None, actor="o'brien")
    r = initial_load(_base(spark), SPEC, ctx).first()
    assert r["job_id"] == "manual_run" and r["created_by"] == "o'brien" and r["modified_by"] == "o'brien"


def test_resolve_stamps_alone_keeps_stored_stamps_for_unchanged_rows(spark):
    df = spark.createDataFrame(
        [(True, "h", "h", dt.datetime(2024, 1, 5), "run", dt.datetime(2023, 1, 1), "old", dt.datetime(2024, 1, 5), "new")],
        "_stored_key boolean, _stored_hash string, data_hash string, modified_ts timestamp, modified_by string, "
        "_stored_modified_ts timestamp, _stored_modified_by string, created_ts timestamp, created_by string")
    r = resolve_modified_stamps(df).first()
    assert (r["modified_ts"], r["modified_by"]) == (dt.datetime(2023, 1, 1), "old")


def test_lazy_incremental_load_matches_table_runner(spark):
    table = fresh_table(spark)
    load_table(spark, _base(spark), table, SPEC, RUN0)
    src = _src(spark, [("1", "A", "z", "n", "f1", ts(2024, 1, 2), ts(2024, 1, 2)),
                       ("3", "C", "w", "n", "f1", ts(2024, 1, 2), None)])
    lazy = incremental_load(src, table.read(spark), SPEC, RUN1)
    expected = rows(lazy, "k1", "v", "job_id", "created_by", "modified_by")
    load_table(spark, src, table, SPEC, RUN1)
    assert rows(table.read(spark), "k1", "v", "job_id", "created_by", "modified_by") == expected
    assert expected == [("1", "z", "run_1", "loader_a", "loader_b"), ("2", "y", "run_0", "loader_a", "loader_a"),
                        ("3", "w", "run_1", "loader_b", "loader_b")]


def test_partitioned_table_rewrites_only_touched_partitions(spark):
    import os

    from layerline.session import run_folder
    from layerline.sources.tables import PartitionedTable

    root = run_folder(spark, "test-partitioned")
    table = PartitionedTable("test_ns.partitioned", f"{root}/t")
    table.drop_definition(spark)
    day = lambda d: RunContext(ts(2024, 1, d, 6), f"2024-01-0{d - 1}", f"2024-01-0{d}", f"run_{d}", f"loader_{d}")
    load_table(spark, _base(spark), table, SPEC, day(2))
    load_table(spark, _src(spark, [("3", "C", "w", "n", "f1", ts(2024, 1, 2, 5), None)]), table, SPEC, day(3))
    location = table.location(spark).removeprefix("file:")

    def files(part):
        folder = os.path.join(location, f"load_date={part}")
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    before = files("2024-01-03")
    res = load_table(spark, _src(spark, [("1", "A", "new", "n", "f2", ts(2024, 1, 3, 5), ts(2024, 1, 3, 5))]),
                     table, SPEC, day(4))
    assert (res.inserted, res.updated) == (0, 1)
    assert files("2024-01-03") == before
    state = {r["k1"]: (r["v"], r["job_id"], r["created_by"], r["modified_by"]) for r in table.read(spark).collect()}
    assert state == {"1": ("new", "run_4", "loader_2", "loader_4"), "2": ("y", "run_2", "loader_2", "loader_2"),
                     "3": ("w", "run_3", "loader_3", "loader_3")}


def test_partitioned_table_keeps_and_updates_descriptions(spark):
    from layerline.session import run_folder
    from layerline.sources.tables import PartitionedTable

    table = PartitionedTable("test_ns.described", f"{run_folder(spark, 'test-described')}/t")
    table.drop_definition(spark)
    load_table(spark, _base(spark), table, SPEC, RUN0, description="first", column_docs={"v": "value"})
    src = _src(spark, [("1", "A", "z", "n", "f1", ts(2024, 1, 2), ts(2024, 1, 2))])
    load_table(spark, src, table, SPEC, RUN1, column_docs={"k1": "key part"})
    comment, docs = table.comments(spark)
    assert comment == "first" and docs == {"v": "value", "k1": "key part"}
