"""Tables to which runs only add rows, and cases that loads, checks and monitors once got wrong."""

import os

from pyspark.sql import functions as F

from layerline.context import LoadSpec
from layerline.operators.checks import check_sequence_gaps
from layerline.operators.monitors import with_baseline
from layerline.operators.similarity import near_duplicate_groups
from layerline.plans.incremental import load_table
from layerline.plans.results import Check, record_check_results
from layerline.session import run_folder
from layerline.sources.files import relative_file
from layerline.sources.tables import ChangeTable, VersionedTable
from tests.helpers import EDGE_SCHEMA, ts
from tests.test_incremental import RUN0, RUN1
from tests.test_incremental import SPEC as spec


def _table(spark, name):
    table = ChangeTable(f"test_ns.{name}", f"{run_folder(spark, 'test-changes')}/{name}")
    table.drop_definition(spark)
    return table


def _rows(spark, *rows):
    return spark.createDataFrame([(k, "a", v, "n", "f", ts(2024, 1, 2), ts(2024, 1, d)) for k, v, d in rows], EDGE_SCHEMA)


def _files(path):
    path = path.removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_later_runs_add_only_their_changes(spark):
    table = _table(spark, "adds")
    first = load_table(spark, _rows(spark, ("1", "x", 2), ("2", "y", 2), ("3", "z", 2)), table, spec, RUN0)
    before = _files(first.version_path)
    result = load_table(spark, _rows(spark, ("1", "new", 2), ("2", "y", 2), ("4", "w", 2)), table, spec, RUN1)
    assert (result.inserted, result.updated) == (1, 1)
    assert _files(first.version_path) == before
    assert spark.read.parquet(result.version_path).count() == 2
    expected = {("1", "new"), ("2", "y"), ("3", "z"), ("4", "w")}
    current = lambda df: {(r["k1"], r["v"]) for r in df.collect()}
    assert current(table.read(spark)) == current(spark.table("test_ns.adds_current")) == expected
    table.compact(spark)
    assert table.runs(spark) == [0]
    assert current(table.read(spark)) == current(table.snapshot(spark)) == expected


def test_column_that_the_source_lost_keeps_its_values(spark):
    table = _table(spark, "lost")
    wide = spec.with_columns(data_cols=("v", "score", "file_name"))
    load_table(spark, _rows(spark, ("1", "x", 2)).withColumn("score", F.lit(7)), table, wide, RUN0)
    load_table(spark, _rows(spark, ("1", "new", 2), ("2", "y", 2)), table, spec, RUN1)
    assert {(r["k1"], r["v"], r["score"]) for r in table.read(spark).collect()} == {("1", "new", 7), ("2", "y", None)}


def test_fields_inside_a_column_are_added(spark):
    old = "k string, place struct<a:int>, tags array<string>, created_ts timestamp, modified_ts timestamp"
    new = old.replace("a:int", "b:struct<c:int>,a:int")
    nested = LoadSpec(key_cols=("k",), data_cols=("place", "tags"), order_by=("modified_ts",))
    at = (ts(2024, 1, 2), ts(2024, 1, 2))
    first = spark.createDataFrame([("1", (1,), ["x"], *at), ("2", None, None, *at), ("3", (3,), ["x, y"], *at), ("4", (4,), [], *at)], old)
    then = spark.createDataFrame([("1", (None, 1), ["x"], *at), ("2", None, [], *at), ("3", (None, 3), ["x", "y"], *at), ("5", ((7,), 5), None, *at)], new)
    for table in (_table(spark, "nested"), VersionedTable("test_ns.nested_v", f"{run_folder(spark, 'test-nested')}/v")):
        table.drop_definition(spark)
        load_table(spark, first, table, nested, RUN0, description="about places")
        result = load_table(spark, then, table, nested, RUN1)
        assert (result.inserted, result.updated) == (1, 2)  # the first row's fields are equal, and NULL where they are new
        for df in (table.read(spark), table.snapshot(spark)):
            assert {(r["k"], r["place"], "-" if r["tags"] is None else tuple(r["tags"])) for r in df.collect()} == {
                ("1", (1, None), ("x",)), ("2", None, ()), ("3", (3, None), ("x", "y")), ("4", (4, None), ()), ("5", (5, (7,)), "-")}
        assert table.comments(spark)[0] == "about places"
        load_table(spark, then, table, nested, RUN1)
        assert table.read(spark).count() == 5


def test_constant_series_has_no_anomaly(spark):
    rows = [(ts(2024, 1, d), "all", "share", 0.1) for d in range(1, 11)]
    series = spark.createDataFrame(rows, "bucket_start timestamp, dimension string, metric string, value double")
    assert with_baseline(series).where("is_anomaly").count() == 0


def test_gaps_begin_at_the_first_number(spark):
    df = spark.createDataFrame([("a", -2), ("a", 2)], "k string, n int")
    assert [tuple(r) for r in check_sequence_gaps(df, ["k"], "n").collect()] == [("a", 1, 1)]


def test_file_names_come_as_they_are(spark):
    root = run_folder(spark, "test-names")
    folder = f"{root.removeprefix('file://')}/é x"
    os.makedirs(folder)
    with open(f"{folder}/a+b%.json", "w") as f:
        f.write('{"a": 1}')
    assert [r[0] for r in spark.read.option("recursiveFileLookup", "true").json(root).select(relative_file(root)).collect()] == ["é x/a+b%.json"]


def test_job_run_again_replaces_its_check_results(spark):
    root = run_folder(spark, "test-results")
    check = Check("t", "c", spark.createDataFrame([(1,)], "a int"))
    for ctx in (RUN0, RUN0, RUN1):
        assert record_check_results(spark, [check], ctx, "test_ns.results", "test_ns.samples", root).count() == 1
    assert spark.table("test_ns.results").count() == 2
    assert spark.table("test_ns.samples").count() == 2


def test_chain_of_texts_is_one_group(spark):
    # Each made-up text differs from the next in one word, and the ends have nothing in common.
    words = [f"w{i:03d}longword" for i in range(120)]
    chain = [(i, " ".join(words[i:i + 60])) for i in range(61)]
    df = spark.createDataFrame([*chain, (100, "ok"), (101, "ok"), (102, "no")], "id long, c string")
    groups = {r["id"]: r["group_id"] for r in near_duplicate_groups(df, "id", "c", run_folder(spark, "test-chain")).collect()}
    assert len({groups[i] for i, _ in chain}) == 1
    assert groups[100] == groups[101] != groups[102]
