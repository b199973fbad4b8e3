"""Check and monitor operators on small frames: a passing and a failing case each."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.operators.checks import (
    check_aggregates,
    check_outliers,
    check_period_coverage,
    check_relationships,
    check_sequence_gaps,
    check_sequence_order,
    check_table_shape,
    check_tables_equal,
    check_unique,
    check_values,
)
from layerline.operators.monitors import monitor_volume, schema_changes, with_baseline
from layerline.operators.reshape import pivot_values, union_relations, unpivot_columns
from layerline.operators.spine import date_dimension, date_spine
from layerline.operators.versions import deduplicate, earliest


def test_unique_and_relationships(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    assert [tuple(r) for r in check_unique(df, ["k"]).collect()] == [(1, 2)]
    assert check_unique(df.where("k = 2"), ["k"]).count() == 0
    parent = spark.createDataFrame([(1,)], "k int")
    missing = check_relationships(df, parent, ["k"]).collect()
    assert [r["k"] for r in missing] == [2]


def test_tables_equal_is_a_multiset_difference(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    out = check_tables_equal(a, b).collect()
    assert [(r["k"], r["v"], r["side"]) for r in out] == [(1, None, "a_only")]
    assert check_tables_equal(b, b).count() == 0


def test_values_null_passes_except_not_null(spark):
    df = spark.createDataFrame([(1, None, None), (2, 11, "x"), (3, 5, "ok")], "id int, score int, s string")
    rules = {"range": (F.col("score") < 0) | (F.col("score") > 10), "not_null": F.col("score").isNull(),
             "form": ~F.col("s").rlike("^ok$")}
    got = sorted((r["id"], r["rule"]) for r in check_values(df, rules, ["id"]).collect())
    assert got == [(1, "not_null"), (2, "form"), (2, "range")]


def test_sequence_gaps_and_order(spark):
    df = spark.createDataFrame([("f", 2), ("f", 3), ("f", 6), ("f", None), ("g", 1)], "feed string, seq int")
    gaps = sorted(tuple(r) for r in check_sequence_gaps(df, ["feed"], "seq").collect())
    assert gaps == [("f", 1, 1), ("f", 4, 5)]
    t = lambda d: dt.datetime(2024, 1, d)
    versions = spark.createDataFrame([(1, "a", t(5)), (1, "b", t(9)), (1, "c", t(3)), (1, "c2", t(10))],
                                     "k int, file string, stamp timestamp")
    late = check_sequence_order(versions, ["k"], "file", F.col("stamp")).collect()
    assert [(r["file"], r["prior_max_stamp"]) for r in late] == [("c", t(9))]


def test_shape_aggregates_outliers_coverage(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    expected = T.StructType([T.StructField("ID", T.IntegerType()), T.StructField("other", T.StringType())])
    issues = sorted((r["column_name"], r["issue"]) for r in check_table_shape(df, expected, 2, 10).collect()
                    if r["column_name"] is not None)
    assert issues == [("ID", "type_mismatch"), ("name", "unexpected"), ("other", "missing")]
    assert check_table_shape(df, df.schema, 1, 10).count() == 0
    g = spark.createDataFrame([("a", float(x)) for x in [1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 100]] + [("b", 5.0)],
                              "g string, x double")
    outliers = check_outliers(g, "x", 3.0, ["g"]).collect()
    assert [r["x"] for r in outliers] == [100.0]
    agg = check_aggregates(g, ["g"], {"n": F.count(F.lit(1))}, {"min_n": ("n", F.col("n") < 2)}).collect()
    assert [(r["g"], r["rule"], r["value"]) for r in agg] == [("b", "min_n", 1.0)]
    ts = spark.createDataFrame([("s", dt.datetime(2024, 1, 1, 5)), ("s", dt.datetime(2024, 1, 3))], "s string, t timestamp")
    dims = spark.createDataFrame([("s",), ("u",)], "s string")
    missing = sorted((r["s"], r["day"].day) for r in check_period_coverage(ts, "t", "2024-01-01", "2024-01-03",
                                                                           dims, ["s"]).collect())
    assert missing == [("s", 2), ("u", 1), ("u", 2), ("u", 3)]


def test_baseline_matches_a_direct_computation(spark):
    values = [3.0, 4.0, 3.0, 5.0, 5.0, 5.0, None, 20.0, 4.0]
    series = spark.createDataFrame(
        [(dt.date(2024, 1, 1 + i), "d", "m", v) for i, v in enumerate(values)],
        "bucket_start date, dimension string, metric string, value double")
    got = {r["bucket_start"].day - 1: r for r in with_baseline(series, 3).collect()}
    for i, v in enumerate(values):
        prev = [x for x in values[max(0, i - 3):i] if x is not None]
        r = got[i]
        if len(prev) < 2:
            assert r["baseline_mean"] is None and r["is_anomaly"] is False
            continue
        mean, sd = statistics.mean(prev), statistics.stdev(prev)
        assert math.isclose(r["baseline_mean"], mean) and math.isclose(r["baseline_stddev"], sd, abs_tol=1e-12)
        if sd == 0:
            assert r["z_score"] is None and r["is_anomaly"] == (v is not None and v != mean)
        elif v is not None:
            assert math.isclose(r["z_score"], (v - mean) / sd)
            assert r["is_anomaly"] == (abs((v - mean) / sd) > 3)


def test_volume_counts_empty_days_as_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 3), "a"), (dt.datetime(2024, 1, 3), "a")], "t timestamp, g string")
    dims = spark.createDataFrame([("a",), ("b",)], "dimension string")
    out = monitor_volume(df, "t", "2024-01-01", "2024-01-03", dimension=F.col("g"), dimensions=dims).collect()
    got = sorted((r["dimension"], r["bucket_start"].day, r["value"]) for r in out)
    assert got == [("a", 1, 1.0), ("a", 2, 0.0), ("a", 3, 1.0), ("b", 1, 0.0), ("b", 2, 0.0), ("b", 3, 0.0)]


def test_schema_changes():
    old = T.StructType([T.StructField("A", T.IntegerType()), T.StructField("gone", T.StringType())])
    new = T.StructType([T.StructField("a", T.LongType()), T.StructField("added", T.StringType())])
    assert sorted(schema_changes(new, old)) == [("a", "type_changed", "int", "bigint"),
                                                ("added", "added", None, "string"),
                                                ("gone", "removed", "string", None)]


def test_reshape_and_calendar(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(2, 3.5)], "id int, w double")
    u = union_relations({"a": a, "b": b})
    assert u.columns == ["id", "v", "w", "source_relation"]
    assert sorted(tuple(r) for r in u.collect()) == [(1, "x", None, "a"), (2, None, 3.5, "b")]
    long = spark.createDataFrame([(1, "p"), (1, "q"), (1, "q"), (2, "p")], "id int, c string")
    wide = pivot_values(long, ["id"], "c", ["p", "q", "r"], F.count(F.lit(1)), fill=0)
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 1, 2, 0), (2, 1, 0, 0)]
    scores = spark.createDataFrame([(1, 5, None)], "id int, a int, b int")
    assert [tuple(r) for r in unpivot_columns(scores, ["id"], ["a", "b"]).collect()] == [(1, "a", 5)]
    assert date_spine(spark, "2024-01-30", "2024-02-02").count() == 3
    cal = {r["date_day"]: r for r in date_dimension(spark, "2024-06-30", "2024-07-02", fiscal_start_month=7).collect()}
    assert cal[dt.date(2024, 7, 1)]["fiscal_year"] == 2025 and cal[dt.date(2024, 6, 30)]["fiscal_year"] == 2024
    assert cal[dt.date(2024, 7, 1)]["iso_week"] == 27 and cal[dt.date(2024, 7, 1)]["quarter_end"] == dt.date(2024, 9, 30)


def test_deduplicate_picks_greatest_with_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 2, "b"), (1, 2, "c"), (2, None, "d")], "k int, o int, p string")
    assert sorted(tuple(r) for r in deduplicate(df, ["k"], ["o"]).collect()) == [(1, 2, "c"), (2, None, "d")]
    assert sorted(tuple(r) for r in earliest(df, ["k"], ["o"]).collect()) == [(1, None, "a"), (2, None, "d")]


def test_check_results_can_be_returned_without_writing(spark):
    from layerline.context import RunContext
    from layerline.plans.results import Check, record_check_results
    from layerline.session import run_folder

    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    checks = [Check("t", "unique_k", check_unique(df, ["k"])), Check("t", "never", df.where("k > 5"))]
    ctx = RunContext(dt.datetime(2024, 7, 1, 6, tzinfo=dt.timezone.utc), job_id="chk")
    spark.sql("DROP TABLE IF EXISTS checks_test.results")
    out = record_check_results(spark, checks, ctx, "checks_test.results", "checks_test.samples",
                               run_folder(spark, "test-checks"), enabled=False)
    assert [(r["check_name"], r["status"], r["failures"]) for r in out.collect()] == [
        ("unique_k", "fail", 1), ("never", "pass", 0)]
    assert not spark.catalog.tableExists("checks_test.results")
    written = record_check_results(spark, checks, ctx, "checks_test.results", "checks_test.samples",
                                   run_folder(spark, "test-checks"))
    assert written.count() == 2 and spark.table("checks_test.samples").count() == 1


def test_freshness_counts_a_row_stamped_exactly_at_midnight(spark):
    from layerline.operators.monitors import monitor_freshness

    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 12),), (dt.datetime(2024, 1, 1, 10),),
                                (dt.datetime(2024, 1, 3, 0),), (None,)], "t timestamp")
    out = {r["bucket_start"].day: r["value"] for r in monitor_freshness(df, "t", "2024-01-01", "2024-01-04").collect()}
    assert out == {1: 14.0, 2: 0.0, 3: 24.0, 4: 48.0}


def test_checks_and_monitors_of_weeks_hours_and_months(spark):
    from layerline.operators.monitors import monitor_columns, monitor_freshness

    stamps = [dt.datetime(2024, 1, 3, 5, 10), dt.datetime(2024, 1, 3, 5, 50), dt.datetime(2024, 1, 3, 8), dt.datetime(2024, 2, 29)]
    df = spark.createDataFrame([("s", t) for t in stamps] + [(None, stamps[0]), ("s", None)], "s string, t timestamp")
    weeks = check_period_coverage(df, "t", "2024-01-02", "2024-01-15", df, ["s"], "week", "week")
    assert sorted((str(r["s"]), r["week"].day) for r in weeks.collect()) == [("None", 8), ("None", 15), ("s", 8), ("s", 15)]

    hours = monitor_volume(df, "t", "2024-01-03", "2024-01-03", F.col("s"), grain="hour").collect()
    assert len(hours) == 48
    assert {(r["dimension"], r["bucket_start"].hour): r["value"] for r in hours if r["value"]} == {("s", 5): 2, ("s", 8): 1, (None, 5): 1}

    fresh = monitor_freshness(df, "t", "2024-01-03", "2024-01-03", grain="hour").orderBy("bucket_start").collect()
    assert [r["value"] for r in fresh[4:9]] == pytest.approx([None, 1 / 6, 7 / 6, 0, 1])
    ages = monitor_freshness(df, "t", "2024-01-01", "2024-02-29", grain="month").orderBy("bucket_start").collect()
    assert [r["value"] for r in ages] == [28 * 24 + 16, 24]

    months = monitor_columns(df, "t", {("s", "null_rate"): F.avg(F.col("s").isNull().cast("int"))}, grain="month")
    assert {r["bucket_start"].month: r["value"] for r in months.collect()} == {1: 0.25, 2: 0.0}
