"""Data checks.  Each returns the failing rows or groups; empty means pass.

A NULL value passes every value rule except not-null: rules are predicates
that say when a row *fails*, and SQL's three-valued logic leaves a NULL
comparison unknown, which is not a failure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.operators.spine import period_of, period_starts


def check_unique(df: DataFrame, cols: Sequence[str], extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Key combinations that occur on more than one row, with ``n`` = their row count.

    The count is a hash aggregate with map-side combine, so a hot key costs
    one partial count per task, not one shuffled row per occurrence.
    """
    aggs = [F.count(F.lit(1)).alias("n")] + [v.alias(k) for k, v in (extra or {}).items()]
    return df.groupBy(*cols).agg(*aggs).where(F.col("n") > 1)


def check_relationships(
    child: DataFrame,
    parent: DataFrame,
    on: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row.

    ``on`` maps child columns to parent columns (a list means equal names).
    The parent side is reduced to its distinct keys before the anti join.
    """
    pairs = dict(on) if isinstance(on, Mapping) else {c: c for c in on}
    keys = parent.select(*[F.col(p).alias(f"_parent_{i}") for i, p in enumerate(pairs.values())]).distinct()
    cond = None
    for i, c in enumerate(pairs):
        eq = child[c] == keys[f"_parent_{i}"]
        cond = eq if cond is None else cond & eq
    not_null = None
    for c in pairs:
        nn = F.col(c).isNotNull()
        not_null = nn if not_null is None else not_null & nn
    return child.where(not_null).join(keys, cond, "left_anti")


def check_tables_equal(a: DataFrame, b: DataFrame, cols: Sequence[str] | None = None,
                       side_col: str = "side") -> DataFrame:
    """Multiset difference both ways: rows of ``a`` not matched in ``b`` and the reverse.

    NULLs equal NULLs.  Rows are tagged ``a_only`` or ``b_only``.
    """
    cols = list(cols or a.columns)
    counted = (a.select(*cols, F.lit(1).alias("_n")).union(b.select(*cols, F.lit(-1).alias("_n")))
               .groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0))
    side = F.when(F.col("_n") > 0, "a_only").otherwise("b_only")
    return counted.select(*cols, side.alias(side_col), F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_copy")).drop("_copy")


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules whose failure predicate is true."""
    flags = [F.when(pred, F.lit(name)) for name, pred in rules.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def check_values(df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str],
                 rule_col: str = "rule") -> DataFrame:
    """One row per failing (row, rule): ``keep`` columns and the rule name.

    ``rules`` maps a rule name to a predicate that is true when a row fails.
    All rules are evaluated in one narrow pass; no shuffle.
    """
    return df.select(*keep, F.explode(failed_rules(rules)).alias(rule_col))


def check_strings(df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str],
                  rule_col: str = "rule") -> DataFrame:
    """String rules (regex, LIKE, length, case, normal form) judged like :func:`check_values`."""
    return check_values(df, rules, keep, rule_col)


def schema_issues(actual: T.StructType, expected: T.StructType) -> list[tuple]:
    """(column, issue, expected_type, actual_type) for a schema against the expected one.

    Names compare case-insensitively; types are Spark simple type names.
    """
    act = {f.name.lower(): f for f in actual}
    exp = {f.name.lower(): f for f in expected}
    out = []
    for name, f in exp.items():
        if name not in act:
            out.append((f.name, "missing", f.dataType.simpleString(), None))
        elif act[name].dataType.simpleString() != f.dataType.simpleString():
            out.append((f.name, "type_mismatch", f.dataType.simpleString(), act[name].dataType.simpleString()))
    for name, f in act.items():
        if name not in exp:
            out.append((f.name, "unexpected", None, f.dataType.simpleString()))
    return out


def check_table_shape(df: DataFrame, expected: T.StructType, min_rows: int | None = None,
                      max_rows: int | None = None) -> DataFrame:
    """Schema differences and an out-of-range row count, one row per issue.

    The schema comparison reads metadata only; the row count is one aggregate.
    """
    spark = df.sparkSession
    issues = spark.createDataFrame(
        schema_issues(df.schema, expected),
        "column_name string, issue string, expected_type string, actual_type string",
    )
    if min_rows is None and max_rows is None:
        return issues
    n = F.col("n")
    bad = F.lit(False)
    if min_rows is not None:
        bad = bad | (n < min_rows)
    if max_rows is not None:
        bad = bad | (n > max_rows)
    counted = df.agg(F.count(F.lit(1)).alias("n")).where(bad).select(
        F.lit(None).cast("string").alias("column_name"),
        F.lit("row_count").alias("issue"),
        F.lit(f"[{min_rows}, {max_rows}]").alias("expected_type"),
        n.cast("string").alias("actual_type"),
    )
    return issues.unionByName(counted)


def check_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    metrics: Mapping[str, Column],
    rules: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Per-group metrics judged by rules: one row per failing (group, rule).

    ``metrics`` maps a name to an aggregate; ``rules`` maps a rule name to
    ``(metric, failure predicate over the metric columns)``.  Output columns:
    the group columns, ``rule`` and ``value`` (the metric as double).
    """
    agg = df.groupBy(*group_by).agg(*[v.alias(k) for k, v in metrics.items()])
    entries = [
        F.when(pred, F.struct(F.lit(name).alias("rule"), F.col(metric).cast("double").alias("value")))
        for name, (metric, pred) in rules.items()
    ]
    failed = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return agg.select(*group_by, F.explode(failed).alias("_f")).select(*group_by, "_f.rule", "_f.value")


def check_outliers(df: DataFrame, col: str, n_sigma: float, group_by: Sequence[str]) -> DataFrame:
    """Rows whose value is more than ``n_sigma`` sample deviations from their group mean.

    Groups are aggregated first (one row per group) and joined back, so a hot
    group is summarised by partial aggregation instead of being gathered.
    Groups with one value or zero deviation flag nothing.
    """
    stats = df.groupBy(*group_by).agg(
        F.avg(col).alias("group_mean"), F.stddev_samp(col).alias("group_stddev"))
    joined = df.join(stats, list(group_by), "inner")
    dev = F.abs(F.col(col) - F.col("group_mean"))
    return joined.where(F.col("group_stddev").isNotNull() & (F.col("group_stddev") > 0)
                        & (dev > F.lit(n_sigma) * F.col("group_stddev")))


def check_period_coverage(
    df: DataFrame,
    ts: str,
    start,
    end,
    expected: DataFrame | None = None,
    dims: Sequence[str] = (),
    period_col: str = "day",
    grain: str = "day",
) -> DataFrame:
    """Periods that hold the days in ``[start, end]`` and no row, per dimension value.

    ``expected`` lists the dimension values to cover (one row each); the grid
    of periods is generated per value with ``sequence``/``explode``, never by a
    join.  NULL is a dimension value like any other.
    """
    spine = period_starts(start, end, grain)
    base = expected.select(*dims).distinct() if dims else df.sparkSession.range(1).select()
    grid = base.select(*dims, F.explode(spine).alias(period_col))
    present = df.select(*[F.col(d).alias(f"_seen_{d}") for d in dims], period_of(F.col(ts), grain).alias(f"_seen_{period_col}")).distinct()
    return grid.join(present, [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in (*dims, period_col)], "left_anti")


def check_sequence_gaps(df: DataFrame, keys: Sequence[str], seq: str,
                        start: int = 1) -> DataFrame:
    """Runs of missing numbers between ``start`` and the greatest present value, per key.

    Output: the key columns, ``missing_from`` and ``missing_to`` (inclusive).
    Distinct values are taken first; a window over each key's present numbers
    (one row per number) finds where the next number jumps.
    """
    from pyspark.sql import Window

    present = df.where(F.col(seq).isNotNull()).select(*keys, F.col(seq).cast("int").alias("_v")).where(
        F.col("_v") >= start).distinct()
    w = Window.partitionBy(*keys).orderBy("_v")
    prev = F.lag("_v").over(w)
    gaps = present.select(*keys, "_v", F.coalesce(prev, F.lit(start - 1)).alias("_prev"))
    return gaps.where(F.col("_v") > F.col("_prev") + 1).select(
        *keys,
        (F.col("_prev") + 1).cast("int").alias("missing_from"),
        (F.col("_v") - 1).cast("int").alias("missing_to"),
    )


def check_sequence_order(df: DataFrame, keys: Sequence[str], order_col: str, value: Column,
                         value_col: str = "stamp") -> DataFrame:
    """Rows whose value is below the greatest value among earlier rows of the same key.

    Earlier means smaller ``order_col``; rows sharing an ``order_col`` value are
    not earlier than each other.  Adds ``prior_max_<value_col>``.
    """
    from pyspark.sql import Window

    staged = df.withColumn(value_col, value)
    # Greatest value per (key, order) first, then the running max over strictly earlier orders.
    per_order = staged.groupBy(*keys, order_col).agg(F.max(value_col).alias("_m"))
    w_prev = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_order.select(*keys, order_col, F.max("_m").over(w_prev).alias("prior_max_" + value_col))
    out = staged.join(prior, [*keys, order_col], "inner")
    return out.where(F.col(value_col) < F.col("prior_max_" + value_col))
