"""Recording check outcomes.

Each check is a DataFrame of failing rows (or groups).  All checks are counted
in one job: the failing rows of every check are tagged and counted together
with a hash aggregate, and checks with no failing row are filled in as passes.
Up to ``sample_size`` failing rows per check are kept as JSON text, taken with
an ordered limit per check (a top-k, not a sort of all failures).  Results
and samples are appended to tables in the checks namespace; with
``enabled=False`` nothing is written and the results are still returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.context import RunContext
from layerline.functions.dates import timestamp_literal
from layerline.sources.tables import ensure_namespace, replace_in_table

RESULT_COLUMNS = ("job_id", "run_ts", "table_name", "check_name", "status", "failures")


@dataclass(frozen=True)
class Check:
    """A named check on a table: the DataFrame of its failing rows."""

    table_name: str
    check_name: str
    failing: DataFrame


def run_checks(spark: SparkSession, checks: Sequence[Check], ctx: RunContext) -> DataFrame:
    """One result row per check: status ``fail`` when it has failing rows, else ``pass``."""
    tagged = None
    for c in checks:
        part = c.failing.select(F.lit(c.table_name).alias("table_name"), F.lit(c.check_name).alias("check_name"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("failures"))
    listed = spark.createDataFrame([(c.table_name, c.check_name, i) for i, c in enumerate(checks)],
                                   "table_name string, check_name string, _order int")
    joined = listed.join(counts, ["table_name", "check_name"], "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return joined.orderBy("_order").select(
        F.lit(ctx.job_id).alias("job_id"),
        timestamp_literal(ctx.run_ts).alias("run_ts"),
        "table_name",
        "check_name",
        F.when(failures > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
        failures.alias("failures"),
    )


def failure_samples(checks: Sequence[Check], ctx: RunContext, sample_size: int = 10) -> DataFrame:
    """Up to ``sample_size`` failing rows per check, as JSON text (ordered, so repeatable)."""
    out = None
    for c in checks:
        rows = c.failing.select(F.to_json(F.struct(*[F.col(x) for x in c.failing.columns])).alias("row_json"))
        part = rows.orderBy("row_json").limit(sample_size).select(
            F.lit(ctx.job_id).alias("job_id"), F.lit(c.table_name).alias("table_name"),
            F.lit(c.check_name).alias("check_name"), "row_json")
        out = part if out is None else out.unionByName(part)
    return out


def record_check_results(
    spark: SparkSession,
    checks: Sequence[Check],
    ctx: RunContext,
    results_table: str,
    samples_table: str,
    root: str,
    sample_size: int = 10,
    enabled: bool = True,
) -> DataFrame:
    """Run the checks, store results and failing-row samples, and return the results.

    Both tables keep the rows of every job; those of a job that is run again
    are replaced.  ``root`` is the folder under which they keep their files.
    """
    results = run_checks(spark, checks, ctx)
    if not enabled:
        return results
    for rows, table in ((results, results_table), (failure_samples(checks, ctx, sample_size), samples_table)):
        replace_in_table(rows, table, f"{root}/{table.replace('.', '/')}", "job_id", ctx.job_id)
    return spark.table(results_table).where(F.col("job_id") == ctx.job_id).select(*results.columns)


def keep_results(results: DataFrame, table: str, root: str, run: str = "run_date") -> None:
    """Store the results of one or more runs; a run that is repeated replaces its own."""
    spark = results.sparkSession
    namespace = table.split(".")[0]
    ensure_namespace(spark, namespace, f"{root}/{namespace}.db")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in results.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (`{run}`) "
              f"LOCATION '{root}/{table.replace('.', '/')}'")
    # With dynamic overwriting, only the partitions of these runs are replaced.
    stored = results.select(*[c for c in results.columns if c != run], run)
    stored.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)


def with_changes(history: DataFrame, run: str = "run_date", rule: str = "rule") -> DataFrame:
    """Add ``change`` to stored results: ``new_failure``, ``fixed`` or ``unchanged`` since the rule's run before.

    Derived on reading, so it stays right when an earlier run is repeated.
    """
    before = F.lag("status", 1, "pass").over(Window.partitionBy(rule).orderBy(run))
    changed = F.when(F.col("status") == before, "unchanged").when(F.col("status") == "fail", "new_failure").otherwise("fixed")
    return history.withColumn("change", changed)
