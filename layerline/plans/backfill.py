"""Backfill: a series of intervals loaded in order, resumable, in one pass over the source.

Loading interval after interval costs several jobs each, however little an
interval holds.  Here all batches are selected at once.  For every key, its
batches are compared in the order of their runs: a payload that differs from
the run before is an update, the first one of an unknown key an insert.  The
result is what single runs would have written, stored as a run of its own for
every interval.

The log is written first and counts an interval as done once its run is
registered in the table.  A restart goes on at the first interval that isn't.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.context import LoadSpec, RunContext
from layerline.functions.hashing import data_hash, surrogate_key
from layerline.operators.changes import KEY, STORED_PREFIX, stored_rows
from layerline.operators.projection import apply_casts, interval_filter, project_business_columns
from layerline.operators.versions import deduplicate
from layerline.plans.incremental import align_to_target, assert_unique_keys, kept_columns, output_columns
from layerline.sources.tables import RUN, ChangeTable, replace_in_table

RUNS = ("run int, data_interval_start string, data_interval_end string, dbt_loaded_at timestamp, job_id string, "
        "created_ts timestamp, created_by string, modified_ts timestamp, modified_by string")


def daily_contexts(start: _dt.date, end: _dt.date, job_prefix: str, actor: str,
                   run_hour: int = 6) -> list[RunContext]:
    """One context per day d in ``[start, end)``: interval ``[d, d+1)``, run at d+1 ``run_hour``:00 UTC."""
    out = []
    d = start
    while d < end:
        nxt = d + _dt.timedelta(days=1)
        run = _dt.datetime(nxt.year, nxt.month, nxt.day, run_hour, tzinfo=_dt.timezone.utc)
        out.append(RunContext(run, d.isoformat(), nxt.isoformat(), f"{job_prefix}{d:%Y%m%d}", actor))
        d = nxt
    return out


def monthly_contexts(start: _dt.date, end: _dt.date, job_prefix: str, actor: str,
                     run_hour: int = 6) -> list[RunContext]:
    """One context per month from ``start`` (a first day) up to ``end``."""
    out = []
    d = start.replace(day=1)
    while d < end:
        nxt = (d.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
        run = _dt.datetime(nxt.year, nxt.month, nxt.day, run_hour, tzinfo=_dt.timezone.utc)
        out.append(RunContext(run, d.isoformat(), nxt.isoformat(), f"{job_prefix}{d:%Y%m}", actor))
        d = nxt
    return out


def in_order(contexts: list[RunContext]) -> bool:
    """Whether the intervals follow each other without overlap."""
    bounds = [c.bounds() for c in contexts]
    return all(a[1] <= b[0] for a, b in zip(bounds, bounds[1:])) and all(s < e for s, e in bounds)


def days_of_runs(spark: SparkSession, contexts: list[RunContext], first_run: int) -> DataFrame:
    """``day`` and ``run``: one row for each day of the intervals."""
    days = [(start + _dt.timedelta(days=n), first_run + i) for i, ctx in enumerate(contexts)
            for start, end in [ctx.bounds()] for n in range((end - start).days)]
    return spark.createDataFrame(days, "day date, run int")


def stamp_days(ts_cols: tuple[str, ...]) -> Column:
    return F.array_distinct(F.array_compact(F.array(*[F.to_date(F.col(c)) for c in ts_cols])))


def select_batches(rows: DataFrame, spec: LoadSpec, days: DataFrame) -> DataFrame:
    """The batches of all runs, hashed: a row for each ``run`` and key.

    A row belongs to every run whose interval holds the date of one of its stamps.
    """
    needed = list(dict.fromkeys([*spec.business_cols, *spec.order_by]))
    tagged = rows.select(*needed, F.explode(stamp_days(spec.ts_cols)).alias("day")).join(F.broadcast(days), "day").drop("day")
    keyed = apply_casts(tagged, spec.casts).withColumn(KEY, surrogate_key(spec.key_cols))
    if spec.order_by:
        keyed = deduplicate(keyed, [RUN, KEY], spec.order_by)
    batches = project_business_columns(keyed, [*spec.business_cols, KEY, RUN])
    return batches.withColumn("data_hash", data_hash(spec.data_cols, batches.schema))


def changes_of_runs(batches: DataFrame, target: DataFrame, spec: LoadSpec, stamps: DataFrame) -> DataFrame:
    """What each run inserts into ``target`` or updates, given what the runs before it did.

    ``stamps`` holds a row for each run.  A key has at most one row for each
    run, so no key gathers more rows than there are runs.
    """
    kept = kept_columns(spec, target)
    joined = batches.join(stored_rows(target, batches, spec, kept), KEY, "left").join(F.broadcast(stamps), RUN)
    by_key = Window.partitionBy(KEY).orderBy(RUN)
    stored = F.col(STORED_PREFIX + "key").isNotNull()
    before = F.coalesce(F.lag("data_hash").over(by_key), F.col(STORED_PREFIX + "hash"))
    first = lambda c: F.first(c).over(by_key) if c in joined.columns else F.lit(None)
    found = joined.withColumns({"_before": before, **{
        c: F.when(stored, F.col(STORED_PREFIX + c)).otherwise(first(c)) for c in kept}})
    changed = found.where(F.col("_before").isNull() | (F.col("_before") != F.col("data_hash")))
    return changed.select(*output_columns(spec, target), RUN, F.col("_before").isNull().alias("is_insert"))


def replay(source: DataFrame, table: ChangeTable, spec: LoadSpec, contexts: list[RunContext], log: str, log_path: str) -> None:
    """Load the intervals of ``contexts``, which must be in order, into ``table``."""
    spark, started = source.sparkSession, time.monotonic()
    first_run = table.last_run(spark) + 1
    folder = table.new_version_path(f"runs-{first_run}")
    days = days_of_runs(spark, contexts, first_run)
    rows = interval_filter(source, contexts[0].bounds()[0], contexts[-1].bounds()[1], spec.ts_cols)
    select_batches(rows, spec, days).write.parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    if not spec.order_by:
        assert_unique_keys(batches, [RUN, KEY])

    target = table.read(spark)
    aligned, target, _ = align_to_target(batches, target, spec)
    stamps = spark.createDataFrame(
        [(first_run + i, c.interval_start, c.interval_end, c.run_ts, c.job_id, c.run_ts, c.actor, c.run_ts, c.actor)
         for i, c in enumerate(contexts)], RUNS)
    changes = changes_of_runs(aligned, target, spec, stamps)
    # One file for each run, or more where a run is large.
    changes.hint("rebalance", RUN).write.partitionBy(RUN).parquet(f"{folder}/changes")

    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    written = spark.read.schema(changes.schema).parquet(f"{folder}/changes").groupBy(RUN).agg(
        count(F.col("is_insert"), "inserted"), count(~F.col("is_insert"), "updated"))
    selected = rows.groupBy(stamp_days(spec.ts_cols).alias("days")).count().select(
        "days", "count", F.explode("days").alias("day")).join(F.broadcast(days), "day").dropDuplicates(["days", RUN]).groupBy(
        RUN).agg(F.sum("count").alias("selected_rows"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    entries = stamps.join(selected, RUN, "left").join(batches.groupBy(RUN).agg(F.count("*").alias("keys")), RUN, "left").join(
        written, RUN, "left").select(
        "job_id", F.col("data_interval_start").alias("interval_start"), F.col("data_interval_end").alias("interval_end"), RUN,
        *[number(F.col(c)).alias(c) for c in ("selected_rows", "inserted", "updated")],
        number(F.col("keys") - number(F.col("inserted")) - number(F.col("updated"))).alias("unchanged"),
        (F.lit(target.count()) + F.sum(number(F.col("inserted"))).over(Window.orderBy(RUN))).alias("table_rows"),
        F.lit((time.monotonic() - started) / len(contexts)).alias("seconds"), F.current_timestamp().alias("recorded_at"),
        F.lit(table.location(spark)).alias("table_version"))
    group = folder.rsplit("/", 1)[1]
    replace_in_table(entries.withColumn("pass", F.lit(group)), log, log_path, "pass", group)
    table.add_runs(spark, f"{folder}/changes", range(first_run, first_run + len(contexts)), changes.drop("is_insert").schema)


def log_name(table: ChangeTable) -> str:
    return f"{table.name}_progress"


def completed_intervals(spark: SparkSession, table: ChangeTable) -> DataFrame:
    """The log's row for every interval that the table holds.

    ``seconds`` is the interval's share of the time of its pass.
    """
    log = spark.table(log_name(table)).where(
        (F.col("table_version") == table.location(spark)) & (F.col(RUN) <= table.last_run(spark)))
    return deduplicate(log, [RUN], ["recorded_at"]).drop("table_version", "pass")


def backfill(source: DataFrame, table: ChangeTable, spec: LoadSpec, contexts: Iterable[RunContext], log_path: str,
             stop_after: int | None = None, together: int = 200) -> list[str]:
    """Load ``contexts`` in order into ``table`` and return the jobs done; those that an earlier call completed are skipped.

    The table must exist (create it empty first), so that every run filters.
    Up to ``together`` intervals share a pass over their part of the source,
    which is what a stop can lose; intervals that overlap have one each.
    ``stop_after`` ends the call after that many intervals, as a stop would.
    """
    spark, contexts = source.sparkSession, list(contexts)
    if not spec.ts_cols:
        raise ValueError("a backfill needs the stamps that its intervals select by")
    for ctx in contexts:
        ctx.validate(filtered=True)
    if not table.exists(spark):
        raise ValueError(f"{table.name} does not exist; a backfill starts from an existing table")
    done = set()
    if spark.catalog.tableExists(log_name(table)):
        done = {r[0] for r in completed_intervals(spark, table).select("job_id").collect()}
    todo = [c for c in contexts if c.job_id not in done][:stop_after]
    size = together if in_order(contexts) else 1
    for at in range(0, len(todo), size):
        replay(source, table, spec, todo[at:at + size], log_name(table), log_path)
    return [c.job_id for c in todo]
