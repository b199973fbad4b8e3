"""The hash-based incremental load as one lazy plan, and its table runner.

``incremental_load`` is a pure function from (source, current state) to the
next state.  ``load_table`` runs it against a :class:`VersionedTable`:

1. validate the bounds (before any Spark job),
2. select, deduplicate, project, cast, hash and stamp the batch,
3. add tracked columns the target lacks as typed NULLs, then rehash stored rows,
4. compute the change set once and checkpoint it (it is read twice),
5. write nothing when the change set is empty and no column was added,
6. otherwise write the next state to a new version and repoint the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layerline.context import LoadSpec, RunContext
from layerline.functions.hashing import data_hash, surrogate_key
from layerline.operators.changes import KEY, STORED_PREFIX, detect_changes
from layerline.operators.merge import append_new_columns, merge_preserve_columns, merge_upsert, merged_type, to_type
from layerline.operators.projection import (
    AUDIT_COLUMNS,
    apply_casts,
    interval_filter,
    project_business_columns,
    stamp_audit_columns,
    stamp_run_metadata,
)
from layerline.operators.versions import deduplicate
from layerline.sources.tables import ChangeTable, PartitionedTable, VersionedTable


class DuplicateKeyError(ValueError):
    """A batch holds two rows for one key and no version order was given."""


def select_batch(source: DataFrame, spec: LoadSpec, ctx: RunContext | None, filtered: bool) -> DataFrame:
    """Select, deduplicate, project, cast and hash the rows of one run (no stamps yet).

    The result has the business columns, ``tech_key_hash`` and the internal
    ``data_hash``.
    """
    df = source
    if filtered and spec.ts_cols:
        start, end = ctx.bounds()
        df = interval_filter(df, start, end, spec.ts_cols)
    # Only the columns the load needs travel through the shuffle.
    needed = list(spec.business_cols) + [c for c in spec.order_by if c not in spec.business_cols]
    df = apply_casts(df.select(*needed), spec.casts).withColumn(KEY, surrogate_key(spec.key_cols))
    if spec.order_by:
        # Versions are grouped by the key hash, the merge key itself: the batch is
        # then already partitioned for the join with the stored rows.
        df = deduplicate(df, [KEY], spec.order_by)
    df = project_business_columns(df, [*spec.business_cols, KEY])
    return df.withColumn("data_hash", data_hash(spec.data_cols, df.schema))


def stamp_batch(batch: DataFrame, ctx: RunContext) -> DataFrame:
    """Add this run's stamps (modification stamps equal creation stamps until resolved)."""
    return stamp_audit_columns(stamp_run_metadata(batch, ctx), ctx)


def prepare_batch(source: DataFrame, spec: LoadSpec, ctx: RunContext, filtered: bool) -> DataFrame:
    """Select, deduplicate, project, cast, hash and stamp the rows of one run."""
    return stamp_batch(select_batch(source, spec, ctx, filtered), ctx)


def assert_unique_keys(batch: DataFrame, key: Sequence[str] = (KEY,)) -> None:
    """Fail when a batch holds a key twice (without a version order, reruns would flip rows)."""
    dup = batch.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(
            f"batch holds key hash {dup[0][KEY]} {dup[0]['count']} times; give LoadSpec.order_by"
        )


def output_columns(spec: LoadSpec, target: DataFrame | None = None) -> list[str]:
    """Business columns, then columns only the target has, then the audit columns."""
    cols = list(spec.business_cols)
    if target is not None:
        lower = {c.lower() for c in cols} | set(AUDIT_COLUMNS)
        cols += [c for c in target.columns if c.lower() not in lower]
    return cols + list(AUDIT_COLUMNS)


def kept_columns(spec: LoadSpec, target: DataFrame) -> list[str]:
    """Columns that keep their stored value on update: those of the spec, and those the source no longer has."""
    known = {c.lower() for c in (*spec.business_cols, *AUDIT_COLUMNS)}
    return [*spec.preserve, *(c for c in target.columns if c.lower() not in known and c not in spec.preserve)]


def initial_load(source: DataFrame, spec: LoadSpec, ctx: RunContext) -> DataFrame:
    """First run or full refresh: every source row, hashed and stamped."""
    batch = prepare_batch(source, spec, ctx, filtered=False)
    return batch.select(*output_columns(spec))


def align_to_target(batch: DataFrame, target: DataFrame, spec: LoadSpec) -> tuple[DataFrame, DataFrame, list[str]]:
    """Make batch and target comparable before hashing.

    Batch columns are cast to the stored types (a value stored in another type
    would otherwise look changed on every run), and tracked columns or nested
    fields the target lacks are added to it as typed NULLs so stored rows can
    be rehashed.
    """
    stored_types = {f.name.lower(): f for f in target.schema}
    casts, wider, added = {}, {}, []
    for f in batch.schema:
        if f.name not in spec.business_cols:
            continue
        stored = stored_types.get(f.name.lower())
        if stored is None:
            added.append((f.name, f.dataType))
            continue
        both = merged_type(stored.dataType, f.dataType)
        if both.simpleString() != f.dataType.simpleString():
            casts[f.name] = to_type(F.col(f.name), f.dataType, both)
        if both.simpleString() != stored.dataType.simpleString():
            wider[stored.name] = to_type(F.col(stored.name), stored.dataType, both)
    if casts:
        batch = batch.withColumns(casts)
    if casts or wider:
        batch = batch.withColumn("data_hash", data_hash(spec.data_cols, batch.schema))
    if wider:
        target = target.withColumns(wider)
    return batch, append_new_columns(target, added), [name for name, _ in added] + list(wider)


def change_set(batch: DataFrame, target: DataFrame, spec: LoadSpec, newer=None, carry_extra=()) -> DataFrame:
    """The rows one incremental run writes, with ``change_type`` and stored values for the merge."""
    business = set(spec.business_cols) | set(AUDIT_COLUMNS)
    carry = list(spec.preserve) + [c for c in target.columns if c not in business] + list(carry_extra)
    return detect_changes(batch, target, spec, carry=carry, newer=newer)


def incremental_load(source: DataFrame, target: DataFrame, spec: LoadSpec, ctx: RunContext) -> DataFrame:
    """Next state of ``target`` after one interval of ``source`` (lazy)."""
    ctx.validate(filtered=bool(spec.ts_cols))
    batch = prepare_batch(source, spec, ctx, filtered=True)
    batch, target, _ = align_to_target(batch, target, spec)
    changes = change_set(batch, target, spec)
    return merge_upsert(target, changes, output_columns(spec, target), preserve=kept_columns(spec, target))


@dataclass(frozen=True)
class LoadResult:
    """What one run did to its table."""

    job_id: str
    inserted: int
    updated: int
    columns_added: tuple[str, ...]
    written: bool
    version_path: str | None


def load_table(
    spark: SparkSession,
    source: DataFrame,
    table: VersionedTable,
    spec: LoadSpec,
    ctx: RunContext,
    full_refresh: bool = False,
    description: str | None = None,
    column_docs: dict[str, str] | None = None,
    selected: DataFrame | None = None,
    newer=None,
    newer_cols: tuple[str, ...] = (),
) -> LoadResult:
    """Run one load into ``table``: initial when it does not exist or on full refresh.

    ``selected`` is this run's batch already selected and hashed (see
    :func:`select_batch`), for callers that stage many runs' batches at once.
    ``newer`` is an optional recency predicate (over batch columns and the
    stored ``newer_cols`` as ``_stored_<col>``) a changed row must pass.
    """
    incremental = table.exists(spark) and not full_refresh
    ctx.validate(filtered=incremental and bool(spec.ts_cols))
    if not incremental:
        state = initial_load(source, spec, ctx)
        if not spec.order_by:
            assert_unique_keys(state)
        path = table.publish(state, ctx.job_id, description, column_docs)
        n = spark.read.parquet(path).count()
        return LoadResult(ctx.job_id, n, 0, (), True, path)

    target = table.read(spark)
    if selected is not None:
        batch = stamp_batch(selected, ctx)
    else:
        batch = prepare_batch(source, spec, ctx, filtered=True)
    if not spec.order_by:
        assert_unique_keys(batch)
    batch, target, added = align_to_target(batch, target, spec)
    # The change set is read twice (anti join and union): write it once next to
    # the table's versions, which also cuts its lineage.
    changes_path = table.new_version_path(f"changes-{ctx.job_id}")
    seen = Observation(f"changes_{ctx.job_id}")
    # Creation date each written row ends with: the stored one for updates.
    final_created = F.when(F.col("change_type") == "update", F.col(STORED_PREFIX + "created_ts")).otherwise(
        F.col("created_ts"))
    change_set(batch, target, spec, newer, newer_cols).observe(
        seen,
        F.count(F.when(F.col("change_type") == "insert", 1)).alias("inserted"),
        F.count(F.when(F.col("change_type") == "update", 1)).alias("updated"),
        # One entry per load date touched: bounded by the days loads ran on, not by rows.
        F.collect_set(F.to_date(final_created)).alias("load_dates"),
    ).write.parquet(changes_path)
    inserted, updated = seen.get["inserted"], seen.get["updated"]
    changes = spark.read.parquet(changes_path)
    if inserted + updated == 0 and not added:
        return LoadResult(ctx.job_id, 0, 0, (), False, None)
    kept = kept_columns(spec, target)
    if isinstance(table, ChangeTable):
        rows = merge_preserve_columns(changes, kept).select(*output_columns(spec, target))
        path = table.add_rows(rows)
        table.describe(spark, description, column_docs)
        return LoadResult(ctx.job_id, inserted, updated, tuple(added), True, path)
    if isinstance(table, PartitionedTable) and not added:
        # Only the partitions of updated keys and of this run's inserts are rewritten.
        touched = table.read_partitions(spark, seen.get["load_dates"])
        nxt = merge_upsert(touched, changes, output_columns(spec, target), preserve=kept)
        table.overwrite_partitions(nxt)
        table.describe(spark, description, column_docs)
        return LoadResult(ctx.job_id, inserted, updated, (), True, None)
    nxt = merge_upsert(target, changes, output_columns(spec, target), preserve=kept)
    path = table.publish(nxt, ctx.job_id, description, column_docs)
    return LoadResult(ctx.job_id, inserted, updated, tuple(added), True, path)


def public_change_set(changes: DataFrame, spec: LoadSpec) -> DataFrame:
    """The change set as a report: business columns, stamps, ``change_type``."""
    cols = [c for c in changes.columns if not c.startswith(STORED_PREFIX)]
    return changes.select(*cols)
