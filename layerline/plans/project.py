"""One scheduled run over many tables: loads side by side, each failure kept to its own table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.context import LoadSpec, RunContext
from layerline.plans.backfill import backfill, completed_intervals
from layerline.plans.incremental import load_table
from layerline.sources.tables import ChangeTable, replace_in_table

SUMMARY = ("table_name string, job_id string, selected_rows bigint, inserted bigint, updated bigint, unchanged bigint, "
           "table_rows bigint, error string")


@dataclass(frozen=True)
class TableLoad:
    """A table of the project; ``source`` gives its source rows as a run sees them."""

    name: str
    table: ChangeTable
    spec: LoadSpec
    source: Callable[[RunContext], DataFrame]


def load_once(spark: SparkSession, load: TableLoad, ctx: RunContext, root: str) -> tuple:
    """Run one load and return its counts: the first load of a table takes all rows, later ones their interval."""
    source = load.source(ctx)
    if load.table.exists(spark):
        backfill(source, load.table, load.spec, [ctx], f"{root}/{load.name}_progress")
        done = completed_intervals(spark, load.table).where(F.col("job_id") == ctx.job_id).first()
        return tuple(done[c] for c in ("selected_rows", "inserted", "updated", "unchanged", "table_rows"))
    inserted = load_table(spark, source, load.table, load.spec, ctx).inserted
    return source.count(), inserted, 0, 0, inserted


def load_tables(spark: SparkSession, loads: Sequence[TableLoad], contexts: Sequence[RunContext], summary: str, root: str,
                side_by_side: int = 4) -> DataFrame:
    """Run the loads of ``contexts`` in order for every table, several tables at a time.

    Returns a row for each table and load, also stored in the table
    ``summary``.  A load that fails has its ``error`` there and no counts; its
    table keeps the state before it and is left out of the loads that follow,
    while other tables go on.  Every table has a scheduler pool of its own, so
    that with ``spark.scheduler.mode=FAIR`` a large one can't hold up the rest.
    """
    def run(load: TableLoad) -> list[tuple]:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", load.name)
        rows = []
        for ctx in contexts:
            try:
                rows.append((load.name, ctx.job_id, *load_once(spark, load, ctx, root), None))
            except Exception as failure:  # any failure is this table's own; it is reported, not hidden
                return [*rows, (load.name, ctx.job_id, None, None, None, None, None, f"{type(failure).__name__}: {failure}")]
        return rows

    with ThreadPoolExecutor(side_by_side) as pool:
        found = spark.createDataFrame([row for rows in pool.map(inheritable_thread_target(spark)(run), loads) for row in rows], SUMMARY)
    for ctx in contexts:
        replace_in_table(found.where(F.col("job_id") == ctx.job_id), summary, f"{root}/load_summary", "job_id", ctx.job_id)
    return found
