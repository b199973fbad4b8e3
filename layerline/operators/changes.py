"""Change detection: which batch rows are new, which changed.

The batch is left-joined to the stored rows on ``tech_key_hash``.  Before the
join the target is reduced to the keys present in the batch with a semi join;
adaptive execution turns that into a broadcast when the batch's key list is
small at run time (an incremental interval against a large table), so the
full target is scanned once and never shuffled.  When the batch is large the
same plan falls back to sort-merge joins that share one partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.context import LoadSpec
from layerline.functions.hashing import data_hash
from layerline.operators.projection import resolve_modified_stamps

KEY = "tech_key_hash"
STORED_PREFIX = "_stored_"


def stored_rows(target: DataFrame, batch: DataFrame, spec: LoadSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Stored rows whose key occurs in the batch, with their payload rehashed.

    The hash is recomputed from stored values, so the tracked list can change
    between runs.  ``carry`` names stored columns kept for the merge (the
    columns written on insert only, and columns the batch no longer has).
    """
    reduced = target.join(batch.select(KEY), KEY, "left_semi")
    cols = [
        F.col(KEY),
        data_hash(spec.data_cols, target.schema).alias(STORED_PREFIX + "hash"),
        F.lit(True).alias(STORED_PREFIX + "key"),
        F.col("modified_ts").alias(STORED_PREFIX + "modified_ts"),
        F.col("modified_by").alias(STORED_PREFIX + "modified_by"),
    ]
    cols += [F.col(c).alias(STORED_PREFIX + c) for c in carry if c not in ("modified_ts", "modified_by")]
    return reduced.select(*cols)


def detect_changes(batch: DataFrame, target: DataFrame, spec: LoadSpec, carry: Sequence[str] = (),
                   newer: Column | None = None) -> DataFrame:
    """New or changed batch rows, with resolved modification stamps.

    ``batch`` carries ``tech_key_hash`` and ``data_hash`` plus this run's
    stamps.  The result has the batch columns without ``data_hash``, a
    ``change_type`` of ``insert`` or ``update``, and ``_stored_*`` columns for
    the merge.  Unchanged keys are absent.  ``newer``, when given, is a
    predicate over batch and ``_stored_*`` columns that a stored key's batch
    row must also pass to replace it (a recency test).
    """
    stored = stored_rows(target, batch, spec, carry)
    joined = batch.join(stored, KEY, "left")
    is_new = F.col(STORED_PREFIX + "key").isNull()
    changed = F.col(STORED_PREFIX + "hash") != F.col("data_hash")
    replace = changed if newer is None else (changed & newer)
    picked = joined.where(is_new | replace)
    picked = resolve_modified_stamps(
        picked,
        matched=STORED_PREFIX + "key",
        stored_hash=STORED_PREFIX + "hash",
        batch_hash="data_hash",
        stored_modified_ts=STORED_PREFIX + "modified_ts",
        stored_modified_by=STORED_PREFIX + "modified_by",
    )
    picked = picked.withColumn("change_type", F.when(is_new, F.lit("insert")).otherwise(F.lit("update")))
    drop = ["data_hash", STORED_PREFIX + "hash", STORED_PREFIX + "key",
            STORED_PREFIX + "modified_ts", STORED_PREFIX + "modified_by"]
    return picked.drop(*drop)


def new_records(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch rows whose key hash is absent from the target."""
    return batch.join(target.select(KEY), KEY, "left_anti")


def changed_records(batch: DataFrame, target: DataFrame, spec: LoadSpec) -> DataFrame:
    """Batch rows whose key is stored with a different payload hash.

    Adds ``stored_hash`` (recomputed from the stored row) and the stored
    columns under a ``stored_`` prefix for reporting.
    """
    stored = target.join(batch.select(KEY), KEY, "left_semi").select(
        F.col(KEY),
        data_hash(spec.data_cols, target.schema).alias("stored_hash"),
        *[F.col(c).alias("stored_" + c) for c in spec.data_cols],
    )
    return batch.join(stored, KEY, "inner").where(F.col("stored_hash") != F.col("data_hash"))
