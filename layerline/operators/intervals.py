"""Overlapping time intervals within a group, without comparing all pairs.

Two half-open intervals ``[s1, e1)`` and ``[s2, e2)`` overlap exactly when
the later-starting one starts before the earlier one ends.  Each interval is
therefore registered in every day bucket it covers, and each interval's start
probes only its own start day: an equi-join on (group, day) finds every
overlapping pair once, and pairs that do not share a day are never formed.
The work grows with the number of overlapping pairs and interval lengths in
days, not with the square of a group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F




def overlapping_pairs(df: DataFrame, group: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs of rows of one ``group`` whose ``[start, end)`` intervals overlap.

    Rows need non-NULL group, start and end with ``end > start``.  Output: the
    group, ``id_col``, ``other_<id_col>`` (``id_col < other``), and
    ``overlap_seconds`` (shared seconds, truncated).
    """
    rows = df.where(F.col(group).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
                    & (F.col(end) > F.col(start))).select(group, id_col, start, end)
    last_day = F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    covers = rows.select(
        F.col(group).alias("_g"), F.col(id_col).alias("_a_id"), F.col(start).alias("_a_s"), F.col(end).alias("_a_e"),
        F.explode(F.sequence(F.to_date(F.col(start)), last_day, F.expr("INTERVAL 1 DAY"))).alias("_day"))
    probes = rows.select(
        F.col(group).alias("_g"), F.col(id_col).alias("_b_id"), F.col(start).alias("_b_s"), F.col(end).alias("_b_e"),
        F.to_date(F.col(start)).alias("_day"))
    # b starts inside a; for equal starts, the pair is produced from the side with the smaller id only.
    cond = ((F.col("_b_s") > F.col("_a_s")) | ((F.col("_b_s") == F.col("_a_s")) & (F.col("_b_id") > F.col("_a_id")))) \
        & (F.col("_b_s") < F.col("_a_e"))
    pairs = covers.join(probes, ["_g", "_day"], "inner").where(cond)
    lo = F.greatest("_a_s", "_b_s")
    hi = F.least("_a_e", "_b_e")
    seconds = F.floor((F.unix_micros(hi) - F.unix_micros(lo)) / F.lit(1_000_000)).cast("bigint")
    first = F.least("_a_id", "_b_id")
    second = F.greatest("_a_id", "_b_id")
    return pairs.select(
        F.col("_g").alias(group),
        first.alias(id_col),
        second.alias("other_" + id_col),
        seconds.alias("overlap_seconds"),
    )
