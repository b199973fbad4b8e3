"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables.

1. A fingerprint's bit is set if it is set in more than half of the hashes of
   the text's word shingles.  Equal fingerprints become one node.
2. Two 64-bit fingerprints that differ in at most ``d`` bits agree in at least
   two of ``d + 2`` blocks of bits.  Fingerprints are brought together under
   every pair of blocks, so no link is missed.
3. Among those, the Hamming distances to fixed reference fingerprints (pivots)
   are tabulated.  By the triangle inequality a pair whose distances to any
   pivot differ by more than ``d`` is farther apart than ``d``; the rest are
   compared bit by bit.
4. Each task returns a spanning forest of its links, not every pair, and the
   forests are merged into connected components.

Fingerprints that share two blocks with very many others are cut into chunks,
and every pair of chunks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from layerline.llm.components import components
from layerline.llm.store import saved

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
CHUNK = 2_000
ROWS_PER_TASK = 200_000

#: The eight bits of every byte value, lowest first, for counting bits by byte.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text, as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype="<u8")
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048).reshape(8, 256)
    majority = (by_byte @ _BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(shingle: int):
    """Column function: signed 64-bit fingerprint of a text column."""

    @pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], dtype=np.uint64).view(np.int64))

    return of


def blocks(max_bits: int) -> list[int]:
    """Bit masks, as signed numbers, of every pair of ``max_bits + 2`` blocks."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(single, 2))]


def spanning_forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For links between positions below ``n``: every linked position but the least of its component, and that least one."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = np.flatnonzero(label != np.arange(n))
    return linked, label[linked]


def close_pairs(task: np.ndarray, side: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links between rows of the same task.

    ``side`` is -1 where all rows of the task are compared with each other;
    otherwise only rows of different sides are.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], task))
    task, side, prints, table = task[order], side[order], prints[order], table[order]
    left, right, n = [], [], len(prints)
    held, at, step = 0, np.arange(n), 0
    while len(at):
        step += 1
        at = at[at + step < n]
        # In order of the first pivot's distance: once too far, so are all that follow.
        at = at[(task[at] == task[at + step]) & (table[at + step, 0] - table[at, 0] <= max_bits)]
        to = at + step
        near = np.abs(table[at] - table[to]).max(axis=1, initial=0) <= max_bits
        near &= (side[at] < 0) | (side[at] != side[to])
        x, y = at[near], to[near]
        linked = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
        left.append(x[linked])
        right.append(y[linked])
        held += int(linked.sum())
        if held > 4 * n + 1_000_000 or not len(at):
            x, y = spanning_forest(np.concatenate(left), np.concatenate(right), n)
            left, right, held = [x], [y], len(x)
    return (order[np.concatenate(left)], order[np.concatenate(right)]) if left else (order[:0], order[:0])


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes`` (``id``, distinct ``fingerprint``) within ``max_bits`` of each other."""
    masks = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(blocks(max_bits))])
    keyed = nodes.select("id", "fingerprint", F.explode(masks).alias("k")).select("id", "fingerprint", "k.*")
    shared = keyed.groupBy("band", "bits").count().where("count > 1").select(
        "band", "bits", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    met = keyed.join(shared, ["band", "bits"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    tasks = saved(met.select(
        "id", "fingerprint",
        F.xxhash64("band", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side")), "simhash-tasks")
    # Rows of a chunk meet their own chunk once with side -1 and others with their side.
    count = max(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), tasks.count() // ROWS_PER_TASK + 1)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = close_pairs(rows["task"].to_numpy(), rows["side"].to_numpy(),
                           rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[x], "b": ids[y]})

    return tasks.groupBy(F.pmod("task", F.lit(count)).alias("part")).applyInPandas(
        lambda rows: compare(rows), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (signed 64-bit), ``component_id`` and ``component`` for every row of ``docs``.

    ``component_id`` is the least key that can be reached over links of at
    most ``max_bits`` differing bits, NULL where no row reached has a key.
    ``component`` names every group by its least fingerprint.  Texts that are
    NULL, empty or without words have fingerprint zero and are linked like
    others; long ones are read whole.  Repeated rows get equal results.
    """
    prints = saved(docs.select(F.col(key).alias("id"), fingerprints(shingle)(F.col(text)).alias("fingerprint")),
                   "simhash-prints")
    # Fingerprints are linked, not keys, so that those which only rows without a key have can lead from one to another.
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-nodes")
    found = components(links(nodes.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits))
    grouped = saved(nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), "simhash-groups")
    named = grouped.join(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "component").select(
        "fingerprint", "component_id", "component")
    return prints.join(named, "fingerprint", "left").select(F.col("id").alias(key), "fingerprint", "component_id", "component")


def keep_first(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the least key.

    Of repeated rows with that key one stays.  Where no row of a group has a
    key, one with the least fingerprint stays.
    """
    text, shingle = options.get("text", "text"), options.get("shingle", 3)
    found = near_duplicates(docs, key, **options)
    first = found.where(F.col(key) == F.col("component_id")).select(F.col(key).alias("first")).distinct()
    keyed = docs.join(first, docs[key] == first["first"], "left_semi").dropDuplicates([key])
    alone = found.where("component_id is null").select(F.col("component").alias("alone")).distinct()
    unkeyed = docs.where(F.col(key).isNull()).withColumn("_fingerprint", fingerprints(shingle)(F.col(text)))
    unkeyed = unkeyed.join(alone, F.col("_fingerprint") == F.col("alone"), "left_semi").dropDuplicates(["_fingerprint"])
    return keyed.unionByName(unkeyed.drop("_fingerprint"))
