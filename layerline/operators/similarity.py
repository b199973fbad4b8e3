"""Near-duplicate text detection with MinHash and locality-sensitive hashing.

1. Texts are normalised (lower case, runs of white space collapsed) and exact
   copies are collapsed to one row per distinct text first, so a text
   repeated by a large share of the rows costs one signature, not millions.
2. Each distinct text gets a MinHash signature over its character shingles,
   computed with built-in higher-order functions (no Python).
3. Signatures are cut into bands; texts sharing a band hash form a bucket.
4. All texts of a bucket are compared by the Jaccard similarity of their
   shingle sets.  Large buckets are cut into chunks, and every pair of chunks
   is a task of its own.  A task returns a link from each text to the first of
   its group, not every pair, so the links grow with the bucket's size only.
5. Links are merged into groups by iterative min-label propagation,
   writing each round's labels to the run folder to cut the lineage.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1_000
ROWS_PER_PART = 20_000


def normalise_text(c: str) -> F.Column:
    """Lower case, white space runs collapsed to one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(F.col(c)), r"(?U)\s+", " "))


def shingles(chars: F.Column, k: int) -> F.Column:
    """Distinct character ``k``-grams from a column holding the text's characters as an array.

    Pass a column reference (``F.split(text, "")`` materialised first): each
    gram is then an O(k) slice.  Taking substrings by position would rescan
    the UTF-8 bytes from the start for every gram, quadratic in the length,
    and an expression inside the lambda would be re-evaluated per gram.
    """
    n = F.size(chars)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(chars, i, k), ""))
    return F.array_distinct(grams)


def minhash_signatures(texts: DataFrame, id_col: str, shingle_col: str, num_hashes: int) -> DataFrame:
    """MinHash signature per text: for each seed, the least 64-bit hash over its shingles.

    Shingles are exploded to rows and hashed once; the ``num_hashes`` seeded
    hashes of that value are reduced with ``min`` aggregates, which run in
    generated code with map-side partial aggregation (a long text's shingles
    are spread over tasks, not looped over in one interpreted lambda).
    """
    base = texts.select(id_col, F.explode(shingle_col).alias("_s")).select(id_col, F.xxhash64("_s").alias("_h"))
    mins = [F.min(F.xxhash64(F.col("_h"), F.lit(i))).alias(f"_m{i}") for i in range(num_hashes)]
    sig = base.groupBy(id_col).agg(*mins)
    return sig.select(id_col, F.array(*[F.col(f"_m{i}") for i in range(num_hashes)]).alias("_sig"))


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union)


def linked_texts(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``sets`` that are linked to an earlier found one, and that one, for each connected group.

    ``sets`` hold distinct numbers.  Each set is compared with all that are in
    no group yet; those that are like it join its group and are compared in turn.
    """
    sizes = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(values), dtype=bool)
    left, flat = np.arange(len(sets)), codes
    found, firsts = [], []
    while len(left) > 1:
        first = left[0]
        todo, left, flat = [first], left[1:], flat[sizes[first]:]
        while todo and len(left):
            i = todo.pop()
            own = codes[starts[i]:starts[i] + sizes[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[flat], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            marked[own] = False
            alike = shared / (sizes[left] + sizes[i] - shared) >= threshold
            if alike.any():
                found.append(left[alike])
                firsts.append(np.full(len(found[-1]), first))
                todo += found[-1].tolist()
                left, flat = left[~alike], flat[np.repeat(~alike, sizes[left])]
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *firsts])


def bucket_links(texts: DataFrame, threshold: float, folder: str, chunk: int = CHUNK) -> DataFrame:
    """Links ``(src, dst)`` that connect all texts alike within a bucket.

    ``texts`` has ``text_id``, ``_sh`` (shingles) and ``_buckets`` (hashes of the text's bands).
    """
    keyed = texts.select("text_id", F.explode("_buckets").alias("bucket"))
    shared = keyed.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / chunk).cast("int").alias("chunks"))
    # A chunk meets every other one; the only chunk of a bucket meets itself.
    met = keyed.join(shared, "bucket").withColumn("own", F.pmod(F.xxhash64("text_id"), F.col("chunks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).where("own <> other or chunks = 1")
    path = f"{folder}/tasks"
    met.select("text_id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task")).write.parquet(path)
    spark = texts.sparkSession
    tasks = spark.read.parquet(path)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tasks.count() // ROWS_PER_PART + 1)
    hashed = texts.select("text_id", F.transform("_sh", lambda g: F.xxhash64(g)).alias("hashes"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["task", "text_id"])
        ids, sets = rows["text_id"].to_numpy(), rows["hashes"].tolist()
        edges = [0, *(np.flatnonzero(np.diff(rows["task"].to_numpy())) + 1).tolist(), len(rows)]
        src, dst = [], []
        for a, b in zip(edges, edges[1:]):
            other, first = linked_texts(sets[a:b], threshold)
            src.append(ids[a + first])
            dst.append(ids[a + other])
        return pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    return tasks.join(hashed, "text_id").groupBy(F.pmod("task", F.lit(parts)).alias("part")).applyInPandas(
        lambda rows: compare(rows), "src long, dst long").distinct()


def connected_groups(edges: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """Group label (least node id reachable) for every node, by min-label propagation.

    ``edges`` has columns ``src``, ``dst``; ``nodes`` has ``id``.  Each round
    takes, for every node, the least label among itself and its neighbours.
    Rounds stop when no label changes; each round's labels are written out.
    """
    spark = nodes.sparkSession
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    path = f"{folder}/labels_0"
    nodes.select("id", F.col("id").alias("label")).write.parquet(path)
    labels = spark.read.parquet(path)
    for r in count(1):
        offers = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.col("label").alias("offer"))
        merged = labels.join(offers.groupBy("id").agg(F.min("offer").alias("offer")), "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce(F.col("offer"), F.col("label")) < F.col("label")).alias("_moved"))
        path = f"{folder}/labels_{r}"
        merged.write.parquet(path)
        step = spark.read.parquet(path)
        labels = step.select("id", "label")
        if step.where("_moved").limit(1).count() == 0:
            break
    return labels


def near_duplicate_groups(
    df: DataFrame,
    id_col: str,
    text_col: str,
    folder: str,
    k: int = 5,
    num_hashes: int = 64,
    bands: int = 16,
    threshold: float = 0.8,
) -> DataFrame:
    """Rows whose texts are near copies (Jaccard of ``k``-shingles >= ``threshold``).

    Returns ``id_col``, ``group_id`` (the least text hash of the group),
    ``text_id`` and ``similarity`` (to the group's representative text).
    Texts of every length are judged, but for those without any character
    after normalisation.
    """
    if num_hashes % bands:
        raise ValueError("num_hashes must be a multiple of bands")
    rows = df.where(F.col(text_col).isNotNull()).select(id_col, normalise_text(text_col).alias("_t"))
    rows = rows.where(F.char_length("_t") > 0).withColumn("text_id", F.xxhash64("_t"))
    texts = rows.groupBy("text_id").agg(F.min("_t").alias("_t"))
    sh_path = f"{folder}/shingles"
    chars = texts.select("text_id", F.split("_t", "").alias("_c"))
    chars.select("text_id", shingles(F.col("_c"), k).alias("_sh")).write.parquet(sh_path)
    texts = df.sparkSession.read.parquet(sh_path)
    sig_path = f"{folder}/signatures"
    minhash_signatures(texts, "text_id", "_sh", num_hashes).write.parquet(sig_path)
    texts = texts.join(df.sparkSession.read.parquet(sig_path), "text_id")
    r = num_hashes // bands
    buckets = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice("_sig", b * r + 1, r)))
    verified = bucket_links(texts.select("text_id", "_sh", buckets.alias("_buckets")), threshold, folder)
    edge_path = f"{folder}/edges"
    verified.write.parquet(edge_path)
    edges = df.sparkSession.read.parquet(edge_path)
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    groups = connected_groups(edges, nodes, folder)
    # Most texts stand for themselves; only the others are compared with their representative.
    others = groups.where("id <> label").select(F.col("id").alias("text_id"), F.col("label").alias("group_id"))
    rep_sh = texts.select(F.col("text_id").alias("group_id"), F.col("_sh").alias("_rep"))
    scored = others.join(texts.select("text_id", "_sh"), "text_id").join(rep_sh, "group_id").select(
        "text_id", "group_id", jaccard(F.col("_sh"), F.col("_rep")).alias("similarity"))
    return rows.join(scored, "text_id", "left").select(
        id_col, F.coalesce("group_id", "text_id").alias("group_id"), "text_id", F.coalesce("similarity", F.lit(1.0)).alias("similarity"))
