"""Ranked lexical search: the best documents for every item of a query set.

The index is partitioned twice: by blocks of documents, which bound what a
task holds, and by terms, whose owners take their turn.  Items travel in
bundles.  At each owner a bundle meets the postings of the owner's terms, adds
their contributions to its scores and moves on; it carries only documents that
have a score.  The last owner holds the common terms.  It fills in most
documents' scores, so it selects the best of its block at once and they never
travel.  All arithmetic on scores is in whole numbers, so their order doesn't
depend on the order of the sums.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; only
A to Z are lower-cased.  NULL and empty texts have none.  Documents of any
length are read whole.  Repeated documents are ranked one by one; documents
without a key count in the statistics, but aren't ranked.  Repeated rows of the
query set are one item, and a key with several texts gets a ranking for each.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.llm.store import saved

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Items that travel together.
BUNDLE = 256
#: Postings after which a block of documents ends.
BLOCK_POSTINGS = 500_000
#: Owners of the terms found in at most this share of the documents; one more owner holds the rest.
RARE_OWNERS, RARE_SHARE = 2, 0.01
#: Bits of the filter that keeps terms of no item out of the index.
FILTER_BITS = 22

_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

POSTINGS = ("block long, texts long, terms long, ids array<long>, lengths array<long>, term array<string>, "
            "found array<long>, ends array<int>, docs array<int>, times array<int>")
OWNED = "block long, ids array<long>, term array<string>, ends array<int>, docs array<int>, factor array<int>"
#: ``place``, ``term`` and ``amount`` are what the items of a bundle ask for; ``counts`` says how many of the
#: scored documents belong to each item.
TRAVELLING = ("block long, bundle long, place array<int>, term array<string>, amount array<long>, "
              "counts array<int>, docs array<int>, scores array<long>")


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """``bundle``, ``place``, ``term`` and how often the item at that place has it."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")
    return items.select("bundle", "place", terms).groupBy("bundle", "place", "term").agg(
        F.count(F.lit(1)).alias("repeats"))


def term_filter(terms: DataFrame) -> bytes:
    """Bits for the hashes of ``term``; their number doesn't depend on the number of terms."""
    bit = F.shiftright(F.crc32("term"), 32 - FILTER_BITS) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect()
    bits = bytearray(1 << (FILTER_BITS - 3))
    for part, held in parts:
        bits[(part - 1) * len(held):part * len(held)] = held
    return bytes(bits)


def index(docs: DataFrame, asked: bytes, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """Blocks of documents with the postings of the terms in the filter ``asked``, ordered by term.

    ``texts`` and ``terms`` count the block's documents that have terms, and
    their terms; ``found`` counts the documents with each term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(np.frombuffer(shared.value, dtype=np.uint8), bitorder="little").tobytes()
        names = iter(range(TaskContext.get().partitionId() << 32, 1 << 62))

        def fresh():
            return [], [], {}, Counter(), [], [], [], [0, 0]

        def block(ids, lengths, numbers, found, term, doc, times, totals) -> pa.RecordBatch:
            term, doc = np.array(term, dtype=np.int32), np.array(doc, dtype=np.int32)
            order = np.argsort(term, kind="stable")
            ends = np.cumsum(np.bincount(term, minlength=len(numbers)))
            columns = {
                "block": (next(names), pa.int64()), "texts": (totals[0], pa.int64()), "terms": (totals[1], pa.int64()),
                "ids": (ids, pa.list_(pa.int64())), "lengths": (lengths, pa.list_(pa.int64())),
                "term": ([t.decode() for t in numbers], pa.list_(pa.string())),
                "found": ([found[t] for t in numbers], pa.list_(pa.int64())),
                "ends": (ends.astype(np.int32), pa.list_(pa.int32())), "docs": (doc[order], pa.list_(pa.int32())),
                "times": (np.array(times, dtype=np.int32)[order], pa.list_(pa.int32()))}
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in columns.values()], list(columns))

        state = fresh()
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                ids, lengths, numbers, found, term, doc, times, totals = state
                words = terms_of(text.as_py())
                if not words:
                    continue
                totals[0] += 1
                totals[1] += len(words)
                wanted = [(w, c) for w, c in Counter(words).items() if asked[zlib.crc32(w) >> (32 - FILTER_BITS)]]
                found.update(w for w, _ in wanted)
                for w, _ in wanted:
                    numbers.setdefault(w, len(numbers))
                if key.is_valid and wanted:
                    term += [numbers[w] for w, _ in wanted]
                    times += [c for _, c in wanted]
                    doc += [len(ids)] * len(wanted)
                    ids.append(key.as_py())
                    lengths.append(len(words))
                if len(term) >= block_postings:
                    yield block(*state)
                    state = fresh()
        if state[-1][0]:
            yield block(*state)

    columns = docs.select(F.col("key").cast("long"), F.col("text").cast("string"))
    return saved(columns.mapInArrow(run, POSTINGS), "search-index")


def owned(blocks: DataFrame, owner: int, common: set[str], texts: int, terms: int) -> DataFrame:
    """Postings of the owner's terms, with what one occurrence in an item adds for each document, before its weight."""
    shared = blocks.sparkSession.sparkContext.broadcast(common)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holder = lambda t: RARE_OWNERS if t in shared.value else zlib.crc32(t.encode()) % RARE_OWNERS
        for part in parts:
            for row in part.itertuples(index=False):
                sizes = np.diff(row.ends, prepend=0)
                mine = np.array([holder(t) == owner for t in row.term], dtype=bool)
                at = np.repeat(mine, sizes)
                docs, times = row.docs[at], row.times[at].astype(np.int64)
                length = 25 + (75 * row.lengths * texts) // terms
                factor = (1_000_000_000 * times) // (1000 * times + 8 * length[docs])
                yield pd.DataFrame({"block": [row.block], "ids": [row.ids], "term": [row.term[mine]],
                                    "ends": [np.cumsum(sizes[mine])], "docs": [docs], "factor": [factor]})

    return blocks.select("block", "ids", "lengths", "term", "ends", "docs", "times").mapInPandas(run, OWNED)


def best(scores: np.ndarray, ids: np.ndarray, results: int) -> np.ndarray:
    """Positions of the highest scores above 0, equal ones by id."""
    found = np.flatnonzero(scores)
    if len(found) > results:
        least = np.partition(scores[found], -results)[-results]
        found = found[scores[found] >= least]
    return found[np.lexsort((ids[found], -scores[found]))][:results]


def visit(own: pd.DataFrame, known: pd.DataFrame) -> Iterator[np.ndarray]:
    """Scores of the block's documents for each item of the bundle, once the owner has added its contributions."""
    row, held = own.iloc[0], known.iloc[0]
    number = {t: k for k, t in enumerate(held["term"])}
    starts = np.concatenate([[0], held["ends"]]).astype(np.int64)
    factor = held["factor"].astype(np.int64)
    carried = np.concatenate([[0], np.cumsum(row["counts"])]).astype(np.int64)
    asked = np.searchsorted(row["place"], np.arange(len(carried)))
    for item in range(len(carried) - 1):
        total = np.zeros(len(held["ids"]), dtype=np.int64)
        before = slice(carried[item], carried[item + 1])
        total[row["docs"][before]] = row["scores"][before]
        for k in range(asked[item], asked[item + 1]):
            at = number.get(row["term"][k])
            if at is not None:
                here = slice(starts[at], starts[at + 1])
                total[held["docs"][here]] += row["amount"][k] * factor[here]
        yield total


def carry_on(own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The bundle on its way to the next owner."""
    totals = [(np.flatnonzero(t), t) for t in visit(own, known)]
    return own.assign(counts=[[len(d) for d, _ in totals]], docs=[np.concatenate([d for d, _ in totals])],
                      scores=[np.concatenate([t[d] for d, t in totals])])


def weight(texts: int, found: Column) -> Column:
    """Weight of a term: the rarer, the higher."""
    return F.floor(1000 * F.log((2.0 * F.lit(texts) + 2) / (2.0 * found + 1)))


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
           item_text: str = "text", results: int = 10) -> DataFrame:
    """``item``, ``rank`` (from 1), ``key`` and ``score`` of the ``results`` best documents for every item.

    Documents without any of an item's terms are never among them.
    """
    listed = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).distinct()
    bundle = F.pmod(F.xxhash64("item", "text"), F.lit(listed.count() // BUNDLE + 1))
    placed = saved(listed.withColumn("bundle", bundle).withColumn("place", F.row_number().over(
        Window.partitionBy("bundle").orderBy("item", "text")) - 1), "search-items")
    asked = item_terms(placed)
    blocks = index(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), term_filter(asked))
    texts, terms = blocks.agg(F.sum("texts"), F.sum("terms")).first()
    found = saved(blocks.select(F.explode(F.arrays_zip("term", "found")).alias("t")).groupBy("t.term").agg(
        F.sum("t.found").alias("found")), "search-terms")
    # At most the mean number of distinct terms in a document, divided by the share.
    common = {r[0] for r in found.where(F.col("found") > RARE_SHARE * (texts or 0)).select("term").collect()}

    amount = F.col("repeats") * weight(texts or 0, F.col("found"))
    bundles = saved(asked.join(found, "term").groupBy("bundle").agg(
        F.array_sort(F.collect_list(F.struct("place", "term", amount.alias("amount")))).alias("q")), "search-bundles")
    names = F.lit([r[0] for r in bundles.select("bundle").collect()]).cast("array<long>")
    to_bundles = lambda df: df.withColumn("bundle", F.explode(names)).groupBy("block", "bundle")
    travelling = blocks.select("block", F.explode(names).alias("bundle")).join(bundles, "bundle").select(
        "block", "bundle", F.col("q.place").alias("place"), F.col("q.term").alias("term"), F.col("q.amount").alias("amount"),
        F.array_repeat(F.lit(0), F.element_at("q.place", -1) + 1).alias("counts"),
        F.array().cast("array<int>").alias("docs"), F.array().cast("array<long>").alias("scores"))
    for owner in range(RARE_OWNERS):
        travelling = travelling.groupBy("block", "bundle").cogroup(
            to_bundles(owned(blocks, owner, common, texts, terms))).applyInPandas(carry_on, TRAVELLING)

    def select(own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        ids, chosen = known.iloc[0]["ids"], []
        for place, scores in enumerate(visit(own, known)):
            top = best(scores, ids, results)
            chosen.append(pd.DataFrame({"bundle": own.iloc[0]["bundle"], "place": place, "doc": ids[top], "score": scores[top]}))
        return pd.concat(chosen)

    chosen = travelling.groupBy("block", "bundle").cogroup(
        to_bundles(owned(blocks, RARE_OWNERS, common, texts, terms))).applyInPandas(
        select, "bundle long, place int, doc long, score long")
    order = Window.partitionBy("bundle", "place").orderBy(F.desc("score"), "doc")
    ranked = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    return ranked.join(placed.drop("text"), ["bundle", "place"]).select(
        F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")
