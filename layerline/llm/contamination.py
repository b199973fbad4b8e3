"""Removal of benchmark passages from training texts.

The word windows of the benchmark form a hash set that is broadcast; every
training text is scanned window by window, and each hit is verified word by
word.  Words are runs of ASCII letters and digits (A-Z lower-cased) and of all
other non-ASCII characters.  A benchmark item shorter than the window counts
as one window of its own length.

A broadcast set holds at most ``slice_words`` benchmark words.  A larger
benchmark is cut into several sets, and the texts are scanned once for each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from layerline.llm.store import saved

WINDOW = 13
SLICE_WORDS = 2_000_000
BATCH_WORDS = 500_000

_SPACED = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_SCAN = "struct<n_words:bigint,n_hit:bigint,runs:array<struct<start:int,end:int>>,items:array<string>,rest:string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_SPACED).split()


class Windows:
    """The word windows of some benchmark items, by length."""

    def __init__(self, items: Iterable[tuple[object, list[bytes]]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            size = min(WINDOW, len(ids))
            for i in range(len(ids) - size + 1):
                found = self.items[size][tuple(ids[i:i + size])]
                if name is not None:
                    found.add(str(name))
        self.items = {size: dict(found) for size, found in self.items.items() if size}
        self.hashes = {size: np.sort(rolling(np.array(list(found), dtype=np.uint64), size))
                       for size, found in self.items.items()}

    def hits(self, ids: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """Verified occurrences in a sequence of word numbers: position, length and items."""
        for size, known in self.hashes.items():
            if len(ids) < size:
                continue
            seen = rolling(np.lib.stride_tricks.sliding_window_view(ids, size), size)
            marks = np.zeros(1 << 20, dtype=bool)
            marks[known >> np.uint64(44)] = True
            at = np.flatnonzero(marks[seen >> np.uint64(44)])
            at = at[known[np.minimum(np.searchsorted(known, seen[at]), len(known) - 1)] == seen[at]]
            found = self.items[size]
            for i in at.tolist():
                if (items := found.get(tuple(ids[i:i + size].tolist()))) is not None:
                    yield i, size, items


def rolling(windows: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of each row."""
    total = np.zeros(len(windows), dtype=np.uint64)
    for k in range(size):
        total = (total + windows[:, k]) * np.uint64(_FACTOR)
    return total ^ (total >> np.uint64(29))


def _batches(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    batch, size = [], 0
    for text in texts:
        batch.append(words_of(text))
        size += len(batch[-1]) + 1
        if size > BATCH_WORDS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def scan(texts: Iterable[str | None], windows: Windows) -> Iterator[dict]:
    """Words, hit word runs and occurring items of each text."""
    for batch in _batches(texts):
        starts = np.cumsum([0] + [len(w) + 1 for w in batch])
        number = windows.vocabulary.get
        ids = np.zeros(starts[-1], dtype=np.uint64)  # 0: an unknown word, or the gap between texts
        for a, words in zip(starts.tolist(), batch):
            ids[a:a + len(words)] = [number(w, 0) for w in words]
        found: dict[int, list] = defaultdict(list)
        for i, size, items in windows.hits(ids):
            doc = int(np.searchsorted(starts, i, side="right")) - 1
            found[doc].append((i - int(starts[doc]), size, items))
        for doc, words in enumerate(batch):
            hits = found.get(doc, [])
            yield {"n_words": len(words), "runs": merged((i, i + size) for i, size, _ in hits),
                   "items": set().union(*(items for *_, items in hits))}


def merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining runs joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without_runs(text: str, runs: Iterable[tuple[int, int]]) -> str:
    """``text`` without the given runs of words; what stands between words stays."""
    raw = text.encode()
    spots = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in runs:
        kept.append(raw[at:spots[start][0]])
        at = spots[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def _scanner(shared):
    """Column function ``(text, result so far) -> result`` for one broadcast set."""
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                      ("runs", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                      ("items", pa.list_(pa.string())), ("rest", pa.string())])

    @arrow_udf(_SCAN)
    def scanned(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for new, old, text in zip(scan((t.as_py() for t in texts), shared.value), before, texts):
            if old.is_valid:
                old = old.as_py()
                new["runs"] = merged([*new["runs"], *((r["start"], r["end"]) for r in old["runs"])])
                new["items"].update(old["items"])
            out.append({"n_words": new["n_words"], "n_hit": sum(b - a for a, b in new["runs"]),
                        "runs": [{"start": a, "end": b} for a, b in new["runs"]], "items": sorted(new["items"]),
                        "rest": without_runs(text.as_py(), new["runs"]) if new["runs"] else None})
        return pa.array(out, type=kind)

    # Otherwise a filter on the result would scan every text again, in Python workers of its own.
    return scanned.asNondeterministic()


def _slices(benchmark: DataFrame, item: str, text: str, slice_words: int) -> Iterator[Windows]:
    part, size = [], 0
    for name, words in ((r[0], words_of(r[1])) for r in benchmark.select(item, text).toLocalIterator()):
        if part and size + len(words) > slice_words:
            yield Windows(part)
            part, size = [], 0
        part.append((name, words))
        size += len(words)
    yield Windows(part)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", slice_words: int = SLICE_WORDS) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with the benchmark passages found in ``hits``.

    ``hits`` has ``n_words``, ``n_hit`` (words inside a window that occurs in
    the benchmark), ``runs`` (hit words, from start to before end), ``items``
    (sorted names of the items with such windows) and ``rest`` (the text without
    the runs, NULL if there are none).  NULL and empty texts have no words and
    no hits.  An item without a name still marks words.
    """
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.lit(None).cast(_SCAN).alias("hits"))
    for k, windows in enumerate(_slices(benchmark, item, item_text, slice_words)):
        if k:
            found = saved(found, "benchmark-passages")  # one set at a time in an executor's memory
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        found = found.select("row", _scanner(shared)(F.col(f"row.{text}"), F.col("hits")).alias("hits"))
    return found


def contaminated(hits: str = "hits", percent: int = 5) -> Column:
    """True where at least ``percent`` of a text's words, and at least one, are benchmark passages."""
    return (F.col(f"{hits}.n_hit") > 0) & (100 * F.col(f"{hits}.n_hit") >= percent * F.col(f"{hits}.n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", percent: int = 5, **names) -> DataFrame:
    """``docs`` without contaminated documents, and without the benchmark passages in the others.

    Documents without a hit stay as they are.
    """
    kept = find_passages(docs, benchmark, text, **names).where(~contaminated(percent=percent))
    clean = F.coalesce(F.col("hits.rest"), F.col(f"row.{text}"))
    return kept.select(*[clean.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
