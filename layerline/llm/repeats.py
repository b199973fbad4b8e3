"""Removal of byte strings that earlier documents already hold, with suffix arrays.

A string of ``LENGTH`` bytes is removed where a document with a smaller key
holds it too.  Only text that may repeat is sorted:

1. Every string of ``LENGTH`` bytes is filed under the least hash of the
   ``ANCHOR``-byte pieces in it.  Neighbouring strings mostly share that piece
   and form one fragment.  Equal strings always have equal hashes.
2. Fragments whose hash occurs in one document only can't repeat and drop out.
3. The others are brought together by hash.  A suffix array over them, built
   by two-stage sorting, puts equal strings side by side; common prefixes of
   neighbours tell where a string recurs, and its least document key is kept.
4. Each document loses the bytes of every string that has a smaller key.

Equal fragments are merged before they are sorted, so a passage that many
documents share is sorted once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerline.llm.blocks import pack, per_block, with_facts
from layerline.llm.store import saved

LENGTH = 50
ANCHOR = 20
NO_KEY = 2**63 - 1
FRAGMENTS_PER_TASK = 50_000
BLOCKS_PER_BUCKET = 4
STRETCH = 16_384  # bytes hashed at a time, so that the sums stay in the processor's cache

_MIX = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def anchors(texts: bytes) -> np.ndarray:
    """For every string of ``LENGTH`` bytes, the least hash of its pieces of ``ANCHOR`` bytes."""
    return np.concatenate([_anchors(texts[a:a + STRETCH + LENGTH - 1]) for a in range(0, len(texts) - LENGTH + 1, STRETCH)])


def _anchors(texts: bytes) -> np.ndarray:
    sums, width = {1: _MIX[np.frombuffer(texts, dtype=np.uint8)]}, 1
    while 2 * width <= ANCHOR:
        h = sums[width]
        sums[2 * width] = h[:-width] * np.uint64(pow(_FACTOR, width, 2**64)) + h[width:]
        width *= 2
    at, total = 0, None
    for width in sorted(sums, reverse=True):  # ANCHOR as a sum of powers of two
        if at + width <= ANCHOR:
            part = sums[width][at:]
            total = part if total is None else total[:len(part)] * np.uint64(pow(_FACTOR, width, 2**64)) + part
            at += width
    total = total[:len(texts) - ANCHOR + 1]
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    least, width, wanted = total ^ (total >> np.uint64(29)), 1, LENGTH - ANCHOR + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])


def fragments(offsets: np.ndarray, texts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: hash, first string, number of strings, and document position."""
    if len(texts) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    least = anchors(texts)
    inside = np.zeros(len(texts) + 1, dtype=np.int64)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside)[:len(least)] > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    new[offsets[:-1][long]] = True
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(least))
    doc = np.searchsorted(offsets, start, side="right") - 1
    count = np.minimum(stop, offsets[doc + 1] - LENGTH + 1) - start
    return least[start].view(np.int64), start, count, doc


def packed(text: np.ndarray, depth: int) -> np.ndarray:
    """Seven values of nine bits from each place on in one number; 0 stands for places after the end."""
    padded = np.concatenate([text + 1, np.zeros(depth + 14, text.dtype)]).astype(np.uint64)
    keys = padded[:-6].copy()
    for k in range(1, 7):
        keys <<= np.uint64(9)
        keys |= padded[k:len(keys) + k]
    return keys


def suffix_array(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Suffixes of ``text`` (small numbers) in order of their first ``depth`` values, by two-stage sorting.

    Suffixes smaller than their successor are sorted directly.  Every other
    one follows from its successor: going through the buckets of first values
    in order, the suffix that begins one place before takes the next free
    place of its own bucket.

    With ``wanted``, only the suffixes that it marks are ordered, and the few
    after them that their order follows from.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix is smaller than its successor if the next different value is larger; the last suffix is the larger one.
    change = np.flatnonzero(text[1:] != text[:-1])
    lengths = np.diff(change, prepend=-1, append=n - 1)
    small = np.repeat(np.append(text[change + 1] > text[change], False), lengths)
    used = np.ones(n, dtype=bool)
    if wanted is not None:
        last = np.flatnonzero(wanted[:-1] & ~wanted[1:] & ~small[:-1])
        seeds = np.append(np.flatnonzero(small), n - 1)
        edges = np.zeros(n + 1, np.int64)
        np.add.at(edges, last, 1)
        np.add.at(edges, seeds[np.searchsorted(seeds, last)] + 1, -1)
        used = wanted | (np.cumsum(edges)[:-1] > 0)
    direct = np.flatnonzero(small & used)
    keys = packed(text, depth)
    order = direct
    for first in reversed(range(0, depth, 7)):
        order = order[np.argsort(keys[order + first], kind="stable")]
    top = int(text.max()) + 1
    begin = np.concatenate([[0], np.cumsum(np.bincount(text[used], minlength=top))])
    smalls = np.bincount(text[direct], minlength=top)
    result = np.zeros(begin[-1], np.int64)
    free = begin[:-1].copy()
    starts = np.concatenate([[0], np.cumsum(smalls)])
    if used[n - 1]:  # nothing follows the last suffix, so it comes first in its bucket
        result[free[text[n - 1]]] = n - 1
        free[text[n - 1]] += 1

    def induce(found: np.ndarray, least: int) -> None:
        before = found[found > 0] - 1
        before = before[used[before] & ~small[before] & (text[before] >= least)]
        values = text[before]
        by = np.argsort(values, kind="stable")
        counts = np.bincount(values, minlength=top)
        rank = np.arange(len(by)) - np.repeat(np.cumsum(counts) - counts, counts)
        result[free[values[by]] + rank] = before[by]
        free[:] += counts

    for value in range(top):
        done = begin[value]
        while done < free[value]:  # runs of one value lead back into the same bucket
            upto = free[value]
            induce(result[done:upto], value)
            done = upto
        own = order[starts[value]:starts[value + 1]]
        result[begin[value + 1] - len(own):begin[value + 1]] = own
        induce(own, value)
    return result


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length, up to ``depth``, of the prefix that each suffix in ``order`` shares with the one before it."""
    keys = packed(text, depth)
    length = np.zeros(len(order), np.int64)
    live = np.arange(1, len(order))
    for first in range(0, depth, 7):
        differ = keys[order[live] + first] ^ keys[order[live - 1] + first]
        # Values fill the number from its top; the highest bit that differs tells how many are equal.
        length[live] = first + sum((differ >> np.uint64(9 * k) == 0).astype(np.int64) for k in range(7))
        live = live[differ == 0]
    return np.minimum(length, np.minimum(depth, len(text) - np.maximum(order, np.append(order[:1], order[:-1]))))


def earliest(pieces: list[bytes], keys: np.ndarray) -> list[np.ndarray]:
    """For each string in each piece, the least key of all pieces that hold it."""
    text = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes)
    text[ends - 1] = 0  # a value of its own between pieces
    owner = np.repeat(np.arange(len(pieces)), sizes)
    starts = np.arange(len(text)) + LENGTH < ends[owner]
    order = suffix_array(text, LENGTH, starts)
    whole = starts[order]
    fresh = common_prefixes(text, order, LENGTH) < LENGTH
    group = np.cumsum(fresh)
    least = np.full(group[-1] + 1, NO_KEY)
    np.minimum.at(least, group[whole], keys[owner[order[whole]]])
    found = np.full(len(text), NO_KEY)
    found[order] = least[group]
    return [found[e - s:e - LENGTH] for e, s in zip(ends, sizes)]


def divided(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part from 0 to ``parts`` - 1 that some hashes fall into, and their places."""
    part = (hashes.view(np.uint64) % np.uint64(parts)).astype(np.int64) if len(hashes) else hashes
    order = np.argsort(part, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(at):
            yield int(part[at[0]]), at


def marked(hashes: np.ndarray, parts: int, known: Iterable[tuple[int, bytes]]) -> np.ndarray:
    """Which hashes are marked in ``known``: for each part of the distinct ones, in order, a bit for each."""
    names, places = np.unique(hashes, return_inverse=True)
    found, bits = np.zeros(len(names), dtype=bool), dict(known)
    for part, at in divided(names, parts) if bits else ():
        if part in bits:
            found[at] = np.unpackbits(np.frombuffer(bits[part], np.uint8), count=len(at))
    return found[places]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    A NULL text is empty.  Rows with equal keys keep what they share.  A row
    with a NULL key counts as later than all others and removes nothing.
    """
    blocks = pack(docs, key, text, "repeats-blocks")
    of = lambda keys: np.array([NO_KEY if k is None else k for k in keys], dtype=np.int64)

    buckets = blocks.count() // BLOCKS_PER_BUCKET + 1

    def filed(block, keys, offsets, texts):
        hashes, _, _, doc = fragments(offsets, texts)
        owner = of(keys)[doc]
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])) if len(order) else order
        low, high = (f.reduceat(owner[order], first) if len(first) else first for f in (np.minimum, np.maximum))
        hashes, several = hashes[order][first], low != high
        return pd.DataFrame([(bucket, block, hashes[at].tobytes(), several[at].tobytes()) for bucket, at in divided(hashes, buckets)],
                            columns=["bucket", "block", "hashes", "several"])

    def recurring(parts):
        rows = [row for part in parts for row in part.itertuples(index=False)]
        if rows:
            hashes = np.frombuffer(b"".join(r.hashes for r in rows), np.int64)
            _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
            count[group[np.frombuffer(b"".join(r.several for r in rows), bool)]] = 2
            end = np.cumsum([len(r.several) for r in rows])
            again = [count[group[b - len(r.several):b]] > 1 for r, b in zip(rows, end)]
            yield pd.DataFrame([(r.block, r.bucket, int(x.sum()), np.packbits(x).tobytes()) for r, x in zip(rows, again) if x.any()],
                               columns=["block", "bucket", "n", "bits"])

    found = per_block(blocks, filed, "bucket long, block long, hashes binary, several binary")
    shared = saved(found.repartition(buckets, "bucket").mapInPandas(recurring, "block long, bucket long, n long, bits binary"), "repeats-shared")
    tasks = (shared.agg(F.sum("n")).first()[0] or 0) // FRAGMENTS_PER_TASK + 1

    def cut(known, block, keys, offsets, texts):
        hashes, start, count, doc = fragments(offsets, texts)
        wanted = marked(hashes, buckets, zip(known["bucket"], known["bits"]))
        owner, unlike = of(keys)[doc], {}
        for h, a, n, k in zip(*(x[wanted].tolist() for x in (hashes, start, count, owner))):
            piece = texts[a:a + n + LENGTH - 1]
            before = unlike.get(piece)
            if before is None:
                unlike[piece] = [h, a, len(piece), k]
            elif k < before[3]:
                before[3] = k
        pieces = list(unlike)
        hashes, start, size, first = np.array(list(unlike.values()), np.int64).reshape(-1, 4).T.copy()
        squeeze = zstandard.ZstdCompressor(level=1).compress
        return pd.DataFrame([(task, block, start[at].tobytes(), size[at].tobytes(), first[at].tobytes(),
                              squeeze(b"".join([pieces[i] for i in at.tolist()]))) for task, at in divided(hashes, tasks)],
                            columns=["task", "block", "start", "size", "first", "pieces"])

    def sort(parts):
        """The least key of every string, for each block's pieces; equal pieces of all blocks are sorted once."""
        unlike, first, asked = defaultdict(dict), defaultdict(list), defaultdict(list)
        expand, squeeze = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor(level=1).compress
        for part in parts:
            for row in part.itertuples(index=False):
                known, least, text, a, numbers = unlike[row.task], first[row.task], expand(row.pieces), 0, []
                for n, k in zip(np.frombuffer(row.size, np.int64).tolist(), np.frombuffer(row.first, np.int64).tolist()):
                    i = known.setdefault(text[a:a + n], len(known))
                    if i == len(least):
                        least.append(k)
                    elif k < least[i]:
                        least[i] = k
                    numbers.append(i)
                    a += n
                asked[row.task].append((row.block, row.start, np.array(numbers, np.int32)))
        for task, rows in asked.items():
            least = earliest(list(unlike.pop(task)), np.array(first.pop(task)))
            for block, start, numbers in rows:
                yield pd.DataFrame({"block": [block], "start": [start],
                                    "least": [squeeze(b"".join([least[i].tobytes() for i in numbers.tolist()]))]})

    pieces = with_facts(blocks, shared, cut, "task long, block long, start binary, size binary, first binary, pieces binary")
    facts = saved(pieces.repartition(tasks, "task").mapInPandas(sort, "block long, start binary, least binary"), "repeats-sorted")

    def remaining(known, block, keys, offsets, texts):
        _, start, count, doc = fragments(offsets, texts)
        at, values, size = {}, [], 0  # where the keys of each piece's strings begin
        for row in known.itertuples(index=False):
            begins = np.frombuffer(row.start, np.int64)
            sizes = count[np.searchsorted(start, begins)]
            values.append(np.frombuffer(zstandard.ZstdDecompressor().decompress(row.least), np.int64))
            for a, n, first in zip(begins.tolist(), sizes.tolist(), (size + np.cumsum(sizes) - sizes).tolist()):
                at[texts[a:a + n + LENGTH - 1]] = first
            size += len(values[-1])
        edges = np.zeros(len(texts) + 1, np.int64)
        if size:
            first = np.array([at.get(texts[a:b], -1) for a, b in zip(start.tolist(), (start + count + LENGTH - 1).tolist())])
            first, start, count, owner = (x[first >= 0] for x in (first, start, count, of(keys)[doc]))
            before = np.cumsum(count) - count
            string = np.arange(count.sum())
            earlier = np.concatenate(values)[string + np.repeat(first - before, count)] < np.repeat(owner, count)
            hit = (string + np.repeat(start - before, count))[earlier]  # no string is in two fragments
            edges[hit] += 1
            edges[hit + LENGTH] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        raw = np.frombuffer(texts, np.uint8)[:len(gone)]
        rows = []
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            part = gone[a:b]
            rows.append((b - a, int(part.sum()), int((part[1:] & ~part[:-1]).sum()) + bool(b > a and part[0]), raw[a:b][~part].tobytes()))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        out.insert(0, "key", pd.array(keys, dtype="Int64"))
        return out

    return with_facts(blocks, facts, remaining, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
