"""Licence texts and statements in documents, found by conditional compression.

A block of text that repeats a licence takes little room once a compressor has
seen that licence.  Every candidate block is compressed by itself and with
each licence's wordings as zstandard's raw dictionary.  In the order of the
bytes saved, the licences are compared with the block word by word, until one
of them differs in few enough words.  Long blocks are read in windows that
overlap by more than the longest licence text.

Candidate blocks are the lines around the words that every licence uses, and
where those hold no whole licence text, the few words around each such word.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import chain

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from layerline.llm.license_texts import NAMES, NOTICES, PHRASES, STATEMENTS

LEVEL = 3
NOISE_BYTES = 8
FREE_WORDS = 20
LINES_AROUND = 12
WORDS_AROUND = 16

_CUES = ("licens", "licenc", "permission", "redistribution", "warrant", "public domain", "free software")
_CUE = re.compile("(?i)" + "|".join(_CUES))
_WORD = re.compile(r"[A-Za-z0-9]+(?:\.[0-9]+)*")


class Licence:
    """A licence with its long texts, which may differ in a few words, and its short statements, which may not."""

    def __init__(self, name: str, wordings: list[str]):
        self.name = name
        split = [words_of(w) for w in wordings]
        self.texts = [(words, Counter(words)) for words in split if len(words) >= FREE_WORDS]
        self.statements = sorted({" ".join(words) for words in split if len(words) < FREE_WORDS}, key=lambda w: (-len(w), w))
        self.packer = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            " ".join(chain(*split)).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def find(self, words: tuple[str, ...], held: Counter, plain: str, most_different: float) -> tuple[int, int, int, int] | None:
        """The wording that explains most of the block: missing and changed words, first word and end."""
        best = None
        for wanted, counts in self.texts:
            allowed = most_different * len(wanted)
            if (counts - held).total() > allowed:
                continue
            core = SequenceMatcher(None, wanted, words, autojunk=False).find_longest_match()
            slack = len(wanted) // 10
            low = max(0, core.b - core.a - slack)
            near = words[low:core.b - core.a + len(wanted) + slack]
            same = [m for m in SequenceMatcher(None, wanted, near, autojunk=False).get_matching_blocks() if m.size]
            if not same:
                continue
            shared, first, end = sum(m.size for m in same), same[0].b, same[-1].b + same[-1].size
            missing, changed = len(wanted) - shared, end - first - shared
            if missing + changed <= allowed and (best is None or shared - missing - changed > best[0]):
                best = shared - missing - changed, (missing, changed, low + first, low + end)
        if best:
            return best[1]
        for statement in self.statements:
            at = f" {plain} ".find(f" {statement} ")
            if at >= 0:
                first = plain.count(" ", 0, at)
                return 0, 0, first, first + statement.count(" ") + 1
        return None


def words_of(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


@functools.cache
def licences() -> list[Licence]:
    """Each with its notice, its usual sentence, and every phrase with every name that it goes by."""
    return [Licence(name, [*(group[name] for group in (NOTICES, STATEMENTS) if name in group),
                           *(phrase.format(n) for n in names for phrase in PHRASES)]) for name, names in NAMES.items()]


@functools.cache
def overlap() -> int:
    """Words that neighbouring windows share: the longest licence text with all changes that it may have."""
    return max(len(words) for one in licences() for words, _ in one.texts) * 5 // 4


@functools.cache
def _alone() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)


@functools.lru_cache(10_000)
def identify(words: tuple[str, ...], most_different: float = 0.1) -> tuple[str, float, int, int, int, int] | None:
    """Licence in a block of words: name, share of compressed bytes saved, missing and changed words, first word and end.

    Missing are licence words that the block lacks, changed are words that
    stand between the licence's.  Together they may be at most
    ``most_different`` of the licence; none are allowed in statements of
    fewer than ``FREE_WORDS`` words, where one word tells licences apart.
    Licences that save nearly as many bytes as the first one confirmed are
    compared too, and the one with the fewest differences wins.
    """
    plain = " ".join(words)
    if not plain:
        return None
    data, held = plain.encode(), Counter(words)
    alone = len(_alone().compress(data))
    ranked = sorted(((alone - len(one.packer.compress(data)), one) for one in licences()), key=lambda r: -r[0])
    confirmed: list[tuple] = []
    for saved, one in ranked:
        if confirmed and saved < confirmed[0][2] - NOISE_BYTES:
            break
        if found := one.find(words, held, plain, most_different):
            missing, changed, first, end = found
            confirmed.append((missing + changed, first - end, saved, one.name, found))
    if not confirmed:
        return None
    _, _, saved, name, found = min(confirmed, key=lambda c: (c[0], c[1], -c[2]))
    return name, round(saved / alone, 4), *found


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Candidate blocks: up to ``LINES_AROUND`` lines before and after each cue, joined where they meet."""
    start = end = -1
    for cue in _CUE.finditer(text):
        if cue.start() < end and text.count("\n", cue.start(), end) >= LINES_AROUND:
            continue
        a, b = cue.start(), cue.end()
        for _ in range(LINES_AROUND):
            a = text.rfind("\n", 0, a) if a > 0 else a
            b = text.find("\n", b + 1) if b >= 0 else b
        a, b = max(a, 0), len(text) if b < 0 else b
        if a <= end:
            end = max(end, b)
            continue
        if end >= 0:
            yield start, end
        start, end = a, b
    if end >= 0:
        yield start, end


def scan(text: str | None) -> list[dict]:
    """Licences in a text, in order: whole texts in candidate blocks, then statements around single cues."""
    lowered = (text or "").lower()
    if not any(cue in lowered for cue in _CUES):
        return []
    found: list[tuple] = []

    def search(spots: list[re.Match]) -> bool:
        one = identify(tuple(m[0].lower() for m in spots))
        if one:
            name, saved, missing, changed, first, end = one
            found.append((spots[first].start(), spots[end - 1].end(), name, saved, missing, changed))
            for rest in (spots[:first], spots[end:]):
                if rest and _CUE.search(text, rest[0].start(), rest[-1].end()):
                    around(rest)
        return bool(one)

    def around(spots: list[re.Match]) -> None:
        """Look at the block, and where it holds nothing as a whole, at the words around each cue."""
        if search(spots):
            return
        at = 0
        for i, m in enumerate(spots):
            if i >= at and _CUE.search(m[0]):
                part = spots[max(at, i - WORDS_AROUND):i + WORDS_AROUND]
                if one := identify(tuple(x[0].lower() for x in part)):
                    name, saved, missing, changed, first, end = one
                    found.append((part[first].start(), part[end - 1].end(), name, saved, missing, changed))
                    at = max(at, i - WORDS_AROUND) + end

    for a, b in blocks(text):
        spots = list(_WORD.finditer(text, a, b))
        at, size = 0, 2 * overlap()
        while at < len(spots):
            window = spots[at:at + size]
            last = at + size >= len(spots)
            before = len(found)
            if last or _CUE.search(text, window[0].start(), window[-1].end()):
                around(window)
            if last:
                break
            # What begins in the part shared with the next window is left to that one, which holds it whole.
            at += size - overlap()
            border = spots[at].start()
            found[before:] = [f for f in found[before:] if f[0] < border]
            ends = max((f[1] for f in found[before:]), default=0)
            while at < len(spots) and spots[at].start() < ends:
                at += 1
    return [dict(zip(("start", "end", "license", "saved", "missing", "changed"), f)) for f in sorted(found)]


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for every licence found: ``row`` and ``found`` (``license``, ``start``, ``end`` in code points, evidence).

    NULL and empty texts hold none.
    """
    @pandas_udf("array<struct<start:int,end:int,license:string,saved:double,missing:int,changed:int>>")
    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series([scan(t) for t in texts], dtype=object)

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, F.explode(scanned(F.col(text))).alias("found"))
