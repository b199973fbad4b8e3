"""Log-probabilities of texts under a causal self-attention model, beside those of a word count model.

The attention model reads subwords of a public tokenizer.  It predicts the
class of the next subword from the classes' context, and the subword within
its class from its frequency, so that no step runs over the whole vocabulary.
Texts are read in overlapping windows: ``CONTEXT`` subwords are repeated from
the window before, and each subword is scored once.  Training is numpy
backpropagation: a few texts give the weights to start from, then every task
goes on with its share of all training texts, and the weights are averaged.

The word count model uses the counts of all training texts.  Every block of
documents receives the counts of its own distinct words.  A text's score gives
each word the mean of both models' probabilities: attention knows how words
are built and what they follow, the counts know which words exist.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.llm.blocks import contents, pack, with_facts
from layerline.llm.store import drawn, saved, summed

CONTEXT = 16
STRIDE = 32
WINDOW = CONTEXT + STRIDE
OWN_NUMBERS = 2_000
CLASSES = 64
NEAR = 200
LN10 = float(np.log(10))
WINDOWS_AT_ONCE = 32
BLOCKS_A_BUCKET = 4


class Subwords:
    """Subwords of a public vocabulary, by their numbers there; ``end`` closes a text.

    Every word's first subword, and no other, begins with the space before
    it.  ``begins`` tells which numbers begin a word.
    """

    def __init__(self, file: str):
        with open(file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("subwords", pat_str=r" [^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.begins = np.zeros(self.end + 1, dtype=bool)
        self.begins[[self.end, *(rank for piece, rank in ranks.items() if piece.startswith(b" "))]] = True

    def of(self, words: Iterable[bytes]) -> np.ndarray:
        return self.encoding.encode_to_numpy(b" ".join([b"", *words]).decode(), disallowed_special=()).astype(np.int32)

    def count(self, words: Counter) -> np.ndarray:
        """How often each subword occurs, given how often each word does."""
        return self.tally(self.of(words), list(words.values()))

    def tally(self, ids: np.ndarray, times: list[int] | np.ndarray) -> np.ndarray:
        """How often each subword occurs in words that occur ``times`` and have the subwords ``ids`` in a row."""
        pieces = np.diff(np.flatnonzero(self.begins[ids]), append=len(ids))
        return np.bincount(ids, np.repeat(times, pieces), self.end + 1).astype(np.int64)

    def of_names(self, names: list[bytes]) -> np.ndarray:
        """Numbers of distinct words in a row; the first one stands for the end."""
        return np.append(self.end, self.of(names[1:])).astype(np.int32)

    def of_texts(self, names: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all texts in a row, each with its end, and where each text begins and the last one ends.

        ``names`` and ``places`` come from ``numbered``, so each distinct word is encoded once.
        """
        return self.spread(self.of_names(names), places)

    def spread(self, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``of_texts``, given the distinct words' numbers."""
        starts = np.append(np.flatnonzero(self.begins[ids]), len(ids))
        sizes = np.diff(starts)[places]
        closes = np.cumsum(sizes)
        at = np.repeat(starts[places] - closes + sizes, sizes)
        at += np.arange(len(at))
        return ids[at], np.append(0, closes[places == 0])


def neighbours(stream: np.ndarray) -> np.ndarray:
    """How often each number stands before and after each of the ``NEAR`` first ones, and, last, how often at all."""
    size, width = OWN_NUMBERS + 3, 2 * NEAR + 1
    a, b = stream[:-1].astype(np.int64), stream[1:].astype(np.int64)
    places = [a[b < NEAR] * width + b[b < NEAR], b[a < NEAR] * width + NEAR + a[a < NEAR], stream * np.int64(width) + 2 * NEAR]
    return np.bincount(np.concatenate(places), minlength=size * width).reshape(size, width)


def classes_of(beside: np.ndarray, starts: np.ndarray, seed: int = 3) -> np.ndarray:
    """Classes of numbers that have similar ``neighbours``, by k-means on their frequencies.

    The first half of the classes begin a word, the others don't.
    """
    size = len(starts)
    table, weight = beside[:, :-1].astype(np.float32), beside[:, -1].astype(np.float32) + 1e-3
    table = np.sqrt(table / np.maximum(1, table.sum(axis=1, keepdims=True)))
    draw = np.random.default_rng(seed)
    half, classes = CLASSES // 2, np.zeros(size, dtype=np.int64)
    for first, group in ((1, np.flatnonzero(starts)[1:-1]), (half, np.flatnonzero(~starts)[:-1])):
        if not len(group):
            continue
        part, w = table[group], weight[group]
        centres = part[draw.choice(len(group), min(len(group), half - 2), replace=False, p=w / w.sum())]
        for _ in range(12):
            own = (part @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, part * w[:, None])
            total = np.bincount(own, w, len(centres))
            centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-9)[:, None], centres)
        classes[group] = own + first
    classes[0], classes[-1], classes[-2] = 0, half - 1, CLASSES - 1  # the end, and the shared numbers
    return classes


class AttentionModel:
    """One causal attention layer over tables of queries, keys and values, and a hidden layer before the classes."""

    def __init__(self, classes: np.ndarray, width: int = 16, hidden: int = 32, seed: int = 3):
        draw = np.random.default_rng(seed)
        normal = lambda scale, *shape: draw.normal(0, scale, shape).astype(np.float32)
        self.classes, size = classes, len(classes)
        # A number's query, key, value and own part of the hidden layer stand in one row, so that they are fetched together.
        self.query, self.key, self.value, self.own = (slice(a, b) for a, b in (
            (0, width), (width, 2 * width), (2 * width, 3 * width), (3 * width, 3 * width + hidden)))
        self.scale = np.float32(1 / np.sqrt(width))
        self.w = {"table": np.concatenate([*(normal(0.3, size, width) for _ in range(3)), normal(0.3, size, hidden)], axis=1),
                  "near": -0.1 * np.arange(WINDOW, dtype=np.float32),
                  "mix": normal(0.3, width, hidden), "out": normal(0.2, hidden, CLASSES), "bias": np.zeros(CLASSES, np.float32)}
        self.steps, self.mean, self.square = 0, *({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))

    def nearness(self) -> np.ndarray:
        """Factor of each position's attention to each other one, 0 for later ones."""
        back = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        return np.where(back >= 0, np.exp(np.clip(self.w["near"], -20, 20))[np.abs(back)], 0).astype(np.float32)

    def forward(self, tokens: np.ndarray, text: np.ndarray, first: int, nearness: np.ndarray | None = None) -> tuple:
        """Class probabilities after each position from ``first`` on, for windows ``tokens`` of texts numbered ``text``.

        Before them come the intermediate results that ``slopes`` needs.
        Exponents are held within +-60, which no sum overflows, instead of
        being shifted by their greatest, and sums are taken as products with
        ones: both need fewer passes over memory.
        """
        w = self.w
        n, ahead = len(tokens), WINDOW - first
        rows = w["table"].take(tokens, axis=0)
        q = rows[:, first:, self.query] * self.scale
        s = q @ rows[..., self.key].transpose(0, 2, 1)
        np.exp(np.clip(s, -60, 60, out=s), out=s)
        s *= (self.nearness() if nearness is None else nearness)[first:]
        mixed = np.flatnonzero((text != text[:, first, None]).any(axis=1))
        s[mixed] *= text[mixed, first:, None] == text[mixed, None, :]
        part = 1 / (s.reshape(-1, WINDOW) @ np.ones((WINDOW, 1), np.float32))
        a = (s @ rows[..., self.value]).reshape(n * ahead, -1)
        a *= part
        h = a @ w["mix"]
        h += rows[:, first:, self.own].reshape(n * ahead, -1)
        np.tanh(h, out=h)
        p = h @ w["out"]
        p += w["bias"]
        np.exp(np.clip(p, -60, 60, out=p), out=p)
        p *= 1 / (p @ np.ones((CLASSES, 1), np.float32))
        return rows, q, s, part, a, h, p.reshape(n, ahead, CLASSES)

    def slopes(self, tokens: np.ndarray, text: np.ndarray, following: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy of the following subwords' classes."""
        w = self.w
        rows, q, s, part, a, h, p = self.forward(tokens, text, 0)
        n, m = tokens.shape
        p = p.reshape(n * m, CLASSES)
        p[np.arange(n * m), self.classes[following.ravel()]] -= 1
        p *= np.float32(1 / (n * m))
        g = {"out": h.T @ p, "bias": np.ones(n * m, np.float32) @ p}
        parts = np.empty_like(rows)
        dh = p @ w["out"].T
        h *= h
        dh *= np.subtract(1, h, out=h)
        parts[..., self.own] = dh.reshape(n, m, -1)
        g["mix"] = a.T @ dh
        da = dh @ w["mix"].T
        da *= part
        a *= da
        da = da.reshape(n, m, -1)
        ds = da @ rows[..., self.value].transpose(0, 2, 1)
        ds -= (a @ np.ones(a.shape[1], np.float32)).reshape(n, m, 1)
        ds *= s
        parts[..., self.value] = s.transpose(0, 2, 1) @ da
        parts[..., self.query] = ds @ rows[..., self.key] * self.scale
        parts[..., self.key] = ds.transpose(0, 2, 1) @ q
        back = np.arange(m)[:, None] - np.arange(m)[None, :]
        g["near"] = np.bincount(np.abs(back).ravel(), ds.sum(axis=0).ravel(), WINDOW).astype(np.float32)
        order = np.argsort(tokens.astype(np.uint16), axis=None, kind="stable")
        names = tokens.ravel()[order]
        begins = np.flatnonzero(np.diff(names, prepend=-1))
        g["table"] = np.zeros_like(w["table"])
        # Seen as complex numbers, two floats are added at a time.
        pairs = parts.reshape(n * m, -1).view(np.complex64).take(order, axis=0)
        g["table"][names[begins]] = np.add.reduceat(pairs, begins, axis=0).view(np.float32)
        return g

    def fit(self, stream: np.ndarray, steps: int, batch: int = 64, rate: float = 0.01, seed: int = 3) -> None:
        """Learn from windows drawn from ``stream``."""
        draw = np.random.default_rng(seed)
        self.learn(stream, ((draw.integers(0, len(stream) - WINDOW, batch), rate * min(1.0, 2 * (1 - step / (steps + 1))))
                            for step in range(1, steps + 1)))

    def read(self, stream: np.ndarray, batch: int = 128, rate: float = 0.001, seed: int = 3) -> None:
        """Learn from the whole of ``stream``, each place once."""
        begins = np.random.default_rng(seed).permutation(np.arange(0, len(stream) - WINDOW, WINDOW))
        self.learn(stream, ((begins[a:a + batch], rate) for a in range(0, len(begins), batch)))

    def learn(self, stream: np.ndarray, windows: Iterable[tuple[np.ndarray, float]]) -> None:
        text = np.cumsum(stream == 0)
        for begins, pace in windows:
            at = begins[:, None] + np.arange(WINDOW)
            self.steps += 1
            for k, g in self.slopes(stream[at], text[at], stream[at + 1]).items():
                mean, square = self.mean[k], self.square[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                step = np.sqrt(square * np.float32(1 / (1 - 0.99**self.steps)))
                step += 1e-7
                self.w[k] -= np.divide(mean, step, out=step) * np.float32(pace / (1 - 0.9**self.steps))

    def weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.w.values()]).astype(float)

    def take_weights(self, flat: np.ndarray) -> None:
        ends = np.cumsum([v.size for v in self.w.values()])
        self.w = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.w.items(), np.split(flat, ends[:-1]))}

    def score(self, ids: np.ndarray, bounds: np.ndarray, numbers: np.ndarray, within: np.ndarray) -> np.ndarray:
        """Log10 probability of every word and end of texts, in a row, given the subwords before it.

        ``numbers`` are the model's numbers of the vocabulary's subwords, and
        ``within`` their log10 frequencies within their classes.

        A word's probability includes that it ends where it does, which its
        successor's leaves out.  Windows are laid out text by text, so a
        score doesn't depend on other texts.
        """
        sizes = np.diff(bounds)
        first = np.append(0, np.cumsum(-(-sizes // STRIDE))) * STRIDE
        slots = int(first[-1])
        place = np.arange(len(ids)) + np.repeat(first[:-1] - bounds[:-1], sizes)
        target = np.zeros(slots, np.int32)
        target[place] = numbers[ids]
        inside = np.zeros(slots, np.float32)
        inside[place] = within[ids]
        number = np.full(CONTEXT + slots, -1)
        number[CONTEXT + place] = np.repeat(np.arange(len(sizes)), sizes)
        real = number[CONTEXT:] >= 0
        given = np.concatenate([np.zeros(CONTEXT + 1, np.int32), target[:-1]])
        given[CONTEXT + first[:-1]] = 0
        logs, ends = np.zeros(slots, np.float32), np.zeros(slots, np.float32)
        starting, nearness = (np.arange(CLASSES) < CLASSES // 2).astype(np.float32), self.nearness()
        for a in range(0, slots // STRIDE, WINDOWS_AT_ONCE):
            b = min(slots // STRIDE, a + WINDOWS_AT_ONCE)
            at = np.arange(a, b)[:, None] * STRIDE + np.arange(WINDOW)
            p = self.forward(given[at], number[at], CONTEXT, nearness)[-1].reshape(-1, CLASSES)
            own = target[a * STRIDE:b * STRIDE]
            logs[a * STRIDE:b * STRIDE] = p[np.arange(len(p)), self.classes[own]]
            ends[a * STRIDE:b * STRIDE] = p @ starting
        np.log10(logs, out=logs)
        np.log10(ends, out=ends)
        logs += inside
        begins = np.flatnonzero(real & (self.classes[target] < CLASSES // 2))
        opening = np.zeros(slots, dtype=bool)
        opening[first[:-1]] = True
        inner = ~opening[begins]
        logs[begins[inner]] -= ends[begins[inner]]
        logs[~real] = 0
        words = np.add.reduceat(logs.astype(float), begins)
        words[np.flatnonzero(inner) - 1] += ends[begins[inner]]
        return words


def own_numbers(subwords: Subwords, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The model's numbers for the vocabulary, and which of them begin a word.

    As context the most frequent subwords have a number of their own, and the others share one of two.
    """
    own = np.argsort(-counts, kind="stable")[:min(OWN_NUMBERS, np.count_nonzero(counts))]
    numbers = np.where(subwords.begins, OWN_NUMBERS + 2, OWN_NUMBERS + 1).astype(np.int32)
    numbers[own] = np.arange(1, len(own) + 1)
    numbers[subwords.end] = 0
    starts = np.zeros(OWN_NUMBERS + 3, dtype=bool)
    starts[[0, -1]] = True
    starts[1:len(own) + 1] = subwords.begins[own]
    return numbers, starts


def stream_of(ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The model's numbers for the subwords ``ids`` of texts in a row, between ends."""
    return np.concatenate([[0], numbers[ids], [0] * (WINDOW + 1)]).astype(np.int32)


def fit(texts: list[str], subwords: Subwords, counts: np.ndarray, steps: int = 400,
        beside: np.ndarray | None = None) -> tuple[AttentionModel, np.ndarray, np.ndarray]:
    """A model trained on ``texts``, its numbers for the vocabulary, and log10 frequencies within classes.

    ``counts`` are the subwords' occurrences in all training texts, and
    ``beside`` their ``neighbours`` there, by default those in ``texts``.  As
    a prediction every subword has its own frequency.
    """
    numbers, starts = own_numbers(subwords, counts)
    ids, _ = subwords.of_texts(*numbered([t.encode().lower().split() for t in texts]))
    stream = stream_of(ids, numbers)
    model = AttentionModel(classes_of(neighbours(stream) if beside is None else beside, starts))
    model.fit(stream, steps)
    classes = model.classes[numbers]
    within = np.log10((counts + 0.5) / np.bincount(classes, counts + 0.5, CLASSES)[classes])
    return model, numbers, within.astype(np.float32)


def marked_texts(row) -> list[list[bytes]]:
    """Words of the marked texts of a packed block."""
    _, offsets, data = contents(row)
    return [data[a:b].lower().split() for a, b, m in zip(offsets, offsets[1:], row.marked) if m]


def over_texts(blocks: DataFrame, begin: Callable[[], object], take: Callable[[object, object], None],
               end: Callable[[object], np.ndarray], of: Callable[[object], object] = marked_texts) -> np.ndarray:
    """Sum of the arrays that tasks make of the marked texts of ``blocks``, which each task takes block by block.

    ``of`` gives what is taken of a block's row, by default the words of each text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = begin()
        for batch in batches:
            for row in batch.to_pandas().itertuples(index=False):
                if any(row.marked):
                    take(state, of(row))
        yield pa.RecordBatch.from_arrays([pa.array([end(state)], pa.list_(pa.float64()))], ["part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column(0):
                part = part.values.to_numpy()
                total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["part"])

    parts = blocks.mapInArrow(run, "part array<double>").repartition(8).mapInArrow(add, "part array<double>")
    return sum((np.array(r[0]) for r in parts.toLocalIterator()), np.zeros(1))


def numbered(texts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and which of them each word of all texts in a row is, with 0 for the end of each text.

    Words stand in the order in which they first occur, after the empty one, which stands for ends.
    """
    words = pa.array(chain((b"",), *(chain(t, (b"",)) for t in texts)), pa.binary()).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy()[1:]


def pressed(data: bytes | np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def pulled(parts: Iterable[bytes]) -> np.ndarray:
    """Whole numbers of all ``pressed`` arrays in a row."""
    return np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, parts)), np.int64)


def encoded(blocks: DataFrame, subwords: Broadcast, buckets: int) -> DataFrame:
    """Packed blocks with numbers in place of their texts, so that later steps needn't split and encode words again.

    A text's numbers say which of the block's distinct words each of its words
    is, with 0 for its end.  After the last text come the subwords of the
    distinct words.  ``words`` has the distinct words, parted into ``buckets``
    by a hash and in that order, with their occurrences in the marked texts,
    and ``pieces`` the occurrences of all subwords.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.to_pandas().itertuples(index=False)):
                _, offsets, data = contents(row)
                texts = [data[a:b].lower().split() for a, b in zip(offsets, offsets[1:])]
                names, places = numbered(texts)
                # The end's hash is 0, so it stays the first.
                part = np.fromiter(map(crc32, names), np.int64, len(names)) % buckets
                order = np.argsort(part, kind="stable")
                names, places = [names[i] for i in order], np.argsort(order)[places]
                ids = subwords.value.of_names(names)
                sizes = np.array([len(t) + 1 for t in texts])
                n = np.bincount(places[np.repeat(row.marked, sizes)], minlength=len(names))
                numbers = np.concatenate([places, ids]).astype(np.int32)
                own = batch.slice(at, 1)
                begins = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(names))
                parted = [{"bucket": part[order[a]], "words": pressed(b" ".join(names[a:b])), "n": pressed(n[a:b])}
                          for a, b in zip(begins, begins[1:])]
                yield pa.RecordBatch.from_arrays(
                    [own["block"], own["keys"], own["keyed"], own["marked"], pa.array([4 * np.append(sizes, len(ids))]),
                     pa.array([pressed(numbers)], pa.binary()),
                     pa.array([parted], pa.list_(pa.struct({"bucket": pa.int32(), "words": pa.binary(), "n": pa.binary()}))),
                     pa.array([subwords.value.tally(ids, n)])],
                    ["block", "keys", "keyed", "marked", "sizes", "data", "words", "pieces"])

    return blocks.mapInArrow(run, "block long, keys array<long>, keyed array<boolean>, marked array<boolean>, sizes array<long>, "
                                  "data binary, words array<struct<bucket: int, words: binary, n: binary>>, pieces array<long>")


def counted(bucket: pd.DataFrame) -> pd.DataFrame:
    """Occurrences in all blocks of each block's words of a bucket, and, in the first row, those of all words and how many words occur."""
    parts = [zstandard.ZstdDecompressor().decompress(words).split(b" ") for words in bucket["words"]]
    word = pa.array(chain(*parts), pa.binary()).dictionary_encode().indices.to_numpy()
    n = pulled(bucket["n"])
    count = np.bincount(word, n).astype(np.int64)
    ends = np.cumsum([len(p) for p in parts])[:-1]
    facts = bucket[["block", "bucket"]].assign(count=[pressed(c) for c in np.split(count[word], ends)], total=0, distinct=0)
    facts.iloc[0, -2:] = n.sum(), np.count_nonzero(count)
    return facts


def decoded(offsets: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words and ends, all texts' numbers in a row, and the distinct words' subwords."""
    numbers = np.frombuffer(data, np.int32)
    return np.diff(offsets[:-1]) // 4, numbers[:offsets[-2] // 4], numbers[offsets[-2] // 4:]


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", sample_texts: int = 1_500,
                vocabulary: str | None = None) -> DataFrame:
    """Scores of every row of ``docs``, learned from those where ``learn`` holds (rows without a key are left out).

    Tokens are words between ASCII white space, A-Z lower-cased, and one end;
    a NULL or empty text has the end alone, very long ones are read whole,
    and repeated rows have equal scores.  ``base_score`` adds one to all
    counts.  Counts and the weights of attention come from all training
    texts; about ``sample_texts`` of them give the weights to start from.
    ``vocabulary`` is a file of subwords and their ranks, by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    subwords = spark.sparkContext.broadcast(Subwords(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    blocks = pack(docs, key, text, "scoring-blocks", mark=learn & F.col(key).isNotNull())
    stored = saved(encoded(blocks, subwords, blocks.count() // BLOCKS_A_BUCKET + 1), "scoring-numbers")
    blocks = stored.drop("words", "pieces")

    # A word comes once from each block, so no word has more than a small share of its bucket's rows.
    facts = saved(stored.select("block", F.inline("words")).groupBy("bucket").applyInPandas(
        counted, "block long, bucket int, count binary, total long, distinct long"), "scoring-counts")
    total, distinct = facts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct")]).first()
    pieces = summed(stored.select("pieces"), subwords.value.end + 1)

    learned = docs.where(learn & F.col(key).isNotNull())
    sample = drawn(learned, sample_texts, int(pieces[-1]), key).select(text).toLocalIterator()
    numbers, _ = own_numbers(subwords.value, pieces)
    size = (OWN_NUMBERS + 3) * (2 * NEAR + 1)

    def stream(row) -> np.ndarray:
        sizes, places, ids = decoded(*contents(row)[1:])
        return stream_of(subwords.value.spread(ids, places[np.repeat(row.marked, sizes)])[0], numbers)

    def count_neighbours(table: np.ndarray, stream: np.ndarray) -> None:
        table += neighbours(stream[:-WINDOW - 1]).ravel()

    beside = over_texts(blocks, lambda: np.zeros(size), count_neighbours, lambda table: table, stream) + np.zeros(size)
    trained = fit(sorted(r[0] or "" for r in sample), subwords.value, pieces, beside=beside.reshape(OWN_NUMBERS + 3, -1))
    first = spark.sparkContext.broadcast(trained[0])

    def read(state: list, stream: np.ndarray) -> None:
        state[0].read(stream)
        state[1] += len(stream)

    # Tasks count by the length of what they read.
    read_all = over_texts(blocks, lambda: [deepcopy(first.value), 0], read,
                          lambda state: np.append(state[0].weights(), 1) * state[1], stream)
    if read_all[-1]:
        trained[0].take_weights(read_all[:-1] / read_all[-1])
    model = spark.sparkContext.broadcast(trained)

    def scored(known: pd.DataFrame, block: int, keys: list, offsets: np.ndarray, data: bytes) -> pd.DataFrame:
        attention, numbers, within = model.value
        sizes, places, ids = decoded(offsets, data)
        count = pulled(known.sort_values("bucket")["count"])
        begins = np.cumsum(sizes) - sizes
        base = np.log10((count + 1) / (total + distinct + 1))[places]
        learned = attention.score(*subwords.value.spread(ids, places), numbers, within)
        both = np.logaddexp(base * LN10, learned * LN10) / LN10 - np.log10(2)
        return pd.DataFrame({"key": pd.array(keys, dtype="Int64"), "n_tokens": sizes,
                             "n_known": np.add.reduceat((count > 0).astype(int)[places], begins),
                             "base_score": np.add.reduceat(base, begins), "score": np.add.reduceat(both, begins)})

    result = with_facts(blocks, facts.select("block", "bucket", "count"), scored, "key long, n_tokens long, n_known long, base_score double, score double")
    return result.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")
