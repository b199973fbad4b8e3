"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes forwards and backwards and gives every
position a probability for each language; a document's probabilities are the
mean over its positions.  Long texts are read in stretches of ``STRETCH``
bytes, all of them, many side by side.  Training is backpropagation through
time in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from layerline.llm.store import drawn

STRETCH = 128
SIDE_BY_SIDE = 4096
UNKNOWN = "und"



def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _direction(x: np.ndarray, table: np.ndarray, inner: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
    """States after each step for byte columns ``x`` (steps, texts): gates z and r, then the candidate.

    A gate is ``(1 + tanh) / 2``, so that one call covers both.
    """
    size = inner.shape[0]
    h = np.zeros((x.shape[1], size), dtype=np.float32)
    for codes in x:
        given = table[codes]
        own = h @ inner
        gates = np.tanh(given[:, :2 * size] + own[:, :2 * size])
        gates += 1
        gates *= 0.5
        z, r = gates[:, :size], gates[:, size:]
        new = np.tanh(given[:, 2 * size:] + r * own[:, 2 * size:])
        if keep is not None:
            keep.append((codes, h, z, r, new, own[:, 2 * size:]))
        h = new + z * (h - new)
        yield h


class Network:
    """Weights: for each direction a table from bytes to gate inputs and an inner matrix; then the output layer."""

    def __init__(self, languages: list[str], size: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        self.languages = languages
        self.weights = {"table0": normal(256, 3 * size), "inner0": normal(size, 3 * size),
                        "table1": normal(256, 3 * size), "inner1": normal(size, 3 * size),
                        "out": normal(2 * size, len(languages)), "bias": np.zeros(len(languages), dtype=np.float32)}

    def positions(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Language probabilities at every step of ``x`` (steps, texts), from the last step to the first."""
        w = self.weights
        size = w["inner0"].shape[0]
        ahead = [h @ w["out"][:size] + w["bias"] for h in _direction(x, w["table0"], w["inner0"])]
        for k, h in enumerate(_direction(x[::-1], w["table1"], w["inner1"])):
            at = len(x) - 1 - k
            p = np.exp(ahead[at] + h @ w["out"][size:])
            yield at, p / p.sum(axis=1, keepdims=True)

    def slopes(self, x: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over all positions, by backpropagation through time."""
        w = self.weights
        size = w["inner0"].shape[0]
        kept: list[list] = [[], []]
        ahead = np.array(list(_direction(x, w["table0"], w["inner0"], kept[0])))
        behind = np.array(list(_direction(x[::-1], w["table1"], w["inner1"], kept[1])))[::-1]
        both = np.concatenate([ahead, behind], axis=2)
        p = both @ w["out"] + w["bias"]
        p = np.exp(p - p.max(axis=2, keepdims=True))
        p /= p.sum(axis=2, keepdims=True)
        p[:, np.arange(len(truth)), truth] -= 1
        p /= x.size
        found = {k: np.zeros_like(v) for k, v in w.items()}
        found["out"] = np.tensordot(both, p, ([0, 1], [0, 1]))
        found["bias"] = p.sum(axis=(0, 1))
        back = p @ w["out"].T
        for d, parts in ((0, back[:, :, :size]), (1, back[::-1, :, size:])):
            inner = w[f"inner{d}"]
            later = np.zeros_like(parts[0])
            for (codes, h, z, r, new, own), part in zip(reversed(kept[d]), parts[::-1]):
                dh = part + later
                dnew = dh * (1 - z) * (1 - new**2)
                dz = dh * (h - new) * 2 * z * (1 - z)
                dr = dnew * own * 2 * r * (1 - r)
                given = np.concatenate([dz, dr, dnew], axis=1)
                through = np.concatenate([dz, dr, dnew * r], axis=1)
                np.add.at(found[f"table{d}"], codes, given)
                found[f"inner{d}"] += h.T @ through
                later = dh * z + through @ inner.T
        return found


def fit(samples: list[tuple[str, str]], steps: int = 250, batch: int = 256, length: int = 48, rate: float = 0.02,
        seed: int = 5) -> Network | None:
    """Train on ``(text, language)`` pairs, on stretches drawn from the whole of each text; every language is drawn alike."""
    by: dict[str, list[bytes]] = {}
    for text, lang in samples:
        if has_letter(text):
            by.setdefault(lang, []).append(text.encode())
    if not by:
        return None
    net = Network(sorted(by))
    draw = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    for step in range(1, steps + 1):
        truth = draw.integers(0, len(net.languages), batch)
        x = np.full((batch, length), 32, dtype=np.uint8)
        for i, lang in enumerate(truth):
            texts = by[net.languages[lang]]
            raw = texts[draw.integers(len(texts))]
            start = draw.integers(0, max(1, len(raw) - length + 1))
            part = np.frombuffer(raw[start:start + length], dtype=np.uint8)
            x[i, :len(part)] = part
        for k, g in net.slopes(x.T, truth).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            net.weights[k] -= (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def probabilities(texts: Iterable[str | None], net: Network) -> np.ndarray:
    """Mean probability of each language over the positions of each text; zeros for a text without bytes."""
    raw = [(t or "").encode() for t in texts]
    total = np.zeros((len(raw), len(net.languages)))
    pieces = [(i, a) for i, r in enumerate(raw) for a in range(0, len(r), STRETCH)]
    pieces.sort(key=lambda p: min(STRETCH, len(raw[p[0]]) - p[1]), reverse=True)  # stretches of like length together
    for k in range(0, len(pieces), SIDE_BY_SIDE):
        part = pieces[k:k + SIDE_BY_SIDE]
        lengths = np.array([min(STRETCH, len(raw[i]) - a) for i, a in part])
        joined = b"".join(raw[i][a:a + STRETCH].ljust(lengths[0]) for i, a in part)
        x = np.ascontiguousarray(np.frombuffer(joined, dtype=np.uint8).reshape(len(part), -1).T)
        sums = np.zeros((len(part), len(net.languages)), dtype=np.float32)
        for at, p in net.positions(x):
            inside = int(np.searchsorted(-lengths, -at))  # stretches longer than ``at`` come first
            sums[:inside] += p[:inside]
        np.add.at(total, [i for i, _ in part], sums)
    return total / np.maximum(1, [len(r) for r in raw])[:, None]


def train(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 500) -> Network | None:
    """Fit to about ``per_language`` texts of each language among the rows where ``learn`` holds, chosen by a hash of the key.

    NULL texts and rows without a key teach nothing.
    """
    rows = docs.where(learn & F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull()).select(key, text, lang)
    samples = []
    for name, n in rows.groupBy(lang).count().collect():  # one row for each language
        samples += drawn(rows.where(F.col(lang) == name), per_language, n, key).select(text, lang).toLocalIterator()
    return fit(sorted(map(tuple, samples)))


def predictor(docs: DataFrame, net: Network | None):
    """Column function: ``lang`` and ``score`` of a text; ``und`` and 0 for a NULL text or one without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        net, lang, score = shared.value, np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        some = [i for i, t in enumerate(texts) if net and has_letter(t)]
        if some:
            p = probabilities([texts.iloc[i] for i in some], net)
            lang[some] = np.array(net.languages, dtype=object)[p.argmax(axis=1)]
            score[some] = np.clip(p.max(axis=1), 0, 1)
        return pd.DataFrame({"lang": lang, "score": score})

    return predicted
