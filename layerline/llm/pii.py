"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for other spellings.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual form.  The random field adds what they miss, such as national
phone numbers, masked e-mail addresses, account numbers and access tokens.  It
scores whole spans of up to ``LONGEST`` chunks of text, so a feature can speak
of all digits of a phone number at once, and dynamic programming chooses the
boundaries and kinds of all spans together.

A span must hold a digit, an ``@`` or a bracketed ``at`` or ``dot``, as masked
addresses have.  Text farther than ``LONGEST`` chunks from one can't be part of
a span, so only the surroundings are decoded, with the same result as decoding
the whole text.  Texts of any length are read whole, in time that grows with
their length.  Repeated rows have equal spans.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "account", "secret")
#: An account number of 34 characters, the most there are, has nine groups of up to four.
LONGEST = 9
#: Chunks around a span that its score can depend on.
CONTEXT = 2
#: A chunk of more characters, such as an encoded image, isn't part of any span.
LONGEST_CHUNK = 4_096

#: Characters of an international bank account number, by country.
IBAN_SIZES = {country: int(size) for size, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK",
    "21": "CH HR LI LV", "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL",
    "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST", "26": "IS TR",
    "27": "BI DJ FR GR IT MC MR SM", "28": "AL AZ BY CY DO GT HN HU LB NI PL SV",
    "29": "BR EG PS QA UA", "30": "JO KW MU YE", "31": "MT SC", "32": "LC", "33": "RU"}.items() for country in countries.split()}

#: Characters before the @ of an address, and the @ with what follows.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
#: Begins at the first digit of a run: if that can't begin an address, no later one of the run can.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A digit, an @, or a bracketed "at" or "dot".  All begin with one set of characters, which is searched for fast.
_SIGN = re.compile(r"[0-9@\[({](?:(?<=[0-9@])|(?:[aA][tT]|[dD][oO][tT])[\])}])")
_AT, _DOT = (rf" ?[\[({{]{w}[\])}}] ?" for w in ("at", "dot"))
_MASKED = re.compile(rf"(?i)[\w.%+-]+(?:{_DOT}[\w.%+-]+)*{_AT}[\w-]+(?:(?:\.|{_DOT})[\w-]+)+")
_CHUNK = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = "\"'()[]{}<>,;:!?."


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of what the fixed patterns find, by kind and start."""
    out = []
    if "@" in text:
        out += [(0, *span) for span in _emails(text)]
    if not _SIGN.search(text):
        return out
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3
                                                             for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, found from each ``@``, so that the time doesn't depend on what stands between."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            free = m.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


_CUES = {"phone": 0, "tel": 0, "call": 0, "mobile": 0, "fax": 0, "telefon": 0, "account": 1, "iban": 1, "ssn": 1,
         "passport": 1, "card": 2, "token": 3, "secret": 3, "password": 3, "key": 3, "apikey": 3, "mail": 4, "email": 4}


def span_features(chunks: list[str], a: int, b: int) -> list[str]:
    """What holds for the chunks from ``a`` to before ``b`` as a whole."""
    text = " ".join(chunks[a:b])
    core = text.strip(_EDGES)
    digits = sum(c.isdigit() for c in core)
    letters = sum(c.isalpha() for c in core)
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[0-9]+", lambda m: f"{min(len(m[0]), 9)}", core.lower()))
    out = [f"n{b - a}", f"digits{min(digits, 20)}", f"letters{min(letters.bit_length(), 5)}"]
    if b - a > 1:
        out.append("edge" + "".join("x" if not re.search(r"[0-9@]", w) else "d" for w in (chunks[a], chunks[b - 1])))
    if len(shape) <= 16:
        out.append(f"shape:{shape}")
    if "@" in core or re.search(r"(?i)[\[({ ](at|@)[\])} ]", core):
        out.append("at" + str(len(re.findall(r"(?i)\.[a-z]|[\[({ ]dot[\])} ]", core)) > 0))
    if _MASKED.fullmatch(text.strip("\"'<>,;:!?.")):
        out.append("masked")
    if letters and digits and re.fullmatch(r"[A-Za-z0-9_+/=-]{20,}", core):
        out.append("opaque")
    if not letters and 13 <= digits <= 19:
        out.append(f"luhn{luhn(re.sub('[^0-9]', '', core))}" if core.isascii() else "wide")
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){2,7}( ?[A-Z0-9]{1,3})?", core):
        size = IBAN_SIZES.get(core[:2])
        out.append("iban" if size is None else f"iban{len(core.replace(' ', '')) == size}")
    if core.startswith(("+", "00")):
        out.append("abroad")
    for k in (1, 2):
        if a >= k and (cue := _CUES.get(chunks[a - k].lower().strip(_EDGES + "=#"))) is not None:
            out.append(f"cue{cue}")
            break
    return out


def _candidates(chunks: list[str]) -> list[tuple[int, int]]:
    """Spans of up to ``LONGEST`` chunks that hold a sign of personal data."""
    signs = np.cumsum([0, *(bool(_SIGN.search(c)) for c in chunks)]).tolist()
    huge = np.cumsum([0, *(len(c) > LONGEST_CHUNK for c in chunks)]).tolist()
    return [(a, b) for a in range(len(chunks)) for b in range(a + 1, min(len(chunks), a + LONGEST) + 1)
            if signs[b] > signs[a] and huge[b] == huge[a]]


class SpanModel:
    """Semi-Markov conditional random field: weights of span features for every kind."""

    def __init__(self, names: dict[str, int], weights: np.ndarray):
        self.names, self.weights = names, weights

    def scores(self, chunks: list[str], spans: list[tuple[int, int]]) -> np.ndarray:
        rows = [[self.names[f] for f in span_features(chunks, a, b) if f in self.names] for a, b in spans]
        return np.array([self.weights[r].sum(axis=0) if r else self.weights[0] * 0 - 9 for r in rows])

    def decode(self, chunks: list[str]) -> list[tuple[int, int, int]]:
        """The best division of ``chunks`` into spans ``(kind, first, end)`` and single chunks outside of any."""
        spans = _candidates(chunks)
        if not spans:
            return []
        scores = self.scores(chunks, spans)
        kinds, values = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        ends: dict[int, list] = {}
        for (a, b), kind, value in zip(spans, kinds, values):
            if value > 0:
                ends.setdefault(b, []).append((a, kind, value))
        best, back = [0.0] * (len(chunks) + 1), [None] * (len(chunks) + 1)
        for b in range(1, len(chunks) + 1):
            best[b] = best[b - 1]
            for a, kind, value in ends.get(b, ()):
                if best[a] + value > best[b]:
                    best[b], back[b] = best[a] + value, (kind, a)
        found, b = [], len(chunks)
        while b:
            if back[b]:
                found.append((back[b][0], back[b][1], b))
                b = back[b][1]
            else:
                b -= 1
        return found[::-1]


def examples(count: int, seed: int) -> Iterator[tuple[list[str], list[tuple[int, int, int]]]]:
    """Made-up lines with marked spans, and with numbers that aren't personal."""
    draw = np.random.default_rng(seed)
    pick = lambda xs: xs[draw.integers(len(xs))]
    digits = lambda n: "".join(map(str, draw.integers(0, 10, n)))
    word = lambda: "".join(pick("abcdefghijklmnoprstuvw") for _ in range(draw.integers(1, 11)))

    def card() -> str:
        head = digits(15)
        return next(head + d for d in "0123456789" if luhn(head + d))

    def grouped(text: str, by: str) -> str:
        return by.join(text[i:i + 4] for i in range(0, len(text), 4))

    def account() -> str:
        country = pick(list(IBAN_SIZES))
        size = IBAN_SIZES[country] - 4
        bank = "".join(pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(pick([0, 0, 4, size])))
        return f"{country}{digits(2)}{bank}{digits(size - len(bank))}"

    personal = [
        (0, lambda: f"{word()}.{word()}@{word()}.{pick(['com', 'org', 'de'])}"),
        (0, lambda: f"{word()}@{word()}"), (0, lambda: f"{word()}{pick(['', digits(2)])}[at]{word()}[dot]com"),
        (0, lambda: f"{word()}{pick(['', digits(2), '.' + word()])} (at) {word()} (dot) {pick(['com', 'org', 'de'])}"),
        (0, lambda: f"{word()}{pick(['', ' (dot) ' + word()])} (at) {word()} (dot) co (dot) uk"),
        (1, lambda: ".".join(str(draw.integers(1, 256)) for _ in range(4))),
        (2, card), (2, lambda: grouped(card(), "-")), (2, lambda: grouped(card(), " ")), (2, lambda: grouped(card(), ".")),
        (3, lambda: f"+{digits(2)} {digits(3)} {digits(7)}"), (3, lambda: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}"),
        (3, lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"), (3, lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"),
        (3, lambda: f"{digits(3)}.{digits(3)}.{digits(4)}"), (3, lambda: f"0049 {digits(3)} {digits(7)}"),
        (3, lambda: f"{pick(['00', '+'])}{digits(2)} {digits(1)} {digits(2)} {digits(2)} {digits(2)} {digits(2)}"),
        (4, lambda: f"{digits(3)}-{digits(2)}-{digits(4)}"),
        (4, lambda: grouped(account(), pick(["", " "]))), (4, lambda: grouped(account(), " ")),
        (5, lambda: hashlib.sha1(digits(9).encode()).hexdigest()), (5, lambda: f"sk_live_{word()}{digits(9)}{word()}{digits(6)}")]
    other = [lambda: digits(draw.integers(1, 9)), lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}:{digits(2)}",
             lambda: f"{digits(1)}.{digits(1)}", lambda: f"{digits(2)},{digits(3)}.{digits(2)}", lambda: f"${digits(3)}",
             lambda: f"{digits(3)} {digits(3)}", lambda: f"{digits(1)}.{digits(1)}.{digits(1)}", lambda: f"{word()}{digits(2)}", lambda: f"({digits(4)})",
             lambda: f"{digits(2)}%", lambda: f"{digits(1)}.", lambda: f"{digits(4)}-{digits(4)}", lambda: f"{digits(2)}/{digits(2)}/{digits(4)}",
             lambda: next(n for n in iter(lambda: digits(16), None) if not luhn(n)), lambda: "@", lambda: f"@{word()}",
             lambda: f"{word()} {pick(['(at)', '[at]', '(dot)', '[dot]'])} {word()}",
             lambda: " ".join(digits(2) for _ in range(draw.integers(4, 12))), lambda: digits(draw.integers(9, 13))]
    cues = {0: ["mail", "email:"], 2: ["card"], 3: ["phone", "tel:", "call"], 4: ["account", "ssn", "iban:"], 5: ["token =", "key:", "password ="]}
    for _ in range(count):
        chunks, spans = [word() for _ in range(draw.integers(0, 4))], []
        for _ in range(draw.integers(1, 4)):
            if draw.random() < 0.5:
                kind, make = pick(personal)
                if kind in cues and draw.random() < 0.4:
                    chunks += pick(cues[kind]).split()
                value = make().split()
                spans.append((kind, len(chunks), len(chunks) + len(value)))
            else:
                value = pick(other)().split()
            if draw.random() < 0.2:
                value[-1] += pick(".,;")
            chunks += value
            chunks += [word() for _ in range(draw.integers(1, 4))]
        yield chunks, spans


@functools.cache
def trained(count: int = 1500, passes: int = 5, seed: int = 11) -> SpanModel:
    """Fit the field to made-up lines by maximum likelihood, with adaptive gradient steps.

    The likelihood compares the marked spans with all ways to divide a line,
    summed forwards and backwards.  A chunk outside of any span scores zero.
    """
    lines = []
    names: dict[str, int] = {}
    for chunks, marked in examples(count, seed):
        spans = _candidates(chunks)
        rows = [[names.setdefault(f, len(names)) for f in span_features(chunks, a, b)] for a, b in spans]
        truth = {(a, b): kind for kind, a, b in marked}
        lines.append((len(chunks), spans, rows, [truth.get(s, -1) for s in spans]))
    weights = np.full((len(names), len(KINDS)), -0.5)
    squares = np.full(weights.shape, 1e-2)
    for _ in range(passes):
        for size, spans, rows, truth in lines:
            if not spans:
                continue
            flat = np.concatenate([np.array(r) for r in rows])
            owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            scores = np.zeros((len(rows), len(KINDS)))
            np.add.at(scores, owner, weights[flat])
            total = np.logaddexp.reduce(scores, axis=1).tolist()
            ahead, behind = [0.0] + [None] * size, [None] * size + [0.0]
            to, fro = {}, {}
            for (a, b), s in zip(spans, total):
                to.setdefault(b, []).append((a, s))
                fro.setdefault(a, []).append((b, s))
            for i in range(1, size + 1):
                ahead[i] = _logsum([ahead[i - 1], *(ahead[a] + s for a, s in to.get(i, ()))])
            for i in range(size - 1, -1, -1):
                behind[i] = _logsum([behind[i + 1], *(behind[b] + s for b, s in fro.get(i, ()))])
            reach = np.array([ahead[a] + behind[b] for a, b in spans]) - ahead[size]
            slope = -np.exp(scores + reach[:, None])
            for i, kind in enumerate(truth):
                if kind >= 0:
                    slope[i, kind] += 1
            step = np.zeros_like(weights)
            np.add.at(step, flat, slope[owner])
            touched = np.unique(flat)
            step = step[touched] - 1e-4 * weights[touched]
            squares[touched] += step**2
            weights[touched] += 0.3 * step / np.sqrt(squares[touched])
    return SpanModel(names, weights)


def _logsum(values: list[float]) -> float:
    top = max(values)
    return top if len(values) == 1 else top + float(np.log(sum(np.exp(v - top) for v in values)))


def added_spans(text: str, known: list[tuple[int, int, int]], model: SpanModel) -> list[tuple[int, int, int]]:
    """Spans that the model finds beside the ``known`` ones, and account numbers whose digits hold a known one."""
    out: list[tuple[int, int, int]] = []
    for part in _surroundings(text):
        chunks = [text[a:b] for a, b in part]
        for kind, first, end in model.decode(chunks):
            a, b = part[first][0], part[end - 1][1]
            while a < b and text[a] in _EDGES and text[a] != "(":
                a += 1
            while b > a and text[b - 1] in _EDGES and text[b - 1] not in ")]":
                b -= 1
            holds = lambda x, y: KINDS[kind] == "account" and a <= x and y <= b and (a, b) != (x, y)
            if a < b and all(b <= x or y <= a or holds(x, y) for _, x, y in known):
                out.append((kind, a, b))
    return out


def _surroundings(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of chunks, as positions, that spans with a sign of personal data and their context can reach."""
    margin = LONGEST + CONTEXT
    following = lambda at: [m.span() for m in islice(_CHUNK.finditer(text, at), margin)]
    run: list[tuple[int, int]] = []
    at = 0
    while (sign := _SIGN.search(text, at)) is not None:
        start = sign.start()
        while start > at and text[start - 1] not in " \t\n\r\v\f":
            start -= 1
        # The chunks before it, looked for in a stretch that is widened as needed.
        reach, before = 128, []
        while True:
            low = max(at, start - reach)
            before = [m.span() for m in _CHUNK.finditer(text, low, start)]
            if low == at or len(before) > 2 * margin + 1:
                break
            reach *= 4
        if low > at:
            before = before[1:]  # may be cut
        if run and len(before) > 2 * margin:  # no span reaches from one sign towards the other
            yield run + following(at)
            run = []
        run += before if run else before[-margin:]
        word = _CHUNK.search(text, start)
        run.append(word.span())
        at = word.end()
    if run:
        yield run + following(at)


def all_spans(text: str | None, model: SpanModel) -> tuple[list, list]:
    """Spans of the fixed patterns, and those that the model adds."""
    known = base_spans(text or "")
    return known, added_spans(text or "", known, model)


def _finder(shared):
    """Column function: fixed and added spans of a text column, by kind and start."""

    @pandas_udf("base array<struct<kind:int,start:int,end:int>>, added array<struct<kind:int,start:int,end:int>>")
    def found(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans)]
        both = [all_spans(text, shared.value) for text in texts]
        return pd.DataFrame({"base": [as_rows(x) for x, _ in both], "added": [as_rows(x) for _, x in both]})

    return found


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``base`` and ``added`` spans; none for a NULL or empty text.

    A span has ``kind`` (position in ``KINDS``), ``start`` and ``end`` in code
    points, end exclusive.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    finder = _finder(docs.sparkSession.sparkContext.broadcast(trained()))
    return docs.select(row, finder(F.col(text)).alias("found")).select("row", "found.base", "found.added")


def masked(text: str | None, model: SpanModel) -> str | None:
    """``text`` with every span replaced by the name of its kind, as in ``<EMAIL>``."""
    if not text:
        return text
    known, added = all_spans(text, model)
    done, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in known + added):
        if end <= at:
            continue
        if start >= at:
            done += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = end
    return "".join([*done, text[at:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked; other texts stay as they are, NULL included."""
    shared = docs.sparkSession.sparkContext.broadcast(trained())

    @pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(text, shared.value) for text in texts], dtype=object)

    return docs.withColumn(text, mask(F.col(text)))
