"""Corpus operators against brute force on small made-up texts, odd rows included."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerline.llm import (contamination, language, licenses, mixing, pii, quality, repeats, scoring, simhash,
                           toxicity)
from layerline.llm.blocks import contents, pack
from layerline.llm.components import components
from layerline.llm.store import drawn

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, epoch string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, empty, NULL and very long ones."""
    draw = random.Random(4)
    words = lambda n: " ".join(draw.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split())
                               + str(draw.randrange(40)) for _ in range(n))
    passage, long = words(30), words(20_000)
    found = [words(60) for _ in range(20)]
    found += [found[0], found[0], found[1] + " end", f"{words(9)} {passage} {words(9)}", f"{words(20)}\n{passage}",
              long, long + " more", "", " \n\t", "é" * 80, "é" * 81, "one two", "same line\nsame line\nsame line", None, None]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "hot" if i % 2 else "s1", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no key " * 20, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measures_match_brute_force(spark, docs):
    for r in quality.measure(docs).collect():
        text = r["row"]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    from math import comb

    rows = [(k, n) for n in (1, 40, 900) for k in (0, 1, 5, 20) if k <= n]
    got = spark.createDataFrame(rows, "k long, n long").select(
        "k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")).collect()
    for k, n, p in got:
        exact = sum(comb(n, i) * 0.05**i * 0.95**(n - i) for i in range(k + 1)) if k <= n * 0.05 else 1.0
        assert p == pytest.approx(exact, rel=1e-8)


def test_cutoffs_need_enough_clean_labels_and_spare_clean_documents(spark):
    plain = "this text has some quite ordinary words in it and nothing else at all number{}"
    rows = [(i, plain.format(i) + ("".join(f" ##{k}$$%%" for k in range(12)) if i % 5 == 0 else ""), "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    kept = lambda marks: {r[0] for r in quality.judge(docs, marks).where("kept").select("row.doc_id").collect()}
    assert kept(labels) == {i for i in range(4000) if i % 5}
    assert len(kept(labels.where("doc_id < 100"))) == 4000


def test_repeated_bytes_match_brute_force(docs, texts):
    seen: dict = {}
    expected = {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for a in range(len(raw) - 49):
            if seen.setdefault(raw[a:a + 50], i) < i:
                gone[a:a + 50] = b"\1" * 50
        expected[i] = bytes(c for c, g in zip(raw, gone) if not g), len(re.findall(b"\1+", bytes(gone)))
    for r in repeats.remove_repeats(docs).where("doc_id is not null").collect():
        assert (bytes(r["kept"]), r["n_spans"]) == expected[r["doc_id"]]


def test_suffix_array_orders_suffixes():
    draw = np.random.default_rng(2)
    for _ in range(100):
        text = draw.integers(0, draw.choice([1, 2, 5]), draw.integers(1, 50))
        assert repeats.suffix_array(text, 60).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_suffix_array_of_marked_suffixes():
    draw = np.random.default_rng(3)
    for _ in range(100):
        text = draw.integers(0, draw.choice([1, 2, 5]), draw.integers(1, 50))
        marked = draw.random(len(text)) < 0.3
        found = repeats.suffix_array(text, 60, marked).tolist()
        assert set(np.flatnonzero(marked)) <= set(found)
        assert found == sorted(found, key=lambda i: text[i:].tolist())


def test_common_prefixes():
    draw = np.random.default_rng(4)
    for depth in (1, 6, 7, 8, 20):
        text = draw.integers(0, 2, 60)
        order = draw.permutation(60)
        shared = [0]
        for i, j in zip(order[1:].tolist(), order.tolist()):
            n = 0
            while n < depth and max(i, j) + n < 60 and text[i + n] == text[j + n]:
                n += 1
            shared.append(n)
        assert repeats.common_prefixes(text, order, depth).tolist() == shared


def test_recurring_hashes_come_back_as_bits():
    # Made-up hashes, some of them several times; one bit for each distinct one says whether it recurs.
    hashes = np.random.default_rng(5).integers(-40, 40, 300)
    again = {h for h in hashes.tolist() if h % 3 == 0}
    names = np.unique(hashes)
    bits = [(part, np.packbits([h in again for h in names[at].tolist()]).tobytes()) for part, at in repeats.divided(names, 7)]
    assert repeats.marked(hashes, 7, bits).tolist() == [h in again for h in hashes.tolist()]
    assert not repeats.marked(hashes, 7, []).any() and max(len(b) for _, b in bits) <= 3


def test_subwords_of_words_don_t_depend_on_their_neighbours():
    subwords = scoring.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    words = [w.encode() for w in ["plain", "it's", "a\u00a0", "\u00a0b", "\u3000", "12,5", "\u00e9t\u00e9", "\u0120", "<|endoftext|>"]]
    alone = [subwords.of([w]).tolist() for w in words]
    assert all(subwords.begins[ids].tolist() == [True] + [False] * (len(ids) - 1) for ids in alone)
    ids, bounds = subwords.of_texts(*scoring.numbered([words[:4], [], words[4:], []]))
    end = [subwords.end]
    parts = [sum(alone[:4], []) + end, end, sum(alone[4:], []) + end, end]
    assert ids.tolist() == sum(parts, []) and bounds.tolist() == np.cumsum([0, *map(len, parts)]).tolist()
    counted = subwords.count(Counter({w: k for k, w in enumerate(words)}))
    assert counted.tolist() == np.bincount(sum([ids * k for k, ids in enumerate(alone)], []), minlength=subwords.end + 1).tolist()


def plain_attention_scores(model, texts):
    """Log10 probability of each text by the definition: one subword at a time, from ``forward``'s probabilities."""
    attention, numbers, within = model
    found = []
    for ids in texts:
        own, total = numbers[ids], 0.0
        for i in range(len(own)):
            start = i // scoring.STRIDE * scoring.STRIDE - scoring.CONTEXT
            given = [(own[j - 1] if j else 0) if j >= 0 else None for j in range(start, i + 1)]
            seen = np.array([g for g in given if g is not None])
            tokens = np.zeros((1, scoring.WINDOW), np.int32)
            text = np.zeros((1, scoring.WINDOW), np.int64)
            tokens[0, :len(seen)] = seen
            p = attention.forward(tokens, text, 0)[-1][0, len(seen) - 1]
            total += np.log10(p[attention.classes[own[i]]]) + within[ids[i]]
        found.append(total)
    return found


def test_attention_scores_match_a_plain_version():
    subwords = scoring.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    draw = random.Random(1)
    texts = [" ".join(draw.choices("the old houses stand beside a quiet river (1990)".split(), k=n)) for n in (40, 0, 1, 90, 7, 33) * 5]
    words = [t.encode().split() for t in texts]
    counts = subwords.count(Counter(w for t in words for w in t))
    counts[-1] = len(texts)
    model = scoring.fit(texts, subwords, counts, steps=30)
    ids, bounds = subwords.of_texts(*scoring.numbered(words))
    by_word = model[0].score(ids, bounds, *model[1:])
    begins = np.cumsum([0, *[len(t) + 1 for t in words]])[:-1]
    alone = plain_attention_scores(model, [ids[a:b] for a, b in zip(bounds[:6], bounds[1:])])
    assert np.add.reduceat(by_word, begins)[:6] == pytest.approx(alone, rel=1e-4)


def test_simhash_links_match_brute_force():
    draw = np.random.default_rng(2)
    prints = draw.integers(0, 2**64, 300, dtype=np.uint64)
    prints[100:] = prints[draw.integers(0, 100, 200)] ^ (np.uint64(1) << draw.integers(0, 64, 200, dtype=np.uint64))
    a, b = simhash.close_pairs(np.zeros(300, np.int64), np.full(300, -1), prints, 3)
    found = simhash.spanning_forest(a, b, 300)
    every = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    expected = simhash.spanning_forest(every[:, 0], every[:, 1], 300)
    assert all((x == y).all() for x, y in zip(found, expected))


def test_near_duplicates_keep_one_of_each(docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found[20] == found[21] == 0 and found[26] == found[25]
    assert found[27] == found[28] == found[33] == 27  # no words: fingerprint zero
    kept = [r["doc_id"] for r in simhash.keep_first(docs).collect()]
    assert len(kept) == len(set(kept)) and {0, 3, 25, 27} <= set(kept) and not {20, 21, 26, 28} & set(kept)


def test_documents_without_a_key_are_kept(spark):
    # Made-up texts: five different ones without a key, one of them twice, and a copy of one with a key.
    text = lambda i: " ".join(f"w{i * 100 + j}" for j in range(30))
    rows = [(None, text(i)) for i in (0, 1, 2, 3, 4, 4, 5)] + [(1, text(5)), (2, text(6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = simhash.keep_first(docs)
    expected = sorted([("None", text(i)) for i in range(5)] + [("1", text(5)), ("2", text(6))])
    assert sorted((str(r["doc_id"]), r["text"]) for r in left.collect()) == expected
    mixed = mixing.mix(left, "doc_id", {"source": F.lit("s")}, F.lit(30), {})
    assert sorted((str(r["doc_id"]), r["text"]) for r in mixed.collect()) == expected


def test_links_lead_through_documents_without_a_key(spark, monkeypatch):
    """Made-up fingerprints, 2 bits apart in a row; only the ends have a key, beyond what a double can hold."""
    monkeypatch.setattr(simhash, "fingerprints", lambda shingle: lambda text: text.cast("long"))
    rows = [(2**60 + 3, "0"), (None, "3"), (None, "15"), (2**60 + 1, "63"), (None, "-1"), (None, "-2"), (None, "-2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["fingerprint"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 2**60 + 1, 3: 2**60 + 1, 15: 2**60 + 1, 63: 2**60 + 1, -1: None, -2: None}
    assert sorted(str(r["doc_id"]) for r in simhash.keep_first(docs).collect()) == [str(2**60 + 1), "None"]


def test_large_keys_beside_missing_ones(spark):
    docs = spark.createDataFrame([(2**60 + 1, "x" * 60), (None, "y"), (2**60 + 3, "x" * 60)], "doc_id long, text string")
    assert {(r["doc_id"], r["n_removed"]) for r in repeats.remove_repeats(docs).collect()} == {(2**60 + 1, 0), (None, 0), (2**60 + 3, 60)}
    assert {r["doc_id"] for r in scoring.score_texts(docs, F.lit(True)).collect()} == {2**60 + 1, None, 2**60 + 3}


def test_samples_of_huge_tables_are_not_empty(spark):
    rows = spark.range(200_000)
    share = 100_000 / 10**11  # as if the table had a million times as many rows
    assert drawn(rows, 100_000, 10**11, "id").count() <= 5 + 10 * share * 200_000
    assert "<" in str(drawn(rows, 1_500, 10**11, "id")._jdf.queryExecution().optimizedPlan())
    assert 800 < drawn(rows, 1_000, 200_000, "id").count() < 1_200
    assert drawn(spark.range(100_000).select(F.lit(1).alias("id")), 10, 100, "id").count() <= 120
    assert drawn(rows, 10, 5, "id").count() == 200_000


def test_addresses_match_their_pattern():
    draw = random.Random(8)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(draw.choices("ab@@.._ 1", k=draw.randrange(25)))
        assert list(pii._emails(text)) == [m.span() for m in email.finditer(text)]
        text = "".join(draw.choices("12.. ", k=draw.randrange(25)))
        assert [m.span() for m in pii._IP.finditer(text)] == [m.span() for m in ip.finditer(text)]


def test_surroundings_decode_like_the_whole_text():
    draw, model = random.Random(9), pii.trained()
    parts = [" ".join(chunks) for chunks, _ in pii.examples(150, seed=5)]
    for _ in range(60):
        text = "".join(p + draw.choice([" ", "\n"]) + "some plain words without it " * draw.randrange(9) for p in draw.choices(parts, k=4))
        places = [m.span() for m in pii._CHUNK.finditer(text)]
        whole = [(k, places[a][0], places[b - 1][1]) for k, a, b in model.decode([text[a:b] for a, b in places])]
        found = [(k, run[a][0], run[b - 1][1]) for run in pii._surroundings(text) for k, a, b in model.decode([text[x:y] for x, y in run])]
        assert found == whole


def test_masked_address_with_a_number_far_behind():
    text = "write to jane.doe (at) example (dot) com " + "and then some plain words " * 4 + "in 2024"
    assert pii.masked(text, pii.trained()).startswith("write to <EMAIL> and then")


def test_long_runs_take_little_time():
    import time

    model = pii.trained()
    for text in ("7" * 1_000_000, "a" * 1_000_000 + "@", "a@" * 300_000, "1." * 300_000, "+1 " * 100_000):
        started = time.process_time()
        pii.base_spans(text)
        assert time.process_time() - started < 2
    started = time.process_time()
    assert pii.masked("7" * 1_000_000, model) == "7" * 1_000_000
    assert time.process_time() - started < 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("slice_words", [10, 1_000_000])
def test_benchmark_passages_match_brute_force(spark, docs, texts, slice_words):
    items = [(1, texts[23].split(" ", 9)[9]), (2, "One, TWO"), (None, texts[5]), (3, None), (4, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for r in contamination.find_passages(docs, bench, slice_words=slice_words).collect():
        words, hit, names = of(r["row"]["text"]), set(), set()
        for name, text in items:
            item = of(text)
            size = min(13, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= {str(name)} - {"None"}
        assert (r["hits"]["n_words"], r["hits"]["n_hit"], r["hits"]["items"]) == (len(words), len(hit), sorted(names))
    left = {r["doc_id"]: r["text"] for r in contamination.decontaminate(docs, bench, percent=90).collect()}
    assert texts[24].split("\n")[0] in left[24] and len(left[24]) < len(texts[24]) and left[6] == texts[6]


def test_benchmark_passages_are_cut_in_one_scan(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, f"{' '.join(words)}, end."), (2, "nothing, of this kind"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(words[10:23])), (2, " ".join(words[30:43]))], "item_id long, text string")
    left = contamination.decontaminate(docs, bench, percent=90)
    assert {tuple(r) for r in left.collect()} == {
        (1, f"{' '.join(words[:10])}  {' '.join(words[23:30])}  {' '.join(words[43:])}, end."), (2, "nothing, of this kind"), (3, None)}
    # Each scan in the plan has Python workers of its own, which stay in memory for later stages.
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    text = "write to jo.doe@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111 from 10.0.0.255 not 10.0.0.256"
    base, added = pii.all_spans(text, pii.trained())
    assert [(pii.KINDS[k], text[a:b]) for k, a, b in base] == [
        ("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    token = "my token = 0123456789abcdef0123456789abcdef01234567 ok"
    assert "<SECRET>" in pii.masked(token, pii.trained())
    plain = "In 2024, 15 of 30 cases (50%) took 3.5 days; version 2.0 came on 2024-05-06."
    assert pii.masked(plain, pii.trained()) == plain
    found = wrong = total = 0
    for chunks, spans in pii.examples(300, seed=77):
        got = set(pii.trained().decode(chunks))
        found, wrong, total = found + len(got & set(spans)), wrong + len(got - set(spans)), total + len(spans)
    assert found > 0.95 * total and wrong < 0.05 * total


@pytest.mark.parametrize("address", ["jane.doe (at) example (dot) com", "jane[at]example[dot]org", "jane.doe [at] example [dot] com"])
def test_masked_addresses_without_digits(address):
    # Made-up addresses.
    assert pii.masked(f"please write to {address} for more", pii.trained()) == "please write to <EMAIL> for more"
    assert pii.masked("we met (at) noon and left", pii.trained()) == "we met (at) noon and left"


@pytest.mark.parametrize("value, kind", [
    # Made-up numbers in the groups of each country.
    ("DE12 3456 7890 1234 5678 90", "ACCOUNT"), ("GB12 ABCD 3456 7890 1234 56", "ACCOUNT"), ("ES12 3456 7890 1234 5678 9012", "ACCOUNT"),
    ("FR12 3456 7890 1234 5678 9012 345", "ACCOUNT"), ("MT12 ABCD 3456 7890 1234 5678 9012 345", "ACCOUNT"), ("0033 1 23 45 67 89", "PHONE")])
def test_long_numbers_are_masked_whole(value, kind):
    assert pii.masked(f"please use {value} for this", pii.trained()) == f"please use <{kind}> for this"


def test_mixture_meets_budgets_and_moves_shortages_to_siblings(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 1000.0)], "d string, s string, tokens double")
    got = {tuple(r)[:2]: r["budget"] for r in mixing.budgets(leaves, ["d", "s"], {"d": {"a": 1.0, "b": 3.0}}, 400.0, 2).collect()}
    assert got == pytest.approx({("a", "x"): 20.0, ("a", "y"): 80.0, ("b", "x"): 300.0})
    docs = spark.createDataFrame([(i, "w " * 10, "hot" if i % 3 else "rare") for i in range(900)], "doc_id long, text string, source string")
    tokens = F.lit(10)
    used = mixing.plan(docs, "doc_id", {"source": F.col("source")}, tokens, {}, total=9000.0, epochs=4)
    sums = {r[0]: r[1] for r in used.groupBy("source").agg(F.sum(F.col("copies") * 10)).collect()}
    assert sums == {"hot": 4500, "rare": 4500}


def test_licence_texts_and_statements():
    for name, text in licenses.NOTICES.items():
        page = "Some project\n" * 20 + text.upper() + "\nint main()\nReleased under the MIT License. Enjoy"
        assert [f["license"] for f in licenses.scan(page)] == [name, "MIT"]
    assert licenses.scan("a licence to drive is no software licence") == licenses.scan(None) == licenses.scan("") == []


@pytest.mark.parametrize("line,name", [
    ("// SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: MIT-0", "MIT-0"), ("License: Apache 2.0", "Apache-2.0"),
    ("This package is distributed under the MIT license, see below.", "MIT"), ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("Text is available under the Creative Commons Attribution-ShareAlike 4.0 License", "CC-BY-SA-4.0"),
    ("The code is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("you need a license to drive a car under the MIT bridge", None)])
def test_licences_named_in_tags_and_sentences(line, name):
    # Made-up lines around the statement.
    around = "some words about a warranty of tools\n" * 30
    for page in (line, around + line + "\n" + around):
        assert [f["license"] for f in licenses.scan(page)] == [name] * (name is not None)


def test_changed_licence_texts_go_to_the_nearest_licence():
    draw = random.Random(5)
    for name, text in licenses.NOTICES.items():
        words = text.split()
        spots = [i for i, w in enumerate(words) if w.islower() and w.isalpha()]
        for i in draw.sample(spots, len(words) // 25):
            words[i] = "other"
        found = licenses.scan("Some project\n" + " ".join(words) + "\nint main()")
        assert [f["license"] for f in found] == [name] and found[0]["missing"] <= len(words) // 25


@pytest.mark.parametrize("count", [300, 6_000, 40_000])
def test_licences_at_the_end_of_long_lines(count):
    # Made-up words in one line, with a notice in their midst and one at their end.
    draw = random.Random(count)
    words = lambda n: " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(n))
    for name, text in licenses.NOTICES.items():
        notice = " ".join(text.split())
        page = f"{words(count)} {notice} {words(count // 3)} {notice}"
        found = licenses.scan(page)
        assert [(f["license"], f["missing"], f["changed"]) for f in found] == [(name, 0, 0)] * 2


def test_languages_of_held_out_texts(sf01):
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{sf01}/documents.parquet", columns=["text", "lang"]).to_pylist()
    pairs = [(r["text"], r["lang"]) for r in rows]
    net = language.fit(pairs[::2], steps=120)
    guess = language.probabilities([t for t, _ in pairs[1::2]], net).argmax(axis=1)
    assert np.mean([net.languages[g] == lang for g, (_, lang) in zip(guess, pairs[1::2])]) > 0.95


def test_network_slopes_match_differences():
    net = language.Network(["a", "b"], size=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x, truth = np.random.default_rng(1).integers(0, 256, (5, 4)), np.array([0, 1, 1, 0])
    loss = lambda: -np.mean([np.log(p[np.arange(4), truth]) for _, p in net.positions(x)])
    found = net.slopes(x, truth)
    for name in ("inner0", "inner1", "out", "bias"):
        w = net.weights[name].reshape(-1)
        w[0] += 1e-2
        high = loss()
        w[0] -= 2e-2
        assert found[name].reshape(-1)[0] == pytest.approx((high - loss()) / 2e-2, abs=1e-4)
        w[0] += 1e-2


def test_toxic_words_are_learned():
    # Made-up texts; "grumbad" stands for an insult.
    draw = random.Random(3)
    text = lambda bad: " ".join([draw.choice([f"w{i}" for i in range(300)]) for _ in range(40)] + ["grumbad"] * bad)
    rows = lambda n, bad: [np.array(toxicity.word_numbers(text(bad))) for _ in range(n)]
    weights, bias = toxicity.fit(rows(80, True), rows(270, False) + rows(30, True), prior=0.1)
    score = lambda r: weights[r].sum() + bias
    assert all(score(r) > 0 for r in rows(20, True)) and all(score(r) < 0 for r in rows(50, False))


def test_text_scores(docs, texts):
    got = {r["doc_id"]: r for r in scoring.score_texts(docs, F.col("doc_id") % 4 != 0, sample_texts=100).collect()}
    count: Counter = Counter()
    for i in [*range(len(texts)), 3]:
        if i % 4:
            count.update([*(texts[i] or "").encode().lower().split(), b""])
    total, distinct = sum(count.values()), len(count)
    for i, t in enumerate(texts):
        words = [*(t or "").encode().lower().split(), b""]
        assert got[i]["train_tokens"] == total and got[i]["n_tokens"] == len(words)
        assert got[i]["n_known"] == sum(w in count for w in words)
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((count[w] + 1) / (total + distinct + 1)) for w in words))
        assert got[i]["base_score"] - 0.302 * len(words) < got[i]["score"] < 0


def test_attention_learns_from_every_training_text(docs, texts, monkeypatch):
    # Made-up stream of 1,000 places: each of them is learned once.
    seen = []
    model = scoring.AttentionModel(np.zeros(5, np.int64))
    monkeypatch.setattr(model, "learn", lambda stream, windows: seen.extend(i for begins, _ in windows for i in begins.tolist()))
    model.read(np.ones(1000 + scoring.WINDOW + 1, np.int32), batch=4)
    assert len(seen) == len(set(seen)) and set(range(1000)) <= {i + k for i in seen for k in range(scoring.WINDOW)}
    # Tasks take the texts that are marked, whole, however few the weights start from.
    blocks = pack(docs, "doc_id", "text", "test-blocks", mark=F.col("doc_id") % 4 != 0, block_bytes=300)

    def count(total, taken):
        total += [len(taken), sum(map(len, taken))]

    found = scoring.over_texts(blocks, lambda: np.zeros(2), count, lambda total: total)
    rows = [texts[i] or "" for i in [*range(len(texts)), 3] if i % 4]
    assert found.tolist() == [len(rows), sum(len(t.encode().split()) for t in rows)]


def test_blocks_keep_numbers_in_place_of_texts(spark, docs, texts):
    subwords = spark.sparkContext.broadcast(scoring.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    blocks = pack(docs.where("doc_id is not null"), "doc_id", "text", "test-numbers", mark=F.col("doc_id") % 4 != 0, block_bytes=300)
    stored = scoring.encoded(blocks, subwords, 3).cache()
    count: Counter = Counter()
    for row in stored.collect():
        keys, *rest = contents(row)
        sizes, places, ids = scoring.decoded(*rest)
        words = [[*(texts[k] or "").encode().lower().split()] for k in keys]
        assert sizes.tolist() == [len(w) + 1 for w in words]
        assert subwords.value.spread(ids, places)[0].tolist() == subwords.value.of_texts(*scoring.numbered(words))[0].tolist()
        for k, w in zip(keys, words):
            count.update([*w, b""] if k % 4 else [])
    facts = stored.select("block", F.inline("words")).groupBy("bucket").applyInPandas(
        scoring.counted, "block long, bucket int, count binary, total long, distinct long")
    assert tuple(facts.agg(F.sum("total"), F.sum("distinct")).first()) == (sum(count.values()), len(count))


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    yes = F.lit(True)
    results = [
        quality.judge(nothing, labels), repeats.remove_repeats(nothing), simhash.near_duplicates(nothing), simhash.keep_first(nothing),
        contamination.decontaminate(nothing, bench), pii.mask_personal_data(nothing), licenses.find_licenses(nothing),
        mixing.mix(nothing, "doc_id", {"source": F.col("source")}, F.lit(1), {}), scoring.score_texts(nothing, yes),
        nothing.select(language.predictor(nothing, language.train(nothing, yes))("text")),
        nothing.select(toxicity.scorer(nothing, toxicity.train(nothing, labels, yes))("text"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_on_odd_rows(spark, docs):
    import corpus_pipeline
    from layerline.session import run_folder

    folder = run_folder(spark, "test-pipeline")
    docs.withColumn("n_chars", F.char_length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "nothing of this kind")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "lang", "source", "n_chars", "n_words", "epoch"} == set(result.columns)
    assert {r[0] for r in result.select("doc_id").collect()} >= {2, 5, 25}
