"""Overlap pairs and near-duplicate groups against brute force on made-up rows."""

import datetime as dt
import itertools
import random

from layerline.operators.intervals import overlapping_pairs
from layerline.feedback.reports import current_responses, near_duplicate_comments
from layerline.operators.similarity import bucket_links, near_duplicate_groups
from layerline.session import run_folder


def test_overlapping_pairs_match_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(60):
        start = base + dt.timedelta(minutes=rnd.randint(0, 4 * 24 * 60))
        length = dt.timedelta(minutes=rnd.choice([0, 5, 30, 600, 3000]))
        rows.append((rnd.randint(1, 4), f"R{i:03d}", start, start + length))
    rows.append((1, "R_null", None, base))
    df = spark.createDataFrame(rows, "g int, id string, s timestamp, e timestamp")
    got = sorted(tuple(r) for r in overlapping_pairs(df, "g", "id", "s", "e").collect())
    expected = []
    valid = [r for r in rows if r[2] is not None and r[3] > r[2]]
    for a, b in itertools.combinations(valid, 2):
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]:
            lo, hi = max(a[2], b[2]), min(a[3], b[3])
            x, y = sorted([a[1], b[1]])
            expected.append((a[0], x, y, int((hi - lo).total_seconds())))
    assert got == sorted(expected)


def _shingles(t, k=5):
    t = " ".join(t.lower().split())
    return {t[i:i + k] for i in range(max(len(t) - k + 1, 1))}


def test_near_duplicates_match_brute_force_components(spark):
    # Made-up comments: three families of near copies, exact repeats and unrelated texts.
    families = [
        "the delivery was late and the driver was rude to my mother",
        "great service at the downtown store, staff were friendly and quick",
        "app keeps crashing whenever I open the rewards page on my phone",
    ]
    rows, i = [], 0
    for f in families:
        for variant in (f, f + "!", f.upper(), "  " + f + "  ", f.replace("the", "teh", 1)):
            rows.append((f"R{i}", variant))
            i += 1
    rows += [(f"X{j}", f"unrelated comment number {j} about something else entirely {j * 7}") for j in range(6)]
    rows += [("S1", "ok"), ("N1", None)]
    df = spark.createDataFrame(rows, "id string, c string")
    got = near_duplicate_groups(df, "id", "c", run_folder(spark, "test-nd"), threshold=0.8).collect()
    groups = {}
    for r in got:
        groups.setdefault(r["group_id"], set()).add(r["id"])
    found = {frozenset(g) for g in groups.values() if len(g) > 1}
    texts = {r[0]: r[1] for r in rows if r[1] is not None and len(" ".join(r[1].lower().split())) >= 20}
    parent = {k: k for k in texts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(texts, 2):
        sa, sb = _shingles(texts[a]), _shingles(texts[b])
        if len(sa & sb) / len(sa | sb) >= 0.8:
            parent[find(a)] = find(b)
    comps = {}
    for k in texts:
        comps.setdefault(find(k), set()).add(k)
    expected = {frozenset(g) for g in comps.values() if len(g) > 1}
    assert found == expected


def _groups(texts):
    """Sets of keys of ``texts`` that are connected by a similarity of 0.8 or more, by comparing all pairs."""
    same = {}
    for key, text in texts.items():
        same.setdefault(" ".join(text.lower().split()), []).append(key)
    parts = {t: _shingles(t) for t in same if t}
    left, groups = set(parts), set()
    while left:
        todo = [left.pop()]
        group = []
        while todo:
            t = todo.pop()
            group += same[t]
            near = {o for o in left if len(parts[t] & parts[o]) / len(parts[t] | parts[o]) >= 0.8}
            left -= near
            todo += near
        groups.add(frozenset(group))
    return {g for g in groups if len(g) > 1}


def _found(rows, key):
    groups = {}
    for r in rows:
        groups.setdefault(r["group_id"], set()).add(r[key])
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def test_near_duplicates_in_large_buckets_match_brute_force(spark):
    # Made-up comments from one template: many share a bucket, few are near copies.
    rnd = random.Random(5)
    word = lambda n: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    template = "thank you for the quick answer, the order came in time and all parts were in the box as promised, "
    texts = {}
    for i in range(600):
        own = word(30)
        texts[f"A{i}"] = template + own
        texts[f"B{i}"] = template + own[:17] + word(13)
    df = spark.createDataFrame(list(texts.items()), "id string, c string")
    assert _found(near_duplicate_groups(df, "id", "c", run_folder(spark, "test-nd")).collect(), "id") == _groups(texts)


def test_chunks_of_a_bucket_are_all_compared(spark):
    rows = [(i, [f"s{i // 2}", "x", "y", "z", f"t{i // 2}"], [7]) for i in range(60)]
    texts = spark.createDataFrame(rows, "text_id long, _sh array<string>, _buckets array<long>")
    links = bucket_links(texts, 0.8, run_folder(spark, "test-nd"), chunk=7)
    assert {tuple(sorted(r)) for r in links.collect()} == {(i, i + 1) for i in range(0, 60, 2)}


def test_near_duplicate_comments_match_brute_force(spark, sf01):
    comments = {r["response_id"]: r["comment"] for r in current_responses(spark, sf01).where("comment is not null").collect()}
    assert _found(near_duplicate_comments(spark, sf01).collect(), "response_id") == _groups(comments)


def test_near_duplicate_comments_choose_current_responses_once(spark):
    # Made-up exports: a later version replaces a comment.
    folder = run_folder(spark, "test-nd-exports")
    day = dt.datetime(2024, 3, 1)
    text = "the delivery was late and the driver was rude to my mother"
    rows = [("R1", "S", text, day, None, "a"), ("R2", "S", text + "!", day, None, "a"), ("R3", "S", text, day, None, "a"),
            ("R3", "S", "all went well", day, day, "b"), ("R4", "S", None, day, None, "a")]
    spark.createDataFrame(rows, "response_id string, survey_id string, comment string, created_ts timestamp, "
                          "modified_ts timestamp, file_name string").write.parquet(f"{folder}/survey_responses.parquet")
    found = near_duplicate_comments(spark, folder)
    assert _found(found.collect(), "response_id") == {frozenset({"R1", "R2"})}
    assert not [f for f in found.inputFiles() if "survey_responses" in f]
