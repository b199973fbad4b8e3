"""Quality rules whose cutoffs carry a guarantee on how many clean documents they reject.

Every document is measured once (words, symbols, repeated lines and phrases,
capitals).  A rule rejects documents whose measure lies above a cutoff.  The
cutoffs are chosen per stratum, for example per language, from documents that
people have labelled clean or junk:

* Each rule has a fixed grid of cutoffs, tested from the most lenient one on.
  A cutoff is certified while an exact binomial test shows that the rule
  rejects less than its share of clean documents.  Testing stops at the first
  cutoff that fails, so the grid itself needs no correction.
* The error level is divided by the number of rules and strata (Bonferroni),
  and the permitted rejection by the number of rules.  With probability
  ``1 - error`` at most ``max_rejected`` of the clean documents are rejected in
  every stratum, by all its rules together.
* Of the certified cutoffs, the one that removes most junk for the clean
  documents it costs is used; a rule without a useful one rejects nothing.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.llm.store import saved

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Cutoffs of each rule, on shares from 0 to 1.
GRIDS = {
    "symbol_share": [0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03],
    "duplicate_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_word_share": [0.2, 0.15, 0.1, 0.07, 0.05],
    "capital_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
}


def measure(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Measure every text: ``row`` (the columns in ``carry``, all by default), counts and shares.

    Words are runs of characters other than ASCII white space.  A NULL or
    empty text has no words, and all its measures are zero.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("row"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Each step is a projection of its own: what a lambda captures is then a
    # stored column, not an expression evaluated anew for every element.
    split = rows.select(
        "row",
        F.array_remove(F.split("text", r"[ \t-\r]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", f"[{SYMBOLS}]+", ""))).alias("n_symbols"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))).alias("n_capitals"))
    counted = split.select(
        "row", "n_symbols", "n_capitals",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = counted.withColumn("windows", F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.col("n_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))).otherwise(
            F.array().cast("array<bigint>"))).drop("hashes")
    # Only texts that repeat a window need its positions: sorted by hash,
    # equal windows are neighbours.
    ordered = windows.withColumn("ordered", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    repeated = F.filter("ordered", lambda x, j: (x["h"] == F.get("ordered", j - 1)["h"])
                        | (x["h"] == F.get("ordered", j + 1)["h"]))
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n")),
        lambda s: s["n"])
    done = ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("ordered")
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return done.select(
        "row", *[F.col(c).cast("long") for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("n_capitals", "word_chars").alias("capital_share"))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of ``n!`` by Stirling's series, exact to about ten digits."""
    z = n + F.lit(9.0)
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum(F.log(n + F.lit(float(i))) for i in range(1, 9))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials, for ``k <= n * p``; 1 above that.

    Starts at the largest term and adds the smaller ones by their ratio.
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                  + k * math.log(p) + (n - k) * math.log1p(-p))
    ratio = (1 - p) / p
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, m: F.struct((s["term"] * (k - m) / (n - k + m + 1) * ratio).alias("term"),
                              (s["sum"] + s["term"]).alias("sum")),
        lambda s: s["sum"])
    return F.when(k <= n * p, first * total).otherwise(F.lit(1.0))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, key: str, stratum: str, max_rejected: float = 0.02,
                   error: float = 0.05, clean_cost: float = 5.0) -> DataFrame:
    """One row per stratum with the cutoff of each rule, NULL where none is certified and useful.

    ``labels`` has ``key`` and ``quality`` (1 clean, 0 junk).  A document whose
    labels contradict each other, or are NULL, is not used.  A clean document
    that is rejected weighs as much as ``clean_cost`` junk documents kept.
    """
    agreed = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.min("quality").alias("clean"), F.max("quality").alias("most")).where("clean = most").select("key", "clean")
    level = F.array(*[F.struct(
        F.lit(rule).alias("rule"),
        sum((F.col(rule) > cut).cast("int") for cut in grid).alias("passed")) for rule, grid in GRIDS.items()])
    seen = measured.select(F.col(f"row.{key}").alias("key"), F.coalesce(F.col(f"row.{stratum}"), F.lit("")).alias(
        "stratum"), *GRIDS).join(agreed, "key").select("stratum", "clean", F.explode(level).alias("at"))
    counts = seen.groupBy("stratum", "at.rule", "at.passed").agg(
        F.sum("clean").cast("long").alias("clean"), F.sum(1 - F.col("clean")).cast("long").alias("junk"))
    # A document above the i-th cutoff of the falling grid is above all later ones too.
    grid = F.create_map(*[x for rule, cuts in GRIDS.items() for x in (
        F.lit(rule), F.array(*[F.struct(F.lit(i + 1).alias("passed"), F.lit(c).alias("cutoff"))
                               for i, c in enumerate(cuts)]))])
    tests = counts.groupBy("stratum", "rule").agg(
        F.sum("clean").alias("n"), F.collect_list(F.struct("passed", "clean", "junk")).alias("levels")).select(
            "stratum", "rule", "n", "levels", F.explode(grid[F.col("rule")]).alias("at"))
    # Above the i-th cutoff lie the documents that exceed it: those past at least len - i + 1 of the rising grid.
    above = lambda what: F.aggregate(
        "levels", F.lit(0).cast("long"),
        lambda s, x: s + F.when(x["passed"] > F.col("size") - F.col("at.passed"), x[what]).otherwise(0))
    sizes = F.create_map(*[x for rule, cuts in GRIDS.items() for x in (F.lit(rule), F.lit(len(cuts)))])
    tests = tests.withColumn("size", sizes[F.col("rule")]).select(
        "stratum", "rule", "n", "at.cutoff", above("clean").alias("clean"), above("junk").alias("junk"))
    strata = Window.partitionBy("rule")
    tests = tests.withColumn("tests", F.size(F.collect_set("stratum").over(strata)) * len(GRIDS))
    alone = binomial_tail(F.col("clean"), F.col("n"), max_rejected / len(GRIDS)) <= error / F.col("tests")
    lenient_first = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    certified = tests.withColumn("certified", F.min(alone).over(lenient_first)).where("certified")
    gain = F.col("junk") - clean_cost * F.col("clean")
    best = certified.where(gain > 0).groupBy("stratum", "rule").agg(
        F.max_by("cutoff", F.struct(gain, F.col("cutoff"))).alias("cutoff"))
    return best.groupBy("stratum").pivot("rule", list(GRIDS)).agg(F.first("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
          carry: list[str] | None = None, min_words: int = 10, max_repeated_percent: int = 20,
          **guarantee: float) -> DataFrame:
    """Measures and verdict for every row of ``docs``, in the columns next to ``row``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of the words in repeated phrases.  ``kept``: not
    failed, and below every cutoff of the row's stratum.  Rows are judged one
    by one, so repeated rows get the same verdict; a row with a NULL key is
    judged but never used to choose cutoffs; a NULL stratum is one of its own.
    Without labels, or with too few for a guarantee, only the base rules apply.
    """
    measured = saved(measure(docs, text, carry), "quality-measures")
    cutoffs = saved(choose_cutoffs(measured, labels, key, stratum, **guarantee), "quality-cutoffs")
    cuts = cutoffs.select("stratum", F.struct(*GRIDS).alias("cut"))
    above = [F.coalesce(F.col(rule) > F.col(f"cut.{rule}"), F.lit(False)) for rule in GRIDS]
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    judged = measured.withColumn("stratum", F.coalesce(F.col(f"row.{stratum}"), F.lit(""))).join(cuts, "stratum", "left")
    broken = F.array_compact(F.array(*[F.when(a, F.lit(rule)) for rule, a in zip(GRIDS, above)]))
    return judged.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size(broken) == 0)).alias("kept"),
                         broken.alias("broken_rules"))
