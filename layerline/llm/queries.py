"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings`` of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm import (contamination, grading, language, licenses, mixing, pii, quality, repeats, scoring, search, simhash,
                           toxicity, whitening)

#: The tree that budgets run down: kind of document by length, language, source.
LEVELS = {
    "domain": lambda words: F.when(words < 100, "short").when(words < 1000, "article").otherwise("long"),
    "lang": lambda words: F.col("lang"),
    "source": lambda words: F.col("source"),
}
WEIGHTS = {
    "domain": {"short": 0.1, "article": 0.5, "long": 0.4},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: str = "text") -> Column:
    """Words of a text between ASCII white space; 0 for NULL."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+"), ""))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    judged = quality.judge(docs, table(spark, data_dir, "labels"), carry=["doc_id", "lang"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken_rules")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of earlier documents, and a hash of what stays."""
    left = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that repeat a benchmark passage, and whether it counts as contaminated."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns, and all spans."""
    found = pii.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "row.doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(pii.BASE)],
        F.sha2(pii.written(F.col("base")), 256).alias("base_sha256"),
        pii.written(F.array_sort(F.concat("base", "added"))).alias("spans"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used in a mixture that meets the target weights."""
    words = word_count()
    return mixing.plan(table(spark, data_dir, "documents"), "doc_id",
                       {name: of(words) for name, of in LEVELS.items()}, words, WEIGHTS)


def fold(count: int) -> Column:
    """The part from 0 to ``count`` - 1 that a document's id puts it in, to hold some out of learning.

    NULL without an id; such documents are never learned from, and their ``held_out`` is NULL.
    """
    return F.crc32(F.col("doc_id").cast("string")) % count


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    predicted = language.predictor(docs, language.train(docs, fold(3) != 1))
    return docs.select("doc_id", (fold(3) == 1).alias("held_out"), predicted("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text or statement in the documents, with its place and how it differs from the standard wording."""
    found = licenses.find_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "found.*")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under both language models; a seventh of them is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = scoring.score_texts(docs, fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    score = toxicity.scorer(docs, toxicity.train(docs, table(spark, data_dir, "labels"), fold(5) != 0))
    return docs.select("doc_id", (fold(5) == 0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the first four whitened principal components."""
    found = whitening.whiten(table(spark, data_dir, "embeddings"))
    # A sum too large for a long is NULL here; the operator returns it as a decimal.
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality; a quarter of them is held out of training."""
    graded = grading.grade(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), fold(4) != 2)
    return graded.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
