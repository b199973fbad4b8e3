"""From raw documents to a training mixture: the stages, and a run over a data folder.

Each stage takes and returns a table of documents.  ``run`` writes every
stage's result to the shared folder and reads it back for the next one, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm import contamination, mixing, pii, quality, simhash
from layerline.llm.queries import LEVELS, WEIGHTS, table, word_count
from layerline.llm.store import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = quality.judge(docs, table(spark, data_dir, "labels"))
    return judged.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop contaminated documents, and cut benchmark passages from the others."""
    return with_length(contamination.decontaminate(docs, table(spark, data_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return with_length(pii.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use documents as often as the target weights ask for."""
    words = word_count()
    return mixing.mix(docs, "doc_id", {name: of(words) for name, of in LEVELS.items()}, words, WEIGHTS)


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture made from the ``documents`` of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
