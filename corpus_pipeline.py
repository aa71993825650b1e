"""From raw documents to training tokens.

Each stage takes the session, the documents that the stage before it kept, and the folder
of tables.  All but the last return documents with their columns unchanged in number and
kind; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import bpe, decontamination, language_id, line_dedup, simhash_dedup
from jobscope.plans.workspace import written
from jobscope.llm.jobs import read, vocabulary


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without any letter."""
    return language_id.keep_identified(docs, language_id.profiles(docs, "text", "lang"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them, and count characters anew."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again."""
    tokens = docs.select("doc_id", "text", bpe.round_trip("text", vocabulary()).alias("found"))
    return tokens.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        "found.ids",
        (F.coalesce("text", F.lit("")).cast("binary") == F.col("found.decoded")).alias("round_trip"),
    )


STAGES = [
    ("identify_language", identify_language),
    ("remove_shared_lines", remove_shared_lines),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_passages", remove_benchmark_passages),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
