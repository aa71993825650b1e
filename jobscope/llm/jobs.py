"""The corpus operators applied to a folder of tables.

Every function takes the session and a folder that holds ``documents.parquet`` and, where
named, ``benchmark.parquet``, ``labels.parquet``, ``pages.parquet`` or ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (
    bpe, compression_quality, decontamination, html_extraction, language_id, licence_scan, line_dedup, quality_rules,
    ranked_search, simhash_dedup, substring_dedup, toxicity, whitening,
)
from jobscope.llm.labelled_pages import labelled_pages

VOCABULARY = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from the CRC of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def vocabulary(folder: str | None = None) -> tuple[bytes, ...]:
    """The byte-level BPE vocabulary in the folder, TOKENIZER_DIR's unless given."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What of each document remains once passages of 400 bytes that occur twice are gone."""
    kept = substring_dedup.remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return kept.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    found = simhash_dedup.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    tokens = read(spark, data_dir, "documents").select("doc_id", bpe.round_trip("text", vocabulary()).alias("found"))
    return tokens.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by profiles of three quarters of the labelled documents."""
    documents = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    known = language_id.profiles(documents.filter(~held_out), "text", "lang")
    return documents.select("doc_id", held_out.alias("held_out"), language_id.language("text", known).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    longest = F.array_max(F.transform("found.matches", lambda m: F.struct(m["words"], -m["place"])))
    return decontamination.find_passages(documents, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        "found.contaminated",
        F.coalesce(longest["words"], F.lit(0)).cast("long").alias("longest_match"),
        (-longest["col2"]).cast("long").alias("longest_match_start"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether it passes the quality rules."""
    measured = quality_rules.measure(read(spark, data_dir, "documents").select("doc_id", "text"))
    failed = quality_rules.too_short_or_repetitive()
    return measured.select(
        "doc_id",
        *(f"measures.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & quality_rules.passes()).alias("kept"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What of each document remains without the lines that many documents share."""
    kept = line_dedup.drop_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"), counts="lines")
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels of four fifths of the ids."""
    documents = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train(documents, read(spark, data_dir, "labels").filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    model = html_extraction.train(labelled_pages())
    text = html_extraction.extract("html", model)
    return read(spark, data_dir, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named or quoted in each document."""
    return read(spark, data_dir, "documents").select("doc_id", licence_scan.licences("text").alias("licences"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's first principal components, scaled to unit variance."""
    return whitening.whiten(read(spark, data_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        "explained", "identity_error",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, by the weight of common terms."""
    return ranked_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).select(
        F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score"
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learnt from the labels of two thirds of the ids."""
    documents = read(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = compression_quality.train(documents, read(spark, data_dir, "labels").filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), compression_quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
