"""The text operators applied to the tables of one folder.

Each function takes the session and a folder of Parquet tables and returns
one row per document, or per example.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichspark.llm import (benchmark_overlap, collocations, compression_quality, licences, line_dedup, long_repeats,
                             mixing, near_duplicates, perspectives, quality_rules, token_counts, whitening)
from enrichspark.session import read_table


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its speakers."""
    return perspectives.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None,
                    limit: int = 512) -> DataFrame:
    """Token counts of all documents, and which exceed a context of ``limit``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of all documents, with cutoffs from the labels."""
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "labels"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and when each document is read in a weighted mix of sources."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).drop("source")


def document_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents from how well they compress."""
    return compression_quality.score_quality(read_table(spark, tables_dir, "documents"),
                                             read_table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = benchmark_overlap.find_overlap(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs earlier, and a digest of what stays."""
    kept = long_repeats.drop_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that stand somewhere before."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along the four directions in which they differ most."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, by key phrases alone and with whole notices.

    ``score`` is how much of a notice the surest place holds, 0 without any."""
    found = licences.scan_licences(read_table(spark, tables_dir, "documents"))
    phrases = F.filter("places", lambda p: p["is_phrase"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(phrases, lambda p: p["word"])
    return found.select("doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels("places").alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
