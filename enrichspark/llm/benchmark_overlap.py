"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark window can only occur where its rarest word does.  So each window
is looked up by that one word; the word's place in the window says where the
match would begin, texts that end too soon are passed over, and what remains
is compared word for word.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichspark.llm.tables import staged

#: Consecutive words that count as a leak; a shorter item counts as a whole.
WINDOW = 10
#: Most bytes of benchmark windows that are sent to every executor at once.
BLOCK_BYTES = 32_000_000


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lowered."""
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of the items: ``words`` and the ``items`` (as text) that hold them."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("all"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - size + 1)))
    return (words.where(F.size("all") > 0).withColumn("start", starts)
            .select("item", F.slice("all", F.col("start"), size).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def _with_rarest_word(windows: DataFrame, docs: DataFrame, blocks: int) -> DataFrame:
    """Add each window's rarest word in the documents and its ``offset``."""
    places = windows.select("window", F.posexplode("words").alias("offset", "word"))
    vocabulary = staged(places.select("word").distinct().withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks))),
                        "benchmark-vocabulary")
    seen = docs.select(F.explode(plain_words(F.col("text"))).alias("word"))
    counts = reduce(DataFrame.union, [
        seen.join(F.broadcast(vocabulary.where(F.col("block") == b).select("word")), "word").groupBy("word").count()
        for b in range(blocks)])
    rarest = (places.join(counts, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "word")).alias("rarest")))
    return windows.join(rarest, "window").select("*", "rarest.word", "rarest.offset").drop("rarest")


def find_overlap(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every occurrence of a benchmark window in every document.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence) and ``items``, the ids of the items found, as sorted
    text.  A null or empty text has no words and no hits; so has an item.  Exact
    copies of a row give one row, and an item without an id counts as a hit but
    is not listed.  The benchmark is sent out in blocks of bounded size, each
    against all documents.
    """
    windows = staged(benchmark_windows(benchmark, size).withColumn("window", F.xxhash64("words")), "benchmark-windows")
    total = windows.agg(F.sum(F.octet_length(F.array_join("words", " ")) + 8 * size)).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    probes = staged(_with_rarest_word(windows, docs, blocks).select("window", "word", "offset", "words"), "benchmark-probes")
    # The empty string, which no word equals, ends each list of words and
    # meets a probe of its own: so every document gives a row.
    end = docs.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("window"), F.lit("").alias("word"),
                                            F.lit(0).alias("offset"), F.array().cast("array<string>").alias("words"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), plain_words(F.col("text")).alias("said"))
    placed = texts.select("doc_id", "text_key", "said", F.posexplode(F.array_append("said", F.lit(""))).alias("at", "word"))
    found = []
    for block in range(blocks):
        own = probes.where(F.pmod("window", F.lit(blocks)) == block)
        start, length = F.col("at") - F.col("offset"), F.size("words")
        inside = (start >= 0) & (start + length <= F.size("said"))
        same = F.when(inside, F.slice("said", F.greatest(start, F.lit(0)) + 1, length) == F.col("words"))
        found.append(placed.join(F.broadcast(own.union(end)), "word").where(same).select(
            "doc_id", "text_key", F.size("said").cast("bigint").alias("n_words"), "window",
            F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + length).alias("end"))).alias("span")))
    hits = reduce(DataFrame.union, found)
    # What one document holds is bounded by its own length.
    spans = staged(hits.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
        F.collect_set("window").alias("windows")), "benchmark-hits")
    named = (spans.select("doc_id", "text_key", F.explode("windows").alias("window"))
             .join(windows.select("window", "items"), "window")
             .groupBy(F.col("doc_id").alias("named_id"), F.col("text_key").alias("named_text"))
             .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words")),
        lambda acc, s: F.struct(F.greatest(acc["end"], s["end"]).alias("end"),
                                (acc["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["end"], s["start"]))).alias("words")),
        lambda acc: acc["words"])
    same_doc = F.col("doc_id").eqNullSafe(F.col("named_id")) & (F.col("text_key") == F.col("named_text"))
    return spans.join(named, same_doc, "left").select(
        "doc_id", "n_words", covered.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
