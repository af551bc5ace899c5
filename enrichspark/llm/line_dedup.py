"""Removal of lines that occur before, in the same or nearly the same words.

A line is its set of character shingles.  For the search, the shingles are
hashed to minima; several minima make a band.
Lines that share a band are compared on their full sets, similar ones are
linked, and of each linked group only the first line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.llm.linking import link_buckets, links_in_blocks, shared_buckets
from enrichspark.llm.tables import few_or_many, staged
from enrichspark.llm.words import mixed, slices

#: Characters in a shingle; a power of two.
SHINGLE = 8
#: Bands of so many minima each: lines with a similarity of 0.8 share none
#: once in 200 pairs, those with 0.85 once in 1,600.
BANDS, BAND = 10, 4
#: Bytes of lines that are signed at once, few enough for a processor's cache.
SIGNED_BYTES = 100_000
_BASE = 0x9E3779B97F4A7C15


def hashed_shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of the shingle at each place of all lines in a row, and where
    the shingles of each line begin and end.

    A line shorter than a shingle is filled up, so that it has one.
    """
    lines = [line.ljust(SHINGLE, "\0") for line in lines]
    hashes, width = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64), 1
    while width < SHINGLE:
        hashes = hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]
        width *= 2
    ends = np.cumsum([len(line) for line in lines])
    return mixed(hashes), np.concatenate([[0], ends[:-1]]), ends - SHINGLE + 1


def shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """The sorted hashes of each line's distinct shingles."""
    hashes, starts, ends = hashed_shingles(lines)
    return [np.unique(hashes[a:b]) for a, b in zip(starts, ends)]


def bands(lines: list[str]) -> np.ndarray:
    """The bands of each line, one row each, from the minima over all its shingles."""
    hashes, starts, ends = hashed_shingles(lines)
    inside = np.ones(len(hashes) + SHINGLE - 1, bool)
    for k in range(SHINGLE - 1):
        inside[ends + k] = False  # these would run into the next line
    # Half of the bits order the shingles as well and take half the time.
    values = (hashes[inside[:len(hashes)]] >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
    factors = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 32, (BANDS, BAND, 2), dtype=np.uint32)
    found = np.zeros((len(lines), BANDS), np.uint64)
    scratch = np.empty_like(values)
    for band in range(BANDS):
        for turn, factor in factors[band]:
            np.bitwise_xor(values, turn, out=scratch)
            np.multiply(scratch, factor | np.uint32(1), out=scratch)
            found[:, band] = mixed(found[:, band] + np.minimum.reduceat(scratch, first) + np.uint64(band))
    return found.view(np.int64)


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` (from 0), ``line`` and its key, for lines with a word."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("node", F.xxhash64("line"))


def signed_lines(lines: DataFrame) -> DataFrame:
    """``node`` and ``bands`` of every line."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "line", SIGNED_BYTES):
                found = pa.array(bands(part.column("line").to_pylist()).ravel())
                ends = pa.array(np.arange(0, len(found) + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(ends, found)], ["node", "bands"])

    return lines.select("node", "line").mapInArrow(read, "node bigint, bands array<bigint>")


def similar_lines(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) of lines whose shingle sets reach the similarity."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "one"):
                keep = []
                for one, other in zip(*(shingle_sets(part.column(c).to_pylist()) for c in ("one", "other"))):
                    enough = min(len(one), len(other)) >= threshold * max(len(one), len(other))
                    both = len(np.intersect1d(one, other, assume_unique=True)) if enough else 0
                    keep.append(both >= threshold * (len(one) + len(other) - both) - 1e-9)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("item").alias("one")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("item").alias("other")), "b")
            .select("a", "b", "one", "other").mapInArrow(confirmed, "a bigint, b bigint"))


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8, carried: tuple[str, ...] = ()) -> DataFrame:
    """Keep the first of each group of equal or similar lines.

    First means in the document with the smallest id, and there the topmost.
    Lines are similar if their character shingles have a Jaccard similarity of
    ``threshold`` or more; groups are linked through others, too.  Lines without
    a word are neither compared nor removed.

    Returns one row per document: ``doc_id``, ``text`` (the lines that stay),
    ``n_lines`` (lines with a word), ``n_removed`` and the ``carried`` columns.  A null text stays null and
    has no lines.  Ids are expected to be unique: rows that share one lose the
    lines at the same places.  Rows without an id keep their text.  A line is known by
    a 64-bit hash, which confuses no two lines in a corpus of a billion.
    """
    lines = document_lines(docs).where("doc_id is not null")
    signed = staged(signed_lines(lines), "line-bands")
    members = shared_buckets(signed.select(F.explode("bands").alias("bucket"), "node"))
    needed = staged(members.select("node").distinct(), "compared-lines")
    texts = staged(lines.select("node", "line").join(few_or_many(needed), "node")
                   .groupBy("node").agg(F.first("line").alias("item")), "line-texts")
    sizes = texts.select("node", F.length("item").alias("size"))
    groups = link_buckets(members, lambda pairs: similar_lines(pairs, texts, threshold), lambda left: links_in_blocks(
        left, sizes, texts, lambda items: shingle_sets(items.to_pylist()), threshold))
    # For each distinct line, where it stands first and how often it occurs.
    seen = (lines.groupBy("node").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("times"))
            .join(few_or_many(groups), "node", "left").withColumn("component", F.coalesce("component", "node")))
    seen = staged(seen, "distinct-lines")
    repeated = (seen.groupBy("component").agg(F.min("first").alias("keeper"), F.sum("times").alias("times"))
                .where("times > 1"))
    repeated = staged(seen.select("node", "component").join(repeated, "component").select("node", "keeper"), "repeated-lines")
    gone = (lines.select("doc_id", "at", "node").join(few_or_many(repeated), "node")
            .where(F.struct("doc_id", "at") != F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_set("at").alias("gone")))
    rows = docs.select("doc_id", "text", *carried).join(gone, "doc_id", "left").withColumn("lines", F.split("text", "\n"))
    # Both lists go through a hash table, so that a document with many removed lines takes linear time.
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    worded = F.size(F.filter("lines", lambda l: l.rlike(r"[^\x20\x09-\x0D]")))
    return rows.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
                       F.when(F.col("text").isNull(), 0).otherwise(worded).alias("n_lines"),
                       F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"), *carried)
