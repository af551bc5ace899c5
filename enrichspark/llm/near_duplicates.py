"""Near-duplicate documents by SetSketch registers.

A document is its set of word pairs, or of longer runs of words.  Each register keeps the smallest of
exponentially distributed hash values of the set, rounded to a power of a
base close to 1; the larger of two registers is that of the united set.  Runs
of equal registers put documents into common buckets, the registers of a pair
together give the likelihood of its similarity, and pairs that may be similar
are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.llm.linking import link_buckets, links_in_blocks, shared_buckets
from enrichspark.llm.tables import few_or_many, staged
from enrichspark.llm.words import Words, hashed_words, mixed, slices

#: Bands of so many registers each: documents with a similarity of 0.8 share
#: no band once in about 3,000 pairs, those with 0.2 share one in 600.
BANDS, BAND = 26, 6
#: Registers are rounded to powers of BASE; RATE sets where they begin.
BASE, RATE, HIGHEST = 1.001, 20.0, 65_534
#: A pair is passed over if its registers make a sufficient similarity this
#: many times (as a natural logarithm) less likely than the best explanation.
DOUBT = 14.0


def shingle_sets(words: Words, width: int = 2) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``width`` words; of all its words in one if it has fewer."""
    def runs(hashes: np.ndarray, width: int) -> np.ndarray:
        found = hashes[:max(0, len(hashes) - width + 1)]
        for k in range(1, width):
            found = mixed(found * np.uint64(3) + hashes[k:k + len(found)])
        return found

    found = runs(words.hashes, width)
    return [np.unique(found[a:b - width + 1]) if b - a >= width else runs(words.hashes[a:b], b - a)
            for a, b in zip(words.bounds, words.bounds[1:])]


def registers(sets: list[np.ndarray], count: int = BANDS * BAND) -> np.ndarray:
    """The registers of several non-empty sets, one row each."""
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    seeds = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, (count, 2), dtype=np.uint64)
    least = np.empty((len(sets), count), np.uint64)
    scratch = np.empty_like(values)
    for i, (turn, factor) in enumerate(seeds):
        np.bitwise_xor(values, turn, out=scratch)
        np.multiply(scratch, factor | np.uint64(1), out=scratch)
        least[:, i] = np.minimum.reduceat(scratch, starts)
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def may_be_similar(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether a similarity of ``threshold`` or more is plausible for each pair of register rows.

    With u and v the shares of the two sizes in their sum, a register is
    larger on the first side with probability p(u - vJ), where
    p(x) = -log(1 - x (BASE - 1) / BASE) / log(BASE), and so for the second.
    """
    above, below = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - above - below
    u = sizes_a / (sizes_a + sizes_b)
    v = 1 - u
    grid = np.linspace(0, 1, 101)
    most = np.minimum(sizes_a, sizes_b) / np.maximum(sizes_a, sizes_b)

    def chance(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    best, enough = np.full(len(a), -np.inf), np.full(len(a), -np.inf)
    for j in grid:
        j = np.minimum(j, most)  # no similarity exceeds the ratio of the sizes
        p, q = chance(u - v * j), chance(v - u * j)
        log = above * np.log(p) + below * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-9, 1))
        best = np.maximum(best, log)
        enough = np.where(j >= threshold - 1e-9, np.maximum(enough, log), enough)
    return enough >= best - DOUBT


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two keys of the whole set, ``registers`` and ``bands`` of every document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(hashed_words(part.column("text"), lower=True), width)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                rows, bands = [None] * len(sets), [None] * len(sets)
                if len(full):
                    found = registers([sets[i] for i in full])
                    keys = np.zeros((len(full), BANDS), np.uint64)
                    for k in range(BAND):
                        keys = mixed(keys + found[:, k::BAND] + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 20))
                    for i, row, key in zip(full, found, keys.view(np.int64)):
                        rows[i], bands[i] = row.tobytes(), key
                sums = [int(s.sum(dtype=np.uint64)) for s in sets]
                others = [int(mixed(s).sum(dtype=np.uint64)) if len(s) else 0 for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(others, np.uint64).view(np.int64)), pa.array(rows, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key", "key2", "registers", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {kind}, n_shingles bigint, key bigint, key2 bigint, registers binary, bands array<bigint>")


def full_sets(docs: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the whole set as bytes, of the documents in ``needed``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = shingle_sets(hashed_words(part.column("text"), lower=True), width)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in found], pa.binary())],
                                                 ["doc_id", "shingles"])

    needed = staged(needed.select("doc_id").distinct(), "compared-documents")
    return staged(docs.select("doc_id", "text").join(few_or_many(needed), "doc_id").select("doc_id", "text")
                  .mapInArrow(sets, "doc_id bigint, shingles binary"), "shingle-sets")


def similar_pairs(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """The pairs (``a``, ``b``) of documents whose sets reach the similarity."""
    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                        for c in ("registers_a", "registers_b")]
                sizes = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("size_a", "size_b")]
                yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(*rows, *sizes, threshold)))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                one, other = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(both >= threshold * (len(one) + len(other) - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias({"doc_id": name, "n_shingles": f"size_{name}"}.get(c, f"{c}_{name}")) for c in df.columns])

    known = sketches.select("doc_id", "n_shingles", "registers")
    likely = staged(pairs.join(side(known, "a"), "a").join(side(known, "b"), "b").mapInArrow(plausible, "a bigint, b bigint"),
                    "likely-pairs")
    full = full_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    return likely.join(side(full, "a"), "a").join(side(full, "b"), "b").mapInArrow(confirmed, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 2) -> DataFrame:
    """Group documents whose sets of runs of ``width`` words have a Jaccard similarity of ``threshold`` or more.

    Words are runs outside ASCII white space, with A-Z lowered.  Returns one
    row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` it is linked with, through others too) and ``kept``, true for
    that smallest document.  Null and empty texts have no set and stand
    alone.  Integer ids are expected to be unique; copies of a row are
    returned as they came, and rows without an id stay unlinked, with a null
    component, and are kept.

    Documents with equal sets are collapsed first, so that copies cost one row each.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    sketches = staged(sketch(docs, width), "document-sketches")
    classes = staged(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("key", "key2")
                     .agg(F.min(F.struct("doc_id", "n_shingles", "registers", "bands")).alias("first"))
                     .select("key", "key2", "first.*"), "distinct-sets")
    members = classes.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))

    def compare_all(left: DataFrame) -> DataFrame:
        full = full_sets(docs, left.select(F.col("node").alias("doc_id")), width).select(F.col("doc_id").alias("node"), F.col("shingles").alias("item"))
        sizes = classes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"))
        return links_in_blocks(left, sizes, full, lambda items: [np.frombuffer(s.as_buffer(), np.uint64) for s in items], threshold)

    groups = link_buckets(shared_buckets(members), lambda pairs: similar_pairs(pairs, classes, docs, threshold, width), compare_all)
    named = (classes.select("key", "key2", F.col("doc_id").alias("node")).join(groups, "node", "left")
             .select("key", "key2", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "key", "key2").join(named, ["key", "key2"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.when(
                F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
