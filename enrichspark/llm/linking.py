"""Groups of similar items from buckets of candidates.

Items that share a bucket may be similar.  Comparing all pairs of a bucket
would grow with the square of its size, so one of its members, the pivot, is
compared with the others; whoever is then in one group needs no further
comparison.  Buckets that still hold several groups are cut into blocks, and
each two blocks that may hold new links are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.llm.tables import few_or_many, staged

#: Items in a block, and the total of their sizes, on average.
BLOCK_ITEMS, BLOCK_SIZE = 128, 500_000


def connected(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: ``node`` and
    ``component``, the smallest node it reaches, for every linked node.

    Alternates two steps that hang each node's neighbours on the smallest of
    them, first the larger and then the smaller ones, until nothing moves: a
    few rounds, however long the chains.
    """
    def smallest(edges: DataFrame, upward: bool) -> DataFrame:
        """``edges`` point from ``node`` to ``near``."""
        least = edges.groupBy("node").agg(F.min("near").alias("least"))
        joined = edges.join(least, "node").withColumn("least", F.least("node", "least"))
        moved = joined.where("near > node" if upward else "near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        if not upward:
            moved = moved.union(least.select("node", F.col("least").alias("near")))
        return moved.where("node != near").distinct()

    def downward(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))

    def tangled(edges: DataFrame) -> bool:
        """Whether a node points to several others or to one that points on."""
        ends = edges.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).union(edges.select("near", F.lit(0), F.lit(1)))
        found = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
        return bool(found.where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("into") == 1))).limit(1).count())

    edges = staged(downward(links.select(F.col("a").alias("node"), F.col("b").alias("near")).where("a != b")).distinct(), "links")
    while tangled(edges):
        both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        edges = staged(smallest(downward(smallest(both, True)), False), "links")
    return edges.select("node", F.col("near").alias("component"))


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``bucket``, ``node``) whose bucket holds two nodes or more."""
    ends = members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
    shared = staged(ends.where("pivot != last").select("bucket"), "shared-buckets")
    return staged(members.join(few_or_many(shared), "bucket").distinct(), "bucket-members")


def meetings(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cut buckets into blocks and let every two blocks meet that may hold new links.

    ``members`` are ``bucket``, ``node`` and ``component``; ``sizes`` gives each
    ``node`` a ``size``.  The largest component of a bucket has blocks of its
    own, which meet the blocks of the other nodes but not each other.  Returns
    ``bucket``, ``one``, ``other`` (the two blocks) and ``node``: each pair of
    nodes from different components of a bucket is in some meeting.
    """
    sized = staged(members.join(sizes, "node"), "sized-members")
    parts = sized.groupBy("bucket", "component").agg(F.count("*").alias("items"), F.sum("size").alias("size"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("items", "component", "size")).alias("main"),
                                          F.sum("items").alias("items"), F.sum("size").alias("size"))

    def blocks(items, size):
        return F.ceil(F.greatest(items / BLOCK_ITEMS, size / BLOCK_SIZE, F.lit(1))).cast("int")

    cut = largest.select("bucket", F.col("main.component").alias("main"), blocks(F.col("main.items"), F.col("main.size")).alias("mains"),
                         blocks(F.col("items") - F.col("main.items"), F.col("size") - F.col("main.size")).alias("rests"))
    placed = sized.join(cut, "bucket").withColumn("is_main", F.col("component") == F.col("main"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.when(F.col("is_main"), F.col("mains")).otherwise(F.col("rests"))).cast("int"))
    rests, mains = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("rests", "mains"))

    def meeting(one, other):
        return F.struct(one.cast("int").alias("one"), other.cast("int").alias("other"))

    # Blocks of the largest component count down from -1.
    block = F.col("block")
    met = F.when(F.col("is_main"), F.transform(rests, lambda r: meeting(r, -1 - block))).otherwise(F.concat(
        F.transform(mains, lambda m: meeting(block, -1 - m)),
        F.transform(rests, lambda r: meeting(F.least(r, block), F.greatest(r, block)))))
    return placed.select("bucket", "node", F.explode(met).alias("met")).select("bucket", "met.one", "met.other", "node")


def common_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many elements each two of the sets have in common, ``width`` elements at a time."""
    values, places, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times[places] > 1
    order = np.argsort(places[shared], kind="stable")
    rows, places = rows[shared][order], places[shared][order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for start in np.arange(0, len(values), width):
        part = slice(*np.searchsorted(places, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[rows[part], places[part] - start] = 1
        counts += held @ held.T
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts


def links_in_blocks(members: DataFrame, sizes: DataFrame, items: DataFrame,
                    sets: Callable[[pa.ChunkedArray], list[np.ndarray]], threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that join all similar nodes of a bucket, from full comparisons of its blocks.

    ``items`` holds the ``item`` of each ``node``, from which ``sets`` makes the
    sets to compare.  A group of n linked nodes in two blocks gives fewer than n
    links, not all its pairs.
    """
    def link(table: pa.Table) -> pa.Table:
        nodes, found = table.column("node").to_numpy(), sets(table.column("item"))
        lengths, common = np.array([len(s) for s in found]), common_counts(found)
        similar = common >= threshold * (lengths[:, None] + lengths - common) - 1e-3
        least, before = nodes, None
        while before is None or (least != before).any():
            before, least = least, np.where(similar, least, np.iinfo(np.int64).max).min(1)
        moved = least != nodes
        return pa.table({"a": least[moved], "b": nodes[moved]})

    return (meetings(members, sizes).join(items, "node").groupBy("bucket", "one", "other")
            .applyInArrow(link, "a bigint, b bigint").distinct())


def link_buckets(members: DataFrame, similar: Callable[[DataFrame], DataFrame],
                 compare_all: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Group the nodes of ``members``, a result of ``shared_buckets``.

    ``similar`` takes distinct pairs (``a`` < ``b``) and returns those that are
    linked.  ``compare_all`` takes the buckets that still hold several groups
    (``bucket``, ``node``, ``component``) and returns links that join all
    that belongs together.  Returns ``node`` and ``component`` for every linked node.
    """
    # Each bucket's smallest node, its pivot, meets the others.
    pivots = members.groupBy("bucket").agg(F.min("node").alias("pivot"))
    pairs = members.join(pivots, "bucket").where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    groups = connected(similar(staged(pairs.distinct(), "pairs")).select("a", "b"))
    left = (members.join(pivots.withColumnRenamed("pivot", "node"), ["bucket", "node"], "left_anti")
            .join(few_or_many(groups), "node", "left").withColumn("component", F.coalesce("component", "node")))
    mixed = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left = staged(left.join(mixed.select("bucket"), "bucket"), "open-buckets")
    # What was linked before goes on as one link for each node.
    return connected(compare_all(left).select("a", "b").union(groups)) if left.limit(1).count() else groups
