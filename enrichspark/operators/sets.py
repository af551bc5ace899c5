"""Runs, matched sets and set-size filtering.

A *run* is one ranking (sample, cluster) with one library.  A set's matched
members are its distinct members equal, case-sensitively, to a ranked gene.

Compact keys: the heavy stages carry integer ids instead of names -
``rid`` for a ranking, ``lid`` for a library, ``sid`` for a set and ``gid`` for a
gene - so the member rows and permutation scores that dominate the work stay
narrow.  A matched set is just the positions and scores of its members.  Ids
are assigned once per job and materialised, so every consumer sees the same
numbering; names are joined back at the end.

Scale: the library member table does not grow with the DE data.  Tasks receive
it whole up to ``BROADCAST_BYTES``, and in parts beyond.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from enrichspark.session import cut_lineage, staged
from enrichspark.sources.gmt import gmt_members

RUN_KEY = ["sample", "cluster", "library"]
#: Columns that name one ranking by default.
RANKING_KEY = ("sample", "cluster")
#: Compact run and run-set keys of the heavy stages.
RUN_IDS = ["rid", "lid"]
SET_IDS = ["rid", "lid", "sid"]
#: Largest table, in bytes of its values, broadcast to every task.
BROADCAST_BYTES = 64_000_000
#: Rankings whose matched members one task handles.
RANKINGS_PER_PARTITION = 2
#: Rankings in one file, each with all its genes.
RANKINGS_PER_FILE = 16
MIN_SIZE = 15
MAX_SIZE = 500


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` when its measured size is within ``max_bytes``."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row = sum(texts, F.lit(8 * len(df.columns)))
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def set_index(sets: DataFrame) -> DataFrame:
    """``library, term, lid, sid``: stable integer ids of libraries and sets.  Those of
    a library's sets follow the order of their terms."""
    libs = cut_lineage(
        sets.select("library").distinct().withColumn("lid", F.monotonically_increasing_id()))
    index = sets.select("library", "term").join(F.broadcast(libs), "library").orderBy("library", "term")
    return cut_lineage(index.withColumn("sid", F.monotonically_increasing_id()))


def gene_numbers(lists: DataFrame) -> DataFrame:
    """``gene, gid``: all ranked genes, numbered from 0 without gaps."""
    names = lists.select(F.explode("genes").alias("gene")).distinct()
    # The upper bits of these ids hold the partition, the lower ones count its rows.
    genes = cut_lineage(names.withColumn("_id", F.monotonically_increasing_id()))
    part, within = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = genes.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")  # a row for each partition
    numbered = genes.withColumn("_part", part).join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
    return cut_lineage(numbered.select("gene", (F.col("_before") + within).cast("int").alias("gid")))


def ranking_partitions(n_rankings: int) -> int:
    """Partitions for per-ranking work: they grow with the rankings, so that
    the work of one stays the same at any scale."""
    return max(1, -(-n_rankings // RANKINGS_PER_PARTITION))


def _stored_lists(lists: DataFrame) -> DataFrame:
    return staged(lists.withColumn("rid", F.monotonically_increasing_id()), "ranking-lists", RANKINGS_PER_FILE)


def ranking_lists(ranking: DataFrame, key=RANKING_KEY) -> DataFrame:
    """The ranking key columns, ``rid``, a stable integer id, and the arrays ``genes`` and
    ``scores`` in position order: one row per ranking.

    ``ranking`` has a row for each gene, or these arrays already.  Tasks hold one ranking at a
    time.  One that is partitioned by its key is not shuffled again.
    """
    import pyarrow as pa

    if "genes" in ranking.columns:
        return _stored_lists(ranking)

    def listed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        lists = {c: pa.array([rows.column(c).to_numpy()], pa.list_(rows.schema.field(c).type)) for c in ("genes", "scores")}
        return pa.table({**{k: rows.column(k).slice(0, 1) for k in key}, **lists})

    rows = ranking.select(*key, "pos", F.col("gene").alias("genes"), F.col("score").alias("scores"))
    keys = ", ".join(f"`{k}` {kind}" for k, kind in rows.select(*key).dtypes)
    lists = rows.groupBy(*key).applyInArrow(listed, f"{keys}, genes array<string>, scores array<double>")
    return _stored_lists(lists)


def sent_names(genes: DataFrame):
    """Broadcast of the names of ``genes`` (``gene, gid``), in the order of their numbers."""
    names = genes.orderBy("gid").toArrow().column("gene").combine_chunks()
    return genes.sparkSession.sparkContext.broadcast(names)


def numbered_lists(lists: DataFrame, names) -> DataFrame:
    """``lists`` with ``gids``, the numbers of each ranking's ``genes``; ``names`` are from ``sent_names``.
    Looking them up is faster than reading them, so they are not stored."""
    import pyarrow as pa
    import pyarrow.compute as pc

    def number(batches):
        for batch in batches:
            genes = batch.column("genes")
            gids = pc.index_in(genes.flatten(), names.value)
            ends = pa.array(np.append(0, np.cumsum(pc.list_value_length(genes).to_numpy())), pa.int32())
            yield batch.append_column("gids", pa.ListArray.from_arrays(ends, gids))

    return lists.mapInArrow(number, StructType([*lists.schema, StructField("gids", ArrayType(IntegerType()))]))


def indexed_members(sets: DataFrame, index: DataFrame, genes: DataFrame) -> DataFrame:
    """``lid, sid, gid`` for every distinct member that some ranking holds."""
    return (
        gmt_members(sets).join(index, ["library", "term"]).join(broadcast_if_small(genes), "gene")
        .select("lid", "sid", "gid")
    )


def run_grid(ranking: DataFrame, sets: DataFrame) -> DataFrame:
    """Every (sample, cluster) ranking crossed with every library that has a set.

    The library list is tiny (one row per library), so the product is a
    broadcast nested-loop join over the distinct ranking keys.
    """
    rankings = ranking.select("sample", "cluster").distinct()
    libraries = sets.select("library").distinct()
    return rankings.crossJoin(F.broadcast(libraries)).select(*RUN_KEY)


def sent_members(members: DataFrame) -> list:
    """Broadcasts of the ``members`` (``lid, sid, gid``), which do not grow with the DE
    data: one, or several with whole libraries beyond ``BROADCAST_BYTES``."""
    from enrichspark.operators import match_kernel

    members = cut_lineage(members)
    n_parts = -(-members.count() * 4 // BROADCAST_BYTES) or 1
    parts = [members.where(F.pmod(F.xxhash64("lid"), F.lit(n_parts)) == part) for part in range(n_parts)]
    return [members.sparkSession.sparkContext.broadcast(match_kernel.member_table(p.toArrow())) for p in parts]


def over_rankings(lists: DataFrame, sent: list, kernel, schema: str) -> DataFrame:
    """``kernel(batches, members)`` over all rankings, for each part of the members."""
    def on(members):
        return lambda batches: kernel(batches, members.value)

    return reduce(DataFrame.union, [lists.mapInArrow(on(members), schema) for members in sent])


def set_hits(lists: DataFrame, sent: list, named: bool = False) -> DataFrame:
    """One row per run and matched set, its hits in position order.

    ``lists`` are the rankings as ``numbered_lists`` gives them, ``sent`` the members from
    ``sent_members``.  Columns: ``rid, lid, sid, n_genes, set_size`` and the arrays
    ``positions`` and ``scores``, and ``genes`` if they are to be ``named``.  Only libraries in
    a ranking's ``lids`` are matched, where it has any.

    Tasks match whole rankings in milliseconds, so hits are found anew where they
    are needed: stored, they would take many times the space of the rankings.
    """
    from enrichspark.operators import match_kernel
    from enrichspark.session import ship_by_value

    ship_by_value(match_kernel)
    schema = match_kernel.OUTPUT_SCHEMA + (", genes array<string>" if named else "")
    return over_rankings(lists if named else lists.drop("genes"), sent, match_kernel.match_rankings, schema)


def tested_sets(sets: DataFrame, min_size: int = MIN_SIZE, max_size: int = MAX_SIZE) -> DataFrame:
    """Sets whose matched size lies within the bounds, inclusive."""
    return sets.filter(F.col("set_size").between(min_size, max_size))


def hit_rows(sets: DataFrame) -> DataFrame:
    """One row per matched member of named sets: ``rid, lid, sid, gene, pos, score,
    n_genes, set_size``."""
    hits = sets.select(*SET_IDS, "n_genes", "set_size", F.inline(F.arrays_zip("genes", "positions", "scores")))
    return hits.select(*SET_IDS, F.col("genes").alias("gene"), F.col("positions").alias("pos"),
                       F.col("scores").alias("score"), "n_genes", "set_size")


def with_names(df: DataFrame, keys: DataFrame, index: DataFrame) -> DataFrame:
    """Replace ``rid`` by sample and cluster, and ``lid, sid`` by library and term."""
    named = df.join(keys, "rid")
    if "sid" in df.columns:
        named = named.join(index, ["lid", "sid"]).drop("sid")
    else:
        named = named.join(F.broadcast(index.select("lid", "library").distinct()), "lid")
    return named.drop("rid", "lid")


def set_filter_counts(grid: DataFrame, sets: DataFrame, tested_per_run: DataFrame) -> DataFrame:
    """Per run: library sets, sets tested and sets dropped (too small, too
    large or unmatched).  ``tested_per_run``: ``sample, cluster, library,
    n_tested``."""
    n_sets = sets.groupBy("library").agg(F.count(F.lit(1)).alias("n_sets"))
    return (
        grid.join(n_sets, "library")
        .join(tested_per_run, RUN_KEY, "left")
        .select(*RUN_KEY, "n_sets",
                F.coalesce("n_tested", F.lit(0)).cast("bigint").alias("n_tested"))
        .withColumn("n_dropped", F.col("n_sets") - F.col("n_tested"))
    )


def unmatched_members(members: DataFrame, ranking: DataFrame) -> DataFrame:
    """Library members matching no ranked gene anywhere, with the number of
    sets holding them and whether they would match ignoring case."""
    ranked = ranking.select("gene").distinct()
    per_gene = members.groupBy("library", "gene").agg(
        F.countDistinct("term").alias("n_terms"))
    unmatched = per_gene.join(ranked, "gene", "left_anti")
    upper_ranked = ranked.select(F.col("gene").alias("_ug"), F.lit(True).alias("_hit"))
    return (
        unmatched.join(upper_ranked, F.upper(unmatched["gene"]) == F.col("_ug"), "left")
        .select("library", "gene", "n_terms",
                F.coalesce("_hit", F.lit(False)).alias("matches_ignoring_case"))
    )
