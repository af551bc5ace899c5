"""Scored, de-duplicated and ranked gene lists per sample and cluster.

A ranking is bounded by the genome (tens of thousands of genes), so windows
partitioned by (sample, cluster) stay small however many samples there are.
The per-gene de-duplication partitions by (sample, cluster, gene) and uses
row_number = 1, which Catalyst turns into a group limit applied before the
shuffle as well as after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichspark.functions.genes import normalize_gene
from enrichspark.functions.scores import (
    DEFAULT_EPS,
    DEFAULT_SEED,
    P_FLOOR,
    clip_pvalue,
    jitter_noise,
    signed_score,
)
from enrichspark.operators.de_table import has_values
from enrichspark.sources.de_sheets import CLUSTERS, fc_col, p_col

RANK_KEY = ["sample", "cluster"]


def with_clipped_pvalue(de: DataFrame, floor: float = P_FLOOR) -> DataFrame:
    return de.withColumn("padj_clipped", clip_pvalue("padj", floor))


def with_signed_score(de: DataFrame, floor: float = P_FLOOR) -> DataFrame:
    return de.withColumn("score0", signed_score("log2fc", "padj", floor))


def with_jitter(de: DataFrame, seed: int = DEFAULT_SEED, eps: float = DEFAULT_EPS) -> DataFrame:
    """Add the reproducible tie-breaking noise; ``eps=0`` disables it."""
    if eps == 0:
        return de.withColumn("score", F.col("score0"))
    return de.withColumn("score", F.col("score0") + jitter_noise("gene", seed, eps))


def dedupe_genes(scored: DataFrame) -> DataFrame:
    """One row per (sample, cluster, gene): the largest |score|, then the
    larger score, then the smallest (file_path, row_idx)."""
    w = Window.partitionBy("sample", "cluster", "gene").orderBy(
        F.abs("score").desc(), F.col("score").desc(), "file_path", "row_idx"
    )
    return scored.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def rank_genes(deduped: DataFrame) -> DataFrame:
    """Positions 1..n by score descending, then gene (binary order)."""
    w = Window.partitionBy(*RANK_KEY).orderBy(F.col("score").desc(), "gene")
    wn = Window.partitionBy(*RANK_KEY)
    return (
        deduped.withColumn("pos", F.row_number().over(w))
        .withColumn("n_genes", F.count(F.lit(1)).over(wn))
    )


def build_rankings(de: DataFrame, seed: int = DEFAULT_SEED, eps: float = DEFAULT_EPS,
                   floor: float = P_FLOOR, keep_source: bool = False) -> DataFrame:
    """Cleaned long DE rows to ranked gene lists.

    Returns ``sample, cluster, gene, score, pos, n_genes``; with
    ``keep_source`` also the kept row's ``file_path, row_idx, padj``.
    """
    scored = with_jitter(with_signed_score(de, floor), seed, eps)
    ranked = rank_genes(dedupe_genes(scored))
    cols = ["sample", "cluster", "gene", "score", "pos", "n_genes"]
    if keep_source:
        cols += ["file_path", "row_idx", "padj"]
    return ranked.select(*cols)


def sheet_lists(wide: DataFrame, seed: int = DEFAULT_SEED, eps: float = DEFAULT_EPS,
                floor: float = P_FLOOR) -> DataFrame:
    """The rankings that ``build_rankings`` makes, straight from wide sheet rows: one row for each,
    ``sample, cluster`` and the arrays ``genes`` and ``scores`` in position order.

    ``wide``: ``sample``, ``feature_name`` and the values of each cluster; copies of a
    row change nothing, since a gene keeps its best score only.  Rows move once, by sample
    and with no more than a score for each cluster.  A task then sorts the genes of one
    sample at a time in memory, so nothing else is written on the way.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    names = [f"score_{c}" for c in CLUSTERS]
    scores = [F.when(has_values(fc_col(c), p_col(c)), signed_score(fc_col(c), p_col(c), floor)).alias(name)
              for c, name in zip(CLUSTERS, names)]
    rows = (wide.select("sample", normalize_gene("feature_name").alias("gene"), *scores)
            .where((F.col("gene") != "") & F.coalesce(*names).isNotNull()).repartition("sample"))
    noise = F.lit(0.0) if eps == 0 else jitter_noise("gene", seed, eps)
    clusters = dict(zip(CLUSTERS, names))

    def ranked(rows: pa.Table) -> pa.Table:
        genes = rows.column("gene").combine_chunks().dictionary_encode()
        by_name = pc.sort_indices(genes.dictionary)
        place = np.empty(len(by_name), np.int64)
        place[by_name.to_numpy()] = np.arange(len(by_name))
        gene, noise = place[genes.indices.to_numpy()], rows.column("noise").to_numpy()
        found = {"cluster": [], "genes": [], "scores": []}
        for cluster, name in clusters.items():
            held = rows.column(name).is_valid().to_numpy()
            own, score = gene[held], rows.column(name).drop_null().to_numpy() + noise[held]
            # The last of a gene has its largest |score|, then the larger score; NaN is above all.
            order = np.lexsort((score, np.abs(score), own))
            order = order[np.diff(own[order], append=-1) != 0]
            order = order[np.lexsort((-own[order], score[order]))[::-1]]
            if len(order):
                found["cluster"].append(cluster)
                found["genes"].append(genes.dictionary.take(by_name.take(pa.array(own[order]))))
                found["scores"].append(score[order])
        ends = pa.array(np.cumsum([0, *map(len, found["scores"])]), pa.int32())
        lists = {c: pa.ListArray.from_arrays(ends, pa.concat_arrays([pa.array(part) for part in found[c]])) for c in ("genes", "scores")}
        sample = rows.column("sample").take(pa.array([0] * len(found["cluster"])))
        return pa.table({"sample": sample, "cluster": pa.array(found["cluster"], pa.int32()), **lists})

    return rows.withColumn("noise", noise).groupBy("sample").applyInArrow(
        ranked, "sample string, cluster int, genes array<string>, scores array<double>")


def gene_rows(lists: DataFrame, key=RANK_KEY) -> DataFrame:
    """Rankings held as arrays, a row for each gene: the ranking key, ``gene, score, pos, n_genes``."""
    rows = lists.select(*key, F.size("genes").cast("bigint").alias("n_genes"),
                        F.posexplode(F.arrays_zip("genes", "scores")).alias("at", "entry"))
    return rows.select(*key, F.col("entry.genes").alias("gene"), F.col("entry.scores").alias("score"),
                       (F.col("at") + 1).alias("pos"), "n_genes")


def rank_sheets(wide: DataFrame, seed: int = DEFAULT_SEED, eps: float = DEFAULT_EPS,
                floor: float = P_FLOOR) -> DataFrame:
    """The rankings that ``build_rankings`` makes, straight from wide sheet rows (see ``sheet_lists``)."""
    return gene_rows(sheet_lists(wide, seed, eps, floor))


def top_genes(ranking: DataFrame, k: int = 20) -> DataFrame:
    """The k best-ranked genes of each ranking (fewer when it is shorter)."""
    return ranking.filter(F.col("pos") <= k)


def ranking_profile(ranked_with_source: DataFrame, noise: float = DEFAULT_EPS,
                    floor: float = P_FLOOR) -> DataFrame:
    """Per ranking: genes with real signal up or down, noise-only genes and
    genes whose kept p was floored."""
    s = F.col("score")
    return ranked_with_source.groupBy(*RANK_KEY).agg(
        F.count(F.lit(1)).alias("n_genes"),
        F.count_if(s > noise).alias("n_up"),
        F.count_if(F.abs(s) <= noise).alias("n_noise"),
        F.count_if(s < -noise).alias("n_down"),
        F.count_if(F.col("padj") < floor).alias("n_floored"),
    )


def duplicate_genes(de: DataFrame) -> DataFrame:
    """Every row of a gene that appears more than once in a sample and
    cluster, with the gene's row count and the number of repeated genes."""
    per_gene = Window.partitionBy("sample", "cluster", "gene")
    rows = de.withColumn("n_rows", F.count(F.lit(1)).over(per_gene)).filter("n_rows > 1")
    # Counted by gene first, so that no task takes in all rows of a ranking.
    repeated = (
        de.groupBy("sample", "cluster", "gene").count().filter("count > 1")
        .groupBy(F.col("sample").alias("_sample"), F.col("cluster").alias("_cluster"))
        .agg(F.count(F.lit(1)).alias("n_repeated"))
    )
    return (
        rows.join(repeated, F.col("sample").eqNullSafe(F.col("_sample"))
                  & F.col("cluster").eqNullSafe(F.col("_cluster")))
        .select("sample", "cluster", "gene", "file_path", "row_idx", "log2fc", "padj",
                "n_rows", "n_repeated")
    )
