"""Running sums, enrichment scores and leading edges.

For one ranking of N genes and one set with hits j = 1..k at positions pos_j,
weights w_j = |score_j|, running weight C_j and total W, the walk rises by
w_j / W at a hit and falls by 1 / (N - k) at a miss.  Its extremes sit at or
just before hits, so k values suffice:

    hi_j = C_j / W         - (pos_j - j) / (N - k)
    lo_j = (C_j - w_j) / W - (pos_j - j) / (N - k)
    ES   = max(hi) if max(hi) >= -min(lo) else min(lo)

Each set is one row with its hits in position order.  Scores of many sets at once
are computed in Arrow batches with NumPy, several times faster than the same fold as
an ``aggregate`` expression (``es_fold``), which is kept to check them.  W = 0 or
k = N gives a null score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NEG_INF = float("-inf")
_POS_INF = float("inf")


def hit_weight(scores: Column) -> Column:
    """Total weight W of hits in position order, summed in that order so the
    value never depends on partitioning."""
    return F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.abs(x))


def es_fold(hits: Column, k: Column, n: Column, total: Column) -> Column:
    """Struct ``(es, peak_pos)`` of a sorted array of ``struct(pos, w)``.

    ``total`` must be a column already holding their ``hit_weight``, so the
    fold reads it instead of recomputing it per element.  The peak is the
    earliest hit where the chosen extreme occurs; an exact tie between the
    two sides goes to the positive one.
    """
    n_miss = (n - k).cast("double")
    zero = F.struct(
        F.lit(0).alias("j"), F.lit(0.0).alias("c"),
        F.lit(_NEG_INF).alias("mx"), F.lit(0).alias("mxp"),
        F.lit(_POS_INF).alias("mn"), F.lit(0).alias("mnp"),
    )

    def step(acc, x):
        miss = (x["pos"] - acc["j"] - F.lit(1)).cast("double") / n_miss
        hi = (acc["c"] + x["w"]) / total - miss
        lo = acc["c"] / total - miss
        up = hi > acc["mx"]
        down = lo < acc["mn"]
        return F.struct(
            (acc["j"] + F.lit(1)).alias("j"),
            (acc["c"] + x["w"]).alias("c"),
            F.when(up, hi).otherwise(acc["mx"]).alias("mx"),
            F.when(up, x["pos"]).otherwise(acc["mxp"]).alias("mxp"),
            F.when(down, lo).otherwise(acc["mn"]).alias("mn"),
            F.when(down, x["pos"]).otherwise(acc["mnp"]).alias("mnp"),
        )

    def finish(acc):
        pos_side = acc["mx"] >= -acc["mn"]
        return F.struct(
            F.when(pos_side, acc["mx"]).otherwise(acc["mn"]).alias("es"),
            F.when(pos_side, acc["mxp"]).otherwise(acc["mnp"]).alias("peak_pos"),
        )

    valid = (total > F.lit(0.0)) & (n > k)
    folded = F.aggregate(hits, zero, step, finish)
    return F.when(valid, folded)


def observed_scores(sets: DataFrame) -> DataFrame:
    """ES, peak and leading edge of every run and tested set.

    ``sets``: one row per tested set with its ``positions`` and ``scores`` (see
    ``sets.set_hits``).  Returns ``rid, lid, sid, es, peak_pos, set_size,
    n_genes, lead_size, gene_frac``, ``lead``, the positions of the leading
    edge, and, where the sets have ``genes``, their names as ``lead_genes``.  There is no shuffle.
    """
    from enrichspark.operators import null_kernel
    from enrichspark.session import ship_by_value

    ship_by_value(null_kernel)
    names = ["genes"] if "genes" in sets.columns else []
    scored = sets.select("rid", "lid", "sid", "n_genes", "set_size", "positions", "scores", *names).mapInArrow(
        null_kernel.observed_scores_of_batch,
        "rid bigint, lid bigint, sid bigint, n_genes bigint, set_size int, positions array<int>, scores array<double>, "
        + ("genes array<string>, " if names else "") + "es double, peak_pos int")
    return with_leading_edge(scored).select("rid", "lid", "sid", "es", "peak_pos", "set_size", "n_genes", "lead", "lead_size",
                                            "gene_frac", *(["lead_genes"] if names else []))


def with_leading_edge(scored: DataFrame) -> DataFrame:
    """Add ``lead``, ``lead_genes`` where there are ``genes``, ``lead_size`` and ``gene_frac`` to scored sets."""
    n, p, es = F.col("n_genes"), F.col("peak_pos"), F.col("es")
    # The edge runs from one end of the ranking to the peak.
    at = F.array_position("positions", p).cast("int")

    def edge(hits: str) -> Column:
        return F.when(es >= 0, F.slice(hits, 1, at)).when(
            es.isNotNull(), F.reverse(F.slice(hits, at, F.col("set_size") - at + 1)))

    edges = {"lead": edge("positions")} | ({"lead_genes": edge("genes")} if "genes" in scored.columns else {})
    size = F.when(es >= 0, at).when(es.isNotNull(), F.col("set_size") - at + 1)
    frac = F.when(es >= 0, p / n).when(es.isNotNull(), (n - p + F.lit(2)) / n)
    return scored.withColumns({**edges, "lead_size": size, "gene_frac": frac})


def running_score(tested: DataFrame) -> DataFrame:
    """``hi`` and ``lo`` of the weighted walk at and just before each hit."""
    run_set = ["rid", "lid", "sid"]
    ordered = Window.partitionBy(*run_set).orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*run_set)
    w = F.abs("score")
    df = (
        tested.withColumn("j", F.row_number().over(Window.partitionBy(*run_set).orderBy("pos")))
        .withColumn("_c", F.sum(w).over(ordered))
        .withColumn("_w", F.sum(w).over(whole))
    )
    valid = (F.col("_w") > 0) & (F.col("n_genes") > F.col("set_size"))
    miss = (F.col("pos") - F.col("j")).cast("double") / (
        F.col("n_genes") - F.col("set_size")).cast("double")
    return (
        df.withColumn("hi", F.when(valid, F.col("_c") / F.col("_w") - miss))
        .withColumn("lo", F.when(valid, (F.col("_c") - w) / F.col("_w") - miss))
        .select("rid", "lid", "sid", "gene",
                F.col("pos").cast("int").alias("pos"), F.col("j").cast("int").alias("j"),
                "hi", "lo")
    )
