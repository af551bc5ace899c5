"""Permutation nulls and the four significance statistics.

Null: for each ranking and permutation, gene labels are shuffled over fixed
score positions.  The shuffle orders the genes by md5('<seed>|<perm>|<gene>')
then gene, so it is reproducible and independent of partitioning, and all
sets of a ranking share it (which keeps set overlap for the family-wise p).

The order of two genes in a permutation does not depend on the ranking.  So
all ranked genes are ordered once per permutation, as arrays of gene numbers
that every task receives; a ranking takes its own genes from them.  Tasks take
whole rankings (``enriched_sets``); the same statistics as joins, aggregates and
windows over rows of null scores are kept to check them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichspark.functions.scores import DEFAULT_SEED, perm_order_key
from enrichspark.operators.scoring import es_fold, hit_weight
from enrichspark.operators.sets import over_rankings

RUN_KEY = ["rid", "lid"]
RUN_SET = RUN_KEY + ["sid"]
N_PERM = 100


#: Value ranges in a unit of |NES| whose rows are ranked apart.
TAIL_RANGES = 32
#: Largest table of gene orders, in bytes, that tasks receive at once.
ORDER_BYTES = 64_000_000


def gene_orders(genes: DataFrame, n_perm: int = N_PERM, seed: int = DEFAULT_SEED, first: int = 1) -> DataFrame:
    """``perm, gids``: the numbers of all ``genes`` (``gene, gid``) in the order of
    each permutation ``first``..n_perm.  One permutation's order is made in one task; it
    holds as many numbers as there are distinct genes, and no gene is shuffled."""
    perms = genes.sparkSession.range(first, n_perm + 1, 1, n_perm + 1 - first)
    keyed = perms.crossJoin(F.broadcast(genes)).withColumn("key", perm_order_key("id", "gene", seed))
    ordered = keyed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("key", "gene", "gid"))).alias("entries"))
    return ordered.select(F.col("id").cast("int").alias("perm"), F.col("entries.gid").alias("gids"))


def null_scores(tested: DataFrame, lists: DataFrame, orders: DataFrame) -> DataFrame:
    """ES of every tested set under every permutation, with joins and
    aggregates only (slower than ``enriched_sets``; kept to check it).

    ``tested``: matched sets as ``sets.set_hits`` gives them; ``lists``: the
    rankings as ``sets.numbered_lists`` gives them; ``orders``: see
    ``gene_orders``.  Returns ``rid, lid, sid, perm, es``.
    """
    own = lists.crossJoin(orders.withColumnRenamed("gids", "order")).select(
        "rid", "perm", "scores", F.posexplode(F.array_intersect("order", "gids")).alias("at", "gid"))
    moved = own.select("rid", "perm", "gid", (F.col("at") + 1).alias("pos"), F.abs(F.get("scores", F.col("at"))).alias("w"))
    members = (tested.select(*RUN_SET, "set_size", "n_genes", F.explode("positions").alias("old"))
               .join(lists.select("rid", "gids"), "rid").withColumn("gid", F.get("gids", F.col("old") - 1)))
    grouped = members.join(moved, ["rid", "gid"]).groupBy(*RUN_SET, "perm").agg(
        F.sort_array(F.collect_list(F.struct("pos", "w"))).alias("hits"),
        F.first("set_size").alias("set_size"), F.first("n_genes").alias("n_genes"))
    return grouped.withColumn("_w", hit_weight(F.col("hits.w"))).select(
        *RUN_SET, "perm", es_fold(F.col("hits"), F.col("set_size"), F.col("n_genes"), F.col("_w")).getField("es").alias("es"))


def sent_orders(genes: DataFrame, n_perm: int = N_PERM, seed: int = DEFAULT_SEED) -> list:
    """Broadcasts of the orders of ``genes`` (see ``gene_orders``), each of at most about ``ORDER_BYTES``."""
    import numpy as np

    n_genes = genes.count()
    kind = np.uint16 if n_genes <= 1 << 16 else np.int32
    step, sent = max(1, ORDER_BYTES // (4 * max(n_genes, 1))), []
    for start in range(1, n_perm + 1, step):
        rows = gene_orders(genes, min(start + step - 1, n_perm), seed, start).orderBy("perm").toArrow()
        table = np.array([np.asarray(row.values, kind) for row in rows.column("gids")], kind).reshape(rows.num_rows, -1)
        sent.append(genes.sparkSession.sparkContext.broadcast(table))
    return sent


def enriched_sets(lists: DataFrame, members: list, orders: list, min_size: int, max_size: int, nulls: str | None = None) -> DataFrame:
    """Tested sets with all their statistics, in one pass over the rankings.

    ``lists``: rankings as ``sets.numbered_lists`` gives them; ``members`` and ``orders``:
    from ``sets.sent_members`` and ``sent_orders``.  The values are those of ``null_scores``,
    ``normalized_scores``, ``fdr_qvalues``, ``fwer_pvalues`` and ``prerank.order_report``, but
    null scores, a hundred for every set, never leave their task.  It holds one run at
    a time, which is bounded by the genome, a library and the permutations.

    With ``nulls="es"`` it gives ``rid, lid, sid`` and the null scores as an array
    ``nulls`` instead; with ``"nes"`` the normalised score and then those of the nulls.
    ``"counts"`` gives ``es``, how many nulls have its sign and reach it, and the sum of their sizes.
    """
    from enrichspark.operators import match_kernel, null_kernel, run_kernel
    from enrichspark.session import ship_by_value

    for module in (match_kernel, null_kernel, run_kernel):
        ship_by_value(module)
    kernel = run_kernel.enriched_sets
    if nulls == "counts":
        schema = "rid bigint, lid bigint, sid bigint, es double, n_same_sign int, n_extreme int, null_sum double"
    elif nulls:
        schema, lists = "rid bigint, lid bigint, sid bigint, nulls array<double>", lists.drop("genes")
    else:
        names = ", genes array<string>" if "genes" in lists.columns else ""
        schema = f"{match_kernel.OUTPUT_SCHEMA}{names}, es double, peak_pos int, {run_kernel.STATISTICS}"

    def enrich(batches, held):
        return kernel(batches, held, [part.value for part in orders], min_size, max_size, nulls)

    return over_rankings(lists, members, enrich, schema)


def null_statistics(observed: DataFrame, nulls: DataFrame) -> DataFrame:
    """Per run and set: mean null magnitudes and same-sign tail counts.

    One hash aggregate over the null rows joined to their observed ES;
    no sort is needed.  Columns: ``RUN_SET, m_pos, m_neg, n_pos, n_neg,
    n_ge, n_le``.
    """
    es = F.col("es")
    pos = es >= 0
    neg = es < 0
    return (
        nulls.join(observed.select(*RUN_SET, F.col("es").alias("es_obs")), RUN_SET)
        .groupBy(*RUN_SET).agg(
            F.avg(F.when(pos, F.abs(es))).alias("m_pos"),
            F.avg(F.when(neg, F.abs(es))).alias("m_neg"),
            F.count_if(pos).alias("n_pos"),
            F.count_if(neg).alias("n_neg"),
            F.count_if(pos & (es >= F.col("es_obs"))).alias("n_ge"),
            F.count_if(neg & (es <= F.col("es_obs"))).alias("n_le"),
        )
    )


def _nes(es, m_pos, m_neg, fallback: bool):
    m = F.when(es >= 0, m_pos).otherwise(m_neg)
    scaled = F.try_divide(es, m)
    if not fallback:
        return F.when(es.isNotNull(), scaled)
    sign = F.when(es >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    return F.when(es.isNull(), F.lit(None)).when(m.isNull(), sign).otherwise(scaled)


def normalized_scores(observed: DataFrame, nulls: DataFrame) -> DataFrame:
    """Observed (perm 0) and null (perm >= 1) NES of every run and set.

    m+ (m-) is the mean |es| of the set's non-negative (negative) nulls;
    nes = es / m of es's own sign, or +-1 when the set has no null of that
    sign.  Returns ``rid, lid, sid, perm, es, nes`` plus
    the nominal p of the observed row in ``pval`` (null on null rows):
    for es >= 0, the share of non-negative nulls >= es; for es < 0, the
    share of negative nulls <= es; 1 when there is no null of that sign.
    """
    stats = null_statistics(observed, nulls)
    es = F.col("es")
    pval = (
        F.when(es >= 0, F.when(F.col("n_pos") > 0, F.col("n_ge") / F.col("n_pos"))
               .otherwise(F.lit(1.0)))
        .when(es < 0, F.when(F.col("n_neg") > 0, F.col("n_le") / F.col("n_neg"))
              .otherwise(F.lit(1.0)))
    )
    obs = (
        observed.select(*RUN_SET, "es").join(stats, RUN_SET, "left")
        .select(*RUN_SET, F.lit(0).alias("perm"), "es",
                _nes(es, F.col("m_pos"), F.col("m_neg"), True).alias("nes"),
                pval.alias("pval"))
    )
    null_rows = (
        nulls.join(stats.select(*RUN_SET, "m_pos", "m_neg"), RUN_SET)
        .select(*RUN_SET, "perm", "es",
                _nes(es, F.col("m_pos"), F.col("m_neg"), False).alias("nes"),
                F.lit(None).cast("double").alias("pval"))
    )
    return obs.unionByName(null_rows)


def _for_all_observed(nes: DataFrame, statistic: DataFrame) -> DataFrame:
    """``statistic`` for every observed row, null where a set has no score."""
    return nes.filter(F.col("perm") == 0).select(*RUN_SET).join(statistic, RUN_SET, "left")


def fdr_qvalues(nes: DataFrame, per_unit: int = TAIL_RANGES) -> DataFrame:
    """False discovery q per observed row: pooled null tail share over
    observed tail share, within one run and sign; capped at 1, not monotone.

    The null and observed rows at least as extreme as an |nes| (ties included)
    are those of all higher value ranges, from one count per range, and those
    that a sort within its own range finds.  ``per_unit`` ranges cover a unit of
    |nes|, whose nulls average 1, so the rows of a run spread over many tasks.
    """
    rows = nes.filter(F.col("nes").isNotNull()).select(
        *RUN_SET, "perm", F.abs("nes").alias("_v"), F.when(F.col("nes") >= 0, 1).otherwise(-1).alias("_sign"),
        F.floor(F.abs("nes") * per_unit).alias("_range"))
    key = RUN_KEY + ["_sign"]
    is_null, is_obs = F.count_if(F.col("perm") > 0), F.count_if(F.col("perm") == 0)
    run = Window.partitionBy(*key)
    above = run.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy(*key, "_range").agg(is_null.alias("_n"), is_obs.alias("_o"))
        .select(*key, "_range", "_o", F.sum("_n").over(run).alias("_n_all"), F.sum("_o").over(run).alias("_o_all"),
                F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_n_above"),
                F.coalesce(F.sum("_o").over(above), F.lit(0)).alias("_o_above"))
        .filter(F.col("_o") > 0).drop("_o")
    )
    tail = Window.partitionBy(*key, "_range").orderBy(F.col("_v").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    df = (
        rows.withColumn("_n_ge", is_null.over(tail)).withColumn("_o_ge", is_obs.over(tail))
        .filter(F.col("perm") == 0)
        .join(ranges, key + ["_range"])
    )
    share_null = (F.col("_n_above") + F.col("_n_ge")) / F.col("_n_all")
    share_obs = (F.col("_o_above") + F.col("_o_ge")) / F.col("_o_all")
    fdr = F.when(F.col("_n_all") == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), share_null / share_obs))
    return _for_all_observed(nes, df.select(*RUN_SET, fdr.alias("fdr")))


def fwer_pvalues(nes: DataFrame) -> DataFrame:
    """Family-wise p per observed row: share of permutations whose most
    extreme same-sign null NES reaches the observed |nes|.

    The per-permutation maxima (at most n_perm rows per run and sign) and the
    observed rows share one range-framed sort per (run, sign); no
    observed x permutation join is formed.
    """
    rows = nes.filter(F.col("nes").isNotNull()).withColumn(
        "_sign", F.when(F.col("nes") >= 0, 1).otherwise(-1))
    maxima = (
        rows.filter(F.col("perm") > 0)
        .groupBy(*RUN_KEY, "_sign", "perm").agg(F.max(F.abs("nes")).alias("_v"))
        .select(*RUN_KEY, "_sign", F.lit(None).cast("bigint").alias("sid"),
                F.lit(1).alias("_is_max"), "_v")
    )
    observed = rows.filter(F.col("perm") == 0).select(
        *RUN_KEY, "_sign", "sid", F.lit(0).alias("_is_max"), F.abs("nes").alias("_v"))
    both = maxima.unionByName(observed)
    key = RUN_KEY + ["_sign"]
    tail = Window.partitionBy(*key).orderBy(F.col("_v").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = maxima.groupBy(*key).agg(F.count(F.lit(1)).alias("_m_all"))
    df = (
        both.withColumn("_m_ge", F.sum("_is_max").over(tail))
        .filter(F.col("_is_max") == 0)
        .join(totals, key, "left")
        .withColumn("_m_all", F.coalesce("_m_all", F.lit(0)))
    )
    fwer = F.when(F.col("_m_all") == 0, F.lit(1.0)).otherwise(F.col("_m_ge") / F.col("_m_all"))
    return _for_all_observed(nes, df.select(*RUN_SET, fwer.alias("fwer")))
