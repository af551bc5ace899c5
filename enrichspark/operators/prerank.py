"""Pre-ranked enrichment for any number of rankings and libraries at once."""

from __future__ import annotations

import copy
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichspark.functions.scores import DEFAULT_EPS, DEFAULT_SEED
from enrichspark.operators.ranking import gene_rows
from enrichspark.operators.scoring import observed_scores, with_leading_edge
from enrichspark.operators.sets import (
    BROADCAST_BYTES,
    MAX_SIZE,
    MIN_SIZE,
    RANKING_KEY,
    RUN_IDS,
    SET_IDS,
    broadcast_if_small,
    gene_numbers,
    hit_rows,
    indexed_members,
    numbered_lists,
    ranking_lists,
    sent_members,
    sent_names,
    set_hits,
    set_index,
    tested_sets,
    with_names,
)
from enrichspark.operators.significance import (
    N_PERM,
    enriched_sets,
    fdr_qvalues,
    fwer_pvalues,
    gene_orders,
    normalized_scores,
    null_scores,
    sent_orders,
)
from enrichspark.session import cut_lineage

RESULT_COLUMNS = [
    "sample", "cluster", "library", "term", "es", "nes", "pval", "fdr", "fwer",
    "lead_size", "set_size", "gene_frac", "lead_genes", "report_rank",
]


@dataclass
class PrerankParams:
    """How to test sets: sizes of those tested, permutations and their seed."""

    min_size: int = MIN_SIZE
    max_size: int = MAX_SIZE
    n_perm: int = N_PERM
    seed: int = DEFAULT_SEED
    #: Half-width of the noise that breaks ties between scores.
    eps: float = DEFAULT_EPS
    #: "grouped" makes a run's statistics in the task that holds its ranking; "dataframe"
    #: runs the same computation as joins and aggregates only (slower, for checking).
    null_method: str = "grouped"


class Prerank:
    """The stages of one pre-ranked enrichment, built lazily.

    ``ranking``: ``sample, cluster, gene, score, pos, n_genes``, or the same as arrays (``ranking.sheet_lists``),
    or what ``sets.ranking_lists`` made of either;
    ``sets``: parsed libraries ``library, term, description, genes``.

    Each ranking becomes one row of arrays.  These rows are all that is stored:
    matching, scoring and permuting are work on one such row, so hits and null
    scores, many times the size of the input, go straight to where they are used.
    """

    def __init__(self, ranking: DataFrame, sets: DataFrame,
                 params: PrerankParams | None = None, key=RANKING_KEY,
                 runs: DataFrame | None = None):
        self.params = params or PrerankParams()
        self.sets = sets
        self.key = list(key)
        self.rankings = ranking if "rid" in ranking.columns else ranking_lists(ranking, self.key)
        self.keys = broadcast_if_small(cut_lineage(self.rankings.select(*self.key, "rid").dropna()))
        self.index = F.broadcast(set_index(sets))  # smaller than the members, which every task receives
        self.genes = gene_numbers(self.rankings)
        self._names = sent_names(self.genes)
        self._chosen = self.rankings.select("rid", "genes", "scores")
        if runs is not None:
            self._chosen = self._lists_of(runs)
        self._members = None
        self._sent_orders = None

    def _lists_of(self, runs: DataFrame) -> DataFrame:
        """The rankings of some ``runs`` (ranking key plus ``library``), with the ids of their libraries."""
        libs = self.index.select("library", "lid").distinct()
        ids = runs.select(*self.key, "library").distinct().join(self.keys, self.key).join(F.broadcast(libs), "library")
        wanted = cut_lineage(ids.groupBy("rid").agg(F.collect_set("lid").alias("lids")))  # at most all libraries
        return self._chosen.join(broadcast_if_small(wanted), "rid")

    @property
    def lists(self) -> DataFrame:
        """The rankings to enrich: ``rid, genes, gids, scores``, and ``lids`` or ``sids`` where
        only some libraries or sets are wanted."""
        return numbered_lists(self._chosen, self._names)

    @property
    def named_ranking(self) -> DataFrame:
        """All rankings, a row for each gene: the ranking key, ``gene, score, pos, n_genes``."""
        return gene_rows(self.rankings, self.key)

    def part(self, runs: DataFrame) -> "Prerank":
        """The same job for some ``runs`` (ranking key plus ``library``) only.  Ids and
        the order of genes in each permutation are shared."""
        self.members, self.sent_orders
        other = copy.copy(self)
        other._chosen = self._lists_of(runs)
        return other

    def again(self, chosen: DataFrame, n_perm: int) -> "Prerank":
        """The same job for the ``chosen`` sets (``rid, sid``) only, with ``n_perm`` permutations."""
        other = copy.copy(self)
        other.params = replace(self.params, n_perm=n_perm)
        other._sent_orders = None
        wanted = chosen.groupBy("rid").agg(F.collect_list("sid").alias("sids"))
        other._chosen = self._chosen.join(F.broadcast(wanted) if chosen.count() * 8 <= BROADCAST_BYTES else wanted, "rid")
        return other

    def named(self, df: DataFrame) -> DataFrame:
        """``df`` with ids replaced by sample, cluster, library and term."""
        return with_names(df, self.keys, self.index)

    @property
    def members(self) -> list:
        """The members of all sets, as every task receives them."""
        if self._members is None:
            self._members = sent_members(indexed_members(self.sets, self.index, self.genes))
        return self._members

    @property
    def orders(self) -> DataFrame:
        """The order of all genes in each permutation, shared by all rankings."""
        return gene_orders(self.genes, self.params.n_perm, self.params.seed)

    @property
    def sent_orders(self) -> list:
        """The ``orders``, as every task receives them."""
        if self._sent_orders is None:
            self._sent_orders = sent_orders(self.genes, self.params.n_perm, self.params.seed)
        return self._sent_orders

    def sets_hit(self, named: bool = False) -> DataFrame:
        """Every run's matched sets, one row each with its hits (no size filter)."""
        return set_hits(self.lists, self.members, named)

    def tested_sets(self, named: bool = False) -> DataFrame:
        """Matched sets within the size bounds."""
        return tested_sets(self.sets_hit(named), self.params.min_size, self.params.max_size)

    @property
    def hits(self) -> DataFrame:
        """All matched member rows, with set_size (no size filter)."""
        return hit_rows(self.sets_hit(named=True))

    @property
    def tested(self) -> DataFrame:
        """Member rows of the tested sets."""
        return hit_rows(self.tested_sets(named=True))

    def observed(self, named: bool = True) -> DataFrame:
        """ES, peak and leading edge of every tested set."""
        return observed_scores(self.tested_sets(named))

    def _enriched(self, lists: DataFrame, nulls: str | None = None) -> DataFrame:
        return enriched_sets(lists, self.members, self.sent_orders, self.params.min_size, self.params.max_size, nulls)

    def nulls(self) -> DataFrame:
        """Null ES of every tested set and permutation: ``rid, lid, sid, perm, es``."""
        if self.params.null_method == "dataframe":
            return null_scores(self.tested_sets(), self.lists, self.orders)
        rows = self._enriched(self.lists, "es").select(*SET_IDS, F.posexplode("nulls").alias("at", "es"))
        return rows.select(*SET_IDS, (F.col("at") + 1).alias("perm"), "es")

    def nes(self) -> DataFrame:
        """Observed (perm 0) and null NES: ``rid, lid, sid, perm, nes``."""
        if self.params.null_method == "dataframe":
            return normalized_scores(self.observed(), self.nulls()).select(*SET_IDS, "perm", "nes")
        return self._enriched(self.lists, "nes").select(*SET_IDS, F.posexplode("nulls").alias("perm", "nes"))

    def statistics(self, named: bool = False) -> DataFrame:
        """Every tested set with its hits, ES, leading edge, NES, p, FDR, FWER and place
        in the report; with the names of its genes if they are to be ``named``."""
        if self.params.null_method == "dataframe":
            observed, nulls = self.observed(named), cut_lineage(self.nulls())
            nes = cut_lineage(normalized_scores(observed, nulls))
            rows = (observed.join(nes.where("perm = 0").select(*SET_IDS, "nes", "pval"), SET_IDS)
                    .join(fdr_qvalues(nes), SET_IDS, "left").join(fwer_pvalues(nes), SET_IDS, "left"))
            ranks = order_report(self.named(rows.select(*SET_IDS, "nes")).join(self.keys, self.key).join(self.index, ["library", "term"]), self.key)
            return rows.join(ranks.select(*SET_IDS, "report_rank"), SET_IDS)
        return with_leading_edge(self._enriched(self.lists if named else self.lists.drop("genes")))

    def refined(self) -> DataFrame:
        """``rid, lid, sid, es, nes, n_same_sign, n_extreme`` as ``statistics`` has them, for any number of
        permutations: tasks hold a part of their orders at a time, and its counts are added up."""
        parts = [enriched_sets(self.lists.drop("genes"), self.members, [part], self.params.min_size, self.params.max_size, "counts")
                 for part in self.sent_orders]
        sums = reduce(DataFrame.union, parts).groupBy(*SET_IDS).agg(
            F.first("es").alias("es"), *[F.sum(c).alias(c) for c in ("n_same_sign", "n_extreme", "null_sum")])
        scaled = F.when(F.col("n_same_sign") == 0, F.when(F.col("es") >= 0, 1.0).otherwise(-1.0)).otherwise(
            F.try_divide(F.col("es"), F.col("null_sum") / F.col("n_same_sign")))
        return sums.select(*SET_IDS, "es", F.when(F.col("es").isNotNull(), scaled).alias("nes"),
                           *[F.col(c).cast("int").alias(c) for c in ("n_same_sign", "n_extreme")])

    def tested_per_run(self) -> DataFrame:
        """``sample, cluster, library, n_tested`` for runs with a tested set."""
        per_run = self.tested_sets().groupBy(*RUN_IDS).agg(F.count(F.lit(1)).alias("n_tested"))
        return self.named(per_run)

    def results(self) -> DataFrame:
        """The report rows of every run."""
        return self.named(self.statistics(named=True)).select(*_result_columns(self.key))


def _result_columns(key) -> list[str]:
    extra = [k for k in key if k not in RESULT_COLUMNS]
    return extra + RESULT_COLUMNS


def order_report(results: DataFrame, key=RANKING_KEY) -> DataFrame:
    """``report_rank``: 1.. by |nes| descending, null last, then term."""
    w = Window.partitionBy(*key, "library").orderBy(
        F.abs("nes").desc_nulls_last(), F.col("term"))
    return results.withColumn("report_rank", F.row_number().over(w))


def prerank(ranking: DataFrame, sets: DataFrame, min_size: int = MIN_SIZE,
            max_size: int = MAX_SIZE, n_perm: int = N_PERM,
            seed: int = DEFAULT_SEED) -> DataFrame:
    """Full enrichment report rows for every run and tested set."""
    params = PrerankParams(min_size, max_size, n_perm, seed)
    return Prerank(ranking, sets, params).results()
