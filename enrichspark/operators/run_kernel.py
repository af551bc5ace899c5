"""Task-side statistics of whole runs, from a ranking to its report rows.

Used by ``significance.enriched_sets``.  All that a run's statistics need is one
ranking and one library: its null scores are folded, compared and dropped in the
task that holds the ranking, and only the statistics leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from enrichspark.operators.match_kernel import Members, match_rankings
from enrichspark.operators.null_kernel import null_scores, observed_scores_of_batch

#: What is added to a matched set and its observed score.
STATISTICS = "nes double, pval double, fdr double, fwer double, n_same_sign int, n_extreme int, report_rank int"


class Nulls(NamedTuple):
    """Observed scores of a run's sets against their null scores."""

    nes: np.ndarray
    null_nes: np.ndarray
    same_sign: np.ndarray
    extreme: np.ndarray


def normalized(es: np.ndarray, null: np.ndarray) -> Nulls:
    """Scores divided by the mean size of the set's nulls of the same sign, +-1 where
    it has none, and how many such nulls there are and reach the observed score.
    ``null`` has a row for each permutation; NaN stands for no score."""
    up, positive, negative = es >= 0, null >= 0, null < 0
    n_pos, n_neg = positive.sum(axis=0), negative.sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        m_pos = np.where(positive, null, 0).sum(axis=0) / n_pos
        m_neg = -np.where(negative, null, 0).sum(axis=0) / n_neg
        same, mean = np.where(up, n_pos, n_neg), np.where(up, m_pos, m_neg)
        nes = np.where(same == 0, np.where(up, 1.0, -1.0), np.where(mean == 0, np.nan, es / mean))
        null_nes = null / np.where(positive, m_pos, m_neg)
    extreme = np.where(up, (positive & (null >= es)).sum(axis=0), (negative & (null <= es)).sum(axis=0))
    return Nulls(np.where(np.isnan(es), np.nan, nes), null_nes, same, extreme)


def pooled_tails(nes: np.ndarray, null_nes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """FDR and FWER of each set of a run, within its sign (see
    ``significance.fdr_qvalues`` and ``fwer_pvalues``).  Permutations are counted one by one."""
    fdr, fwer = np.full(len(nes), np.nan), np.full(len(nes), np.nan)
    for up in (True, False):
        own = np.flatnonzero(nes >= 0 if up else nes < 0)
        sizes = np.abs(nes[own])
        levels = np.sort(sizes)
        reached, highest = np.zeros(len(levels) + 1, np.int64), []
        for values in null_nes:
            same = np.abs(values[values >= 0 if up else values < 0])
            if len(same):
                reached += np.bincount(np.searchsorted(levels, same, "right"), minlength=len(reached))
                highest.append(same.max())
        if not highest:
            fdr[own] = fwer[own] = 1.0
            continue
        at = np.searchsorted(levels, sizes, "left")
        tail = np.cumsum(reached[::-1])[::-1]  # nulls that reach this many levels or more
        share_null, share_seen = tail[at + 1] / tail[0], (len(levels) - at) / max(len(levels), 1)
        fdr[own] = np.minimum(1.0, share_null / share_seen)
        fwer[own] = (len(highest) - np.searchsorted(np.sort(highest), sizes, "left")) / len(highest)
    return fdr, fwer


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, max(rows.shape[1], 1), dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel(), mask=np.isnan(rows.ravel())))


def _nullable(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=np.isnan(values))


def _run_statistics(sets: pa.RecordBatch, ranking: pa.RecordBatch, orders: list[np.ndarray], kept: str | None) -> pa.RecordBatch:
    """Adds its statistics to each set of one run; sets are in the order of their terms."""
    positions = sets.column("positions").flatten().to_numpy()
    gids, scores = (ranking.column(c)[0].values.to_numpy() for c in ("gids", "scores"))
    es = sets.column("es").to_numpy(zero_copy_only=False)
    null = null_scores(positions, sets.column("set_size").to_numpy(), gids, scores, (order for part in orders for order in part))
    if kept == "es":
        found = {"nulls": _lists(null.T)}
    elif kept == "counts":
        against, same = normalized(es, null), np.where(es >= 0, null >= 0, null < 0)
        found = {"es": _nullable(es), "n_same_sign": against.same_sign.astype(np.int32), "n_extreme": against.extreme.astype(np.int32),
                 "null_sum": np.where(same, np.abs(null), 0).sum(axis=0)}
    else:
        against = normalized(es, null)
        if kept == "nes":
            found = {"nulls": _lists(np.vstack([against.nes, against.null_nes]).T)}
        else:
            fdr, fwer = pooled_tails(against.nes, against.null_nes)
            pval = np.where(against.same_sign > 0, against.extreme / np.maximum(against.same_sign, 1), 1.0)
            rank = np.empty(len(es), np.int32)
            rank[np.argsort(-np.abs(against.nes), kind="stable")] = np.arange(1, len(es) + 1)  # NaN comes last
            found = {"nes": _nullable(against.nes), "pval": _nullable(np.where(np.isnan(es), np.nan, pval)), "fdr": _nullable(fdr),
                     "fwer": _nullable(fwer), "n_same_sign": against.same_sign.astype(np.int32),
                     "n_extreme": against.extreme.astype(np.int32), "report_rank": rank}
    # Only what is asked for leaves the task.
    own = {c: sets.column(c) for c in (("rid", "lid", "sid") if kept else sets.schema.names)}
    return pa.RecordBatch.from_pydict({**own, **found})


def enriched_sets(batches: Iterator[pa.RecordBatch], members: Members, orders: list[np.ndarray], least: int, most: int,
                  kept: str | None = None) -> Iterator[pa.RecordBatch]:
    """The sets of each ranking with ``least`` to ``most`` hits, their observed scores and
    their statistics; or, for each, its null scores (``kept="es"``), or its normalised
    score and those of its nulls (``kept="nes"``), as the array ``nulls``; or its score and
    counts of its nulls (``kept="counts"``)."""
    for batch in batches:
        for at in range(batch.num_rows):
            ranking = batch.slice(at, 1)
            for matched in match_rankings(iter([ranking]), members):
                size = matched.column("set_size")
                tested = matched.filter(pc.and_(pc.greater_equal(size, least), pc.less_equal(size, most)))
                for scored in observed_scores_of_batch(iter([tested])):
                    borders = np.flatnonzero(np.diff(scored.column("lid").to_numpy())) + 1
                    for start, end in zip([0, *borders], [*borders, scored.num_rows]):
                        if end > start:
                            yield _run_statistics(scored.slice(start, end - start), ranking, orders, kept)
