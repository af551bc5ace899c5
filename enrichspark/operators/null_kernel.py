"""Task-side enrichment scores of matched sets, as ranked and under permutations.

``observed_scores_of_batch`` serves ``scoring.observed_scores``.  ``null_scores``
serves the statistics of a run.  A permutation is an order of all genes; it
takes the ranking's own genes in that order and folds the scores of the
run's sets under it with NumPy.  Sets are processed in size buckets as padded
matrices, so the running sums are plain sequential ``cumsum`` along each set's
row and equal the JVM fold's arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

def _padded(starts: np.ndarray, sizes: np.ndarray, misses: np.ndarray) -> Iterator[tuple]:
    """Sets of similar size: their rows, a matrix of the places of their members in
    a flat array, sizes, members counted from 1, what is padding, and misses."""
    buckets = np.floor(np.log2(np.maximum(sizes, 1))).astype(int)
    for bucket in np.unique(buckets):
        rows = np.flatnonzero(buckets == bucket)
        k = sizes[rows]
        j = np.arange(k.max())
        yield rows, starts[rows][:, None] + np.minimum(j, k[:, None] - 1), k, j + 1, j >= k[:, None], misses[rows][:, None].astype(np.float64)


def _walk(at: np.ndarray, weights: np.ndarray, k: np.ndarray, j: np.ndarray, pad: np.ndarray, misses: np.ndarray) -> tuple[np.ndarray, ...]:
    """The walk at and just before each hit, a set a row, and which sets have a score."""
    c = np.cumsum(weights, axis=1)
    total = c[np.arange(len(k)), k - 1]
    miss = (at - j) / misses
    high = c / total[:, None] - miss
    low = -miss
    low[:, 1:] += c[:, :-1] / total[:, None]
    high[pad], low[pad] = -np.inf, np.inf
    return high, low, (total > 0) & (misses[:, 0] > 0)


def observed_scores_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``es`` and ``peak_pos`` of matched sets, from their ``positions`` and ``scores``."""
    for batch in batches:
        sizes = batch.column("set_size").to_numpy()
        positions, weights = batch.column("positions").flatten().to_numpy(), np.abs(batch.column("scores").flatten().to_numpy())
        es, peak = np.full(len(sizes), np.nan), np.zeros(len(sizes), np.int32)
        with np.errstate(divide="ignore", invalid="ignore"):
            for rows, members, k, j, pad, misses in _padded(np.cumsum(sizes) - sizes, sizes, batch.column("n_genes").to_numpy() - sizes):
                at = positions[members]
                high, low, valid = _walk(at, np.where(pad, 0, weights[members]), k, j, pad, misses)
                first = np.arange(len(rows))
                top, bottom = high.argmax(axis=1), low.argmin(axis=1)
                up = high[first, top] >= -low[first, bottom]
                es[rows] = np.where(valid, np.where(up, high[first, top], low[first, bottom]), np.nan)
                peak[rows] = at[first, np.where(up, top, bottom)]
        missing = np.isnan(es)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(es, mask=missing), pa.array(peak, mask=missing)],
                                         [*batch.schema.names, "es", "peak_pos"])


def null_scores(positions: np.ndarray, sizes: np.ndarray, gids: np.ndarray, scores: np.ndarray, orders: Iterable[np.ndarray]) -> np.ndarray:
    """ES of every set under every order of genes: a row for each order, NaN where there is none.

    ``positions`` are the original 1-based positions of the sets' members, one
    set after the other, ``sizes`` their numbers.  ``gids`` and ``scores`` are the
    ranking's, in position order.
    """
    n = len(gids)
    groups = [(rows, np.where(pad, 0, positions[at]), k, j, pad, misses)
              for rows, at, k, j, pad, misses in _padded(np.cumsum(sizes) - sizes, sizes, n - sizes)]
    # Padding points at an extra place behind the last, without weight.
    weights = np.append(np.abs(scores), 0.0)
    place, found = None, []
    moved = np.empty(n + 1, np.int32)
    moved[0] = n + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        for order in orders:
            if place is None:
                place = np.zeros(len(order), np.int32)
                place[gids] = np.arange(1, n + 1)
            old = place[order]
            moved[old[old > 0]] = np.arange(1, n + 1, dtype=np.int32)
            es = np.empty(len(sizes))
            for rows, matrix, *shape in groups:
                at = np.sort(moved[matrix], axis=1)
                high, low, valid = _walk(at, weights[at - 1], *shape)
                top, bottom = high.max(axis=1), low.min(axis=1)
                es[rows] = np.where(valid, np.where(top >= -bottom, top, bottom), np.nan)
            found.append(es)
    return np.array(found).reshape(-1, len(sizes))
