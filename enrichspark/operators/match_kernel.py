"""Task-side matching of gene sets with whole rankings.

Used by ``sets.set_hits``.  A ranking is an array of gene numbers, a library an
array of the numbers of its sets' members; looking one up in the other takes a
few milliseconds, where joining and collecting the members as rows takes as
many seconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

OUTPUT_SCHEMA = ("rid bigint, lid bigint, sid bigint, n_genes bigint, set_size int, "
                 "positions array<int>, scores array<double>")


class Members(NamedTuple):
    """Members of sets, one after the other: ``gids[starts[i]:starts[i + 1]]`` are set i's."""

    lids: np.ndarray
    sids: np.ndarray
    starts: np.ndarray
    gids: np.ndarray


def member_table(rows: pa.Table) -> Members:
    """From rows ``lid, sid, gid``, in any order."""
    lid, sid, gid = (rows.column(c).to_numpy() for c in ("lid", "sid", "gid"))
    order = np.lexsort((gid, sid, lid))
    lid, sid = lid[order], sid[order]
    starts = np.flatnonzero((np.diff(lid, prepend=-1) != 0) | (np.diff(sid, prepend=-1) != 0))
    return Members(lid[starts], sid[starts], np.append(starts, len(lid)), gid[order].astype(np.int32))


def match_rankings(batches: Iterator[pa.RecordBatch], members: Members) -> Iterator[pa.RecordBatch]:
    """The matched sets of each ranking (``rid, gids, scores``), hits in position order.

    Where only some libraries or sets are wanted, a column ``lids`` or ``sids`` lists
    them.  With ``genes``, the names of a ranking's genes, a set has those of its hits.
    """
    of_set = np.repeat(np.arange(len(members.lids)), np.diff(members.starts))
    for batch in batches:
        for at in range(batch.num_rows):
            rid = batch.column("rid")[at].as_py()
            gids, scores = (batch.column(c)[at].values.to_numpy() for c in ("gids", "scores"))
            place = np.zeros(max(gids.max(initial=0), members.gids.max(initial=0)) + 1, np.int64)
            place[gids] = np.arange(1, len(gids) + 1)
            found = place[members.gids]
            held = found > 0
            for wanted, own in (("lids", members.lids), ("sids", members.sids)):
                if wanted in batch.schema.names:
                    held &= np.isin(own, batch.column(wanted)[at].values.to_numpy())[of_set]
            # Sorting one number sorts by set and then by position.
            keys = np.sort(of_set[held] << 32 | found[held])
            owner, positions = keys >> 32, keys & 0xFFFFFFFF
            starts = np.flatnonzero(np.diff(owner, prepend=-1) != 0)
            ends, which = np.append(starts, len(keys)).astype(np.int32), owner[starts]
            names = {}
            if "genes" in batch.schema.names:
                names["genes"] = pa.ListArray.from_arrays(ends, batch.column("genes")[at].values.take(pa.array(positions - 1)))
            yield pa.RecordBatch.from_pydict({
                "rid": np.full(len(which), rid), "lid": members.lids[which], "sid": members.sids[which],
                "n_genes": np.full(len(which), len(gids)), "set_size": np.diff(ends),
                "positions": pa.ListArray.from_arrays(ends, pa.array(positions.astype(np.int32))),
                "scores": pa.ListArray.from_arrays(ends, pa.array(scores[positions - 1])), **names})
