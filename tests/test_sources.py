"""Library and ranking-file parsing on odd lines, and file sinks read back."""

from __future__ import annotations

import os
import tempfile

import pytest

from enrichspark.sources import gmt, reports


def test_gmt_odd_lines(spark):
    lines = [
        ("lib", 1, "T1\tdesc\tA\tB\tA\t\tC\r"),
        ("lib", 2, ""),
        ("lib", 3, "ONLY_TERM"),
        ("lib", 4, "T2\t\tX\tY"),
        ("lib", 5, "T1\tnewer\tc7orf41\tD"),
        ("lib", 5, "T1\tnewer\tc7orf41\tD"),
        ("ids", 1, "T β x\t\t7157\t0672\t"),
    ]
    df = spark.createDataFrame(lines, "library string, line_no long, line string")
    sets = {(r.library, r.term): (r.description, r.genes) for r in gmt.read_gmt(df).collect()}
    assert sets == {
        ("lib", "T1"): ("newer", ["c7orf41", "D"]),
        ("lib", "T2"): ("", ["X", "Y"]),
        ("ids", "T β x"): ("", ["7157", "0672"]),
    }
    stats = {r.library: r for r in gmt.validate_gmt(df).collect()}
    assert (stats["lib"].n_lines, stats["lib"].n_sets, stats["lib"].n_skipped,
            stats["lib"].n_repeated) == (5, 2, 2, 1)
    members = gmt.gmt_members(gmt.read_gmt(df)).filter("term = 'T1'").collect()
    assert sorted((m.gene, m.idx, m.n_members) for m in members) == [
        ("D", 2, 2), ("c7orf41", 1, 2)]


def test_rnk_lines(spark):
    path = "/lab/results/Donor 6/gsea_cluster2_cell_markers/prerank_data.rnk"
    lines = [(path, 1, "gene\tscore"), (path, 2, "B\t3.5\r"), (path, 3, "A\t1e-6"),
             (path, 4, "B\t2.0"), (path, 5, "C\t-2.5E+2"), (path, 6, "")]
    df = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    got = [(r.sample, r.cluster, r.library, r.gene, r.score, r.pos, r.n_genes)
           for r in reports.read_rnk(df).orderBy("pos").collect()]
    assert got == [("Donor 6", 2, "cell_markers", "B", 3.5, 1, 3),
                   ("Donor 6", 2, "cell_markers", "A", 1e-6, 2, 3),
                   ("Donor 6", 2, "cell_markers", "C", -250.0, 3, 3)]
