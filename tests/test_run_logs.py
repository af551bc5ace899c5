"""Run-log status, timing and set counts on made-up log lines."""

from __future__ import annotations

import datetime as dt

import pytest

from enrichspark.operators import run_logs

LOG = "/lab/results/donor_1/gsea_cluster3_bio_process/prerank.7.log"
BAD = "/lab/results/donor_1/gsea_cluster1_mol_function/prerank.8.log"
T = dt.datetime(2026, 1, 2, 3, 4, 5)


def lines_df(spark):
    # Made-up log lines for the test.
    rows = [
        (LOG, 1, "2026-01-02 10:00:00,000 run7 [DEBUG] ranking read: 900 genes, cluster 3", T),
        (LOG, 2, "2026-01-02 10:00:00,250 run7 [INFO] library bio_process read: 40 sets", T),
        (LOG, 3, "2026-01-02 10:00:01,000 run7 [INFO] size bounds 15..500 remove 10 sets", T),
        (LOG, 4, "2026-01-02 10:00:01,500 run7 [INFO] 30 sets kept for testing", T),
        (LOG, 5, "2026-01-02 10:00:02,000 run7 [INFO] scoring with 100 permutations", T),
        (LOG, 6, "2026-01-02 10:00:04,750 run7 [INFO] run finished, report written", T),
        (LOG, 6, "2026-01-02 10:00:04,750 run7 [INFO] run finished, report written", T),
        (BAD, 2, "2026-01-03 08:00:01,000 run8 [INFO] scoring with 100 permutations", T),
        (BAD, 1, "2026-01-03 08:00:00,000 run8 [DEBUG] ranking read: 5 genes, cluster 1", T),
        (BAD, 3, "2026-01-03 08:00:03,500 run8 [ERROR] run aborted: out of memory", T),
        (BAD, 4, "Traceback (most recent call last):", T),
    ]
    return spark.createDataFrame(
        rows, "file_path string, line_no long, line string, shipped_at timestamp")


def test_timings(spark):
    got = {r.file_path: r for r in run_logs.run_log_timings(lines_df(spark)).collect()}
    ok, bad = got[LOG], got[BAD]
    assert (ok.run_id, ok.sample, ok.cluster, ok.library, ok.status) == (
        "7", "donor_1", 3, "bio_process", "finished")
    assert ok.started_at == dt.datetime(2026, 1, 2, 10, 0, 0)
    assert ok.scoring_seconds == pytest.approx(2.75)
    assert (bad.status, bad.scoring_seconds) == ("aborted", pytest.approx(2.5))


def test_set_counts(spark):
    got = {r.file_path: r for r in run_logs.run_log_set_counts(lines_df(spark)).collect()}
    ok, bad = got[LOG], got[BAD]
    assert (ok.n_genes, ok.n_sets, ok.n_removed, ok.n_kept) == (900, 40, 10, 30)
    assert ok.n_sets == ok.n_removed + ok.n_kept
    assert (bad.n_genes, bad.n_sets, bad.n_kept) == (5, None, None)
