"""Normalised scores, nominal p, FDR and FWER from supplied null scores
(hand-worked values), including the no-same-sign fallback."""

from __future__ import annotations

import random

import pytest

from enrichspark.operators.significance import fdr_qvalues, fwer_pvalues, normalized_scores

OBSERVED = {"UP": 0.8, "DOWN": -5 / 6, "TAIL": -1.0}
NULLS = {
    "UP": [0.5, 0.9, -0.4, 0.4],
    "DOWN": [0.2, 0.4, 0.6, 0.4],
    "TAIL": [-0.5, 0.3, -0.5, 0.5],
}
SID = {"UP": 1, "DOWN": 2, "TAIL": 3}


@pytest.fixture(scope="module")
def stats(spark):
    observed = spark.createDataFrame(
        [(0, 0, SID[t], es) for t, es in OBSERVED.items()],
        "rid long, lid long, sid long, es double")
    nulls = spark.createDataFrame(
        [(0, 0, SID[t], p + 1, es) for t, v in NULLS.items() for p, es in enumerate(v)],
        "rid long, lid long, sid long, perm int, es double")
    nes = normalized_scores(observed, nulls)
    obs = {r.sid: r for r in nes.filter("perm = 0").collect()}
    fdr = {r.sid: r.fdr for r in fdr_qvalues(nes).collect()}
    fwer = {r.sid: r.fwer for r in fwer_pvalues(nes).collect()}
    return obs, fdr, fwer


def test_normalised_score_and_nominal_p(stats):
    obs, _, _ = stats
    assert obs[SID["UP"]].nes == pytest.approx(4 / 3)
    assert obs[SID["UP"]].pval == pytest.approx(1 / 3)
    assert obs[SID["DOWN"]].nes == -1.0
    assert obs[SID["DOWN"]].pval == 1.0
    assert obs[SID["TAIL"]].nes == pytest.approx(-2.0)
    assert obs[SID["TAIL"]].pval == 0.0


def test_fdr(stats):
    _, fdr, _ = stats
    assert fdr[SID["UP"]] == pytest.approx(2 / 9)
    assert fdr[SID["DOWN"]] == pytest.approx(1.0)
    assert fdr[SID["TAIL"]] == 0.0


def test_fwer(stats):
    _, _, fwer = stats
    assert fwer[SID["UP"]] == pytest.approx(0.5)
    assert fwer[SID["DOWN"]] == pytest.approx(1.0)
    assert fwer[SID["TAIL"]] == 0.0


@pytest.mark.parametrize("per_unit", [1, 4, 1000])
def test_fdr_counts_tails_across_value_ranges(spark, per_unit):
    rng = random.Random(3)
    # Rounded scores tie within ranges and fall on their borders; run 1 has no null of negative sign.
    rows = [(run, 0, sid, perm, round(rng.gauss(0, 1), 1) if run == 0 or perm == 0 else abs(rng.gauss(0, 1)))
            for run in (0, 1) for sid in range(12) for perm in range(8)]
    nes = spark.createDataFrame(rows, "rid long, lid long, sid long, perm int, nes double")

    def expected(run, value):
        same = [(p, abs(v)) for r, _, _, p, v in rows if r == run and (v >= 0) == (value >= 0)]
        nulls, seen = [v for p, v in same if p], [v for p, v in same if not p]
        if not nulls:
            return 1.0
        return min(1.0, sum(v >= abs(value) for v in nulls) / len(nulls) / (sum(v >= abs(value) for v in seen) / len(seen)))

    got = {(r.rid, r.sid): r.fdr for r in fdr_qvalues(nes, per_unit).collect()}
    assert got == {(run, sid): pytest.approx(expected(run, v)) for run, _, sid, perm, v in rows if perm == 0}
