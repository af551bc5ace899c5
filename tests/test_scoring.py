"""Enrichment scores, leading edges and the running walk on hand-worked
rankings, and the hit-only walk against a full walk computed naively."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from enrichspark.operators import scoring
from enrichspark.operators import significance
from enrichspark.operators.prerank import Prerank, PrerankParams

RANKING = [("A", 4.0), ("B", 3.0), ("C", 1.0), ("D", -1.0), ("E", -2.0), ("F", -5.0)]
SETS = [("UP", ["A", "C"]), ("DOWN", ["D", "F", "ZZ"]), ("TAIL", ["E", "F"]),
        ("SMALL", ["A", "ZZ"])]


def ranking_df(spark, genes, sample="s", cluster=1):
    n = len(genes)
    rows = [(sample, cluster, g, s, i + 1, n) for i, (g, s) in enumerate(genes)]
    return spark.createDataFrame(
        rows, "sample string, cluster int, gene string, score double, pos int, n_genes long")


def sets_df(spark, sets, library="lib"):
    return spark.createDataFrame(
        [(library, t, "", g) for t, g in sets],
        "library string, term string, description string, genes array<string>")


def full_walk_es(scores, hit_positions):
    """ES from the full walk over every position (the textbook definition)."""
    n = len(scores)
    hits = set(hit_positions)
    total = sum(abs(scores[p - 1]) for p in hits)
    k = len(hits)
    run, best = 0.0, 0.0
    for p in range(1, n + 1):
        run += abs(scores[p - 1]) / total if p in hits else -1.0 / (n - k)
        if abs(run) > abs(best) or (abs(run) == abs(best) and run > best):
            best = run
    return best


def test_hand_worked_scores(spark):
    job = Prerank(ranking_df(spark, RANKING), sets_df(spark, SETS),
                  PrerankParams(min_size=2, max_size=500, n_perm=4))
    got = {r.term: r for r in job.named(job.observed()).collect()}
    assert set(got) == {"UP", "DOWN", "TAIL"}
    assert got["UP"].es == pytest.approx(0.8)
    assert got["UP"].lead_genes == ["A"] and got["UP"].lead_size == 1
    assert got["UP"].gene_frac == pytest.approx(1 / 6)
    assert got["DOWN"].es == pytest.approx(-5 / 6)
    assert got["DOWN"].lead_genes == ["F"] and got["DOWN"].set_size == 2
    assert got["DOWN"].gene_frac == pytest.approx(2 / 6)
    assert got["TAIL"].es == pytest.approx(-1.0)
    assert got["TAIL"].lead_genes == ["F", "E"]
    assert got["TAIL"].gene_frac == pytest.approx(3 / 6)


def test_running_score_matches_full_walk(spark):
    job = Prerank(ranking_df(spark, RANKING), sets_df(spark, SETS),
                  PrerankParams(min_size=2, n_perm=4))
    walk = job.named(scoring.running_score(job.tested)).filter("term = 'TAIL'")
    rows = sorted((r.pos, r.j, r.hi, r.lo) for r in walk.collect())
    # TAIL hits E (pos 5, w 2) and F (pos 6, w 5): W = 7, N - k = 4.
    assert rows[0][:2] == (5, 1)
    assert rows[0][2] == pytest.approx(2 / 7 - 4 / 4)
    assert rows[0][3] == pytest.approx(0 - 4 / 4)
    assert rows[1][2] == pytest.approx(1.0 - 4 / 4)


def test_hit_only_es_equals_full_walk(spark):
    rng = random.Random(7)
    genes = [(f"G{i}", rng.choice([rng.uniform(-5, 5), 0.0, 1.0])) for i in range(60)]
    genes.sort(key=lambda g: -g[1])
    sets = []
    for t in range(25):
        members = rng.sample([g for g, _ in genes], rng.randint(3, 20))
        sets.append((f"T{t}", members + ["NOT_RANKED"]))
    job = Prerank(ranking_df(spark, genes), sets_df(spark, sets),
                  PrerankParams(min_size=3, n_perm=2))
    scores = [s for _, s in genes]
    pos_of = {g: i + 1 for i, (g, _) in enumerate(genes)}
    got = {r.term: r.es for r in job.named(job.observed()).collect()}
    for term, members in sets:
        hits = [pos_of[m] for m in members if m in pos_of]
        if sum(abs(scores[p - 1]) for p in hits) == 0:
            assert got[term] is None
            continue
        assert got[term] == pytest.approx(full_walk_es(scores, hits), abs=1e-12)


def test_scale_and_partitioning_do_not_matter(spark):
    rng = random.Random(3)
    genes = sorted(((f"G{i}", rng.uniform(-3, 3)) for i in range(50)), key=lambda g: -g[1])
    sets = [(f"T{t}", rng.sample([g for g, _ in genes], 8)) for t in range(10)]
    base = Prerank(ranking_df(spark, genes), sets_df(spark, sets),
                   PrerankParams(min_size=3, n_perm=2))
    scaled = [(g, 3.5 * s) for g, s in genes]
    ranking = ranking_df(spark, scaled).repartition(7)
    other = Prerank(ranking, sets_df(spark, sets).repartition(3),
                    PrerankParams(min_size=3, n_perm=2))
    a = {r.term: r.es for r in base.named(base.observed()).collect()}
    b = {r.term: r.es for r in other.named(other.observed()).collect()}
    assert a.keys() == b.keys()
    for t in a:
        assert a[t] == pytest.approx(b[t], abs=1e-12)
        assert -1.0 <= a[t] <= 1.0


def test_null_kernel_equals_dataframe_nulls(spark):
    rng = random.Random(11)
    genes = sorted(((f"G{i}", rng.uniform(-3, 3)) for i in range(40)), key=lambda g: -g[1])
    sets = [(f"T{t}", rng.sample([g for g, _ in genes], rng.randint(3, 15)))
            for t in range(12)]
    grouped = Prerank(ranking_df(spark, genes), sets_df(spark, sets),
                      PrerankParams(min_size=3, n_perm=13))
    plain = Prerank(ranking_df(spark, genes), sets_df(spark, sets),
                    PrerankParams(min_size=3, n_perm=13, null_method="dataframe"))
    a = {(r.term, r.perm): r.es for r in grouped.named(grouped.nulls()).collect()}
    b = {(r.term, r.perm): r.es for r in plain.named(plain.nulls()).collect()}
    assert len(a) == 12 * 13 and a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)
    # Row order of the input does not change the nulls.
    shuffled = Prerank(ranking_df(spark, genes).orderBy(F.rand(5)), sets_df(spark, sets),
                       PrerankParams(min_size=3, n_perm=13))
    c = {(r.term, r.perm): r.es for r in shuffled.named(shuffled.nulls()).collect()}
    assert c == a


def _random_job(spark, n_sets, **params):
    rng = random.Random(5)
    genes = sorted(((f"G{i}", rng.uniform(-3, 3)) for i in range(60)), key=lambda g: -g[1])
    genes[20:30] = [(g, 0.0) for g, _ in genes[20:30]]
    sets = [(f"T{t}", rng.sample([g for g, _ in genes], rng.randint(3, 15))) for t in range(n_sets)]
    # One set without weight has no score.
    return Prerank(ranking_df(spark, genes), sets_df(spark, [*sets, ("NONE", [g for g, _ in genes[20:24]])]), PrerankParams(min_size=3, **params))


def test_statistics_equal_dataframe_statistics(spark):
    columns = ["es", "nes", "pval", "fdr", "fwer", "lead_size", "report_rank"]
    made, plain = ({r.term: r for r in _random_job(spark, 12, n_perm=13, null_method=method).results().collect()}
                   for method in ("grouped", "dataframe"))
    assert made.keys() == plain.keys() and len(made) == 13 and made["NONE"].nes is None
    for term, row in made.items():
        assert row.lead_genes == plain[term].lead_genes
        assert [row[c] for c in columns] == [v if v is None else pytest.approx(v, abs=1e-12) for v in (plain[term][c] for c in columns)]


def test_hits_and_null_scores_are_not_stored(spark):
    def stored():
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, found in os.walk(os.path.dirname(root)) for f in found)

    job = _random_job(spark, 600, n_perm=100)
    job.sent_orders
    before = stored()
    assert job.results().count() == job.hits.select("lid", "sid").distinct().count() == 601
    assert job.nulls().count() == 60_100
    assert stored() - before < 100_000  # the null scores alone take 480,000 bytes


def test_counts_of_many_permutations_add_up(spark, monkeypatch):
    monkeypatch.setattr(significance, "ORDER_BYTES", 4 * 60 * 5)  # orders of 60 genes, five at a time
    job = _random_job(spark, 12, n_perm=13)
    assert len(job.sent_orders) == 3
    columns = ["es", "nes", "n_same_sign", "n_extreme"]
    whole, added = ({r.sid: [r[c] for c in columns] for r in rows.collect()} for rows in (job.statistics(), job.refined()))
    assert whole.keys() == added.keys() and len(whole) == 13
    for sid, values in whole.items():
        assert added[sid] == [v if v is None else pytest.approx(v, abs=1e-12) for v in values]
