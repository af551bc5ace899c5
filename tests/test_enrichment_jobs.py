"""Whole enrichment jobs on small made-up workbooks, against a plain computation."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from enrichspark.operators.prerank import Prerank, PrerankParams
from enrichspark.plans import enrichment
from enrichspark.sources import gmt
from enrichspark.streaming.de_loads import DE_SHEETS_SCHEMA
from tests.support import canonical_rows

SHEET = "differential_expression sel col"
GENES = [f"GENE{i}" for i in range(90)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two made-up workbooks, the first loaded twice, and two libraries."""
    import datetime as dt

    rng, path = random.Random(3), str(tmp_path_factory.mktemp("tables"))
    rows = []
    for batch, (book, day) in enumerate([("/x/Donor 1 (é)/de.xlsx", 1), ("/x/Donor 1 (é)/de.xlsx", 2), ("/x/3/de.xlsx", 1)]):
        when = dt.datetime(2024, 1, day)
        for i, gene in enumerate(GENES):
            values = [v for _ in range(2) for v in (rng.gauss(0, 1), rng.random() ** 6 if i % 3 else 1.0)]
            rows.append((book, SHEET, batch, when, when, i, gene, *values, None, None, None, None))
    spark.createDataFrame(rows, DE_SHEETS_SCHEMA).write.parquet(f"{path}/de_sheets.parquet")
    lines = []
    for library in ("Own_sets", "small = 1"):
        for n in range(8 if library == "Own_sets" else 1):
            members = rng.sample(GENES, 15 + 3 * n if library == "Own_sets" else 5)
            if n == 2:
                members = [m.title() for m in members]
            lines.append((library, n, "\t".join([f' set "{n}", \\x', "", *members])))
    spark.createDataFrame(lines, "library string, line_no bigint, line string").write.parquet(f"{path}/gmt_lines.parquet")
    return path


def score(places: list[int], scores: list[float]) -> tuple[float, int]:
    """ES and its place by the plain definition; places count from 1."""
    total, misses, run = sum(abs(scores[p - 1]) for p in places), len(scores) - len(places), 0.0
    high, low = [], []
    for j, p in enumerate(sorted(places), 1):
        low.append((run / total - (p - j) / misses, p))
        run += abs(scores[p - 1])
        high.append((run / total - (p - j) / misses, p))
    top, bottom = max(high, key=lambda h: (h[0], -h[1])), min(low)
    return top if top[0] >= -bottom[0] else bottom


def expected(ranking, sets) -> dict:
    """Every result column of one ranking's sets."""
    genes, scores = [r.gene for r in ranking], [r.score for r in ranking]
    place = {g: i for i, g in enumerate(genes, 1)}
    tested = {s.term: [g for g in s.genes if g in place] for s in sets}
    tested = {t: m for t, m in tested.items() if 15 <= len(m) <= 500}
    observed = {t: score([place[g] for g in m], scores) for t, m in tested.items()}
    nulls = {t: [] for t in tested}
    for perm in range(1, 101):
        order = sorted(genes, key=lambda g: (hashlib.md5(f"42|{perm}|{g}".encode()).hexdigest(), g))
        moved = {g: i for i, g in enumerate(order, 1)}
        for t, m in tested.items():
            nulls[t].append(score([moved[g] for g in m], scores)[0])

    def mean(t, up):
        same = [abs(x) for x in nulls[t] if (x >= 0) == up]
        return sum(same) / len(same)

    nes = {t: es / mean(t, es >= 0) for t, (es, _) in observed.items()}
    null_nes = {t: [x / mean(t, x >= 0) for x in nulls[t]] for t in tested}
    out = {}
    for t, (es, peak) in observed.items():
        up, size = es >= 0, abs(nes[t]) - 1e-12
        same = [x for x in nulls[t] if (x >= 0) == up]
        pooled = [abs(x) for xs in null_nes.values() for x in xs if (x >= 0) == up]
        seen = [abs(x) for x in nes.values() if (x >= 0) == up]
        highest = [max(found) for perm in range(100)
                   if (found := [abs(xs[perm]) for xs in null_nes.values() if (xs[perm] >= 0) == up])]
        lead = sorted((g for g in tested[t] if (place[g] <= peak if up else place[g] >= peak)), key=place.get, reverse=not up)
        out[t] = (es, nes[t], sum(abs(x) >= abs(es) for x in same) / len(same),
                  min(1, sum(x >= size for x in pooled) / len(pooled) / (sum(x >= size for x in seen) / len(seen))),
                  sum(x >= size for x in highest) / len(highest), len(lead), len(tested[t]),
                  (peak if up else len(genes) - peak + 2) / len(genes), lead)
    ranked = sorted(out, key=lambda t: (-abs(out[t][1]), t))
    return {t: (*out[t], ranked.index(t) + 1) for t in out}


@pytest.fixture(scope="module")
def enriched(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("job") / "out")
    return path, enrichment.enrich_clusters(spark, tables, path).collect()


def test_all_result_columns(spark, tables, enriched):
    sets = [s for s in enrichment.libraries(spark, tables).collect() if s.library == "Own_sets"]
    ranked = enrichment.ranked_genes(spark, tables).orderBy("pos").collect()
    runs = {(r.sample, r.cluster) for r in ranked}
    assert len(runs) == 4
    want = [(*run, "Own_sets", t, *values) for run in runs
            for t, values in expected([r for r in ranked if (r.sample, r.cluster) == run], sets).items()]
    assert len(want) == 28  # the set in mixed case matches nothing
    assert canonical_rows(enriched[1]) == canonical_rows(want)


def test_options(spark, tables, enriched):
    params = PrerankParams(min_size=20, max_size=30, n_perm=1000)
    rows = {(r.sample, r.cluster, r.term): r for r in enrichment.enrich_clusters(spark, tables, params=params).collect()}
    before = {(r.sample, r.cluster, r.term): r for r in enriched[1] if 20 <= r.set_size <= 30}
    assert rows.keys() == before.keys() and all(rows[k].es == before[k].es for k in rows)
    assert any(round(r.pval * 100, 9) % 1 for r in rows.values())
    assert all(abs(rows[k].pval - before[k].pval) < 0.25 for k in rows)


def test_resuming_stored_results_twice_adds_nothing(spark, tables, enriched, tmp_path):
    report = "file_path string, row_no bigint, name string, term string, es double, nes double, nom_pval double, " \
             "fdr_qval double, fwer_pval double, tag_pct string, gene_pct string, lead_genes string"
    path, out = "/r/3/gsea_cluster1_Own_sets/prerank.report.csv", str(tmp_path / "out")
    own = str(tmp_path / "tables")
    for name in ("de_sheets", "gmt_lines"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{own}/{name}.parquet")
    spark.createDataFrame([(path, 1, "prerank", "old", 0.5, 1.5, 0.0, 0.1, 0.2, "1/20", "5.00%", "A")], report).write.parquet(
        f"{own}/report_rows.parquet")
    want = canonical_rows([r for r in enriched[1] if (r.sample, r.cluster) != ("3", 1)])
    for _ in range(2):
        rows = enrichment.resume_missing_runs(spark, own, out)
        assert [r.term for r in rows.where("origin = 'stored'").collect()] == ["old"]
        assert canonical_rows(rows.where("origin = 'computed'").drop("origin").collect()) == want


def test_heatmap_and_noise_of_fresh_results(spark, tables, enriched):
    significant = {(r.sample, r.cluster, r.term): r for r in enriched[1] if r.pval < 0.05}
    noise = {(r.sample, r.cluster, r.gene) for r in enrichment.ranked_genes(spark, tables).collect() if abs(r.score) <= 1e-6}
    found = enrichment.noise_driven_terms(spark, tables).collect()
    assert {(r.sample, r.cluster, r.term): r.n_lead_noise for r in found} == {
        k: sum((*k[:2], g) in noise for g in r.lead_genes) for k, r in significant.items()}
    assert significant and all(r.n_lead_noise <= r.n_set_noise <= r.set_size for r in found)
    terms = {(s, t) for s, _, t in significant}
    shown = {s for s, _ in terms if sum(x == s for x, _ in terms) > 1}
    cells = enrichment.enrich_heatmap(spark, tables).collect()
    assert {(r.sample, r.term, r.cluster, r.star) for r in cells} == {
        (s, t, c, "*" if (s, c, t) in significant else "") for s, t in terms if s in shown for c in (1, 2)}


def test_refined_pvalues(spark, tables, enriched):
    significant = {(r.sample, r.cluster, r.term): r for r in enriched[1] if r.pval < 0.05}
    rows = {(r.sample, r.cluster, r.term): r for r in enrichment.refine_pvalues(spark, tables).collect()}
    assert significant and rows.keys() == significant.keys()
    members = {s.term: s.genes for s in enrichment.libraries(spark, tables).collect()}
    ranked = enrichment.ranked_genes(spark, tables).orderBy("pos").collect()
    for (sample, cluster, term), r in rows.items():
        own = [g for g in ranked if (g.sample, g.cluster) == (sample, cluster)]
        genes, scores, nulls = [g.gene for g in own], [g.score for g in own], []
        for perm in range(1, 1001):
            order = sorted(genes, key=lambda g: hashlib.md5(f"42|{perm}|{g}".encode()).hexdigest())
            held = set(members[term])
            nulls.append(score([i for i, g in enumerate(order, 1) if g in held], scores)[0])
        same = [x for x in nulls if (x >= 0) == (r.es >= 0)]
        assert (r.n_same_sign, r.n_extreme) == (len(same), sum(abs(x) >= abs(r.es) for x in same))
        assert r.refined_pval == r.n_extreme / r.n_same_sign
        assert r.refined_nes == pytest.approx(r.es * len(same) / sum(map(abs, same)))


def test_members_in_any_case(spark, tables, enriched):
    exact = {(r.sample, r.cluster, r.term): (r.es, r.nes, r.pval) for r in enriched[1]}
    every = {(r.sample, r.cluster, r.term): (r.es, r.nes, r.pval) for r in enrichment.prerank_any_case(spark, tables).collect()}
    assert len(every) == len(exact) + 4 and exact.items() <= every.items()


def test_reload_impact(spark, tables, enriched):
    rows = enrichment.reload_impact(spark, tables).collect()
    new = {(r.cluster, r.term): r.nes for r in enriched[1] if r.sample == "Donor 1 (é)"}
    assert {r.sample for r in rows} == {"Donor 1 (é)"} and {(r.cluster, r.term): r.new_nes for r in rows} == pytest.approx(new)
    assert any(r.old_nes != r.new_nes for r in rows)


def test_library_files(spark, tmp_path):
    (tmp_path / "Mine.v1.gmt").write_bytes("T\t\tA\tb\t\tA\r\nU\tx\n 7 \td\t1\rK\nT\t\tC\n".encode())
    rows = {(r.library, r.term): (r.description, r.genes) for r in gmt.read_gmt_files(spark, str(tmp_path)).collect()}
    assert rows == {("Mine.v1", "T"): ("", ["C"]), ("Mine.v1", " 7 "): ("d", ["1\rK"])}


def test_results_follow_a_stream_of_loads(spark, tables, enriched, tmp_path, monkeypatch):
    """Loads arrive one by one, the newer one of a workbook before the older; samples
    whose rows stay the same are not enriched again."""
    from enrichspark.streaming import enrichment as stream

    rows, incoming, root = spark.read.parquet(f"{tables}/de_sheets.parquet"), str(tmp_path / "in"), str(tmp_path / "state")
    computed = []

    class Noted(Prerank):
        def __init__(self, ranking, *args, **kwargs):
            computed.append({r.sample for r in ranking.select("sample").distinct().collect()})
            super().__init__(ranking, *args, **kwargs)

    monkeypatch.setattr(stream, "Prerank", Noted)
    sets = enrichment.libraries(spark, tables)
    again = rows.where("batch_id = 1").withColumn("batch_id", F.lit(9)).withColumn("modified_at", F.expr("modified_at + interval 1 day"))
    shrunk = rows.where("batch_id = 2 and row_idx < 10").withColumn("batch_id", F.lit(10)).withColumn(
        "modified_at", F.expr("modified_at + interval 1 day"))
    donor, other = "Donor 1 (é)", next(r.sample for r in enriched[1] if r.sample != "Donor 1 (é)")
    for load, changed in ((rows.where("batch_id = 1"), [{donor}]), (rows.where("batch_id = 0"), []),
                          (rows.where("batch_id = 2"), [{other}]), (again.union(rows.where("batch_id = 2")), []), (shrunk, [{other}])):
        computed.clear()
        load.coalesce(1).write.mode("append").parquet(incoming)
        stream.enrichment_stream(spark, incoming, root, sets).awaitTermination()
        assert computed == changed
        if changed == [{other}] and load is not shrunk:
            assert canonical_rows(stream.maintained_results(spark, root).collect()) == canonical_rows(enriched[1])
    # The last version of the other workbook has too few genes for any set.
    left = stream.maintained_results(spark, root).collect()
    assert canonical_rows(left) == canonical_rows([r for r in enriched[1] if r.sample == donor])
