"""Gene-set library and enrichment jobs over the current rankings."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichspark.functions import terms as term_fns
from enrichspark.functions.paths import sample_from_path
from enrichspark.functions.scores import DEFAULT_EPS
from enrichspark.operators import clustering, matrix
from enrichspark.operators import reports as report_ops
from enrichspark.operators import scoring, sets as set_ops
from enrichspark.operators.prerank import RESULT_COLUMNS, Prerank, PrerankParams
from enrichspark.operators.prerank import order_report as order_rows
from enrichspark.operators.ranking import sheet_lists
from enrichspark.operators.sets import SET_IDS
from enrichspark.plans import ingest
from enrichspark.plans.ingest import ranked_genes, ranked_lists
from enrichspark.session import cut_lineage, read_table, scratch_path, staged
from enrichspark.sources import de_sheets as sheets
from enrichspark.sources import files, gmt
from enrichspark.sources import reports as report_src

RUN_KEY = ["sample", "cluster", "library"]
#: Schema of the written results table (partition columns last).
RESULTS_SCHEMA = (
    "term string, es double, nes double, pval double, fdr double, fwer double, "
    "lead_size int, set_size int, gene_frac double, lead_genes array<string>, "
    "report_rank int, sample string, cluster int, library string"
)
#: Rankings that are enriched, written and noted as finished at a time.
RANKINGS_PER_BATCH = 2_000
HIT_COLUMNS = ["sample", "cluster", "library", "term", "gene", "pos", "score", "n_genes",
               "set_size"]


def libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gmt.read_gmt(read_table(spark, tables_dir, "gmt_lines"))


def read_gmt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed library sets: ``library, term, description, genes``."""
    return libraries(spark, tables_dir)


def gmt_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploded members: ``library, term, gene, idx, n_members``."""
    return gmt.gmt_members(libraries(spark, tables_dir))


def validate_gmt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-library line, set, skip, repeat and size statistics."""
    return gmt.validate_gmt(read_table(spark, tables_dir, "gmt_lines"))


def term_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe plain and hashed file names of every parsed term."""
    sets = libraries(spark, tables_dir)
    return sets.select("library", "term",
                       term_fns.term_key("term").alias("term_key"),
                       term_fns.term_key_hashed("term").alias("term_key_hashed"))


def enrichment(spark: SparkSession, tables_dir: str, params: PrerankParams | None = None) -> Prerank:
    """The enrichment stages of every ranking against every library."""
    params = params or PrerankParams()
    ranking = ranked_lists(spark, tables_dir, seed=params.seed, eps=params.eps)
    return Prerank(ranking, libraries(spark, tables_dir), params)


def run_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (sample, cluster) ranking crossed with every library."""
    return set_ops.run_grid(ranked_lists(spark, tables_dir), libraries(spark, tables_dir))


def match_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched member rows of every run and set, with no size filter."""
    e = enrichment(spark, tables_dir)
    return e.named(e.hits).select(*HIT_COLUMNS)


def filter_set_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched member rows of the tested sets (15..500 matched members)."""
    e = enrichment(spark, tables_dir)
    return e.named(e.tested).select(*HIT_COLUMNS)


def set_filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets in the library, tested and dropped, per run."""
    e = enrichment(spark, tables_dir)
    grid = set_ops.run_grid(e.rankings, e.sets)
    return set_ops.set_filter_counts(grid, e.sets, e.tested_per_run())


def unmatched_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library members no ranking carries, and whether case explains it."""
    members = gmt.gmt_members(libraries(spark, tables_dir))
    return set_ops.unmatched_members(members, ranked_genes(spark, tables_dir))


def running_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The walk just before and at every hit of every tested set."""
    e = enrichment(spark, tables_dir)
    rs = scoring.running_score(e.tested)
    return e.named(rs).select(
        "sample", "cluster", "library", "term", "gene", "pos", "j", "hi", "lo")


def enrichment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ES and its peak position for every run and tested set."""
    e = enrichment(spark, tables_dir)
    obs = e.named(e.observed(named=False))
    return obs.select(*RUN_KEY, "term", "es", "peak_pos", "set_size", "n_genes")


def leading_edge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading-edge genes, their count and the peak depth."""
    e = enrichment(spark, tables_dir)
    obs = e.named(e.observed())
    return obs.select(*RUN_KEY, "term", "lead_genes", "lead_size", "set_size", "gene_frac")


def permutation_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ES of every tested set under each of the 100 seeded shuffles."""
    e = enrichment(spark, tables_dir)
    return e.named(e.nulls()).select(*RUN_KEY, "term", "perm", "es")


def normalized_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed (perm 0) and null NES of every tested set."""
    e = enrichment(spark, tables_dir)
    return e.named(e.nes()).select(*RUN_KEY, "term", "perm", "nes")


def nominal_pvalue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-sign permutation tail share of every observed ES."""
    e = enrichment(spark, tables_dir)
    return e.named(e.statistics()).select(*RUN_KEY, "term", "pval")


def fwer_pvalue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family-wise p of every tested set."""
    e = enrichment(spark, tables_dir)
    return e.named(e.statistics()).select(*RUN_KEY, "term", "fwer")


def fdr_qvalue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False-discovery q of every tested set."""
    e = enrichment(spark, tables_dir)
    return e.named(e.statistics()).select(*RUN_KEY, "term", "fdr")


def prerank(spark: SparkSession, tables_dir: str, params: PrerankParams | None = None) -> DataFrame:
    """Full enrichment results of every ranking against every library."""
    return enrichment(spark, tables_dir, params).results()


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report order of every run's results."""
    return prerank(spark, tables_dir).select(*RUN_KEY, "term", "report_rank")



def _ranking_files(ranking: DataFrame, root: str) -> DataFrame:
    """Writes the ranking files and returns the lines read back from them."""
    files.write_rnk(ranking, root)
    return files.read_written_rnk(ranking.sparkSession, root)


def write_rnk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking files of every sample and cluster, read back as written:
    ``sample, cluster, line_no, gene, score`` with ``line_no = pos``."""
    return _ranking_files(ranked_genes(spark, tables_dir), scratch_path(spark, "rnk"))


def _tested_sets(e: Prerank) -> DataFrame:
    """``sample, cluster, library, term, genes``: matched members of every
    tested set, in ranking order."""
    return e.named(e.tested_sets(named=True)).select(*RUN_KEY, "term", "genes")


def write_gmt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library files of the sets tested in every run (matched members only,
    empty description), read back as written."""
    root = scratch_path(spark, "gmt")
    files.write_gmt(_tested_sets(enrichment(spark, tables_dir)), root, compression="gzip")
    return files.read_written_gmt(spark, root)


def missing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected runs (current rankings x libraries) with no stored report."""
    grid = run_grid(spark, tables_dir)
    stored = report_src.read_reports(read_table(spark, tables_dir, "report_rows"))
    return report_ops.missing_runs(grid, stored)


def resume_missing_runs(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Stored results plus freshly computed results of the runs that have no
    stored report; stored runs are never recomputed.

    The merged rows are kept under ``out_dir`` (a scratch folder by default) and
    returned from there.  Called again with the same folder, the job starts from
    what it holds and adds only runs that are still missing.
    """
    path = out_dir or scratch_path(spark, "resumed")
    schema = StructType.fromDDL(RESULTS_SCHEMA + ", origin string")
    if not files.exists(spark, f"{path}/_SUCCESS"):
        stored = report_src.read_reports(read_table(spark, tables_dir, "report_rows"))
        stored.withColumn("origin", F.lit("stored")).select(*schema.names).write.mode("append").parquet(path)
    kept = spark.read.schema(schema).parquet(path)
    ranking = set_ops.ranking_lists(ranked_lists(spark, tables_dir))
    sets = libraries(spark, tables_dir)
    todo = cut_lineage(report_ops.missing_runs(set_ops.run_grid(ranking, sets), kept))
    if not todo.isEmpty():
        computed = Prerank(ranking, sets, runs=todo).results().withColumn("origin", F.lit("computed"))
        computed.select(*schema.names).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*RESULT_COLUMNS, "origin")


def resume_from_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Finish an ``enrich_clusters`` job that stopped after some of its reports.

    Runs with a report under ``out_dir`` are read back; the others are computed
    and their reports put beside them, so that resuming once more finds nothing
    to do.  Runs without any tested set are noted in ``runs_without_results``.
    """
    reports, empty = f"{out_dir}/reports", f"{out_dir}/runs_without_results"
    ranking = set_ops.ranking_lists(ranked_lists(spark, tables_dir))
    sets = libraries(spark, tables_dir)
    done = spark.createDataFrame([], "sample string, cluster int, library string")
    if files.exists(spark, reports):
        done = files.read_written_reports(spark, reports).select(*RUN_KEY).distinct()
    if files.exists(spark, empty):
        done = done.union(spark.read.parquet(empty).select(*RUN_KEY))
    todo = cut_lineage(report_ops.missing_runs(set_ops.run_grid(ranking, sets), done))
    if not todo.isEmpty():
        computed = staged(Prerank(ranking, sets, runs=todo).results(), "results")
        files.write_reports(computed, reports, add=True)
        todo.join(computed.select(*RUN_KEY), RUN_KEY, "left_anti").write.mode("append").parquet(empty)
    return order_rows(files.read_written_reports(spark, reports)).select(*RESULT_COLUMNS)


def _read_results(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RESULTS_SCHEMA).parquet(f"{root}/results").select(*RESULT_COLUMNS)


def _written_results(results: DataFrame, root: str) -> DataFrame:
    """Write the results table under ``root`` and read it back, so that later
    actions do not compute the permutations again."""
    files.write_results(results, f"{root}/results")
    return _read_results(results.sparkSession, root)


def _check_settings(spark: SparkSession, root: str, params: PrerankParams) -> None:
    """Note the parameters of a new job; those of a job that goes on must be the same."""
    path, own = f"{root}/settings", json.dumps(asdict(params), sort_keys=True)
    if not files.exists(spark, path):
        spark.createDataFrame([(own,)], "value string").coalesce(1).write.text(path)
    elif [r.value for r in spark.read.text(path).collect()] != [own]:
        raise ValueError(f"{root} holds results with other settings than {own}")


def _enrich_batch(job: Prerank, runs: DataFrame, root: str) -> None:
    """Enrich some runs and write all their files, the results last: a run with
    results is finished.  Files that an earlier, stopped call left are kept."""
    part = job.part(runs)
    results = staged(part.results(), "results")
    ranking = job.named_ranking.join(runs.select("sample", "cluster").distinct(), ["sample", "cluster"], "left_semi")
    for rows, write, folder, parts in (
            (ranking, files.write_rnk, "rankings", files.RANKING_PARTS),
            (_tested_sets(part), files.write_gmt, "gene_sets", files.RUN_PARTS),
            (results, files.write_reports, "reports", files.RUN_PARTS),
            (results, files.write_summaries, "summaries", files.SUMMARY_PARTS)):
        write(files.without_written(rows, f"{root}/{folder}", parts), f"{root}/{folder}", add=True)
    files.write_results(results, f"{root}/results")
    runs.join(results.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti").write.mode("append").parquet(f"{root}/runs_without_results")


def enrich_clusters(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    params: PrerankParams | None = None, rankings_per_batch: int = RANKINGS_PER_BATCH) -> DataFrame:
    """Flagship job: current DE workbooks and libraries to enrichment results
    for every sample, cluster and library at once, with every side file.

    Under ``out_dir`` (a fresh folder under the checkpoint root when not
    given) it writes ``rankings/`` (one ranking file per sample and
    cluster), ``gene_sets/`` (one matched library file per run),
    ``reports/`` (one report per run), ``summaries/`` (one per sample and
    library), ``runs_without_results/`` (runs with no tested set) and
    ``results/`` (the returned rows, as Parquet).

    Samples are finished in batches of about ``rankings_per_batch`` rankings.  If the
    job stops, calling it again with the same folder computes only runs that were
    not finished.  ``params`` sets the sizes of tested sets, the permutations, the seed and
    the noise; it must stay the same for one folder.
    """
    root, params = (out_dir or scratch_path(spark, "enrich_clusters")).rstrip("/"), params or PrerankParams()
    _check_settings(spark, root, params)
    ranking = set_ops.ranking_lists(ranked_lists(spark, tables_dir, seed=params.seed, eps=params.eps))
    sets = libraries(spark, tables_dir)
    todo = set_ops.run_grid(ranking, sets)
    for folder in ("results", "runs_without_results"):
        if files.exists(spark, f"{root}/{folder}"):
            schema = RESULTS_SCHEMA if folder == "results" else "sample string, cluster int, library string"
            todo = report_ops.missing_runs(todo, spark.read.schema(schema).parquet(f"{root}/{folder}"))
    todo = cut_lineage(todo)
    n_batches = -(-todo.select("sample", "cluster").distinct().count() // rankings_per_batch)
    if n_batches:
        job = Prerank(ranking, sets, params)
        for batch in range(n_batches):
            # All clusters of a sample go together, as they share a summary.
            runs = todo.where(F.pmod(F.xxhash64("sample"), F.lit(n_batches)) == batch)
            if not runs.isEmpty():
                _enrich_batch(job, runs, root)
    if not files.exists(spark, f"{root}/results"):
        return spark.createDataFrame([], RESULTS_SCHEMA).select(*RESULT_COLUMNS)
    return _read_results(spark, root)


def prerank_any_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full enrichment with library members matched regardless of case."""
    return Prerank(ranked_lists(spark, tables_dir), gmt.any_case(libraries(spark, tables_dir))).results()


def enrich_heatmap(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clustered heatmap cells of freshly computed enrichment.

    Writes ``results/`` and ``summaries/`` under ``out_dir`` (a scratch folder by
    default).  Groups too small to cluster give no rows.
    """
    root = (out_dir or scratch_path(spark, "enrich_heatmap")).rstrip("/")
    written = _written_results(prerank(spark, tables_dir), root)
    files.write_summaries(written, f"{root}/summaries")
    return clustering.heatmap_table(matrix.display_cells(matrix.result_cells(written)))


def noise_driven_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each significant term rests on genes that only tie-breaking
    noise has ranked: such genes in its leading edge and in its matched set."""
    e = enrichment(spark, tables_dir)
    noise = F.filter("positions", lambda p, i: F.abs(F.get("scores", i)) <= DEFAULT_EPS)
    rows = (e.statistics().where("pval < 0.05").withColumn("noise", noise)
            .withColumn("n_lead_noise", F.size(F.array_intersect("lead", "noise"))))
    return e.named(rows).select(
        *RUN_KEY, "term", "es", "pval", "lead_size", "set_size", "n_lead_noise",
        F.size("noise").alias("n_set_noise"), (F.col("n_lead_noise") / F.col("lead_size")).alias("lead_noise_share"))


def refine_pvalues(spark: SparkSession, tables_dir: str, n_perm: int = 1000) -> DataFrame:
    """Finer p-values of the significant terms, from ``n_perm`` permutations.

    A hundred permutations often leave a p of exactly 0.  Only sets with p < 0.05 are
    scored again; the first hundred permutations are the same as before.
    """
    e = enrichment(spark, tables_dir)
    chosen = staged(e.statistics().where("pval < 0.05").select(*SET_IDS, "pval"), "significant-sets")
    refined = e.again(chosen, n_perm).refined().select(
        *SET_IDS, "es", "n_same_sign", "n_extreme", F.col("nes").alias("refined_nes"))
    rows = refined.join(chosen, SET_IDS)
    return e.named(rows).select(*RUN_KEY, "term", "es", "pval", "n_same_sign", "n_extreme",
                                (F.col("n_extreme") / F.col("n_same_sign")).alias("refined_pval"), "refined_nes")


def reload_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's enrichment before and after the newest load of reloaded workbooks.

    Both versions of a sample are two rankings of one enrichment.  Samples
    without a reloaded workbook are left out before anything is ranked.
    """
    rows = read_table(spark, tables_dir, "de_sheets").where(F.col("sheet") == sheets.DE_SHEET)
    reloaded = (sheets.sheet_loads(rows).groupBy("file_path").agg(F.count("*").alias("loads"))
                .where("loads > 1").select("file_path"))
    newest = cut_lineage(sheets.current_loads(rows).join(reloaded, "file_path").select("file_path", "batch_id"))
    samples = newest.select(sample_from_path("file_path").alias("sample")).distinct()
    touched = rows.withColumn("sample", sample_from_path("file_path")).join(samples, "sample", "left_semi").drop("sample")
    before = touched.join(newest, ["file_path", "batch_id"], "left_anti")

    def ranked(version: str, loads: DataFrame) -> DataFrame:
        return sheet_lists(sheets.current_rows(loads, keep_copies=True)).withColumn("version", F.lit(version))

    both = ranked("old", before).union(ranked("new", touched))
    results = Prerank(both, libraries(spark, tables_dir), key=("version", "sample", "cluster")).results()

    def of(version: str, column: str):
        return F.max(F.when(F.col("version") == version, F.col(column))).alias(f"{version}_{column}")

    compared = results.groupBy(*RUN_KEY, "term").agg(
        *[of(version, column) for column in ("nes", "pval") for version in ("old", "new")])
    was, now = (F.coalesce(F.col(f"{v}_pval") < 0.05, F.lit(False)) for v in ("old", "new"))
    return compared.withColumn("change", F.when(was & now, "kept").when(now, "gained").when(was, "lost").otherwise("none"))


# Result SQL (DuckDB, raw tables registered as views under their names)
# stating what the jobs above return; the tests compare each job with it.

#: Parsed library sets (appended to a WITH clause).
_GMT_CTES = r"""
gmt AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT library, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f,
           row_number() OVER (PARTITION BY library, line_no) AS rn
    FROM gmt_lines) WHERE rn = 1
),
gmt_fields AS (
  SELECT library, line_no, unnest(f[3:]) AS gene, generate_subscripts(f[3:], 1) AS i FROM gmt
),
gmt_first AS (
  SELECT library, line_no, gene, min(i) AS i FROM gmt_fields WHERE gene <> ''
  GROUP BY library, line_no, gene
),
parsed AS (
  SELECT g.library, g.line_no, g.f[1] AS term, coalesce(g.f[2], '') AS description,
         list(m.gene ORDER BY m.i) AS genes
  FROM gmt g JOIN gmt_first m USING (library, line_no)
  GROUP BY g.library, g.line_no, g.f[1], coalesce(g.f[2], '')
),
sets AS (
  SELECT * EXCLUDE (rn, line_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY library, term ORDER BY line_no DESC) AS rn
    FROM parsed) WHERE rn = 1
),
members AS (
  SELECT library, term, unnest(genes) AS gene, generate_subscripts(genes, 1)::INT AS idx,
         len(genes)::INT AS n_members
  FROM sets
)"""

READ_GMT_SQL = "WITH" + _GMT_CTES + """
SELECT library, term, description, genes FROM sets"""

GMT_MEMBERS_SQL = "WITH" + _GMT_CTES + """
SELECT library, term, gene, idx, n_members FROM members"""

VALIDATE_GMT_SQL = "WITH" + _GMT_CTES + """,
line_stats AS (
  SELECT g.library, count(*) AS n_lines,
         count(*) FILTER (WHERE p.line_no IS NULL) AS n_skipped
  FROM gmt g LEFT JOIN parsed p USING (library, line_no) GROUP BY g.library
),
repeats AS (
  SELECT library, count(*) FILTER (WHERE n > 1) AS n_repeated
  FROM (SELECT library, term, count(*) AS n FROM parsed GROUP BY library, term)
  GROUP BY library
),
set_stats AS (
  SELECT library, count(*) AS n_sets, min(len(genes))::INT AS min_size,
         max(len(genes))::INT AS max_size
  FROM sets GROUP BY library
)
SELECT l.library, l.n_lines, coalesce(s.n_sets, 0) AS n_sets, l.n_skipped,
       coalesce(r.n_repeated, 0) AS n_repeated, s.min_size, s.max_size
FROM line_stats l LEFT JOIN set_stats s USING (library) LEFT JOIN repeats r USING (library)"""

TERM_KEY_SQL = "WITH" + _GMT_CTES + r"""
SELECT library, term,
       substr(regexp_replace(term, '[^\p{L}\p{N}_\-]', '_', 'g'), 1, 100) AS term_key,
       CASE WHEN length(term) <= 100 THEN term
            ELSE substr(term, 1, 91) || '_' || substr(md5(term), 1, 8) END AS term_key_hashed
FROM sets"""

#: Rankings and their matched sets (appended to the ingestion SQL's WITH clause).
_MATCH_CTES = ",\n" + _GMT_CTES + """,
hits AS (
  SELECT r.sample, r.cluster, m.library, m.term, r.gene, r.pos, r.score, r.n_genes,
         count(*) OVER (PARTITION BY r.sample, r.cluster, m.library, m.term)::INT AS set_size
  FROM ranked r JOIN members m ON m.gene = r.gene
),
tested AS (SELECT * FROM hits WHERE set_size BETWEEN 15 AND 500),
walk AS (
  SELECT *, row_number() OVER w AS j,
         sum(abs(score)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         sum(abs(score)) OVER (PARTITION BY sample, cluster, library, term) AS total
  FROM tested
  WINDOW w AS (PARTITION BY sample, cluster, library, term ORDER BY pos)
),
walk_hl AS (
  SELECT *,
         CASE WHEN total > 0 AND n_genes > set_size
              THEN c / total - (pos - j) / (n_genes - set_size) END AS hi,
         CASE WHEN total > 0 AND n_genes > set_size
              THEN (c - abs(score)) / total - (pos - j) / (n_genes - set_size) END AS lo
  FROM walk
),
extremes AS (
  SELECT sample, cluster, library, term, any_value(set_size) AS set_size,
         any_value(n_genes) AS n_genes, max(hi) AS mx, min(lo) AS mn
  FROM walk_hl GROUP BY sample, cluster, library, term
),
es AS (
  SELECT e.sample, e.cluster, e.library, e.term, e.set_size, e.n_genes,
         CASE WHEN e.mx >= -e.mn THEN e.mx ELSE e.mn END AS es,
         CASE WHEN e.mx >= -e.mn
              THEN min(w.pos) FILTER (WHERE w.hi = e.mx)
              ELSE min(w.pos) FILTER (WHERE w.lo = e.mn) END AS peak_pos
  FROM extremes e JOIN walk_hl w USING (sample, cluster, library, term)
  GROUP BY e.sample, e.cluster, e.library, e.term, e.set_size, e.n_genes, e.mx, e.mn
),
edge AS (
  SELECT e.sample, e.cluster, e.library, e.term, e.set_size, e.n_genes, e.es, e.peak_pos,
         CASE WHEN e.es >= 0 THEN list(w.gene ORDER BY w.pos) FILTER (WHERE w.pos <= e.peak_pos)
              ELSE list(w.gene ORDER BY w.pos DESC) FILTER (WHERE w.pos >= e.peak_pos)
         END AS lead_genes
  FROM es e JOIN walk_hl w USING (sample, cluster, library, term)
  GROUP BY e.sample, e.cluster, e.library, e.term, e.set_size, e.n_genes, e.es, e.peak_pos
)"""

RUN_GRID_SQL = ingest.CURRENT_ROWS_SQL + ",\n" + _GMT_CTES + """
SELECT DISTINCT r.sample, r.cluster, s.library
FROM (SELECT DISTINCT sample, cluster FROM ranked) r, (SELECT DISTINCT library FROM sets) s"""

MATCH_SETS_SQL = ingest.CURRENT_ROWS_SQL + _MATCH_CTES + """
SELECT sample, cluster, library, term, gene, pos, score, n_genes, set_size FROM hits"""

FILTER_SET_SIZE_SQL = ingest.CURRENT_ROWS_SQL + _MATCH_CTES + """
SELECT sample, cluster, library, term, gene, pos, score, n_genes, set_size FROM tested"""

SET_FILTER_COUNTS_SQL = ingest.CURRENT_ROWS_SQL + _MATCH_CTES + """,
grid AS (
  SELECT r.sample, r.cluster, s.library
  FROM (SELECT DISTINCT sample, cluster FROM ranked) r, (SELECT DISTINCT library FROM sets) s
),
n_sets AS (SELECT library, count(*) AS n_sets FROM sets GROUP BY library),
n_tested AS (
  SELECT sample, cluster, library, count(DISTINCT term) AS n_tested
  FROM tested GROUP BY sample, cluster, library
)
SELECT g.sample, g.cluster, g.library, s.n_sets, coalesce(t.n_tested, 0) AS n_tested,
       s.n_sets - coalesce(t.n_tested, 0) AS n_dropped
FROM grid g JOIN n_sets s USING (library)
LEFT JOIN n_tested t USING (sample, cluster, library)"""

UNMATCHED_MEMBERS_SQL = ingest.CURRENT_ROWS_SQL + ",\n" + _GMT_CTES + """,
ranked_genes AS (SELECT DISTINCT gene FROM ranked),
per_gene AS (
  SELECT library, gene, count(DISTINCT term) AS n_terms FROM members GROUP BY library, gene
)
SELECT p.library, p.gene, p.n_terms,
       EXISTS (SELECT 1 FROM ranked_genes r WHERE r.gene = upper(p.gene)) AS matches_ignoring_case
FROM per_gene p WHERE p.gene NOT IN (SELECT gene FROM ranked_genes)"""

RUNNING_SCORE_SQL = ingest.CURRENT_ROWS_SQL + _MATCH_CTES + """
SELECT sample, cluster, library, term, gene, pos, j::INT AS j, hi, lo FROM walk_hl"""

ENRICHMENT_SCORE_SQL = ingest.CURRENT_ROWS_SQL + _MATCH_CTES + """
SELECT sample, cluster, library, term, es,
       CASE WHEN es IS NOT NULL THEN peak_pos END AS peak_pos, set_size, n_genes
FROM es"""

LEADING_EDGE_SQL = ingest.CURRENT_ROWS_SQL + _MATCH_CTES + """
SELECT sample, cluster, library, term,
       CASE WHEN es IS NOT NULL THEN lead_genes END AS lead_genes,
       CASE WHEN es IS NOT NULL THEN len(lead_genes)::INT END AS lead_size, set_size,
       CASE WHEN es >= 0 THEN peak_pos / n_genes
            WHEN es < 0 THEN (n_genes - peak_pos + 2) / n_genes END AS gene_frac
FROM edge"""
