"""Jobs over what earlier enrichment runs left behind: reports, ranking
files and run logs, plus the display chain behind the clustered heatmap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichspark.operators import clustering, matrix, run_logs
from enrichspark.operators import reports as report_ops
from enrichspark.operators.prerank import Prerank
from enrichspark.session import read_table, scratch_path
from enrichspark.sources import files
from enrichspark.sources import reports as report_src
from enrichspark.sources.gmt import read_gmt as parse_gmt

RERUN_KEY = ("file_path", "sample", "cluster")


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed stored report rows tagged with their run."""
    return report_src.read_reports(read_table(spark, tables_dir, "report_rows"))


def combine_reports(spark: SparkSession, tables_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """All stored report rows of every sample and library stacked into one
    summary table (duplicates kept), also written as one summary file per
    sample and library under ``out_dir`` (a scratch folder by default)."""
    stacked = read_reports(spark, tables_dir)
    files.write_summaries(stacked, out_dir or scratch_path(spark, "summaries"))
    return stacked


def read_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the stored reports as per-library summary files, then reads
    them back, skipping files that lack the required columns."""
    root = scratch_path(spark, "summaries")
    files.write_summaries(read_reports(spark, tables_dir), root)
    return files.read_summaries(spark, root)


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sample, library, term, cluster, nes, pval`` of every stored row."""
    return matrix.result_cells(read_reports(spark, tables_dir))


def significant_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cells of terms with p < 0.05 in some cluster."""
    return matrix.significant_terms(cells(spark, tables_dir))


def nullify_infinite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell with infinite or NaN scores and p-values made null."""
    return matrix.nullify_infinite(cells(spark, tables_dir))


def _complete(all_cells: DataFrame) -> DataFrame:
    filtered = matrix.nullify_infinite(matrix.significant_terms(all_cells))
    return matrix.complete_terms(filtered, matrix.clusters_present(all_cells))


def complete_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Significant terms with a finite score in every present cluster."""
    return _complete(cells(spark, tables_dir))


def clusterable_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete cells of groups with at least two terms and two clusters."""
    return matrix.clusterable_groups(_complete(cells(spark, tables_dir)))


def display_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.display_cells(cells(spark, tables_dir))


def nes_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term x cluster matrix of normalised scores; repeated cells fail."""
    return matrix.pivot_matrix(cells(spark, tables_dir), "nes")


def pvalue_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term x cluster matrix of nominal p-values; repeated cells fail."""
    return matrix.pivot_matrix(cells(spark, tables_dir), "pval")


def significance_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'*' for every cell with p < 0.05."""
    return matrix.star_cells(cells(spark, tables_dir))


def correlation_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 - Pearson r between the display profiles of terms and clusters."""
    return clustering.correlation_distance(display_cells(spark, tables_dir))


def average_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-linkage merges of terms and clusters per sample and library."""
    return clustering.average_linkage(display_cells(spark, tables_dir))


def leaf_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dendrogram position of every displayed term and cluster."""
    return clustering.leaf_order(display_cells(spark, tables_dir))


def heatmap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plot-ready clustered heatmap cells of the stored reports."""
    return clustering.heatmap_table(display_cells(spark, tables_dir))


def driver_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes recurring in leading edges of significant cells."""
    return report_ops.driver_genes(read_reports(spark, tables_dir))


def recurrent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many samples enrich each term up or down."""
    return report_ops.recurrent_terms(read_reports(spark, tables_dir))


def read_rnk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ranking files as ranked gene lists."""
    return report_src.read_rnk(read_table(spark, tables_dir, "rnk_lines"))


def _stored_rankings_job(spark: SparkSession, tables_dir: str) -> Prerank:
    ranking = read_rnk(spark, tables_dir).filter(F.col("sample").isNotNull())
    sets = parse_gmt(read_table(spark, tables_dir, "gmt_lines"))
    runs = ranking.select(*RERUN_KEY, "library").distinct()
    return Prerank(ranking.drop("library"), sets, key=RERUN_KEY, runs=runs)


def rerun_stored_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment of every stored ranking file against the library named by
    its folder, when that library is known."""
    return _stored_rankings_job(spark, tables_dir).results()


def report_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports against scores recomputed from their folder's ranking.

    Only observed scores are compared, so nothing is permuted.
    """
    job = _stored_rankings_job(spark, tables_dir)
    rnk_files = read_table(spark, tables_dir, "rnk_lines").select("file_path").distinct()
    return report_ops.report_parity(
        read_reports(spark, tables_dir), job.named(job.observed()), rnk_files)


def run_log_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, scoring time and status of every run log."""
    return run_logs.run_log_timings(read_table(spark, tables_dir, "run_logs"))


def run_log_set_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes ranked and sets read, removed and kept, per run log."""
    return run_logs.run_log_set_counts(read_table(spark, tables_dir, "run_logs"))


# Result SQL (DuckDB, raw tables registered as views under their names)
# stating what the jobs above return; the tests compare each job with it.

_RUN_FOLDER_SQL = "'/([^/]*)/gsea_cluster([0-9]+)_([^/]+)/[^/]*$'"

#: Typed stored report rows and their cells.
_REPORT_CTES = f"""
WITH rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, row_no) AS rn FROM report_rows)
  WHERE rn = 1
),
reports AS (
  SELECT file_path,
         CASE WHEN regexp_matches(file_path, {_RUN_FOLDER_SQL})
              THEN regexp_extract(file_path, {_RUN_FOLDER_SQL}, 1) END AS sample,
         CASE WHEN regexp_matches(file_path, {_RUN_FOLDER_SQL})
              THEN regexp_extract(file_path, {_RUN_FOLDER_SQL}, 2)::INT END AS cluster,
         CASE WHEN regexp_matches(file_path, {_RUN_FOLDER_SQL})
              THEN regexp_extract(file_path, {_RUN_FOLDER_SQL}, 3) END AS library,
         term, es, nes, nom_pval AS pval, fdr_qval AS fdr, fwer_pval AS fwer,
         TRY_CAST(split_part(tag_pct, '/', 1) AS INT) AS lead_size,
         TRY_CAST(split_part(tag_pct, '/', 2) AS INT) AS set_size,
         TRY_CAST(regexp_extract(gene_pct, '^\\s*([^%]*?)\\s*%?\\s*$', 1) AS DOUBLE) / 100.0
           AS gene_frac,
         string_split(lead_genes, ';') AS lead_genes, row_no::INT AS report_rank
  FROM rows
),
cells AS (SELECT sample, library, term, cluster, nes, pval FROM reports),
passing AS (
  SELECT DISTINCT sample, library, term FROM cells WHERE NOT isnan(pval) AND pval < 0.05
),
significant AS (SELECT c.* FROM cells c SEMI JOIN passing USING (sample, library, term)),
finite AS (
  SELECT sample, library, term, cluster,
         CASE WHEN NOT isnan(nes) AND NOT isinf(nes) THEN nes END AS nes,
         CASE WHEN NOT isnan(pval) AND NOT isinf(pval) THEN pval END AS pval
  FROM significant
),
present AS (
  SELECT sample, library, count(DISTINCT cluster) AS n_clusters FROM cells
  GROUP BY sample, library
),
complete_keys AS (
  SELECT f.sample, f.library, f.term
  FROM finite f JOIN present p USING (sample, library)
  GROUP BY f.sample, f.library, f.term, p.n_clusters
  HAVING count(DISTINCT f.cluster) FILTER (WHERE f.nes IS NOT NULL) = p.n_clusters
),
complete AS (SELECT f.* FROM finite f SEMI JOIN complete_keys USING (sample, library, term)),
clusterable AS (
  SELECT c.* FROM complete c SEMI JOIN (
    SELECT sample, library FROM complete GROUP BY sample, library
    HAVING count(DISTINCT term) >= 2 AND count(DISTINCT cluster) >= 2) g
  USING (sample, library)
)"""

READ_REPORTS_SQL = _REPORT_CTES + """
SELECT * FROM reports"""

SIGNIFICANT_TERMS_SQL = _REPORT_CTES + """
SELECT * FROM significant"""

NULLIFY_INFINITE_SQL = _REPORT_CTES + """
SELECT sample, library, term, cluster,
       CASE WHEN NOT isnan(nes) AND NOT isinf(nes) THEN nes END AS nes,
       CASE WHEN NOT isnan(pval) AND NOT isinf(pval) THEN pval END AS pval
FROM cells"""

COMPLETE_TERMS_SQL = _REPORT_CTES + """
SELECT * FROM complete"""

CLUSTERABLE_GROUPS_SQL = _REPORT_CTES + """
SELECT * FROM clusterable"""

SIGNIFICANCE_STAR_SQL = _REPORT_CTES + """
SELECT sample, library, term, cluster,
       CASE WHEN NOT isnan(pval) AND pval < 0.05 THEN '*' ELSE '' END AS star
FROM cells"""


def _matrix_sql(value: str) -> str:
    cols = ",\n       ".join(
        f"max({value}) FILTER (WHERE cluster = {c}) AS cluster_{c}" for c in (1, 2, 3, 4))
    return _REPORT_CTES + f"""
SELECT sample, library, term,
       {cols}
FROM cells GROUP BY sample, library, term"""


NES_MATRIX_SQL = _matrix_sql("nes")
PVALUE_MATRIX_SQL = _matrix_sql("pval")

DRIVER_GENES_SQL = _REPORT_CTES + """,
edges AS (
  SELECT DISTINCT sample, library, term, cluster, unnest(lead_genes) AS gene
  FROM reports WHERE NOT isnan(pval) AND pval < 0.05
)
SELECT sample, library, gene, count(DISTINCT term) AS n_terms,
       count(DISTINCT cluster) AS n_clusters
FROM edges WHERE gene IS NOT NULL AND gene <> ''
GROUP BY sample, library, gene"""

RECURRENT_TERMS_SQL = _REPORT_CTES + """,
per_sample AS (
  SELECT library, term, sample,
         bool_or(NOT isnan(pval) AND pval < 0.05 AND NOT isnan(nes) AND nes > 0) AS up,
         bool_or(NOT isnan(pval) AND pval < 0.05 AND NOT isnan(nes) AND nes < 0) AS down
  FROM reports GROUP BY library, term, sample
)
SELECT library, term, count(*) AS n_samples,
       count(*) FILTER (WHERE coalesce(up, false)) AS n_up,
       count(*) FILTER (WHERE coalesce(down, false)) AS n_down
FROM per_sample GROUP BY library, term"""

_LOG_CTES = r"""
WITH parsed AS (
  SELECT file_path, line_no,
         regexp_extract(regexp_replace(line, '\r$', ''),
           '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) run(\S+) \[([A-Za-z]+)\] (.*)$',
           ['day', 'ms', 'run_id', 'level', 'message']) AS m
  FROM run_logs
),
lines AS (
  SELECT file_path, line_no,
         CASE WHEN m.day <> '' THEN strptime(m.day || '.' || m.ms, '%Y-%m-%d %H:%M:%S.%g') END
           AS stamp,
         nullif(m.run_id, '') AS run_id, upper(nullif(m.level, '')) AS level,
         CASE WHEN m.day <> '' THEN m.message END AS message
  FROM parsed
),
facts AS (
  SELECT file_path,
         arg_min(run_id, line_no) FILTER (WHERE stamp IS NOT NULL) AS run_id,
         min(stamp) FILTER (WHERE stamp IS NOT NULL AND line_no = first_no) AS started_at,
         min(stamp) FILTER (WHERE starts_with(message, 'scoring with')) AS scoring_at,
         min(stamp) FILTER (WHERE starts_with(message, 'run finished')) AS finished_at,
         min(stamp) FILTER (WHERE level = 'ERROR') AS error_at,
         coalesce(bool_or(starts_with(message, 'run finished')), false) AS finished,
         coalesce(bool_or(level = 'ERROR'), false) AS aborted
  FROM (SELECT *, min(line_no) FILTER (WHERE stamp IS NOT NULL)
                    OVER (PARTITION BY file_path) AS first_no FROM lines)
  GROUP BY file_path
),
folders AS (
  SELECT DISTINCT file_path,
         regexp_extract(file_path, '/([^/]*)/gsea_cluster([0-9]+)_([^/]+)/[^/]*$', 1) AS sample,
         TRY_CAST(regexp_extract(file_path, '/([^/]*)/gsea_cluster([0-9]+)_([^/]+)/[^/]*$', 2)
                  AS INT) AS cluster,
         regexp_extract(file_path, '/([^/]*)/gsea_cluster([0-9]+)_([^/]+)/[^/]*$', 3) AS library
  FROM run_logs
)"""

RUN_LOG_TIMINGS_SQL = _LOG_CTES + """
SELECT f.file_path, f.run_id, d.sample, d.cluster, d.library, f.started_at,
       (epoch_us(CASE WHEN finished THEN finished_at WHEN aborted THEN error_at END)
        - epoch_us(scoring_at)) / 1e6 AS scoring_seconds,
       CASE WHEN finished THEN 'finished' WHEN aborted THEN 'aborted'
            ELSE 'incomplete' END AS status
FROM facts f JOIN folders d USING (file_path)"""

RUN_LOG_SET_COUNTS_SQL = _LOG_CTES + r"""
SELECT d.file_path, d.sample, d.cluster, d.library,
       max(TRY_CAST(regexp_extract(message, '^ranking read: (\d+) genes', 1) AS BIGINT))
         FILTER (WHERE regexp_matches(message, '^ranking read: (\d+) genes')) AS n_genes,
       max(TRY_CAST(regexp_extract(message, '^library .* read: (\d+) sets', 1) AS BIGINT))
         FILTER (WHERE regexp_matches(message, '^library .* read: (\d+) sets')) AS n_sets,
       max(TRY_CAST(regexp_extract(message, '^size bounds \d+\.\.\d+ remove (\d+) sets', 1)
                    AS BIGINT))
         FILTER (WHERE regexp_matches(message, '^size bounds \d+\.\.\d+ remove (\d+) sets'))
         AS n_removed,
       max(TRY_CAST(regexp_extract(message, '^(\d+) sets kept for testing', 1) AS BIGINT))
         FILTER (WHERE regexp_matches(message, '^(\d+) sets kept for testing')) AS n_kept
FROM folders d LEFT JOIN lines l USING (file_path)
GROUP BY d.file_path, d.sample, d.cluster, d.library"""
