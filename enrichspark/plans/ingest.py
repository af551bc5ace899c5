"""Ingestion and ranking jobs over the DE sheet loads."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichspark.functions import genes as gene_fns
from enrichspark.functions import scores as score_fns
from enrichspark.operators import de_table
from enrichspark.operators import ranking as rk
from enrichspark.sources import de_sheets as sheets
from enrichspark.sources import files
from enrichspark.session import cut_lineage, read_table, scratch_path

RANKING_COLUMNS = ["sample", "cluster", "gene", "score", "pos", "n_genes"]


def _de(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "de_sheets")


def current_de_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current DE sheet of every workbook as one long, cleaned table."""
    return de_table.load_de_table(_de(spark, tables_dir))


def load_de_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current DE sheet of every workbook as one long, cleaned table:
    ``sample, file_path, batch_id, row_idx, cluster, feature_name, gene,
    log2fc, padj``.

    Writes it to ``de_table`` under ``out_dir`` (a scratch folder by default),
    partitioned by sample, and the dropped rows with their ``reason`` to
    ``quarantine``.
    """
    out_dir = out_dir or scratch_path(spark, "de-load")
    long = de_table.long_de_rows(_de(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = de_table.clean_de_table(long)
        files.write_de_table(clean, f"{out_dir}/de_table")
        files.write_de_table(de_table.quarantined_rows(long), f"{out_dir}/quarantine")
    finally:
        long.unpersist()
    return spark.read.schema(clean.schema).parquet(f"{out_dir}/de_table").select(clean.columns)


def read_de_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named DE sheet of each workbook's current version, wide and raw."""
    return sheets.read_de_workbooks(_de(spark, tables_dir))


def sample_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample id (the holding folder's name) of every workbook path."""
    return sheets.workbook_samples(_de(spark, tables_dir)).select("file_path", "sample")


def unpivot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current sheet row and present cluster, values raw."""
    return de_table.long_de_rows(_de(spark, tables_dir)).select(
        "sample", "file_path", "row_idx", "cluster", "feature_name", "log2fc", "padj")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivoted rows minus those missing a name, fold change or p."""
    long = de_table.long_de_rows(_de(spark, tables_dir))
    return de_table.drop_incomplete(long).select(
        "sample", "file_path", "row_idx", "cluster", "feature_name", "log2fc", "padj")


def normalize_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw gene name (all loads and sheets) with its normalised form."""
    names = _de(spark, tables_dir).select("feature_name").filter(
        F.col("feature_name").isNotNull()).distinct()
    return names.withColumn("gene", gene_fns.normalize_gene("feature_name"))


def gene_name_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows whose name is missing, blank or changed by normalisation."""
    rows = sheets.current_rows(_de(spark, tables_dir))
    gene = gene_fns.normalize_gene("feature_name")
    issue = (
        F.when(F.col("feature_name").isNull(), F.lit("null"))
        .when(gene == F.lit(""), F.lit("blank"))
        .when(gene != F.col("feature_name"), F.lit("changed"))
    )
    return (
        rows.select("sample", "file_path", "row_idx", "feature_name",
                    gene.alias("gene"), issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def duplicate_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of a gene repeated within a sample and cluster, with counts."""
    return rk.duplicate_genes(current_de_table(spark, tables_dir))


def clip_pvalue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with p floored at 1e-300."""
    long = de_table.drop_incomplete(de_table.long_de_rows(_de(spark, tables_dir)))
    return long.select("file_path", "row_idx", "cluster", "padj",
                       score_fns.clip_pvalue("padj").alias("padj_clipped"))


def signed_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``-log10(floored p) * sign(log2fc)`` of every cleaned row."""
    de = current_de_table(spark, tables_dir)
    return de.select("file_path", "row_idx", "cluster", "gene",
                     score_fns.signed_score("log2fc", "padj").alias("score0"))


def jitter_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed scores plus the gene-fixed tie-breaking noise."""
    de = current_de_table(spark, tables_dir)
    return de.select(
        "file_path", "row_idx", "cluster", "gene",
        (score_fns.signed_score("log2fc", "padj") + score_fns.jitter_noise("gene"))
        .alias("score"),
    )


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    de = current_de_table(spark, tables_dir)
    return rk.with_jitter(rk.with_signed_score(de))


def dedupe_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One kept row per sample, cluster and gene."""
    return rk.dedupe_genes(_scored(spark, tables_dir)).select(
        "sample", "cluster", "gene", "file_path", "row_idx", "score")


def rankings(spark: SparkSession, tables_dir: str, keep_source: bool = False) -> DataFrame:
    """Ranked gene lists of every sample and cluster, from the current sheets."""
    return rk.build_rankings(current_de_table(spark, tables_dir), keep_source=keep_source)


def rank_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of each ranking's genes by score, descending."""
    return rankings(spark, tables_dir).select(*RANKING_COLUMNS)


def ranked_lists(spark: SparkSession, tables_dir: str, **noise) -> DataFrame:
    """One row per sample and cluster with its ranked ``genes`` and their ``scores``.
    ``noise`` may set the ``seed`` and ``eps`` of the tie-breaking noise."""
    return rk.sheet_lists(sheets.current_rows(_de(spark, tables_dir), keep_copies=True), **noise)


def ranked_genes(spark: SparkSession, tables_dir: str, **noise) -> DataFrame:
    """The same rankings, a row for each gene."""
    return rk.gene_rows(ranked_lists(spark, tables_dir, **noise))


def build_rankings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ranking job: current sheets to one ranked list per sample and
    cluster, also written as ranking files under ``out_dir`` (a scratch folder
    by default)."""
    ranking = cut_lineage(ranked_genes(spark, tables_dir))
    files.write_rnk(ranking, out_dir or scratch_path(spark, "rankings"))
    return ranking


def top_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best-ranked genes of every ranking."""
    return rk.top_genes(ranked_genes(spark, tables_dir))


def ranking_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal-up, signal-down, noise-only and floored gene counts per ranking."""
    return rk.ranking_profile(rankings(spark, tables_dir, keep_source=True))


def stale_reloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads made after an earlier load of the same sheet that carries a
    newer file version (late, stale reloads)."""
    de = _de(spark, tables_dir)
    loads = de.groupBy("batch_id").agg(
        F.first("file_path").alias("file_path"), F.first("sheet").alias("sheet"),
        F.max("loaded_at").alias("loaded_at"), F.max("modified_at").alias("modified_at"),
        F.countDistinct("row_idx").alias("n_rows"),
    )
    earlier = Window.partitionBy("file_path", "sheet").orderBy("loaded_at", "batch_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (
        loads.withColumn("newest_prior_modified_at", F.max("modified_at").over(earlier))
        .filter(F.col("newest_prior_modified_at") > F.col("modified_at"))
        .select("file_path", "sheet", "batch_id", "loaded_at", "modified_at",
                "newest_prior_modified_at", "n_rows")
    )


def validate_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook: has the DE sheet, current rows, clusters present, rows
    without a name and the number of loads of the DE sheet."""
    de = _de(spark, tables_dir)
    paths = sheets.workbook_samples(de)
    named = de.filter(F.col("sheet") == F.lit(sheets.DE_SHEET))
    n_loads = named.groupBy("file_path").agg(F.countDistinct("batch_id").alias("n_loads"))
    current = sheets.current_rows(de, keep_load_columns=True)
    n_clusters = sum(F.col(f"present_{c}").cast("int") for c in sheets.CLUSTERS)
    stats = current.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first(n_clusters).cast("int").alias("n_clusters"),
        F.count_if(F.col("feature_name").isNull()).alias("n_null_names"),
    )
    return (
        paths.join(n_loads, "file_path", "left").join(stats, "file_path", "left")
        .select(
            "file_path", "sample",
            F.col("n_loads").isNotNull().alias("has_sheet"),
            "n_rows", "n_clusters", "n_null_names", "n_loads",
        )
    )


# Result SQL (DuckDB, raw tables registered as views under their names)
# stating what the jobs above return; the tests compare each job with it.

_EDGE_SPACE_SQL = r"'^[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]+$'"
_GENE_SQL = f"upper(regexp_replace(feature_name, {_EDGE_SPACE_SQL}, '', 'g'))"
_SAMPLE_SQL = """CASE WHEN starts_with(file_path, 'file://')
    THEN url_decode(replace(regexp_extract(file_path, '([^/]*)/[^/]*$', 1), '+', '%2B'))
    ELSE regexp_extract(file_path, '([^/]*)/[^/]*$', 1) END"""

#: The current rows of every workbook and the clusters each current load carries.
CURRENT_ROWS_SQL = f"""
WITH loads AS (
  SELECT file_path, batch_id, max(modified_at) AS modified_at,
         bool_or(cluster_1_log2_fold_change IS NOT NULL OR cluster_1_adjusted_p_value IS NOT NULL) AS present_1,
         bool_or(cluster_2_log2_fold_change IS NOT NULL OR cluster_2_adjusted_p_value IS NOT NULL) AS present_2,
         bool_or(cluster_3_log2_fold_change IS NOT NULL OR cluster_3_adjusted_p_value IS NOT NULL) AS present_3,
         bool_or(cluster_4_log2_fold_change IS NOT NULL OR cluster_4_adjusted_p_value IS NOT NULL) AS present_4
  FROM de_sheets WHERE sheet = 'differential_expression sel col'
  GROUP BY file_path, batch_id
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path
                                 ORDER BY modified_at DESC, batch_id DESC) AS rn
    FROM loads) WHERE rn = 1
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.*, b.present_1, b.present_2, b.present_3, b.present_4,
           {_SAMPLE_SQL} AS sample,
           row_number() OVER (PARTITION BY d.batch_id, d.row_idx) AS rn
    FROM de_sheets d JOIN best b USING (file_path, batch_id)
    WHERE d.sheet = 'differential_expression sel col') WHERE rn = 1
),
unpivoted AS (
  SELECT sample, file_path, batch_id, row_idx, 1 AS cluster, feature_name,
         cluster_1_log2_fold_change AS log2fc, cluster_1_adjusted_p_value AS padj FROM cur WHERE present_1
  UNION ALL
  SELECT sample, file_path, batch_id, row_idx, 2, feature_name,
         cluster_2_log2_fold_change, cluster_2_adjusted_p_value FROM cur WHERE present_2
  UNION ALL
  SELECT sample, file_path, batch_id, row_idx, 3, feature_name,
         cluster_3_log2_fold_change, cluster_3_adjusted_p_value FROM cur WHERE present_3
  UNION ALL
  SELECT sample, file_path, batch_id, row_idx, 4, feature_name,
         cluster_4_log2_fold_change, cluster_4_adjusted_p_value FROM cur WHERE present_4
),
complete AS (
  SELECT * FROM unpivoted
  WHERE feature_name IS NOT NULL AND log2fc IS NOT NULL AND NOT isnan(log2fc)
    AND padj IS NOT NULL AND NOT isnan(padj)
),
long AS (
  SELECT sample, file_path, batch_id, row_idx, cluster, feature_name,
         {_GENE_SQL} AS gene, log2fc, padj
  FROM complete WHERE {_GENE_SQL} <> ''
),
scored AS (
  SELECT *, -log10(CASE WHEN padj < 1e-300 THEN 1e-300 ELSE padj END) * sign(log2fc) + 0.0
              AS score0
  FROM long
),
jittered AS (
  SELECT *, score0 + (2.0 * (('0x' || substr(md5('42|' || gene), 1, 13))::BIGINT
                             / 4503599627370496.0) - 1.0) * 1e-6 AS score
  FROM scored
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sample, cluster, gene
                                 ORDER BY abs(score) DESC, score DESC, file_path, row_idx) AS rn
    FROM jittered) WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample, cluster ORDER BY score DESC, gene)::INT AS pos,
         count(*) OVER (PARTITION BY sample, cluster) AS n_genes
  FROM deduped
)
"""

READ_DE_WORKBOOKS_SQL = CURRENT_ROWS_SQL + """
SELECT sample, file_path, batch_id, row_idx, feature_name,
       cluster_1_log2_fold_change, cluster_2_log2_fold_change, cluster_3_log2_fold_change,
       cluster_4_log2_fold_change, cluster_1_adjusted_p_value, cluster_2_adjusted_p_value,
       cluster_3_adjusted_p_value, cluster_4_adjusted_p_value
FROM cur"""

SAMPLE_FROM_PATH_SQL = f"""
SELECT DISTINCT file_path, {_SAMPLE_SQL} AS sample FROM de_sheets"""

UNPIVOT_CLUSTERS_SQL = CURRENT_ROWS_SQL + """
SELECT sample, file_path, row_idx, cluster, feature_name, log2fc, padj FROM unpivoted"""

DROP_INCOMPLETE_SQL = CURRENT_ROWS_SQL + """
SELECT sample, file_path, row_idx, cluster, feature_name, log2fc, padj FROM complete"""

LOAD_DE_TABLE_SQL = CURRENT_ROWS_SQL + """
SELECT sample, file_path, batch_id, row_idx, cluster, feature_name, gene, log2fc, padj
FROM long"""

NORMALIZE_GENE_SQL = f"""
SELECT DISTINCT feature_name, {_GENE_SQL} AS gene
FROM de_sheets WHERE feature_name IS NOT NULL"""

GENE_NAME_REPORT_SQL = CURRENT_ROWS_SQL + f"""
SELECT sample, file_path, row_idx, feature_name, {_GENE_SQL} AS gene,
       CASE WHEN feature_name IS NULL THEN 'null'
            WHEN {_GENE_SQL} = '' THEN 'blank' ELSE 'changed' END AS issue
FROM cur
WHERE feature_name IS NULL OR {_GENE_SQL} = '' OR {_GENE_SQL} <> feature_name"""

DUPLICATE_GENES_SQL = CURRENT_ROWS_SQL + """,
counted AS (
  SELECT *, count(*) OVER (PARTITION BY sample, cluster, gene) AS n_rows FROM long
)
SELECT sample, cluster, gene, file_path, row_idx, log2fc, padj, n_rows,
       count(DISTINCT gene) OVER (PARTITION BY sample, cluster) AS n_repeated
FROM counted WHERE n_rows > 1"""

CLIP_PVALUE_SQL = CURRENT_ROWS_SQL + """
SELECT file_path, row_idx, cluster, padj,
       CASE WHEN padj < 1e-300 THEN 1e-300 ELSE padj END AS padj_clipped
FROM complete"""

SIGNED_SCORE_SQL = CURRENT_ROWS_SQL + """
SELECT file_path, row_idx, cluster, gene, score0 FROM scored"""

JITTER_SCORE_SQL = CURRENT_ROWS_SQL + """
SELECT file_path, row_idx, cluster, gene, score FROM jittered"""

DEDUPE_GENES_SQL = CURRENT_ROWS_SQL + """
SELECT sample, cluster, gene, file_path, row_idx, score FROM deduped"""

BUILD_RANKINGS_SQL = CURRENT_ROWS_SQL + """
SELECT sample, cluster, gene, score, pos, n_genes FROM ranked"""

TOP_GENES_SQL = CURRENT_ROWS_SQL + """
SELECT sample, cluster, gene, score, pos, n_genes FROM ranked WHERE pos <= 20"""

RANKING_PROFILE_SQL = CURRENT_ROWS_SQL + """
SELECT sample, cluster, count(*) AS n_genes,
       count(*) FILTER (WHERE score > 1e-6) AS n_up,
       count(*) FILTER (WHERE abs(score) <= 1e-6) AS n_noise,
       count(*) FILTER (WHERE score < -1e-6) AS n_down,
       count(*) FILTER (WHERE padj < 1e-300) AS n_floored
FROM ranked GROUP BY sample, cluster"""

STALE_RELOADS_SQL = """
WITH loads AS (
  SELECT batch_id, any_value(file_path) AS file_path, any_value(sheet) AS sheet,
         max(loaded_at) AS loaded_at, max(modified_at) AS modified_at,
         count(DISTINCT row_idx) AS n_rows
  FROM de_sheets GROUP BY batch_id
),
prior AS (
  SELECT *, max(modified_at) OVER (PARTITION BY file_path, sheet ORDER BY loaded_at, batch_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS newest_prior_modified_at
  FROM loads
)
SELECT file_path, sheet, batch_id, loaded_at, modified_at, newest_prior_modified_at, n_rows
FROM prior WHERE newest_prior_modified_at > modified_at"""

VALIDATE_WORKBOOKS_SQL = CURRENT_ROWS_SQL + f""",
paths AS (SELECT DISTINCT file_path, {_SAMPLE_SQL} AS sample FROM de_sheets),
n_loads AS (
  SELECT file_path, count(DISTINCT batch_id) AS n_loads FROM de_sheets
  WHERE sheet = 'differential_expression sel col' GROUP BY file_path
),
stats AS (
  SELECT file_path, count(*) AS n_rows,
         any_value(present_1::INT + present_2::INT + present_3::INT + present_4::INT)::INT
           AS n_clusters,
         count(*) FILTER (WHERE feature_name IS NULL) AS n_null_names
  FROM cur GROUP BY file_path
)
SELECT p.file_path, p.sample, n.n_loads IS NOT NULL AS has_sheet, s.n_rows, s.n_clusters,
       s.n_null_names, n.n_loads
FROM paths p LEFT JOIN n_loads n USING (file_path) LEFT JOIN stats s USING (file_path)"""
