"""Stored enrichment reports, ranking files and run logs left by earlier runs.

Their run (sample, cluster, library) is encoded in the folder name
``.../<sample>/gsea_cluster<c>_<library>/<file>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichspark.functions.paths import run_folder_parts

REPORT_COLUMNS = [
    "file_path", "sample", "cluster", "library", "term", "es", "nes", "pval", "fdr",
    "fwer", "lead_size", "set_size", "gene_frac", "lead_genes", "report_rank",
]

# A number in decimal or exponent notation.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_reports(report_rows: DataFrame) -> DataFrame:
    """Typed report rows tagged with sample, cluster and library.

    ``Tag %`` 'a/b' gives lead_size a and set_size b; ``Gene %`` '1.98%'
    gives gene_frac 0.0198; lead genes split on ';' in order.  Null, NaN and
    +-inf are kept as read.
    """
    sample, cluster, library = run_folder_parts("file_path")
    tag = F.split("tag_pct", "/")
    pct = F.regexp_extract("gene_pct", r"^\s*([^%]*?)\s*%?\s*$", 1)
    return report_rows.dropDuplicates(["file_path", "row_no"]).select(
        "file_path",
        sample.alias("sample"), cluster.alias("cluster"), library.alias("library"),
        "term", "es", "nes",
        F.col("nom_pval").alias("pval"), F.col("fdr_qval").alias("fdr"),
        F.col("fwer_pval").alias("fwer"),
        F.get(tag, 0).try_cast("int").alias("lead_size"),
        F.get(tag, 1).try_cast("int").alias("set_size"),
        (pct.try_cast("double") / F.lit(100.0)).alias("gene_frac"),
        F.split("lead_genes", ";").alias("lead_genes"),
        F.col("row_no").cast("int").alias("report_rank"),
    )


def read_rnk(rnk_lines: DataFrame) -> DataFrame:
    """Stored ranking files as ranked gene lists.

    One trailing carriage return is removed; empty lines and lines whose text
    after the first tab is not a number (a header, say) are skipped; a gene
    repeated in a file keeps its first line.  Positions follow line order.
    """
    sample, cluster, library = run_folder_parts("file_path")
    text = F.regexp_replace("line", r"\r\z", "")
    tab = F.instr(text, "\t")
    gene = F.when(tab > 0, F.substring_index(text, "\t", 1))
    value = F.when(tab > 0, F.regexp_extract(text, r"^[^\t]*\t([\s\S]*)$", 1))
    lines = (
        rnk_lines.dropDuplicates(["file_path", "line_no"])
        .select("file_path", "line_no", gene.alias("gene"), value.alias("value"))
        .filter(F.col("value").isNotNull() & F.regexp_like("value", F.lit(_NUMBER)))
        .withColumn("score", F.col("value").cast("double"))
    )
    first = Window.partitionBy("file_path", "gene").orderBy("line_no")
    kept = lines.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1")
    order = Window.partitionBy("file_path").orderBy("line_no")
    whole = Window.partitionBy("file_path")
    return kept.select(
        "file_path", sample.alias("sample"), cluster.alias("cluster"),
        library.alias("library"), "gene", "score",
        F.row_number().over(order).cast("int").alias("pos"),
        F.count(F.lit(1)).over(whole).alias("n_genes"),
    )
