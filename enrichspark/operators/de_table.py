"""Wide DE sheets to the long, cleaned (gene, cluster) table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.functions.genes import normalize_gene
from enrichspark.sources.de_sheets import CLUSTERS, current_rows, fc_col, p_col


def unpivot_clusters(wide: DataFrame, clusters=CLUSTERS) -> DataFrame:
    """One row per sheet row and present cluster, values unchanged.

    ``wide`` carries ``present_c`` flags (see ``current_rows``): a cluster is
    present in a load when some row has a value in either of its columns.
    One ``inline`` projection does the unpivot, with no shuffle.
    """
    entries = [
        F.struct(
            F.lit(c).cast("int").alias("cluster"),
            F.col(fc_col(c)).alias("log2fc"),
            F.col(p_col(c)).alias("padj"),
            F.col(f"present_{c}").alias("present"),
        )
        for c in clusters
    ]
    return (
        wide.select("sample", "file_path", "batch_id", "row_idx", "feature_name",
                    F.inline(F.array(*entries)))
        .filter(F.col("present"))
        .drop("present")
    )


def incomplete_reason(df: DataFrame) -> F.Column:
    """Why a (row, cluster) cannot be ranked, or null when it can."""
    return (
        F.when(F.col("feature_name").isNull(), F.lit("null name"))
        .when(F.col("log2fc").isNull() | F.isnan("log2fc"), F.lit("missing fold change"))
        .when(F.col("padj").isNull() | F.isnan("padj"), F.lit("missing p"))
        .when(normalize_gene("feature_name") == F.lit(""), F.lit("blank name"))
    )


def has_values(log2fc: str, padj: str) -> F.Column:
    """Whether neither the fold change nor the p is missing (null or NaN)."""
    return F.col(log2fc).isNotNull() & ~F.isnan(log2fc) & F.col(padj).isNotNull() & ~F.isnan(padj)


def drop_incomplete(long: DataFrame) -> DataFrame:
    """Drop a row for one cluster only when its name, fold change or p is
    missing (null or NaN).  No significance filter: p = 1, fold change 0 and
    +-inf stay."""
    return long.filter(F.col("feature_name").isNotNull() & has_values("log2fc", "padj"))


def long_de_rows(de_sheets: DataFrame) -> DataFrame:
    """Current rows unpivoted, before any cleaning."""
    return unpivot_clusters(current_rows(de_sheets, keep_load_columns=True))


def clean_de_table(long: DataFrame) -> DataFrame:
    """Complete rows with the normalised gene; names blank after
    normalisation are dropped.  Repeated genes stay (ranking resolves them)."""
    return (
        drop_incomplete(long)
        .withColumn("gene", normalize_gene("feature_name"))
        .filter(F.col("gene") != F.lit(""))
        .select("sample", "file_path", "batch_id", "row_idx", "cluster",
                "feature_name", "gene", "log2fc", "padj")
    )


def quarantined_rows(long: DataFrame) -> DataFrame:
    """The rows ``clean_de_table`` drops, each with its reason."""
    return (
        long.withColumn("reason", incomplete_reason(long))
        .filter(F.col("reason").isNotNull())
    )


def load_de_table(de_sheets: DataFrame) -> DataFrame:
    """Current DE sheet of every workbook as one long, cleaned table."""
    return clean_de_table(long_de_rows(de_sheets))
