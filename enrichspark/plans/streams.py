"""Streaming jobs, run to completion over the tables present now.

Each call starts a fresh stream with its own checkpoint under the session's
checkpoint root, consumes every input file available, and returns the table
the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichspark.session import cut_lineage, read_table, scratch_path, stream_source
from enrichspark.sources.gmt import read_gmt
from enrichspark.streaming import de_loads, enrichment, run_status, whole_loads

#: Columns of the maintained DE table, as the batch ingestion job gives them.
DE_COLUMNS = ["sample", "file_path", "batch_id", "row_idx", "cluster", "feature_name",
              "gene", "log2fc", "padj"]


def stream_de_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long DE table maintained by the workbook-load stream."""
    root = scratch_path(spark, "stream_de_loads")
    source, file_filter = stream_source(spark, tables_dir, "de_sheets")
    query = de_loads.de_loads_stream(spark, source, root, file_filter=file_filter)
    query.awaitTermination()
    return de_loads.maintained_de_table(spark, root).select(*DE_COLUMNS)


def stream_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run status and timing maintained by the log-line stream."""
    root = scratch_path(spark, "stream_run_status")
    source, file_filter = stream_source(spark, tables_dir, "run_logs")
    query = run_status.run_status_stream(spark, source, root, file_filter=file_filter)
    query.awaitTermination()
    return run_status.maintained_run_status(spark, root)


def stream_de_loads_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long DE table of complete loads, from rows and end notices that arrive in any order."""
    root = scratch_path(spark, "stream_de_loads_order")
    rows, rows_filter = stream_source(spark, tables_dir, "de_sheets")
    ends, ends_filter = stream_source(spark, tables_dir, "de_load_ends")
    whole_loads.whole_loads_stream(spark, rows, ends, root, rows_filter=rows_filter, ends_filter=ends_filter).awaitTermination()
    return whole_loads.shown_de_table(spark, root).select(*DE_COLUMNS)


def stream_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment results kept current while workbook loads stream in."""
    root = scratch_path(spark, "stream_enrichment")
    source, file_filter = stream_source(spark, tables_dir, "de_sheets")
    sets = cut_lineage(read_gmt(read_table(spark, tables_dir, "gmt_lines")))
    enrichment.enrichment_stream(spark, source, root, sets, file_filter=file_filter).awaitTermination()
    return enrichment.maintained_results(spark, root)
