"""Enrichment results kept current from a stream of workbook loads.

Each micro-batch first brings the long DE table up to date (``de_loads``).  Of the
samples whose workbooks it touched, those whose current rows differ from what
their results were made of are enriched again; the others are left alone.  A sample's new
results go to a folder of their own, and a note that names the folder and a
fingerprint of the rows puts them in force.  So a sample's results change
as a whole, and a stop at any point loses and repeats nothing: what was written
without a note is passed over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichspark.functions.paths import sample_from_path
from enrichspark.operators.prerank import RESULT_COLUMNS, Prerank, PrerankParams
from enrichspark.operators.ranking import sheet_lists
from enrichspark.session import cut_lineage
from enrichspark.sources.de_sheets import DE_SHEET
from enrichspark.sources.files import exists
from enrichspark.streaming import de_loads

RESULTS_SCHEMA = ("sample string, cluster int, library string, term string, es double, nes double, pval double, "
                  "fdr double, fwer double, lead_size int, set_size int, gene_frac double, lead_genes array<string>, report_rank int")
#: One note per sample and change; the newest counts.
NOTES_SCHEMA = "sample string, fingerprint decimal(38,0), n_rows bigint, stream_batch bigint, version string"


def _notes(spark: SparkSession, root: str) -> DataFrame:
    """The newest note of every sample."""
    if not exists(spark, f"{root}/notes"):
        return spark.createDataFrame([], NOTES_SCHEMA)
    newest = Window.partitionBy("sample").orderBy(F.desc("stream_batch"), F.desc("version"))
    notes = spark.read.schema(NOTES_SCHEMA).parquet(f"{root}/notes")
    return notes.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")


def _fingerprints(table: DataFrame) -> DataFrame:
    """``sample, fingerprint, n_rows`` of current rows, in whatever order and from whichever load."""
    row = F.xxhash64("file_path", "row_idx", "cluster", "gene", "log2fc", "padj").cast("decimal(38,0)")
    return table.groupBy("sample").agg(F.sum(row).alias("fingerprint"), F.count(F.lit(1)).alias("n_rows"))


def _writer(root: str, sets: DataFrame, params: PrerankParams):
    update_table = de_loads.table_writer(f"{root}/loads")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        update_table(batch, batch_id)
        touched = batch.where(F.col("sheet") == DE_SHEET).select(sample_from_path("file_path").alias("sample")).distinct()
        touched = cut_lineage(touched)
        table = de_loads.maintained_de_table(spark, f"{root}/loads").join(touched, "sample", "left_semi")
        # A sample may have lost all its rows; it then has a count of 0.
        now = touched.join(_fingerprints(table), "sample", "left").fillna(0, ["n_rows"])
        known = _notes(spark, root).select("sample", F.col("fingerprint").alias("_was"), F.col("n_rows").alias("_n"))
        changed = now.join(known, "sample", "left").where(
            F.col("_n").isNull() | (F.col("_n") != F.col("n_rows")) | ~F.col("_was").eqNullSafe(F.col("fingerprint")))
        changed = cut_lineage(changed.drop("_was", "_n"))
        if changed.isEmpty():
            return
        version = uuid.uuid4().hex
        rows = de_loads.maintained_sheets(spark, f"{root}/loads").join(changed.select("sample"), "sample", "left_semi")
        enriched = Prerank(sheet_lists(rows, params.seed, params.eps), sets, params)
        enriched.results().write.parquet(f"{root}/results/version={version}")
        notes = changed.withColumn("stream_batch", F.lit(batch_id).cast("bigint")).withColumn("version", F.lit(version))
        notes.coalesce(1).write.mode("append").parquet(f"{root}/notes")
    return write


def enrichment_stream(spark: SparkSession, source: str, root: str, sets: DataFrame, params: PrerankParams | None = None,
                      max_files_per_trigger: int | None = None, file_filter: str | None = None):
    """Start the stream over the DE-sheet row files in ``source`` (only names
    matching ``file_filter`` when given) against the library ``sets``; returns the
    running query.  ``root`` holds its checkpoint, the DE table and the results."""
    rows = de_loads.sheet_rows(spark, source, max_files_per_trigger, file_filter)
    return (
        rows.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(_writer(root, sets, params or PrerankParams()))
        .trigger(availableNow=True)
        .start()
    )


def maintained_results(spark: SparkSession, root: str) -> DataFrame:
    """The current enrichment results of every sample that the stream has seen."""
    if not exists(spark, f"{root}/results"):
        return spark.createDataFrame([], RESULTS_SCHEMA)
    results = spark.read.schema(RESULTS_SCHEMA + ", version string").parquet(f"{root}/results")
    return results.join(_notes(spark, root).select("sample", "version"), ["sample", "version"], "left_semi").select(*RESULT_COLUMNS)
