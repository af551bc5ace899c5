"""The long DE table kept current from a stream of workbook loads.

Rows of the DE sheet arrive in any order, and the rows of one load may
span micro-batches.  Of every workbook the stream keeps the rows of its current load,
the one with the greatest modified_at, in a table of hash buckets
(``versions``).  A micro-batch reads the buckets of the workbooks it touches, adds its rows,
chooses the current loads anew, with the same logic as the batch job, and
replaces those buckets.  A stale reload that arrives late is dropped at once.  So what is
stored and read grows with the workbooks, not with how often they are reloaded.

Rows equal in batch_id and row_idx are copies and count once, so a micro-batch that
is replayed after a stop changes nothing.  The checkpoint under
``<root>/checkpoint`` records which input files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichspark.operators.de_table import clean_de_table, unpivot_clusters
from enrichspark.sources.de_sheets import DE_SHEET, current_loads, current_rows
from enrichspark.streaming.versions import BucketStore

DE_SHEETS_SCHEMA = (
    "file_path string, sheet string, batch_id bigint, loaded_at timestamp, "
    "modified_at timestamp, row_idx bigint, feature_name string, "
    "cluster_1_log2_fold_change double, cluster_1_adjusted_p_value double, "
    "cluster_2_log2_fold_change double, cluster_2_adjusted_p_value double, "
    "cluster_3_log2_fold_change double, cluster_3_adjusted_p_value double, "
    "cluster_4_log2_fold_change double, cluster_4_adjusted_p_value double"
)
#: The columns of that schema.
DE_COLUMNS = [field.split()[0] for field in DE_SHEETS_SCHEMA.split(", ")]


def _store(root: str) -> BucketStore:
    return BucketStore(root, DE_SHEETS_SCHEMA, "file_path")


def table_writer(root: str):
    """The function of a micro-batch and its id that updates the table under ``root``."""
    store = _store(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("sheet") == F.lit(DE_SHEET)).persist()
        try:
            buckets = [r.bucket for r in rows.select(store.bucket().alias("bucket")).distinct().collect()]
            if not buckets:
                return
            known = store.read(batch.sparkSession, buckets).unionByName(rows.select(*DE_COLUMNS))
            loads = current_loads(known).select(F.col("file_path").alias("_path"), F.col("batch_id").alias("_load"))
            current = known.join(loads, F.col("file_path").eqNullSafe(F.col("_path")) & (F.col("batch_id") == F.col("_load")), "left_semi")
            store.replace(current.dropDuplicates(["batch_id", "row_idx"]), buckets)
        finally:
            rows.unpersist()
    return write


def sheet_rows(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
               file_filter: str | None = None) -> DataFrame:
    """The DE-sheet row files in the folder ``source`` as a stream (only names
    matching ``file_filter`` when given)."""
    reader = spark.readStream.schema(DE_SHEETS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(source)


def de_loads_stream(spark: SparkSession, source: str, root: str,
                    max_files_per_trigger: int | None = None,
                    file_filter: str | None = None):
    """Start the stream over ``sheet_rows``; returns the running query."""
    return (
        sheet_rows(spark, source, max_files_per_trigger, file_filter).writeStream
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(table_writer(root))
        .trigger(availableNow=True)
        .start()
    )


def maintained_de_table(spark: SparkSession, root: str) -> DataFrame:
    """The current long DE table kept by the stream; empty before any row has come."""
    wide = current_rows(_store(root).read(spark), keep_load_columns=True, keep_copies=True)  # the store has none
    return clean_de_table(unpivot_clusters(wide))


def maintained_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The current sheet rows of every workbook kept by the stream, wide."""
    return current_rows(_store(root).read(spark), keep_copies=True)
