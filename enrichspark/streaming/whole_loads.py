"""The long DE table from a stream whose loads arrive in pieces.

The rows of a load may be spread over micro-batches, in any order, before or after
the notice that says how many there are.  Rows and notices are stored by a
hash of the load.  Each micro-batch counts again the loads that it touched and that were not
whole before; those that have all their rows now are noted as complete.  Only
complete loads are shown, so a workbook keeps showing its newest complete load until
a newer one is whole.  Repeated rows and notices count once, so storing them
again after a stop is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichspark.operators.de_table import load_de_table
from enrichspark.session import cut_lineage
from enrichspark.sources.files import exists
from enrichspark.streaming.de_loads import DE_SHEETS_SCHEMA, sheet_rows

LOAD_ENDS_SCHEMA = "batch_id bigint, n_rows bigint, ended_at timestamp"
#: Hash buckets of the stored loads; a micro-batch reads only those of its own loads.
BUCKETS = 256


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    schema += ", load_bucket int"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _complete(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, f"{root}/complete", "batch_id bigint").select("batch_id")


def _writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("load_bucket", F.pmod(F.xxhash64("batch_id"), F.lit(BUCKETS)).cast("int")).persist()
        try:
            notice = F.col("n_rows").isNotNull()
            batch.where(~notice).drop("n_rows", "ended_at").write.mode("append").partitionBy("load_bucket").parquet(f"{root}/rows")
            batch.where(notice).select("batch_id", "n_rows", "ended_at", "load_bucket").write.mode("append").partitionBy(
                "load_bucket").parquet(f"{root}/ends")
            loads = cut_lineage(batch.select("batch_id", "load_bucket").distinct().join(_complete(spark, root), "batch_id", "left_anti"))
        finally:
            batch.unpersist()
        buckets = [r.load_bucket for r in loads.select("load_bucket").distinct().collect()]
        if not buckets:
            return

        def own(path: str, schema: str) -> DataFrame:
            return _stored(spark, path, schema).where(F.col("load_bucket").isin(buckets)).join(loads.select("batch_id"), "batch_id", "left_semi")

        held = own(f"{root}/rows", DE_SHEETS_SCHEMA).groupBy("batch_id").agg(F.countDistinct("row_idx").alias("held"))
        sent = own(f"{root}/ends", LOAD_ENDS_SCHEMA).groupBy("batch_id").agg(F.max("n_rows").alias("sent"))
        whole = held.join(sent, "batch_id").where("held >= sent").select("batch_id")
        whole.coalesce(1).write.mode("append").parquet(f"{root}/complete")
    return write


def whole_loads_stream(spark: SparkSession, rows: str, ends: str, root: str, max_files_per_trigger: int | None = None,
                       rows_filter: str | None = None, ends_filter: str | None = None):
    """Start the stream over the files of sheet rows in ``rows`` and of end notices in
    ``ends`` (only names matching the filters when given); returns the running query."""
    reader = spark.readStream.schema(LOAD_ENDS_SCHEMA)
    for option, value in (("maxFilesPerTrigger", max_files_per_trigger), ("pathGlobFilter", ends_filter)):
        if value:
            reader = reader.option(option, value)
    both = sheet_rows(spark, rows, max_files_per_trigger, rows_filter).unionByName(reader.parquet(ends), allowMissingColumns=True)
    return (
        both.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(_writer(root))
        .trigger(availableNow=True)
        .start()
    )


def shown_de_table(spark: SparkSession, root: str) -> DataFrame:
    """The long DE table of the complete loads."""
    rows = _stored(spark, f"{root}/rows", DE_SHEETS_SCHEMA).drop("load_bucket")
    return load_de_table(rows.join(_complete(spark, root).distinct(), "batch_id", "left_semi"))
