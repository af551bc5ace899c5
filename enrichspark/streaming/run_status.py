"""Run status and timing maintained from a stream of shipped log lines.

Lines arrive in shipping order: days late, out of order or twice.  The
stream keeps one aggregate per log file in Spark's state store; every
figure in it is idempotent (min, max, bool_or), so a repeated line changes
nothing and a late line still updates its run.  Each micro-batch's updated
aggregates are written to ``<root>/updates/stream_batch=<id>`` (overwritten
if the batch is replayed after a failure), and the maintained table is the
newest update of every log.  The checkpoint under ``<root>/checkpoint``
records progress, so a stopped job resumes without losing or repeating
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichspark.operators.run_logs import log_facts, parse_lines, timings_from_facts

RUN_LOG_SCHEMA = "file_path string, line_no bigint, line string, shipped_at timestamp"


def _writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/stream_batch={batch_id}")
    return write


def run_status_stream(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None,
                      file_filter: str | None = None):
    """Start the stream over the log-line files in the folder ``source``
    (only names matching ``file_filter`` when given); returns the running
    query.  ``root`` holds its checkpoint and updates."""
    reader = spark.readStream.schema(RUN_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    facts = log_facts(parse_lines(reader.parquet(source)))
    return (
        facts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(_writer(root))
        .trigger(availableNow=True)
        .start()
    )


def maintained_run_status(spark: SparkSession, root: str) -> DataFrame:
    """The current status table: the newest aggregate of every log."""
    updates = spark.read.parquet(f"{root}/updates")
    newest = Window.partitionBy("file_path").orderBy(F.col("stream_batch").desc())
    latest = updates.withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1")
    return timings_from_facts(latest.drop("_rn", "stream_batch"))
