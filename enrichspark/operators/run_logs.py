"""Status, timing and set counts of enrichment runs from their log lines.

A stamped line reads ``YYYY-MM-DD hh:mm:ss,mmm run<id> [LEVEL] message``
(UTC); traceback lines carry no stamp.  Each log file is one run, and its
folder names the sample, cluster and library.

Every per-log figure is an idempotent aggregate (min, max, bool_or) over
the lines, so a line delivered twice changes nothing and a late line
updates its run whenever it arrives.  The same aggregate therefore serves
the batch job and the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.functions.paths import run_folder_parts

_STAMPED = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) run(\S+) \[([A-Za-z]+)\] (.*)$"

TIMING_COLUMNS = ["file_path", "run_id", "sample", "cluster", "library", "started_at",
                  "scoring_seconds", "status"]
COUNT_COLUMNS = ["file_path", "sample", "cluster", "library", "n_genes", "n_sets",
                 "n_removed", "n_kept"]


def parse_lines(run_logs: DataFrame) -> DataFrame:
    """``file_path, line_no, stamp, run_id, level, message`` per line; the
    stamp fields are null on unstamped lines."""
    line = F.regexp_replace("line", r"\r\z", "")
    stamped = F.regexp_like(line, F.lit(_STAMPED))
    text = F.concat(F.regexp_extract(line, _STAMPED, 1), F.lit("."),
                    F.regexp_extract(line, _STAMPED, 2), F.lit("Z"))  # logs are in UTC
    return run_logs.select(
        "file_path", "line_no",
        F.when(stamped, F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss.SSSX")).alias("stamp"),
        F.when(stamped, F.regexp_extract(line, _STAMPED, 3)).alias("run_id"),
        F.when(stamped, F.upper(F.regexp_extract(line, _STAMPED, 4))).alias("level"),
        F.when(stamped, F.regexp_extract(line, _STAMPED, 5)).alias("message"),
    )


def log_facts(lines: DataFrame) -> DataFrame:
    """Per log: the idempotent facts its status and timing derive from."""
    msg = F.col("message")
    stamp = F.col("stamp")
    return lines.groupBy("file_path").agg(
        F.min(F.when(stamp.isNotNull(), F.struct("line_no", "run_id", "stamp"))).alias("first"),
        F.min(F.when(msg.startswith("scoring with"), stamp)).alias("scoring_at"),
        F.min(F.when(msg.startswith("run finished"), stamp)).alias("finished_at"),
        F.min(F.when(F.col("level") == "ERROR", stamp)).alias("error_at"),
        F.bool_or(msg.startswith("run finished")).alias("finished"),
        F.bool_or(F.col("level") == "ERROR").alias("aborted"),
    )


def timings_from_facts(facts: DataFrame) -> DataFrame:
    """Run id, start, scoring time and status of each log."""
    sample, cluster, library = run_folder_parts("file_path")
    finished = F.coalesce(F.col("finished"), F.lit(False))
    aborted = F.coalesce(F.col("aborted"), F.lit(False))
    status = (F.when(finished, F.lit("finished"))
              .when(aborted, F.lit("aborted")).otherwise(F.lit("incomplete")))
    end = F.when(finished, F.col("finished_at")).when(aborted, F.col("error_at"))
    seconds = (F.unix_micros(end) - F.unix_micros(F.col("scoring_at"))) / F.lit(1e6)
    return facts.select(
        "file_path", F.col("first.run_id").alias("run_id"),
        sample.alias("sample"), cluster.alias("cluster"), library.alias("library"),
        F.col("first.stamp").alias("started_at"),
        seconds.cast("double").alias("scoring_seconds"), status.alias("status"),
    )


def run_log_timings(run_logs: DataFrame) -> DataFrame:
    """One row per log: run id, start, scoring seconds and status
    ('finished', 'aborted' or 'incomplete')."""
    return timings_from_facts(log_facts(parse_lines(run_logs)))


def _count(message: F.Column, pattern: str) -> F.Column:
    value = F.regexp_extract(message, pattern, 1)
    return F.max(F.when(F.regexp_like(message, F.lit(pattern)), value.cast("bigint")))


def run_log_set_counts(run_logs: DataFrame) -> DataFrame:
    """One row per log: genes ranked, sets read, sets removed by the size
    bounds and sets kept; null when the line is absent."""
    sample, cluster, library = run_folder_parts("file_path")
    msg = F.col("message")
    counts = parse_lines(run_logs).groupBy("file_path").agg(
        _count(msg, r"^ranking read: (\d+) genes").alias("n_genes"),
        _count(msg, r"^library .* read: (\d+) sets").alias("n_sets"),
        _count(msg, r"^size bounds \d+\.\.\d+ remove (\d+) sets").alias("n_removed"),
        _count(msg, r"^(\d+) sets kept for testing").alias("n_kept"),
    )
    return counts.select("file_path", sample.alias("sample"), cluster.alias("cluster"),
                         library.alias("library"), "n_genes", "n_sets", "n_removed", "n_kept")
