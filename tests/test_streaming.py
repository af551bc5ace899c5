"""Streams stopped and restarted part-way give the batch jobs' tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from enrichspark.operators.de_table import load_de_table
from enrichspark.operators.run_logs import run_log_timings
from enrichspark.streaming import de_loads, enrichment, run_status, whole_loads
from tests.support import canonical_rows


def split_table(src: str, parts: int, seed: int) -> list:
    """The table's rows shuffled and cut into ``parts`` Arrow tables."""
    table = pq.read_table(src)
    order = table.to_pandas().sample(frac=1.0, random_state=seed).index.to_numpy()
    shuffled = table.take(order)
    size = -(-shuffled.num_rows // parts)
    return [shuffled.slice(i * size, size) for i in range(parts)]


def run_in_two_goes(spark, chunks, start, read_back):
    incoming = tempfile.mkdtemp(prefix="incoming-")
    root = tempfile.mkdtemp(prefix="state-")
    half = len(chunks) // 2
    for i, chunk in enumerate(chunks[:half]):
        pq.write_table(chunk, os.path.join(incoming, f"part-{i}.parquet"))
    start(incoming, root).awaitTermination()
    for i, chunk in enumerate(chunks[half:], start=half):
        pq.write_table(chunk, os.path.join(incoming, f"part-{i}.parquet"))
    start(incoming, root).awaitTermination()
    # A third start finds nothing new and changes nothing.
    start(incoming, root).awaitTermination()
    return read_back(root)


def test_de_loads_stream_equals_batch(spark, sf0001):
    src = os.path.join(sf0001, "de_sheets.parquet")
    chunks = split_table(src, 6, seed=1)
    got = run_in_two_goes(
        spark, chunks,
        lambda inc, root: de_loads.de_loads_stream(spark, inc, root, max_files_per_trigger=1),
        lambda root: de_loads.maintained_de_table(spark, root))
    want = load_de_table(spark.read.parquet(src))
    cols = want.columns
    assert canonical_rows(got.select(*cols).collect()) == canonical_rows(want.collect())


def test_run_status_stream_equals_batch(spark, sf001):
    src = os.path.join(sf001, "run_logs.parquet")
    chunks = split_table(src, 4, seed=2)
    got = run_in_two_goes(
        spark, chunks,
        lambda inc, root: run_status.run_status_stream(spark, inc, root,
                                                       max_files_per_trigger=1),
        lambda root: run_status.maintained_run_status(spark, root))
    want = run_log_timings(spark.read.parquet(src))
    cols = want.columns
    assert canonical_rows(got.select(*cols).collect()) == canonical_rows(want.collect())


def test_whole_loads_are_shown_at_once(spark, sf0001):
    """Rows and notices arrive in shuffled pieces; after each go the table holds
    the complete loads of what has arrived, and nothing else."""
    chunks = [split_table(os.path.join(sf0001, f"{name}.parquet"), 3, seed=4) for name in ("de_sheets", "de_load_ends")]
    folders, root = [tempfile.mkdtemp(prefix="incoming-") for _ in chunks], tempfile.mkdtemp(prefix="state-")
    sizes = []
    for go in range(3):
        for folder, parts in zip(folders, chunks):
            pq.write_table(parts[go], os.path.join(folder, f"part-{go}.parquet"))
        whole_loads.whole_loads_stream(spark, *folders, root, max_files_per_trigger=1).awaitTermination()
        rows, ends = (spark.read.parquet(folder) for folder in folders)
        held = rows.groupBy("batch_id").agg(F.countDistinct("row_idx").alias("held"))
        whole = held.join(ends.select("batch_id", "n_rows").distinct(), "batch_id").where("held >= n_rows")
        want = load_de_table(rows.join(whole, "batch_id", "left_semi"))
        got = whole_loads.shown_de_table(spark, root).select(*want.columns)
        assert canonical_rows(got.collect()) == canonical_rows(want.collect())
        sizes.append(got.count())
    assert 0 < sizes[-1] < load_de_table(rows).count()


def test_streams_without_rows(spark):
    root = tempfile.mkdtemp(prefix="state-")
    assert de_loads.maintained_de_table(spark, root).count() == 0
    assert whole_loads.shown_de_table(spark, root).count() == 0
    assert enrichment.maintained_results(spark, root).count() == 0


def test_reloads_leave_storage_level(spark, sf0001):
    """Made-up reloads of the same workbooks, every third one stale."""
    sheets = spark.read.parquet(os.path.join(sf0001, "de_sheets.parquet")).where("batch_id is not null")
    few = sheets.join(sheets.select("file_path").distinct().orderBy("file_path").limit(3), "file_path", "left_semi").cache()
    root, seen, files = tempfile.mkdtemp(prefix="state-"), None, []
    write = de_loads.table_writer(root)
    for i in range(9):
        days = -400 if i % 3 == 2 else i
        load = few.withColumn("batch_id", F.col("batch_id") + 1_000_000 * i).withColumn(
            "modified_at", F.col("modified_at") + F.expr(f"interval {days} days")).select(*de_loads.DE_COLUMNS)
        write(load, i)
        seen = load if seen is None else seen.union(load)
        files.append(sum(len(names) for _, _, names in os.walk(root)))
    want = load_de_table(seen)
    got = de_loads.maintained_de_table(spark, root)
    assert canonical_rows(got.select(*want.columns).collect()) == canonical_rows(want.collect())
    assert max(files[3:]) <= max(files[1:3])
    # Another job goes on from there and leaves alone what it did not write.
    before = {os.path.join(d, n) for d, _, names in os.walk(root) for n in names}
    de_loads.table_writer(root)(load, 9)
    assert before <= {os.path.join(d, n) for d, _, names in os.walk(root) for n in names}
    assert canonical_rows(de_loads.maintained_de_table(spark, root).select(*want.columns).collect()) == canonical_rows(want.collect())
