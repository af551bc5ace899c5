"""Session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC timestamps and adaptive execution, which
#: re-plans joins from runtime sizes, coalesces small shuffle partitions and
#: splits skewed ones.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Hash joins need no sort when one side is much smaller than the other.
    "spark.sql.join.preferSortMergeJoin": "false",
}


def build_session(master: str | None = None, app: str = "enrichspark",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the job settings applied.

    On a cluster ``master`` stays ``None`` so spark-submit decides; tests pass
    ``local[N]``.  The web UI is off: jobs are batch and report through their
    outputs.
    """
    builder = (SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # Local mode runs every task inside the driver JVM.
            builder = builder.config("spark.driver.memory", "16g")
    conf = dict(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir``.  When that is unset, a local
    session gets a private folder under the system temporary directory, once;
    on a cluster, whose machines would each write to their own disk, it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        import tempfile
        root = tempfile.mkdtemp(prefix="enrichspark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one job's files."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so later stages survive lost executors.

    The rows are cached while a reliable checkpoint writes them to the
    shared checkpoint folder, so they are computed once; afterwards a lost
    executor costs a re-read, not a recomputation of whatever produced them
    (the permutations, say).  The returned DataFrame keeps ``df``'s
    partitioning.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def staged(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and
    read it back: later jobs start from files that outlive any executor.

    Compressed columns take a small part of the space of a checkpoint.  Tasks that
    write or read a file hold up to some thousand of its rows at once, so rows of
    megabytes need a bound on ``rows_per_file``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table (a Parquet file or folder) under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming one input table.

    A file stream source watches a folder.  A table stored as a folder of
    Parquet files is watched as is; a table stored as a single file is
    watched through its parent folder, filtered to that file name.
    """
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(hpath):
        return path, None
    return tables_dir, f"{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def ship_by_value(module) -> None:
    """Serialise a task-side helper module's functions by value.

    Python workers on a cluster need not have this package installed: the
    helpers used inside grouped tasks travel with the task closures.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
