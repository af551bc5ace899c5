"""A table in hash buckets that a stream replaces one version at a time.

Rows lie under ``<root>/rows/<version>/bucket=<n>``.  A manifest under
``<root>/manifests`` names the version in force of every bucket; the newest
one counts.  A change writes new versions of the buckets it touches and then a
manifest, a single file, which puts them in force together.  Whatever a stopped
job wrote without a manifest is passed over.

A version that was replaced is deleted once another change has followed, so that
readers can finish.  A store deletes only what it wrote itself; versions left
by an earlier job stay, and no reader looks at them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _listed(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in any store that Spark reads; none if there is no such folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return [str(f.getPath().toString()) for f in found or []]


def _manifest(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """The number of the newest manifest (-1 for none) and the version of each bucket."""
    files = _listed(spark, f"{root}/manifests/*/part-*")
    if not files:
        return -1, {}
    newest = max(files, key=lambda f: f.split("/")[-2])
    # One row per bucket, whatever the size of the table.
    versions = {r.bucket: r.version for r in spark.read.parquet(newest).collect()}
    return int(newest.split("/")[-2].split("-")[0]), versions


class BucketStore:
    """The table of rows with ``schema`` under ``root``, in ``buckets`` buckets by the hash of ``key``."""

    def __init__(self, root: str, schema: str, key: str, buckets: int = 256):
        self.root, self.schema, self.key, self.buckets = root, schema, key, buckets
        self._live: dict[str, set[int]] = {}  # buckets in force of the versions written here
        self._replaced: list[str] = []  # folders to delete after the next change

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """The rows in force, of some buckets or of all."""
        _, versions = _manifest(spark, self.root)
        paths = [f"{self.root}/rows/{version}/bucket={b}" for b, version in versions.items() if buckets is None or b in buckets]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, buckets: list[int]) -> None:
        """Put ``rows`` in the place of everything in ``buckets``."""
        spark, version = rows.sparkSession, uuid.uuid4().hex
        number, versions = _manifest(spark, self.root)
        folder = f"{self.root}/rows/{version}"
        rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        written = {int(path.rsplit("=", 1)[1]) for path in _listed(spark, f"{folder}/bucket=*")}
        now = {b: v for b, v in versions.items() if b not in buckets} | {b: version for b in written}
        manifest = f"{self.root}/manifests/{number + 1:012}-{version}"
        spark.createDataFrame(list(now.items()), "bucket int, version string").coalesce(1).write.parquet(manifest)
        self._forget(spark, {b: versions[b] for b in buckets if b in versions})
        self._live[version] = written
        self._replaced.append(manifest)

    def _forget(self, spark: SparkSession, old: dict[int, str]) -> None:
        """Delete what the change before this one replaced, and note what this one does."""
        context = spark.sparkContext
        for path in self._replaced:
            place = context._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)
        self._replaced = []
        for bucket, version in old.items():
            if version in self._live:
                self._live[version].discard(bucket)
                whole = f"{self.root}/rows/{version}"
                self._replaced.append(f"{whole}/bucket={bucket}" if self._live[version] else whole)
                if not self._live[version]:
                    del self._live[version]
