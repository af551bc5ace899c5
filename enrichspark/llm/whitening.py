"""Whitening of embeddings: directions without correlation and of equal spread.

Equal vectors are gathered first.  The covariance is a sum of small matrix
products, one for each task, over the distinct vectors, each weighing one or as
often as it occurs.  Each distinct vector is whitened once and joined back to
the rows that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.llm.tables import staged

#: A vector held by more than one row in this many is joined by broadcast, so
#: that its rows need not meet in one task.  There are fewer such vectors than this.
OFTEN = 1_000


class Fit(NamedTuple):
    """What a corpus says about whitening its vectors."""

    n: int  #: total weight
    sums: np.ndarray  #: of each dimension, as int64
    axes: np.ndarray  #: unit eigenvectors of the covariance, one column each
    spread: np.ndarray  #: their eigenvalues, falling
    total: float  #: variance over all directions


def whole_vectors(rows: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id``, ``x`` (whole numbers, ``floor(scale * entry)``) and two keys
    of ``x``, for rows whose entries are all finite numbers."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(column, lambda c: F.floor(c.cast("double") * scale))
    return (rows.where(F.col(column).isNotNull()).where(finite).select("vec_id", x.alias("x"))
            .select("vec_id", "x", F.xxhash64("x").alias("key"), F.xxhash64(F.lit(1), "x").alias("key2")))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The vectors of a batch as rows of integers."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def fit(distinct: DataFrame, size: int, components: int) -> Fit:
    """Sums, covariance and its strongest directions over ``x``, each weighing ``weight``.

    The driver receives one number for each pair of dimensions.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(size, np.int64), 0
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            found, n = found + weight @ _matrix(batch, size), n + int(weight.sum())
        yield pa.RecordBatch.from_pydict({"i": np.arange(size, dtype=np.int32), "n": np.full(size, n), "s": found})

    rows = sorted(distinct.mapInArrow(sums, "i int, n bigint, s bigint").groupBy("i").agg(F.sum("n"), F.sum("s")).collect())
    n, totals = rows[0][1], np.array([r[2] for r in rows], np.int64)
    mean = totals / max(n, 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch, size) - mean
            found += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "v": found[i, j]})

    covariance = np.zeros((size, size))
    for i, j, v in distinct.mapInArrow(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        covariance[i, j] = covariance[j, i] = v / max(n, 1)
    values, vectors = np.linalg.eigh(covariance)
    values = np.where(values > 1e-12 * max(values.sum(), 0), values, 0)  # what rounding leaves of a flat direction
    return Fit(n, totals, vectors[:, ::-1][:, :components], values[::-1][:components], float(np.trace(covariance)))


def whitened_vectors(distinct: DataFrame, found: Fit) -> DataFrame:
    """Every distinct vector's ``deviation`` and ``whitened`` values, with its keys, ``times`` and ``weight``."""
    flat = found.spread == 0
    scaled = found.axes / np.sqrt(np.where(flat, 1, found.spread))
    mean, size, width = found.sums / max(found.n, 1), len(found.sums), len(found.spread)
    kept = ["key", "key2", "times", "weight"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, size)
            apart = found.n * x - found.sums
            too_long = (apart.astype(np.float64) ** 2).sum(1) >= 2.0 ** 63
            new = (x - mean) @ scaled
            values = pa.array(new.ravel(), mask=np.tile(flat, len(x)))
            ends = pa.array(np.arange(0, len(x) * width + 1, width, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array((apart * apart).sum(1), mask=too_long),
                 pa.ListArray.from_arrays(ends, values)], [*kept, "deviation", "whitened"])

    return distinct.mapInArrow(project, "key bigint, key2 bigint, times bigint, weight bigint, deviation bigint, whitened array<double>")


def identity_error(whitened: DataFrame, n: int, components: int) -> float | None:
    """How far the covariance of ``whitened`` is from the identity, at most."""
    weight, entries = F.col("weight"), [F.get("whitened", F.lit(i)) for i in range(components)]
    means = whitened.agg(*[F.sum(weight * e) / n for e in entries]).first()
    apart = [e - m for e, m in zip(entries, means)]
    errors = [F.abs(F.sum(weight * a * b) / n - (1.0 if a is b else 0.0)) for i, a in enumerate(apart) for b in apart[i:]]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0]


def whiten(rows: DataFrame, components: int = 4, scale: int = 256, column: str = "embedding", by_count: bool = False) -> DataFrame:
    """Whiten the vectors in ``column`` along their ``components`` strongest directions.

    Entries count as whole numbers, ``floor(scale * entry)``.  Rows without a
    vector, or with a null, infinite or NaN entry, are left out, and so are vectors of
    another length than most distinct ones have.  ``by_count`` weighs each distinct
    vector as often as it occurs instead of once.

    Returns one row per vector and component: ``vec_id``, ``component`` (from 1),
    ``n`` (total weight), ``deviation`` (the squared distance of n times the vector from the
    sum of all; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error``.  Directions without any spread have no
    whitened value.  Repeated rows are returned as they came.
    """
    vectors = whole_vectors(rows, column, scale)
    distinct = staged(vectors.groupBy("x", "key", "key2").agg(F.count("*").alias("times"))
                      .withColumn("weight", F.col("times") if by_count else F.lit(1).cast("bigint")), "distinct-vectors")
    sizes = distinct.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if most is None:
        return rows.sparkSession.createDataFrame([], schema)
    distinct = distinct.where(F.size("x") == most["size"])
    found = fit(distinct, most["size"], components)
    whitened = staged(whitened_vectors(distinct, found), "whitened-vectors")
    error = identity_error(whitened, found.n, int((found.spread > 0).sum())) if found.spread[0] > 0 else None

    total = whitened.agg(F.sum("times")).first()[0]
    often = F.col("times") * OFTEN > total
    ids = staged(vectors.select("vec_id", "key", "key2"), "vector-keys")
    key, values = ["key", "key2"], ["deviation", "whitened"]
    common = ids.join(F.broadcast(whitened.where(often)), key, "left")
    joined = (common.where("times is not null").select("vec_id", *values)
              .union(common.where("times is null").select("vec_id", *key).join(whitened.where(~often), key).select("vec_id", *values)))
    shares = F.array(*[F.lit(float(v / found.total) if found.total else None).cast("double") for v in found.spread])
    return (joined.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
