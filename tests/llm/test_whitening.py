"""Whitened embeddings against a plain computation in NumPy."""

import math

import numpy as np

from enrichspark.llm.whitening import whiten


def expected(rows, components=4, by_count=False):
    """By ``vec_id``: deviation, whitened values; and n and the shares of variance."""
    good = {i: tuple(math.floor(256 * float(c)) for c in v) for i, v in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    times = {x: 1 if not by_count else list(good.values()).count(x) for x in good.values()}
    x, w = np.array(list(times)), np.array(list(times.values()))
    n, sums = int(w.sum()), w @ x
    centred = x - sums / n
    values, axes = np.linalg.eigh((centred * w[:, None]).T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    found = {i: (sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums)), (np.array(v) - sums / n) @ axes / np.sqrt(values))
             for i, v in good.items()}
    return found, n, values / (centred ** 2 * w[:, None]).sum() * n


def check(df, **options):
    want, n, shares = expected([(r.vec_id, r.embedding) for r in df.select("vec_id", "embedding").collect()], **options)
    got = whiten(df, **options).collect()
    components = len(shares)
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, c + 1) for i in want for c in range(components))
    assert {r.n for r in got} == {n} and all(r.deviation == want[r.vec_id][0] for r in got)
    assert all(abs(r.explained - shares[r.component - 1]) < 1e-9 for r in got)
    assert max(r.identity_error for r in got) < 1e-9
    for c in range(components):
        # Either sign is right, but it is the same for all rows.
        pairs = np.array([(r.whitened, want[r.vec_id][1][c]) for r in got if r.component == c + 1])
        assert min(np.abs(pairs[:, 0] - pairs[:, 1]).max(), np.abs(pairs[:, 0] + pairs[:, 1]).max()) < 1e-6


def test_embeddings(spark, sf001):
    check(spark.read.parquet(f"{sf001}/embeddings.parquet"))


def test_repeated_and_unusable_vectors(spark):
    # Made up: one vector holds a third of all rows, others miss entries.
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(v)) for v in rng.normal(size=6) * [9, 5, 3, 2, 1, 0.5]]) for i in range(300)]
    rows += [(1000 + i, [0.5, -0.25, 0.0, -0.0, 1.0, 2.0]) for i in range(150)]
    rows += [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6), (2003, [float("-inf")] + [0.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 as x", "2 as key", "3 as n")
    check(df)
    check(df, by_count=True)


def test_few_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    # All alike: no direction has any spread.
    got = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0]), (4, [])], schema)).collect()
    assert sorted((r.vec_id or 0, r.component, r.deviation, r.whitened, r.explained) for r in got) == [
        (i, c, 0, None, None) for i, c in [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2)]]
