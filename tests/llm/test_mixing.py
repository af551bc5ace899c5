"""Targets against the stepwise sharing they stand for; takes against targets."""

import re
from collections import defaultdict

from enrichspark.llm.mixing import mix_sources


def shared(sizes):
    """Share all words by weight, hold full sources, share the rest again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weights[s] / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def check(docs, rows):
    texts = {r.doc_id: r for r in docs.collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        source = texts[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text or ""))
        assert 0 <= r.taken <= 3 * r.size and r.positions == sorted(r.positions)
        assert all(0 <= p <= 1 for p in r.positions)
        sizes[source] += r.size
        taken[source] += r.taken
    target = shared(sizes)
    for r in rows:
        source = texts[r.doc_id].source
        assert abs(r.target - target[source]) < 1e-6 * max(1, r.target) and r.source_size == sizes[source]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert len(rows) == len(texts)


def test_mix(spark, sf001, odd_docs, no_docs):
    for docs in (spark.read.parquet(f"{sf001}/documents.parquet"), odd_docs):
        rows = mix_sources(docs).collect()
        check(docs, rows)
        assert sorted(rows) == sorted(mix_sources(docs.repartition(3)).collect())
        firsts = [r.positions[0] if r.positions else 2 for r in rows]
        assert firsts == sorted(firsts)
    assert mix_sources(no_docs).count() == 0
