"""Groups of near-duplicates against all pairs compared in full."""

import random
import re

from enrichspark.llm.linking import connected
from enrichspark.llm.near_duplicates import group_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) or set(map(tuple, [words] if words else []))


def expected(rows):
    sets = {d: shingles(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    order = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def check(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(docs).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_odd_texts(spark, odd_docs, no_docs):
    check(odd_docs)
    assert group_near_duplicates(no_docs).count() == 0


def test_chains_of_edits(spark):
    # Made up: each text changes a few words of the one before, so that ends differ widely.
    rng, words, rows = random.Random(3), [f"w{i}" for i in range(60)], []
    for i in range(60):
        words = list(words)
        words[rng.randrange(60)] = f"new{i}"
        rows.append((1000 - i, " ".join(words)))
    check(spark.createDataFrame(rows, "doc_id bigint, text string"))


def test_many_copies(spark):
    # Made up: copies of one text with few or many changes, so that blocks of one bucket must meet.
    rng, rows = random.Random(4), []
    for i in range(500):
        words = [f"w{k}" for k in range(80)]
        for k in rng.sample(range(80), rng.choice([2, 3, 4, 5])):
            words[k] = f"new{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    check(spark.createDataFrame(rows, "doc_id bigint, text string"))


def test_connected(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 7), (50, 60), (60, 55)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in [*range(2, 41), 100]}, 55: 50, 60: 50}


def test_longer_runs(spark):
    # Made up: with one word in 25 changed, most pairs of words stay but not most runs of five.
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join("new" if i % 25 == 12 else w for i, w in enumerate(words))), (3, "two words"), (4, "Two words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for width, kept in ((2, {1, 3}), (5, {1, 2, 3})):
        assert {r.doc_id for r in group_near_duplicates(docs, width=width).collect() if r.kept} == kept
