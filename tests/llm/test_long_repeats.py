"""Removed passages against a search through all windows."""

import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from enrichspark.llm.long_repeats import compress, drop_repeats


def expected(rows, window=20):
    """``rows`` of (id, text) to (words, removed, kept text), by brute force."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def check(docs, **sizes):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeats(docs, **sizes).collect()}
    assert got == expected(rows)


def test_documents_in_many_blocks(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet").repartition(5), block_bytes=100_000, bucket_bytes=400_000)


def test_odd_texts(spark, odd_docs, no_docs):
    check(odd_docs, block_bytes=1000, bucket_bytes=3000)
    assert drop_repeats(no_docs).count() == 0


def test_runs_and_periods(spark):
    # Made up: passages of one word, of two in turn, and a shared one with other neighbours.
    shared = " ".join(f"w{i}" for i in range(25))
    texts = ["a " * 19, "a " * 20, "b " + "a " * 21 + "c", "x y " * 12, "y x " * 11, f"1 {shared} 2", f"3 {shared[3:]} {shared}"]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), block_bytes=50, bucket_bytes=100)


def test_documents_without_an_id(spark):
    # Made up: of ten texts that share a passage, the one with an id keeps it.
    shared = " ".join(f"w{i}" for i in range(25))
    rows = [(None, f"{i} {shared}") for i in range(9)] + [(5, shared)]
    got = drop_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), block_bytes=100, bucket_bytes=300).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, str(i)) for i in range(9)] + [(5, shared)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=3, max_size=30), st.lists(st.integers(1, 3), max_size=6), st.lists(st.integers(1, 3), max_size=6))
def test_a_symbol_depends_on_its_range_alone(core, before, after):
    def symbols(words):
        row = np.array([0, *words, 0], np.uint64)
        return set(zip(*(x.tolist() for x in compress(row, row == 0))))

    inner = {s for s in symbols(core) if s[1] >= 1 and s[2] <= len(core) + 1}
    shift = len(before)
    assert {(n, a + shift, b + shift) for n, a, b in inner} <= symbols([*before, *core, *after])
