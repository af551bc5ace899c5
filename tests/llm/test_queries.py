"""The columns that the text queries derive from their operators, against plain computations."""

import hashlib
import os
import re

import pytest

from enrichspark.llm import queries
from tests.llm import test_benchmark_overlap, test_long_repeats


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, odd_docs, tmp_path_factory):
    """Made-up documents, with repeated passages and benchmark items, as a folder of tables."""
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = " ".join(f"W{i}" for i in range(30))
    docs = [*((r.doc_id, r.text) for r in odd_docs.collect()), (20, f"one {passage} two"), (21, f"{passage}\n{passage} three")]
    items = [("b", passage[:40]), ("a", passage), ("c", "not in any text"), ("d", None)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def test_repeated_passages(spark, tables):
    folder, docs, _ = tables
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, folder).collect()}
    assert got == {d: (n, gone, sha256(kept)) for d, (n, gone, kept) in test_long_repeats.expected(docs).items()}
    assert got[21][1] == 60


def test_benchmark_leaks(spark, tables):
    folder, docs, items = tables
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_leaks(spark, folder).collect()}
    assert got == {d: (n, hit, len(found), sha256(",".join(found)), hit > 0)
                   for d, (n, hit, found) in test_benchmark_overlap.expected(docs, items).items()}
    assert got[20][2] == 2


def test_document_tokens(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder, docs, _ = tables
    rows = {r.doc_id: r for r in queries.document_tokens(spark, folder, limit=100).collect()}
    assert set(rows) == {d for d, _ in docs}
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows.values())
    assert {r.over_limit for r in rows.values()} == {True, False}


def test_near_duplicate_documents(spark, tables):
    folder, docs, _ = tables
    rows = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert rows[doc].n_shingles == len(set(zip(words, words[1:]))) or len(words) == rows[doc].n_shingles == 1
        assert rows[doc].kept == (rows[doc].component_id == doc)
    assert rows[4].component_id == 3


def test_training_mix(spark, tables, tmp_path):
    folder, docs, _ = tables
    sourced = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "if(doc_id % 2 = 0, 'a', 'b') as source")
    sourced.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.training_mix(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == {d for d, _ in docs} and "source" not in rows[0]
    assert len({r.target for r in rows}) == 2 and all(r.taken <= 3 * r.size for r in rows)
