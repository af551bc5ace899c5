"""Token counts equal those of the tokenizer library."""

import os

import pytest

from enrichspark.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(tokenizer_file, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_odd_texts(spark, odd_docs, no_docs, tokenizer_file):
    rows = sorted(count_tokens(odd_docs, tokenizer_file).collect())
    texts = [r.text for r in sorted(odd_docs.collect())]
    assert [r.n_tokens for r in rows] == expected(tokenizer_file, texts)
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert count_tokens(no_docs, tokenizer_file).count() == 0


def test_overlapping_pairs_and_unusual_characters(spark, tokenizer_file):
    texts = ["a" * n for n in range(1, 40)] + ["=" * n + " x" for n in range(1, 70)] + [
        chr(c) + " " + chr(c) * 3 for c in [*range(1, 0x3000, 7), 0x1F600, 0x10FFFF]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.n_tokens for r in sorted(count_tokens(df, tokenizer_file).collect())] == expected(tokenizer_file, texts)


def test_documents(spark, sf001, tokenizer_file):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, tokenizer_file).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert got == dict(zip([r.doc_id for r in rows], expected(tokenizer_file, [r.text for r in rows])))
