"""Measures against plain counting; cutoffs against exact binomial sums."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from enrichspark.llm.quality_rules import binomial_tail, judge_quality, safe_cutoffs, text_measures


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measures(spark, odd_docs, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for df in (odd_docs, docs):
        texts = {r.doc_id: r.text for r in df.collect()}
        for r in text_measures(df).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(texts[r.doc_id])


def test_binomial_tail(spark):
    cases = [(0, 10, .1), (3, 50, .1), (40, 5000, .01), (7, 7, .5)]
    for k, n, p in cases:
        exact = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        got = spark.range(1).select(binomial_tail(F.lit(k).cast("bigint"), F.lit(n).cast("bigint"), p)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-9)


def test_cutoffs_need_enough_good_documents(spark):
    # Made up: good texts without symbols, bad ones full of them.
    def docs(good):
        return spark.createDataFrame([(i, "plain words here " * 10 if i < good else " ".join(f"w{k}%%" for k in range(i % 9 + 30)))
                                      for i in range(good + 50)], "doc_id bigint, text string")

    for good, learned in ((100, False), (300, True), (2500, True)):
        df = docs(good)
        labels = df.select("doc_id", (F.col("doc_id") < good).cast("int").alias("quality"))
        found = {r.rule for r in safe_cutoffs(text_measures(df), labels).collect()}
        assert ("symbol_rate" in found) == learned


def test_odd_texts(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, None), (2, 1), (99, 0)], "doc_id bigint, quality int")
    rows = {r.doc_id: r for r in judge_quality(odd_docs, labels).collect()}
    assert len(rows) == odd_docs.count()
    assert rows[0].base_failed and not rows[0].kept and rows[0].n_words == 0
    assert judge_quality(no_docs, labels.limit(0)).count() == 0
