"""Classifiers judged on labels that they never saw."""

import os

import pytest

from enrichspark.llm.compression_quality import score_quality


@pytest.mark.parametrize("score, label, least", [(score_quality, "quality", 0.93)])
def test_held_out_labels(spark, data_dir, score, label, least):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    rows = (score(docs, labels).where("held_out").join(labels, "doc_id").select("score", label).orderBy("score").collect())
    # Share of pairs of a text of either kind that the score puts in the right order.
    below = right = 0
    for r in rows:
        below += r[label] == 0
        right += below * (r[label] == 1)
    assert right / (below * (len(rows) - below)) >= least


@pytest.mark.parametrize("score, label", [(score_quality, "quality")])
def test_odd_texts(spark, odd_docs, no_docs, score, label):
    labels = spark.createDataFrame([(0, 1), (1, None), (2, 0), (5, 1), (6, 0), (7, 1), (8, 0)], f"doc_id bigint, {label} int")
    rows = score(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)
    assert score(no_docs, labels).count() == 0
    assert score(odd_docs, labels.limit(0)).count() == odd_docs.count()
