"""Licence notices in made-up texts, and key phrases against a plain search."""

import re

from enrichspark.llm import queries
from enrichspark.llm.licences import NOTICES, PHRASES, scan_licences

#: Invented filler.
FILLER = "a story about the sea and the people of the coast, who use boats without fee. " * 5


def plain(text):
    """Words, and (word, label) for all places of the phrases."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def check(docs):
    found = sorted((r.doc_id, r.n_words, sorted((p.word, p.label) for p in r.places if p.is_phrase)) for r in scan_licences(docs).collect())
    assert found == sorted((r.doc_id, *plain(r.text)) for r in docs.collect())


def test_documents(spark, sf001, odd_docs, no_docs):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))
    check(odd_docs)
    assert scan_licences(no_docs).count() == 0


def labels(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    return [sorted({p.label for p in r.places if not p.is_phrase}) for r in sorted(scan_licences(docs).collect())]


def test_notices_are_found_in_longer_texts(spark):
    texts = [FILLER + n.text + ". " + FILLER for n in NOTICES]
    assert all(n.label in found for n, found in zip(NOTICES, labels(spark, texts)))


def test_altered_and_missing_notices(spark):
    mit, gpl = NOTICES[3].text, NOTICES[7].text
    found = labels(spark, [
        mit.replace("this software", "this fine new software") + " " + FILLER,  # a few more words
        mit.replace("free of charge", "for money"),  # a key phrase is gone
        " ".join(reversed(gpl.split())),  # all words, none in its place
        FILLER, gpl.replace("3", "2"), gpl + " " + FILLER + mit, "license " * 5000 + "mit"])
    assert found == [["mit"], [], [], [], ["gpl-2.0"], ["gpl-3.0", "mit"], []]


def test_digest_columns(spark, tmp_path):
    rows = [(1, "CC-BY and cc by; All rights reserved."), (2, None), (3, "Released under the MIT license.")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, queries.document_licences(spark, str(tmp_path)).collect()))
    assert got == [(1, 8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0), (2, 0, 0, None, None, "", "", 0.0),
                   (3, 5, 0, None, None, "", "mit", 1.0)]
