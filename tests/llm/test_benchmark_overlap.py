"""Leaked words and items against a search through all windows."""

import re

from enrichspark.llm.benchmark_overlap import find_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def check(docs, benchmark, **sizes):
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_overlap(docs, benchmark, **sizes).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in benchmark.collect()])


def test_documents(spark, sf001):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    check(docs, benchmark)
    check(docs, benchmark, block_bytes=20_000)


def test_odd_items(spark, odd_docs, no_docs):
    # Made-up items: shorter than a window, repeated, empty, null, non-ASCII capitals.
    items = [(1, "ONE"), (2, "a b c d e f g h i j k l"), (3, "a b c d e f g h i j k l"), (4, ""), (5, None), (6, "É ü"), (7, "é Ü"),
             (8, "word word"), (10, "it's 12")]
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, word string")
    check(odd_docs, benchmark)
    check(odd_docs, benchmark.limit(0))
    assert find_overlap(no_docs, benchmark).count() == 0
