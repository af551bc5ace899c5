"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter

import numpy as np

from enrichspark.llm import collocations
from enrichspark.llm.collocations import mine_collocations, phrases


def counted(rows):
    """Phrase counts and words by language."""
    found, n = {}, Counter()
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return found, n


def expected(rows, least, top):
    found, n, out = *counted(rows), []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {}
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i:i + k]] = max(a, inner.get(p[i:i + k], 0))
        ranked = []
        for p, a in often.items():
            if 100 * inner.get(p, 0) < 100 * a:
                score, _, l, r = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def check(docs, least=2, top=50):
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert sorted(map(tuple, mine_collocations(docs, least=least, top=top).collect())) == expected(rows, least, top)


def test_phrases_of_one_text():
    # 0 parts the pieces.
    rng = np.random.default_rng(2)
    text = np.concatenate([[0], rng.integers(0, 4, 500), [0]])
    for size, found in enumerate(phrases(text, 5), 1):
        windows = Counter(w for w in zip(*[text[k:].tolist() for k in range(size)]) if 0 not in w)
        assert dict(zip(map(tuple, found.words.tolist()), found.count.tolist())) == windows


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(docs, 100, 2000)
    check(docs, 5, 300)


def test_odd_texts(spark, odd_docs, no_docs):
    check(odd_docs)
    assert mine_collocations(no_docs).count() == 0


def test_many_small_shards(spark, monkeypatch):
    # Made up: few words, so that phrases of all lengths repeat, over shards of few words.
    monkeypatch.setattr(collocations, "SHARD_WORDS", 200)
    rng = random.Random(5)
    rows = [(rng.choice(["en", None, "und", "fr"]), "".join(rng.choice(["New", "york", "é", "the", "a b", "x"]) + rng.choice(
        [" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(60)))) for _ in range(300)]
    check(spark.createDataFrame(rows, "lang string, text string").repartition(7), 3, 1000)


def test_crowded_pair_memory(spark, monkeypatch, sf001):
    # With few bits, most rare pairs pass for frequent ones; the result stays the same.
    monkeypatch.setattr(collocations, "PAIR_BITS", 64)
    check(spark.read.parquet(f"{sf001}/documents.parquet").limit(200), 20, 100)


def test_a_file_holds_one_shard(spark):
    # Tasks read many rows of a file at once, and a full shard has megabytes.
    docs = spark.createDataFrame([("a b", lang) for lang in ("de", "en", "fr")], "text string, lang string").coalesce(1)
    found = collocations.shards(docs)
    assert found.count() == len(found.inputFiles()) == 3
