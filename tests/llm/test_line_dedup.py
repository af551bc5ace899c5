"""Kept lines against all pairs of lines compared in full."""

import random

from enrichspark.llm.line_dedup import drop_repeated_lines


def shingles(line):
    return {line[i:i + 8] for i in range(max(1, len(line) - 7))}


def expected(rows):
    """Link every line with all similar ones and keep the first of each group."""
    lines = [(d, i, l) for d, t in sorted(rows, key=lambda r: r[0]) for i, l in enumerate((t or "").split("\n")) if l.strip(" \t\n\r\x0b\x0c")]
    distinct = list(dict.fromkeys(l for _, _, l in lines))
    sets, root = [shingles(l) for l in distinct], list(range(len(distinct)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both >= 0.8 * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    group, first, gone = {l: find(i) for i, l in enumerate(distinct)}, set(), set()
    for d, i, l in lines:
        if group[l] in first:
            gone.add((d, i))
        first.add(group[l])
    return {d: None if t is None else "\n".join(l for i, l in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in rows}


def test_small_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) < 1500")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want, got = expected(rows), {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert set(got) == set(want)
    assert sum(got[d] == want[d] for d in want) >= 0.99 * len(want)


def test_odd_texts(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in drop_repeated_lines(odd_docs).collect()}
    assert {d: r.text for d, r in rows.items()} == expected([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert rows[0].text is None and rows[0].n_lines == 0 and rows[9].n_removed == 1
    assert drop_repeated_lines(no_docs).count() == 0


def test_changed_words(spark):
    # Made up: long lines with one word changed are one group, others are not.
    line = " ".join(f"word{i}" for i in range(40))
    texts = [line, line.replace("word7 ", "other "), "\n".join([line[::-1], line.replace("word30", "x")]), "中文" * 60, "中文" * 61 + "字"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.text for r in sorted(drop_repeated_lines(docs).collect())] == [line, "", line[::-1], texts[3], texts[4]]


def test_one_character_more(spark):
    # Made up: short lines with and without spaces, and the same with a character added at either end.
    rng = random.Random(6)
    lines = ["All rights reserved 2024 by us", "中文字符没有空格的一行短文本也要能够找到它的近似行"]
    lines += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=k)) for k in range(20, 32)]
    texts = ["\n".join(lines), "\n".join(l + "x" for l in lines), "\n".join("x" + l for l in lines)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [r.text for r in sorted(drop_repeated_lines(docs).collect())] == [texts[0], "", ""]


def test_many_removed_lines_in_one_document(spark):
    # Made up: 40,000 different lines, all of which stand in an earlier document as well.
    lines = [f"{i * 7919 % 100003:06d} {i * 104729 % 999983:06d} {i:06d}" for i in range(40_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["first of all", *lines, "last of all"]))], "doc_id bigint, text string")
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert got[1].n_removed <= 40 and got[2].text == "first of all\nlast of all"
