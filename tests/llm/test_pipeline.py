"""The stages in a row: what each must remove is gone, clean documents stay."""

import random
from pathlib import Path

import corpus_pipeline
from enrichspark.session import checkpoint_root


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, sf001).collect()}
    assert 0 < len(rows) < docs.count() and set(docs.columns) <= set(next(iter(rows.values())).asDict())
    assert all(r.taken > 0 and r.text.strip() for r in rows.values())
    lines = [l for r in rows.values() for l in r.text.split("\n") if l.strip()]
    assert len(lines) == len(set(lines))


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf001)
        assert result.count() == 0 and set(docs.columns) <= set(result.columns), name


def test_null_and_repeated_ids(spark, sf001):
    # Made up: clean texts of different words, one without an id and two that share one.
    rows = [(d, " ".join(f"{'abcd'[i]}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60)), "en", "web", 239)
            for i, d in enumerate([None, 7, 7, 8])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, sf001).select(docs.columns).collect()
        assert sorted(map(str, left)) == sorted(map(str, docs.collect())), name


def test_bad_rows_without_own_ids_go(spark, sf001):
    # Made up: of each two rows with the same id, or none, one is clean and one is not.
    item = next(r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect() if len((r.text or "").split()) > 20)
    clean = [" ".join(f"{x}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60)) for x in "pqrs"]
    near = clean[0].replace("pab", "new")

    def left(stage, rows):
        docs = spark.createDataFrame([(d, t, "en", "web", len(t)) for d, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
        return sorted(r.text for r in dict(corpus_pipeline.STAGES)[stage](spark, docs, sf001).collect())

    for stage, bad in (("quality rules", "junk"), ("benchmark decontamination", f"{item} and more")):
        assert left(stage, [(None, clean[0]), (None, bad), (7, bad), (7, clean[1])]) == clean[:2], stage
    assert len(left("near duplicates", [(None, clean[0]), (None, near), (7, clean[1]), (7, clean[1])])) == 2
    short = "only these few words are left\n" + clean[2]
    assert left("line dedup", [(1, clean[2]), (2, short), (3, clean[3])]) == clean[2:]


def test_stages_write_no_texts_again(spark, sf001, tmp_path):
    # Made up: long texts of random words, which do not compress well.
    pick = random.Random(5)
    rows = [(i, " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20_000)), "en", "web", 159_999) for i in range(20)]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(path)
    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def stored() -> int:
        return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())

    for stage in ("quality rules", "benchmark decontamination", "source mix"):
        before = stored()
        left = dict(corpus_pipeline.STAGES)[stage](spark, spark.read.parquet(path), sf001)
        assert sorted(r.text for r in left.collect()) == sorted(t for _, t, *_ in rows), stage
        assert stored() - before < 500_000, stage


def test_rows_repeated_by_a_join_count_each(spark, sf001, tmp_path):
    # Made up: one clean text, which a join repeats.
    text = " ".join(f"a{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60))
    path = str(tmp_path / "documents")
    spark.createDataFrame([(1, text, "en", "web", 239)], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(path)
    docs = spark.read.parquet(path).crossJoin(spark.range(3).select())
    assert corpus_pipeline.keep_one_near_duplicate(spark, docs, sf001).count() == 1
