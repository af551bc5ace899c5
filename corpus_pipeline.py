"""From raw documents to a training mix, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns what it
leaves of ``docs``; its result is written before the next stage reads it.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichspark.llm import benchmark_overlap, line_dedup, mixing, near_duplicates, quality_rules
from enrichspark.llm.tables import few_or_many, staged
from enrichspark.session import cut_lineage, read_table


#: Fewest words of a document that has lost lines.
LEAST_WORDS = 20


def _placed(docs: DataFrame) -> DataFrame | None:
    """``docs`` with the ``_file`` and ``_index`` each row is read from, or None if that does not tell rows apart."""
    try:
        rows = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    except AnalysisException:  # not read from Parquet files
        return None
    # A join may have repeated rows.
    n_rows, n_places = rows.agg(F.count(F.lit(1)), F.count_distinct("_file", "_index")).first()
    return rows if n_rows == n_places else None


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, ``_row``: ids may be missing or shared.

    Rows of a stored table are numbered by their place in its files, so that
    no stage writes the texts again; other rows are stored first."""
    rows = _placed(docs)
    if rows is None:
        return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    names = rows.select("_file").distinct()
    files = cut_lineage(names.withColumn("_first", F.shiftleft((F.row_number().over(Window.orderBy("_file")) - 1).cast("bigint"), 33)))
    return rows.join(F.broadcast(files), "_file").withColumn("_row", F.col("_first") + F.col("_index")).drop("_file", "_index", "_first")


def _by_number(rows: DataFrame) -> DataFrame:
    """Numbered rows with their number as ``doc_id``."""
    return rows.withColumn("doc_id", F.col("_row")).drop("_row")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Numbered rows but for those whose number is in ``rejected``, without their numbers."""
    numbers = staged(rejected.select(F.col("doc_id").alias("_row")), "rejected-documents")
    return rows.join(few_or_many(numbers), "_row", "left_anti").drop("_row")


def reject_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    rows = _numbered(docs)
    labels = rows.select("doc_id", "_row").join(read_table(spark, tables_dir, "labels"), "doc_id")
    return _without(rows, quality_rules.judge_quality(_by_number(rows), _by_number(labels)).where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line once; a document that is left with few words goes."""
    left = line_dedup.drop_repeated_lines(docs, carried=("lang", "source"))
    n_words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    return (left.where((F.col("n_removed") == 0) | (n_words >= LEAST_WORDS))
            .select("doc_id", "text", "lang", "source", F.length("text").cast("bigint").alias("n_chars")))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates.group_near_duplicates(_by_number(rows), width=5).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = _numbered(docs)
    return _without(rows, benchmark_overlap.find_overlap(_by_number(rows), read_table(spark, tables_dir, "benchmark")).where("n_hit > 0"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents to train on, with the words taken and the moments they are due, in order of the first."""
    rows = _numbered(docs)
    # Only numbers are planned with; the texts move once, to be put in order.
    plan = mixing.plan_mix(rows, carried=("_row",)).where("taken > 0").select("_row", "size", "taken", "positions")
    return (rows.join(few_or_many(staged(plan, "mix-plan")), "_row").select(*docs.columns, "size", "taken", "positions")
            .orderBy(F.get("positions", F.lit(0)), "doc_id"))


STAGES = [
    ("quality rules", reject_poor_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
