"""Gene-set libraries (GMT): term, description, then member genes, tab-separated.

The parse is a distributed scan of the text lines: ``split`` on every tab,
``slice`` from field 3, drop empty fields, ``array_distinct`` (keeps the
first occurrence order).  Libraries do not grow with the DE data, but they
are still handled as DataFrames so a large collection needs no driver work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichspark.functions.genes import normalize_gene


def parsed_lines(gmt_lines: DataFrame) -> DataFrame:
    """Every line split into fields; ``genes`` is null for lines without a member.

    Columns: ``library, line_no, term, description, genes``.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    fields = F.split(text, "\t", -1)
    members = F.array_distinct(
        F.filter(F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(1))),
                 lambda g: g != F.lit(""))
    )
    return (
        gmt_lines.dropDuplicates(["library", "line_no"])
        .select(
            "library", "line_no",
            fields.getItem(0).alias("term"),
            F.coalesce(F.get(fields, 1), F.lit("")).alias("description"),
            F.when(F.size(fields) >= 3, members).alias("genes"),
        )
        .withColumn("genes", F.when(F.size("genes") > 0, F.col("genes")))
    )


def read_gmt(gmt_lines: DataFrame) -> DataFrame:
    """One row per library and term: ``library, term, description, genes``.

    Lines without members are skipped; a term repeated in one library keeps
    its last line.  Text is kept exactly; numeric-looking ids stay strings.
    """
    lines = parsed_lines(gmt_lines).filter(F.col("genes").isNotNull())
    latest = Window.partitionBy("library", "term").orderBy(F.col("line_no").desc())
    return (
        lines.withColumn("_rn", F.row_number().over(latest))
        .filter("_rn = 1")
        .select("library", "term", "description", "genes")
    )


def read_gmt_files(spark: SparkSession, path: str) -> DataFrame:
    """The sets of all library files under ``path``, as ``read_gmt`` gives them.

    A library is named by its ``library=NAME`` folder, or else by its file
    name without ``.gmt``.  Lines end at a newline.  A file is read whole, by
    one task: libraries hold some megabytes.
    """
    def decoded(c):
        return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))

    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    place = decoded(F.col("_metadata.file_path"))
    folder = F.regexp_extract(place, r"/library=([^/]*)/[^/]*$", 1)
    library = F.when(folder != "", decoded(folder)).otherwise(F.regexp_extract(place, r"([^/]*?)(\.gmt)?$", 1))
    return read_gmt(files.select(library.alias("library"), F.posexplode(F.split("value", "\n", -1)).alias("line_no", "line")))


def any_case(sets: DataFrame) -> DataFrame:
    """``sets`` with members normalised as ranked genes are, each once."""
    names = F.transform("genes", normalize_gene)
    return sets.withColumn("genes", F.array_distinct(F.filter(names, lambda g: g != "")))


def gmt_members(sets: DataFrame) -> DataFrame:
    """One row per library, term and member: ``library, term, gene, idx, n_members``."""
    return sets.select(
        "library", "term",
        F.size("genes").cast("int").alias("n_members"),
        F.posexplode("genes").alias("idx", "gene"),
    ).select("library", "term", "gene", (F.col("idx") + 1).cast("int").alias("idx"),
             "n_members")


def validate_gmt(gmt_lines: DataFrame) -> DataFrame:
    """Per library: lines, parsed sets, skipped lines, repeated terms and the
    set-size range of the parsed sets."""
    lines = parsed_lines(gmt_lines)
    line_stats = lines.groupBy("library").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("genes").isNull()).alias("n_skipped"),
    )
    term_lines = (
        lines.filter(F.col("genes").isNotNull())
        .groupBy("library", "term").agg(F.count(F.lit(1)).alias("n_lines_of_term"))
    )
    sets = read_gmt(gmt_lines)
    set_stats = (
        sets.groupBy("library").agg(
            F.count(F.lit(1)).alias("n_sets"),
            F.min(F.size("genes")).cast("int").alias("min_size"),
            F.max(F.size("genes")).cast("int").alias("max_size"),
        )
        .join(term_lines.groupBy("library").agg(
            F.count_if(F.col("n_lines_of_term") > 1).alias("n_repeated")), "library", "left")
    )
    return (
        line_stats.join(set_stats, "library", "left")
        .select(
            "library", "n_lines",
            F.coalesce("n_sets", F.lit(0)).cast("bigint").alias("n_sets"),
            "n_skipped",
            F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
            "min_size", "max_size",
        )
    )
