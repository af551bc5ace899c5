"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrichspark.llm.tables import staged

#: Bytes of text of each kind that a classifier is fitted on.
SAMPLE_BYTES = 16_000_000


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document's label is kept from training, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, kept_out: Column, most: int,
                    most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Up to ``most`` documents of each value, 0 and 1, of ``label``: ``doc_id``,
    ``text``, ``label`` and ``fold`` (0 to 3).

    Texts are taken whole, up to ``most_bytes`` for each value; one that would fill over a
    hundredth of that by itself is passed over.  The choice goes by a hash of the
    id, so that reruns agree.
    """
    order = F.xxhash64("doc_id", F.lit(11))
    known = labels.where(~kept_out & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    picks = [known.where(F.col("label") == v).orderBy(order).limit(most) for v in (0, 1)]
    chosen = picks[0].union(picks[1]).withColumn("fold", F.pmod(F.shiftright(order, 9), F.lit(4)).cast("int"))
    # At most 2 x most rows of three numbers are sent everywhere.
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes // 100), "labelled-texts")
    so_far = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.partitionBy("label").orderBy(order))
    within = texts.select("doc_id", "label", so_far.alias("so_far")).where(F.col("so_far") <= most_bytes)
    return texts.join(F.broadcast(within.select("doc_id", "label").distinct()), ["doc_id", "label"], "left_semi")
