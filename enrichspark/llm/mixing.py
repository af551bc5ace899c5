"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes over the course of training.  Its
integral is the source's demand for words up to any moment; turning that
around gives the moment at which each document is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrichspark.llm.tables import staged

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: The mix repeats no source more often than this.
MOST_REPEATS = 3
#: How the share of a source's demand falls on the quarters of training: heavy
#: sources start strong and fade, light ones grow, so that early training is
#: broad and late training rare.
SCHEDULES = {5: (0.31, 0.27, 0.23, 0.19), 2: (0.25, 0.25, 0.25, 0.25), 1: (0.13, 0.21, 0.29, 0.37)}
#: Documents of a source that are summed in one task.
SLOT_ROWS = 5_000


def sized(docs: DataFrame, seed: int, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (the words of the text), ``order`` and a struct of the ``carried`` columns.

    The order is a hash of the id, or of the text where there is none, so that
    such rows spread as well."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return docs.select("doc_id", "source", F.size(words).cast("bigint").alias("size"),
                       F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed))).alias("order"),
                       *([F.struct(*carried).alias("carried")] if carried else []))


def source_targets(totals: DataFrame) -> DataFrame:
    """Share all words out to the sources by weight.

    ``totals`` has one row per source: ``source``, ``source_size``.  Adds
    ``weight`` and ``target``.  A source whose share exceeds ``MOST_REPEATS``
    times its size is held there and the rest shared again.  In order of how
    soon a source is full, that is one running sum: the first k sources are
    full exactly if the level reached without them would still fill them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    most = F.col("source_size") * MOST_REPEATS
    rows = (totals.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
            .withColumn("fill", most / F.col("weight")))
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    rows = rows.withColumn("level", level)
    final = F.first(F.when(F.col("level") <= F.col("fill"), F.col("level")), ignorenulls=True).over(
        fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("source", "source_size", "weight",
                       F.least(most.cast("double"), F.col("weight") * final).alias("target"))


def due(share: Column, weight: Column) -> Column:
    """When (0 to 1) the given share of a source's demand has been reached."""
    moment = None
    for kind, schedule in SCHEDULES.items():
        done, begins = 0.0, 0.0
        at = F.lit(1.0)
        for quarter in schedule:
            inside = begins + (share - done) / quarter / len(schedule)
            at = F.when((share >= done) & (share < done + quarter), inside).otherwise(at)
            done, begins = done + quarter, begins + 1 / len(schedule)
        moment = F.when(weight == kind, at) if moment is None else moment.when(weight == kind, at)
    return moment


def plan_mix(docs: DataFrame, seed: int = 0, carried: tuple[str, ...] = ()) -> DataFrame:
    """Plan which words of which documents are trained on, and when.

    Every source's documents lie end to end in a seeded order, which repeats
    until the source's target is met; the document at the end gives only the
    words still wanted.  Returns one row per document: ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target``, ``taken`` (words, repeats
    counted, at most 3 times its size), ``positions``, the moment from 0 to 1 of each
    time it is read, and the ``carried`` columns.

    A null source is a source of its own.  Null and empty texts have size 0
    and are never taken.  Reruns on the same rows agree.
    """
    sizes = staged(sized(docs, seed, carried), "document-sizes")
    slots = max(1, sizes.count() // SLOT_ROWS)
    rows = sizes.withColumn("slot", F.pmod(F.shiftright("order", 20), F.lit(slots)))
    # A slot is a share of a source by hash: running sums need no task to see a whole source.
    per_slot = staged(rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "slot-sizes")
    slot_starts = per_slot.withColumn("slot_start", F.sum("slot_size").over(
        Window.partitionBy("source").orderBy("slot")) - F.col("slot_size"))
    targets = source_targets(per_slot.groupBy("source").agg(F.sum("slot_size").alias("source_size")))
    plan = slot_starts.join(targets, slot_starts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    plan = plan.select(F.col("source").alias("slot_source"), F.col("slot").alias("slot_no"), "slot_start",
                       "source_size", "weight", "target")
    placed = rows.withColumn("within", F.sum("size").over(
        Window.partitionBy("source", "slot").orderBy("order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)))
    placed = placed.join(plan, placed["source"].eqNullSafe(plan["slot_source"]) & (placed["slot"] == plan["slot_no"]))
    start = F.col("slot_start") + F.coalesce("within", F.lit(0))
    wanted = F.floor("target")

    def times(k):
        begins = start + k * F.col("source_size")
        return F.struct(begins.alias("begins"), F.greatest(F.lit(0), F.least("size", wanted - begins)).alias("words"))

    reads = F.filter(F.array(*[times(k) for k in range(MOST_REPEATS)]), lambda r: r["words"] > 0)
    return (placed.withColumn("reads", reads)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.aggregate("reads", F.lit(0).cast("bigint"), lambda a, r: a + r["words"]).alias("taken"),
                    F.transform("reads", lambda r: due(r["begins"] / F.col("target"), F.col("weight"))).alias("positions"),
                    *(["carried.*"] if carried else [])))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The plan of ``plan_mix``, range-sorted by the moment each document is first
    read.  Documents that are not taken come last."""
    return plan_mix(docs, seed).orderBy(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), "doc_id")
