"""Training examples from dialogues, one for every speaker's perspective.

Each participant in turn becomes the assistant whose words are learned; the
others become named users, whose words are context only.  Instructions stay
instructions in every perspective.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Turns before a later part that it repeats as context, where dialogues are cut.
CONTEXT_TURNS = 16


def rotate_perspectives(turns: DataFrame, instruction_roles: tuple[str, ...] = ("system",),
                        part_turns: int | None = None, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """Render every dialogue once for each participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    Returns one row per conversation, part and participant who speaks in it: ``conv_id``,
    ``part``, ``perspective``, ``text`` and ``learned``, the character spans
    (start inclusive, end exclusive, from 0) that the loss covers: the
    participant's own new words with the closing mark after each turn.

    A dialogue is rendered whole, as part 0, so a row holds all of its turns.
    ``part_turns`` cuts dialogues that are too long for that: after so many turns,
    counted in their order whatever their numbers, a new part begins.  It opens
    with the dialogue's first instruction, the latest one and the last
    ``context_turns`` turns, none of which is learned again.

    A turn reads ``<|assistant|>``, ``<|user NAME|>`` or ``<|system|>``, a
    newline, its words, ``<|end|>`` and a newline.  ``<|`` inside words or
    names is written ``< |``, so that no text can imitate a mark.

    Exact copies of a turn count once.  Turns that share a number are ordered
    by role and text.  A null role reads as ``unknown``, a null text as empty,
    a null turn number comes first.  Conversations without a participant give
    no row, and rows without ``conv_id`` belong to no conversation.  Other
    columns are ignored.
    """
    def safe(c):
        return F.replace(c, F.lit("<|"), F.lit("< |"))

    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .distinct())
    order = Window.partitionBy("conv_id").orderBy("place")
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1)
    if part_turns is None:
        placed = placed.withColumn("home", F.lit(0).cast("bigint")).withColumn("until", F.col("home"))
    else:
        instruction = F.when(F.col("role").isin(*instruction_roles), F.struct("place", "role", "text"))
        placed = (placed.withColumn("home", F.floor(F.col("place") / part_turns))
                  .withColumn("last", F.max("home").over(Window.partitionBy("conv_id")))
                  .withColumn("first", F.first(instruction, ignorenulls=True).over(order))
                  .withColumn("next", F.min(instruction["place"]).over(order.rowsBetween(1, Window.unboundedFollowing))))
        # The first instruction goes on to all later parts, another one until the next, other turns
        # to the parts that they closely precede.
        near = F.floor((F.col("place") + context_turns) / part_turns)
        current = F.coalesce(F.floor(F.col("next") / part_turns), "last")
        repeated = (F.col("role") == F.col("first.role")) & (F.col("text") == F.col("first.text"))
        placed = placed.withColumn("until", F.least("last", F.when(F.col("place") == F.col("first.place"), F.col("last")).when(
            instruction.isNotNull() & ~repeated, F.greatest(near, current)).otherwise(near)))
    said = F.array_sort(F.collect_list(F.struct("place", "role", "text", (F.col("part") == F.col("home")).alias("new"))))
    parts = (placed.withColumn("part", F.explode(F.sequence("home", "until")))
             .groupBy("conv_id", "part").agg(said.alias("said")))
    each = parts.withColumn("perspective", F.explode(F.array_distinct(F.transform(F.filter(
        "said", lambda t: t["new"] & ~t["role"].isin(*instruction_roles)), lambda t: t["role"]))))

    def rendered(t):
        head = (F.when(t["role"].isin(*instruction_roles), F.lit("<|system|>\n"))
                .when(t["role"] == F.col("perspective"), F.lit("<|assistant|>\n"))
                .otherwise(F.concat(F.lit("<|user "), safe(t["role"]), F.lit("|>\n"))))
        return F.struct(head.alias("head"), F.concat(safe(t["text"]), F.lit("<|end|>")).alias("body"),
                        (t["new"] & (t["role"] == F.col("perspective"))).alias("learned"))

    shown = each.withColumn("shown", F.transform("said", rendered))
    span = "array<struct<start:bigint,end:bigint>>"

    def step(acc, t):
        start = acc["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        return F.struct((end + 1).alias("at"), F.when(t["learned"], F.concat(acc["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"))))).otherwise(acc["spans"]).alias("spans"))

    return shown.select(
        "conv_id", "part", "perspective",
        F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("shown", F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(span).alias("spans")),
                    step, lambda acc: acc["spans"]).alias("learned"))
