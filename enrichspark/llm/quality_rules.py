"""Quality rules whose cutoffs come with a guarantee.

Every text gets a few plain measures.  For each rule and each length band,
labelled documents decide the cutoff.  The cutoffs of a band are tightened one
after the other, as long as an exact binomial test shows that all of them
together reject no more than the tolerated share of good documents.  What was
shown for tighter cutoffs holds for looser ones, so only the bands share the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from enrichspark.llm.tables import staged

#: Rates that the rules judge; a higher one is worse.
RULES = ("symbol_rate", "shout_rate", "dup_line_rate", "repeat_rate")
#: Cutoffs are tried at these steps of a rate: 0.05, 0.1, ... 1.
STEPS = 20
#: Texts are judged among texts of like length: fewer words than these, or more.
BANDS = (50, 500)
#: One in so many good documents helps to order the cutoffs and does not test them.
ASIDE = 10
#: Words in a window that counts as repeated.
WINDOW = 8


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more in the text."""
    def windows(hashes):
        return F.when(F.size(hashes) > WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))

    def covered(found):
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs):
            def twin(p, k):
                near = [F.coalesce(F.get(pairs, k + d)["h"] == p["h"], F.lit(False)) for d in (-1, 1)]
                return near[0] | near[1]
            return F.sort_array(F.transform(F.filter(pairs, twin), lambda p: p["i"]))

        def total(starts):
            return F.aggregate(F.transform(starts, lambda s, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(found)) < F.size(found),
                      bind(bind(ordered, repeated), total)).otherwise(0)

    return bind(bind(F.transform(words, lambda w: F.xxhash64(w)), windows), covered).cast("bigint")


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every text, null read as empty.

    ``n_words`` (runs outside ASCII white space), ``word_chars`` (code points
    in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_shouted``
    (A-Z), ``n_lines`` with a word and ``n_dup_lines`` among them that equal an
    earlier one, and ``n_repeat_words`` in 8-word windows found twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    white = r"[\x20\x09-\x0D]+"
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, white), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[A-Z]")).cast("bigint").alias("n_shouted"))
    return split.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        "n_shouted", F.size("lines").cast("bigint").alias("n_lines"))


def _rates(measures: DataFrame) -> DataFrame:
    """Add the rates of ``RULES``, each 0 to 1, and the length band."""
    def share(part, whole):
        return F.least(F.lit(1.0), F.coalesce(F.try_divide(part, whole), F.lit(0.0)))

    band = F.lit(0)
    for words in BANDS:
        band = band + (F.col("n_words") >= words).cast("int")
    return measures.withColumns({
        "band": band,
        "symbol_rate": share(F.col("n_symbols"), F.col("n_words")),
        "shout_rate": share(F.col("n_shouted"), F.col("word_chars")),
        "dup_line_rate": share(F.col("n_dup_lines"), F.col("n_lines")),
        "repeat_rate": share(F.col("n_repeat_words"), F.col("n_words"))})


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in logarithms."""
    odds = F.log(F.lit(p / (1 - p)))

    def step(acc, j):
        log_term = acc["term"] + F.log((n - j + 1) / j) + odds
        high = F.greatest(acc["total"], log_term)
        return F.struct(log_term.alias("term"), (high + F.log(
            F.exp(acc["total"] - high) + F.exp(log_term - high))).alias("total"))

    none = n * F.log(F.lit(1 - p))
    counts = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(counts, F.struct(none.alias("term"), none.alias("total")), step, lambda acc: acc["total"]))


def safe_cutoffs(measures: DataFrame, labels: DataFrame, false_rejections: float = 0.02,
                 error: float = 0.05) -> DataFrame:
    """The cutoff of each band and rule: ``band``, ``rule``, ``cutoff``.

    With probability ``1 - error`` no band loses more than
    ``false_rejections`` of its good documents to all rules together.  Among
    the admissible cutoffs the one that rejects the most bad documents net of
    good ones is taken; a rule without any has no row.  The result has at most
    (bands x rules) rows.
    """
    # A rate above (step / STEPS) is rejected by the cutoff at that step.
    above = F.array(*[F.ceil(F.col(r) * STEPS).cast("int") for r in RULES]).alias("above")
    good, aside = F.col("quality") == 1, F.pmod(F.xxhash64("doc_id"), F.lit(ASIDE)) == 0
    known = staged(_rates(measures).join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
                   .groupBy("band", above).agg(F.sum((good & ~aside).cast("bigint")).alias("good"),
                                               F.sum((good & aside).cast("bigint")).alias("aside"),
                                               F.sum((~good).cast("bigint")).alias("bad")), "labelled-rates")
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.get("above", F.lit(i)).alias("above")) for i, r in enumerate(RULES)])
    each = known.withColumn("rule", F.explode(rules)).select("band", F.col("above").alias("rates"), "good", "aside", "bad", "rule.*")
    # Few rows from here on: one for each band, rule and step.
    kinds = ("good", "aside", "bad")
    steps = each.groupBy("band", "rule", "above").agg(*[F.sum(k).alias(k) for k in kinds])
    grid = steps.groupBy("band", "rule").agg(
        F.sum("good").alias("n"), F.collect_list(F.struct("above", *kinds)).alias("counts"))
    tried = grid.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(STEPS))))

    def rejected(kind):
        return F.aggregate(F.filter("counts", lambda c: c["above"] > F.col("step")), F.lit(0).cast("bigint"),
                           lambda a, c: a + c[kind])

    tried = tried.select("band", "rule", "step", "n", *[rejected(k).alias(k) for k in kinds])
    # The order must not depend on the good documents that test it: those set aside and those of other bands decide.
    elsewhere = F.sum("good").over(Window.partitionBy("rule", "step")) - F.col("good")
    path = staged(tried.withColumn("elsewhere", elsewhere).withColumn("turn", F.row_number().over(
        Window.partitionBy("band").orderBy("aside", "elsewhere", F.desc("step"), "rule"))), "cutoff-order")
    # A document is lost at the first cutoff that rejects it, the loosest of some rule.
    lost = (each.where("good > 0").withColumn("step", F.col("above") - 1)
            .join(F.broadcast(path.select("band", "rule", "step", "turn")), ["band", "rule", "step"])
            .groupBy("band", "rates").agg(F.min("turn").alias("turn"), F.first("good").alias("lost"))
            .groupBy("band", "turn").agg(F.sum("lost").alias("lost")))
    so_far = F.sum(F.coalesce("lost", F.lit(0))).over(Window.partitionBy("band").orderBy("turn"))
    sure = (path.join(lost, ["band", "turn"], "left").withColumn("lost", so_far)
            .where((F.col("bad") > F.col("good")) & (F.col("lost") <= F.col("n") * false_rejections))
            .where(binomial_tail(F.col("lost"), F.col("n"), false_rejections) <= error / (len(BANDS) + 1)))
    best = Window.partitionBy("band", "rule").orderBy((F.col("good") - F.col("bad")), F.desc("step"))
    return (sure.withColumn("place", F.row_number().over(best)).where("place = 1")
            .select("band", "rule", (F.col("step") / STEPS).alias("cutoff")))


def judge_quality(docs: DataFrame, labels: DataFrame, false_rejections: float = 0.02,
                  error: float = 0.05) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    windows.  ``broken_rules`` names the rules whose cutoff the text exceeds;
    ``kept`` needs neither.  One row per input row; null and empty texts have
    zero measures and fail the base.  Labels that are null or missing teach
    nothing, and without enough labels only the base rules hold.
    """
    measures = staged(text_measures(docs), "text-measures")
    cutoffs = safe_cutoffs(measures, labels, false_rejections, error)
    by_band = cutoffs.groupBy("band").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(F.col(r) > F.col("cutoffs")[r], F.lit(r)) for r in RULES]))
    # One row for each length band: safe to send everywhere.
    return (_rates(measures).join(F.broadcast(by_band), "band", "left")
            .withColumn("base_failed", failed).withColumn("broken_rules", broken)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules"))
