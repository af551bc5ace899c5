"""Phrases whose words stand together more often than chance would have it.

Documents are gathered in shards of one language each, kept as numbers that
stand for words.  A shard is indexed in both directions, and phrases grow by a
word at a time, to the left through the one index and to the right through the
other.  Shards are counted twice: first words and pairs, then what is longer, with
the text broken at pairs too rare in the whole corpus to be part of a phrase.
Counts are sums over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichspark.llm.tables import staged
from enrichspark.llm.words import hashed_words, mixed, placed_words, slices

#: ASCII bytes that end a piece of text, which no phrase crosses, and those that end a word.
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORD_ENDS = PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])
#: Bits that remember frequent pairs, 16 MB at most.  Pairs that share a bit with a
#: frequent one only cost time: what holds them is counted and then too rare.
PAIR_BITS = 1 << 27
#: Words after which a shard is full.
SHARD_WORDS = 500_000


class Index(NamedTuple):
    """One direction of a text: its places in the order of the words that
    follow, the word before each (``before``), and the row that a place moves to
    when that word is put in front (``moved``)."""

    before: np.ndarray
    moved: np.ndarray


class Phrases(NamedTuple):
    """Phrases as intervals of rows in both indexes, and their ``words``, one row each."""

    ahead: np.ndarray
    back: np.ndarray
    count: np.ndarray
    words: np.ndarray


def index(text: np.ndarray, depth: int) -> Index:
    """Index ``text``, numbers below 2^31 that begin with 0, for phrases of up to ``depth`` words.

    Places are ordered by ``depth`` words only, which suffices for intervals of such phrases.
    """
    order = np.arange(len(text))
    padded = np.concatenate([text, np.zeros(depth, text.dtype)]).astype(np.int64)
    for k in range((depth - 1) // 2 * 2, -1, -2):  # two words at a time, the last ones first
        pair = padded[k:k + len(text)] << 31 | (padded[k + 1:k + 1 + len(text)] if k + 1 < depth else 0)
        order = order[np.argsort(pair[order], kind="stable")]
    before = text[order - 1]
    moved = np.empty(len(text), np.int64)
    moved[np.argsort(before, kind="stable")] = np.arange(len(text))
    return Index(before, moved)


def extended(start: np.ndarray, count: np.ndarray, towards: Index) -> tuple[np.ndarray, ...]:
    """Each interval divided by the word before it, without the end of a piece.

    Returns the interval it comes from, the word, the new start and count in this
    index, and how many rows of the interval have a smaller word, which is how
    far the start moves in the index of the other direction.
    """
    owner = np.repeat(np.arange(len(start)), count)
    first = np.cumsum(count) - count
    rows = np.arange(len(owner)) - first[owner] + start[owner]
    key = owner << 31 | towards.before[rows]
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.diff(key[order], prepend=-1))
    size, owner, word = np.diff(heads, append=len(key)), owner[order[heads]], towards.before[rows[order[heads]]]
    real = word > 0
    return tuple(a[real] for a in (owner, word, towards.moved[rows[order[heads]]], size, heads - first[owner]))


def phrases(text: np.ndarray, depth: int) -> Iterator[Phrases]:
    """All phrases of 1, 2, ... ``depth`` words of ``text``, whose pieces have a 0 between them."""
    ahead, back = index(text, depth), index(text[::-1], depth)
    # No words yet: every row.  Both texts begin or end with the end of a piece.
    found = Phrases(np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([len(text)]), np.zeros((1, 0), np.int64))
    for size in range(depth):
        if size % 2:
            owner, word, start, count, passed = extended(found.back, found.count, back)
            words = np.hstack([found.words[owner], word[:, None]])
            found = Phrases(found.ahead[owner] + passed, start, count, words)
        else:
            owner, word, start, count, passed = extended(found.ahead, found.count, ahead)
            words = np.hstack([word[:, None], found.words[owner]])
            found = Phrases(start, found.back[owner] + passed, count, words)
        yield found


class _Shard:
    """Words of one language, hashed, with a 0 before each piece."""

    def __init__(self):
        self.text, self.known, self.size = [], [], 0

    def add(self, hashes: np.ndarray, opens: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: bytes) -> None:
        known, first = np.unique(hashes, return_index=True)
        words = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        self.known.append((known, np.array(words, object)))
        self.text.append(np.insert(hashes, np.flatnonzero(opens), 0))
        self.size += len(hashes)

    def row(self, lang: str) -> dict:
        text = np.concatenate([*self.text, np.zeros(1, np.uint64)])
        values, numbers = np.unique(text, return_inverse=True)  # 0 is the first
        known, first = np.unique(np.concatenate([k for k, _ in self.known]), return_index=True)
        words = np.concatenate([w for _, w in self.known])[first]
        own = hashed_words(pa.array([lang.encode().hex()])).hashes
        return {"lang": lang, "n_words": self.size, "words": b"\n".join(words).decode("utf-8", "replace"),
                "keys": mixed(known ^ own).tobytes(), "text": numbers.astype(np.int32).tobytes()}


def shards(docs: DataFrame) -> DataFrame:
    """``lang``, ``n_words``, ``words`` (one a line, numbered from 1), their
    ``keys`` (64 bits that stand for language and word) and ``text``, their numbers with a 0
    before each piece and at the end."""
    schema = pa.schema([("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.string()), ("keys", pa.binary()), ("text", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shards: dict[str, _Shard] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                found = placed_words(part.column("text"), lower=True, parting=WORD_ENDS)
                if not len(found.hashes):
                    continue
                langs = part.column("lang").dictionary_encode()
                owner = np.repeat(np.arange(part.num_rows), np.diff(found.bounds))
                pieces = np.cumsum(PIECE_ENDS[found.data])[found.starts]
                opens = (np.diff(pieces, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0)
                data, of_word = _lower(found.data), langs.indices.to_numpy()[owner]
                for number, lang in enumerate(langs.dictionary.to_pylist()):
                    own = of_word == number
                    if own.any():
                        shard = open_shards.setdefault(lang, _Shard())
                        shard.add(found.hashes[own], opens[own], found.starts[own], found.ends[own], data)
                        if shard.size >= SHARD_WORDS:
                            yield pa.RecordBatch.from_pylist([open_shards.pop(lang).row(lang)], schema)
        for lang, shard in open_shards.items():
            yield pa.RecordBatch.from_pylist([shard.row(lang)], schema)

    found = (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
             .mapInArrow(gather, "lang string, n_words bigint, words string, keys binary, text binary"))
    return staged(found, "phrase-shards", rows_per_file=1)  # a shard has some megabytes


def _lower(data: np.ndarray) -> bytes:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8).tobytes()


def _joined(words: pa.Array, numbers: np.ndarray) -> pa.Array:
    """The text of each row of word numbers, which count from 1."""
    return pc.binary_join_element_wise(*[words.take(pa.array(column - 1)) for column in numbers.T], " ")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def word_counts(shards: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``key`` and ``n`` for the words of each shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = pa.array(row["words"].split("\n"))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(row["lang"], len(words)), "word": words, "key": np.frombuffer(row["keys"], np.int64),
                "n": np.bincount(np.frombuffer(row["text"], np.int32), minlength=len(words) + 1)[1:]})

    return shards.mapInArrow(count, "lang string, word string, key bigint, n bigint")


def pair_counts(shards: DataFrame) -> DataFrame:
    """``a`` and ``b``, the keys of its words, and ``n`` for the pairs of each shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys = np.frombuffer(row["keys"], np.int64)
            *_, pairs = phrases(np.frombuffer(row["text"], np.int32), 2)
            a, b = pairs.words.T
            yield pa.RecordBatch.from_pydict({"a": keys[a - 1], "b": keys[b - 1], "n": pairs.count})

    return shards.select("keys", "text").mapInArrow(count, "a bigint, b bigint, n bigint")


def remembered(pairs: DataFrame) -> np.ndarray:
    """A bit for each of the ``pairs``, at a place that follows from its keys."""
    place = F.col("a").bitwiseXOR(F.shiftleft("b", 1)).bitwiseAND(F.lit(PAIR_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    rows = (pairs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
            .toArrow())
    bits = np.zeros(PAIR_BITS // 64, np.int64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bits


def is_remembered(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    place = (a ^ b << 1) & (PAIR_BITS - 1)
    return bits[place >> 6] >> (place & 63) & 1 == 1


def linked_text(text: np.ndarray, held: np.ndarray) -> np.ndarray:
    """What is left of ``text`` in runs of three words or more whose pairs are all ``held``, with a 0 around each run."""
    inner = held[:-1] & held[1:]  # three words from here on belong together
    near = np.zeros(len(text), bool)
    for shift in range(3):
        near[shift:shift + len(inner)] |= inner
    keep = np.flatnonzero(near)
    breaks = np.flatnonzero(~np.concatenate([[False], held])[keep])
    return np.concatenate([np.insert(text[keep], breaks, 0), [0]])


def long_phrases(shards: DataFrame, pairs: DataFrame, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` for the phrases of 3 to ``longest`` words of
    each shard, without most of those that hold other pairs than ``pairs``."""
    bits = shards.sparkSession.sparkContext.broadcast(remembered(pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            text, keys = np.frombuffer(row["text"], np.int32), np.frombuffer(row["keys"], np.int64)
            known = np.concatenate([[0], keys])[text]
            held = is_remembered(bits.value, known[:-1], known[1:]) & (text[:-1] > 0) & (text[1:] > 0)
            text, words = linked_text(text, held), pa.array(row["words"].split("\n"))
            for size, found in enumerate(phrases(text, longest), 1):
                if size > 2 and len(found.words):
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.repeat(row["lang"], len(found.words)), "phrase": _joined(words, found.words),
                        "size": np.full(len(found.words), size, np.int32), "n": found.count})

    return shards.mapInArrow(count, "lang string, phrase string, size int, n bigint")


def frequent_phrases(shards: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``f`` of all phrases of up to ``longest`` words that occur ``least`` times or more."""
    def summed(counts: DataFrame, *by: str) -> DataFrame:
        return counts.groupBy(*by).agg(F.sum("n").alias("f")).where(F.col("f") >= least)

    words = staged(summed(word_counts(shards), "lang", "word", "key"), "frequent-words")
    pairs = staged(summed(pair_counts(shards), "a", "b"), "frequent-pairs")
    firsts = words.select("lang", F.col("key").alias("a"), F.col("word").alias("first"))
    seconds = words.select(F.col("key").alias("b"), F.col("word").alias("second"))
    named = pairs.join(firsts, "a").join(seconds, "b").select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), F.lit(2).alias("size"), "f")
    longer = summed(long_phrases(shards, pairs, longest), "lang", "phrase", "size")
    return staged(words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "f").union(named).union(longer), "frequent-phrases")


def mine_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2_000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are cut into pieces at ASCII ``.,;:!?`` and line ends and those into
    words at spaces and tabs, with A-Z lowered.  Phrases have 2 to ``longest`` words (3 or more)
    and occur ``least`` times or more (``a``).  Cut in two after any of its words,
    a phrase scores ``floor(1000 * a * n / (l * r))``, with ``l`` and ``r`` the counts of
    its parts and ``n`` all words of the language; the lowest score counts, and of equal
    ones that of the shortest first part.  Phrases that only ever occur within one and the
    same longer phrase are left out.

    Returns ``lang``, ``rank`` (from 1; ``top`` at most), ``phrase``, ``a``, ``l``, ``r``, ``n``
    and ``score``.  Ranks go by score, ``a`` and phrase.  A null language reads ``und``; null and
    empty texts have no words; repeated rows count each time.
    """
    parts = shards(docs)
    found = frequent_phrases(parts, longest, least)
    totals = parts.groupBy("lang").agg(F.sum("n_words").alias("n"))
    words = F.split("phrase", " ")
    cuts = (found.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), words.alias("words"),
                                           F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "size", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("rest")))
    cuts = staged(cuts, "phrase-cuts")
    ends = (cuts.where("k = size - 1").select("lang", F.col("first").alias("phrase"), "a")
            .union(cuts.where("k = 1").select("lang", F.col("rest").alias("phrase"), "a")))
    # A longer phrase is as frequent as this one only if one with a single word more is.
    within = ends.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    counts = found.select("lang", F.col("phrase").alias("part"), "f")
    whole = "decimal(38,0)"
    score = F.expr(f"cast(1000 as {whole}) * a * n div (cast(l as {whole}) * r)")
    scored = (cuts.join(counts.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
              .join(F.broadcast(totals) if totals.count() <= 10_000 else totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    kept = scored.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
