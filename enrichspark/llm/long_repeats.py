"""Removal of long passages that already occurred, by recompression.

A text is compressed in rounds that name equal things equally everywhere:
first runs of one word, then pairs of neighbours whose names fall on different
sides of a fixed hash split.  Equal passages therefore get equal symbols in
their interior, whatever surrounds them.  A symbol that occurs once in the
whole corpus proves every window around it to be unique; only windows
without such a symbol are compared, by 64-bit hashes of their words.

Documents lie in blocks, and each question to the corpus ("does this symbol
occur elsewhere?", "does this window begin earlier?") is a list of hashes that
a block sends to the buckets they belong to.  The answer is one bit for each.
A block asks about a symbol or window once, however often it holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.llm.tables import text_bytes
from enrichspark.llm.words import hashed_words, mixed

#: Consecutive words that make a repeat.
WINDOW = 20
#: Rounds of naming pairs; a symbol then stands for about three words.
ROUNDS = 4
#: Bytes of text in a block, and of the text whose questions meet in a bucket.
BLOCK_BYTES = 3_000_000
BUCKET_BYTES = 40_000_000

_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def compress(names: np.ndarray, fence: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name runs, then pairs, of a row of words.

    ``fence`` marks places between texts, which join nothing.  Returns the
    final symbols' names with the range (start, end) of places that decided
    each: wherever the same range of words occurs again, so does the symbol.
    Symbols at a fence have it in their range.
    """
    def next_to(values, step, edge):
        return np.append(values[1:], edge) if step > 0 else np.append(edge, values[:-1])

    size = len(names)
    begins = np.append(True, (names[1:] != names[:-1]) | fence[1:] | fence[:-1])
    first = np.flatnonzero(begins)
    lengths = np.diff(np.append(first, size))
    names, fence = names[first], fence[first]
    names = np.where(lengths > 1, mixed(names + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), names)
    # That a run ends is known from its neighbours.
    low, high = np.maximum(first - 1, 0), np.minimum(first + lengths + 1, size)
    for turn in range(rounds):
        side = (mixed(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        left, right = ~side & ~fence, side & ~fence
        joins = left & next_to(right, 1, False)
        joined = next_to(joins, -1, False)
        after, before = next_to(high, 1, size), next_to(low, -1, 0)
        low, high = np.where(right, before, low), np.where(left, after, high)
        names = np.where(joins, mixed(names * np.uint64(5) + next_to(names, 1, np.uint64(0)) + np.uint64(turn)), names)
        names, fence, low, high = names[~joined], fence[~joined], low[~joined], high[~joined]
    return names[~fence], low[~fence], high[~fence]


class Block:
    """The documents of one block in order of their ids, and what is asked about them."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.window, self.buckets = window, buckets
        self.ids = table["doc_id"]
        self.order = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.texts = table["text"]
        words = hashed_words(self.texts.combine_chunks() if self.texts.num_chunks else pa.array([], pa.string()))
        # One fence before each text and one at the end keep windows inside texts.
        self.owner = np.repeat(np.arange(len(self.order)), np.diff(words.bounds))
        self.places = np.arange(len(words.hashes)) + self.owner + 1
        size = len(words.hashes) + len(self.order) + 1
        self.words = np.zeros(size, np.uint64)
        self.words[self.places] = words.hashes
        self.fence = np.ones(size, bool)
        self.fence[self.places] = False
        self.starts = words.bounds + np.arange(len(words.bounds))

    def symbols(self):
        """Symbols that a window can hold, as (bucket, 32 bits) keys, with their ranges."""
        names, low, high = compress(self.words, self.fence)
        inside = high - low <= self.window
        names, low, high = names[inside], low[inside], high[inside]
        keys = (names >> np.uint64(32)) % np.uint64(self.buckets) << np.uint64(32) | names & np.uint64(0xFFFFFFFF)
        return np.unique(keys, return_inverse=True, return_counts=True), low, high

    def candidates(self, answers: np.ndarray):
        """Where windows begin that no unique symbol proves to be unique, and their hashes."""
        (_, where, counts), low, high = self.symbols()
        unique = ((counts == 1) & ~answers)[where]
        size = len(self.words)
        out = np.zeros(size + 1, np.int64)
        np.add.at(out, np.maximum(high[unique] - self.window, 0), 1)
        np.add.at(out, low[unique] + 1, -1)
        fences = np.concatenate([[0], np.cumsum(self.fence)])
        last = max(0, size - self.window + 1)
        begins = np.flatnonzero((np.cumsum(out)[:last] == 0) & (fences[self.window:][:last] == fences[:last]))
        powers = np.full(size, _BASE, np.uint64)
        powers[0] = 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.words * np.cumprod(powers))])
        powers[1:] = _BASE_INVERSE
        hashes = mixed((sums[begins + self.window] - sums[begins]) * np.cumprod(powers)[begins])
        return begins, hashes

    def questions(self, answers: np.ndarray):
        """Each candidate window's first place in the block, by bucket, and which windows are later copies within it."""
        begins, hashes = self.candidates(answers)
        _, first = np.unique(hashes, return_index=True)
        again = np.ones(len(begins), bool)
        again[first] = False
        first.sort()
        bucket = (hashes[first] >> np.uint64(32)) % np.uint64(self.buckets)
        by_bucket = np.argsort(bucket, kind="stable")
        return begins, hashes, again, first[by_bucket], bucket[by_bucket].astype(np.int64)

    def text_owner(self, begins: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, begins, "right") - 1


def split_rows(buckets: np.ndarray):
    """Ranges of equal values in a sorted array, with the value."""
    if len(buckets):
        cuts = np.flatnonzero(np.diff(buckets)) + 1
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(buckets))):
            yield int(buckets[a]), slice(a, b)


def read_answers(table: pa.Table, kind: int) -> np.ndarray:
    """The bits that the buckets returned, in the order of the questions."""
    rows = sorted((r for r in table.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
    bits = [np.unpackbits(np.frombuffer(r["answer"], np.uint8), count=r["size"]) for r in rows]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def drop_repeats(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove every word inside a window of ``window`` words that begins earlier, too.

    Earlier means in a document with a smaller id, or further up in the same
    one; windows are judged on the texts as they came.  Words are runs outside
    ASCII white space.  Returns one row per document: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the kept words joined by single spaces.  A null
    or empty text has no words.  Documents without an id come after all
    others; of two that share an id, either may lose the passage they share.
    """
    size = text_bytes(docs, "text")
    blocks, buckets = size // block_bytes + 1, size // bucket_bytes + 1
    # Documents without an id are spread by their text.
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    texts = docs.select(F.pmod(place, F.lit(blocks)).cast("int").alias("block"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def ask_symbols(key, table):
        (keys, _, _), _, _ = Block(table, window, buckets).symbols()
        rows = [(b, key[0].as_py(), keys[at].astype(np.uint32).tobytes()) for b, at in split_rows((keys >> np.uint64(32)).astype(np.int64))]
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([r[1] for r in rows], pa.int32()),
                         "names": pa.array([r[2] for r in rows], pa.binary())})

    def answers(bucket, kind, table, bits) -> pa.Table:
        sizes = [len(b) for b in bits]
        return pa.table({"block": table["block"], "kind": pa.array([kind] * len(bits), pa.int32()),
                         "bucket": pa.array([bucket] * len(bits), pa.int32()), "size": pa.array(sizes, pa.int32()),
                         "answer": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})

    def find_shared(key, table):
        lists = [np.frombuffer(n.as_buffer(), np.uint32) for n in table["names"]]
        every = np.sort(np.concatenate(lists))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        return answers(key[0].as_py(), 0, table, [np.isin(x, shared, assume_unique=True) for x in lists])

    def ask_windows(key, table, told):
        block = Block(table, window, buckets)
        begins, hashes, _, first, bucket = block.questions(read_answers(told, 0))
        order = block.order[block.text_owner(begins[first])] if len(first) else np.zeros(0, np.int64)
        rows = [(b, key[0].as_py(), hashes[first[at]].tobytes(), order[at].tobytes()) for b, at in split_rows(bucket)]
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([r[1] for r in rows], pa.int32()),
                         "hashes": pa.array([r[2] for r in rows], pa.binary()), "docs": pa.array([r[3] for r in rows], pa.binary())})

    def find_earlier(key, table):
        hashes = [np.frombuffer(n.as_buffer(), np.uint64) for n in table["hashes"]]
        sizes = [len(h) for h in hashes]
        docs_ = np.concatenate([np.frombuffer(n.as_buffer(), np.int64) for n in table["docs"]])
        source = np.repeat(table["block"].to_numpy(), sizes)
        hashes = np.concatenate(hashes)
        order = np.lexsort((source, docs_, hashes))
        later = np.zeros(len(hashes), bool)
        later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        return answers(key[0].as_py(), 1, table, np.split(later, np.cumsum(sizes)[:-1]))

    def remove(key, table, told):
        block = Block(table, window, buckets)
        begins, _, again, first, _ = block.questions(read_answers(told, 0))
        again[first] = read_answers(told, 1)
        covered = np.zeros(len(block.words) + 1, np.int64)
        covered[begins[again]] += 1
        covered[begins[again] + window] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        kept, n_words, n_removed = [], [], []
        for i, text in enumerate(block.texts.to_pylist()):
            words = (text or "").encode().split()
            drop = gone[block.starts[i] + 1:block.starts[i] + 1 + len(words)]
            if drop.any():
                words = [w for w, d in zip(words, drop.tolist()) if not d]
            kept.append(b" ".join(words).decode())
            n_words.append(len(drop))
            n_removed.append(int(drop.sum()))
        return pa.table({"doc_id": block.ids, "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.string())})

    told = "block int, kind int, bucket int, size int, answer binary"
    by_block = texts.groupBy("block")
    shared = (by_block.applyInArrow(ask_symbols, "bucket int, block int, names binary")
              .groupBy("bucket").applyInArrow(find_shared, told))
    earlier = (by_block.cogroup(shared.groupBy("block"))
               .applyInArrow(ask_windows, "bucket int, block int, hashes binary, docs binary")
               .groupBy("bucket").applyInArrow(find_earlier, told))
    return (by_block.cogroup(shared.union(earlier).groupBy("block"))
            .applyInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string"))
