"""Token counts of texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens.  The distinct new ones of a batch lie as one
flat array of symbols; in every round each sequence applies its own
lowest-ranked pair wherever it occurs, all sequences at once, until no pair
is left.  The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichspark.llm.words import slices

#: How byte-level BPE vocabularies cut a text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 500_000


class Merges(NamedTuple):
    """Pairs of symbols as sorted keys, with the rank and result of each."""

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    specials: list[str]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def read_merges(spark: SparkSession, tokenizer_file: str) -> Merges:
    """Read the vocabulary, merge list and special strings of a tokenizer
    file, a local path or any path that Spark reads."""
    if "://" in tokenizer_file:
        text = spark.read.text(tokenizer_file, wholetext=True).first()[0]
    else:
        with open(tokenizer_file, encoding="utf-8") as file:
            text = file.read()
    spec = json.loads(text)
    vocab = spec["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    return Merges(keys[order], order.astype(np.int64),
                  np.array([vocab[a + b] for a, b in pairs], np.int64)[order],
                  np.array([vocab[c] for c in byte_letters()], np.int64),
                  [t["content"] for t in spec.get("added_tokens", [])])


def merged_lengths(pieces: list[str], merges: Merges) -> np.ndarray:
    """How many tokens each non-empty pre-token becomes."""
    raw = [p.encode() for p in pieces]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    symbols = merges.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    owner = np.repeat(np.arange(len(raw)), lengths)
    none = len(merges.keys)
    while len(symbols) > 1:
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(merges.keys, keys), none - 1)
        ranks = np.where((merges.keys[at] == keys) & (owner[:-1] == owner[1:]), merges.ranks[at], none)
        ranks = np.append(ranks, none)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.minimum.reduceat(ranks, first)
        live = lowest < none
        sizes = np.diff(np.append(first, len(symbols)))
        keep = np.repeat(live, sizes)  # a finished sequence leaves the array
        hit = (ranks == np.repeat(lowest, sizes))[keep]
        symbols, owner, at = symbols[keep], owner[keep], np.append(at, 0)[keep]
        if not len(symbols):
            break
        # In a run of overlapping hits (a a a) every other one merges, from the left.
        index = np.arange(len(hit))
        opens = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), index, 0))
        hit &= (index - opens) % 2 == 0
        symbols[hit] = merges.merged[at[hit]]
        gone = np.append(False, hit[:-1])
        np.subtract.at(lengths, owner[gone], 1)
        symbols, owner = symbols[~gone], owner[~gone]
    return lengths


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count the tokens of every text.

    Returns the id, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input
    row.  No begin or end token is added; a special string inside a text is
    one token.  Null and empty texts have 0 of both; repeated ids stay
    repeated, and other columns are not read.
    """
    merges = read_merges(docs.sparkSession, tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find = regex.compile(PRE_TOKEN).findall
        special = regex.compile("|".join(map(regex.escape, merges.specials)) or r"(?!)")
        known: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                extra = [0] * len(texts)
                found = []
                for i, text in enumerate(texts):
                    pieces = special.split(text)
                    extra[i] = len(pieces) - 1
                    found.append(find(pieces[0]) if len(pieces) == 1 else [t for p in pieces for t in find(p)])
                if len(known) > REMEMBERED:
                    known.clear()
                new = list(set().union(*found).difference(known))
                if new:
                    known.update(zip(new, merged_lengths(new, merges).tolist()))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array([sum(map(known.__getitem__, f)) + e for f, e in zip(found, extra)], pa.int64()),
                ], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_column))
