"""Licence notices in texts, found by their rarest words.

The words of known notices are counted over the corpus.  The rarest few of each
notice form an index from a word to the places where notices hold it.  A text's
rare licence words are looked up there: each says where a notice would begin.
Where enough of them agree, the notice's key phrases decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichspark.llm.words import NOT_ALPHANUMERIC, Words, hashed_words, slices

#: Short phrases that name a licence by themselves, and its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Notice(NamedTuple):
    """The usual words of a notice, and the phrases without which it isn't one."""

    label: str
    text: str
    keys: tuple[str, ...]


#: Customary notices of common public licences, as their authors ask to use them.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
           "http://www.apache.org/licenses/LICENSE-2.0", ("apache org licenses license 2 0",)),
    Notice("mit", "released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
           ("distribute this software for any purpose with or without fee",)),
    Notice("gpl-2.0", "under the terms of the GNU General Public License, version 2", ("gnu general public license", "version 2")),
    Notice("gpl-3.0", "under the terms of the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    Notice("gpl-3.0", "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
           ("gnu general public license", "version 3 of the license")),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License", ("gnu lesser general public license",)),
    Notice("agpl", "under the terms of the GNU Affero General Public License", ("gnu affero general public license",)),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice("cc-by-4.0", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4 0",)),
    Notice("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Notice("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Notice("cc0-1.0", "has waived all copyright and related or neighboring rights to this work",
           ("waived all copyright and related or neighboring rights",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)

#: Rare words of a notice that are looked up, and the share of their weight that must be found.
RARE_WORDS, ENOUGH = 6, 0.6
#: Words by which an altered notice may be longer or shorter between two of its rare words.
SLACK = 4


def _words(text: str) -> np.ndarray:
    return hashed_words(pa.array([text]), True, NOT_ALPHANUMERIC).hashes


class Vocabulary:
    """The words of all notices and phrases, numbered from 0."""

    def __init__(self, notices: tuple[Notice, ...], phrases: dict[str, str]):
        texts = [*phrases, *(n.text for n in notices), *(k for n in notices for k in n.keys)]
        self.hashes = np.unique(np.concatenate([_words(t) for t in texts]))
        self.notices = [(n.label, self.numbers(_words(n.text)), [self.numbers(_words(k)) for k in n.keys]) for n in notices]
        self.phrases = [(label, self.numbers(_words(phrase))) for phrase, label in phrases.items()]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, -1 for other words."""
        at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def text_words(batch: pa.RecordBatch, known: Vocabulary) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a batch of texts, their numbers, and the text of each."""
    words = hashed_words(batch.column("text"), True, NOT_ALPHANUMERIC)
    return words, known.numbers(words.hashes), np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))


def word_weights(docs: DataFrame, known: Vocabulary) -> np.ndarray:
    """The inverse document frequency of each licence word, as a logarithm."""
    size = len(known.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for part in slices(batch, "text"):
                _, numbers, owner = text_words(part, known)
                held = np.unique((owner * size + numbers)[numbers >= 0]) % size
                found += np.bincount(np.concatenate([held, np.full(part.num_rows, size)]), minlength=size + 1)
        yield pa.RecordBatch.from_pydict({"word": np.arange(size + 1, dtype=np.int32), "docs": found})

    frequency = np.zeros(size + 1)
    for word, n in docs.select("text").mapInArrow(count, "word int, docs bigint").groupBy("word").agg(F.sum("docs")).collect():
        frequency[word] = n
    return np.log((frequency[-1] + 2) / (frequency[:-1] + 1))


class RareWordIndex:
    """For each licence word, the notices in which it is one of the rarest words, and where."""

    def __init__(self, known: Vocabulary, weights: np.ndarray):
        self.weights, rows = weights, []
        self.totals = np.zeros(len(known.notices))
        for notice, (_, numbers, _) in enumerate(known.notices):
            rare = sorted(set(numbers.tolist()), key=lambda w: (-weights[w], w))[:RARE_WORDS]
            self.totals[notice] = weights[rare].sum()
            rows += [(word, notice, at) for at, word in enumerate(numbers.tolist()) if word in rare]
        rows = np.array(sorted(rows))
        self.words, self.notices, self.places = rows.T
        self.first = np.searchsorted(self.words, np.arange(len(weights) + 1))

    def candidates(self, numbers: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """``notice``, ``text``, first and last place where it may begin there, and the share
        of its rare words' weight that agrees on that."""
        hits = np.flatnonzero(numbers >= 0)
        times = np.diff(self.first)[numbers[hits]]
        which = np.repeat(self.first[numbers[hits]] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        at = np.repeat(hits, times)
        notice, start, word = self.notices[which], at - self.places[which], self.words[which]
        order = np.lexsort((start, owner[at], notice))
        notice, start, word, text = notice[order], start[order], word[order], owner[at][order]
        apart = (np.diff(notice, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0) | (np.diff(start, prepend=0) > SLACK)
        group = np.cumsum(apart) - 1
        if not len(group):
            return
        distinct = np.unique(group * len(self.weights) + word)
        found = np.bincount(distinct // len(self.weights), self.weights[distinct % len(self.weights)])
        heads = np.flatnonzero(apart)
        lasts = np.append(heads[1:], len(start)) - 1
        share = found / np.maximum(self.totals[notice[heads]], 1e-9)
        for g in np.flatnonzero(share >= ENOUGH):
            yield int(notice[heads[g]]), int(text[heads[g]]), int(start[heads[g]]), int(start[lasts[g]]), min(1.0, float(share[g]))


def phrase_places(numbers: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where ``phrase`` begins in ``numbers``."""
    at = np.flatnonzero(numbers[:max(0, len(numbers) - len(phrase) + 1)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[numbers[at + k] == phrase[k]]
    return at


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence notices and phrases in every text.

    Words are runs of ASCII letters and digits and all characters beyond ASCII,
    with A-Z lowered.  Returns one row per document: ``doc_id``, ``n_words`` and
    ``places``, an array of ``label``, ``word`` (where it begins, from 0), ``share`` (how much of the
    notice's rare words stands there, 1 for a phrase) and ``is_phrase``.  All places of
    ``phrases`` are listed.  Of ``notices``, nearby places that agree count as one.  Null and
    empty texts have no words; repeated rows and rows without an id are returned as they came.
    """
    known = Vocabulary(notices, phrases)
    index = RareWordIndex(known, word_weights(docs, known))

    def places(words: Words, numbers: np.ndarray, owner: np.ndarray) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in words.bounds[1:]]

        def add(text: int, label: str, at: int, share: float, is_phrase: bool) -> None:
            found[text].append({"label": label, "word": int(at - words.bounds[text]), "share": share, "is_phrase": is_phrase})

        for label, phrase in known.phrases:
            at = phrase_places(numbers, phrase)
            for place in at[owner[at] == owner[at + len(phrase) - 1]]:
                add(owner[place], label, place, 1.0, True)
        for notice, text, first, last, share in index.candidates(numbers, owner):
            label, usual, keys = known.notices[notice]
            begin, end = words.bounds[text], words.bounds[text + 1]
            around = numbers[max(begin, first - SLACK):min(end, last + len(usual) + SLACK)]
            if all(len(phrase_places(around, key)) for key in keys):
                add(text, label, max(begin, first), share, False)
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64()), ("is_phrase", pa.bool_())]))
        for batch in batches:
            for part in slices(batch, "text"):
                words, numbers, owner = text_words(part, known)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(places(words, numbers, owner), kind)],
                                                 ["doc_id", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, places array<struct<label: string, word: bigint, share: double, is_phrase: boolean>>")
