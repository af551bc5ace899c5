"""Words of a batch of texts as flat NumPy arrays.

A batch of texts is one byte buffer.  Words are runs of bytes outside ASCII
white space; each gets a 64-bit hash from prefix sums over the buffer, so no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes that part words: ASCII white space, or every ASCII byte but letters and digits.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 2_000_000


class Words(NamedTuple):
    """Words of several texts: ``hashes[bounds[i]:bounds[i + 1]]`` are text i's."""

    hashes: np.ndarray
    bounds: np.ndarray


class PlacedWords(NamedTuple):
    """The same with each word's place: word k is ``data[starts[k]:ends[k]]``,
    with ``data`` the bytes of all texts in a row."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces whose ``column`` holds about ``limit`` bytes."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(np.diff(_buffer(batch.column(column))[1]))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and where each begins; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, lower: bool = False, parting: np.ndarray = WHITE) -> Words:
    """Hash every word; ``lower`` reads A-Z as a-z."""
    return Words(*placed_words(texts, lower, parting)[:2])


def placed_words(texts: pa.Array, lower: bool = False, parting: np.ndarray = WHITE) -> PlacedWords:
    """Hash and place every word; ``lower`` reads A-Z as a-z for the hashes."""
    data, offsets = _buffer(texts)
    size = len(data)
    if not size:
        return PlacedWords(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), *[np.zeros(0, np.int64)] * 2, data)
    inside = ~parting[data]
    opens = np.zeros(size + 1, bool)  # a text begins here
    opens[offsets] = True
    starts = np.flatnonzero(inside & (opens[:-1] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (opens[1:] | np.concatenate((~inside[1:], [True])))) + 1
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    powers = np.full(size, _BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values[data] * np.cumprod(powers), out=sums[1:])
    powers[1:] = _BASE_INVERSE
    hashes = mixed((sums[ends] - sums[starts]) * np.cumprod(powers)[starts])
    return PlacedWords(hashes, np.searchsorted(starts, offsets), starts, ends, data)
