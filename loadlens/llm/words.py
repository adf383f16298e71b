"""Words and their 64-bit hashes for whole Arrow batches of text, without a Python loop over words.

A word is a longest run of bytes that are not a space or one of the controls
0x09-0x0D, so any other white space belongs to words. The hash of any byte
range is a difference of prefix sums of a polynomial over the bytes, which makes
words, lines, prefixes and whole texts cost the same. Two different words
share a hash with a chance of about 2**-50; operators count on that.
NULL and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[65:91] = _BYTES[97:123]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
SPACED = _IN_WORD
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_POWERS = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS[base]
    if len(have) < n:
        have = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.cumprod(have)
    return have[:n]


@dataclass
class Texts:
    """Some whole texts of one batch.

    ``data`` holds their bytes back to back and ``offsets`` where each begins.
    Word i covers bytes ``starts[i]:ends[i]``, has the hash ``hashes[i]``, and the words of
    text d are those from ``bounds[d]`` to ``bounds[d + 1]``. ``first`` is the row of the first text in its batch.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(self.n), self.counts)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges starts:ends."""
        spread = (self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, len(self.sums))[starts]
        return mix(spread + (ends - starts).astype(np.uint64))

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words inside one text, and the place of each run's first word."""
        places = np.flatnonzero(np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes)) >= k)
        return combine([self.hashes[places + j] for j in range(k)]), places


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash of several in order."""
    total = np.zeros(len(parts[0]), np.uint64)
    for x in parts:
        total = mix(total * np.uint64(_BASE) + x)
    return total


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string column; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def split_texts(column: pa.Array, lower: bool = False, letters: np.ndarray = SPACED, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Walk over a string column in chunks of whole texts.

    ``lower`` ignores the case of A-Z; ``letters`` tells which bytes words are made of.
    """
    at, data = text_buffers(column)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + chunk_bytes, "right")) - 1)
        yield find_words(first, data[at[first] : at[last]], at[first : last + 1] - at[first], lower, letters)
        first = last


def runs(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``letters`` inside each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def find_words(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool, letters: np.ndarray) -> Texts:
    """The words of some whole texts, whose bytes are back to back in ``data``."""
    starts, ends = runs(data, offsets, letters)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTES_LOWER if lower else _BYTES)[data] * _powers(_BASE, len(data)), out=sums[1:])
    texts = Texts(first, data, offsets, starts, ends, np.searchsorted(starts, offsets), sums[:0], sums)
    texts.hashes = texts.range_hashes(starts, ends)
    return texts


def joined_words(t: Texts, starts: np.ndarray, size: int) -> pa.Array:
    """The ``size`` words from each word of ``starts`` on, in lower case (A-Z) and parted by one space."""
    words = (starts[:, None] + np.arange(size)).ravel()
    # Each word is copied with the byte after it, which becomes the space; a phrase drops its last one.
    lengths = t.ends[words] - t.starts[words] + 1
    lengths[size - 1 :: size] -= 1
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(t.starts[words] - ends + lengths, lengths)
    out = LOWER[t.data[at]]
    spaces = np.ones(len(words), bool)
    spaces[size - 1 :: size] = False
    out[ends[spaces] - 1] = 0x20
    offsets = np.concatenate(([0], ends[size - 1 :: size])).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(out))
