"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0D``, with
A-Z lower-cased. Work goes through a batch in slices of a few megabytes of
text, so memory follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
SHINGLE_WORDS = 5

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD1B54A32D192ED03)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE & (2**64 - 1), dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """Hashed words of consecutive texts: ``hashes``, and text i's words at ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, first: int, hashes: np.ndarray, bounds: np.ndarray):
        self.first = first
        self.hashes = hashes
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]

    def owners(self) -> np.ndarray:
        """For each word, the number of its text within this slice."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets from 0, bytes) of consecutive texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1)
        yield lo, offsets[lo : hi + 1] - offsets[lo], data[offsets[lo] : offsets[hi]]
        lo = hi


def hash_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and each text's bounds in them."""
    solid = ~SPACE[data]
    if not solid.any():
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    at = np.flatnonzero(solid)
    starts = np.flatnonzero(begins[at])
    lengths = np.diff(starts, append=len(at))
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    values = _BYTE_VALUES[LOWER[data[at]]] * powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64) * _STEP)
    return hashes, np.searchsorted(at[starts], offsets)


def word_slices(column: pa.Array) -> Iterator[Words]:
    for first, offsets, data in text_slices(column):
        yield Words(first, *hash_words(offsets, data))


def shingles(words: Words, size: int = SHINGLE_WORDS) -> Words:
    """All runs of ``size`` words, in order; a text with fewer words is one run, a text without words has none."""
    counts = np.diff(words.bounds)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    end = np.repeat(words.bounds[1:], runs)
    out = np.zeros(bounds[-1], np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * _STEP + np.where(start + k < end, padded[start + k], np.uint64(0))
    return Words(words.first, mix(out), bounds)


def hash_word(word: str) -> int:
    """The hash that the words of a text get, for one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_words(np.array([0, len(data)]), data)[0][0])
