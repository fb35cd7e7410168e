"""Whole Arrow text columns as numpy byte arrays: slices, words, hashes, blobs.

A text column is one byte buffer with row offsets.  Working on that buffer
finds and hashes every word of a few thousand documents in a handful of numpy
calls.  Slices are bounded in bytes, so memory doesn't depend on batch sizes;
a single longer text is a slice of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Lower-cases A-Z and leaves every other byte, so multi-byte characters stay whole.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverse_powers", _BASE_INVERSE)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            globals()[name] = np.cumprod(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class TextSlice:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch as bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Consecutive row ranges of a string column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield TextSlice(first, data[part[0] : part[-1]], part - part[0])
        first = last


@dataclass
class Words:
    """Words of a slice in order; row r holds words ``rows[r]`` to ``rows[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def split_words(part: TextSlice, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Maximal runs of bytes that aren't separators, with 64-bit content hashes."""
    data, offsets = part.data, part.offsets
    n = len(data)
    _grow_powers(n + 1)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    breaks = offsets[:-1][np.diff(offsets) > 0]
    begins[breaks] = inside[breaks]
    starts = np.flatnonzero(begins)
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(ends_here) + 1
    values = (LOWER_ASCII[data] if lower else data).astype(np.uint64)
    values += np.uint64(1)
    values *= _powers[:n]
    values[~inside] = 0
    sums = np.add.reduceat(values, starts) if len(starts) else np.zeros(0, np.uint64)
    hashes = mix(sums * _inverse_powers[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values, in order."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out *= np.uint64(_BASE)
        out += hashes[i : len(hashes) - size + 1 + i]
    return mix(out)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + counts[i] - 1`` for all i, one after the other."""
    counts = np.asarray(counts)
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(np.asarray(starts) - (ends - counts), counts)
