"""A compressed full-text index over sequences of numbers, searched backwards.

The index keeps the Burrows-Wheeler transform of a text in a wavelet tree: one
bit vector for each bit of the symbols, packed into 64-bit words with a running
count of the ones before each word.  ``intervals`` extends many patterns at once by
one symbol to the left and returns the suffix interval of those that occur.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits; ``ones(i)`` counts those before position i."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def ones(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts any symbol before any position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, BitVector, int]] = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol stands before ``low`` and before ``high``."""
        start = np.zeros(len(symbol), np.int64)
        for bit, vector, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start, low, high = (
                np.where(one, zeros + ones, at - ones) for at, ones in ((x, vector.ones(x)) for x in (start, low, high))
            )
        return low - start, high - start


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by at least the next ``depth`` symbols, by doubling the compared length."""
    rank = text.astype(np.int64)
    length = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-length] = rank[length:] + 1
        both = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(both, kind="stable")
        length *= 2
        if length >= depth or length >= len(rank):
            return order
        ordered = both[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[: len(order)])


class FmIndex:
    """Index of ``text``, numbers from 1 on with 0 as a separator, for patterns of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        self.positions = suffix_order(text, depth + 1)
        symbols = int(text.max(initial=0)) + 1
        self.tree = WaveletTree(text[self.positions - 1], symbols.bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])

    def intervals(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end, in suffix order, of the occurrences of each row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.positions))
        live = np.arange(len(patterns))
        for symbol in patterns.T[::-1]:
            wanted = symbol[live]
            before, upto = self.tree.rank(wanted, low[live], high[live])
            low[live], high[live] = self.first[wanted] + before, self.first[wanted] + upto
            live = live[upto > before]
        return low, np.maximum(high, low)
