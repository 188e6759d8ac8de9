"""A word n-gram trie whose levels are Elias-Fano sequences.

The first level holds words, the next two the words after each node of the level above, as rising keys: that
node's place, then the word. A rising sequence is kept as low bits and a unary-coded bit vector of high
parts; logarithms of the values stand beside it in 16 bits. A query finds its context once and then
searches only among that context's successors, whose places lead to the next level.
"""

from __future__ import annotations

import numpy as np

#: Logarithms to base 10 are stored in steps of this size.
STEP = 1 / 2048
#: Bits of a word's hash that tell the successors of one node apart.
WORD_BITS = 32


class EliasFano:
    """A strictly rising sequence of integers with membership search."""

    def __init__(self, keys: np.ndarray, universe: int):
        self.n = len(keys)
        self.shift = max(0, int(universe // max(self.n, 1)).bit_length() - 1)
        self.low = (keys & ((1 << self.shift) - 1)).astype(np.min_scalar_type((1 << self.shift) - 1))
        high = keys >> self.shift
        self.highest = int(universe >> self.shift)
        bits = np.zeros(((self.n + self.highest + 1) // 64 + 1) * 64, bool)
        bits[high + np.arange(self.n)] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(self.words).astype(np.int64))])

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many keys have a smaller high part: the place of the high-th zero bit, less the zeros before it."""
        nth = high - 1
        word = np.searchsorted(self.zeros, np.maximum(nth, 0), side="right") - 1
        rest, free = np.maximum(nth, 0) - self.zeros[word], ~self.words[word]
        place = np.zeros(len(high), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            part = (free >> place.astype(np.uint64)) & np.uint64((1 << half) - 1)
            some = np.bitwise_count(part).astype(np.int64)
            past = rest >= some
            rest, place = rest - some * past, place + half * past
        return np.where(high > 0, word * 64 + place - nth, 0)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of every key in the sequence, or -1."""
        if not self.n:
            return np.full(len(keys), -1, np.int64)
        high, low = keys >> self.shift, keys & ((1 << self.shift) - 1)
        start, end = self._before(high), self._before(high + 1)
        at, to = start.copy(), end.copy()
        while (open_ := at < to).any():
            middle = (at + to) >> 1
            less = open_ & (self.low[np.minimum(middle, self.n - 1)] < low)
            at, to = np.where(less, middle + 1, at), np.where(open_ & ~less, middle, to)
        hit = (at < end) & (self.low[np.minimum(at, self.n - 1)] == low)
        return np.where(hit, at, -1)


class Successors:
    """One level: the words after each node of the level above, with their counts."""

    def __init__(self, nodes: int, keys: np.ndarray, counts: np.ndarray):
        """Counts of words below ``nodes`` nodes; a key is a node's place << WORD_BITS | word."""
        keys, at = np.unique(keys, return_inverse=True)
        self.keys = EliasFano(keys, max(nodes, 1) << WORD_BITS)
        self.logs = np.round(np.log10(np.bincount(at, counts, len(keys))) / STEP).astype(np.int16)

    def find(self, nodes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of every word below its node, or -1, and its stored logarithm + 1, or 0. Nothing is below node -1."""
        place, log = np.full(len(words), -1, np.int64), np.zeros(len(words), np.int16)
        known = np.flatnonzero(nodes >= 0)
        place[known] = self.keys.find((nodes[known] << WORD_BITS) | words[known])
        seen = place >= 0
        log[seen] = self.logs[place[seen]] + 1
        return place, log
