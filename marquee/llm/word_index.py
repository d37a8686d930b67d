"""A compressed full-text index over the words of many short texts.

The texts' Burrows-Wheeler transform is kept in a wavelet matrix: one bit a word
and level, packed, with the ones counted before every 64th.  Backward search looks
for many patterns at once, one numpy step for each of their words.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of each value before any position of a sequence."""

    def __init__(self, values: np.ndarray, n_values: int):
        starts, self.levels = np.zeros(n_values, np.int64), []
        every = np.arange(n_values)
        for bit in reversed(range(max(1, int(n_values - 1).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(values) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(values) // 8)] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((bit, packed, before, int(len(ones) - ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
            starts = self._step(self.levels[-1], every, starts)
        self.starts = starts

    @staticmethod
    def _step(level, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, packed, before, n_zeros = level
        inside = packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        ones = before[at >> 6] + np.bitwise_count(inside)
        return np.where(values >> bit & 1, n_zeros + ones, at - ones)

    def count(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each of ``values`` stands before the position beside it."""
        for level in self.levels:
            at = self._step(level, values, at)
        return at - self.starts[values]


class WordIndex:
    """An index over texts given as one array of words and their lengths."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        names, codes = np.unique(words, return_inverse=True)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        #: Where each word stands in the joined text, in which a 0 ends every text.
        self.places = np.arange(len(words)) + owner
        self.text = np.zeros(len(words) + len(lengths), np.int64)
        self.text[self.places] = codes + 1
        self.order = self._sorted_suffixes(len(lengths))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=len(names) + 1))])
        self.wavelets = WaveletMatrix(self.text[self.order - 1], len(names) + 1)

    def _sorted_suffixes(self, n_texts: int) -> np.ndarray:
        """The suffix array, by doubling; the ends of texts differ, so none compares beyond its own."""
        n = len(self.text)
        ends = self.text == 0
        ranks = self.text + n_texts
        ranks[ends] = np.arange(n_texts)
        reach = 1
        while True:
            further = np.zeros(n, np.int64)
            further[:-reach] = ranks[reach:] + 1
            keys = ranks * (n + n_texts + 2) + further
            order = np.argsort(keys)
            new = np.ones(n, np.int64)
            new[1:] = keys[order[1:]] != keys[order[:-1]]
            ranks[order] = np.cumsum(new) - 1
            if new.all() or reach >= n:
                return order
            reach *= 2

    def find_repeats(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the patterns of ``length`` words at ``starts`` in the joined text, those
        found more than once: which they are, and their ranges in ``order``.

        The matching statistic of a pattern is followed until it reaches ``length``
        or the pattern stands alone.
        """
        which = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text))
        for k in reversed(range(length)):
            word = self.text[starts[which] + k]
            low, high = (self.before[word] + self.wavelets.count(word, at) for at in (low, high))
            several = high - low > 1
            which, low, high = which[several], low[several], high[several]
        return which, low, high
