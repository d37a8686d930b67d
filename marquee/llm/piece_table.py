"""Token ids of text pieces, remembered so that each is encoded once.

Both tables start anew when they hold ``limit`` units, which bounds their
memory and leaves the ids as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

EncodeMany = Callable[[list[str]], Iterable[list[int]]]


def _room(array: np.ndarray, n: int) -> np.ndarray:
    return array if n <= len(array) else np.concatenate([array, np.zeros(max(n, len(array)), array.dtype)])


class IdRuns:
    """Runs of ids, numbered as they are added, in one flat array."""

    def __init__(self):
        self.n = 0
        self.ids = np.zeros(1 << 16, np.uint32)
        self.bounds = np.zeros(1 << 16, np.int64)  # run i is ids[bounds[i] : bounds[i + 1]]

    def add(self, runs: Iterable[list[int]]) -> None:
        runs = list(runs)
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        used, total = int(self.bounds[self.n]), int(lengths.sum())
        self.ids = _room(self.ids, used + total)
        self.bounds = _room(self.bounds, self.n + len(runs) + 1)
        self.ids[used : used + total] = np.fromiter((i for run in runs for i in run), np.uint32, total)
        self.bounds[self.n + 1 : self.n + 1 + len(runs)] = used + np.cumsum(lengths)
        self.n += len(runs)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered runs in a row, and how many each run has."""
        first = self.bounds[numbers]
        counts = self.bounds[numbers + 1] - first
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(first - ends + counts, counts) + np.arange(total)], counts


class _Numbers(dict):
    """Numbers pieces in the order they come; ``fresh`` holds those not yet encoded."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.fresh.append(piece)
        return number


class PieceTable:
    """Encodes lists of strings; ``limit`` counts characters."""

    def __init__(self, encode_many: EncodeMany, limit: int = 6_000_000):
        self.encode_many, self.limit = encode_many, limit
        self.numbers, self.runs, self.chars = _Numbers(), IdRuns(), 0

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each piece has."""
        if self.chars > self.limit:
            self.numbers, self.runs, self.chars = _Numbers(), IdRuns(), 0
        numbers = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
        if fresh := self.numbers.fresh:
            self.runs.add(self.encode_many(fresh))
            self.chars += sum(map(len, fresh)) + 8 * len(fresh)
            self.numbers.fresh = []
        return self.runs.take(numbers)


class HashedPieceTable:
    """Encodes words given by their 64-bit hashes, found for a whole array at
    once by open addressing; ``limit`` counts words."""

    def __init__(self, encode_many: EncodeMany, limit: int = 1_000_000):
        self.encode_many, self.limit = encode_many, limit
        self.mask = (1 << (2 * limit).bit_length()) - 1
        self._clear()

    def _clear(self) -> None:
        self.runs = IdRuns()
        self.keys = np.zeros(self.mask + 1, np.uint64)  # 0: free
        self.numbers = np.zeros(self.mask + 1, np.int32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the table, -1 for keys it lacks."""
        found = np.full(len(keys), -1)
        left, at = np.arange(len(keys)), (keys & np.uint64(self.mask)).astype(np.int64)
        while len(left):
            there = self.keys[at]
            hit = there == keys[left]
            found[left[hit]] = at[hit]
            on = ~hit & (there != 0)
            left, at = left[on], (at[on] + 1) & self.mask
        return found

    def _add(self, keys: np.ndarray) -> None:
        """Place distinct new keys, numbered in order."""
        left, at = np.arange(len(keys)), (keys & np.uint64(self.mask)).astype(np.int64)
        while len(left):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[left[free]]  # of several keys for one place the last one stays
            done = self.keys[at] == keys[left]
            self.numbers[at[done]] = self.runs.n + left[done]
            left, at = left[~done], (at[~done] + 1) & self.mask

    def encode(self, hashes: np.ndarray, text_of: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has;
        ``text_of(i)`` gives word ``i`` and is asked for new words alone."""
        hashes = np.maximum(hashes, np.uint64(1))
        at = self._find(hashes)
        if (at < 0).any():
            new, where = np.unique(hashes[at < 0], return_index=True)
            if self.runs.n + len(new) > self.limit:
                self._clear()
                new, where = np.unique(hashes, return_index=True)
                words = where
            else:
                words = np.flatnonzero(at < 0)[where]
            self._add(new)
            self.runs.add(self.encode_many([text_of(i) for i in words.tolist()]))
            at = self._find(hashes)
        return self.runs.take(self.numbers[at])
