"""Suffix order of bytes and previous factors, in vectorised steps, for up to 2 GB of data."""

from __future__ import annotations

import numpy as np

STEP = 8  # bytes compared at once at the first level


class SuffixOrder:
    """The order of the suffixes at ``starts`` by their first ``length`` bytes, at least.

    Each start has ``length`` bytes (8 or more) of the data ahead. Suffixes
    are ranked by their first 8, 16, 32, ... bytes.
    """

    def __init__(self, data: bytes, starts: np.ndarray, length: int):
        raw = np.frombuffer(data, np.uint8)
        size, width = len(raw), STEP
        padded = np.concatenate([raw, np.zeros(STEP, np.uint8)]).astype(np.uint64)
        key = np.zeros(size, np.uint64)
        for k in range(STEP):
            key = (key << np.uint64(8)) | padded[k:k + size]
        rank = self._ranked(key)
        while True:
            if width <= length:  # the widest ranks that lie within the length tell which suffixes share it
                self.ranks, self.rest = rank, length - width
            if width >= length:
                break
            key = rank[:-1].astype(np.uint64)
            key *= np.uint64(size + 1)
            key[:max(0, size - width)] += rank[width:-1].astype(np.uint64)
            rank = self._ranked(key)
            width *= 2
        self.starts = starts[np.argsort(rank[starts], kind="stable")]

    def _ranked(self, key: np.ndarray) -> np.ndarray:
        """Ranks from 1; the end of the data has rank 0."""
        order = np.argsort(key)
        key = key[order]
        ranks = np.zeros(len(key) + 1, np.int32)
        ranks[order] = np.cumsum(np.append(True, key[1:] != key[:-1])[:len(key)], dtype=np.int32)
        return ranks

    def _shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffixes at a and b begin with the same ``length`` bytes: two ranges that overlap are the same."""
        ranks, rest = self.ranks, self.rest
        return (ranks[a] == ranks[b]) & (ranks[a + rest] == ranks[b + rest])

    def _smaller(self) -> np.ndarray:
        """For each place in suffix order, the last place before it that has a smaller position, or -1."""
        places = np.arange(-1, len(self.starts) - 1)
        position = np.append(self.starts, -1)  # place -1 is smaller than any
        while True:
            larger = np.flatnonzero(position[places] > self.starts)
            if not len(larger):
                return places
            places[larger] = places[places[larger]]

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix in order, whether its longest previous factor has ``length`` bytes, and whether it or a later one's has.

        A suffix's longest match with one that starts earlier is with the
        nearest smaller position before or after it in suffix order. The
        first of equal strings is such a position for the second.
        """
        before = self._smaller()
        self.starts = self.starts[::-1]
        after = len(self.starts) - 1 - self._smaller()[::-1]
        self.starts = self.starts[::-1]
        earlier, source = np.zeros((2, len(self.starts)), bool)
        for places, found in ((before, before >= 0), (after, after < len(self.starts))):
            found = np.flatnonzero(found)
            found = found[self._shared(self.starts[places[found]], self.starts[found])]
            earlier[found] = True
            source[places[found]] = True
        return earlier, earlier | source
