"""A compressed full-text index over sequences of integer codes."""

from __future__ import annotations

import numpy as np

DEPTH = 32  # suffixes are ordered by so many codes, which serves patterns up to that length


def suffix_order(codes: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Positions sorted by the next ``depth`` codes (prefix doubling)."""
    rank, width = codes.astype(np.int64), 1
    while width < depth:
        after = np.zeros_like(rank)
        after[:len(rank) - width] = rank[width:] + 1
        _, rank = np.unique(rank * (int(after.max()) + 1) + after, return_inverse=True)
        width *= 2
    return np.argsort(rank, kind="stable")


class WaveletMatrix:
    """One bit vector for each binary digit of the codes, with running counts for each 64 bits."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        self.levels = []
        for bit in range(max(1, int(n_codes - 1).bit_length()) - 1, -1, -1):
            one = ((codes >> bit) & 1).astype(bool)
            padded = np.zeros((len(codes) // 64 + 1) * 64, bool)
            padded[:len(codes)] = one
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, int((~one).sum())))
            codes = np.concatenate([codes[~one], codes[one]])

    def rank(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Position of the first ``at`` codes' occurrences of ``code`` in the last level's order.

        The difference of two such positions is the number of occurrences between them.
        """
        for bit, words, before, zeros in self.levels:
            block = at >> 6
            low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & low)
            at = np.where((code >> bit) & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Backward search over ``codes``, whose values run from 0 to ``n_codes - 1``."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        self.places = suffix_order(codes)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=n_codes))])
        self.text = WaveletMatrix(codes[self.places - 1], n_codes)
        self.origin = self.text.rank(np.arange(n_codes), np.zeros(n_codes, np.int64))

    def search(self, codes: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which patterns ``codes[start:start + length]`` occur twice or more, and their ranges in ``places``."""
        live = np.arange(len(start))
        last = codes[start + length - 1]
        low, high = self.first[last], self.first[last + 1]
        for step in range(length - 2, -1, -1):
            many = high - low > 1
            live, low, high = live[many], low[many], high[many]
            code = codes[start[live] + step]
            shift = self.first[code] - self.origin[code]
            low, high = self.text.rank(code, low) + shift, self.text.rank(code, high) + shift
        many = high - low > 1
        return live[many], low[many], high[many]

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest text position in each range; ranges are equal or disjoint, as those of one length are."""
        ranges, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(ranges), np.int64)
        ends[which] = high
        bounds = np.column_stack([ranges, ends]).ravel()
        return np.minimum.reduceat(np.append(self.places, len(self.places)), bounds)[::2][which]
