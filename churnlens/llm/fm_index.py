"""FM-index over a sequence of integer symbols, with all queries vectorised in numpy."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text, a suffix keeps its position.
SAMPLE_EVERY = 16


class _Bits:
    """Bit vector with constant-time rank."""

    def __init__(self, flags: np.ndarray):
        packed = np.zeros((len(flags) // 64 + 1) * 8, np.uint8)
        packed[:(len(flags) + 7) // 8] = np.packbits(flags, bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Number of set bits before i."""
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & below)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling.

    The first sort compares as many symbols as fit into 62 bits; later ones touch only suffixes
    that are still tied.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    h = max(1, 62 // bits)
    padded = np.concatenate((symbols, np.zeros(h, np.int64)))
    key = np.zeros(n, np.int64)
    for i in range(h):
        key = (key << bits) | padded[i:i + n]
    order, rank, tied = np.argsort(key), np.empty(n, np.int64), np.arange(n)
    key = key[order]
    while True:
        new = np.concatenate(([True], key[1:] != key[:-1]))
        first = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        rank[order[tied]] = first
        alone = new & np.concatenate((new[1:], [True]))
        tied, first = tied[~alone], first[~alone]
        if not len(tied):
            return order
        at = order[tied]
        # Of suffixes that end here, the shorter comes first, and all of them before the others.
        following = np.where(at + h < n, n + rank[np.minimum(at + h, n - 1)], n - 1 - at)
        key = first * (2 * n) + following
        by = np.argsort(key)
        order[tied], key = at[by], key[by]
        h *= 2


class FMIndex:
    """Index of `symbols`, where 0 separates texts and occurs in no phrase."""

    def __init__(self, symbols: np.ndarray):
        symbols = symbols.astype(np.int64)
        order = suffix_order(symbols)
        self.n, sigma = len(symbols), int(symbols.max()) + 1
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=sigma))))[:-1]
        before = symbols[order - 1]
        # A position after a separator keeps its place too, so that no walk crosses a separator.
        kept = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.marks, self.positions = _Bits(kept), order[kept]
        self.levels, column = [], before
        for shift in range(sigma.bit_length() - 1, -1, -1):
            ones = (column >> shift) & 1 == 1
            self.levels.append((shift, _Bits(ones), self.n - int(ones.sum())))
            column = np.concatenate((column[~ones], column[ones]))
        self.base = np.zeros(sigma, np.int64)
        self.base = self._descend(np.arange(sigma), np.zeros(sigma, np.int64))

    def _descend(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Number of occurrences of `symbol` before row i of the transformed text."""
        for shift, bits, zeros in self.levels:
            ones = bits.rank(i)
            i = np.where((symbol >> shift) & 1 == 1, zeros + ones, i - ones)
        return i - self.base[symbol]

    def _previous(self, i: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one symbol earlier."""
        symbol = np.zeros(len(i), np.int64)
        for shift, bits, zeros in self.levels:
            one, ones = bits.get(i), bits.rank(i)
            symbol |= one.astype(np.int64) << shift
            i = np.where(one, zeros + ones, i - ones)
        return self.starts[symbol] + i - self.base[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search. `phrases` has one phrase a row, aligned to the right. Returns the
        indexes of the phrases that occur, with the first row and the row after the last."""
        found = np.flatnonzero((phrases < len(self.starts)).all(axis=1))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), self.n)
        for k in range(1, phrases.shape[1] + 1):
            going = lengths[found] >= k
            symbol = phrases[found, -k]
            low = np.where(going, self.starts[symbol] + self._descend(symbol, low), low)
            high = np.where(going, self.starts[symbol] + self._descend(symbol, high), high)
            there = low < high
            found, low, high = found[there], low[there], high[there]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, each by walking back to a sampled one."""
        out, steps = np.empty(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            known = self.marks.get(rows)
            out[left[known]] = self.positions[self.marks.rank(rows[known])] + steps
            left, rows = left[~known], self._previous(rows[~known])
            steps += 1
        return out
