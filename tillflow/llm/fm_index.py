"""A full-text index of word numbers: an FM-index over a wavelet matrix.

All queries are arrays, so thousands of phrases are searched at once.
"""

from __future__ import annotations

import numpy as np

#: Every such text place keeps its place in the suffix order.
SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in ascending order, by doubling the number
    of symbols that are compared until no two suffixes are alike."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:] + 1
        values, rank = np.unique(rank * (len(text) + 2) + after, return_inverse=True)
        if len(values) == len(text):
            return np.argsort(rank)
        step *= 2


class FMIndex:
    """``text`` holds numbers from 0 on."""

    def __init__(self, text: np.ndarray):
        text = np.append(text + 1, 0)  # 0 ends the text
        order = suffix_order(text)
        self.last = text[order - 1]  # the symbol before each suffix
        self.before = np.append(0, np.cumsum(np.bincount(text)))
        self.sampled = np.where(order % SAMPLE == 0, order, -1)
        self.levels, rest = [], self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            one = rest >> bit & 1 == 1
            ones = np.append(0, np.cumsum(one)).astype(np.int32)
            self.levels.append((bit, ones, len(rest) - int(ones[-1])))
            rest = np.concatenate([rest[~one], rest[one]])

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            one = ones[at].astype(np.int64)
            at = np.where(symbol >> bit & 1 == 1, zeros + one, at - one)
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes that start with ``symbol`` go on before place ``at``."""
        return self.before[symbol] + self._down(symbol, at) - self._down(symbol, np.zeros_like(at))

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range in the suffix order of each phrase. Phrases are rows, each
        in its last ``lengths`` columns, and are matched from their ends."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            on = np.flatnonzero((lengths >= phrases.shape[1] - column) & (low < high))
            symbol = phrases[on, column] + 1
            there = symbol < len(self.before) - 1
            low[on[~there]] = high[on[~there]]
            on, symbol = on[there], symbol[there]
            low[on], high[on] = self.step(symbol, low[on]), self.step(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, at: np.ndarray) -> np.ndarray:
        """The text place of each suffix: walk back to a sampled one."""
        out, walked, on = np.zeros(len(at), np.int64), 0, np.arange(len(at))
        while len(on):
            place = self.sampled[at]
            done = place >= 0
            out[on[done]] = place[done] + walked
            on, at = on[~done], at[~done]
            at = self.step(self.last[at], at)
            walked += 1
        return out
