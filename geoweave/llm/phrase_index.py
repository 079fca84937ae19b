"""A searchable index of word codes: Burrows-Wheeler transform, wavelet matrix, sampled positions.

An FM-index (Ferragina and Manzini, 2000) finds every occurrence of a phrase by
narrowing a range of sorted suffixes one word at a time from the phrase's end.
All phrases are searched together, one NumPy step a word.
"""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling; only their first ``depth`` codes count, if given."""
    n, k = len(codes), 1
    rank = codes.astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - k] = rank[k:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.zeros(n, np.int64)
        new[1:] = np.cumsum(key[1:] != key[:-1])
        rank[order] = new
        k *= 2
        if k >= min(n, depth or n) or new[-1] == n - 1:
            return order


class PhraseIndex:
    """FM-index of a sequence of codes from 1; code 0 separates passages and is in no phrase."""

    def __init__(self, codes: np.ndarray, every: int = 16):
        # one end mark, lower than all codes, makes each suffix differ and stepping back exact
        codes = np.append(codes + 1, 0)
        order = suffix_order(codes)
        before = codes[order - 1].astype(np.int64)
        self.size = len(codes)
        top = int(codes.max(initial=0)) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=top))])
        self.levels = []
        for bit in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (before >> bit) & 1
            zeros_before = np.concatenate([[0], np.cumsum(1 - ones)])
            self.levels.append((bit, ones, zeros_before))
            before = np.concatenate([before[ones == 0], before[ones == 1]])
        sampled = order % every == 0
        self.sampled, self.rank_sampled, self.position = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each code occurs among the first ``at`` symbols of the transform."""
        low, at = np.zeros_like(at), at.copy()
        for bit, _, zeros in self.levels:
            one, z = (code >> bit) & 1 == 1, zeros[-1]
            low, at = (np.where(one, z + x - zeros[x], zeros[x]) for x in (low, at))
        return at - low

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of phrases, given as rows of codes padded on the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for k in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((length > k) & (high > low))
            code = phrases[live, k] + 1
            known = code < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, code = live[known], code[known]
            low[live], high[live] = (self.smaller[code] + self.rank(code, x[live]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back through the text until a sampled one is met."""
        out, steps, rest = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(rest):
            hit = self.sampled[rows]
            out[rest[hit]] = self.position[self.rank_sampled[rows[hit]]] + steps
            rest, rows, steps = rest[~hit], self._back(rows[~hit]), steps + 1
        return out

    def _back(self, rows: np.ndarray) -> np.ndarray:
        """The suffix one symbol longer than each given one."""
        code, low, at = np.zeros_like(rows), np.zeros_like(rows), rows
        for bit, ones, zeros in self.levels:
            one, z = ones[at] == 1, zeros[-1]
            code = code | (one.astype(np.int64) << bit)
            low, at = (np.where(one, z + x - zeros[x], zeros[x]) for x in (low, at))
        return self.smaller[code] + at - low
