"""Suffix arrays, longest previous factors and suffix automata."""

from __future__ import annotations

import numpy as np


Levels = list[tuple[int, np.ndarray]]


def _packed(units: np.ndarray, bits: int, reach: int) -> np.ndarray:
    """Each position's next ``reach`` units in one number; zeros follow the last."""
    out = np.zeros(len(units), np.int64)
    for i in range(min(reach, len(units))):
        out[: len(units) - i] |= units[i:] << (bits * (reach - 1 - i))
    return out


def suffix_order(units: np.ndarray, depth: int) -> tuple[np.ndarray, Levels]:
    """Suffixes in order of their first ``depth`` units, by prefix doubling.

    ``units`` are whole numbers from 1. The first sort takes as many as fit one
    64-bit number. Also returns codes of every position's next units, for a
    number of lengths, from which common prefixes are read.
    """
    bits = int(units.max()).bit_length()
    reach = max(1, 63 // bits)
    levels = [(1 << i, _packed(units, bits, 1 << i)) for i in range((reach - 1).bit_length())]
    key = _packed(units, bits, reach)
    while True:
        order = np.argsort(key)
        ordered = key[order]
        ranks = np.empty(len(key), np.int64)
        ranks[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        levels.append((reach, ranks))
        if reach >= depth:
            return order, levels
        key = ranks * (len(units) + 1)
        key[:-reach] += ranks[reach:]
        reach *= 2


def common_prefix(levels: Levels, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to the sorted depth."""
    length = np.zeros(len(a), np.int64)
    for reach, codes in reversed(levels):
        last = len(codes) - reach
        x, y = a + length, b + length
        same = (np.maximum(x, y) <= last) & (codes[np.minimum(x, last)] == codes[np.minimum(y, last)]) if last >= 0 else False
        length += reach * same
    return length


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place, the nearest earlier place with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while True:
        open_ = open_[found[open_] >= 0]
        open_ = open_[values[found[open_]] >= values[open_]]
        if not len(open_):
            return found
        found[open_] = found[found[open_]]


def longest_previous_factor(units: np.ndarray, depth: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Longest match of each suffix with one that starts earlier, up to about ``depth`` units.

    With ``starts``, only the suffixes that it marks are compared; others get 0.

    In suffix order, the best earlier match of a position is one of its two
    neighbours with a smaller position: the previous and the next smaller value.
    """
    if not len(units):
        return np.zeros(0, np.int64)
    order, levels = suffix_order(units, depth)
    if starts is not None:
        order = order[starts[order]]
    best = np.zeros(len(units), np.int64)
    for places in (order, order[::-1]):
        near = previous_smaller(places)
        has = near >= 0
        at = places[has]
        best[at] = np.maximum(best[at], common_prefix(levels, at, places[near[has]]))
    return best


class SuffixAutomaton:
    """Recognises every stretch of the sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: list) -> None:
        """Adds a sequence; stretches never run from one sequence into another."""
        nexts, link, length = self.next, self.link, self.length
        last = 0
        for unit in sequence:
            if unit in nexts[last]:
                known = nexts[last][unit]
                last = known if length[known] == length[last] + 1 else self._split(last, known, unit)
                continue
            new, at = len(nexts), last
            nexts.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and unit not in nexts[at]:
                nexts[at][unit] = new
                at = link[at]
            if at >= 0:
                known = nexts[at][unit]
                link[new] = known if length[known] == length[at] + 1 else self._split(at, known, unit)
            last = new

    def _split(self, at: int, known: int, unit) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(unit) == known:
            self.next[at][unit] = copy
            at = self.link[at]
        return copy

    def matching_statistics(self, sequence: list) -> list[int]:
        """For each place, the longest known stretch that ends there."""
        nexts, link, length = self.next, self.link, self.length
        state = matched = 0
        out = []
        for unit in sequence:
            while state and unit not in nexts[state]:
                state = link[state]
                matched = length[state]
            if unit in nexts[state]:
                state = nexts[state][unit]
                matched += 1
            else:
                matched = 0
            out.append(matched)
        return out
