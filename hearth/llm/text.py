"""Texts of an Arrow batch as NumPy arrays: bytes, words and hashes of any span.

Every span hash comes from one running sum over the units (bytes or words), so
a million windows cost a few array operations and no string is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES // 4)
        steps = np.full((2, size), [[_BASE], [_BASE_INVERSE]], np.uint64)
        steps[:, 0] = 1
        _powers = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
    return _powers[0][:n], _powers[1][:n]


class SpanHasher:
    """Hashes of ``codes[start:end]`` for arrays of starts and ends."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _power_tables(len(codes) + 1)
        self._sum = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self._sum[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sum[ends] - self._sum[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every stretch of ``length`` units, by its start."""
        return mix((self._sum[length:] - self._sum[:-length]) * self._down[: len(self._sum) - length])


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text or binary column; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes; a longer text gets a range of its own."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, to
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of concatenated texts, and each text's first word.

    A word is a run of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return; texts never share a word.
    """
    word = ~_SPACE[data]
    filled = np.flatnonzero(np.diff(offsets))
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    first, last = offsets[filled], offsets[filled + 1] - 1
    opens[first] = word[first]
    closes[last] = word[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """A 64-bit hash for each word, optionally with A-Z in lower case."""
    return SpanHasher(BYTE_CODES[_LOWER[data] if lower else data]).spans(starts, ends)
