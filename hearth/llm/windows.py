"""Stretches of windows that share a minimizer, the unit in which repeats are sought."""

from __future__ import annotations

import numpy as np

from hearth.llm.text import SpanHasher


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, by doubling."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


#: Windows handled at once; their positions must fit the low bits of a hash.
_MOST = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)


def window_runs(codes: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Neighbouring windows of ``length`` units with the same minimizer, as one run.

    Equal windows have equal minimizers wherever they stand, so repeats of a
    window are found among runs with the same ``key``. ``span`` hashes all that
    a run covers. Windows never cross the texts that ``offsets`` bounds, and no
    run holds the same window twice.
    """
    fits = np.ones(max(0, len(codes) - length + 1), bool)
    for end in offsets[1:-1]:
        fits[max(0, end - length + 1) : end] = False
    parts = [
        _runs(codes[at : at + _MOST + length - 1], fits[at : at + _MOST], length, at)
        for at in range(0, max(1, len(fits)), _MOST)
    ]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def _runs(codes: np.ndarray, fits: np.ndarray, length: int, base: int) -> dict[str, np.ndarray]:
    at = np.flatnonzero(fits)
    if not len(at):
        none = np.zeros(0, np.int64)
        return {"start": none, "count": none, "key": none.view(np.uint64), "span": none.view(np.uint64)}
    inner = max(1, length // 6)
    hasher = SpanHasher(codes)
    hashes = hasher.windows(inner)
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)  # the leftmost of equal hashes wins
    lowest = sliding_minimum(ranked, length - inner + 1)
    first = np.ones(len(at), bool)
    first[1:] = (lowest[at[1:]] != lowest[at[:-1]]) | (np.diff(at) > 1)
    heads = np.flatnonzero(first)
    start, count = at[heads], np.diff(np.append(heads, len(at)))
    return {
        "start": start + base,
        "count": count,
        "key": hashes[(lowest[start] & _PLACE).astype(np.int64)],
        "span": hasher.spans(start, start + count + length - 1),
    }
