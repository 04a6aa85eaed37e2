"""Finds words that repeat over and over within a text, and keeps one turn of each such run.

A grammar made from the texts does the searching. Pairs of neighbouring symbols
are replaced by new ones until each text is a single symbol, frequent pairs
first. A run lies in the smallest symbol that covers it and crosses the seam
between that symbol's two halves. So each symbol's seam is searched once, however
often the symbol occurs, and what it finds holds at all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text import SpanHasher, binary_parts, chunks, find_words, mix, word_codes

#: Possible periods compared at once.
_AT_ONCE = 1 << 21


def _ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of the given sizes, end to end: each element's range and its place there."""
    own = np.repeat(np.arange(len(sizes)), sizes)
    return own, np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class _Words:
    """The words of some texts, ready to tell how far two places agree."""

    def __init__(self, codes: np.ndarray):
        self._spans = SpanHasher(codes)
        windows = self._spans.windows(3)
        self._place = np.argsort(windows, kind="stable")  # equal triples side by side, by position
        self._rank = np.empty(len(windows), np.int64)
        self._rank[self._place] = np.arange(len(windows))
        ranked = windows[self._place]
        new = np.ones(len(windows), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        self._ordered = np.cumsum(new) * len(codes) + self._place
        self._base = self._ordered - self._place

    def again(self, at: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the three words at ``at`` stand again in ``least..most``: index into ``at``, and place."""
        base = self._base[self._rank[at]]
        low = np.searchsorted(self._ordered, base + least)
        own, step = _ranges(np.maximum(0, np.searchsorted(self._ordered, base + most, side="right") - low))
        return own, self._place[low[own] + step]

    def agreement(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``x`` and ``y`` on, or before them, are the same, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            a, b = (0 * middle, middle) if not back else (middle, 0 * middle)
            same = self._spans.spans(x - a, x + b) == self._spans.spans(y - a, y + b)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _seam_runs(words: _Words, start, seam, end, least: int, times: int):
    """Runs within ``start..end`` that hold the words on both sides of ``seam``: symbol, start, end, period.

    One side of the seam has at least two periods of a run. There, the three
    words about the seam stand again one period on.
    """
    found = []
    reach = np.minimum(end - seam, (end - start) // 2) // 2
    back = np.minimum(seam - start, (end - start) // 2) // 2
    for side, most, at in ((1, reach, seam - 1), (-1, back, seam - 2)):
        rules = np.flatnonzero((most > 0) & (end - start >= least) & (end - seam >= 1 + (side > 0)) & (seam - start >= 1 + (side < 0)))
        if not len(rules):
            continue
        near = at[rules]
        span = (near + 1, near + most[rules]) if side > 0 else (near - most[rules], near - 1)
        own, place = words.again(near, *span)
        for low in range(0, len(own), _AT_ONCE):
            rule, period = rules[own[low : low + _AT_ONCE]], np.abs(place - near[own])[low : low + _AT_ONCE]
            x = seam[rule] - (period if side < 0 else 0)
            first = x - words.agreement(x, x + period, x - start[rule], back=True)
            last = x + period + words.agreement(x, x + period, end[rule] - x - period)
            use = (last - first >= np.maximum(least, times * period)) & (first < seam[rule]) & (last > seam[rule])
            found.append((rule[use], first[use], last[use], period[use]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _chosen(weight: np.ndarray) -> np.ndarray:
    """Pairs to replace: of two that share a symbol the heavier, of equal ones every other."""
    around = np.concatenate([[-1], weight, [-1]])
    best = (weight >= 0) & (weight >= around[:-2]) & (weight >= around[2:])
    opens = best & ~np.concatenate([[False], best[:-1]])
    since = np.arange(len(weight)) - np.maximum.accumulate(np.where(opens, np.arange(len(weight)), 0))
    return best & (since % 2 == 0)


def _grammar(codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every occurrence of each new symbol: its number, start, seam and end, one batch a round."""
    symbol = np.unique(codes, return_inverse=True)[1].astype(np.uint64)
    names, start = np.uint64(len(codes)), np.arange(len(codes) + 1)
    final = np.zeros(len(codes) + 1, bool)  # no pair reaches over the end of a text
    final[bounds[1:]] = True
    repeats = True
    while True:
        joined = np.flatnonzero(~final[start[1:-1]])
        if not len(joined):
            return
        weight = np.full(len(symbol) - 1, -1, np.int64)
        if repeats:
            pairs = symbol[joined] << np.uint64(32) | symbol[joined + 1]
            kinds, kind, count = np.unique(pairs, return_inverse=True, return_counts=True)
            repeats = bool((count > 1).any())
            order = (count << 40) + (mix(kinds) >> np.uint64(24)).astype(np.int64)
            weight[joined] = np.where(count > 1, order, -1)[kind]
        if not repeats:
            weight[joined] = 0
            kind = np.arange(len(joined))
        which = np.zeros(len(weight), np.int64)
        which[joined] = kind
        taken = np.flatnonzero(_chosen(weight))
        yield which[taken], start[taken], start[taken + 1], start[taken + 2]
        symbol[taken] = names + which[taken].astype(np.uint64)
        names += np.uint64(int(which[taken].max()) + 1)
        stay = np.ones(len(start), bool)
        stay[taken + 1] = False
        symbol, start = symbol[stay[:-1]], start[stay]


def _merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of one period that share at least a period are one run; its smallest period counts."""
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    shift = period * (int(end.max()) + 1)  # keeps the furthest end of each period apart
    reach = np.maximum.accumulate(end + shift) - shift
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > reach[:-1] - period[1:])
    heads = np.flatnonzero(new)
    start, end, period = start[heads], np.maximum.reduceat(end, heads), period[heads]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[first], end[first], period[first]


def find_runs(codes: np.ndarray, bounds: np.ndarray, least: int = 6, times: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs, by start and then period; ``bounds`` are those of the texts."""
    parts = []
    if len(codes) >= least:
        words = _Words(codes)
        for symbol, start, seam, end in _grammar(codes, bounds):
            _, first = np.unique(symbol, return_index=True)
            own, low, high, period = _seam_runs(words, start[first], seam[first], end[first], least, times)
            if len(own):
                order = np.argsort(symbol, kind="stable")
                name = symbol[first][own]
                a, b = (np.searchsorted(symbol[order], name, side=side) for side in ("left", "right"))
                run, step = _ranges(b - a)
                moved = start[order[a[run] + step]] - start[first][own[run]]
                parts.append((low[run] + moved, high[run] + moved, period[run]))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = _merged(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


_RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def _collapse(least: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary_parts(batch.column("text"))
            for a, b in chunks(offsets):
                part = data[offsets[a] : offsets[b]]
                begins, ends, bounds = find_words(part, offsets[a : b + 1] - offsets[a])
                start, end, period = find_runs(word_codes(part, begins, ends, lower=False), bounds, least, times)
                level = np.zeros(len(begins) + 1, np.int64)
                np.add.at(level, start + period, 1)
                np.add.at(level, end, -1)
                keep = np.cumsum(level)[:-1] == 0
                text = np.searchsorted(bounds, start, side="right") - 1
                fields = [pa.array(x) for x in (start - bounds[text], end - start, period)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a), pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(
                            np.searchsorted(start, bounds).astype(np.int32), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
                        ),
                        _joined(part, begins[keep], ends[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return run


def _joined(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The words of each text with single spaces between them."""
    final = np.zeros(len(begins) + 1, bool)
    final[bounds[1:]] = True
    sizes = ends - begins + ~final[1:]
    own, step = _ranges(sizes)
    at = begins[own] + step
    out = np.where(at < ends[own], data[np.minimum(at, len(data) - 1)], np.uint8(32)) if len(at) else data[:0]
    offsets = np.concatenate([[0], np.cumsum(sizes)])[bounds]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.binary())


def collapse_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """``doc_id, n_words, runs, collapsed``: each text with its periodic runs cut to one turn.

    A run is a longest stretch of words that repeats with a period at least
    ``times`` times, over at least ``least`` words; its smallest period counts.
    ``runs`` has ``start`` (word number from 0), ``length`` and ``period``, by
    start and then period. ``collapsed`` joins the words that stay by single
    spaces; a word goes if a run holds it after that run's first turn. Words are
    what white space separates, in their own case. Null and empty texts have no
    runs and an empty ``collapsed``. Repeated rows give repeated rows, other
    columns are ignored, and an empty table gives an empty result. A task needs
    memory in proportion to its longest text.
    """
    if least < 6 or times < 4:
        raise ValueError("runs need at least 6 words and 4 turns")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(_collapse(least, times), _RUNS).withColumn("collapsed", F.col("collapsed").cast("string"))
