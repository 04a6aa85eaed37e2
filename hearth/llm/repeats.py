"""Finds every window of bytes or words that also starts earlier in the corpus.

1. Each text is cut into runs of windows that share a minimizer. Equal windows
   have equal minimizers, so only runs with the same key can hold repeats.
2. Runs meet by key. A run whose whole text occurred before is repeated as a
   whole, and a key seen once is done. A batch sends each run text only once,
   so a passage that a third of all documents share costs a few rows a task.
3. Where runs share a key but differ, as at the edges of a shared passage,
   their texts are compared by a matcher such as a suffix array. Keys with very
   many different runs are compared window by window instead, which spreads.

The result is the same for any layout of the input. Texts with the same id and
content count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.storage import stored
from hearth.llm.text import BYTE_CODES, SpanHasher, binary_parts, chunks, find_words, mix, word_codes
from hearth.llm.windows import window_runs

#: From so many different runs of one key, windows are compared one by one.
CROWDED = 2000
_CROWDED_IN_BATCH = 64
_COMPARED = 1500
_OPEN, _REPEATED, _SINGLE, _WITNESS = range(4)
_RUNS = "route long, key long, span long, doc_id long, start long, count long, state int"


@dataclass(frozen=True)
class Units:
    """What texts are made of: bytes, or words. Returns codes, text bounds, and byte starts and ends."""

    words: bool

    def read(self, data: np.ndarray, offsets: np.ndarray):
        if not self.words:
            at = np.arange(len(data) + 1)
            return BYTE_CODES[data], offsets, at[:-1], at[1:]
        starts, ends, bounds = find_words(data, offsets)
        return word_codes(data, starts, ends, lower=False), bounds, starts, ends


#: Gets the codes of texts end to end, their bounds and a length; marks starts of windows found earlier.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _batch(schema: str, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: columns[name] for name in (c.split()[0] for c in schema.split(", "))})


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = binary_parts(batch.column("text"))
    for a, b in chunks(offsets):
        yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def _starts_of_groups(*keys: np.ndarray) -> np.ndarray:
    first = np.ones(len(keys[0]), bool)
    if len(first):
        first[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return first


def _find_runs(units: Units, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64), []
            for a, _, data, offsets in _texts(batch):
                codes, bounds, _, _ = units.read(data, offsets)
                runs = window_runs(codes, bounds, length)
                text = np.searchsorted(bounds, runs["start"], side="right") - 1
                found.append(runs | {"start": runs["start"] - bounds[text], "doc_id": ids[a + text]})
            if found:
                yield _preaggregated({k: np.concatenate([f[k] for f in found]) for k in found[0]})

    return run


def _preaggregated(r: dict[str, np.ndarray]) -> pa.RecordBatch:
    order = np.lexsort((r["start"], r["doc_id"], r["span"], r["key"]))
    r = {k: v[order] for k, v in r.items()}
    by_key, by_span = _starts_of_groups(r["key"]), _starts_of_groups(r["key"], r["span"])
    head = np.maximum.accumulate(np.where(by_span, np.arange(len(order)), 0))
    copy = (r["doc_id"] != r["doc_id"][head]) | (r["start"] != r["start"][head])
    heads = np.flatnonzero(by_key)
    many = np.add.reduceat(by_span.astype(int), heads) > _CROWDED_IN_BATCH if len(heads) else np.zeros(0, bool)
    crowded = np.repeat(many, np.diff(np.append(heads, len(order))))
    state = np.where(copy, _REPEATED, np.where(crowded, _SINGLE, _OPEN)).astype(np.int32)
    r["route"] = np.where(state == _OPEN, r["key"], mix(r["doc_id"].astype(np.uint64) + r["span"]))
    witness = {k: v[heads[many]] for k, v in r.items()}
    witness["route"] = witness["key"]
    r = {k: np.concatenate([v, witness[k]]) for k, v in r.items()}
    state = np.concatenate([state, np.full(many.sum(), _WITNESS, np.int32)])
    return _batch(_RUNS, state=state, **{k: _signed(v) for k, v in r.items()})


def _cut(units: Units, length: int):
    """Texts of the runs to compare, or hashes of their windows where a key is crowded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("runs")
            for a, b, data, offsets in _texts(batch):
                codes, bounds, begins, ends = units.read(data, offsets)
                part = runs.slice(a, b - a)
                own, flat = np.repeat(np.arange(b - a), part.value_lengths().to_numpy()), part.flatten()
                start, count, key, single = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                at = start + bounds[own]
                whole = np.flatnonzero(~single)
                left, right = begins[at[whole]], ends[at[whole] + count[whole] + length - 2]
                texts = [data[x:y].tobytes() for x, y in zip(left, right, strict=True)]
                yield _segments(key[whole], np.zeros(len(whole), np.int64), ids[a + own[whole]], start[whole], texts)
                if not single.any():
                    continue
                n = count[single]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                first, doc = np.repeat(at[single], n) + step, np.repeat(ids[a + own[single]], n)
                yield _segments(
                    np.repeat(key[single], n), _signed(SpanHasher(codes).spans(first, first + length)),
                    doc, np.repeat(start[single], n) + step, [None] * len(first),
                )

    return run


_SEGMENTS = "key long, window long, doc_id long, start long, text binary"


def _segments(key, window, doc_id, start, text) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*(pa.array(x, pa.int64()) for x in (key, window, doc_id, start)), pa.array(text, pa.binary())],
        names=[c.split()[0] for c in _SEGMENTS.split(", ")],
    )


def _whole_keys(rows: pa.Table) -> Iterator[pa.Table]:
    """Slices of about ``_COMPARED`` rows that don't part a key, small enough for a processor's cache."""
    key, at = rows.column("key").to_numpy(), 0
    while at < len(key):
        to = int(np.searchsorted(key, key[min(at + _COMPARED, len(key)) - 1], side="right"))
        yield rows.slice(at, to - at)
        at = to


def _match(units: Units, length: int, matcher: Matcher):
    """Compares the texts of each key; rows come sorted by key, then by place in the corpus."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        key, doc, start = (rows.column(c).to_numpy() for c in ("key", "doc_id", "start"))
        data, offsets = binary_parts(rows.column("text").combine_chunks())
        codes, bounds, _, _ = units.read(data, offsets)
        at = np.flatnonzero(matcher(codes, bounds, key, length))
        text = np.searchsorted(bounds, at, side="right") - 1
        at = at - bounds[text]
        first = _starts_of_groups(text, at - np.arange(len(at)))
        heads = np.flatnonzero(first)
        return _batch(
            "doc_id long, start long, count long",
            doc_id=doc[text[heads]], start=start[text[heads]] + at[heads], count=np.diff(np.append(heads, len(at))),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.nbytes for x in held) < 1_000_000:
                continue
            rows = pa.Table.from_batches(held)
            key = rows.column("key").to_numpy()
            done = int(np.searchsorted(key, key[-1]))
            yield from map(compared, _whole_keys(rows.slice(0, done)))
            held = rows.slice(done).combine_chunks().to_batches()
        if held:
            yield from map(compared, _whole_keys(pa.Table.from_batches(held)))

    return run


def _earliest(*keys: str):
    return F.min(F.struct("doc_id", "start")).over(Window.partitionBy(*keys))


def repeated_windows(texts: DataFrame, units: Units, length: int, matcher: Matcher) -> DataFrame:
    """``doc_id, start, count`` of neighbouring windows that also start earlier.

    ``texts`` has ``doc_id`` and ``text``. Earlier means a smaller id, or an
    earlier start in the same document.
    """
    place = F.struct("doc_id", "start")
    met = (
        texts.mapInArrow(_find_runs(units, length), _RUNS)
        .withColumn("earliest", _earliest("route", "span"))
        .withColumn("met", F.count("*").over(Window.partitionBy("route")))
        .withColumn("differ", F.min("span").over(Window.partitionBy("route")) != F.max("span").over(Window.partitionBy("route")))
        .withColumn("crowded", (F.max("state").over(Window.partitionBy("route")) == _WITNESS) | (F.col("met") > CROWDED))
    )
    repeated = (F.col("state") == _REPEATED) | ((F.col("state") == _OPEN) & (place > F.col("earliest")))
    compare = (F.col("state") == _SINGLE) | ((F.col("state") == _OPEN) & (F.col("differ") | F.col("crowded")))
    runs = stored(
        met.select(
            "doc_id", "start", "count", "key", repeated.alias("repeated"),
            ((F.col("state") == _SINGLE) | F.col("crowded")).alias("single"), compare.alias("compare"),
        ).where("repeated or compare"),
        "window_runs",
    )
    to_cut = runs.where("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "key", "single")).alias("runs"))
    segments = stored(texts.join(to_cut, "doc_id").mapInArrow(_cut(units, length), _SEGMENTS), "window_texts")
    matched = (
        segments.where("text is not null").repartition("key").sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(_match(units, length, matcher), "doc_id long, start long, count long")
    )
    alone = (
        segments.where("text is null").withColumn("earliest", _earliest("key", "window"))
        .where(place > F.col("earliest")).select("doc_id", "start", F.lit(1).cast("long").alias("count"))
    )
    return runs.where("repeated").select("doc_id", "start", "count").union(matched).union(alone)


_KEPT = "doc_id long, n_units long, n_removed long, n_spans long, kept binary"


def _remove(units: Units, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("doc_id"), batch.column("runs")
            for a, b, data, offsets in _texts(batch):
                _, bounds, begins, ends = units.read(data, offsets)
                part = runs.slice(a, b - a)
                own = np.repeat(np.arange(b - a), part.fill_null([]).value_lengths().to_numpy())
                start, count = (part.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
                level = np.zeros(len(begins) + 1, np.int64)
                np.add.at(level, start + bounds[own], 1)
                np.add.at(level, start + bounds[own] + count + length - 1, -1)
                gone = np.cumsum(level)[:-1] > 0
                opens = gone & ~np.concatenate([[False], gone[:-1]])
                opens[bounds[:-1][bounds[:-1] < len(gone)]] |= gone[bounds[:-1][bounds[:-1] < len(gone)]]
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, opens))
                kept = [
                    _joined(units, data, begins, ends, gone, x, y) for x, y in zip(bounds[:-1], bounds[1:], strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(a, b - a), *(pa.array(np.diff(x)) for x in (bounds, removed, spans)), pa.array(kept, pa.binary())],
                    names=[c.split()[0] for c in _KEPT.split(", ")],
                )

    return run


def _joined(units: Units, data, begins, ends, gone, x: int, y: int) -> bytes:
    keep = np.flatnonzero(~gone[x:y]) + x
    if not units.words:
        return data[keep].tobytes()
    raw = data.tobytes()
    return b" ".join(raw[p:q] for p, q in zip(begins[keep].tolist(), ends[keep].tolist(), strict=True))


def without_repeats(docs: DataFrame, units: Units, length: int, matcher: Matcher) -> DataFrame:
    """Each document with its repeated windows removed; see ``repeated_windows``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    gone = repeated_windows(texts, units, length, matcher).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return texts.join(gone, "doc_id", "left").mapInArrow(_remove(units, length), _KEPT)
