"""Joins documents on the Jaccard similarity of their word n-grams, rare n-grams first.

1. Every document's n-grams are put in one order, rare ones first. Two documents
   that are similar enough share one of their first few n-grams, their prefixes.
2. Documents are joined on prefix n-grams. Candidates are dropped whose lengths,
   places in the order or parity bits rule out enough common n-grams. The bits
   bound how many n-grams only one of two sets has, which is what a suffix filter
   estimates from the rest of the order.
3. Each remaining pair is verified once, on full sets.

Each list of documents that share a prefix n-gram is first joined with one of its
documents. In a family of near copies that already connects most. Candidates among
documents that are still unconnected form families, which are verified in blocks.
So no task writes more than a row for each document it reads, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.storage import stored
from hearth.llm.text import SpanHasher, binary_parts, chunks, find_words, mix, word_codes

#: Counters of n-grams. Those of an n-gram that is in many more documents than the
#: root of all n-grams per counter stand out, whatever the size of the corpus.
COUNTERS = 1 << 20
#: Documents of one list compared at once.
BLOCK = 1024
_PAIRS_AT_ONCE = 1 << 16


def _ngrams(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every n-gram; a text with fewer words is one n-gram."""
    starts, ends, bounds = find_words(data, offsets)
    hasher, counts = SpanHasher(word_codes(data, starts, ends, lower=True)), np.diff(bounds)
    own, at = np.repeat(np.arange(len(counts)), counts), np.arange(len(starts))
    use = (at + words <= bounds[own + 1]) | ((counts[own] < words) & (at == bounds[own]))
    at, own = at[use], own[use]
    return hasher.spans(at, np.minimum(at + words, bounds[own + 1])), own


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) % COUNTERS


def _count(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            data, offsets = binary_parts(batch.column("text"))
            for a, b in chunks(offsets):
                hashes, _ = _ngrams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
                counts += np.bincount(_counter(hashes), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    return run


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How often n-grams occur, by counter: ``COUNTERS`` numbers at any corpus size."""
    counted = texts.select("text").mapInArrow(_count(words), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.int64)
    out[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return np.minimum(out, np.iinfo(np.uint32).max).astype(np.uint32)


def _ordered_sets(data, offsets, words: int, frequency: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, end to end, and their bounds: rare ones first, or by hash."""
    hashes, own = _ngrams(data, offsets, words)
    first = own if frequency is None else own << 32 | frequency[_counter(hashes)].astype(np.int64)
    order = np.lexsort((hashes, first))
    hashes, own = hashes[order], own[order]
    new = np.ones(len(own), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
    return hashes[new], np.searchsorted(own[new], np.arange(len(offsets)))


def _parity_bits(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At least two bits for each n-gram of a set, which flips one of them; and bounds in bytes."""
    sizes = np.diff(bounds)
    width = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(2 * sizes, 1)))).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(width)])
    own = np.repeat(np.arange(len(sizes)), sizes)
    at = ends[own] + (mix(hashes) & (width[own] - 1).astype(np.uint64)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=ends[-1]) & 1).astype(np.uint8)), ends // 8


_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, prefix array<long>, bits binary"


def _sign(words: int, percent: int, frequency: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary_parts(batch.column("text"))
            for a, b in chunks(offsets):
                hashes, bounds = _ordered_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words, frequency)
                sizes = np.diff(bounds)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[bounds] for x in (hashes, mix(hashes))]
                prefix = np.where(sizes > 0, sizes + percent * sizes // -100 + 1, 0)
                at = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes) < np.repeat(prefix, sizes)
                bits, ends = _parity_bits(hashes, bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a), pa.array(sizes), *(pa.array(np.diff(s).view(np.int64)) for s in sums),
                        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32), hashes[at].view(np.int64)),
                        pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(bits)]),
                    ],
                    names=[c.split()[0] for c in _SIGNED.split(", ")],
                )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary_parts(batch.column("text"))
            for a, b in chunks(offsets):
                hashes, bounds = _ordered_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words, None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))],
                    names=["doc_id", "shingles"],
                )

    return run


def _may_link(n_x, n_y, bits: np.ndarray, starts: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether the parity bits of sets ``x`` and ``y`` allow enough common n-grams.

    ``bits`` holds words of 64 bits, ``starts`` where each set's begin. The wider of two sets is folded.
    """
    widths = np.diff(starts)
    swap = widths[x] < widths[y]
    wide, slim = np.where(swap, y, x), np.where(swap, x, y)
    differ = np.zeros(len(x), np.int64)
    for a, b in {*zip(widths[wide].tolist(), widths[slim].tolist(), strict=True)}:
        use = np.flatnonzero((widths[wide] == a) & (widths[slim] == b))
        step = max(1, (1 << 22) // a)
        for part in (use[i : i + step] for i in range(0, len(use), step)):
            folded = np.bitwise_xor.reduce(bits[starts[wide[part], None] + np.arange(a)].reshape(-1, a // b, b), axis=1)
            differ[part] = np.bitwise_count(folded ^ bits[starts[slim[part], None] + np.arange(b)]).sum(axis=1)
    least = -(-percent * (n_x + n_y) // (100 + percent))
    return differ <= n_x + n_y - 2 * least


def _words_of(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [binary_parts(c) for c in columns]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts]) // 8
    return np.concatenate([data for data, _ in parts]).view(np.uint64), np.concatenate([[0], np.cumsum(sizes)])


def _likely(percent: int):
    """Pairs whose parity bits allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(len(batch))
            bits, starts = _words_of(batch.column("bits_a"), batch.column("bits_b"))
            n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array(_may_link(n_a, n_b, bits, starts, rows, rows + len(rows), percent)))

    return run


def _overlap_allows(n_a, n_b, at_a, at_b, percent: int, least=np.minimum, most=np.maximum):
    """Length and positional filter: at most so many n-grams before and after a common one can be common."""
    fits = 100 * least(n_a, n_b) >= percent * most(n_a, n_b)
    common = least(at_a, at_b) + least(n_a - at_a, n_b - at_b)
    return fits & ((100 + percent) * common >= percent * (n_a + n_b))


def _groups(table: pa.Table) -> tuple[pa.Table, np.ndarray, Iterator[tuple[int, int]]]:
    """A task's rows by group and id, the ids, and where each group starts and ends."""
    table = table.sort_by([("group", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    of = table["group"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
    return table, table["doc_id"].to_numpy(), zip(cuts, cuts[1:], strict=False)


def _lowest_reachable(names: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest name that each place is joined with by pairs ``x, y``, over any number of steps."""
    while True:
        before, low = names, np.minimum(names[x], names[y])
        names = names.copy()
        np.minimum.at(names, x, low)
        np.minimum.at(names, y, low)
        if (names == before).all():
            return names


def _candidates(percent: int):
    """Joins each list's documents of different components that may be linked, each to the lowest it can reach."""

    def run(table: pa.Table) -> pa.Table:
        table, ids, lists = _groups(table)
        size, at, label = (table[c].to_numpy() for c in ("n_shingles", "at", "component"))
        bits, starts = _words_of(table["bits"].combine_chunks())
        found = ids.copy()
        for low, high in lists:
            if (label[low:high] == label[low]).all():
                continue
            pairs, step = [], max(1, _PAIRS_AT_ONCE // (high - low))
            for i in range(low, high, step):
                x, y = (v.ravel() + o for v, o in zip(np.indices((min(step, high - i), high - low)), (i, low), strict=True))
                use = (x < y) & (label[x] != label[y]) & _overlap_allows(size[x], size[y], at[x], at[y], percent)
                x, y = x[use], y[use]
                use = _may_link(size[x], size[y], bits, starts, x, y, percent)
                pairs.append((x[use] - low, y[use] - low))
            found[low:high] = _lowest_reachable(ids[low:high], *(np.concatenate(p) for p in zip(*pairs, strict=True)))
        joined = found != ids
        return pa.table({"a": ids[joined], "b": found[joined]})

    return run


def _links(percent: int):
    """Verifies each family's documents of different components on full sets; links that connect them."""

    def family(ids: np.ndarray, label: np.ndarray, sets: pa.ListArray) -> Iterator[tuple[int, int]]:
        size, (kinds, column) = sets.value_lengths().to_numpy(), np.unique(sets.flatten().to_numpy(), return_inverse=True)
        bounds, has = np.concatenate([[0], np.cumsum(size)]), np.zeros(len(kinds), bool)
        for i in range(len(ids)):
            own = column[bounds[i] : bounds[i + 1]]
            has[own] = True
            common = np.add.reduceat(has[column], bounds[:-1], dtype=np.int64)
            has[own] = False
            near = np.flatnonzero(((100 + percent) * common >= percent * (size + size[i])) & (label != label[i]))
            for other in near[np.unique(label[near], return_index=True)[1]]:
                yield ids[i], ids[other]
            label[np.isin(label, label[near])] = label[i]
            if (label == label[0]).all():
                return

    def run(table: pa.Table) -> pa.Table:
        table, ids, families = _groups(table)
        label, sets = table["component"].to_numpy().copy(), table["shingles"].combine_chunks()
        found = [pair for low, high in families for pair in family(ids[low:high], label[low:high], sets.slice(low, high - low))]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def _in_tasks(groups: DataFrame) -> DataFrame:
    """Deals groups out to tasks: many small ones together, and large ones so that every two blocks of documents meet."""
    rows = groups.count()
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    small = F.pmod(F.xxhash64("group"), F.lit(max(256, rows // BLOCK)))
    return (
        groups.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("blocks = 1 or block <> other")
        .withColumn("task", F.when(F.col("blocks") == 1, small).otherwise(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))))
        .drop("blocks", "block", "other")
    )


def _full_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    return stored(texts.join(ids, "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, shingles array<long>"), "shingle_sets")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    sets = _full_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), words)
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common, total = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return both.where((100 + percent) * common >= percent * total).select("a", "b")


def _shared_lists(distinct: DataFrame) -> DataFrame:
    """``token, doc_id, n_shingles, at, hub``: documents that share a prefix n-gram, once for each set of documents."""
    postings = distinct.select("doc_id", "n_shingles", F.posexplode("prefix").alias("at", "token"))
    shared = stored(postings.groupBy("token").count().where("count > 1").select("token"), "shared_ngrams")
    postings = stored(postings.join(shared, "token"), "postings")
    lists = postings.groupBy("token").agg(
        F.min(F.struct(F.xxhash64("doc_id"), "doc_id", "n_shingles", "at")).alias("hub"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("y"),
    )
    lists = lists.groupBy("n", "x", "y").agg(F.min_by(F.struct("token", "hub"), "token").alias("list")).select("list.*")
    return stored(postings.join(lists, "token"), "ngram_lists")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: which documents links of enough similarity connect.

    Two documents are linked when their sets of ``words``-word n-grams, with A-Z in
    lower case, share at least ``percent`` of their union. ``component_id`` is the
    smallest id reachable over links, a document's own included. A text of fewer
    words is one n-gram; null and empty texts have none and no links. Ids should be
    unique: rows that repeat an id are one document. Other columns are ignored, and
    an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_sign(words, percent, _frequencies(texts, words)), _SIGNED), "ngram_signatures")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = stored(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "distinct_sets")
    distinct = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    lists, bits = _shared_lists(distinct), distinct.select("doc_id", "n_shingles", "bits")

    def column(name: str) -> Column:
        return F.col(f"hub.{name}")

    allowed = _overlap_allows(F.col("n_shingles"), column("n_shingles"), F.col("at"), column("at"), percent, F.least, F.greatest)
    hubs = lists.where((F.col("doc_id") != column("doc_id")) & allowed).select(F.col("doc_id").alias("a"), column("doc_id").alias("b")).distinct()
    hubs = hubs.join(bits.toDF("a", "n_a", "bits_a"), "a").join(bits.toDF("b", "n_b", "bits_b"), "b")
    links = stored(_verified(stored(hubs.mapInArrow(_likely(percent), "a long, b long"), "hub_pairs"), texts, words, percent), "hub_links")

    known = stored(components(links).withColumnRenamed("node", "doc_id"), "hub_components")
    labelled = lists.drop("hub").join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    undecided = labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    undecided = stored(labelled.join(undecided.select("token"), "token").withColumnRenamed("token", "group"), "undecided_lists")
    candidates = _in_tasks(undecided).join(bits.drop("n_shingles"), "doc_id").groupBy("task").applyInArrow(_candidates(percent), "a long, b long")
    families = components(candidates).toDF("doc_id", "group").join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    families = stored(families, "candidate_families")
    rest = _in_tasks(families).join(_full_sets(texts, families, words), "doc_id").groupBy("task").applyInArrow(_links(percent), "a long, b long")

    groups = components(links.union(rest)).withColumnRenamed("node", "first")
    named = firsts.join(groups, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return signed.join(stored(named, "set_components"), same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
