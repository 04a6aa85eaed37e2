"""Groups documents whose sets of word shingles are nearly equal.

1. Each document's shingles give a SuperMinHash signature. Documents with equal
   sets are one from here on.
2. Signatures are cut into bands. Documents that share a band are linked to one
   of them, if their signatures agree enough, and linked documents form a
   family. Where a band's documents are still in different families, all of
   them are compared with each other, so that families are a loose superset of
   the groups sought.
3. Within families, all full sets are compared exactly, in blocks of bounded
   size, and true links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.storage import stored
from hearth.llm.text import SpanHasher, binary_parts, chunks, find_words, mix, word_codes

#: A prime, so that steps of any size visit every slot. 35 bands of 7 slots
#: miss a pair of similarity 0.85 once in a million, one of 0.8 once in 4,000.
SLOTS = 251
BAND_ROWS = 7
#: Documents compared at once; larger families are compared block by block.
BLOCK = 1024
#: Tasks that groups of a single block are dealt out to.
SMALL_TASKS = 4096
_COLUMNS_AT_ONCE = 4096


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their bounds."""
    starts, ends, bounds = find_words(data, offsets)
    codes, counts = word_codes(data, starts, ends, lower=True), np.diff(bounds)
    hasher = SpanHasher(codes)
    own = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(codes))
    use = (at + words <= bounds[own + 1]) | ((counts[own] < words) & (at == bounds[own]))
    at, own = at[use], own[use]
    hashes = hasher.spans(at, np.minimum(at + words, bounds[own + 1]))
    order = np.lexsort((hashes, own))
    hashes, own = hashes[order], own[order]
    first = np.ones(len(own), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
    return hashes[first], np.searchsorted(own[first], np.arange(len(counts) + 1))


def super_min_hash(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A signature of ``SLOTS`` hashes for each set.

    Every element ranks all slots by a permutation of its own, and a slot goes
    to the element that ranks it first. Ranks are dealt out one at a time, to all
    sets together, and a set is done as soon as all its slots are taken.
    """
    sets = len(bounds) - 1
    signature = np.full(sets * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    own = np.repeat(np.arange(sets), np.diff(bounds))
    seed = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    slot, step = (seed % np.uint64(SLOTS)).astype(np.int64), ((seed >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    values = hashes
    for rank in range(SLOTS):
        target = own * SLOTS + slot
        ties = mix(values + np.uint64(rank)) >> np.uint64(8)
        np.minimum.at(signature, target, ties | np.uint64(min(rank, 254)) << np.uint64(56))
        full = (signature.reshape(sets, SLOTS) >> np.uint64(56)).max(axis=1) <= min(rank, 254)
        if full.any():
            going = ~full[own]
            own, slot, step, values = own[going], slot[going], step[going], values[going]
        if not len(own):
            break
        slot = slot + step
        slot[slot >= SLOTS] -= SLOTS
    return mix(signature).reshape(sets, SLOTS)


_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary_parts(batch.column("text"))
            for a, b in chunks(offsets, 1_000_000):
                hashes, bounds = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
                signature = super_min_hash(hashes, bounds)
                bands = np.zeros((b - a, SLOTS // BAND_ROWS), np.uint64)
                for row in range(BAND_ROWS):
                    bands = mix(bands + signature[:, row :: BAND_ROWS][:, : bands.shape[1]] + np.arange(bands.shape[1], dtype=np.uint64))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (hashes, mix(hashes))]
                slots = np.ascontiguousarray((signature & np.uint64(255)).astype(np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a), pa.array(np.diff(bounds)),
                        *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                        pa.array([x.tobytes() for x in slots], pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.ravel().view(np.int64)
                        ),
                    ],
                    names=[c.split()[0] for c in _SIGNED.split(", ")],
                )

    return run


def _agreeing(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (binary_parts(batch.column(c))[0].reshape(-1, SLOTS) for c in ("signature", "other"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(axis=1) >= least))

    return run


def _lowest_reachable(ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The smallest id that each one is linked to, over any number of steps."""
    label = ids
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], label[:, None]).min(axis=1))
        if (lower == label).all():
            return label
        label = lower


def _groups(table: pa.Table) -> tuple[pa.Table, np.ndarray, list[tuple[int, int]]]:
    """A task's rows by component and id, their ids, and where each component starts and ends."""
    table = table.sort_by([("component", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    of = table.column("component").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
    return table, table.column("doc_id").to_numpy(), list(zip(cuts, cuts[1:], strict=False))


def _agreeing_within(least: float):
    """Links each document to the smallest one that it agrees with in its band, over any number of steps."""

    def run(table: pa.Table) -> pa.Table:
        table, ids, groups = _groups(table)
        signatures = binary_parts(table.column("signature").combine_chunks())[0].reshape(-1, SLOTS)
        labels = []
        for x, y in groups:
            own = signatures[x:y]
            near = np.concatenate([(own[i : i + 64, None] == own[None]).mean(axis=2) >= least for i in range(0, y - x, 64)])
            labels.append(_lowest_reachable(ids[x:y], near))
        links = pa.table({"a": ids, "b": np.concatenate(labels)})
        return links.filter(pa.array(links["a"].to_numpy() != links["b"].to_numpy()))

    return run


def _undecided(banded: DataFrame, families: DataFrame) -> DataFrame:
    """``node, component``: documents of the bands, here components, that lie in several families.

    A band of two is decided, as its documents were compared. Of bands with the
    same documents one is enough.
    """
    family = F.coalesce("component", "doc_id")
    bands = banded.join(families.withColumnRenamed("node", "doc_id"), "doc_id", "left").groupBy("band").agg(
        F.count("*").alias("n"), F.min(family).alias("low"), F.max(family).alias("high"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("y"),
    )
    open_bands = bands.where("n > 2 and low <> high").groupBy("n", "x", "y").agg(F.min("band").alias("band"))
    return banded.join(open_bands.select("band"), "band").select(F.col("doc_id").alias("node"), F.col("band").alias("component"))


def _families(signed: DataFrame, similarity: float) -> DataFrame:
    banded = signed.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min_by("doc_id", F.xxhash64("band", "doc_id")).alias("hub"), F.count("*").alias("n"))
    pairs = banded.join(stored(shared.where("n > 1").select("band", "hub"), "shared_bands"), "band").where("doc_id <> hub")
    pairs = stored(pairs.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct(), "band_pairs")
    mine = signed.select(F.col("doc_id").alias("a"), "signature")
    hubs = signed.select(F.col("doc_id").alias("b"), F.col("signature").alias("other"))
    likely = pairs.join(mine, "a").join(hubs, "b").mapInArrow(_agreeing(similarity - 0.15), "a long, b long")
    families = stored(components(likely), "hub_families")
    undecided = stored(_undecided(banded, families), "undecided_bands")
    rows = undecided.count()
    if not rows:
        return families
    tasks = _in_blocks(undecided, max(SMALL_TASKS, rows // BLOCK))
    more = tasks.join(signed.select("doc_id", "signature"), "doc_id").groupBy("task").applyInArrow(_agreeing_within(similarity - 0.15), "a long, b long")
    return components(families.toDF("a", "b").union(more))


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary_parts(batch.column("text"))
            for a, b in chunks(offsets):
                hashes, bounds = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
                shingles = pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), batch.column("component").slice(a, b - a), shingles],
                    names=["doc_id", "component", "shingles"],
                )

    return run


def _common(shingles: np.ndarray, own: np.ndarray, sets: int) -> np.ndarray:
    """How many shingles each two sets have in common."""
    values, column, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    column, own = column[order], own[order]
    many = seen[column] > 1
    column, own = column[many], own[many]
    column = np.cumsum(np.concatenate([[0], np.diff(column) > 0])) if len(column) else column
    common = np.zeros((sets, sets), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS_AT_ONCE]))
        has = np.zeros((sets, min(_COLUMNS_AT_ONCE, int(column[-1]) + 1 - low)), np.float32)
        has[own[part], column[part] - low] = 1
        common += has @ has.T
    return common.astype(np.int64)


def _linked(percent: int):
    """Links each document to the smallest one of its component within a block."""

    def family(ids: np.ndarray, lists: pa.ListArray) -> np.ndarray:
        sizes = lists.value_lengths().to_numpy()
        own = np.repeat(np.arange(len(ids)), sizes)
        common = _common(lists.flatten().to_numpy(), own, len(ids))
        return _lowest_reachable(ids, 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))

    def run(table: pa.Table) -> pa.Table:
        table, ids, groups = _groups(table)
        lists = table.column("shingles").combine_chunks()
        labels = [family(ids[x:y], lists.slice(x, y - x)) for x, y in groups]
        return pa.table({"a": ids, "b": np.concatenate(labels)})

    return run


def _in_blocks(families: DataFrame, small_tasks: int = SMALL_TASKS) -> DataFrame:
    """Tasks of at most two blocks, so that each two documents of a family meet in one of them."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (
        families.join(sizes, "component").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("blocks = 1 or block <> other")
        .select(
            F.col("node").alias("doc_id"), "component",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(small_tasks)))
            .otherwise(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))).alias("task"),
        )
    )


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of near copies.

    Two documents are linked when their sets of ``words``-word shingles, with A-Z
    in lower case, share at least ``percent`` of their union. The smallest id
    reachable names a group and stays. A text of fewer words is one shingle;
    null and empty texts have none and stand alone. Ids should be unique: rows
    that repeat an id are one document. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_sign(words), _SIGNED), "signatures")
    filled = signed.where("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("first")), "distinct_sets")
    distinct = filled.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    families = stored(_families(distinct, percent / 100), "families")
    sets = stored(
        texts.join(families.withColumnRenamed("node", "doc_id"), "doc_id").mapInArrow(_sets(words), "doc_id long, component long, shingles array<long>"),
        "shingle_sets",
    )
    links = sets.join(_in_blocks(families).drop("component"), "doc_id").groupBy("task").applyInArrow(_linked(percent), "a long, b long")
    groups = components(links)
    named = firsts.join(groups.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(stored(named, "set_components"), same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but those that repeat a document with a smaller id."""
    copies = near_copies(docs, words, percent).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
