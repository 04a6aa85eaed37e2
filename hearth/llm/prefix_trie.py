"""The prefix tree of conversations: which opening turns are shared, by whom, and what sharing them saves.

Conversations are sorted by their turns, so that those with a common opening are
neighbours. How many turns each shares with the one before it (its LCP) says all
about the tree: the conversations that start with a prefix reach as far as no LCP
is lower than the prefix is long. A sparse table of range minima answers that by
binary search, for each prefix on its own.

The sorted order is cut into blocks. A prefix whose conversations lie in several
blocks, as the root's do, gets a row from each, and these rows are added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.storage import stored

#: Turns and conversations in a block, about.
BLOCK = 1_000_000
_DIGEST = 16


class _Lowest:
    """Minimum of any stretch of an array, from the minima of all stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            half = self.levels[-1]
            self.levels.append(np.minimum(half[: -(2 ** (len(self.levels) - 1))], half[2 ** (len(self.levels) - 1) :]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            use = level == k
            out[use] = np.minimum(self.levels[k][first[use]], self.levels[k][last[use] + 1 - 2**k])
        return out

    def last_sharing(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last row after ``at`` to which no value falls below ``depth``."""
        for k in reversed(range(len(self.levels))):
            low = self.levels[k]
            fits = at + 1 < len(low)
            at = at + 2**k * (fits & (low[np.where(fits, at + 1, 0)] >= depth))
        return at

    def first_sharing(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first row before ``at`` from which no value up to ``at`` falls below ``depth``."""
        for k in reversed(range(len(self.levels))):
            fits = at - 2**k >= 0
            at = at - 2**k * (fits & (self.levels[k][np.where(fits, at - 2**k + 1, 0)] >= depth))
        return at


def _shared_turns(x: bytes | None, y: bytes | None) -> int:
    """Turns that two neighbouring conversations start with, -1 if one is missing."""
    if x is None or y is None:
        return -1
    most = min(len(x), len(y)) // _DIGEST
    a, b = (np.frombuffer(z, np.uint64, 2 * most).reshape(-1, 2) for z in (x, y))
    apart = np.flatnonzero((a != b).any(axis=1))
    return int(apart[0]) if len(apart) else most


def _prefix_names(path: bytes, most: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``most`` turns."""
    state, names = hashlib.md5(), []
    for depth in range(most + 1):
        names.append(state.copy().digest())
        state.update(path[depth * _DIGEST : (depth + 1) * _DIGEST])
    return names


_PART = (
    "block int, node binary, parent binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
)


def _sharing(lengths: np.ndarray, offsets: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before it; the first counts as -1."""
    shared = np.minimum(lengths[1:], lengths[:-1])
    own = np.repeat(np.arange(len(shared)), shared)
    step = np.arange(len(own)) - np.repeat(np.cumsum(shared) - shared, shared)
    apart = (turns[offsets[1:-1][own] + step] != turns[offsets[:-2][own] + step]).any(axis=1)
    np.minimum.at(shared, own[apart], step[apart])
    return np.concatenate([[-1], shared])


def _block_nodes(table: pa.Table) -> pa.Table:
    """Every prefix in a block, with what the block's conversations add to it."""
    edges = {r["place"]: r["path"] for r in table.filter(pc.not_equal(table["place"], 0)).select(["place", "path"]).to_pylist()}
    table = table.filter(pc.equal(table["place"], 0)).sort_by([("path", "ascending"), ("conv_id", "ascending")]).combine_chunks()
    rows, ids = len(table), table["conv_id"].to_numpy()
    sizes = table["sizes"].combine_chunks()
    lengths = sizes.value_lengths().to_numpy().astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    turns = np.frombuffer(b"".join(table["path"].to_pylist()), np.uint64).reshape(-1, 2)
    before = _shared_turns(edges.get(-1), table["path"][0].as_py())
    after = _shared_turns(table["path"][rows - 1].as_py(), edges.get(1))

    shared = _sharing(lengths, offsets, turns)
    low, low_id = _Lowest(shared), _Lowest(ids)
    new = lengths - shared
    at = np.repeat(np.arange(rows), new)
    first_node = np.cumsum(new) - new
    depth = np.arange(len(at)) - first_node[at] + shared[at] + 1
    last = low.last_sharing(at, depth)
    above = low.first_sharing(at, depth - 1)
    parent = np.where(depth > 0, first_node[above] + depth - 2 - shared[above], 0)

    bytes_to = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy())])
    known = np.maximum(np.where(np.arange(rows) > 0, shared, before), 0)
    repeated = np.concatenate([[0], np.cumsum(bytes_to[offsets[:-1] + known] - bytes_to[offsets[:-1]])])
    continued = (at == 0) & (depth <= before)  # its first conversation lies in an earlier block
    copies = last - at + continued
    saved = repeated[last + 1] - repeated[at + ~continued]
    saved -= copies * (bytes_to[offsets[at] + np.maximum(depth - 1, 0)] - bytes_to[offsets[at]])
    childless = np.concatenate([[0], np.cumsum(np.append(shared[1:], after) < lengths)])
    children = np.bincount(parent[(depth > 0) & ~continued], minlength=len(at))

    names = np.full(len(at), None, object)
    for row, most in ((0, before), (rows - 1, after)):
        several = np.flatnonzero(((at if row == 0 else last) == row) & (depth <= most))
        if len(several):
            digests = _prefix_names(table["path"][row].as_py(), most)
            names[several] = [digests[d] for d in depth[several].tolist()]
    ends = np.where(np.append(at[1:] != at[:-1], True), np.diff(np.append(np.flatnonzero(new), rows))[np.cumsum(new > 0)[at] - 1], 0)
    low_ids = low_id.between(at, last)
    return pa.table({
        "block": pa.repeat(table["block"][0], len(at)),
        "node": pa.array(names, pa.binary()),
        "parent": pa.array(np.where(depth > 0, names[parent], None), pa.binary()),
        "depth": depth,
        "conv_id": low_ids,
        "parent_conv_id": pa.array(low_ids[parent], mask=depth == 0),
        "n_convs": last - at + 1,
        "n_children": children,
        "n_leaves": childless[last + 1] - childless[at],
        "saved_tokens": saved,
        "ends": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(ends)]).astype(np.int32), pa.array(ids)),
    })


def _keyed(conversations: DataFrame) -> DataFrame:
    """``conv_id, path, sizes``: a digest and the text's bytes for each turn."""
    def filled(turn: Column, name: str) -> Column:
        return F.coalesce(turn[name].cast("string"), F.lit(""))

    def digest(turn: Column) -> Column:
        role = filled(turn, "role")
        return F.md5(F.concat_ws(":", F.octet_length(role), role, filled(turn, "text")).cast("binary"))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return (
        conversations.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
                F.transform(turns, lambda t: F.octet_length(filled(t, "text")).cast("long")).alias("sizes"))
        .groupBy("conv_id").agg(F.min(F.struct("path", "sizes")).alias("turns"))
        .select("conv_id", "turns.path", "turns.sizes")
    )


def _in_blocks(keyed: DataFrame) -> DataFrame:
    """Conversations (``place`` 0) in sorted blocks, each with the paths just before (-1) and after it (1)."""
    total = keyed.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    blocks = max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BLOCK)
    placed = stored(
        keyed.repartitionByRange(blocks, "path", "conv_id").select(F.spark_partition_id().alias("block"), "conv_id", "path", "sizes", F.lit(0).alias("place")),
        "sorted_conversations",
    )
    ends = placed.groupBy("block").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("block")  # one row for each block
    nearby = ends.select("block", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    nearby = nearby.select("block", F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "after")).alias("place", "path"))
    none = F.lit(None)
    return placed.union(nearby.where("path is not null").select("block", none.cast("long"), "path", none.cast("array<long>"), "place"))


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All distinct openings of conversations, as a tree, and where each conversation ends in it.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``. The first table has one row for each distinct sequence
    of first turns, from the empty one (``depth`` 0) on. ``conv_id`` is the
    smallest conversation that starts with it, which with ``depth`` names the
    node; ``parent_conv_id`` is that of its parent. ``n_convs`` counts the
    conversations that start with it, ``n_children`` its continuations and
    ``n_leaves`` the childless nodes below it, or itself. ``saved_tokens`` are the
    bytes of text that need not be read again below it, if each node is read once.

    The second table lists the conversations that end at a node: ``conv_id,
    depth`` of the node, ``piece`` and ``ends``, ascending over the pieces of a node.

    Null roles and texts count as empty, null or empty ``turns`` as a conversation
    that ends at the root. Rows without an id are left out, and of rows that share
    one the first in sorted order stays. Other columns are ignored; an empty table
    gives empty tables. A task needs about 100 bytes for each turn of a block, or
    of the longest conversation.
    """
    parts = stored(_in_blocks(stored(_keyed(conversations), "turn_digests")).groupBy("block").applyInArrow(_block_nodes, _PART), "trie_parts")
    several = parts.where("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    added = stored(several.groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums), "shared_nodes")
    names = added.select("node", F.col("conv_id").alias("lowest"))
    in_block = several.select("block", "node").join(names, "node")
    columns = ["conv_id", "depth", F.coalesce("lowest", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"]
    above = in_block.withColumnRenamed("node", "parent")
    nodes = parts.where("node is null").join(above, ["block", "parent"], "left").select(*columns).union(
        added.join(names.withColumnRenamed("node", "parent"), "parent", "left").withColumn("parent_conv_id", F.lit(None)).select(*columns)
    )
    ends = parts.where("size(ends) > 0").join(in_block, ["block", "node"], "left")
    return nodes, ends.select(F.coalesce("lowest", "conv_id").alias("conv_id"), "depth", F.col("block").alias("piece"), "ends")
