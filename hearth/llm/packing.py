"""Packs tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut. Pieces are dealt by hash into groups
of a few thousand, and each group is packed by itself: the pieces above a third
of a sequence are matched in pairs, largest with the largest that fits, and the
smaller ones then go where the least room is left. A group wastes less than one
sequence more than packing everything at once.
"""

from __future__ import annotations

import base64
import bisect
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.storage import stored
from hearth.llm.text import binary_parts, chunks

GROUP_PIECES = 8192
_PIECES = "doc_id long, piece int, start long, length long, tokens binary"


#: How the byte-level tokenizer splits a text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Places where that split always falls: what lies between them is encoded by itself.
_BREAK = re.compile(r"(?<=\S)(?= )")
#: Text that stands for a token of its own, whose id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"


class _Encoder:
    """Token ids of texts as little-endian 32-bit numbers; words met before are looked up."""

    def __init__(self, ranks: bytes):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=merges, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._end_of_text = np.array([max(merges.values()) + 1], "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        return self._end_of_text.join(map(self._ordinary, text.split(END_OF_TEXT)))

    def _ordinary(self, text: str) -> bytes:
        words, known = _BREAK.split(text), self._known
        if len(known) > 500_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = np.array(self._encoding.encode_ordinary(word), "<u4").tobytes()
        return b"".join(map(known.__getitem__, words))


def _cut(ranks: bytes, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = _Encoder(ranks), np.uint32(end).astype("<u4").tobytes()
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            _, offsets = binary_parts(texts)
            for a, b in chunks(offsets):
                rows = []
                for doc_id, text in zip(ids.slice(a, b - a).to_pylist(), texts.slice(a, b - a).to_pylist(), strict=True):
                    tokens = encode(text or "") + last
                    size = len(tokens) // 4
                    cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    rows += [(doc_id, i, x, y - x, tokens[4 * x : 4 * y]) for i, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False))]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    names=[c.split()[0] for c in _PIECES.split(", ")],
                )

    return run


def tokenized_pieces(docs: DataFrame, ranks: bytes, capacity: int = 2048, end: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, tokens``: each document's ids, then ``end``, cut where too long.

    ``ranks`` is the rank file of a byte-level tokenizer: a token in base64 and its id a line. ``tokens`` holds
    ids as little-endian 32-bit numbers. Where a text holds ``<|endoftext|>``, that
    is one token, as in the tokenizer itself. Null and empty texts give ``end`` alone. All pieces are full but the first, which may be shorter.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _cut(ranks, capacity, end), _PIECES
    )


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, by large-item matching and best fit."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    large = order[lengths[order] * 3 > capacity].tolist()
    waiting = [(int(lengths[i]), i) for i in reversed(large)]  # smallest first
    room: list[tuple[int, int]] = []
    n = 0
    while waiting:
        size, item = waiting.pop()
        bins[item], left = n, capacity - size
        partner = bisect.bisect_right(waiting, left, key=lambda x: x[0]) - 1
        if partner >= 0:
            second, other = waiting.pop(partner)
            bins[other], offsets[other], left = n, size, left - second
        room.append((left, n))
        n += 1
    room.sort()
    for item in order[len(large) :].tolist():
        size = int(lengths[item])
        at = bisect.bisect_left(room, (size, -1))
        left, target = room.pop(at) if at < len(room) else (capacity, n)
        n += target == n
        bins[item], offsets[item] = target, capacity - left
        if left > size:
            bisect.insort(room, (left - size, target))
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    All columns are kept; equal rows are packed separately. An empty table stays
    empty. ``pieces`` is read twice, so it should be a stored table.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(table: pa.Table) -> pa.Table:
        group = table.column("_group")[0].as_py()
        bins, offsets = pack(table.column("length").to_numpy(), capacity)
        return table.drop_columns(["_group"]).append_column("sequence_id", pa.array(bins + (group << 32))).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 2048) -> DataFrame:
    """Tokenizes and packs whole documents, with their token ids."""
    return pack_pieces(stored(tokenized_pieces(docs, ranks, capacity), "token_pieces"), capacity)
