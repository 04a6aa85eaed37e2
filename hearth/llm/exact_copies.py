"""Finds texts that are exact copies, moving only texts that may have a copy.

The first pass groups one small key per distinct hash and task, its place in a
blocked Bloom filter, and builds the filter from keys seen more than once. These
keys are shuffled for all rows, texts are not. The second pass looks each row up:
rows without those bits have no copy and stay where they are; only the others
meet by text. The filter has a fixed size; when a corpus outgrows
it, more rows are moved and the result stays exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import stored

#: Blocks of 64 bits; the filter that is sent to all executors has no more rows.
FILTER_BLOCKS = 1 << 20
_BITS = 4


def _digest() -> Column:
    return F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("text_sha256")


def _with_filter_place(df: DataFrame) -> DataFrame:
    bits = F.xxhash64(F.lit("bits"), "text_sha256")
    one: list[Column] = [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * i).bitwiseAND(63).cast("int"))
        for i in range(_BITS)
    ]
    return df.withColumns(
        {"_block": F.pmod(F.xxhash64("text_sha256"), F.lit(FILTER_BLOCKS)), "_mask": reduce(Column.bitwiseOR, one)}
    )


def _repeated_filter(placed: DataFrame) -> DataFrame:
    seen = placed.groupBy("_block", "_mask").agg(F.count("*").alias("n"))
    return seen.where("n > 1").groupBy("_block").agg(F.bit_or("_mask").alias("_bits"))


def _probed(placed: DataFrame, repeated: DataFrame) -> DataFrame:
    hit = F.coalesce(F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False))
    return placed.join(F.broadcast(repeated), "_block", "left").withColumn("_maybe", hit).drop("_block", "_mask", "_bits")


def _groups(maybe: DataFrame) -> DataFrame:
    return maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Of equal texts, the row with the largest id stays. Null counts as empty, and
    all empty texts are copies of each other. Rows that repeat both id and text
    count in ``group_size`` and share their verdict. Other columns are ignored.
    """
    placed = _with_filter_place(stored(docs.select("doc_id", _digest()), "text_digests"))
    probed = _probed(placed, stored(_repeated_filter(placed), "repeated_filter"))
    maybe = probed.where("_maybe").drop("_maybe")
    met = maybe.join(stored(_groups(maybe), "copies"), "text_sha256")
    alone = probed.where("not _maybe").select("text_sha256", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return met.select(alone.columns).union(alone).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns; texts without a copy are not shuffled."""
    repeated = stored(_repeated_filter(_with_filter_place(docs.select(_digest()))), "repeated_filter")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _digest())
    probed = _probed(_with_filter_place(rows), repeated)
    maybe = probed.where("_maybe")
    keep = stored(_groups(maybe), "copies").select("text_sha256", F.col("keep_id").alias("doc_id"))
    met = maybe.join(keep, ["text_sha256", "doc_id"], "left_semi")
    return met.select("row.*").union(probed.where("not _maybe").select("row.*"))
