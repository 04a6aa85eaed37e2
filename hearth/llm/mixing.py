"""Mixes sources to target shares by systematic sampling.

Within a source, every document is expected to be taken equally often. Their
expectations are added up in order of size, shifted by one random offset, and a
document is taken once for each whole number that its part of the sum crosses.
As neighbours in that order are of like size, the words taken from a source
miss its target by little more than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.storage import stored

_WORD = r"[^\x20\x09-\x0D]+"
_OFFSETS = 1 << 20


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from one row per source with its size.

    Targets are in proportion to the weights, which sources take in turn by
    name, null last. None exceeds ``most`` times its source; what is above goes
    to the others by weight. Sources are filled in the order in which they reach
    that limit, so one running sum finds the level at which all fits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    fits = F.when(level * F.col("weight") <= limit, level)
    return (
        weighted.withColumn("fits", fits)
        .withColumn("level", F.first("fits", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, 0)))
        .select("source", "source_size", F.coalesce(F.least(F.col("level") * F.col("weight"), limit), limit).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """``doc_id, size, source_size, target, copies``: how often the mix takes each document.

    ``size`` counts words; null and empty texts have none and are taken like
    others of their source, which adds nothing. Rows without a source form one
    of their own. Repeated rows are taken separately. Reruns give the same mix.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    ranked = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
        .orderBy(F.col("source").asc_nulls_last(), "size", order, "doc_id")
        .withColumn("place", F.monotonically_increasing_id()),
        "sizes_in_order",
    ).withColumn("part", F.shiftright("place", 33))
    parts = stored(
        ranked.groupBy("source", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"), F.sum("size").alias("size")),
        "source_parts",
    )
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        parts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first"))
        .withColumnsRenamed({"source": "_source", "part": "_part"})
        .select("_source", "_part", "before")
        .join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    )
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(_OFFSETS)) / _OFFSETS
    rank = F.col("place") + F.col("before")
    copies = F.floor((rank + 1) * expected + offset) - F.floor(rank * expected + offset)
    return ranked.join(placed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; ids must be unique."""
    copies = mix_sources(docs, **options).where("copies > 0").select("doc_id", "copies")
    rows = docs.select(F.struct("*").alias("row"), "doc_id").join(copies, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
