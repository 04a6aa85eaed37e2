"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import stored


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) from edges ``a, b``, for nodes of at least one edge.

    Alternates two steps of distributed union-find until nothing changes: every
    node links its larger neighbours, then its smaller ones, to the smallest
    node it knows. The number of edges never grows, and rounds are logarithmic.
    """
    edges = stored(edges.where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = both.join(_lowest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.where("a <> b").distinct()
        low = _lowest_neighbour(down)
        edges = stored(
            down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
            .where("a <> b").distinct(),
            "links",
        )
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
