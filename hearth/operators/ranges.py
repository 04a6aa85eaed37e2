"""Running counts over sorted values, without sorting any column in one task.

Values are dealt out by range, so that each block is a run of neighbouring values.
A running count is then the count of all earlier blocks plus one within the block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.workspace import run_dir


def in_blocks(counts: DataFrame, *keys: str) -> DataFrame:
    """``counts`` with a ``block`` number that rises with ``keys``; equal keys share a block.

    The table is written, so that blocks stay the same if a task runs again.
    """
    path = run_dir(counts.sparkSession, "value_blocks")
    counts.repartitionByRange(*keys).withColumn("block", F.spark_partition_id()).write.parquet(path)
    return counts.sparkSession.read.parquet(path)


def lower_median(df: DataFrame, column: str) -> tuple[int, float | None]:
    """Number of non-null values and the exact value at rank ceil(n / 2), null if there is none."""
    values = df.select(F.col(column).alias("v")).where("v IS NOT NULL")
    counts = in_blocks(values.groupBy("v").agg(F.count("*").alias("n")), "v")
    blocks = counts.groupBy("block").agg(F.sum("n").alias("n")).orderBy("block").collect()
    total = sum(b["n"] for b in blocks)
    rank = math.ceil(total / 2)
    for b in blocks:
        if rank <= b["n"]:
            upto = F.sum("n").over(Window.partitionBy("block").orderBy("v"))
            inside = counts.where(F.col("block") == b["block"]).withColumn("upto", upto)
            return total, inside.where(F.col("upto") >= rank).agg(F.min("v")).first()[0]
        rank -= b["n"]
    return 0, None
