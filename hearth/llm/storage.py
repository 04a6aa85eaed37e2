"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearth.workspace import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table and reads it back, so that later steps don't compute it again.

    The files survive lost executors, and lineage starts anew from them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
