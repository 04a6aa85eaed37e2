"""Prepares a corpus of documents for training: from raw rows to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written
before the next stage reads it. All but the last keep the columns of the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearth.llm import exact_copies, language_id, mixing, near_copies, packing
from hearth.llm.queries import token_ranks
from hearth.llm.storage import stored


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that no learned language accepts."""
    return language_id.keep_identified(docs, language_id.train(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most five-word shingles."""
    return near_copies.drop_near_copies(docs, words=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents as often as their source's weight asks."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return packing.pack_documents(docs, token_ranks(), capacity=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify languages", identified),
    ("drop exact copies", without_exact_copies),
    ("drop near copies", without_near_copies),
    ("mix sources", mixed),
    ("pack sequences", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
