"""The corpus jobs over the tables of a data folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (
    class_model,
    exact_copies,
    html_text,
    language_id,
    mixing,
    near_copies,
    ngram_join,
    packing,
    substring_dedup,
)
from hearth.llm.storage import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_ranks(folder: str | None = None) -> bytes:
    """The byte-level tokenizer's vocabulary, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without bytes covered by 100 that also start earlier."""
    found = substring_dedup.remove_repeated_bytes(_table(spark, data_dir, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and the row that stays."""
    return exact_copies.exact_copies(_table(spark, data_dir, "documents"))


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without words covered by 20 that also start earlier."""
    found = substring_dedup.remove_repeated_words(_table(spark, data_dir, "documents"), length=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.tokenized_pieces(_table(spark, data_dir, "documents"), token_ranks(), capacity=2048)
    light = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack_pieces(stored(light, "token_pieces"), capacity=2048)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, linked by three-word shingles at 85%."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), words=3, percent=85)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of links, by four-word n-grams at 85%."""
    return ngram_join.join_similar(_table(spark, data_dir, "documents"), words=4, percent=85)


def _crc32(column: str) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from the labels of two thirds of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _crc32("doc_id") % 3 == 1)
    found = language_id.identify(docs, language_id.train(docs.where("not held_out")))
    return found.select("doc_id", (_crc32("doc_id") % 3 == 1).alias("held_out"), "lang_pred", "score", "bits_per_letter", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_main_text(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a class-based model of six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = _crc32("doc_id") % 7 == 2
    model, counts = class_model.train(docs.where(~held_out))
    found = class_model.score(docs, model, counts)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
