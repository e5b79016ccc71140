"""Corpus queries over a folder of tables: each reads whole tables and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import decontaminate, html_text, infilling, language, mixing, nearest, packing, quality, sharding, simhash, suffixes, token_store
from claimscope.llm.tables import new_folder, read


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part(parts: int) -> Column:
    """Stable part of the documents that a row falls in, from a checksum of its key."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    held_out = _part(5) == 0
    scores = quality.quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontaminate.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"), short_items=True)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    documents, held_out = read(spark, folder, "documents"), _part(5) == 0
    return language.identify(documents, language.learn(documents.where(~held_out))).withColumn("held_out", held_out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 1,024 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id shards and report what the files hold for each document."""
    documents = read(spark, folder, "documents")
    index, buckets = token_store.build_store(documents, new_folder(spark), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_store.stored_spans(documents, index, buckets)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest_neighbours(read(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from learning."""
    documents, held_out = read(spark, folder, "documents"), _part(7) == 2
    return mixing.score_texts(documents, documents.where(~held_out)).withColumn("held_out", held_out)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of what is left."""
    return suffixes.remove_repeats(read(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shards of near equal bytes."""
    documents = read(spark, folder, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return sharding.shard_by_bytes(documents, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's fill-in-the-middle text and of the text restored from it."""
    made = infilling.fill_in_middle(infilling.frame_documents(read(spark, folder, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", infilling.checksum("frames").alias("output_sha256"),
                       infilling.checksum(infilling.original("frames", "form")).alias("restored_sha256"))
