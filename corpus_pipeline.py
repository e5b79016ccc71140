"""Preparing a folder's documents for language-model training, stage by stage.

Every stage takes the documents that the one before it kept and returns those it keeps, with all their
columns; the last returns the places of their tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import decontaminate, language, packing, simhash, suffixes
from claimscope.llm.queries import tokenizer_file
from claimscope.llm.tables import new_folder, read, remove, stored


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language that the documents' own labels teach."""
    return language.recognised(docs, language.learn(docs))


def _by_text(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their text in one more column, whose name comes second.

    Ids may be missing or repeated, so the stages that drop documents tell them apart by what they say.
    """
    key = f"key_{len(docs.columns)}_of_text"
    return docs.withColumn(key, F.xxhash64("text")), key


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-copy group: the one with the smallest id, or any if none has an id."""
    keyed, key = _by_text(docs)
    groups = simhash.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id").distinct()
    ids = keyed.groupBy(key).agg(F.min("doc_id").alias("id"))
    first = groups.join(ids, key).groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", key)).alias("first"))
    first = first.select(F.col(f"first.{key}").alias("kept_key"), F.col("first.id").alias("kept_id"))
    kept = keyed.join(first, (keyed[key] == first["kept_key"]) & keyed["doc_id"].eqNullSafe(first["kept_id"]), "semi")
    return kept.dropDuplicates([key]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that stand in several places out of the texts."""
    cut = suffixes.strip_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    keyed, key = _by_text(docs)
    leaks = decontaminate.contained_items(keyed.select(F.col(key).alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)), key, "anti").select(docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("language identification", in_known_language),
    ("near-duplicate removal", one_of_near_copies),
    ("repeated-passage removal", without_repeated_passages),
    ("benchmark decontamination", without_test_items),
    ("sequence packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is kept in the shared folder until the next is written."""
    docs, before = read(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        folder = new_folder(spark)
        docs = stored(stage(spark, docs, sf_dir), folder)
        if before:
            remove(spark, before)
        before = folder
    return docs
