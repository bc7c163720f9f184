"""Prepares ``documents`` for training, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that the one before it kept.
``run`` stores every stage's result in the shared work folder, so a later failure repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, row_key, stored, unused_name
from orderlens.llm.language import learn_languages, with_language
from orderlens.llm.leaks import find_leaks
from orderlens.llm.passages import without_repeats
from orderlens.llm.pieces import with_pieces
from orderlens.llm.simhash import near_duplicate_groups


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents without a language: those without text, or without a single letter."""
    judged = with_language(docs, learn_languages(docs))
    return judged.where("lang_pred <> 'und'").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group, once if its row repeats."""
    groups = near_duplicate_groups(docs, shingle_words=4, distance=4)
    key = unused_name(docs)
    first = groups.where("key = component_key").select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages of 35 words that occur elsewhere too; other texts keep their white space."""
    cut = without_repeats(docs, width=35)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    key = unused_name(docs)
    keyed = docs.withColumn(key, row_key())
    leaked = find_leaks(keyed, read_table(spark, base_dir, "benchmark"), [key]).select(key).distinct()
    return keyed.join(leaked, key, "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Adds each text's piece ids, and the text decoded from them."""
    return with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
