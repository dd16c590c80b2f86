"""Prepare a corpus for training: filter, remove duplicates and passages, pack.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame; ``docs`` has
the columns of the documents table, and so has what every stage but the last
returns.  ``run`` writes each result and reads it again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import near_duplicates, packing, quality, substring_dedup, toxicity
from cardwarden.llm.text_batches import written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity is below 0.7; a null text counts as empty."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = toxicity.score_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return scored.where(F.col("score") < 0.7).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are good with a probability of at least 0.3."""
    network = quality.fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = quality.score_quality(docs.select(F.struct(*docs.columns).alias("row"), "text"), network)
    return scored.where(F.col("score") >= 0.3).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each class of near duplicates: that with the smallest id, or any where ids are equal or missing."""
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.col("__row").alias("row"))
    classes = near_duplicates.near_duplicate_classes(rows.select(key.alias("key"), "text"), "key")
    first = classes.where(F.col("key.row") == F.col("class_id.row")).select(F.col("key.row").alias("__row"))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left without a word go."""
    cut = substring_dedup.remove_repeated_passages(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"))
    kept = cut.where("n_removed = 0 or n_removed < n_words")
    new = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept_text").cast("bigint")).otherwise(F.col("row.n_chars"))}
    return kept.select(*[new[c].alias(c) if c in new else F.col(f"row.{c}") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048, sources mixed in the corpus' proportions."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
