"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T


def fold(id_column: str, folds: int) -> Column:
    """A document's fold: the checksum of its id in decimal, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text, label`` of at most ``per_class`` rows of each class, chosen by the hash of their ids.

    Labels other than 0 and 1 and null texts are left out; of several texts with
    one id the first in order counts.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    picked = [known.where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(per_class) for x in (0, 1)]
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = F.broadcast(picked[0].unionByName(picked[1]).distinct())  # at most twice per_class short rows
    return T.written(texts.join(chosen, "id").groupBy("id", "label").agg(F.min("text").alias("text")).select("id", "text", "label"), "labelled")
