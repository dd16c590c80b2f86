"""Full, rerunnable copy of the bank's master tables.

Each table is copied with an overwrite of its target directory, so a rerun
replaces the earlier copy instead of adding to it.  The copy is verified as a
bag: the multiset difference in both directions must be empty (``exceptAll``,
a shuffle on all columns that spills, with no driver-side comparison).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwarden import schemas
from cardwarden.sources.day_store import lasting_dir
from cardwarden.sources.tables import Inputs


def replicate_table(source: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with ``source`` and return the copy as read back."""
    source.write.mode("overwrite").parquet(target)
    return source.sparkSession.read.parquet(target)


def same_bag(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def replicate_bank_tables(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """Copy the three bank tables under ``target_dir``; one verification row per table."""
    inputs = Inputs(spark, tables_dir)
    rows = []
    for name in schemas.BANK_TABLES:
        source = inputs.table(name)
        copy = replicate_table(source, os.path.join(target_dir, name))
        rows.append((name, copy.count(), same_bag(source, copy)))
    return spark.createDataFrame(rows, "table_name string, rows_copied bigint, matches boolean")


def replicate_bank_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate the bank tables, in place of the earlier copy."""
    return replicate_bank_tables(spark, tables_dir, f"{lasting_dir(spark, [tables_dir])}/bank_tables")
