"""Readers of the warehouse's input tables.

Inputs live as one Parquet dataset per table under a directory: the raw rows of
the daily files (``txn_file``, ``blacklist_file``, ``terminal_file``, all text
plus ``file_name``), the bank's master tables (``bank_clients``,
``bank_accounts``, ``bank_cards``) and the landing-folder listing
(``landing_files``).  Reads are lazy; column pruning and filters reach the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def row_count(content: str) -> int:
    """The number of raw rows in one of the ``day_contents``."""
    return int(content.partition(":")[0])


class Inputs:
    """Lazy handles on every input table of one directory."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def txn_file(self) -> DataFrame:
        return self.table("txn_file")

    @property
    def blacklist_file(self) -> DataFrame:
        return self.table("blacklist_file")

    @property
    def terminal_file(self) -> DataFrame:
        return self.table("terminal_file")

    @property
    def clients(self) -> DataFrame:
        return self.table("bank_clients")

    @property
    def accounts(self) -> DataFrame:
        return self.table("bank_accounts")

    @property
    def cards(self) -> DataFrame:
        return self.table("bank_cards")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    def raw(self, entity) -> DataFrame:
        return self.table(entity.raw_table)

    def raw_days(self, entity, days) -> DataFrame:
        """Raw rows of some days' files; the scan skips row groups of other files."""
        return self.raw(entity).where(F.col("file_name").isin([entity.file_of(d) for d in days]))

    def day_contents(self, entity, days: Collection[dt.date]) -> dict[dt.date, str]:
        """Row count and checksum of each day's raw rows, in any order; days without rows are left out."""
        raw, day_of = self.raw_days(entity, days), {entity.file_of(d): d for d in days}
        row = F.xxhash64(*raw.columns, *[F.col(c).isNull() for c in raw.columns])  # the hash itself passes over nulls
        # The upper and lower halves of the hashes are added up apart, as sums of whole hashes would not fit a long.
        halves = raw.select("file_name", row.alias("hash")).groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.shiftright("hash", 32)).alias("upper"), F.sum(F.col("hash").bitwiseAND(0xFFFFFFFF)).alias("lower"))
        return {day_of[r["file_name"]]: f"{r['n']}:{(r['upper'] << 32) + r['lower']}" for r in halves.collect()}  # a row per day
