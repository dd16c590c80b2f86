"""Staging jobs: typed daily batches, the quarantine and its digest.

Every daily file is staged, whether or not its day is complete: staging only
validates and types.  Loading (histories, report) takes complete days only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.operators import staging as S
from cardwarden.plans.warehouse import Warehouse, open_warehouse
from cardwarden.sources.manifest import days_by_kind
from cardwarden.sources.tables import Inputs


def staged_rows(spark: SparkSession, tables_dir: str, entity: schemas.Entity) -> DataFrame:
    """Typed rows of every daily file, from the stored batches."""
    return _staged_warehouse(spark, tables_dir, [entity]).typed(entity)


def _staged_warehouse(spark: SparkSession, tables_dir: str, entities: Sequence[schemas.Entity]) -> Warehouse:
    inputs, wh = Inputs(spark, tables_dir), open_warehouse(spark, tables_dir)
    kinds = days_by_kind(inputs)
    for entity in entities:
        wh.stage(inputs, entity, [d for d, found in kinds.items() if entity.file_kind in found])
    return wh


def _stage_job(entity: schemas.Entity):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return staged_rows(spark, tables_dir, entity).select("batch_date", *entity.columns)

    job.__name__ = f"stage_{entity.name}_job"
    job.__doc__ = f"One typed row per daily {entity.name} file and key, repeats collapsed, invalid rows left out."
    return job


stage_transactions_job = _stage_job(schemas.TRANSACTIONS)
stage_blacklist_job = _stage_job(schemas.BLACKLIST)
stage_terminals_job = _stage_job(schemas.TERMINALS)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _staged_warehouse(spark, tables_dir, schemas.ENTITIES)
    out = None
    for entity in schemas.ENTITIES:
        part = S.quarantine(wh.batches(entity), entity)
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_bad_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected raw row of the three daily file kinds, with the first reason."""
    return quarantine_rows(spark, tables_dir)


def quarantine_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows and distinct keys per entity, day and reason."""
    return (
        quarantine_rows(spark, tables_dir)
        .groupBy("entity", "batch_date", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_key").alias("n_keys"))
    )


def late_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transaction rows per file by days between file date and transaction date."""
    tx = staged_rows(spark, tables_dir, schemas.TRANSACTIONS)
    return (
        tx.select("batch_date", "card_num",
                  F.date_diff("batch_date", F.to_date("transaction_date")).cast("int").alias("days_late"))
        .groupBy("batch_date", "days_late")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("card_num").alias("n_cards"))
    )


def resent_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions delivered in several files, and whether the payload changed."""
    tx = staged_rows(spark, tables_dir, schemas.TRANSACTIONS)
    payload = F.struct(*[F.col(c) for c in schemas.TRANSACTIONS.payload])
    return (
        tx.groupBy("transaction_id")
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            (F.count_distinct(payload) > 1).alias("payload_changed"),
        )
        .where(F.col("n_files") > 1)
    )
