"""What became of published results: report findings and daily totals that later loads moved, and cards used after a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.plans.fraud import fraud_findings_once_job, fraud_report_replay_job
from cardwarden.plans.histories import Loaded
from cardwarden.plans.replay import REPORT_KEY
from cardwarden.session import ensure_checkpoint_dir


def restated_totals(opened: DataFrame, corrected: DataFrame) -> DataFrame:
    """Daily totals that a later load changed, from the log of opened transaction versions.

    A version adds to its transaction date on the day it is loaded and is taken off
    on the day its successor is.  Running sums of these changes give the totals as
    published each day, so no version is copied to the days that it is valid on.
    ``corrected`` holds the keys with several versions, the only ones with successors.
    """
    changes = ["batch_date", "transaction_date", "amount"]
    successor = F.lead("batch_date").over(Window.partitionBy("transaction_id").orderBy("batch_date"))
    replaced = opened.join(corrected, "transaction_id", "left_semi").withColumn("batch_date", successor).where(F.col("batch_date").isNotNull())
    signed = opened.select(*changes, F.lit(1).alias("sign")).unionByName(replaced.select(*changes, F.lit(-1).alias("sign")))
    per_load = signed.groupBy("batch_date", F.to_date("transaction_date").alias("tx_date")).agg(
        F.sum("sign").alias("n"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("n_amounts"),
        F.sum(F.col("amount") * F.col("sign")).cast("decimal(20,2)").alias("total"))
    loads = Window.partitionBy("tx_date").orderBy("batch_date")

    def totals(rows: Window, name: str) -> list:
        amounts = F.sum("n_amounts").over(rows)
        return [F.coalesce(F.sum("n").over(rows), F.lit(0)).alias(f"n_{name}"), F.when(amounts > 0, F.sum("total").over(rows)).cast("decimal(20,2)").alias(f"total_{name}")]

    upto, before = (loads.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    known = per_load.select("batch_date", "tx_date", *totals(before, "before"), *totals(upto, "after")).where(F.col("n_before") > 0)
    differs = (F.col("n_before") != F.col("n_after")) | ~F.col("total_before").eqNullSafe(F.col("total_after"))
    return known.where(differs).select("batch_date", "tx_date", "n_before", "n_after", "total_before", "total_after")


def published_totals_restated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load and transaction date: totals published before that this load changed."""
    loaded = Loaded(spark, tables_dir)
    opened = loaded.opened(schemas.TRANSACTIONS)
    return restated_totals(opened, loaded.warehouse.corrected_keys(opened, schemas.TRANSACTIONS))


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    """``right`` with its keys renamed, and the condition that they equal those of ``left``, NULL matching NULL."""
    renamed = right.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    condition = F.lit(True)
    for k in keys:
        condition &= left[k].eqNullSafe(renamed[f"_{k}"])
    return renamed, condition


def outdated_findings(report: DataFrame, findings: DataFrame) -> DataFrame:
    """Report rows that ``findings`` no longer holds, and whether it still flags their passport by the same rule."""
    ensure_checkpoint_dir(report.sparkSession)
    found = findings.select(*REPORT_KEY).distinct().checkpoint()
    outdated = report.join(*_null_safe(report, found, REPORT_KEY), "left_anti")
    flagged, same = _null_safe(outdated, found, ["passport", "event_type"])
    return outdated.join(flagged.withColumn("_flagged", F.lit(True)), same, "left").select(
        *schemas.REPORT_COLUMNS, F.coalesce("_flagged", F.lit(False)).alias("still_flagged"))


def outdated_report_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows that today's history no longer supports."""
    return outdated_findings(fraud_report_replay_job(spark, tables_dir), fraud_findings_once_job(spark, tables_dir))


def activity_after_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reported passport: what its cards still did from its first report on."""
    reported = fraud_report_replay_job(spark, tables_dir).where(F.col("passport").isNotNull()).groupBy("passport").agg(
        F.min("report_dt").alias("first_reported"))
    loaded = Loaded(spark, tables_dir)
    cards = loaded.owners.select("card_num", F.col("passport_num").alias("passport")).distinct().join(reported, "passport")
    current = loaded.history(schemas.TRANSACTIONS).where(F.col("effective_to") == X.open_end())
    later = current.join(cards, "card_num").where(F.col("transaction_date") >= F.col("first_reported"))
    success = F.col("oper_result") == schemas.RESULT_SUCCESS
    done = later.groupBy("passport").agg(
        F.count(F.lit(1)).alias("n_after"), F.count_if(success).alias("n_success"),
        F.sum(F.when(success, F.col("amount"))).alias("success_amount"), F.max("transaction_date").alias("last_after"))
    return reported.join(done, "passport", "left").select(
        "passport", "first_reported", F.coalesce("n_after", F.lit(0)).alias("n_after"), F.coalesce("n_success", F.lit(0)).alias("n_success"),
        F.coalesce("success_amount", F.lit(0)).cast("decimal(20,2)").alias("success_amount"), "last_after")
