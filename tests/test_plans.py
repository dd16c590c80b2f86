"""Physical-plan checks: the rules stay JVM-side, partitioned and pruned."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.operators.history import merge_days
from cardwarden.operators.sequences import previous_rows
from cardwarden.plans import marts
from cardwarden.sources.manifest import days_by_kind, file_days
from cardwarden.sources.tables import Inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    
     marts.card_activity_sessions_job,
    marts.card_velocity_hourly_job,
])
def test_rule_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned
    # Every window is partitioned (no single-task global window).
    for line in plan.splitlines():
        if line.strip().lstrip("+- :").startswith("Window ["):
            assert not line.rstrip().endswith(", []"), line


def test_bank_scans_are_pruned(spark, sf0001):
    plan = _plan(marts.card_owners_job(spark, sf0001))
    assert "ReadSchema: struct<card_num:string,account:string>" in plan
    assert "create_dt" not in plan


def test_card_sequences_are_sorted_by_a_number_first(spark):
    rows = spark.createDataFrame([], "card_num string, at int")
    plan = previous_rows(rows, ["card_num"], ["at"], ["at"], 1)._jdf.queryExecution().sparkPlan()
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    assert plan.partitionSpec().head().dataType().simpleString() == "bigint"


def test_distinct_card_sketches_stay_in_their_task(spark):
    rows = [(f"T{i % 3}", dt.datetime(2026, 3, 2 + i % 2, 10), f"C{i % 40}") for i in range(500)] + [(None, dt.datetime(2026, 3, 2), "C1"), ("T1", dt.datetime(2026, 3, 2), None)]
    tx = spark.createDataFrame(rows, "terminal string, transaction_date timestamp_ntz, card_num string")
    estimated = marts.approx_distinct_cards(tx)
    plain = tx.where("terminal is not null and card_num is not null").groupBy("terminal", F.to_date("transaction_date").alias("tx_date")).agg(
        F.approx_count_distinct("card_num", rsd=0.01).cast("double").alias("approx_cards"))
    assert sorted(estimated.collect()) == sorted(plain.collect())
    assert "partial_approx_count_distinct" in _plan(plain)
    assert "partial_approx_count_distinct" not in _plan(estimated)


def test_new_transactions_are_not_moved_by_a_merge(spark):
    entity, day = schemas.TRANSACTIONS, dt.date(2026, 3, 2)
    rows = [("1", day), ("2", day), ("2", dt.date(2026, 3, 3))]
    staged = spark.createDataFrame(rows, "transaction_id string, batch_date date").selectExpr(
        "*", "timestamp_ntz'2026-03-02 10:00:00' as transaction_date", "cast(day(batch_date) as decimal(10,2)) as amount",
        "'C' as card_num", "'PAYMENT' as oper_type", "'SUCCESS' as oper_result", "'T' as terminal")
    opened = merge_days(staged, entity, [day, dt.date(2026, 3, 3)])
    assert sorted((r.transaction_id, r.change_type) for r in opened.collect()) == [("1", "new"), ("2", "changed"), ("2", "new")]
    single, several = str(opened._jdf.queryExecution().optimizedPlan().toString()).split("RebalancePartitions")
    assert "Aggregate" in several and "Aggregate" not in single


def test_dates_are_read_from_distinct_file_names(spark, tmp_path):
    for entity in schemas.ENTITIES:
        names = [entity.file_of(dt.date(2026, 3, 2)), "notes.txt"]
        spark.createDataFrame([(n,) for n in names * 2], "file_name string").write.parquet(str(tmp_path / f"{entity.raw_table}.parquet"))
    inputs = Inputs(spark, str(tmp_path))
    assert days_by_kind(inputs) == {dt.date(2026, 3, 2): set(schemas.FILE_KINDS)}
    assert "Filter" not in file_days(inputs)._jdf.queryExecution().optimizedPlan().toString()
