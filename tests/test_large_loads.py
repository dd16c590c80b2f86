"""How large inputs are read and moved: the same rows, with less moving."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.operators.staging import classify_files
from cardwarden.plans import warehouse
from cardwarden.plans.graphs import kept_by_card, propagate_risk
from cardwarden.plans.marts import flagged_cards, unreported_probing_near_misses_job
from cardwarden.plans.histories import Loaded
from cardwarden.sources.manifest import complete_days
from cardwarden.sources.tables import Inputs


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _rows(df):
    return sorted(map(str, df.collect()))


def test_many_raw_rows_are_typed_where_they_are_read(spark, sf0001, monkeypatch):
    inputs, entity = Inputs(spark, sf0001), schemas.TRANSACTIONS
    days = complete_days(inputs)[:4]
    raw = inputs.raw_days(entity, days)
    spread, in_place = (_plan(classify_files(raw, entity, there)).count("RebalancePartitions") for there in (False, True))
    assert in_place == spread - 1  # only rows of keys that a file repeats are moved

    batches = []
    for limit in (warehouse.MANY_ROWS, 0):
        monkeypatch.setattr(warehouse, "MANY_ROWS", limit)
        wh = warehouse.Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        wh.stage(inputs, entity, days)
        batches.append(_rows(wh.batches(entity).drop("outcome")) + _rows(wh.typed(entity)))
    assert batches[0] == batches[1]


def test_near_misses_order_each_card_once(spark, sf0001):
    plan = _plan(unreported_probing_near_misses_job(spark, sf0001))
    assert plan.count("Window [") == 1 and "Join" not in plan


def test_flagged_cards_are_the_same_when_busy_cards_are_split(spark, sf0001):
    loaded = Loaded(spark, sf0001)
    whole, split = (_rows(flagged_cards(loaded, limit)) for limit in (None, 20))
    assert whole and whole == split


def test_links_are_moved_by_card_once(spark):
    # made up for the test: two cards share terminal t1, only a is flagged
    links = spark.createDataFrame([("a", "t1"), ("b", "t1"), ("b", "t2")], "card_num string, terminal string")
    kept = kept_by_card(links)
    plan = kept.groupBy("card_num").agg(F.count("terminal"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("InMemoryRelation")[0]  # only below it, where they were placed
    kept.unpersist()

    seeds = spark.createDataFrame([("a", 1.0)], "card_num string, s double")
    risk = {r.terminal: (r.risk, r.n_cards) for r in propagate_risk(links, seeds, rounds=2).collect()}
    # round 1: t1 = 1/2, t2 = 0; then a = 3/4, b = 1/8; round 2: t1 = 7/16, t2 = 1/8
    assert risk == {"t1": (pytest.approx(7 / 16), 2), "t2": (pytest.approx(1 / 8), 1)}
