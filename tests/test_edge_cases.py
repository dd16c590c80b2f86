"""Limits that only large or incomplete inputs reach: hot cards, long chains, days without files, odd times."""

import datetime as dt

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.plans import graphs, replay
from cardwarden.plans.histories import Loaded, layer_row_counts


def test_replay_is_the_same_when_every_card_is_split(spark, sf0001):
    loaded = Loaded(spark, sf0001)
    inputs = loaded.rule_inputs()
    rows = lambda **k: sorted(map(str, replay.replay_report(inputs, loaded.days, **k).collect()))
    assert rows(hot_threshold=1) == rows(hot_threshold=None) != []


def test_a_long_chain_of_clients_is_one_group(spark):
    # made-up clients: each shares a passport with the one before and a phone with the one after
    rows = [(f"{i:04d}", f"p{i // 2}", f"t{(i + 1) // 2}") for i in range(300)] + [("9000", None, None)]
    got = graphs.client_identity_groups(spark.createDataFrame(rows, "client_id string, passport_num string, phone string")).collect()
    assert len(got) == 300 and {(r.group_id, r.group_size) for r in got} == {("0000", 300)}


def test_times_and_amounts_must_match_to_the_last_character(spark):
    texts = ["2026-03-02 12:30:59", "2026-03-02 12:30:60", "2026-03-02 12:30:00\n", "2026-03-02\n", "2026-03-02"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(X.parse_timestamp("t")).collect()] == [dt.datetime(2026, 3, 2, 12, 30, 59), None, None, None, dt.datetime(2026, 3, 2)]
    amounts = spark.createDataFrame([("1.50",), ("1.50\n",)], "a string")
    assert [r[0] is None for r in amounts.select(X.parse_amount("a")).collect()] == [False, True]


def test_no_complete_day_gives_empty_histories_and_zero_counts(spark, sf0001):
    loaded = Loaded(spark, sf0001, days=[])
    assert all(loaded.history(entity).isEmpty() for entity in schemas.ENTITIES)
    counts = layer_row_counts(loaded).collect()
    assert len(counts) == 5 * len(schemas.ENTITIES) and not any(r.n for r in counts)
