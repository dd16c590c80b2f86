"""SCD2 fold: hand-written snapshots, NULL handling, and day-by-day equivalence."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.operators import history as H
from cardwarden.operators import repeats
from cardwarden.operators import staging as S
from cardwarden.sources.manifest import complete_days
from cardwarden.sources.tables import Inputs

D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)
T1, T2, T3 = (dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 4), dt.datetime(2026, 3, 5))
OPEN = schemas.OPEN_END
SEC = dt.timedelta(seconds=1)

TERMINAL_COLS = "batch_date date, terminal_id string, terminal_type string, terminal_city string, terminal_address string"


def _terminals(spark, rows):
    return spark.createDataFrame(rows, TERMINAL_COLS)


def _snapshots(spark):
    # Snapshots as id:city on three days: day 1 A:X B:X C:X N:NULL,
    # day 2 A:X B:Y D:X N:X, day 3 A:X B:Y C:X D:X N:X.
    rows = []
    for day, items in ((D1, "A:X B:X C:X N:"), (D2, "A:X B:Y D:X N:X"), (D3, "A:X B:Y C:X D:X N:X")):
        for item in items.split():
            k, city = item.split(":")
            rows.append((day, k, "POS", city or None, "street"))
    return _terminals(spark, rows)


def _history_rows(hist):
    return sorted(
        (r.terminal_id, r.terminal_city, r.deleted_flg, r.effective_from, r.effective_to) for r in hist.collect()
    )


def test_snapshot_merge_matches_hand_worked_history(spark):
    opened = H.merge_days(_snapshots(spark), schemas.TERMINALS, [D1, D2, D3])
    got = _history_rows(H.versions_to_history(opened, schemas.TERMINALS))
    assert got == sorted([
        ("A", "X", 0, T1, OPEN),
        ("B", "X", 0, T1, T2 - SEC),
        ("B", "Y", 0, T2, OPEN),
        ("C", "X", 0, T1, T2 - SEC),
        ("C", "X", 1, T2, T3 - SEC),
        ("C", "X", 0, T3, OPEN),
        ("D", "X", 0, T2, OPEN),
        ("N", None, 0, T1, OPEN),
    ])
    changes = {(r.batch_date, r.terminal_id): r.change_type for r in H.change_feed(opened, schemas.TERMINALS).collect()}
    assert changes[(D2, "B")] == "changed"
    assert changes[(D2, "C")] == "deleted"
    assert changes[(D3, "C")] == "new"
    assert (D2, "N") not in changes


def test_null_safe_option_versions_a_change_from_null(spark):
    opened = H.merge_days(_snapshots(spark), schemas.TERMINALS, [D1, D2, D3], null_safe=True)
    n_versions = opened.where(F.col("terminal_id") == "N").count()
    assert n_versions == 2


def test_protected_key_is_not_deleted(spark):
    staged = _terminals(spark, [(D1, "A", "POS", "X", "s"), (D1, "B", "POS", "X", "s"), (D2, "A", "POS", "X", "s")])
    protected = spark.createDataFrame([(D2, "B")], "batch_date date, terminal_id string")
    opened = H.merge_days(staged, schemas.TERMINALS, [D1, D2], protected=protected)
    assert opened.where(F.col("change_type") == "deleted").count() == 0
    opened = H.merge_days(staged, schemas.TERMINALS, [D1, D2])
    assert [r.terminal_id for r in opened.where(F.col("change_type") == "deleted").collect()] == ["B"]


def test_unchanged_key_keeps_older_payload(spark):
    # Day 2 fills a NULL (no change), day 3 changes another column: compared with
    # the version opened on day 1, not with day 2's row.
    staged = _terminals(spark, [
        (D1, "A", "POS", None, "s1"), (D2, "A", "POS", "X", "s1"), (D3, "A", "POS", "Y", "s1"),
    ])
    opened = H.merge_days(staged, schemas.TERMINALS, [D1, D2, D3])
    assert sorted((r.batch_date, r.terminal_city) for r in opened.collect()) == [(D1, None)]


def _load_one_day_at_a_time(spark, staged, protected, entity, days):
    log = None
    for d in days:
        prior = None
        if log is not None:
            prior = H.current_versions(H.history_from_log(log, entity), entity)
        opened = H.merge_days(staged, entity, [d], protected=protected, prior_current=prior).select(
            *entity.columns, "deleted_flg", "effective_from"
        )
        # Materialise the day as a nightly load would before the next one reads it.
        rows = opened.collect()
        new = spark.createDataFrame(rows, opened.schema)
        log = new if log is None else log.unionByName(new)
    return H.history_from_log(log, entity)


def test_one_day_at_a_time_equals_all_days_at_once(spark, data_dir):
    inputs = Inputs(spark, f"{data_dir}/sf0.001")
    days = complete_days(inputs)[:6]
    for entity in (schemas.TERMINALS, schemas.BLACKLIST, schemas.TRANSACTIONS):
        classified = S.classify_rows(inputs.raw(entity), entity)
        staged = S.stage(classified, entity).cache()
        protected = S.protected_keys(classified, entity) if entity.snapshot else None
        at_once = H.versions_to_history(H.merge_days(staged, entity, days, protected=protected), entity)
        daily = _load_one_day_at_a_time(spark, staged, protected, entity, days)
        cols = list(entity.columns) + ["deleted_flg", "effective_from", "effective_to"]
        assert at_once.select(*cols).exceptAll(daily.select(*cols)).isEmpty()
        assert daily.select(*cols).exceptAll(at_once.select(*cols)).isEmpty()


def test_as_of_before_first_load_is_empty_and_inclusive_at_edges(spark):
    opened = H.merge_days(_snapshots(spark), schemas.TERMINALS, [D1, D2, D3])
    hist = H.versions_to_history(opened, schemas.TERMINALS)
    assert H.as_of(hist, schemas.TERMINALS, T1 - SEC).count() == 0
    at_t2 = {r.terminal_id: r.terminal_city for r in H.as_of(hist, schemas.TERMINALS, T2).collect()}
    assert at_t2 == {"A": "X", "B": "Y", "D": "X", "N": None}
    just_before = {r.terminal_id for r in H.as_of(hist, schemas.TERMINALS, T2 - SEC).collect()}
    assert just_before == {"A", "B", "C", "N"}


@pytest.mark.parametrize("many", [4_000_000, 0])
def test_an_increment_groups_only_keys_with_several_events(spark, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_KEYS", many)
    cols = "batch_date date, transaction_id string, transaction_date timestamp_ntz, amount decimal(10,2), card_num string, oper_type string, oper_result string, terminal string"
    row = lambda day, i, amount: (day, i, T1, Decimal(amount), "c", "PAYMENT", "SUCCESS", "t")
    staged = spark.createDataFrame([row(D1, "once", 1), row(D1, "fixed", 1), row(D3, "fixed", 2), row(D1, "sent again", 1), row(D2, "sent again", 1),
                                    row(D2, "known", 5), row(D2, "known too", 1)], cols)
    prior = spark.createDataFrame([row(D1, "known", 4), row(D1, "known too", 1), row(D1, "idle", 1)], cols).drop("batch_date")
    opened = H.merge_days(staged, schemas.TRANSACTIONS, [D1, D2, D3], prior_current=prior)
    assert sorted((r.transaction_id, r.batch_date, r.change_type, int(r.amount), r.next_from) for r in opened.collect()) == [
        ("fixed", D1, "new", 1, T3), ("fixed", D3, "changed", 2, None), ("known", D2, "changed", 5, None), ("once", D1, "new", 1, None), ("sent again", D1, "new", 1, None)]
    if many:
        several, single = repeats.by_repeats(staged, "transaction_id")
        assert (several.count(), single.count()) == (4, 3)
