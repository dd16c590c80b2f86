"""Fraud rules on hand-written rows, at their boundaries, with and without hot-key splitting."""

import datetime as dt
import random
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.operators.owners import card_owners, client_contacts
from cardwarden.operators.sequences import previous_rows
from cardwarden.plans import replay
from cardwarden.plans import rules as R

LOADED = dt.datetime(2026, 3, 3)
TX_SCHEMA = ("transaction_id string, transaction_date timestamp_ntz, amount decimal(10,2), card_num string, "
             "oper_result string, terminal string, effective_from timestamp_ntz, deleted_flg int")
SPLITS = [None, 1]  # plain per-card window, and every card treated as hot


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def tx(spark, rows):
    full = [(i, ts(d), Decimal(a), c, r, t, LOADED if len(x) == 0 else x[0], 0) for (i, d, a, c, r, t, *x) in rows]
    return spark.createDataFrame(full, TX_SCHEMA)


def terminals(spark, rows):
    return spark.createDataFrame(
        [(t, city, LOADED, 0) for t, city in rows],
        "terminal_id string, terminal_city string, effective_from timestamp_ntz, deleted_flg int",
    )


def bank(spark, cards=(("C1", "A1", "K1"),), expired_accounts=(), passports=None):
    # Invented bank rows for the tests: card -> account -> client.
    card_rows = [(c + " ", a) for c, a, _ in cards]
    acct_rows = [(a, dt.datetime(2025, 1, 1) if a in expired_accounts else dt.datetime(2030, 1, 1), k)
                 for _, a, k in cards]
    clients = sorted({k for _, _, k in cards})
    passports = passports or {}
    client_rows = [(k, "Last", "First", None, f"P-{k}", passports.get(k), "+70000000000") for k in clients]
    cards_df = spark.createDataFrame(card_rows, "card_num string, account string")
    accts = spark.createDataFrame(acct_rows, "account string, valid_to timestamp_ntz, client string")
    cl = spark.createDataFrame(
        client_rows,
        "client_id string, last_name string, first_name string, patronymic string, passport_num string, "
        "passport_valid_to timestamp_ntz, phone string",
    )
    return card_owners(cards_df, accts, cl), client_contacts(cl)


@pytest.mark.parametrize("split", SPLITS)
@pytest.mark.parametrize(
    "rows,expected",
    [
        ([("1", "2026-03-02 10:00:00", 1, "C1", "SUCCESS", "TX"), ("2", "2026-03-02 10:59:59", 1, "C1", "SUCCESS", "TY")],
         ["2026-03-02 10:59:59"]),
        ([("1", "2026-03-02 10:00:00", 1, "C1", "SUCCESS", "TX"), ("2", "2026-03-02 11:00:00", 1, "C1", "SUCCESS", "TY")],
         []),
        ([("1", "2026-03-02 10:00:00", 1, "C1", "SUCCESS", "TX"), ("2", "2026-03-02 10:10:00", 1, "C1", "SUCCESS", "TY"),
          ("3", "2026-03-02 10:20:00", 1, "C1", "SUCCESS", "TX")], ["2026-03-02 10:10:00"]),
        ([("1", "2026-03-02 10:00:00", 1, "C1", "SUCCESS", "TX"), ("2", "2026-03-02 10:10:00", 1, "C1", "SUCCESS", "TN"),
          ("3", "2026-03-02 10:20:00", 1, "C1", "SUCCESS", "TY")], []),
        ([("1", "2026-03-02 23:50:00", 1, "C1", "SUCCESS", "TX"), ("2", "2026-03-03 00:10:00", 1, "C1", "SUCCESS", "TY")],
         ["2026-03-03 00:10:00"]),
        ([("1", "2026-03-02 10:00:00", 1, "C1", "SUCCESS", "TXY")], ["2026-03-02 10:00:00"]),
    ],
)
def test_city_hop(spark, rows, expected, split):
    terms = terminals(spark, [("TX", "X"), ("TY", "Y"), ("TN", None), ("TXY", "X"), ("TXY", "Y")])
    owners, _ = bank(spark)
    got = R.city_hop(tx(spark, rows), terms, owners, hot_threshold=split).collect()
    assert sorted(r.event_dt for r in got) == [ts(e) for e in expected]
    assert all(r.event_type == schemas.LABEL_CITY_HOP and r.fio == "Last First " for r in got)


def _burst(ids, amounts, results, span_minutes):
    start = ts("2026-03-02 10:00:00")
    step = dt.timedelta(minutes=span_minutes) / (len(ids) - 1)
    return [(i, (start + step * n).strftime("%Y-%m-%d %H:%M:%S"), a, "C1", r, "TX")
            for n, (i, a, r) in enumerate(zip(ids, amounts, results))]


RRRS = ["REJECT", "REJECT", "REJECT", "SUCCESS"]


@pytest.mark.parametrize("split", SPLITS)
@pytest.mark.parametrize(
    "rows,n",
    [
        (_burst(["01", "02", "03", "04"], [400, 300, 200, 100], RRRS, 19 + 59 / 60), 1),
        (_burst(["01", "02", "03", "04"], [400, 300, 200, 100], RRRS, 20), 0),
        (_burst(["01", "02", "03", "04"], [400, 300, 300, 100], RRRS, 10), 0),
        (_burst(["01", "02", "03"], [300, 200, 100], ["REJECT", "REJECT", "SUCCESS"], 10), 0),
        (_burst(["01", "02", "03", "04", "05"], [500, 400, 300, 200, 100], ["REJECT"] + RRRS, 10), 1),
        (_burst(["8", "9", "10", "11"], [400, 300, 200, 100], RRRS, 10), 0),
        (_burst(["01", "02", "03", "04"], [400, 300, 200, 100], ["REJECT", "Reject", "REJECT", "SUCCESS"], 10), 0),
    ],
)
def test_amount_probing(spark, rows, n, split):
    owners, _ = bank(spark)
    got = R.amount_probing(tx(spark, rows), owners, hot_threshold=split).collect()
    assert len(got) == n


def test_bad_passport_dated_at_first_use(spark):
    rows = [("1", "2026-03-01 09:00:00", 5, "C1", "SUCCESS", "TX"), ("2", "2026-03-20 09:00:00", 5, "C1", "SUCCESS", "TX")]
    owners, contacts = bank(spark, passports={"K1": dt.datetime(2026, 3, 15)})
    empty_bl = spark.createDataFrame([], "passport string, effective_from timestamp_ntz")
    got = R.bad_passport(tx(spark, rows), empty_bl, owners, contacts, dt.datetime(2026, 3, 31)).collect()
    assert [(r.event_dt, r.passport) for r in got] == [(ts("2026-03-01 09:00:00"), "P-K1")]
    # Expiry equal to the run time is not yet expired.
    got = R.bad_passport(tx(spark, rows), empty_bl, owners, contacts, dt.datetime(2026, 3, 15)).collect()
    assert got == []


def test_expired_contract_uses_only_expired_accounts(spark):
    rows = [("1", "2026-03-01 09:00:00", 5, "C1", "SUCCESS", "TX"), ("2", "2026-03-05 09:00:00", 5, "C2", "SUCCESS", "TX")]
    owners, contacts = bank(spark, cards=(("C1", "A1", "K1"), ("C2", "A2", "K1")), expired_accounts=("A2",))
    got = R.expired_contract(tx(spark, rows), owners, contacts).collect()
    assert [(r.event_dt, r.passport) for r in got] == [(ts("2026-03-05 09:00:00"), "P-K1")]


def test_report_keeps_repeats_within_a_run_and_skips_reported_keys(spark):
    # Two cards of one client hop in the same second: two report rows.
    rows = [
        ("1", "2026-03-02 10:00:00", 1, "C1", "SUCCESS", "TX"), ("2", "2026-03-02 10:30:00", 1, "C1", "SUCCESS", "TY"),
        ("3", "2026-03-02 10:00:00", 1, "C2", "SUCCESS", "TX"), ("4", "2026-03-02 10:30:00", 1, "C2", "SUCCESS", "TY"),
    ]
    owners, contacts = bank(spark, cards=(("C1", "A1", "K1"), ("C2", "A2", "K1")))
    terms = terminals(spark, [("TX", "X"), ("TY", "Y")])
    empty_bl = spark.createDataFrame([], "passport string, effective_from timestamp_ntz")
    inputs = SimpleNamespace()
    inputs.tx, inputs.terminals, inputs.blacklist, inputs.owners, inputs.contacts = (
        tx(spark, rows), terms, empty_bl, owners, contacts)
    days = [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    first = replay.replay_report(inputs, days)
    assert first.count() == 2
    assert {r.run_date for r in first.collect()} == {dt.date(2026, 3, 2)}
    again = replay.replay_report(inputs, days, reported_keys=first)
    assert again.count() == 0


def test_previous_rows_split_equals_plain_window(spark):
    rng = random.Random(5)
    rows = []
    for n in range(3000):
        card = "HOT" if n % 3 else f"C{rng.randrange(40)}"
        rows.append((card, f"{rng.randrange(10**6):07d}", rng.randrange(100)))
    df = spark.createDataFrame(rows, "card string, tid string, v int")
    kw = dict(keys=["card"], order=["tid"], fields=["tid", "v"], k=3, bucket=F.substring("tid", 1, 3))
    plain = previous_rows(df, hot_threshold=None, **kw)
    split = previous_rows(df, hot_threshold=100, **kw)
    cols = plain.columns
    # Ids may repeat inside a card, so compare only rows with a unique order key.
    uniq = df.groupBy("card", "tid").count().where("count = 1").drop("count")
    a = plain.join(uniq, ["card", "tid"]).select(*cols)
    b = split.join(uniq, ["card", "tid"]).select(*cols)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_forward_counts_and_running_max_split_equal_plain(spark):
    from cardwarden.operators.sequences import forward_window_counts, hour_bucket, running_max

    rng = random.Random(11)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for n in range(2000):
        card = "HOT" if n % 2 else f"C{rng.randrange(30)}"
        when = base + dt.timedelta(seconds=rng.randrange(3 * 24 * 3600))
        rows.append((card, when, f"{n:06d}", when if rng.random() < 0.1 else None))
    df = spark.createDataFrame(rows, "card string, t timestamp_ntz, id string, v timestamp_ntz")
    a = forward_window_counts(df, ["card"], "t", 3600, hot_threshold=None)
    b = forward_window_counts(df, ["card"], "t", 3600, hot_threshold=50)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    a = running_max(df, ["card"], ["t", "id"], "v", "m", hour_bucket(F.col("t")), hot_threshold=None)
    b = running_max(df, ["card"], ["t", "id"], "v", "m", hour_bucket(F.col("t")), hot_threshold=50)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_matches_and_overtaken_rows_are_looked_at_again(spark):
    # Row 4 was loaded a day after row 5, so row 5 once followed row 3.
    late = LOADED + dt.timedelta(days=1)
    rows = tx(spark, [(str(i), f"2026-03-02 10:0{i}:00", "1", "C1", "SUCCESS", "T1", late if i == 4 else LOADED) for i in range(1, 8)])
    looked_at = lambda match: {r.transaction_id for r in R.recent_rows(
        rows, ["transaction_id"], ["terminal"], "effective_from", 1, match, F.col("transaction_id")).collect()}
    assert looked_at(lambda before: before[0]["terminal"] != F.col("terminal")) == {"5"}
    assert looked_at(lambda before: (before[0]["terminal"] == F.col("terminal")) & (F.col("transaction_id") == "2")) == {"2", "5"}


def test_only_cards_of_bad_passports_are_followed(spark):
    owners, contacts = bank(spark, cards=(("C1", "A1", "K1"), ("C2", "A2", "K2"), ("C3", "A3", "K3")), expired_accounts=("A2",),
                            passports={"K1": dt.datetime(2026, 3, 3, 12), "K2": dt.datetime(2030, 1, 1)})
    rows = tx(spark, [(f"{i}", "2026-03-02 10:00:00", "1", f"C{i}", "SUCCESS", "T1") for i in (1, 2, 3)])
    listed = spark.createDataFrame([("P-K3", dt.datetime(2026, 3, 5))], "passport string, effective_from timestamp_ntz")
    days = [dt.date(2026, 3, d) for d in (2, 3, 4)]
    found = R.bad_passport(rows, listed, owners, contacts, run_days=days)
    assert sorted((r.run_date, r.passport) for r in found.collect()) == [(days[1], "P-K1"), (days[2], "P-K1"), (days[2], "P-K3")]
    expired = R.expired_contract(rows, owners, contacts, run_days=days)
    assert sorted((r.run_date, r.passport) for r in expired.collect()) == [(d, "P-K2") for d in days]
