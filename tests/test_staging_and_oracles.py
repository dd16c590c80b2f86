"""Staging validation on invented rows, and bank/manifest jobs against their SQL."""

import duckdb
import pytest

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.operators import repeats
from cardwarden.operators import staging as S
from cardwarden.plans import marts
from cardwarden.sources import manifest
from cardwarden.sources.tables import table_path

RAW_TX = ("transaction_id string, transaction_date string, amount string, card_num string, oper_type string, "
          "oper_result string, terminal string, file_name string")
F1 = "transactions_20260302.txt"


def test_parsers(spark):
    df = spark.createDataFrame(
        [("2026-03-02 10:00:00", "1046,40"), ("2026-03-02", "1046.40"), ("2026-02-30", "123456789.00"),
         ("02.03.2026 10:00", "12.345"), (None, None), ("2026-3-2 1:00:00", "")],
        "d string, a string",
    )
    got = df.select(X.parse_timestamp("d").cast("string").alias("t"), X.parse_amount("a").cast("string").alias("m"),
                    X.is_bad_amount("a").alias("bad")).collect()
    assert [r.t for r in got] == ["2026-03-02 10:00:00", "2026-03-02 00:00:00", None, None, None, None]
    assert [r.m for r in got] == ["1046.40", "1046.40", None, None, None, None]
    assert [r.bad for r in got] == [False, False, True, True, False, True]


def test_reasons_collapse_and_conflicts(spark):
    # Made-up raw rows covering each rejection reason.
    rows = [
        ("00000000001", "2026-03-02 10:00:00", "10,00", "c1", "PAYMENT", "SUCCESS", "T1", F1),
        ("00000000001", "2026-03-02 10:00:00", "10.00", "c1", "PAYMENT", "SUCCESS", "T1", F1),
        ("00000000002", "2026-03-02 10:00:00", "10.00", "c1", "PAYMENT", "SUCCESS", "T1", F1),
        ("00000000002", "2026-03-02 10:00:00", "11.00", "c1", "PAYMENT", "SUCCESS", "T1", F1),
        (None, "2026-03-02 10:00:00", "1", "c1", "PAYMENT", "SUCCESS", "T1", F1),
        ("000000000003", "bad", "1", "c1", "PAYMENT", "SUCCESS", "T1", F1),
        ("00000000004", "02/03/2026", "1", "c1", "PAYMENT", "SUCCESS", "T1", F1),
        ("00000000005", "2026-03-02", "1e5", "c1", "PAYMENT", "SUCCESS", "T1", F1),
        ("00000000006", "2026-03-02", None, "c1", "PAYMENT", "SUCCESS", "T" * 16, F1),
        ("007", "2026-03-02", None, "c1", None, None, None, F1),
    ]
    raw = spark.createDataFrame(rows, RAW_TX)
    classified = S.classify_rows(raw, schemas.TRANSACTIONS)
    reasons = sorted((r.record_key or "", r.reason) for r in S.quarantine(classified, schemas.TRANSACTIONS).collect())
    assert reasons == sorted([
        ("", "null_key"), ("000000000003", "key_too_long"), ("00000000004", "bad_date"),
        ("00000000005", "bad_amount"), ("00000000006", "value_too_long"),
        ("00000000002", "conflicting_key"), ("00000000002", "conflicting_key"),
    ])
    staged = S.stage(classified, schemas.TRANSACTIONS).collect()
    assert sorted(r.transaction_id for r in staged) == ["00000000001", "007"]
    assert classified.count() == len(rows)


@pytest.mark.parametrize("many", [4_000_000, 0])
def test_only_repeated_keys_of_a_file_are_compared(spark, monkeypatch, many):
    # Made-up raw rows: repeats, a conflict, the same id in another file, rows without an id.
    monkeypatch.setattr(repeats, "MANY_KEYS", many)
    row = lambda i, amount, name=F1, date="2026-03-02": (i, date, amount, "c1", "PAYMENT", "SUCCESS", "T1", name)
    raw = spark.createDataFrame([row("1", "1"), row("1", "1.00"), row("2", "1"), row("2", "2"), row("3", "1"), row("3", "1", F1.replace("02.", "03.")),
                                 row("4", "x"), row("5", "1", date="2026-02-30"), row(None, "1"), row(None, "1")], RAW_TX)
    several, single = repeats.by_repeats(raw, "file_name", "transaction_id")
    assert single is None if many == 0 else (several.count(), single.count()) == (6, 4)
    kinds = lambda rows: sorted(map(str, rows.drop("repeated").collect()) if many else map(str, rows.collect()))
    assert kinds(S.classify_files(raw, schemas.TRANSACTIONS)) == kinds(S.classify_rows(raw, schemas.TRANSACTIONS))
    staged = S.stage(S.classify_files(raw, schemas.TRANSACTIONS), schemas.TRANSACTIONS)
    assert sorted(r.transaction_id for r in staged.collect()) == ["1", "3", "3"]


def _duck(spark, sf_dir, sql):
    con = duckdb.connect()
    for name in ("bank_clients", "bank_accounts", "bank_cards", "landing_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(sf_dir, name)}')")
    return con.execute(sql).fetchall()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job,sql", [
    (marts.card_owners_job, marts.CARD_OWNERS_SQL),
    (marts.bank_integrity_issues_job, marts.BANK_INTEGRITY_ISSUES_SQL),
    (marts.duplicate_client_candidates_job, marts.DUPLICATE_CLIENT_CANDIDATES_SQL),
    (manifest.batch_manifest_job, manifest.BATCH_MANIFEST_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_against_sql(spark, data_dir, job, sql, folder):
    sf_dir = f"{data_dir}/{folder}"
    got = job(spark, sf_dir)
    expected = _duck(spark, sf_dir, f"SELECT {', '.join(got.columns)} FROM ({sql})")
    assert _rows(got) == sorted(tuple(r) for r in expected)


def test_manifest_stops_before_missing_day():
    import datetime as dt
    d = [dt.date(2026, 3, i) for i in range(1, 5)]
    kinds = {d[0]: set(schemas.FILE_KINDS), d[1]: {"transactions", "blacklist"}, d[2]: set(schemas.FILE_KINDS)}
    assert manifest.loadable_prefix(kinds) == [d[0]]


def test_file_date_is_strict(spark):
    df = spark.createDataFrame([("transactions_20260302.txt",), ("transactions_20260230.txt",),
                                ("Transactions_20260302.txt",), ("transactions_2026032.txt",)], "f string")
    got = [r.d for r in df.select(X.file_date("f", "transactions").alias("d")).collect()]
    assert got[0] is not None and got[1:] == [None, None, None]



def test_exact_median_by_matches_python(spark):
    import random
    import statistics

    rng = random.Random(3)
    rows = [(f"c{rng.randrange(5)}", float(rng.randrange(50))) for _ in range(400)]
    got = {r.k: r.m for r in marts.exact_median_by(spark.createDataFrame(rows, "k string, v double"), "k", "v", "m")
           .collect()}
    for k in got:
        assert got[k] == statistics.median([v for kk, v in rows if kk == k])


def test_city_key_normalisation(spark):
    # Made-up city spellings: Cyrillic case, tabs and inner runs of spaces.
    df = spark.createDataFrame([("  МОСКВА\t",), ("Москва",), ("Санкт  Петербург",), ("санкт петербург ",)], "c string")
    got = [r.k for r in df.select(X.normalise_text("c").alias("k")).collect()]
    assert got == ["москва", "москва", "санкт петербург", "санкт петербург"]
