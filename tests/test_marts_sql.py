"""Marts over the histories, against SQL run by DuckDB on the same histories."""

import os
import tempfile

import duckdb
import pytest

from cardwarden import schemas
from cardwarden.plans import histories, marts
from cardwarden.sources.tables import table_path

OPEN = "TIMESTAMP '2999-12-31 23:59:59'"
CUR = f"(SELECT * FROM transaction_history WHERE effective_to = {OPEN})"

AS_OF = "TIMESTAMP '2026-03-31 00:00:00'"
CHAIN = """(SELECT rtrim(c.card_num, ' ') AS card_num, cl.passport_num
           FROM bank_cards c JOIN bank_accounts a ON c.account = a.account
           JOIN bank_clients cl ON a.client = cl.client_id)"""

CASES = {
    "bad_passports": (marts.bad_passports_job, f"""
        WITH e AS (SELECT passport_num AS passport, coalesce(bool_or(passport_valid_to < {AS_OF}), false) AS expired
                   FROM bank_clients WHERE passport_num IS NOT NULL GROUP BY 1),
             b AS (SELECT DISTINCT passport FROM blacklist_history WHERE deleted_flg = 0 AND passport IS NOT NULL)
        SELECT coalesce(e.passport, b.passport) AS passport, coalesce(e.expired, false) AS expired,
               b.passport IS NOT NULL AS blacklisted
        FROM e FULL JOIN b ON e.passport = b.passport WHERE coalesce(e.expired, false) OR b.passport IS NOT NULL"""),
    "passport_first_use": (marts.passport_first_use_job, f"""
        WITH o AS (SELECT DISTINCT * FROM {CHAIN} WHERE passport_num IS NOT NULL)
        SELECT o.passport_num AS passport, min(t.transaction_date) AS first_dt, max(t.transaction_date) AS last_dt,
               count(DISTINCT (t.transaction_id, t.effective_from)) AS n_versions,
               count(DISTINCT t.card_num) AS n_cards
        FROM transaction_history t JOIN o ON t.card_num = o.card_num WHERE t.deleted_flg = 0 GROUP BY 1"""),
    "blacklisted_card_activity": (marts.blacklisted_card_activity_job, f"""
        WITH l AS (SELECT passport, min(passport_date) AS listed_date FROM blacklist_history
                   WHERE deleted_flg = 0 AND passport_date IS NOT NULL GROUP BY 1)
        SELECT DISTINCT t.transaction_id, t.transaction_date, t.amount, t.card_num, o.passport_num AS passport,
               l.listed_date
        FROM {CUR} t JOIN {CHAIN} o ON t.card_num = o.card_num JOIN l ON l.passport = o.passport_num
        WHERE l.listed_date <= t.transaction_date"""),
    "expired_accounts_in_use": (marts.expired_accounts_in_use_job, f"""
        WITH x AS (SELECT DISTINCT a.account, a.valid_to, t.transaction_id, t.transaction_date, t.amount
                   FROM bank_accounts a JOIN bank_cards c ON c.account = a.account
                   JOIN {CUR} t ON t.card_num = rtrim(c.card_num, ' ')
                   WHERE a.valid_to < {AS_OF} AND t.transaction_date > a.valid_to)
        SELECT account, valid_to, count(*) AS n_after, min(transaction_date) AS first_after,
               max(transaction_date) AS last_after, sum(amount) AS amount_after FROM x GROUP BY 1, 2"""),
    "city_hourly_volume": (marts.city_hourly_volume_job, f"""
        WITH term AS (SELECT terminal_id, terminal_city FROM terminal_history WHERE deleted_flg = 0
                      AND effective_from <= {AS_OF} AND {AS_OF} <= effective_to AND terminal_city IS NOT NULL)
        SELECT term.terminal_city AS city, date_trunc('hour', t.transaction_date) AS hour_start,
               count(*) AS n_transactions, sum(t.amount) AS total_amount
        FROM {CUR} t JOIN term ON t.terminal = term.terminal_id GROUP BY 1, 2"""),
    "card_activity_sessions": (marts.card_activity_sessions_job, f"""
        WITH s AS (SELECT *, CASE WHEN lag(transaction_date) OVER w IS NULL
                                   OR transaction_date > lag(transaction_date) OVER w + INTERVAL 30 MINUTE
                              THEN 1 ELSE 0 END AS st
                   FROM {CUR} WHERE card_num IS NOT NULL
                   WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)),
             g AS (SELECT *, sum(st) OVER (PARTITION BY card_num ORDER BY transaction_date, transaction_id
                                           ROWS UNBOUNDED PRECEDING) AS sid FROM s)
        SELECT card_num, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
               count(*) AS n_transactions, count(*) FILTER (WHERE oper_result = 'REJECT') AS n_rejects,
               count(DISTINCT terminal) AS n_terminals
        FROM g GROUP BY card_num, sid HAVING count(*) >= 3"""),
    "reject_rate_by_terminal": (marts.reject_rate_by_terminal_job, f"""
        SELECT terminal, count(*) AS n_transactions, count(*) FILTER (WHERE oper_result = 'REJECT') AS n_rejects,
               count(*) FILTER (WHERE oper_result = 'REJECT') / count(*) AS reject_rate
        FROM {CUR} WHERE terminal IS NOT NULL GROUP BY 1 HAVING count(*) >= 20"""),
    "daily_transaction_summary": (marts.daily_transaction_summary_job, f"""
        SELECT CAST(transaction_date AS DATE) AS tx_date, oper_type, oper_result, count(*) AS n_transactions,
               sum(amount) AS total_amount, count(DISTINCT card_num) AS n_cards
        FROM {CUR} GROUP BY ALL"""),
    "terminal_daily_turnover": (marts.terminal_daily_turnover_job, f"""
        SELECT terminal, CAST(transaction_date AS DATE) AS tx_date, count(*) AS n_transactions,
               coalesce(sum(amount) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS success_amount,
               count(*) FILTER (WHERE oper_result = 'REJECT') AS n_rejects, count(DISTINCT card_num) AS n_cards
        FROM {CUR} WHERE terminal IS NOT NULL GROUP BY ALL"""),
    "card_activity_profile": (marts.card_activity_profile_job, f"""
        SELECT card_num, count(*) AS n_transactions, min(transaction_date) AS first_dt,
               max(transaction_date) AS last_dt, sum(amount) AS total_amount, max(amount) AS max_amount,
               count(DISTINCT terminal) AS n_terminals, count(*) FILTER (WHERE oper_result = 'REJECT') AS n_rejects
        FROM {CUR} WHERE card_num IS NOT NULL GROUP BY card_num"""),
    "unknown_terminal_transactions": (marts.unknown_terminal_transactions_job, f"""
        SELECT terminal, count(*) AS n_transactions, count(DISTINCT card_num) AS n_cards FROM {CUR} t
        WHERE terminal IS NULL OR terminal NOT IN (SELECT terminal_id FROM terminal_history) GROUP BY terminal"""),
    "card_velocity_hourly": (marts.card_velocity_hourly_job, f"""
        WITH c AS (
          SELECT a.card_num, a.transaction_date AS t,
                 (SELECT count(*) FROM {CUR} b WHERE b.card_num = a.card_num
                    AND b.transaction_date >= a.transaction_date
                    AND b.transaction_date < a.transaction_date + INTERVAL 60 MINUTE) AS n
          FROM {CUR} a WHERE a.card_num IS NOT NULL)
        SELECT card_num, max(n) AS max_count, min(t) FILTER (WHERE n = mx) AS window_start
        FROM (SELECT *, max(n) OVER (PARTITION BY card_num) AS mx FROM c) GROUP BY card_num HAVING max(n) >= 6"""),
    "multi_city_cards": (marts.multi_city_cards_job, """
        SELECT t.card_num, count(DISTINCT h.terminal_city) AS n_cities
        FROM transaction_history t JOIN terminal_history h ON t.terminal = h.terminal_id
        WHERE t.deleted_flg = 0 AND h.deleted_flg = 0 AND h.terminal_city IS NOT NULL
        GROUP BY t.card_num HAVING count(DISTINCT h.terminal_city) > 1"""),
    "terminal_relocations": (histories.terminal_relocations_job, """
        SELECT terminal_id, effective_from AS changed_at, prev AS from_city, terminal_city AS to_city FROM (
          SELECT *, lag(terminal_city) OVER (PARTITION BY terminal_id ORDER BY effective_from) AS prev
          FROM terminal_history WHERE deleted_flg = 0)
        WHERE prev IS NOT NULL AND terminal_city IS NOT NULL AND prev <> terminal_city"""),
    "orphan_transactions": (marts.orphan_transactions_job, f"""
        WITH chain AS (
          SELECT rtrim(c.card_num, ' ') AS card_num,
                 max(CASE WHEN cl.client_id IS NOT NULL THEN 3 WHEN a.account IS NOT NULL THEN 2 ELSE 1 END) AS d
          FROM bank_cards c LEFT JOIN bank_accounts a ON c.account = a.account
          LEFT JOIN bank_clients cl ON a.client = cl.client_id GROUP BY 1)
        SELECT t.transaction_id, t.card_num, t.transaction_date,
               CASE WHEN chain.d IS NULL THEN 'unknown_card' WHEN chain.d = 1 THEN 'card_without_account'
                    ELSE 'account_without_client' END AS reason
        FROM {CUR} t LEFT JOIN chain ON t.card_num = chain.card_num WHERE coalesce(chain.d, 0) < 3"""),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, spark, data_dir):
    sf_dir = f"{data_dir}/{request.param}"
    loaded = histories.Loaded(spark, sf_dir)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    for e, name in ((schemas.TRANSACTIONS, "transaction_history"), (schemas.TERMINALS, "terminal_history"),
                    (schemas.BLACKLIST, "blacklist_history")):
        path = os.path.join(folder, name)
        loaded.history(e).write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for name in ("bank_clients", "bank_accounts", "bank_cards"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(sf_dir, name)}')")
    return sf_dir, con


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.mark.parametrize("name", sorted(CASES))
def test_mart_matches_sql(spark, duck, name):
    sf_dir, con = duck
    job, sql = CASES[name]
    got = job(spark, sf_dir)
    expected = con.execute(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall()
    assert sorted(map(tuple, got.collect()), key=_key) == sorted(map(tuple, expected), key=_key)
