"""Analytics over the loaded warehouse: marts, monitoring, bank data quality.

All jobs are declarative DataFrame plans over the histories of every complete
day (``Loaded``) and the bank tables.  Aggregations use map-side partial
aggregation, so hot terminals and cards do not skew them; per-card ordered
scans go through ``previous_rows``, which splits hot cards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.operators import history as H
from cardwarden.operators.owners import card_owners
from cardwarden.operators.sequences import (DEFAULT_HOT_THRESHOLD, epoch_seconds, find_hot_keys,
                                            forward_window_counts, hour_bucket, previous_rows, running_max)
from cardwarden.plans import rules as R
from cardwarden.plans.histories import Loaded
from cardwarden.sources.tables import Inputs


def current_transactions(loaded: Loaded) -> DataFrame:
    """Current versions of the transaction history (nothing is ever deleted)."""
    hist = loaded.history(schemas.TRANSACTIONS)
    return hist.where(F.col("effective_to") == X.open_end())


def flagged_cards(loaded: Loaded, hot_threshold: int | None = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Cards with a rule-3 hop or a rule-4 match (card level), with the earliest time."""
    tx = live_transactions(loaded)
    hot_keys = find_hot_keys(tx, "card_num", hot_threshold)
    hops = R.city_hop_cards(tx, H.live_versions(loaded.opened(schemas.TERMINALS)), hot_threshold, hot_keys=hot_keys)
    probes = R.probing_windows(tx, hot_threshold=hot_threshold, hot_keys=hot_keys).groupBy("card_num").agg(F.min("last_dt").alias("event_dt"))
    return hops.unionByName(probes).groupBy("card_num").agg(F.min("event_dt").alias("flag_dt"))


def live_transactions(loaded: Loaded) -> DataFrame:
    """Every version, as it was loaded; when a version ends is not looked up."""
    return H.live_versions(loaded.opened(schemas.TRANSACTIONS))


def _owners(loaded: Loaded) -> DataFrame:
    return loaded.owners


# --- dimensions and rule inputs --------------------------------------------------

def card_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card -> account -> client dimension as every rule resolves it."""
    i = Inputs(spark, tables_dir)
    return card_owners(i.cards, i.accounts, i.clients)


def bad_passports_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Passports expired before ``as_of`` or on any blacklist version, with both flags."""
    loaded = Loaded(spark, tables_dir)
    at = X.ts_literal(as_of or schemas.DEFAULT_AS_OF)
    flags = R.bad_passport_flags(loaded.contacts, H.live_versions(loaded.history(schemas.BLACKLIST)))
    return flags.select(
        "passport",
        F.coalesce(F.col("min_valid_to") < at, F.lit(False)).alias("expired"),
        F.col("listed_from").isNotNull().alias("blacklisted"),
    ).where(F.col("expired") | F.col("blacklisted"))


def multi_city_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose transactions reached terminals in more than one city."""
    loaded = Loaded(spark, tables_dir)
    cities = R.terminal_cities(H.live_versions(loaded.history(schemas.TERMINALS))).where(
        F.col("terminal_city").isNotNull()
    )
    return (
        live_transactions(loaded)
        .select("card_num", "terminal")
        .join(cities, F.col("terminal") == F.col("terminal_id"))
        .groupBy("card_num")
        .agg(F.count_distinct("terminal_city").alias("n_cities"))
        .where(F.col("n_cities") > 1)
    )


def passport_first_use_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per passport reached through a card: first and last transaction, counts."""
    loaded = Loaded(spark, tables_dir)
    tx = live_transactions(loaded).select("transaction_id", "effective_from", "card_num", "transaction_date")
    reached = tx.join(_owners(loaded).select("card_num", "passport_num").distinct(), "card_num").where(
        F.col("passport_num").isNotNull()
    )
    return reached.groupBy(F.col("passport_num").alias("passport")).agg(
        F.min("transaction_date").alias("first_dt"),
        F.max("transaction_date").alias("last_dt"),
        F.count_distinct("transaction_id", "effective_from").alias("n_versions"),
        F.count_distinct("card_num").alias("n_cards"),
    )


def unreported_probing_near_misses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probing sequences spanning 20 to 30 minutes: just outside rule 4."""
    loaded = Loaded(spark, tables_dir)
    tx = live_transactions(loaded)
    w = R.probing_windows(tx, min_minutes=20, max_minutes=30, hot_keys=find_hot_keys(tx, "card_num", DEFAULT_HOT_THRESHOLD))
    return w.select(
        "card_num", "first_id", "last_id", "first_dt", "last_dt",
        (F.unix_timestamp("last_dt") - F.unix_timestamp("first_dt")).cast("bigint").alias("span_seconds"),
    )


def blacklisted_card_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions by holders of blacklisted passports on or after the listing date."""
    loaded = Loaded(spark, tables_dir)
    listed = (
        H.live_versions(loaded.history(schemas.BLACKLIST))
        .where(F.col("passport_date").isNotNull())
        .groupBy("passport")
        .agg(F.min("passport_date").alias("listed_date"))
    )
    tx = current_transactions(loaded).select("transaction_id", "transaction_date", "amount", "card_num")
    return (
        tx.join(_owners(loaded).select("card_num", F.col("passport_num").alias("passport")), "card_num")
        .join(listed, "passport")
        .where(F.col("listed_date") <= F.col("transaction_date"))
        .select("transaction_id", "transaction_date", "amount", "card_num", "passport", "listed_date")
        .distinct()
    )


# --- card behaviour ------------------------------------------------------------

def card_activity_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_activity_profile(current_transactions(Loaded(spark, tables_dir)))


def card_activity_profile(tx: DataFrame) -> DataFrame:
    """One row per card: volume, time span, spend, terminals, rejections."""
    return tx.where(F.col("card_num").isNotNull()).groupBy("card_num").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.min("transaction_date").alias("first_dt"),
        F.max("transaction_date").alias("last_dt"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("terminal").alias("n_terminals"),
        F.count(F.when(F.col("oper_result") == schemas.RESULT_REJECT, 1)).alias("n_rejects"),
    )


def card_sessions(tx: DataFrame, gap_minutes: int = 30, hot_threshold: int | None = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Sessions of each card: a new one starts when the gap exceeds ``gap_minutes``.

    A row starts a session when its predecessor is more than the gap earlier;
    each row then takes the latest session start at or before it, a running
    maximum.  Both steps split hot cards by hour (``previous_rows`` and
    ``running_max``), so no card is one task.
    """
    hot_keys = find_hot_keys(tx, "card_num", hot_threshold)
    seq = previous_rows(
        tx.select("card_num", "transaction_id", "transaction_date", "oper_result", "terminal"),
        keys=["card_num"],
        order=["transaction_date", "transaction_id"],
        fields=["transaction_date"],
        k=1,
        bucket=F.date_format("transaction_date", "yyyy-MM-dd HH"),
        hot_threshold=hot_threshold,
        hot_keys=hot_keys,
    )
    starts = seq.withColumn(
        "_start",
        F.when(
            F.col("prev1_transaction_date").isNull()
            | (F.col("transaction_date") > X.plus_minutes("prev1_transaction_date", gap_minutes)),
            F.col("transaction_date"),
        ),
    )
    return running_max(starts, ["card_num"], ["transaction_date", "transaction_id"], "_start", "session_start",
                       hour_bucket(F.col("transaction_date")), hot_threshold, hot_keys=hot_keys).drop("_start")


def card_activity_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy sessions (3+ transactions) of each card, split at gaps over 30 minutes."""
    tx = current_transactions(Loaded(spark, tables_dir)).where(F.col("card_num").isNotNull())
    return (
        card_sessions(tx)
        .groupBy("card_num", "session_start")
        .agg(
            F.max("transaction_date").alias("session_end"),
            F.count(F.lit(1)).alias("n_transactions"),
            F.count(F.when(F.col("oper_result") == schemas.RESULT_REJECT, 1)).alias("n_rejects"),
            F.count_distinct("terminal").alias("n_terminals"),
        )
        .where(F.col("n_transactions") >= 3)
        .select("card_num", "session_start", "session_end", "n_transactions", "n_rejects", "n_terminals")
    )


def card_velocity_hourly_job(spark: SparkSession, tables_dir: str, min_count: int = 6,
                             hot_threshold: int | None = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Cards with at least ``min_count`` operations in some [t, t + 60 min) span.

    A forward range count per transaction (hot cards split by hour with the
    next hour as halo), then per card the maximum and the earliest start
    reaching it, in one aggregation.
    """
    tx = current_transactions(Loaded(spark, tables_dir)).where(F.col("card_num").isNotNull())
    counted = forward_window_counts(tx.select("card_num", "transaction_date"), ["card_num"], "transaction_date",
                                    3600, hot_threshold, find_hot_keys(tx, "card_num", hot_threshold))
    best = counted.groupBy("card_num").agg(
        F.max(F.struct(F.col("window_count"), -epoch_seconds("transaction_date"), F.col("transaction_date"))).alias("b")
    )
    return best.where(F.col("b.window_count") >= min_count).select(
        "card_num", F.col("b.window_count").cast("bigint").alias("max_count"),
        F.col("b.transaction_date").alias("window_start"),
    )


def exact_median_by(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values when
    the count is even).

    Rows are first reduced to ``(key, value, count)`` with map-side partial
    aggregation, and ``percentile`` then weighs each distinct value by its
    count, so a key's buffer holds its distinct values, not its rows.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_freq"))
    return counted.groupBy(key).agg(
        F.sum("_freq").alias("n"), F.percentile(F.col(value), F.lit(0.5), F.col("_freq")).alias(out)
    )


def amount_outlier_scores_job(spark: SparkSession, tables_dir: str, min_rows: int = 10,
                              threshold: float = 5.0) -> DataFrame:
    """Transactions whose robust z-score against their card's own amounts exceeds 5.

    Median and median absolute deviation per card are exact (``exact_median_by``).
    """
    tx = current_transactions(Loaded(spark, tables_dir)).where(
        F.col("card_num").isNotNull() & F.col("amount").isNotNull()
    ).select("transaction_id", "card_num", F.col("amount").cast("double").alias("amount"))
    med = exact_median_by(tx, "card_num", "amount", "card_median").where(F.col("n") >= min_rows).drop("n")
    dev = tx.join(med, "card_num").withColumn("_dev", F.abs(F.col("amount") - F.col("card_median")))
    mad = exact_median_by(dev, "card_num", "_dev", "mad").drop("n")
    scored = dev.join(mad, "card_num").where(F.col("mad") > 0).withColumn(
        "robust_z", (F.col("amount") - F.col("card_median")) / (F.lit(1.4826) * F.col("mad"))
    )
    return scored.where(F.col("robust_z") > threshold).select(
        "transaction_id", "card_num", "amount", "card_median", "robust_z"
    )


# --- terminals and cities --------------------------------------------------------

def daily_transaction_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_transaction_summary(current_transactions(Loaded(spark, tables_dir)))


def daily_transaction_summary(tx: DataFrame) -> DataFrame:
    """Per transaction day, operation type and result: count, turnover, active cards."""
    return tx.groupBy(F.to_date("transaction_date").alias("tx_date"), "oper_type", "oper_result").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.count_distinct("card_num").alias("n_cards"),
    )


def terminal_daily_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terminal_daily_turnover(current_transactions(Loaded(spark, tables_dir)))


def terminal_daily_turnover(tx: DataFrame) -> DataFrame:
    """Per terminal and day: transactions, successful turnover, rejections, cards."""
    return tx.where(F.col("terminal").isNotNull()).groupBy("terminal", F.to_date("transaction_date").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.coalesce(
            F.sum(F.when(F.col("oper_result") == schemas.RESULT_SUCCESS, F.col("amount"))), F.lit(0)
        ).cast("decimal(20,2)").alias("success_amount"),
        F.count(F.when(F.col("oper_result") == schemas.RESULT_REJECT, 1)).alias("n_rejects"),
        F.count_distinct("card_num").alias("n_cards"),
    )


def reject_rate_by_terminal_job(spark: SparkSession, tables_dir: str, min_n: int = 20) -> DataFrame:
    """Terminals with at least ``min_n`` operations and their reject share."""
    tx = current_transactions(Loaded(spark, tables_dir)).where(F.col("terminal").isNotNull())
    return (
        tx.groupBy("terminal")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count(F.when(F.col("oper_result") == schemas.RESULT_REJECT, 1)).alias("n_rejects"),
        )
        .where(F.col("n_transactions") >= min_n)
        .withColumn("reject_rate", F.col("n_rejects") / F.col("n_transactions"))
    )


def city_hourly_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = Loaded(spark, tables_dir)
    return city_hourly_volume(current_transactions(loaded), loaded.history(schemas.TERMINALS))


def city_hourly_volume(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Hourly volume per city, each transaction at its terminal's current city."""
    terms = H.as_of(terminals, schemas.TERMINALS, schemas.DEFAULT_AS_OF).where(
        F.col("terminal_city").isNotNull()
    )
    return (
        tx.join(terms.select("terminal_id", F.col("terminal_city").alias("city")),
                F.col("terminal") == F.col("terminal_id"))
        .groupBy("city", F.date_trunc("hour", F.col("transaction_date")).cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"))
    )


def unknown_terminal_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose terminal is NULL or never appeared in any terminal version."""
    loaded = Loaded(spark, tables_dir)
    known = loaded.history(schemas.TERMINALS).select(F.col("terminal_id").alias("terminal")).distinct()
    tx = current_transactions(loaded)
    unknown = tx.join(known, "terminal", "left_anti")
    return unknown.groupBy("terminal").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.count_distinct("card_num").alias("n_cards")
    )


def terminal_city_spellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities written several ways (case, spacing) across the staged terminal files."""
    from cardwarden.plans.staging import staged_rows

    t = staged_rows(spark, tables_dir, schemas.TERMINALS).where(F.col("terminal_city").isNotNull())
    key = X.normalise_text("terminal_city")
    return (
        t.select(key.alias("city_key"), "terminal_city", "terminal_id")
        .groupBy("city_key")
        .agg(
            F.count_distinct("terminal_city").alias("n_spellings"),
            F.array_sort(F.collect_set("terminal_city")).alias("spellings"),
            F.count_distinct("terminal_id").alias("n_terminals"),
        )
        .where(F.col("n_spellings") > 1)
    )


def expired_accounts_in_use_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Expired contracts whose cards kept transacting after the expiry date."""
    loaded = Loaded(spark, tables_dir)
    at = X.ts_literal(as_of or schemas.DEFAULT_AS_OF)
    inputs = loaded.inputs
    accounts = inputs.accounts.where(F.col("valid_to") < at).select("account", "valid_to")
    cards = inputs.cards.select(X.trim_card("card_num").alias("card_num"), "account")
    tx = current_transactions(loaded).select("card_num", "transaction_id", "transaction_date", "amount")
    after = (
        tx.join(cards, "card_num")
        .join(accounts, "account")
        .where(F.col("transaction_date") > F.col("valid_to"))
        .select("account", "valid_to", "transaction_id", "transaction_date", "amount")
        .distinct()
    )
    return after.groupBy("account", "valid_to").agg(
        F.count(F.lit(1)).alias("n_after"),
        F.min("transaction_date").alias("first_after"),
        F.max("transaction_date").alias("last_after"),
        F.sum("amount").cast("decimal(20,2)").alias("amount_after"),
    )


def orphan_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current transactions whose card does not resolve to an account and client."""
    loaded = Loaded(spark, tables_dir)
    i = loaded.inputs
    cards = i.cards.select(X.trim_card("card_num").alias("card_num"), "account")
    accounts = i.accounts.select("account", "client")
    clients = i.clients.select(F.col("client_id").alias("client"))
    # Best link each bank card reaches: 3 full chain, 2 account only, 1 card only.
    acct_ok = accounts.select("account").distinct().withColumn("_a", F.lit(1))
    depth = (
        cards.join(acct_ok, "account", "left")
        .join(accounts.join(clients.withColumn("_c", F.lit(1)), "client").select("account", "_c").distinct(),
              "account", "left")
        .select("card_num", F.when(F.col("_c").isNotNull(), 3).when(F.col("_a").isNotNull(), 2).otherwise(1).alias("d"))
        .groupBy("card_num").agg(F.max("d").alias("depth"))
    )
    tx = current_transactions(loaded).select("transaction_id", "card_num", "transaction_date")
    return (
        tx.join(depth, "card_num", "left")
        .where(F.coalesce(F.col("depth"), F.lit(0)) < 3)
        .select(
            "transaction_id", "card_num", "transaction_date",
            F.when(F.col("depth").isNull(), "unknown_card").when(F.col("depth") == 1, "card_without_account")
            .otherwise("account_without_client").alias("reason"),
        )
    )


def common_point_of_compromise_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals used by many cards in the 30 days before those cards were flagged."""
    loaded = Loaded(spark, tables_dir)
    flagged = flagged_cards(loaded)
    tx = current_transactions(loaded).where(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
    usage = tx.select("terminal", "card_num", "transaction_date")
    near = (
        usage.join(flagged, "card_num")
        .where((F.col("transaction_date") >= F.col("flag_dt") - F.make_dt_interval(F.lit(30)))
               & (F.col("transaction_date") < F.col("flag_dt")))
        .groupBy("terminal")
        .agg(F.count_distinct("card_num").alias("n_flagged_cards"))
    )
    all_cards = usage.groupBy("terminal").agg(F.count_distinct("card_num").alias("n_cards"))
    return near.join(all_cards, "terminal").select(
        "terminal", "n_flagged_cards", "n_cards", (F.col("n_flagged_cards") / F.col("n_cards")).alias("share")
    )


# --- approximate sketches ----------------------------------------------------------

def approx_distinct_cards_per_terminal_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_cards(current_transactions(Loaded(spark, tables_dir)))


def approx_distinct_cards(tx: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per terminal and day (rsd 1%).

    A sketch takes 13 KB, far more than the few cards that most terminals see in a day.
    So cards are moved, once each, and not sketches, and a window goes through one
    terminal and day after the other: a task holds a single sketch at a time.
    """
    cards = tx.where(F.col("terminal").isNotNull() & F.col("card_num").isNotNull()).select(
        "terminal", F.to_date("transaction_date").alias("tx_date"), "card_num"
    ).distinct()
    day = Window.partitionBy("terminal", "tx_date")
    return cards.select(
        "terminal", "tx_date", F.approx_count_distinct("card_num", rsd=0.01).over(day).cast("double").alias("approx_cards"),
        (F.col("card_num") == F.min("card_num").over(day)).alias("_first"),
    ).where("_first").drop("_first")


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of amount per operation type (GK sketch)."""
    tx = current_transactions(Loaded(spark, tables_dir)).where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], 10000)
    return tx.groupBy("oper_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "oper_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_terminals_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Busiest terminals: counts by partial aggregation, then a distributed top-k."""
    tx = current_transactions(Loaded(spark, tables_dir)).where(F.col("terminal").isNotNull())
    counts = tx.groupBy("terminal").agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "terminal").limit(k)


# --- bank data quality -----------------------------------------------------------

def bank_integrity_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan cards and accounts, and clients sharing a passport or phone."""
    i = Inputs(spark, tables_dir)
    card_orphans = i.cards.join(i.accounts.select("account"), "account", "left_anti").select(
        F.lit("bank_cards").alias("table_name"), X.trim_card("card_num").alias("record_key"),
        F.lit("card_orphan").alias("issue"),
    )
    acct_orphans = i.accounts.join(
        i.clients.select(F.col("client_id").alias("client")), "client", "left_anti"
    ).select(F.lit("bank_accounts").alias("table_name"), F.col("account").alias("record_key"),
             F.lit("account_orphan").alias("issue"))

    def shared(col: str, issue: str) -> DataFrame:
        multi = (
            i.clients.where(F.col(col).isNotNull())
            .groupBy(col).agg(F.count_distinct("client_id").alias("n"))
            .where(F.col("n") > 1).select(col)
        )
        return i.clients.join(multi, col).select(
            F.lit("bank_clients").alias("table_name"), F.col("client_id").alias("record_key"),
            F.lit(issue).alias("issue"),
        )

    return (
        card_orphans.unionByName(acct_orphans)
        .unionByName(shared("passport_num", "shared_passport"))
        .unionByName(shared("phone", "shared_phone"))
    )


def duplicate_client_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of clients with the same normalised full name and birth date.

    Candidates are generated inside each (name, birth date) block; blocks hold
    a handful of clients, and a block bigger than that would itself be the
    finding.
    """
    c = Inputs(spark, tables_dir).clients

    def norm(col: str):
        return X.normalise_text(col, collapse_inner=False)

    people = c.select(
        "client_id", "passport_num", "phone", "date_of_birth",
        norm("last_name").alias("ln"), norm("first_name").alias("fn"), norm("patronymic").alias("pn"),
    )
    a = people.select(*[F.col(x).alias(f"a_{x}") for x in people.columns])
    b = people.select(*[F.col(x).alias(f"b_{x}") for x in people.columns])
    cond = (
        F.col("a_ln").eqNullSafe(F.col("b_ln")) & F.col("a_fn").eqNullSafe(F.col("b_fn"))
        & F.col("a_pn").eqNullSafe(F.col("b_pn")) & (F.col("a_date_of_birth") == F.col("b_date_of_birth"))
        & (F.col("a_client_id") < F.col("b_client_id"))
    )
    pairs = a.join(b, cond)
    return pairs.select(
        F.col("a_client_id").alias("client_id_a"),
        F.col("b_client_id").alias("client_id_b"),
        F.coalesce(F.col("a_passport_num") == F.col("b_passport_num"), F.lit(False)).alias("same_passport"),
        F.coalesce(F.col("a_phone") == F.col("b_phone"), F.lit(False)).alias("same_phone"),
    )


# --- the same results as SQL (DuckDB dialect), used to test the bank-only jobs ----

CARD_OWNERS_SQL = """
SELECT rtrim(c.card_num, ' ') AS card_num, a.account, cl.client_id, cl.passport_num,
       coalesce(cl.last_name, '') || ' ' || coalesce(cl.first_name, '') || ' ' || coalesce(cl.patronymic, '') AS fio,
       cl.phone, a.valid_to AS account_valid_to, cl.passport_valid_to
FROM bank_cards c
JOIN bank_accounts a ON c.account = a.account
JOIN bank_clients cl ON a.client = cl.client_id
"""

BANK_INTEGRITY_ISSUES_SQL = """
SELECT 'bank_cards' AS table_name, rtrim(c.card_num, ' ') AS record_key, 'card_orphan' AS issue
FROM bank_cards c WHERE NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account = c.account)
UNION ALL
SELECT 'bank_accounts', a.account, 'account_orphan'
FROM bank_accounts a WHERE NOT EXISTS (SELECT 1 FROM bank_clients cl WHERE cl.client_id = a.client)
UNION ALL
SELECT 'bank_clients', cl.client_id, 'shared_passport'
FROM bank_clients cl WHERE cl.passport_num IS NOT NULL AND EXISTS (
  SELECT 1 FROM bank_clients o WHERE o.passport_num = cl.passport_num AND o.client_id <> cl.client_id)
UNION ALL
SELECT 'bank_clients', cl.client_id, 'shared_phone'
FROM bank_clients cl WHERE cl.phone IS NOT NULL AND EXISTS (
  SELECT 1 FROM bank_clients o WHERE o.phone = cl.phone AND o.client_id <> cl.client_id)
"""

DUPLICATE_CLIENT_CANDIDATES_SQL = """
WITH p AS (
  SELECT client_id, passport_num, phone, date_of_birth,
         lower(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')) AS ln,
         lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')) AS fn,
         lower(regexp_replace(patronymic, '^\\s+|\\s+$', '', 'g')) AS pn
  FROM bank_clients)
SELECT a.client_id AS client_id_a, b.client_id AS client_id_b,
       coalesce(a.passport_num = b.passport_num, false) AS same_passport,
       coalesce(a.phone = b.phone, false) AS same_phone
FROM p a JOIN p b
  ON a.ln IS NOT DISTINCT FROM b.ln AND a.fn IS NOT DISTINCT FROM b.fn AND a.pn IS NOT DISTINCT FROM b.pn
 AND a.date_of_birth = b.date_of_birth AND a.client_id < b.client_id
"""
