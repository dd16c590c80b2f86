"""The four fraud rules.

Each rule reads the history versions the nightly job maintains (tombstones
excluded, current or not), resolves card owners and returns report rows
``event_dt, passport, fio, phone, event_type, report_dt``:

1. *Bad passport*: a passport expired before the run time (some client holding
   it has ``passport_valid_to < as_of``; NULL never expires) or present in any
   blacklist version.  Dated at the passport's earliest transaction reached
   through card -> account -> client; one row per client holding it.
2. *Expired contract*: transactions on accounts whose ``valid_to`` is before the
   run time.  Dated at the passport's earliest such transaction; one row per
   client holding the passport.
3. *City hop*: per card, rows ordered by time, id and city (NULL last); a row is
   a hop when the previous row's city differs (both non-NULL, exact text) and
   it is less than one hour later.  Dated at the card's first hop; one row per
   owner chain of the card.
4. *Amount probing*: per card in transaction-id text order, three rejections
   then a success, amounts strictly falling, the success less than 20 minutes
   after the first rejection.  Every match is reported at the success's time,
   one row per owner chain.

Every rule can run for several *runs* at once: when the inputs carry a
``run_date`` column (one copy of a version per run that can see it, see
``explode_runs``), grouping and ordering include it and ``as_of`` is the
run's load time.  This is how the day-by-day report replay evaluates all days
in one plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.operators.sequences import DEFAULT_HOT_THRESHOLD, find_hot_keys, hour_bucket, previous_rows
from cardwarden.session import ensure_checkpoint_dir

RUN = "run_date"
VERSION_KEY = ["transaction_id", "effective_from"]
NEARBY_ROWS = 8  # rows before each one among which a run's view of the sequence is looked up


def _runs(df: DataFrame) -> list[str]:
    return [RUN] if RUN in df.columns else []


def as_of_column(df: DataFrame, as_of: dt.datetime | None) -> Column:
    """The run time: the run's load time when ``df`` carries runs, else a literal."""
    if RUN in df.columns:
        return X.batch_ts(F.col(RUN))
    return X.ts_literal(as_of or schemas.DEFAULT_AS_OF)


def _last_run(as_of: dt.datetime | None, run_days: Sequence[dt.date] | None) -> Column:
    return X.batch_ts(X.date_literal(max(run_days))) if run_days else X.ts_literal(as_of or schemas.DEFAULT_AS_OF)


def explode_runs(versions: DataFrame, run_days: Sequence[dt.date], seen: Column | str = "effective_from") -> DataFrame:
    """One copy of each row per run day whose load time can see it.

    A run on day ``d`` sees rows with ``seen <= batch_ts(d)`` (by default the
    version's load time).  The run list is the list of loaded days (a few
    hundred at most), held as a literal array; no join is involved.
    """
    days = F.array(*[X.date_literal(d) for d in sorted(run_days)])
    seen = X.col(seen)
    visible = F.filter(days, lambda d: X.batch_ts(d) >= seen)
    return versions.select("*", F.explode(visible).alias(RUN))


def first_run(seen: Column, run_days: Sequence[dt.date], gone: Column | None = None) -> Column:
    """The earliest run day whose load time can see what was loaded at ``seen`` and is ``gone`` from a later load on."""
    days = F.array(*[X.date_literal(d) for d in sorted(run_days)])
    return F.array_min(F.filter(days, lambda d: (X.batch_ts(d) >= seen) & _not_gone(d, gone)))


def _not_gone(day: Column, gone: Column | None) -> Column:
    return F.lit(True) if gone is None else gone.isNull() | (X.batch_ts(day) < gone)


def explode_dirty_runs(rows: DataFrame, run_days: Sequence[dt.date], seen: str) -> DataFrame:
    """Copy each row of a card to the card's *dirty* runs at or after its own.

    A card's findings only change on runs that load rows of it, so evaluating a
    card on those runs alone gives every first appearance of a report key, and
    each card contributing to a key's first run is evaluated on that run.  The
    per-card run set is bounded by the number of days.
    """
    rows = rows.withColumn("_fr", first_run(F.col(seen), run_days)).where(F.col("_fr").isNotNull())
    dirty = rows.groupBy("card_num").agg(F.array_sort(F.collect_set("_fr")).alias("_dirty"))
    return (
        rows.join(dirty, "card_num")
        .select("*", F.explode(F.filter("_dirty", lambda d: d >= F.col("_fr"))).alias(RUN))
        .drop("_fr", "_dirty")
    )


def _id_bucket() -> Column:
    """Transaction ids that lie together in text order."""
    return F.substring("transaction_id", 1, 8)


def recent_rows(rows: DataFrame, order: Sequence[str], fields: Sequence[str], seen: str, k: int, match: Callable[[Sequence[Column]], Column],
                bucket: Column, nulls_last: Sequence[str] = (), hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                hot_keys: list | None = None) -> DataFrame:
    """The ``rows`` that can ``match`` the ``k`` rows before them, plus ``recent``: the last ``NEARBY_ROWS`` rows of the card, nearest first.

    Each of these has its place ``i`` from 0, its load time ``seen`` and ``fields``.
    A row whose last ``k`` rows were all there at its load never had others before
    it, so it is judged at once.  Only rows that a later load put another row before
    are kept unseen.
    """
    held = rows.withColumn("_v", F.struct(F.col(seen).alias("seen"), *fields))
    seq = previous_rows(held, ["card_num"], order, ["_v"], max(NEARBY_ROWS, k), bucket, nulls_last, hot_threshold, hot_keys)
    before = [F.col(f"prev{i}__v") for i in range(1, k + 1)]
    came_later = reduce(or_, [F.coalesce(v["seen"] > F.col(seen), F.lit(False)) for v in before])
    seq = seq.where(came_later | match(before))
    lags = F.array(*[
        F.when(F.col(f"prev{i}__v").isNotNull(), F.struct(F.lit(i - 1).alias("i"), F.col(f"prev{i}__v")["seen"].alias("seen"), *[F.col(f"prev{i}__v")[f].alias(f) for f in fields]))
        for i in range(1, NEARBY_ROWS + 1)
    ])
    return seq.select(*rows.columns, F.array_compact(lags).alias("recent"))


def windows_by_load(recent: DataFrame, k: int, seen: str) -> DataFrame:
    """Every group of a row and the ``k`` rows before it that ever followed each other, as nightly runs saw them.

    A late row comes between rows that were loaded before it.  So a row has one
    group from its own load on, and another from each later load that put a row
    among its last ``k``.  Adds ``before`` (nearest first), ``since``, the load that
    made the group, and ``gone``, the load that broke it (NULL if none did).  Only
    the row's neighbours are looked at, however many runs there are.
    """
    later = F.filter(F.transform("recent", lambda v: v["seen"]), lambda at: at > F.col(seen))
    at = recent.withColumn("since", F.explode(F.array_distinct(F.concat(F.array(seen), later))))
    at = at.withColumn("before", F.slice(F.filter("recent", lambda v: v["seen"] <= F.col("since")), 1, k))
    newest = F.greatest(F.col(seen), F.array_max(F.transform("before", lambda v: v["seen"])))
    between = F.filter("recent", lambda v: (v["i"] < F.get("before", F.lit(k - 1))["i"]) & (v["seen"] > F.col("since")))
    return at.where((F.size("before") == k) & (newest == F.col("since"))).withColumn("gone", F.array_min(F.transform(between, lambda v: v["seen"])))


def worth_a_look(recent: DataFrame, k: int, seen: str, worth: Column) -> tuple[DataFrame, DataFrame | None]:
    """The rows that are ``worth`` judging with their ``k`` rows before, and the cards that need another way.

    The latter have a row whose last ``k`` rows at its load lie deeper than ``recent``
    goes.  That takes several rows in a row that came late, so there are few such
    cards, if any (None).  What is kept is a small part of all rows, stored once.
    """
    ensure_checkpoint_dir(recent.sparkSession)
    known = F.size(F.filter("recent", lambda v: v["seen"] <= F.col(seen)))
    deep = (F.size("recent") == NEARBY_ROWS) & (known < k)
    kept = recent.withColumn("deep", deep).where(F.col("deep") | worth).checkpoint()
    cards = kept.where("deep").select("card_num").distinct()
    return (kept, None) if cards.isEmpty() else (kept.join(cards, "card_num", "left_anti"), cards)


def exists_at(at: Column) -> Column:
    """Whether a row that holds from the load ``since`` until the load ``gone`` (NULL: to this day) was there at ``at``."""
    return (F.col("since") <= at) & (F.col("gone").isNull() | (at < F.col("gone")))


def during_run(copied: DataFrame, *columns: Column | str) -> DataFrame:
    """What was found for single runs, as rows that hold ``since`` their run and are ``gone`` a day later."""
    return copied.select(*columns, X.batch_ts(RUN).alias("since"), X.batch_ts(F.date_add(RUN, 1)).alias("gone"))


def _version(of: Column | None = None, before: str = "") -> Column:
    """The key of a transaction version: of this row, of a row before it, or of the struct ``of``."""
    return F.struct(*[(F.col(before + c) if of is None else of[c]).alias(c) for c in VERSION_KEY])


def _report(df: DataFrame, label: str, as_of: Column, runs: list[str]) -> DataFrame:
    return df.select(
        *runs,
        F.col("event_dt").cast("timestamp_ntz").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        F.lit(label).alias("event_type"),
        as_of.alias("report_dt"),
    )


# --- rule 1 -----------------------------------------------------------------

def bad_passport_flags(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per passport: earliest expiry among its holders and first blacklist listing.

    A passport is bad at ``as_of`` when ``min_valid_to < as_of`` or
    ``listed_from <= as_of``.
    """
    expiry = (
        clients.where(F.col("passport_num").isNotNull())
        .groupBy(F.col("passport_num").alias("passport"))
        .agg(F.min("passport_valid_to").alias("min_valid_to"))
    )
    listed = (
        blacklist.where(F.col("passport").isNotNull())
        .groupBy("passport")
        .agg(F.min("effective_from").alias("listed_from"))
    )
    return expiry.join(listed, "passport", "full")


def is_bad(as_of: Column, per_run: bool) -> Column:
    """Expired before ``as_of``, or blacklisted: in any version, or, when
    replaying runs, in a version the run could see."""
    listed = F.col("listed_from") <= as_of if per_run else F.col("listed_from").isNotNull()
    return F.coalesce(F.col("min_valid_to") < as_of, F.lit(False)) | F.coalesce(listed, F.lit(False))


def _first_use_by_run(reached: DataFrame, run_days: Sequence[dt.date] | None, extra: Sequence[str] = ()) -> DataFrame:
    """Earliest transaction per passport (and ``extra`` columns), per run when
    ``run_days`` is given.

    Per run, the minimum over the versions a run can see equals the minimum of
    per-load-time minima, so the transactions are first reduced to one row per
    passport and load time and only those small rows are copied to the runs.
    """
    if not run_days:
        return reached.groupBy("passport_num", *extra).agg(F.min("transaction_date").alias("event_dt"))
    per_load = reached.groupBy("passport_num", "effective_from", *extra).agg(
        F.min("transaction_date").alias("event_dt")
    )
    return (
        explode_runs(per_load, run_days)
        .groupBy(RUN, "passport_num", *extra)
        .agg(F.min("event_dt").alias("event_dt"))
    )


def bad_passport(tx: DataFrame, blacklist: DataFrame, owners: DataFrame, contacts: DataFrame,
                 as_of: dt.datetime | None = None, run_days: Sequence[dt.date] | None = None) -> DataFrame:
    """Rule 1; with ``run_days``, one evaluation per run day (``run_date`` column)."""
    flags = bad_passport_flags(contacts, blacklist).withColumnRenamed("passport", "passport_num")
    # A bad passport stays bad, so only those that are bad at the last run matter.
    ever_bad = flags.where(is_bad(_last_run(as_of, run_days), bool(run_days))).select("passport_num")
    reached = (
        tx.select("card_num", "transaction_date", "effective_from")
        .join(owners.select("card_num", "passport_num").join(ever_bad, "passport_num", "left_semi"), "card_num")
    )
    first_use = _first_use_by_run(reached, run_days)
    runs = _runs(first_use)
    at = as_of_column(first_use, as_of)
    bad = first_use.join(flags, "passport_num").where(is_bad(at, bool(runs))).select(*runs, "passport_num", "event_dt")
    rows = bad.join(contacts.select("passport_num", "fio", "phone"), "passport_num")
    return _report(rows, schemas.LABEL_BAD_PASSPORT, at, runs)


# --- rule 2 -----------------------------------------------------------------

def expired_contract(tx: DataFrame, owners: DataFrame, contacts: DataFrame,
                     as_of: dt.datetime | None = None, run_days: Sequence[dt.date] | None = None) -> DataFrame:
    """Rule 2; with ``run_days``, one evaluation per run day (``run_date`` column)."""
    reached = (
        tx.select("card_num", "transaction_date", "effective_from")
        .join(owners.select("card_num", "passport_num", "account_valid_to"), "card_num")
        .where(F.col("passport_num").isNotNull() & (F.col("account_valid_to") < _last_run(as_of, run_days)))
    )
    per_account = _first_use_by_run(reached, run_days, extra=["account_valid_to"])
    runs = _runs(per_account)
    at = as_of_column(per_account, as_of)
    first_use = (
        per_account.where(F.col("account_valid_to") < at)
        .groupBy(*runs, "passport_num")
        .agg(F.min("event_dt").alias("event_dt"))
    )
    rows = first_use.join(contacts.select("passport_num", "fio", "phone"), "passport_num")
    return _report(rows, schemas.LABEL_EXPIRED_CONTRACT, at, runs)


# --- rule 3 -----------------------------------------------------------------

def terminal_cities(terminals: DataFrame) -> DataFrame:
    """Every distinct (terminal, city) pair over the versions, with the load time
    it first became visible (``seen_from``)."""
    return terminals.groupBy("terminal_id", "terminal_city").agg(F.min("effective_from").alias("seen_from"))


def hop_rows(tx_city: DataFrame, hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
             extra: Sequence[str] = (), hot_keys: list | None = None) -> DataFrame:
    """Transaction rows with a city that are hops: ``[run], card_num, transaction_date, ...``.

    ``extra`` columns are carried along and break ties in the order last (rows
    tied on time, id and city give the same hops in any order).
    """
    runs = _runs(tx_city)
    seq = previous_rows(
        tx_city.select(*runs, "card_num", "transaction_id", "transaction_date", "city", *extra),
        keys=runs + ["card_num"],
        order=["transaction_date", "transaction_id", "city", *extra],
        nulls_last=["city"],
        fields=["transaction_date", "city", *(["transaction_id", *extra] if extra else [])],
        k=1,
        bucket=F.date_format("transaction_date", "yyyy-MM-dd HH"),
        hot_threshold=hot_threshold,
        hot_keys=hot_keys,
    )
    return seq.where(
        F.col("city").isNotNull()
        & F.col("prev1_city").isNotNull()
        & (F.col("city") != F.col("prev1_city"))
        & (F.col("transaction_date") < X.plus_minutes("prev1_transaction_date", 60))
    )


def city_hop_cards(tx: DataFrame, terminals: DataFrame,
                   hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                   run_days: Sequence[dt.date] | None = None, hot_keys: list | None = None) -> DataFrame:
    """Per card (and run): ``event_dt`` of its first hop, cities from every terminal version.

    With ``run_days``, a (transaction version, city) row belongs to the runs
    that can see both the version and the terminal version giving the city.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(tx, "card_num", hot_threshold)
    if not run_days:
        joined = tx.join(terminal_cities(terminals).drop("seen_from"), F.col("terminal") == F.col("terminal_id"))
        joined = joined.select("card_num", "transaction_id", "transaction_date", F.col("terminal_city").alias("city"))
        return hop_rows(joined, hot_threshold, hot_keys=hot_keys).groupBy("card_num").agg(
            F.min("transaction_date").alias("event_dt"))

    # A card's finding at a run is the earliest hop that exists then; hops are few, so they are copied to their runs.
    spans = hop_spans(tx, terminals, run_days, hot_threshold, hot_keys)
    return at_runs(spans, run_days).groupBy(RUN, "card_num").agg(F.min("transaction_date").alias("event_dt"))


def at_runs(spans: DataFrame, run_days: Sequence[dt.date]) -> DataFrame:
    """A copy of each row for every run at which it existed."""
    days = F.array(*[X.date_literal(d) for d in sorted(run_days)])
    return spans.withColumn(RUN, F.explode(F.filter(days, lambda d: exists_at(X.batch_ts(d))))).drop("since", "gone")


def hop_spans(tx: DataFrame, terminals: DataFrame, run_days: Sequence[dt.date], hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
              hot_keys: list | None = None, with_versions: bool = False) -> DataFrame:
    """Every hop that some run saw: ``card_num, transaction_date``, there from the load ``since`` until the load ``gone``.

    ``with_versions`` adds ``versions``, the keys of the hop row and of the one before it.
    """
    key = VERSION_KEY if with_versions else []
    def is_hop(before: Column) -> Column:
        return (before["city"] != F.col("city")) & (F.col("transaction_date") < X.plus_minutes(before["transaction_date"], 60))

    joined = tx.select("card_num", "transaction_id", "transaction_date", "terminal", "effective_from").join(
        terminal_cities(terminals), F.col("terminal") == F.col("terminal_id"))
    # A (transaction version, city) row is visible once both it and the city are loaded.
    joined = joined.select("card_num", "transaction_id", "transaction_date", F.col("terminal_city").alias("city"), *key[1:],
                           F.greatest("effective_from", "seen_from").alias("seen"))
    recent = recent_rows(joined, ["transaction_date", "transaction_id", "city", *key[1:], "seen"], ["transaction_date", "city", *key], "seen",
                         1, lambda before: is_hop(before[0]), hour_bucket(F.col("transaction_date")), ["city"], hot_threshold, hot_keys)
    recent, deep = worth_a_look(recent, 1, "seen", F.exists("recent", is_hop))
    last = F.get("before", F.lit(0))
    hop = ["card_num", "transaction_date"]
    versions = [F.array(_version(), _version(last)).alias("versions")] if with_versions else []
    spans = windows_by_load(recent, 1, "seen").where(is_hop(last)).select(*hop, *versions, "since", "gone")
    if deep is not None:
        copied = explode_dirty_runs(joined.join(deep, "card_num", "left_semi"), run_days, "seen").drop("seen")
        versions = [F.array(_version(), _version(before="prev1_")).alias("versions")] if with_versions else []
        spans = spans.unionByName(during_run(hop_rows(copied, hot_threshold, key[1:], hot_keys), *hop, *versions))
    return spans


def point_in_time_cities(tx: DataFrame, terminals: DataFrame, load_days: Sequence[dt.date]) -> DataFrame:
    """Each transaction version with the city of the terminal version valid at the
    transaction version's load time.

    Terminal versions are expanded to the load days their interval covers
    (terminals x days, small next to transactions), which turns the interval
    lookup into an equi-join on ``(terminal, load time)``.
    """
    days = F.array(*[X.date_literal(d) for d in sorted(load_days)])
    covered = F.filter(
        days, lambda d: (X.batch_ts(d) >= F.col("effective_from")) & (X.batch_ts(d) <= F.col("effective_to"))
    )
    grid = (
        terminals.where(F.col("deleted_flg") == 0)
        .select("terminal_id", "terminal_city", F.explode(covered).alias("_day"))
        .select("terminal_id", "terminal_city", X.batch_ts("_day").alias("loaded_at"))
    )
    runs = _runs(tx)
    return tx.select(*runs, "card_num", "transaction_id", "transaction_date", "terminal", "effective_from").join(
        grid, (F.col("terminal") == F.col("terminal_id")) & (F.col("effective_from") == F.col("loaded_at"))
    ).select(*runs, "card_num", "transaction_id", "transaction_date", F.col("terminal_city").alias("city"))


def _card_report(cards: DataFrame, owners: DataFrame, label: str, at: Column, runs: list[str]) -> DataFrame:
    rows = cards.join(owners.select("card_num", "passport_num", "fio", "phone"), "card_num")
    return _report(rows, label, at, runs)


def city_hop(tx: DataFrame, terminals: DataFrame, owners: DataFrame, as_of: dt.datetime | None = None,
             hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
             run_days: Sequence[dt.date] | None = None, hot_keys: list | None = None) -> DataFrame:
    cards = city_hop_cards(tx, terminals, hot_threshold, run_days, hot_keys)
    return _card_report(cards, owners, schemas.LABEL_CITY_HOP, as_of_column(cards, as_of), _runs(cards))


def city_hop_point_in_time(tx: DataFrame, terminals: DataFrame, owners: DataFrame, load_days: Sequence[dt.date],
                           as_of: dt.datetime | None = None,
                           hot_threshold: int | None = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    runs = _runs(tx)
    hot_keys = find_hot_keys(tx, "card_num", hot_threshold)
    cards = hop_rows(point_in_time_cities(tx, terminals, load_days), hot_threshold, hot_keys=hot_keys).groupBy(
        *runs, "card_num").agg(
        F.min("transaction_date").alias("event_dt")
    )
    return _card_report(cards, owners, schemas.LABEL_CITY_HOP, as_of_column(tx, as_of), runs)


# --- rule 4 -----------------------------------------------------------------

def probing_windows(tx: DataFrame, min_minutes: int | None = None, max_minutes: int = 20,
                    hot_threshold: int | None = DEFAULT_HOT_THRESHOLD, extra: Sequence[str] = (),
                    hot_keys: list | None = None, with_versions: bool = False) -> DataFrame:
    """Four consecutive rows of a card (transaction-id text order, then load
    time) reading REJECT, REJECT, REJECT, SUCCESS with strictly falling amounts
    and the last earlier than the first plus ``max_minutes`` (and, for near
    misses, at least ``min_minutes`` after it).

    Returns ``[run], card_num, first_id, last_id, first_dt, last_dt`` and, if asked for,
    ``versions``, the keys of the four rows.
    """
    runs = _runs(tx)
    seq = previous_rows(
        tx.select(*runs, "card_num", "transaction_id", "effective_from", "transaction_date", "amount", "oper_result",
                  *[c for c in extra if c != "effective_from"]),
        keys=runs + ["card_num"],
        order=["transaction_id", "effective_from"],
        fields=["transaction_id", "transaction_date", "amount", "oper_result", *(["effective_from"] if with_versions else [])],
        k=3,
        bucket=_id_bucket(),
        hot_threshold=hot_threshold,
        hot_keys=hot_keys,
    )
    c = F.col
    cond = (
        (c("prev3_oper_result") == schemas.RESULT_REJECT)
        & (c("prev2_oper_result") == schemas.RESULT_REJECT)
        & (c("prev1_oper_result") == schemas.RESULT_REJECT)
        & (c("oper_result") == schemas.RESULT_SUCCESS)
        & (c("prev3_amount") > c("prev2_amount"))
        & (c("prev2_amount") > c("prev1_amount"))
        & (c("prev1_amount") > c("amount"))
        & (c("transaction_date") < X.plus_minutes("prev3_transaction_date", max_minutes))
    )
    if min_minutes is not None:
        cond = cond & (c("transaction_date") >= X.plus_minutes("prev3_transaction_date", min_minutes))
    return seq.where(cond).select(
        *runs,
        "card_num",
        *extra,
        c("prev3_transaction_id").alias("first_id"),
        c("transaction_id").alias("last_id"),
        c("prev3_transaction_date").alias("first_dt"),
        c("transaction_date").alias("last_dt"),
        *([F.array(_version(), *[_version(before=f"prev{i}_") for i in (1, 2, 3)]).alias("versions")] if with_versions else []),
    )


def amount_probing(tx: DataFrame, owners: DataFrame, as_of: dt.datetime | None = None,
                   hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                   run_days: Sequence[dt.date] | None = None, hot_keys: list | None = None) -> DataFrame:
    if hot_keys is None:
        hot_keys = find_hot_keys(tx, "card_num", hot_threshold)
    if not run_days:
        matches = probing_windows(tx, hot_threshold=hot_threshold, hot_keys=hot_keys).select(
            "card_num", F.col("last_dt").alias("event_dt"))
        return _card_report(matches, owners, schemas.LABEL_AMOUNT_PROBING, as_of_column(tx, as_of), [])
    spans = probing_spans(tx, run_days, hot_threshold, hot_keys)
    matches = spans.select("card_num", "event_dt", first_run(F.col("since"), run_days, F.col("gone")).alias(RUN)).where(F.col(RUN).isNotNull())
    return _card_report(matches, owners, schemas.LABEL_AMOUNT_PROBING, X.batch_ts(F.col(RUN)), [RUN])


def probing_spans(tx: DataFrame, run_days: Sequence[dt.date], hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                  hot_keys: list | None = None, with_versions: bool = False) -> DataFrame:
    """Every match of rule 4 that some run saw: ``card_num, event_dt``, there from the load ``since`` until the load ``gone``.

    ``with_versions`` adds ``versions``, the keys of its four rows.
    """
    def is_probing(before: Sequence[Column]) -> Column:
        third, second, first = before
        rejected = reduce(and_, [v["oper_result"] == schemas.RESULT_REJECT for v in before])
        falling = (first["amount"] > second["amount"]) & (second["amount"] > third["amount"]) & (third["amount"] > F.col("amount"))
        return rejected & falling & (F.col("transaction_date") < X.plus_minutes(first["transaction_date"], 20))

    rows = tx.select("card_num", "transaction_id", "effective_from", "transaction_date", "amount", "oper_result")
    recent = recent_rows(rows, ["transaction_id", "effective_from"],
                         ["transaction_date", "amount", "oper_result", *(VERSION_KEY if with_versions else [])], "effective_from",
                         3, is_probing, _id_bucket(), hot_threshold=hot_threshold, hot_keys=hot_keys)
    rejected = F.exists("recent", lambda v: v["oper_result"] == schemas.RESULT_REJECT)
    recent, deep = worth_a_look(recent.where(F.col("oper_result") == schemas.RESULT_SUCCESS), 3, "effective_from", rejected)
    before = [F.get("before", F.lit(i)) for i in range(3)]
    versions = [F.array(_version(), *[_version(v) for v in before]).alias("versions")] if with_versions else []
    match = ["card_num", F.col("transaction_date").alias("event_dt")]
    spans = windows_by_load(recent, 3, "effective_from").where(is_probing(before)).select(*match, *versions, "since", "gone")
    if deep is not None:
        copied = explode_dirty_runs(rows.join(deep, "card_num", "left_semi"), run_days, "effective_from")
        found = probing_windows(copied, hot_threshold=hot_threshold, hot_keys=hot_keys, with_versions=with_versions)
        spans = spans.unionByName(during_run(found, "card_num", F.col("last_dt").alias("event_dt"), *(["versions"] if with_versions else [])))
    return spans


# --- all rules ----------------------------------------------------------------

def all_findings(tx: DataFrame, terminals: DataFrame, blacklist: DataFrame, owners: DataFrame,
                 contacts: DataFrame, as_of: dt.datetime | None = None,
                 hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
                 run_days: Sequence[dt.date] | None = None) -> DataFrame:
    """Bag union of the four rules' rows (one plan; the rules share the scans).

    With ``run_days`` every rule is evaluated once per run day, as of that
    day's load time and over the versions loaded by then (``run_date`` column).
    """
    hot_keys = find_hot_keys(tx, "card_num", hot_threshold)
    return (
        bad_passport(tx, blacklist, owners, contacts, as_of, run_days)
        .unionByName(expired_contract(tx, owners, contacts, as_of, run_days))
        .unionByName(city_hop(tx, terminals, owners, as_of, hot_threshold, run_days, hot_keys))
        .unionByName(amount_probing(tx, owners, as_of, hot_threshold, run_days, hot_keys))
    )
