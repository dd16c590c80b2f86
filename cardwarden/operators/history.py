"""Type-2 (SCD2) histories built from daily batches.

A history row is a version: the key, its payload, ``deleted_flg`` (1 for a
deletion tombstone), ``effective_from`` (the load time of the day that opened
it) and ``effective_to`` (one second before the next version of the key, or the
open end 2999-12-31 23:59:59).

Change detection compares a day's typed rows with each key's *current*
version, i.e. the last version opened that is not a tombstone:

* no current version -> ``new``;
* some payload column differs with both sides non-NULL -> ``changed``
  (a change to or from NULL is not a change, so the current version keeps its
  old payload);
* for snapshot entities, a current key absent from the day's file -> ``deleted``
  (a tombstone with the old payload), unless the file held only rejected rows
  for it.

Because an unchanged key keeps its *older* payload, the outcome of a day
depends on earlier outcomes: it is a fold over the key's days, not a lag.
``merge_days`` evaluates that fold for any number of days in one pass: one
``groupBy(key)`` collects the key's events (at most one per loaded day, so the
group size is bounded by the number of days, whatever the data volume) and
Spark's ``aggregate`` higher-order function runs the fold on the executors.
A nightly load is the one-day case, a rebuild the all-days case; both give the
same versions.  Of an increment, most keys have one event, which opens their only
version; these rows stay where they are, and only keys with several are grouped.
So the versions that an increment opens lie together by day if its staged rows do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.operators.repeats import by_repeats

_BEFORE_ALL = dt.date(1, 1, 1)
_KIND_INIT, _KIND_PRESENT, _KIND_PROTECTED = 0, 1, 2


def _payload_type(df: DataFrame, entity: schemas.Entity) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields}
    return T.StructType([T.StructField(c, fields[c].dataType, True) for c in entity.payload])


def merge_days(
    staged: DataFrame,
    entity: schemas.Entity,
    days: Sequence[dt.date],
    protected: DataFrame | None = None,
    prior_current: DataFrame | None = None,
    null_safe: bool = False,
    deletes: bool | None = None,
) -> DataFrame:
    """Versions opened by loading ``days`` in order.

    ``staged``: one typed row per ``batch_date`` and key (``stage`` output).
    ``protected``: ``batch_date, key`` of keys whose rows were all rejected.
    ``prior_current``: current versions before the first day (key and payload),
    or None for an empty warehouse.

    Returns ``key, payload..., deleted_flg, batch_date, change_type,
    effective_from, next_from`` where ``next_from`` is the ``effective_from`` of
    the key's next version opened in these days (NULL if none).
    """
    days = sorted(days) or [_BEFORE_ALL]  # no raw row has this day, so no day gives no versions
    deletes = entity.snapshot if deletes is None else deletes
    key = entity.key
    ptype = _payload_type(staged, entity)
    payload = F.struct(*[F.col(c).cast(ptype[c].dataType).alias(c) for c in entity.payload])

    day_values = [X.date_literal(d) for d in days]
    first_day, last_day = days[0], days[-1]
    events = staged.where(F.col("batch_date").between(X.date_literal(first_day), X.date_literal(last_day)))
    events = events.where(F.col("batch_date").isin(*day_values)).select(
        key, F.col("batch_date").alias("day"), F.lit(_KIND_PRESENT).alias("kind"), payload.alias("p")
    )
    null_payload = F.lit(None).cast(ptype)
    if deletes and protected is not None:
        events = events.unionByName(
            protected.where(F.col("batch_date").isin(*day_values)).select(
                key, F.col("batch_date").alias("day"), F.lit(_KIND_PROTECTED).alias("kind"), null_payload.alias("p")
            )
        )
    if prior_current is not None:
        events = events.unionByName(
            prior_current.select(
                key, X.date_literal(_BEFORE_ALL).alias("day"), F.lit(_KIND_INIT).alias("kind"), payload.alias("p")
            )
        )

    day_array = F.array(*day_values)

    def next_loaded(d: Column) -> Column:
        # First loaded day after d; NULL when d is the last one.
        return F.array_min(F.filter(day_array, lambda x: x > d))

    out_type = T.ArrayType(
        T.StructType([
            T.StructField("day", T.DateType()),
            T.StructField("change_type", T.StringType()),
            T.StructField("deleted_flg", T.IntegerType()),
            T.StructField("p", ptype),
        ])
    )
    state0 = F.struct(
        null_payload.alias("cur"),
        F.lit(None).cast("date").alias("last"),
        F.array().cast(out_type).alias("out"),
    )

    def entry(day: Column, change: str, flag: int, p: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(change).alias("change_type"), F.lit(flag).alias("deleted_flg"), p.alias("p"))

    def step(acc: Column, e: Column) -> Column:
        cur, last, out = acc["cur"], acc["last"], acc["out"]
        if deletes:
            gap = next_loaded(last)
            gone = cur.isNotNull() & (gap < e["day"])
            out = F.when(gone, F.array_append(out, entry(gap, "deleted", 1, cur))).otherwise(out)
            cur = F.when(gone, null_payload).otherwise(cur)
        present = e["kind"] == _KIND_PRESENT
        differs = X.any_differs(
            {c: cur[c] for c in entity.payload}, {c: e["p"][c] for c in entity.payload}, null_safe=null_safe
        )
        opens_new = present & cur.isNull()
        opens_changed = present & cur.isNotNull() & differs
        out = (
            F.when(opens_new, F.array_append(out, entry(e["day"], "new", 0, e["p"])))
            .when(opens_changed, F.array_append(out, entry(e["day"], "changed", 0, e["p"])))
            .otherwise(out)
        )
        cur = F.when((e["kind"] == _KIND_INIT) | opens_new | opens_changed, e["p"]).otherwise(cur)
        return F.struct(cur.alias("cur"), e["day"].alias("last"), out.alias("out"))

    def finish(acc: Column) -> Column:
        if not deletes:
            return acc["out"]
        gap = next_loaded(acc["last"])
        gone = acc["cur"].isNotNull() & gap.isNotNull()
        return F.when(gone, F.array_append(acc["out"], entry(gap, "deleted", 1, acc["cur"]))).otherwise(acc["out"])

    events, single = (events, None) if deletes else by_repeats(events, key)
    folded = events.groupBy(key).agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct("day", "kind", "p"))), state0, step, finish).alias("out")
    )
    exploded = folded.select(key, F.posexplode("out").alias("pos", "v"), "out")
    nxt = F.try_element_at(F.col("out"), F.col("pos") + 2)

    def opened(rows: DataFrame, next_day: Column) -> DataFrame:
        return rows.select(
            key,
            *[F.col("v.p")[c].alias(c) for c in entity.payload],
            F.col("v.deleted_flg").alias("deleted_flg"),
            F.col("v.day").alias("batch_date"),
            F.col("v.change_type").alias("change_type"),
            X.batch_ts(F.col("v.day")).alias("effective_from"),
            X.batch_ts(next_day).alias("next_from"),
        )

    out = opened(exploded, nxt["day"])
    if deletes:
        return out
    out = out.hint("rebalance", F.col("batch_date"))
    if single is None:
        return out
    first = single.where(F.col("kind") == _KIND_PRESENT).select(key, entry(F.col("day"), "new", 0, F.col("p")).alias("v"))
    return opened(first, F.lit(None).cast("date")).unionByName(out)


def versions_to_history(opened: DataFrame, entity: schemas.Entity) -> DataFrame:
    """History rows from versions opened in a single ``merge_days`` run."""
    return opened.select(
        *entity.columns,
        "deleted_flg",
        "effective_from",
        F.coalesce(X.minus_seconds("next_from", 1), X.open_end()).alias("effective_to"),
    )


def history_from_log(version_log: DataFrame, entity: schemas.Entity) -> DataFrame:
    """History rows from an append-only log of opened versions (any number of runs).

    ``effective_to`` is derived on read from the key's next version; the log
    itself is never rewritten.
    """
    w = Window.partitionBy(entity.key).orderBy("effective_from")
    nxt = F.lead("effective_from").over(w)
    return version_log.select(
        *entity.columns,
        "deleted_flg",
        "effective_from",
        F.coalesce(X.minus_seconds(nxt, 1), X.open_end()).alias("effective_to"),
    )


def history_of_increments(version_log: DataFrame, entity: schemas.Entity, corrected: DataFrame) -> DataFrame:
    """``history_from_log`` for an entity whose keys are never deleted and seldom change.

    ``corrected`` holds the keys with several versions.  Only their rows need to be
    put in order; all others are current as they are, without a shuffle.
    """
    several = history_from_log(version_log.join(corrected, entity.key, "left_semi"), entity)
    single = version_log.join(corrected, entity.key, "left_anti")
    return single.select(*entity.columns, "deleted_flg", "effective_from", X.open_end().alias("effective_to")).unionByName(several)


def current_versions(history: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Key and payload of each key's current (open, not deleted) version."""
    return history.where((F.col("effective_to") == X.open_end()) & (F.col("deleted_flg") == 0)).select(
        *entity.columns
    )


def as_of(history: DataFrame, entity: schemas.Entity, at) -> DataFrame:
    """Versions valid at ``at`` (both interval ends inclusive), tombstones excluded."""
    at = X.ts_literal(at) if isinstance(at, dt.datetime) else X.col(at)
    return history.where(
        (F.col("effective_from") <= at) & (at <= F.col("effective_to")) & (F.col("deleted_flg") == 0)
    ).select(*entity.columns)


def live_versions(history: DataFrame) -> DataFrame:
    """Versions the fraud rules read: every non-tombstone version, current or not."""
    return history.where(F.col("deleted_flg") == 0)


def change_feed(opened: DataFrame, entity: schemas.Entity) -> DataFrame:
    """One row per day and key classified new, changed or deleted."""
    return opened.select(
        "batch_date", entity.key, "change_type", *entity.payload
    )
