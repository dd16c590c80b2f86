"""Ordered per-key sequences that survive hot keys.

The fraud rules compare each card transaction with the ones just before it in
a fixed order.  A plain ``Window.partitionBy(card)`` puts every row of a card
into one task, so a card holding a large share of all rows (a corporate card,
a test card) becomes one enormous task.

``previous_rows`` gives each row the values of its ``k`` predecessors in the
order, computing exactly what ``lag`` over ``partitionBy(key)`` would, but:

* keys with more than ``hot_threshold`` rows are *split* into buckets by a
  caller-supplied bucket expression that is monotone in the order (e.g. the
  hour of the timestamp, or a prefix of a text id);
* each bucket receives a *halo*: the last ``k`` rows of the preceding buckets
  of the same key, found from a small per-bucket tail table;
* the window then runs per ``(key, bucket)``, so no task holds more than one
  bucket of a hot key.

Keys below the threshold keep a single bucket and need no halo.  The hot-key
list has at most ``rows / hot_threshold`` entries, so joining it is cheap and
adaptive execution broadcasts it once its real size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HOT_THRESHOLD = 1_000_000
# Largest hot-key list brought to the driver; beyond it the flag is a join.
MAX_LISTED_HOT_KEYS = 100_000


def find_hot_keys(df: DataFrame, key: str, hot_threshold: int | None) -> list | None:
    """Keys with more than ``hot_threshold`` rows, as a driver-side list.

    At most ``rows / hot_threshold`` keys qualify, so the list is small; it is
    returned only when it has at most ``MAX_LISTED_HOT_KEYS`` entries (None
    otherwise, and callers fall back to a join).  An empty list means no key
    needs splitting and plain windows are used.
    """
    if hot_threshold is None:
        return []
    hot = (df.groupBy(key).count().where(F.col("count") > hot_threshold).select(key)
           .limit(MAX_LISTED_HOT_KEYS + 1).collect())
    if len(hot) > MAX_LISTED_HOT_KEYS:
        return None
    return [r[0] for r in hot]


def _sort_cols(order: Sequence[str], nulls_last: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if c in nulls_last else F.col(c).asc_nulls_first() for c in order]


def previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    k: int,
    bucket: Column | None = None,
    nulls_last: Sequence[str] = (),
    hot_threshold: int | None = DEFAULT_HOT_THRESHOLD,
    hot_keys: list | None = None,
) -> DataFrame:
    """``df`` plus ``prev{i}_{f}`` for i in 1..k and f in ``fields``.

    ``hot_keys``, when given, lists the values of the last key column to split
    (see ``find_hot_keys``); otherwise hot keys are found with an aggregation.

    ``prev{i}_{f}`` is ``f`` of the i-th row before this one within its key,
    ordered ascending by ``order`` (NULLs first unless listed in
    ``nulls_last``); NULL when there are fewer than i predecessors.  Ties in the
    order are broken arbitrarily, as with ``lag``.
    """
    keys, order, fields = list(keys), list(order), list(fields)
    carried = list(dict.fromkeys(order + fields))

    def lags(frame: DataFrame, part: list[str]) -> DataFrame:
        # Keys such as card numbers begin alike, so sorting compares their hashes before it compares their text.
        # Rows are placed by the keys first, so that the hashes are not moved with them.
        w = Window.partitionBy(F.xxhash64(*part), *part).orderBy(*_sort_cols(order, nulls_last))
        return frame.repartition(*part).select(
            "*", *[F.lag(f, i).over(w).alias(f"prev{i}_{f}") for i in range(1, k + 1) for f in fields]
        )

    if bucket is None or hot_threshold is None or hot_keys == []:
        return lags(df, keys)

    rows = (
        _hot_flag(df, keys, hot_threshold, hot_keys)
        .withColumn("_b", F.when(F.col("_hot"), bucket.cast("string")).otherwise(F.lit("")))
        .withColumn("_halo", F.lit(False))
        .drop("_hot")
    )

    # Last k rows of every bucket of a hot key.
    bw = Window.partitionBy(*keys, "_b").orderBy(*_sort_cols(order, nulls_last))
    tail_struct = F.struct(F.col("_rn"), *[F.col(c) for c in carried])
    tails = (
        rows.where(F.col("_b") != "")
        .select(*keys, "_b", *carried, F.row_number().over(bw).alias("_rn"),
                F.count(F.lit(1)).over(Window.partitionBy(*keys, "_b")).alias("_n"))
        .where(F.col("_rn") > F.col("_n") - k)
        .groupBy(*keys, "_b")
        .agg(F.array_sort(F.collect_list(tail_struct)).alias("_tail"))
    )
    # Halo of a bucket: the last k rows of the buckets before it (each bucket
    # has at least one row, so the previous k buckets always suffice).
    kw = Window.partitionBy(*keys).orderBy("_b")
    before = F.concat(*[F.coalesce(F.lag("_tail", i).over(kw), F.array().cast(tails.schema["_tail"].dataType))
                        for i in range(k, 0, -1)])
    halo = (
        tails.select(*keys, "_b", before.alias("_before"))
        .select(*keys, "_b", F.slice("_before", F.greatest(F.size("_before") - k + 1, F.lit(1)), k).alias("_h"))
        .select(*keys, "_b", F.explode("_h").alias("_r"))
        .select(*keys, "_b", *[F.col("_r")[c].alias(c) for c in carried])
    )
    other = [c for c in rows.columns if c not in set(keys) | set(carried) | {"_b", "_halo"}]
    halo = halo.select(
        *keys, *carried, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in other], "_b",
        F.lit(True).alias("_halo"),
    )
    combined = rows.select(*keys, *carried, *other, "_b", "_halo").unionByName(halo)
    return lags(combined, keys + ["_b"]).where(~F.col("_halo")).drop("_b", "_halo")


def _hot_flag(df: DataFrame, keys: list[str], hot_threshold: int | None, hot_keys: list | None = None) -> DataFrame:
    if hot_threshold is None or hot_keys == []:
        return df.withColumn("_hot", F.lit(False))
    if hot_keys is not None:
        listed = F.col(keys[-1]).isin([k for k in hot_keys if k is not None])
        return df.withColumn("_hot", F.coalesce(listed, F.lit(None in hot_keys)))
    hot = df.groupBy(*keys).count().where(F.col("count") > hot_threshold).select(*keys, F.lit(True).alias("_hot"))
    return df.join(hot, keys, "left").withColumn("_hot", F.coalesce("_hot", F.lit(False)))


def epoch_seconds(ts: str) -> Column:
    """Seconds since 1970 of a TIMESTAMP_NTZ, independent of the session time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def hour_bucket(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH")


def forward_window_counts(df: DataFrame, keys: Sequence[str], ts: str, seconds: int = 3600,
                          hot_threshold: int | None = DEFAULT_HOT_THRESHOLD, hot_keys: list | None = None) -> DataFrame:
    """``df`` plus ``window_count``: rows of the same key with ``ts`` in
    ``[ts, ts + seconds)`` (rows with equal times all count).

    Hot keys are split by hour; each hour bucket also receives the next hour's
    rows as a halo, which covers every forward range of up to an hour.
    """
    if seconds > 3600:
        raise ValueError("forward ranges longer than the one-hour bucket are not supported")
    keys = list(keys)
    if hot_threshold is None or hot_keys == []:
        w = Window.partitionBy(*keys).orderBy(epoch_seconds(ts)).rangeBetween(0, seconds - 1)
        return df.withColumn("window_count", F.count(F.lit(1)).over(w))
    rows = _hot_flag(df, keys, hot_threshold, hot_keys).withColumn("_s", epoch_seconds(ts))
    rows = rows.withColumn("_b", F.when(F.col("_hot"), hour_bucket(F.col(ts))).otherwise(F.lit("")))
    halo = rows.where(F.col("_hot")).withColumn(
        "_b", hour_bucket(F.col(ts) - F.make_dt_interval(F.lit(0), F.lit(1)))
    )
    combined = rows.withColumn("_halo", F.lit(False)).unionByName(halo.withColumn("_halo", F.lit(True)))
    w = Window.partitionBy(*keys, "_b").orderBy("_s").rangeBetween(0, seconds - 1)
    return (
        combined.withColumn("window_count", F.count(F.lit(1)).over(w))
        .where(~F.col("_halo"))
        .drop("_hot", "_s", "_b", "_halo")
    )


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, bucket: Column,
                hot_threshold: int | None = DEFAULT_HOT_THRESHOLD, nulls_last: Sequence[str] = (),
                hot_keys: list | None = None) -> DataFrame:
    """``df`` plus ``out``: the maximum of ``value`` over the key's rows up to this
    one in ``order``.

    Hot keys are split by ``bucket``, text that never decreases along ``order``: a running maximum inside each bucket, and the
    maximum of all earlier buckets carried in from a small per-bucket table.
    """
    keys = list(keys)
    if hot_threshold is None or hot_keys == []:
        w = Window.partitionBy(*keys).orderBy(*_sort_cols(order, nulls_last)).rowsBetween(
            Window.unboundedPreceding, 0)
        return df.withColumn(out, F.max(value).over(w))
    rows = _hot_flag(df, keys, hot_threshold, hot_keys)
    rows = rows.withColumn("_b", F.when(F.col("_hot"), F.coalesce(bucket.cast("string"), F.lit(""))).otherwise(F.lit("")))
    inside = Window.partitionBy(*keys, "_b").orderBy(*_sort_cols(order, nulls_last)).rowsBetween(
        Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.max(value).over(inside))
    per_bucket = rows.where(F.col("_hot")).groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*[F.col(c).alias(f"_of_{c}") for c in [*keys, "_b"]], F.max("_bmax").over(earlier).alias("_carried"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, "_b"]]
    return (
        rows.join(carried, same, "left")
        .withColumn(out, F.greatest("_local", "_carried"))
        .drop("_hot", "_b", "_local", "_carried", *[f"_of_{c}" for c in [*keys, "_b"]])
    )
