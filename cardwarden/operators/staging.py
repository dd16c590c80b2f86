"""Validation, typing and quarantine of the raw daily files.

Each raw row gets the first quarantine reason that applies (or none), in the
order ``null_key``, ``key_too_long``, ``bad_date``, ``bad_amount``,
``value_too_long``, ``conflicting_key``.  Valid rows are typed; within one file
rows equal after typing collapse to one, and a key with two different typed
payloads in one file is rejected in all its rows (``conflicting_key``).

The per-file key check is a window over ``(file_name, key)`` after one hash
exchange.  It keeps only the smallest and largest payload of a key, so a key
repeated with many payloads needs no more memory; rows without a usable key are
spread by their content and never meet in one task.  ``classify_files`` leaves out
of it the rows whose key stands once in its file, which are nearly all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.operators.repeats import by_repeats


def _parsed(entity: schemas.Entity) -> dict[str, Column]:
    """The columns that are not text, parsed once for both their value and the check of it."""
    parsers = {entity.date_col: X.parse_timestamp, entity.amount_col: X.parse_amount}
    return {f"_{c}": parse(c) for c, parse in parsers.items() if c}


def _unreadable(c: str) -> Column:
    return F.col(c).isNotNull() & F.col(f"_{c}").isNull()


def _row_reason(entity: schemas.Entity) -> Column:
    """First reason a raw row, with its ``_parsed`` columns, is invalid on its own, or NULL."""
    key = F.col(entity.key)
    checks = [
        (key.isNull(), "null_key"),
        (F.length(key) > entity.widths[entity.key], "key_too_long"),
    ]
    if entity.date_col:
        bad_date = _unreadable(entity.date_col)
        if entity.date_required:
            bad_date = F.col(entity.date_col).isNull() | bad_date
        checks.append((bad_date, "bad_date"))
    if entity.amount_col:
        checks.append((_unreadable(entity.amount_col), "bad_amount"))
    too_long = [F.length(F.col(c)) > w for c, w in entity.widths.items() if c != entity.key]
    if too_long:
        cond = too_long[0]
        for t in too_long[1:]:
            cond = cond | t
        checks.append((F.coalesce(cond, F.lit(False)), "value_too_long"))
    expr = None
    for cond, reason in checks:
        expr = (F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason)))
    return expr


def _typed_rows(raw: DataFrame, entity: schemas.Entity, *more: str) -> DataFrame:
    parsed = _parsed(entity)
    return raw.withColumns(parsed).select(
        F.col("file_name"),
        X.file_date("file_name", entity.file_kind).alias("batch_date"),
        F.col(entity.key).alias("record_key"),
        _row_reason(entity).alias("reason"),
        *[F.col(f"_{c}").alias(c) if f"_{c}" in parsed else F.col(c) for c in entity.columns],
        *more,
    )


def classify_rows(raw: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Raw rows with ``batch_date``, typed columns, ``reason`` and ``repeated``.

    ``reason`` is NULL for valid rows.  Rows valid on their own but whose key has
    two different typed payloads in the same file get ``conflicting_key``.  Of the
    valid rows of one file and key, which are all equal, one has ``repeated`` false.

    The exchange comes before the parsing, so that parsing is spread over all
    partitions however few row groups the input has.
    """
    usable = F.length(entity.key) <= entity.widths[entity.key]
    content = F.xxhash64(*[F.col(c) for c in entity.columns]).cast("string")
    keyed = raw.withColumn("_place", F.when(usable, F.col(entity.key)).otherwise(content)).repartition("_place")
    typed = _typed_rows(keyed, entity, "_place")
    same_key = Window.partitionBy("file_name", "_place")
    payload = F.when(F.col("reason").isNull(), F.struct(*[F.col(c) for c in entity.payload]))
    conflict = ~F.min(payload).over(same_key).eqNullSafe(F.max(payload).over(same_key))
    valid_first = same_key.orderBy(F.col("reason").asc_nulls_first())
    return typed.select(
        "*", conflict.alias("_conflict"), (F.row_number().over(valid_first) > 1).alias("repeated")
    ).withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("_conflict"), F.lit("conflicting_key")))
    ).drop("_place", "_conflict")


def classify_files(raw: DataFrame, entity: schemas.Entity, in_place: bool = False) -> DataFrame:
    """``classify_rows`` of whole files, with the rows of a file lying together.

    Rows are moved once, before they are parsed, and compared only where a key stands
    in a file more than once.  ``in_place`` leaves all others where they are read, for
    an input whose scan alone keeps every core busy.
    """
    several, single = by_repeats(raw, "file_name", entity.key)
    compared = classify_rows(several, entity).hint("rebalance", F.col("batch_date"))
    if single is None:
        return compared
    placed = single if in_place else single.hint("rebalance", F.col("file_name"))
    return _typed_rows(placed, entity).withColumn("repeated", F.lit(False)).unionByName(compared)


def stage(classified: DataFrame, entity: schemas.Entity) -> DataFrame:
    """One typed row per file and key: ``batch_date, file_name, key, payload``."""
    return classified.where(F.col("reason").isNull() & ~F.col("repeated")).select(
        "batch_date", "file_name", *entity.columns
    )


def quarantine(classified: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Every rejected raw row with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(entity.name).alias("entity"),
        "batch_date",
        "file_name",
        "record_key",
        "reason",
    )


def protected_keys(classified: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Keys a file mentions only in rejected rows: ``batch_date, key``.

    A snapshot that rejects every row of a key says nothing about that key, so
    such keys are not treated as deleted.
    """
    return (
        classified.where(F.col("record_key").isNotNull())
        .groupBy("batch_date", F.col("record_key").alias(entity.key))
        .agg(F.max(F.col("reason").isNull().cast("int")).alias("_any_valid"))
        .where(F.col("_any_valid") == 0)
        .drop("_any_valid")
    )
