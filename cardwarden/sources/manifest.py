"""Which business days exist, which are complete, and the landing-folder manifest.

A day is named by the yyyyMMdd date in its file names.  It is complete when all
three kinds of daily file (transactions, passport blacklist, terminals) exist;
days load in date order and loading stops before the first incomplete day, so a
missing file never lets a later day overtake it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.sources.tables import Inputs


def file_days(inputs: Inputs) -> DataFrame:
    """``batch_date, kind`` for every file that has rows; the date is NULL unless it is named as a daily file.

    Only the distinct file names are shuffled (partial aggregation map-side), so
    the result is bounded by the number of files, not rows.  A filter on the date here
    would be moved below the aggregation, and the date read from the name on every row.
    """
    frames = []
    for entity in schemas.ENTITIES:
        frames.append(
            inputs.raw(entity)
            .select("file_name")
            .distinct()
            .select(X.file_date("file_name", entity.file_kind).alias("batch_date"), F.lit(entity.file_kind).alias("kind"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def loadable_prefix(kinds_by_day: dict[dt.date, set[str]], after: dt.date | None = None) -> list[dt.date]:
    """Days after ``after`` in date order, stopping before the first incomplete one."""
    out = []
    for day in sorted(d for d in kinds_by_day if after is None or d > after):
        if set(schemas.FILE_KINDS) <= kinds_by_day[day]:
            out.append(day)
        else:
            break
    return out


def days_by_kind(inputs: Inputs) -> dict[dt.date, set[str]]:
    """The kinds of daily file that each day has; a few rows per day reach the driver."""
    kinds: dict[dt.date, set[str]] = {}
    for row in file_days(inputs).collect():
        if row["batch_date"] is not None:
            kinds.setdefault(row["batch_date"], set()).add(row["kind"])
    return kinds


def complete_days(inputs: Inputs) -> list[dt.date]:
    """Days to load from an empty warehouse."""
    return loadable_prefix(days_by_kind(inputs))


ARCHIVE_PREFIX = "archive/"
ARCHIVE_SUFFIX = ".backup"


def classify_landing(listing: DataFrame) -> DataFrame:
    """Landing-folder entries that are daily files.

    Returns ``path, base_name, kind, batch_date, archived, modified_at``.  A path
    counts when its base name is exactly ``transactions_YYYYMMDD.txt``,
    ``passport_blacklist_YYYYMMDD.xlsx`` or ``terminals_YYYYMMDD.xlsx`` with a
    real calendar date (case-sensitive), either at top level (waiting) or
    under ``archive/`` with the suffix ``.backup`` (finished).
    """
    path = F.col("path")
    archived = path.startswith(ARCHIVE_PREFIX) & path.endswith(ARCHIVE_SUFFIX)
    base = F.when(archived, F.regexp_extract(path, r"^archive/(.*)\.backup$", 1)).when(~path.contains("/"), path)
    with_base = listing.select(path, F.col("modified_at"), archived.alias("archived"), base.alias("base_name"))
    kind = None
    date = None
    for k in schemas.FILE_KINDS:
        d = X.file_date("base_name", k)
        kind = F.when(d.isNotNull(), F.lit(k)) if kind is None else kind.when(d.isNotNull(), F.lit(k))
        date = d if date is None else F.coalesce(date, d)
    return (
        with_base.where(F.col("base_name").isNotNull())
        .select("path", "base_name", kind.alias("kind"), date.alias("batch_date"), "archived", "modified_at")
        .where(F.col("kind").isNotNull())
    )


def batch_manifest(listing: DataFrame) -> DataFrame:
    """One row per business day of the landing folder.

    Columns: ``batch_date``, the three base file names (NULL where absent),
    ``complete`` (all three kinds exist), ``archived`` (every daily file of the
    date is under ``archive/``) and ``last_modified``.  When one kind exists both
    archived and waiting, the waiting copy is the one used and the day is not
    archived.  The listing is small (one row per file), so this is a plain
    aggregation.
    """
    files = classify_landing(listing)
    # Per (date, kind): prefer the waiting copy.
    used = files.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("batch_date", "kind").orderBy("archived", F.desc("modified_at")))
    ).where(F.col("_rank") == 1)
    per_kind = used.select("batch_date", "kind", "base_name", F.col("archived").cast("int").alias("all_archived"), "modified_at")
    return per_kind.groupBy("batch_date").agg(
        F.max(F.when(F.col("kind") == "transactions", F.col("base_name"))).alias("transactions_file"),
        F.max(F.when(F.col("kind") == "blacklist", F.col("base_name"))).alias("blacklist_file"),
        F.max(F.when(F.col("kind") == "terminals", F.col("base_name"))).alias("terminals_file"),
        (F.count_distinct("kind") == len(schemas.FILE_KINDS)).alias("complete"),
        (F.min("all_archived") == 1).alias("archived"),
        F.max("modified_at").alias("last_modified"),
    )


def batch_manifest_job(spark, tables_dir: str) -> DataFrame:
    """Landing-folder listing classified into one row per business day."""
    return batch_manifest(Inputs(spark, tables_dir).landing_files)


# ``batch_manifest`` as SQL (DuckDB dialect) over the listing table, used in tests.
BATCH_MANIFEST_SQL = r"""
WITH f AS (
  SELECT path, modified_at,
         path LIKE 'archive/%' AND path LIKE '%.backup' AS archived,
         CASE WHEN path LIKE 'archive/%' AND path LIKE '%.backup'
              THEN regexp_extract(path, '^archive/(.*)\.backup$', 1)
              WHEN strpos(path, '/') = 0 THEN path END AS base_name
  FROM landing_files),
k AS (
  SELECT *,
    CASE WHEN regexp_full_match(base_name, 'transactions_\d{8}\.txt') THEN 'transactions'
         WHEN regexp_full_match(base_name, 'passport_blacklist_\d{8}\.xlsx') THEN 'blacklist'
         WHEN regexp_full_match(base_name, 'terminals_\d{8}\.xlsx') THEN 'terminals' END AS kind,
    try_strptime(regexp_extract(base_name, '_(\d{8})\.', 1), '%Y%m%d')::DATE AS batch_date
  FROM f),
u AS (
  SELECT * FROM k WHERE kind IS NOT NULL AND batch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_date, kind ORDER BY archived, modified_at DESC) = 1)
SELECT batch_date,
       max(CASE WHEN kind = 'transactions' THEN base_name END) AS transactions_file,
       max(CASE WHEN kind = 'blacklist' THEN base_name END) AS blacklist_file,
       max(CASE WHEN kind = 'terminals' THEN base_name END) AS terminals_file,
       count(DISTINCT kind) = 3 AS complete,
       bool_and(archived) AS archived,
       max(modified_at) AS last_modified
FROM u GROUP BY batch_date
"""
