"""The stateful nightly warehouse: typed batches, histories and the fraud report.

Tables, all kept by business day in a ``DayStore``:

* ``batches/<entity>``: every raw row of a day's file, typed, with its ``outcome``:
  ``typed`` (the day's batch), ``repeated`` (equal to a typed row) or ``quarantined``
  with a reason
* ``versions/<entity>``: SCD2 versions opened that day (``effective_to`` is derived on
  read from the key's next version, so no written row ever changes)
* ``report``: fraud findings appended by that night; a day is finished with it

Each step writes only the days it has not written yet, a few per pass, so a stopped
job goes on after the last finished pass.  Passes of any length give the same tables
as one night at a time: the SCD2 fold and the report replay are both defined day by
day.  A day that turns up after later days were loaded is put in its place: it and
all later days are loaded again, in order.  So is a day whose raw rows have changed
since, by their number and checksum; one whose raw rows are gone keeps what is stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.operators import history as H
from cardwarden.operators import staging as S
from cardwarden.operators.owners import card_owners, client_contacts
from cardwarden.plans.replay import replay_report
from cardwarden.sources import manifest as M
from cardwarden.sources.day_store import DayStore, lasting_dir
from cardwarden.sources.tables import Inputs, row_count, table_path

log = logging.getLogger(__name__)

DAYS_PER_PASS = 31  # each pass has a fixed cost, so a new warehouse takes a month at a time
FEW_KEYS = 500_000  # short keys that may be broadcast
MANY_ROWS = 20_000_000  # raw rows that are read in enough parts to be typed where they lie; fewer are spread first

REPORT_SCHEMA = ("event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, "
                 "report_dt timestamp_ntz")


def warehouse_dir(spark: SparkSession, tables_dir: str) -> str:
    """The default folder of the warehouse built from one folder of input tables."""
    return lasting_dir(spark, [table_path(tables_dir, e.raw_table) for e in schemas.ENTITIES])


class RuleInputs:
    """What the fraud rules read: live (non-tombstone) versions, card owners and contacts."""

    def __init__(self, tx: DataFrame, terminals: DataFrame, blacklist: DataFrame, inputs: Inputs):
        self.tx, self.terminals, self.blacklist = tx, terminals, blacklist
        self.owners = card_owners(inputs.cards, inputs.accounts, inputs.clients)
        self.contacts = client_contacts(inputs.clients)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, days_per_pass: int = DAYS_PER_PASS):
        self.spark = spark
        self.store = DayStore(spark, root)
        self.days_per_pass = days_per_pass

    # --- reads -------------------------------------------------------------------

    def finished_days(self) -> list[dt.date]:
        return self.store.days("report")

    def batches(self, entity: schemas.Entity, days: Collection[dt.date] | None = None) -> DataFrame:
        return self.store.read(f"batches/{entity.name}",
                               f"file_name string, record_key string, reason string, {entity.typed_schema}, outcome string", days)

    def typed(self, entity: schemas.Entity, days: Collection[dt.date] | None = None) -> DataFrame:
        """One typed row per day and key."""
        return self.batches(entity, days).where(F.col("outcome") == "typed").select("batch_date", "file_name", *entity.columns)

    def versions(self, entity: schemas.Entity, days: Collection[dt.date] | None = None) -> DataFrame:
        """Versions opened on ``days``, with ``change_type``."""
        return self.store.read(f"versions/{entity.name}",
                               f"{entity.typed_schema}, deleted_flg int, effective_from timestamp_ntz, change_type string", days)

    def history(self, entity: schemas.Entity, days: Collection[dt.date] | None = None) -> DataFrame:
        log = self.versions(entity, days)
        return H.history_from_log(log, entity) if entity.snapshot else H.history_of_increments(log, entity, self.corrected_keys(log, entity))

    def corrected_keys(self, log: DataFrame, entity: schemas.Entity) -> DataFrame:
        """Keys with more than one version; broadcast only after they have been counted."""
        corrected = log.where(F.col("change_type") == "changed").select(entity.key).distinct()
        return F.broadcast(corrected) if corrected.limit(FEW_KEYS + 1).count() <= FEW_KEYS else corrected

    def report(self, days: Collection[dt.date] | None = None) -> DataFrame:
        return self.store.read("report", REPORT_SCHEMA, days).withColumnRenamed("batch_date", "run_date")

    def rule_inputs(self, inputs: Inputs, days: Collection[dt.date]) -> RuleInputs:
        live = [H.live_versions(self.versions(e, days))
                for e in (schemas.TRANSACTIONS, schemas.TERMINALS, schemas.BLACKLIST)]
        return RuleInputs(*live, inputs)

    def load_counts(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """Per finished day and entity: rows read, quarantined and typed, keys by change, versions so far."""
        days = [d for d in self.finished_days() if days is None or d in days]
        all_days = self.spark.createDataFrame([(d,) for d in days], "batch_date date")
        out = None
        for entity in schemas.ENTITIES:
            rows = self.batches(entity, days).groupBy("batch_date").agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("outcome") == "quarantined").alias("rows_quarantined"),
                F.count_if(F.col("outcome") == "typed").alias("rows_typed"))
            changes = self.versions(entity, days).groupBy("batch_date").agg(
                *[F.count_if(F.col("change_type") == c).alias(f"n_{c}") for c in ("new", "changed", "deleted")],
                F.count(F.lit(1)).alias("opened"))
            part = (all_days.join(rows, "batch_date", "left").join(changes, "batch_date", "left").fillna(0)
                    .withColumn("entity", F.lit(entity.name)))
            out = part if out is None else out.unionByName(part)
        so_far = F.sum("opened").over(Window.partitionBy("entity").orderBy("batch_date"))
        return out.select("batch_date", "entity", "rows_read", "rows_quarantined", "rows_typed",
                          "n_new", "n_changed", "n_deleted", so_far.alias("versions"))

    # --- steps -------------------------------------------------------------------

    def _contents(self, entities: Sequence[schemas.Entity], days: Sequence[dt.date]) -> dict[dt.date, str]:
        """For each of the ordered ``days`` a digest of its staged raw rows and those of all days before it."""
        held, digest, out = self.store.contents(), hashlib.sha256(), {}
        for day in days:
            digest.update(repr((day, [held.get(f"batches/{e.name}", {}).get(day) for e in entities])).encode())
            out[day] = digest.hexdigest()
        return out

    def _passes(self, table: str, entities: Sequence[schemas.Entity], days: Collection[dt.date]) -> Iterator[tuple[list[dt.date], list[dt.date]]]:
        """The days of ``table`` to write, a pass at a time, each with all written days before it.

        They start with the first day that is missing or was derived from other rows than are staged now.
        """
        written = self.store.contents().get(table, {})
        wanted = sorted({*written, *days})
        contents = self._contents(entities, wanted)
        first = next((i for i, day in enumerate(wanted) if written.get(day) != contents[day]), len(wanted))
        for start in range(first, len(wanted), self.days_per_pass):
            yield wanted[start:start + self.days_per_pass], wanted[:start]

    def stage(self, inputs: Inputs, entity: schemas.Entity, days: Collection[dt.date]) -> None:
        """Validate and type the raw rows of days that are not staged yet or have changed since."""
        held = self.store.contents().get(f"batches/{entity.name}", {})
        contents = inputs.day_contents(entity, days)
        missing = sorted(d for d in set(days) if d not in held or contents.get(d, held[d]) != held[d])
        if missing:
            self._stage(inputs, entity, missing, contents)

    def _stage(self, inputs: Inputs, entity: schemas.Entity, days: Sequence[dt.date], contents: Mapping[dt.date, str]) -> None:
        outcome = (F.when(F.col("reason").isNotNull(), "quarantined").when(F.col("repeated"), "repeated").otherwise("typed"))
        in_place = sum(row_count(contents[d]) for d in days if d in contents) > MANY_ROWS
        rows = S.classify_files(inputs.raw_days(entity, days), entity, in_place)
        self.store.write(f"batches/{entity.name}", rows.withColumn("outcome", outcome).drop("repeated"), days, contents, together=True)

    def merge(self, inputs: Inputs, entity: schemas.Entity, days: Collection[dt.date]) -> None:
        """Bring the entity's history up to date with the raw rows of ``days`` and of all days merged before."""
        self.stage(inputs, entity, {*days, *self.store.days(f"versions/{entity.name}")})
        self._merge_staged(entity, days)

    def _merge_staged(self, entity: schemas.Entity, days: Collection[dt.date]) -> None:
        for now, before in self._passes(f"versions/{entity.name}", [entity], days):
            self._merge(entity, now, before)

    def _merge(self, entity: schemas.Entity, now: list[dt.date], before: list[dt.date]) -> None:
        typed = self.typed(entity, now)
        current = None
        if before:
            earlier = self.versions(entity, before)
            if not entity.snapshot:
                # An increment can only change keys that it holds.
                earlier = earlier.join(typed.select(entity.key), entity.key, "left_semi")
            current = H.current_versions(H.history_from_log(earlier, entity), entity)
        protected = S.protected_keys(self.batches(entity, now), entity) if entity.snapshot else None
        opened = H.merge_days(typed, entity, now, protected=protected, prior_current=current)
        self.store.write(f"versions/{entity.name}", opened.drop("next_from"), now, self._contents([entity], before + now), together=not entity.snapshot)

    def _write_report(self, found: DataFrame, now: Sequence[dt.date], before: Sequence[dt.date]) -> None:
        self.store.write("report", found.withColumnRenamed("run_date", "batch_date"), now, self._contents(schemas.ENTITIES, [*before, *now]))

    def load(self, inputs: Inputs, days: Collection[dt.date]) -> list[dt.date]:
        """Load the complete ``days`` that are not finished yet or have changed; returns the days loaded by this call."""
        for entity in schemas.ENTITIES:
            self.stage(inputs, entity, {*days, *self.finished_days()})
        return self._load_staged(inputs, days)

    def _load_staged(self, inputs: Inputs, days: Collection[dt.date]) -> list[dt.date]:
        """``load`` for days whose raw rows are staged as they are now."""
        todo = [day for now, _ in self._passes("report", schemas.ENTITIES, days) for day in now]
        finished = [day for day in self.finished_days() if day not in todo]
        for start in range(0, len(todo), self.days_per_pass):
            now = todo[start:start + self.days_per_pass]
            for entity in schemas.ENTITIES:
                self._merge_staged(entity, now)
            found = replay_report(self.rule_inputs(inputs, finished + now), now, self.report(finished) if finished else None)
            self._write_report(found, now, finished)
            finished += now
        return todo

    # --- maintenance ---------------------------------------------------------------

    def rebuild_report(self, inputs: Inputs, days: Sequence[dt.date]) -> None:
        """Replace the report of ``days``, the first loaded ones, by what the stored histories give."""
        if not days:
            return
        found = replay_report(self.rule_inputs(inputs, days), days)
        self._write_report(found, days, [])

    def continue_report(self, inputs: Inputs, start_day: dt.date) -> int:
        """Keep the report up to ``start_day`` and build all later nights anew; returns how many rows differ from before.

        They are built from the stored histories; raw rows are not read again.
        The later nights are first taken out by one log entry, so a run that stops on
        the way leaves a shorter report, which the next load completes.
        """
        later = [day for day in self.finished_days() if day > start_day]
        before = self.report(later)
        self.store.retire("report", later)
        self._load_staged(inputs, later)
        after = self.report(later)
        return before.exceptAll(after).unionByName(after.exceptAll(before)).count() if later else 0

    def rebuild_histories(self, inputs: Inputs, days: Sequence[dt.date]) -> None:
        """Replace the histories of ``days``, the first loaded ones, from the raw files; the report stays."""
        for entity in schemas.ENTITIES:
            if days:
                self._stage(inputs, entity, days, inputs.day_contents(entity, days))
                self._merge(entity, list(days), [])


# --- jobs ------------------------------------------------------------------------

def open_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> Warehouse:
    return Warehouse(spark, root or warehouse_dir(spark, tables_dir))


def load_complete_days(spark: SparkSession, tables_dir: str, root: str | None = None) -> tuple[Warehouse, Inputs, list[dt.date]]:
    """The warehouse with every complete day loaded, going on from what it holds."""
    inputs = Inputs(spark, tables_dir)
    days = M.complete_days(inputs)
    wh = open_warehouse(spark, tables_dir, root)
    wh.load(inputs, days)
    return wh, inputs, days


def warehouse_rebuild_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load every complete day that the warehouse lacks; load counts per day and entity."""
    wh, _, days = load_complete_days(spark, tables_dir, root)
    return wh.load_counts(days)


def rebuild_fraud_report_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the report by what the stored histories give, day by day.

    Only the histories are brought up to date first: a report built with them would be replaced at once.
    """
    inputs = Inputs(spark, tables_dir)
    days = M.complete_days(inputs)
    wh = open_warehouse(spark, tables_dir, root)
    for entity in schemas.ENTITIES:
        wh.merge(inputs, entity, days)
    wh.rebuild_report(inputs, days)
    return wh.report(days).select(*schemas.REPORT_COLUMNS)


def fraud_report_from_day_job(spark: SparkSession, tables_dir: str, start_day: dt.date = dt.date(2026, 3, 11), root: str | None = None) -> DataFrame:
    """Build the nights after ``start_day`` anew on top of the stored report; ``rebuilt`` marks their rows."""
    wh, inputs, days = load_complete_days(spark, tables_dir, root)
    if changed := wh.continue_report(inputs, start_day):
        log.warning("the report after %s was rebuilt with %d rows that differ from the stored ones", start_day, changed)
    return wh.report(days).select(*schemas.REPORT_COLUMNS, (F.col("run_date") > F.lit(start_day)).alias("rebuilt"))


def history_summary(wh: Warehouse, days: Collection[dt.date]) -> DataFrame:
    out = None
    for entity in schemas.ENTITIES:
        part = wh.history(entity, days).agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct(entity.key).alias("n_keys"),
            F.count_if(F.col("effective_to") == X.open_end()).alias("n_open"),
            F.count_if(F.col("deleted_flg") == 1).alias("n_tombstones"),
        ).select(F.lit(entity.name).alias("entity"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def rebuild_histories_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the three histories by reloading every complete day; the report stays."""
    inputs = Inputs(spark, tables_dir)
    days = M.complete_days(inputs)
    wh = open_warehouse(spark, tables_dir, root)
    wh.rebuild_histories(inputs, days)
    return history_summary(wh, days)


# --- incremental load from the landing folder --------------------------------------

PENDING_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("transactions_file", T.StringType()),
    T.StructField("blacklist_file", T.StringType()),
    T.StructField("terminals_file", T.StringType()),
])


def archived_listing(listing: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The listing after moving the waiting daily files of ``days`` to archive/."""
    files = M.classify_landing(listing).where(~F.col("archived") & F.col("batch_date").isin(*[F.lit(d) for d in days]))
    moved = files.select("path", F.concat(F.lit("archive/"), F.col("base_name"), F.lit(".backup")).alias("new_path"))
    return (
        listing.join(moved, "path", "left")
        .select(F.coalesce("new_path", "path").alias("path"), *[c for c in listing.columns if c != "path"])
    )


def incremental_load(inputs: Inputs, wh: Warehouse, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load the waiting days of the landing folder after the archived ones.

    Returns the status of each waiting day and the listing after archiving the loaded
    days.  Days that the warehouse already holds are not loaded again.
    """
    archived: dict[dt.date, set] = {}
    waiting = set()
    for f in M.classify_landing(listing).collect():  # a few rows per day
        if f["archived"]:
            archived.setdefault(f["batch_date"], set()).add(f["kind"])
        else:
            waiting.add(f["batch_date"])
    done = {d for d, kinds in archived.items() if set(schemas.FILE_KINDS) <= kinds}
    by_day = {r["batch_date"]: r for r in M.batch_manifest(listing).collect()}
    rows, to_load = [], []
    for day in sorted(waiting - done):
        r = by_day[day]
        if r["complete"] and len(to_load) == len(rows):  # no day before it is held up
            to_load.append(day)
        status = "loaded" if to_load and to_load[-1] == day else "waiting"
        rows.append((day, status, r["transactions_file"], r["blacklist_file"], r["terminals_file"]))
    # A listed day without rows of each kind holds nothing to load.
    with_rows = {d for d, kinds in M.days_by_kind(inputs).items() if set(schemas.FILE_KINDS) <= kinds}
    wh.load(inputs, with_rows & (done | set(to_load)))
    return wh.spark.createDataFrame(rows, PENDING_SCHEMA), archived_listing(listing, to_load)


def incremental_daily_load_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Find waiting days in the landing folder, load them in order, report their status."""
    inputs = Inputs(spark, tables_dir)
    wh = open_warehouse(spark, tables_dir, root)
    status, listing = incremental_load(inputs, wh, inputs.landing_files)
    listing.write.mode("overwrite").parquet(f"{wh.store.root}/landing_files")
    return status
