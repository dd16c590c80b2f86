"""Histories of all complete days, read from the stored warehouse.

``Loaded`` brings the stored typed batches and histories up to date, one entity at a
time and only where a job reads it, and then reads them.  Days that are stored
already are not derived again.

The jobs below are the history-side queries: the three histories, their change
feeds, point-in-time views, integrity audit, corrections and relocations.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.functions import expressions as X
from cardwarden.operators import history as H
from cardwarden.operators.owners import card_owners, client_contacts
from cardwarden.plans.warehouse import RuleInputs, open_warehouse
from cardwarden.sources.manifest import complete_days
from cardwarden.sources.tables import Inputs


class Loaded:
    """Typed batches and histories of every complete day of one input directory.

    ``days`` may name fewer days: the first of the complete ones.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, days: list[dt.date] | None = None, root: str | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, tables_dir)
        self.warehouse = open_warehouse(spark, tables_dir, root)
        self._days = days

    @cached_property
    def days(self) -> list[dt.date]:
        return self._days if self._days is not None else complete_days(self.inputs)

    def staged(self, entity: schemas.Entity) -> DataFrame:
        self.warehouse.stage(self.inputs, entity, self.days)
        return self.warehouse.typed(entity, self.days)

    def opened(self, entity: schemas.Entity) -> DataFrame:
        """Versions opened over all loaded days (with ``batch_date`` and ``change_type``)."""
        self.warehouse.merge(self.inputs, entity, self.days)
        return self.warehouse.versions(entity, self.days)

    def history(self, entity: schemas.Entity) -> DataFrame:
        self.warehouse.merge(self.inputs, entity, self.days)
        return self.warehouse.history(entity, self.days)

    def rule_inputs(self) -> RuleInputs:
        for entity in schemas.ENTITIES:
            self.warehouse.merge(self.inputs, entity, self.days)
        return self.warehouse.rule_inputs(self.inputs, self.days)

    @property
    def owners(self) -> DataFrame:
        return card_owners(self.inputs.cards, self.inputs.accounts, self.inputs.clients)

    @property
    def contacts(self) -> DataFrame:
        return client_contacts(self.inputs.clients)


def _history_job(entity: schemas.Entity):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return Loaded(spark, tables_dir).history(entity)

    job.__name__ = f"{entity.name}_history_job"
    job.__doc__ = f"Type-2 history of {entity.name} after every complete day."
    return job


transaction_history_job = _history_job(schemas.TRANSACTIONS)
blacklist_history_job = _history_job(schemas.BLACKLIST)
terminal_history_job = _history_job(schemas.TERMINALS)


def _changes_job(entity: schemas.Entity):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return H.change_feed(Loaded(spark, tables_dir).opened(entity), entity)

    job.__name__ = f"{entity.name}_changes_job"
    job.__doc__ = f"Per-day change feed (new, changed, deleted) of {entity.name}."
    return job


transaction_changes_job = _changes_job(schemas.TRANSACTIONS)
blacklist_changes_job = _changes_job(schemas.BLACKLIST)
terminal_changes_job = _changes_job(schemas.TERMINALS)


def terminals_as_of_job(spark: SparkSession, tables_dir: str, at: dt.datetime = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Terminal list as the warehouse knew it at ``at``."""
    return H.as_of(Loaded(spark, tables_dir).history(schemas.TERMINALS), schemas.TERMINALS, at)


def blacklist_as_of_job(spark: SparkSession, tables_dir: str, at: dt.datetime = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Passports listed at ``at``."""
    return H.as_of(Loaded(spark, tables_dir).history(schemas.BLACKLIST), schemas.BLACKLIST, at).select(
        "passport", "passport_date"
    )


def integrity_problems(history: DataFrame, entity: schemas.Entity) -> DataFrame:
    """Broken version chains of one history: overlap, many_open, inverted, gap.

    One window per key ordered by ``effective_from``; keys have few versions.
    """
    key = entity.key
    w = Window.partitionBy(key).orderBy("effective_from", "effective_to")
    nxt_from = F.lead("effective_from").over(w)
    v = history.select(
        key, "effective_from", "effective_to", nxt_from.alias("next_from"),
        F.max("effective_to").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_prev_to"),
    )
    per_row = v.select(
        key,
        F.array_compact(F.array(
            F.when(F.col("effective_from") <= F.col("max_prev_to"), F.lit("overlap")),
            F.when(F.col("effective_to") < F.col("effective_from"), F.lit("inverted")),
            F.when(F.col("next_from").isNotNull()
                   & (F.col("next_from") != X.minus_seconds("effective_to", -1)), F.lit("gap")),
        )).alias("problems"),
    ).select(key, F.explode("problems").alias("problem"))
    many_open = (
        history.where(F.col("effective_to") == X.open_end())
        .groupBy(key).count().where(F.col("count") > 1)
        .select(key, F.lit("many_open").alias("problem"))
    )
    return per_row.unionByName(many_open).distinct().select(
        F.lit(entity.name).alias("entity"), F.col(key).cast("string").alias("record_key"), "problem"
    )


def history_integrity_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the three histories; empty when every chain is sound."""
    loaded = Loaded(spark, tables_dir)
    out = None
    for entity in schemas.ENTITIES:
        part = integrity_problems(loaded.history(entity), entity)
        out = part if out is None else out.unionByName(part)
    return out


def transaction_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions re-sent with corrected values: before and after."""
    hist = Loaded(spark, tables_dir).history(schemas.TRANSACTIONS)
    w = Window.partitionBy("transaction_id").orderBy("effective_from")
    return hist.select(
        "transaction_id",
        F.col("effective_from").alias("corrected_at"),
        F.lag("amount").over(w).alias("old_amount"),
        F.col("amount").alias("new_amount"),
        F.lag("oper_result").over(w).alias("old_result"),
        F.col("oper_result").alias("new_result"),
        F.lag("transaction_date").over(w).alias("old_date"),
        F.col("transaction_date").alias("new_date"),
        F.lag("effective_from").over(w).alias("_prev_from"),
    ).where(F.col("_prev_from").isNotNull()).drop("_prev_from")


def terminal_relocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive non-tombstone terminal versions whose city changed."""
    hist = H.live_versions(Loaded(spark, tables_dir).history(schemas.TERMINALS))
    w = Window.partitionBy("terminal_id").orderBy("effective_from")
    return (
        hist.select("terminal_id", "effective_from", "terminal_city", F.lag("terminal_city").over(w).alias("from_city"))
        .where(F.col("from_city").isNotNull() & F.col("terminal_city").isNotNull()
               & (F.col("from_city") != F.col("terminal_city")))
        .select("terminal_id", F.col("effective_from").alias("changed_at"), "from_city",
                F.col("terminal_city").alias("to_city"))
    )


def layer_row_counts(loaded: Loaded) -> DataFrame:
    """Row counts per entity and layer: the last loaded day's typed batch and its
    new, changed and deleted keys, and the whole history.  A load audit; every
    count is a small aggregation, unioned into one table."""
    last = X.date_literal(loaded.days[-1]) if loaded.days else F.lit(None).cast("date")
    out = None
    for entity in schemas.ENTITIES:
        typed = loaded.staged(entity).agg(F.count_if(F.col("batch_date") == last).alias("typed"))
        opened = loaded.opened(entity)
        kinds = [F.count_if((F.col("batch_date") == last) & (F.col("change_type") == c)).alias(c) for c in ("new", "changed", "deleted")]
        for counts in (typed, opened.agg(*kinds, F.count(F.lit(1)).alias("history"))):
            part = counts.unpivot([], counts.columns, "layer", "n").select(F.lit(entity.name).alias("entity"), "layer", "n")
            out = part if out is None else out.unionByName(part)
    return out


def layer_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-entity row counts of the last loaded day's layers and of the histories."""
    return layer_row_counts(Loaded(spark, tables_dir))
