"""Graph jobs: identity groups of bank clients, fraud-risk propagation to terminals.

Both are iterative DataFrame jobs.  Each round is a pair of joins and
aggregations; the lineage is cut every round with ``checkpoint()`` into the
session's checkpoint folder, so a long run neither grows its plan nor loses its
progress when executors are lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.components import connected_components
from cardwarden.plans.histories import Loaded
from cardwarden.plans.marts import current_transactions, flagged_cards
from cardwarden.session import ensure_checkpoint_dir
from cardwarden.sources.tables import Inputs


def client_identity_groups(clients: DataFrame) -> DataFrame:
    edges = clients.where(F.col("passport_num").isNotNull()).select(
        F.col("client_id").alias("node"), F.concat(F.lit("passport:"), "passport_num").alias("attr")
    ).unionByName(
        clients.where(F.col("phone").isNotNull()).select(
            F.col("client_id").alias("node"), F.concat(F.lit("phone:"), "phone").alias("attr")
        )
    )
    # clients and the values they share are nodes of one graph; a group is named by its smallest client
    labels = connected_components(edges)
    members = clients.select(F.col("client_id").alias("node")).distinct().join(labels, "node")
    names = members.groupBy("label").agg(F.min("node").alias("group_id"))
    all_labels = members.join(names, "label").select(F.col("node").alias("client_id"), "group_id")
    sizes = all_labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return all_labels.join(sizes, "group_id").where(F.col("group_size") >= 2).select(
        "client_id", "group_id", "group_size"
    )


def client_identity_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients linked by a shared passport or phone, grouped into components."""
    return client_identity_groups(Inputs(spark, tables_dir).clients)


def kept_by_card(links: DataFrame) -> DataFrame:
    """``links`` on the executors' disks, placed by card: rounds that join or group them by card do not move them again."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = links.repartition(parts, "card_num").persist(StorageLevel.DISK_ONLY)
    kept.count()  # only links that are stored already count as placed
    return kept


def propagate_risk(links: DataFrame, seeds: DataFrame, rounds: int = 10, keep: float = 0.5) -> DataFrame:
    """Card -> terminal -> card averaging of a 0/1 seed over ``rounds`` rounds.

    ``links``: distinct ``card_num, terminal``; ``seeds``: ``card_num, s``.
    Returns ``terminal, risk, n_cards`` with risk = y(t) after the last round.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    links = kept_by_card(links.checkpoint())
    s = links.select("card_num").distinct().join(seeds, "card_num", "left").select(
        "card_num", F.coalesce(F.col("s"), F.lit(0.0)).cast("double").alias("s")
    ).checkpoint()
    x = s.select("card_num", F.col("s").alias("x"))
    y = None
    for _ in range(rounds):
        y = links.join(x, "card_num").groupBy("terminal").agg(F.avg("x").alias("y")).checkpoint()
        back = links.join(y, "terminal").groupBy("card_num").agg(F.avg("y").alias("m"))
        x = s.join(back, "card_num").select(
            "card_num", (F.lit(keep) * F.col("s") + F.lit(1 - keep) * F.col("m")).alias("x")
        ).checkpoint()
    n_cards = links.groupBy("terminal").agg(F.count(F.lit(1)).alias("n_cards"))
    risk = y.join(n_cards, "terminal").select("terminal", F.col("y").alias("risk"), "n_cards").checkpoint()
    links.unpersist()
    return risk


def terminal_risk_propagation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal risk: suspicion spread from flagged cards over the card-terminal graph."""
    loaded = Loaded(spark, tables_dir)
    links = (
        current_transactions(loaded)
        .where(F.col("card_num").isNotNull() & F.col("terminal").isNotNull())
        .select("card_num", "terminal")
        .distinct()
    )
    seeds = flagged_cards(loaded).select("card_num", F.lit(1.0).alias("s"))
    return propagate_risk(links, seeds)
