"""Card-to-owner resolution over the bank's master tables.

The chain is card -> account -> client, exact text, with the card number's
blank padding stripped on the bank side only.  Orphans drop out; a value
matching several rows fans out, as an inner join does.  The tables are joined
once here and reused by every rule; the planner picks the join strategy from
their real sizes (no forced broadcast: the bank tables grow with the bank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions import expressions as X


def card_owners(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """``card_num`` (trailing spaces removed), account, client and contact details."""
    c = cards.select(X.trim_card("card_num").alias("card_num"), "account")
    a = accounts.select("account", F.col("valid_to").alias("account_valid_to"), F.col("client"))
    p = clients.select(
        F.col("client_id"),
        "passport_num",
        X.full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        "passport_valid_to",
    )
    return (
        c.join(a, "account")
        .join(p, F.col("client") == F.col("client_id"))
        .select("card_num", "account", "client_id", "passport_num", "fio", "phone", "account_valid_to",
                "passport_valid_to")
    )


def client_contacts(clients: DataFrame) -> DataFrame:
    """Per client: passport, full name and phone, as written into the report."""
    return clients.select(
        "client_id",
        "passport_num",
        X.full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        "passport_valid_to",
    )
