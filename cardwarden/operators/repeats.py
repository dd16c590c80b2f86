"""Tell rows whose key occurs once from rows whose key occurs again, without moving the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.session import ensure_checkpoint_dir

MANY_KEYS = 4_000_000  # hashes of keys, eight bytes each, that may be broadcast


def by_repeats(rows: DataFrame, *key: str) -> tuple[DataFrame, DataFrame | None]:
    """Rows of keys that occur several times, and rows of keys that occur once.

    Only hashes of keys are shuffled; two keys with one hash count as repeated.  If
    too many keys are repeated, all rows are returned as such (the second part is None).
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.withColumn("_key_hash", F.xxhash64(*key))
    repeated = placed.groupBy("_key_hash").count().where(F.col("count") > 1).select("_key_hash").checkpoint()
    if repeated.count() > MANY_KEYS:
        return rows, None
    repeated = F.broadcast(repeated)
    several, single = [placed.join(repeated, "_key_hash", how).drop("_key_hash") for how in ("left_semi", "left_anti")]
    return several, single
