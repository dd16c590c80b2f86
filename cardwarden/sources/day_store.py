"""Tables that are written in passes of whole business days and outlive a session.

Every pass of a table goes to a folder of its own, and a small log names, for each
table and day, the pass that holds it.  The log entry is written last, so readers
see a pass completely or not at all, a crashed pass is never read, and a day that
is written again replaces its earlier rows at once.  The log also says from what
content each day was derived, so readers can tell when that has changed.  Nothing is
overwritten or deleted, which also suits object stores.  One job at a time may write.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.session import checkpoint_root

OPEN_DAYS = 8  # days whose files one task may write at the same time
LOG_SCHEMA = "table_name string, batch_date date, pass_no bigint, pass string, content string"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path in its terms."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = file_system(spark, path)
    return fs.exists(where)


def lasting_dir(spark: SparkSession, inputs: Iterable[str]) -> str:
    """The folder that keeps what is derived from ``inputs``, the same in every session.

    It is named by the input paths and the oldest file of each: inputs that gain
    files keep their folder, inputs that were written anew start with an empty one.
    It hangs on the configured checkpoint folder itself, as a context adds a part of
    its own to that setting.
    """
    found = []
    for path in inputs:
        fs, where = file_system(spark, path)
        files = fs.listStatus(where) if fs.exists(where) else []
        found.append((path, min(((f.getModificationTime(), f.getLen(), f.getPath().getName()) for f in files), default=None)))
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/kept-{hashlib.sha256(repr(found).encode()).hexdigest()[:16]}"


@contextlib.contextmanager
def open_files(spark: SparkSession, n: int) -> Iterator[None]:
    """Let a task write up to ``n`` partitions at a time without sorting its rows by them first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, n)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


class DayStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._read: tuple[list, list] = ([], [])  # the log's files and their entries, as last read

    def _log(self) -> list:
        """All entries, a row per table and day; read again only when the log has other files than before."""
        fs, path = file_system(self.spark, f"{self.root}/log")
        files = sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []
        if files != self._read[0]:
            self._read = (files, self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").collect())
        return self._read[1]

    def passes(self, table: str) -> dict[dt.date, str]:
        """The pass that holds each written day of ``table``."""
        entries = sorted((e.pass_no, e.batch_date, e["pass"] or "") for e in self._log() if e.table_name == table)
        return {day: name for day, name in {day: name for _, day, name in entries}.items() if name}

    def days(self, table: str) -> list[dt.date]:
        return sorted(self.passes(table))

    def contents(self) -> dict[str, dict[dt.date, str | None]]:
        """For each table and written day, what ``write`` was told of the day's source."""
        found: dict[str, dict[dt.date, str | None]] = {}
        for e in sorted(self._log(), key=lambda e: e.pass_no):
            found.setdefault(e.table_name, {})[e.batch_date] = e.content
            if e["pass"] is None:
                del found[e.table_name][e.batch_date]
        return found

    def _next_pass(self) -> tuple[int, str]:
        number = max((e.pass_no for e in self._log()), default=0) + 1
        return number, f"p{number}-{uuid.uuid4().hex[:8]}"

    def _append(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def write(self, table: str, rows: DataFrame, days: Collection[dt.date], contents: Mapping[dt.date, str], together: bool = False) -> None:
        """Write ``rows`` (with ``batch_date``) as all that ``days`` hold, derived from sources of these ``contents``.

        Rows of a day that lie ``together`` already are written from where they are.  A task
        then keeps the files of a few days open and sorts only rows of further days.
        """
        number, name = self._next_pass()
        # Rebalancing gives each day a few files of the advised size, however many tasks there are.
        placed = rows if together else rows.hint("rebalance", F.col("batch_date"))
        with open_files(self.spark, OPEN_DAYS if together else 0):
            placed.write.partitionBy("batch_date").parquet(f"{self.root}/{table}/pass={name}")
        self._append([(table, day, number, name, contents.get(day)) for day in days])

    def retire(self, table: str, days: Collection[dt.date]) -> None:
        """Take ``days`` out of ``table`` at once, as if they had never been written."""
        if days:
            number, _ = self._next_pass()
            self._append([(table, day, number, None, None) for day in days])

    def publish(self, group: str, tables: Mapping[str, DataFrame], day: dt.date | None) -> None:
        """Write whole ``tables``, as they are after ``day``, and let them replace the group's earlier copies together."""
        number, name = self._next_pass()
        for table, rows in tables.items():
            rows.write.parquet(f"{self.root}/{group}/pass={name}/{table}")
        self._append([(group, day, number, name, None)])

    def published(self, group: str, table: str) -> DataFrame:
        """The latest published copy of a table."""
        latest = max((e for e in self._log() if e.table_name == group), key=lambda e: e.pass_no)
        return self.spark.read.parquet(f"{self.root}/{group}/pass={latest['pass']}/{table}")

    def read(self, table: str, schema: str, days: Collection[dt.date] | None = None) -> DataFrame:
        """Rows of ``days`` (default: all written ones), with ``batch_date``."""
        held = {d: p for d, p in self.passes(table).items() if days is None or d in days}
        if not held:
            return self.spark.createDataFrame([], f"{schema}, batch_date date")
        base = f"{self.root}/{table}"
        rows = (self.spark.read.schema(f"{schema}, pass string, batch_date date").option("basePath", base)
                .parquet(*[f"{base}/pass={p}" for p in sorted(set(held.values()))]))
        day_of_pass = F.concat_ws("/", "pass", F.col("batch_date").cast("string"))
        return rows.where(day_of_pass.isin([f"{p}/{d}" for d, p in held.items()])).drop("pass")
