"""The fraud report as nightly runs build it, for any number of nights in one plan.

The report replay evaluates, for every loaded day ``d``, the four rules with
``as_of = batch_ts(d)`` over the versions loaded by then, and appends a finding
only the first day its ``(event_dt, passport, event_type)`` appears (NULL
matching NULL); repeats within that day's run are all appended.  Instead of
one job per day, the rules group by run as well: rules 1 and 2 reduce the
transactions to per-passport minima per load time before copying those small
rows to the runs that see them; rules 3 and 4 copy each version to the runs
that see it (their per-card order changes when late rows arrive).  The first
appearance of each key is then one window over the findings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.operators.sequences import DEFAULT_HOT_THRESHOLD
from cardwarden.plans import rules as R

REPORT_KEY = ["event_dt", "passport", "event_type"]


def findings_by_run(i, run_days: Sequence[dt.date],
                    hot_threshold: int | None = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Findings of every run day (``run_date`` column), each over the versions it could see."""
    return R.all_findings(i.tx, i.terminals, i.blacklist, i.owners, i.contacts, hot_threshold=hot_threshold,
                          run_days=run_days)


def first_appearances(findings: DataFrame, reported_keys: DataFrame | None = None) -> DataFrame:
    """Rows of the run where their report key first appears, unless already reported.

    ``reported_keys`` holds the keys of an existing report (NULL-safe match).
    """
    if reported_keys is not None:
        renamed = reported_keys.select(*[F.col(k).alias(f"_r_{k}") for k in REPORT_KEY]).distinct()
        cond = None
        for k in REPORT_KEY:
            term = findings[k].eqNullSafe(renamed[f"_r_{k}"])
            cond = term if cond is None else cond & term
        findings = findings.join(renamed, cond, "left_anti")
    w = Window.partitionBy(*REPORT_KEY)
    return (
        findings.withColumn("_first", F.min(R.RUN).over(w))
        .where(F.col(R.RUN) == F.col("_first"))
        .drop("_first")
    )


def replay_report(i, run_days: Sequence[dt.date], reported_keys: DataFrame | None = None,
                  hot_threshold: int | None = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Report rows appended by the nightly runs of ``run_days`` (with ``run_date``)."""
    return first_appearances(findings_by_run(i, run_days, hot_threshold), reported_keys)
