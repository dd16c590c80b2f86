"""Restated totals, outdated findings and later activity equal plain recounts of the histories."""

import datetime as dt
from collections import defaultdict

import pytest

from cardwarden import schemas
from cardwarden.plans import followup, histories, marts


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_restated_totals(spark, odd):
    loaded = histories.Loaded(spark, odd)
    versions = loaded.history(schemas.TRANSACTIONS).collect()
    expected, before = set(), {}
    for day in loaded.days:
        at = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        amounts = defaultdict(list)
        for v in versions:
            if v.effective_from <= at <= v.effective_to:
                amounts[v.transaction_date.date()].append(v.amount)
        now = {d: (len(a), sum(x for x in a if x is not None) if any(x is not None for x in a) else None) for d, a in amounts.items()}
        for d, (n, total) in before.items():
            after = now.get(d, (0, None))
            if after != (n, total):
                expected.add((day, d, n, after[0], total, after[1]))
        before = now
    got = followup.published_totals_restated_job(spark, odd).collect()
    assert expected and len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_current_transactions_are_read_without_a_join_shuffle(spark, odd):
    plan = marts.daily_transaction_summary_job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
