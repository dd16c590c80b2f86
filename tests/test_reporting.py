"""Reporting tables replace each other together; a report continued from any day equals the stored one."""

import datetime as dt
import tempfile

import pytest

from cardwarden import schemas
from cardwarden.plans.warehouse import Warehouse, fraud_report_from_day_job, warehouse_rebuild_job
from cardwarden.sources.tables import Inputs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    """A loaded warehouse of the odd tables in a folder of its own."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse_rebuild_job(spark, f"{data_dir}/odd", root)
    return f"{data_dir}/odd", root


def test_report_continued_from_any_day(spark, stored):
    tables, root = stored
    wh = Warehouse(spark, root)
    report, days = _rows(wh.report().select(*schemas.REPORT_COLUMNS)), wh.finished_days()
    versions = {e.name: wh.store.passes(f"versions/{e.name}") for e in schemas.ENTITIES}
    for start in (days[len(days) // 2], days[0] - dt.timedelta(1), days[-1]):
        held = wh.store.passes("report")
        got = fraud_report_from_day_job(spark, tables, start, root)
        assert _rows(got.drop("rebuilt")) == report
        assert all(r.rebuilt == (r.report_dt.date() > start + dt.timedelta(1)) for r in got.collect())
        assert {d for d, p in wh.store.passes("report").items() if p != held[d]} == {d for d in days if d > start}
    assert versions == {e.name: wh.store.passes(f"versions/{e.name}") for e in schemas.ENTITIES}


def test_a_continued_report_reads_stored_rows_only(spark, stored, monkeypatch):
    tables, root = stored
    wh, inputs = Warehouse(spark, root), Inputs(spark, tables)
    report, days = _rows(wh.report()), wh.finished_days()
    monkeypatch.setattr(Inputs, "raw", lambda *_: pytest.fail("raw rows were read"))
    assert wh.continue_report(inputs, days[-3]) == 0
    assert _rows(wh.report()) == report


def test_a_wrong_stored_night_is_found_and_mended(spark, stored, caplog):
    tables, root = stored
    wh = Warehouse(spark, root)
    report, days = _rows(wh.report()), wh.finished_days()
    wh.store.write("report", wh.report(days[-1:]).limit(0).withColumnRenamed("run_date", "batch_date"), days[-1:], wh.store.contents()["report"])
    lost = len(report) - wh.report().count()
    fraud_report_from_day_job(spark, tables, days[-2], root)
    assert _rows(wh.report()) == report and (not lost or f"{lost} rows that differ" in caplog.text)
