"""The stateful warehouse: resuming, rerunning and chunking change nothing."""

import tempfile

from pyspark.sql import functions as F

from cardwarden import schemas
from cardwarden.plans import warehouse
from cardwarden.plans.histories import Loaded
from cardwarden.plans.replay import replay_report
from cardwarden.plans.warehouse import Warehouse, rebuild_fraud_report_job, rebuild_histories_job, warehouse_rebuild_job
from cardwarden.sources.manifest import complete_days
from cardwarden.sources.tables import Inputs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_resume_rerun_and_chunks_agree(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    days = complete_days(inputs)[:5]
    nightly = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for d in days[:3]:
        nightly.load(inputs, [d])
    # A restart resumes after the last finished day; finished days are skipped.
    assert nightly.load(inputs, days) == days[3:]
    assert nightly.load(inputs, days) == []
    bulk = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    bulk.load(inputs, days)

    for e in schemas.ENTITIES:
        assert _rows(nightly.history(e)) == _rows(bulk.history(e))
    assert _rows(nightly.report().drop("run_date")) == _rows(bulk.report().drop("run_date"))
    assert _rows(nightly.load_counts()) == _rows(bulk.load_counts())

    # The report equals the one-plan replay over the same days.
    replay = replay_report(Loaded(spark, sf0001, days=days).rule_inputs(), days)
    assert _rows(bulk.report().select(*schemas.REPORT_COLUMNS)) == _rows(replay.select(*schemas.REPORT_COLUMNS))

    counts = {(r.batch_date, r.entity): r for r in bulk.load_counts().collect()}
    first = counts[(days[0], "transactions")]
    assert first.n_deleted == 0 and first.versions == first.n_new
    assert first.rows_read == inputs.txn_file.where(
        F.col("file_name") == f"transactions_{days[0]:%Y%m%d}.txt").count()


def test_a_stopped_job_goes_on_after_its_last_finished_day(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    days = complete_days(inputs)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stopped = Warehouse(spark, root)
    stopped.load(inputs, days[:4])
    # A pass that crashed before its log entry: its rows must never be read.
    stopped.versions(schemas.TERMINALS).write.partitionBy("batch_date").parquet(f"{root}/versions/terminals/pass=p9-crashed")
    first_nights = stopped.store.passes("report")

    counts = _rows(warehouse_rebuild_job(spark, sf0001, root))
    held = stopped.store.passes("report")
    assert sorted(held) == days and {d: held[d] for d in days[:4]} == first_nights
    assert len(counts) == len(days) * len(schemas.ENTITIES)

    # Another run writes nothing; a rebuild of the histories leaves the report.
    assert counts == _rows(warehouse_rebuild_job(spark, sf0001, root))
    assert stopped.store.passes("report") == held
    history = _rows(stopped.history(schemas.TERMINALS))
    rebuild_histories_job(spark, sf0001, root)
    assert _rows(stopped.history(schemas.TERMINALS)) == history and stopped.store.passes("report") == held


def test_a_rebuilt_report_is_built_once(spark, data_dir, monkeypatch):
    tables, root = f"{data_dir}/odd", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    built = []
    monkeypatch.setattr(warehouse, "replay_report", lambda *given: built.append(given) or replay_report(*given))
    report = _rows(rebuild_fraud_report_job(spark, tables, root))
    assert len(built) == 1

    # It is what nightly loads give, so they find nothing left to do, and another rebuild replaces it.
    wh = Warehouse(spark, root)
    held, histories = wh.store.passes("report"), [wh.store.passes(f"versions/{e.name}") for e in schemas.ENTITIES]
    assert wh.load(Inputs(spark, tables), complete_days(Inputs(spark, tables))) == []
    loaded = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    loaded.load(Inputs(spark, tables), complete_days(Inputs(spark, tables)))
    assert _rows(loaded.report().select(*schemas.REPORT_COLUMNS)) == report
    assert _rows(rebuild_fraud_report_job(spark, tables, root)) == report
    assert not set(held.values()) & set(wh.store.passes("report").values())
    assert histories == [wh.store.passes(f"versions/{e.name}") for e in schemas.ENTITIES]


def test_a_late_day_is_put_in_its_place(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    days = complete_days(inputs)[:4]
    late, in_order = (Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for _ in range(2))
    late.load(inputs, [days[0], days[2], days[3]])
    assert late.load(inputs, days) == days[1:]
    in_order.load(inputs, days)
    for e in schemas.ENTITIES:
        assert _rows(late.history(e)) == _rows(in_order.history(e))
    assert _rows(late.report()) == _rows(in_order.report())


def test_changed_raw_rows_are_loaded_again(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = Inputs(spark, sf0001)
    days = complete_days(source)[:3]
    for entity in schemas.ENTITIES:
        source.raw_days(entity, days).write.parquet(f"{tables}/{entity.raw_table}.parquet")
    first = Loaded(spark, tables)
    before = first.history(schemas.TRANSACTIONS).count()

    # A made-up row that comes later, in a file of its own, for the second day.
    extra = source.raw_days(schemas.TRANSACTIONS, days[1:2]).limit(1).withColumn("transaction_id", F.lit("99999999999"))
    extra.write.mode("append").parquet(f"{tables}/txn_file.parquet")
    again = Loaded(spark, tables)
    assert again.warehouse.store.root == first.warehouse.store.root
    after = _rows(again.history(schemas.TRANSACTIONS))
    assert len(after) == before + 1
    fresh = Loaded(spark, tables, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert _rows(fresh.history(schemas.TRANSACTIONS)) == after
    held = again.warehouse.store.passes("versions/transactions")
    again.history(schemas.TRANSACTIONS)
    assert again.warehouse.store.passes("versions/transactions") == held


def test_incremental_load_stops_at_a_missing_file(spark, sf0001):
    import datetime as dt

    from cardwarden.plans.warehouse import incremental_load

    # Made-up landing listing over the first days of the sample tables.
    def names(day):
        d = day.strftime("%Y%m%d")
        return [f"transactions_{d}.txt", f"passport_blacklist_{d}.xlsx", f"terminals_{d}.xlsx"]

    days = [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(5)]
    listing = []
    for day in days[:2]:
        listing += [f"archive/{n}.backup" for n in names(day)]
    listing += names(days[2])
    listing += names(days[3])[:2]           # terminal file of day 4 missing
    listing += names(days[4])
    listing += ["readme.txt", f"{names(days[4])[0]}.part"]
    when = dt.datetime(2026, 3, 10)
    listing_df = spark.createDataFrame([(p, 1, when) for p in listing], "path string, size_bytes bigint, modified_at timestamp_ntz")

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    status, moved = incremental_load(Inputs(spark, sf0001), wh, listing_df)
    got = {r.batch_date: (r.status, r.terminals_file) for r in status.collect()}
    assert got == {days[2]: ("loaded", names(days[2])[2]), days[3]: ("waiting", None),
                   days[4]: ("waiting", names(days[4])[2])}
    assert wh.finished_days() == days[:3]
    paths = {r.path for r in moved.collect()}
    assert {f"archive/{n}.backup" for n in names(days[2])} <= paths
    assert not set(names(days[2])) & paths and set(names(days[3])[:2]) <= paths
    # A rerun with the moved listing loads nothing new.
    status2, _ = incremental_load(Inputs(spark, sf0001), wh, moved)
    assert [r.status for r in status2.collect()] == ["waiting", "waiting"]
    assert wh.finished_days() == days[:3]
