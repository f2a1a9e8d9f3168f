"""Warehouse loads: round trip, idempotent reruns, incremental loads and resumes."""

import tempfile

from pyspark.sql import functions as F

from ticklake import jobs
from ticklake.plans import warehouse
from ticklake.sources import tables


def _counts(df):
    return {r.table: r.rows for r in df.collect()}


def test_load_round_trip_and_rerun(spark, small):
    root = tempfile.mkdtemp(prefix="ticklake-wh-")
    files, rows = tables.snapshot_files(spark, small), tables.snapshot_quotes(spark, small)
    first = _counts(warehouse.load_warehouse(files, rows, root))
    wh = warehouse.Warehouse(spark, root)
    stored = sorted(map(tuple, wh.daystocks().drop("month").collect()), key=str)
    expected = sorted(map(tuple, jobs.traded_bars(spark, small).collect()), key=str)
    assert stored == expected
    second = _counts(warehouse.load_warehouse(files, rows, root))
    assert first == second == _counts(wh.counts())


def test_monthly_batches_equal_one_batch(spark, small):
    files, rows = tables.snapshot_files(spark, small), tables.snapshot_quotes(spark, small)
    whole = _counts(warehouse.load_warehouse(files, rows, tempfile.mkdtemp(prefix="ticklake-wh-")))
    batched = _counts(warehouse.load_warehouse(files, rows, tempfile.mkdtemp(prefix="ticklake-wh-"), month_batches=12))
    assert whole == batched


def test_incremental_then_nothing_pending(spark, small):
    root = tempfile.mkdtemp(prefix="ticklake-wh-")
    files, rows = tables.snapshot_files(spark, small), tables.snapshot_quotes(spark, small)
    ledger, master = tables.file_done(spark, small), tables.company_master(spark, small)
    rebuilt = warehouse.incremental_load(files, rows, ledger, master, root)
    assert rebuilt.count() > 0
    wh = warehouse.Warehouse(spark, root)
    rows_before = sorted(map(tuple, wh.companies().collect()))
    new_ledger = spark.read.parquet(wh.path("file_done"))
    again = warehouse.incremental_load(files, rows, new_ledger, wh.companies(), root)
    assert again.count() == 0
    assert sorted(map(tuple, wh.companies().collect())) == rows_before
    # Existing ids are never changed or dropped.
    assert {r.id for r in master.collect()} <= {row[0] for row in rows_before}


def test_resume_after_full_load_changes_nothing(spark, small):
    root = tempfile.mkdtemp(prefix="ticklake-wh-")
    files, rows = tables.snapshot_files(spark, small), tables.snapshot_quotes(spark, small)
    loaded = _counts(warehouse.load_warehouse(files, rows, root))
    resumed = _counts(warehouse.resume_load(files, rows, root))
    assert loaded == resumed
    assert spark.read.parquet(warehouse.Warehouse(spark, root).path("file_done")).groupBy("name").count().where(F.col("count") > 1).count() == 0
