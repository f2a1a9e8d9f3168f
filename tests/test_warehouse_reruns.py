"""Loads over a warehouse that an earlier or stopped load left behind. All quotes are made up."""

from datetime import datetime

import pytest

from ticklake import schemas
from ticklake.plans import warehouse
from ticklake.plans.warehouse import Warehouse
from ticklake.sources.snapshots import read_snapshots


def inputs(spark, quotes):
    """Listing and rows from (day, symbol, price, volume); each quote has its own file."""
    files, rows = [], []
    for day, symbol, price, volume in quotes:
        path = f"{day[:4]}/compA {day} 10:00:00.{len(rows):06}.bz2"
        files.append((path, 100, datetime.fromisoformat(f"{day} 10:00:05")))
        rows.append((path, symbol, symbol, f"NAME {symbol}", str(price), volume))
    names = schemas.INPUTS["snapshot_files"].fieldNames(), schemas.INPUTS["snapshot_quotes"].fieldNames()
    assert names == (["path", "bytes", "landed_at"], ["path", "index_symbol", "symbol", "name", "last", "volume"])
    return spark.createDataFrame(files, schemas.INPUTS["snapshot_files"]), spark.createDataFrame(rows, schemas.INPUTS["snapshot_quotes"])


def stored(spark, root):
    """All rows of the four tables."""
    wh = Warehouse(spark, str(root))
    return [sorted(map(str, table.collect())) for table in (wh.companies(), wh.stocks(), wh.daystocks(), wh.ledger())]


OLD = [("2021-01-04", "1rPBB", 10, 5), ("2021-01-05", "1rPCC", 11, 6), ("2021-02-01", "1rPBB", 12, 7)]


def test_shorter_listing_leaves_no_old_rows(spark, tmp_path):
    warehouse.load_warehouse(*inputs(spark, OLD), str(tmp_path / "a"))
    warehouse.load_warehouse(*inputs(spark, OLD[:1]), str(tmp_path / "a"))
    warehouse.load_warehouse(*inputs(spark, OLD[:1]), str(tmp_path / "fresh"))
    assert stored(spark, tmp_path / "a") == stored(spark, tmp_path / "fresh")


@pytest.mark.parametrize("step", ["write_stocks", "append_ledger"])
def test_resume_after_ids_changed(spark, tmp_path, monkeypatch, step):
    """A new symbol sorts first and renumbers the others; the rerun stops, then is resumed."""
    newer = inputs(spark, [*OLD, ("2021-02-02", "1rPAA", 3, 4)])
    root = str(tmp_path / "a")
    warehouse.load_warehouse(*inputs(spark, OLD), root)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Warehouse, step, stop)
        warehouse.load_warehouse(*newer, root, month_batches=1)
    warehouse.resume_load(*newer, root, month_batches=1)
    warehouse.load_warehouse(*newer, str(tmp_path / "fresh"))
    assert stored(spark, tmp_path / "a") == stored(spark, tmp_path / "fresh")


def test_resume_with_a_new_first_symbol(spark, tmp_path):
    newer = inputs(spark, [*OLD, ("2021-02-02", "1rPAA", 3, 4)])
    warehouse.load_warehouse(*inputs(spark, OLD), str(tmp_path / "a"))
    warehouse.resume_load(*newer, str(tmp_path / "a"))
    warehouse.load_warehouse(*newer, str(tmp_path / "fresh"))
    assert stored(spark, tmp_path / "a") == stored(spark, tmp_path / "fresh")


def test_late_file_empties_a_month(spark, tmp_path):
    files, rows = inputs(spark, [*OLD, ("2021-02-01", "1rPBB", 12, -8)])
    root = str(tmp_path / "a")
    warehouse.load_warehouse(*inputs(spark, OLD), root)
    wh = Warehouse(spark, root)
    warehouse.incremental_load(files, rows, wh.ledger(), wh.companies(), root)
    assert {str(row.date) for row in wh.daystocks().collect()} == {"2021-01-04", "2021-01-05"}
    assert wh.ledger().count() == wh.ledger().distinct().count() == 4


def test_stopped_replacement_leaves_the_old_companies(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    old = spark.createDataFrame([(1, "1rPAA", "ALPHA", 1, True)], schemas.COMPANIES)
    wh.replace_companies(old)
    # A next version that was written but never published.
    old.withColumn("id", old.id + 1).write.parquet(wh.path("companies/version=2"))
    assert [row.id for row in wh.companies().collect()] == [1]
    wh.replace_companies(old.withColumn("id", old.id + 2))
    assert [row.id for row in wh.companies().collect()] == [3]
