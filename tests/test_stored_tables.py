"""Loads in steps, merges and reports over one stored warehouse. All quotes are made up."""

import re
from datetime import datetime

from ticklake import schemas
from ticklake.operators import companies
from ticklake.plans import dashboard, warehouse
from ticklake.plans.warehouse import Warehouse


def inputs(spark, quotes):
    """Listing and rows from (time, landing day, symbol, name, price, volume); each quote has its own file."""
    files, rows = [], []
    for when, landed, symbol, name, price, volume in quotes:
        path = f"{when[:4]}/compA {when}.{len(rows):06}.bz2"
        files.append((path, 100, datetime.fromisoformat(landed)))
        rows.append((path, symbol, symbol, name, price, volume))
    return spark.createDataFrame(files, schemas.SNAPSHOT_FILES), spark.createDataFrame(rows, schemas.SNAPSHOT_QUOTES)


YEARS = [
    ("2020-03-02 09:00:00", "2020-03-02", "1rPBB", "BETA", "10", 5),
    ("2020-03-02 10:00:00", "2020-03-02", "1rPCC", None, "20", 1),
    ("2020-03-03 10:00:00", "2020-03-03", "1rPDD", "DELTA", "30", 4),
    # Late: another volume and close for the first day, no volume left on the second, and names for a known and a new symbol.
    ("2020-03-02 11:00:00", "2021-01-05", "1rPBB", "BETA", "12", 2),
    ("2020-03-03 11:00:00", "2021-01-05", "1rPDD", "DELTA", "31", -4),
    ("2021-01-05 09:00:00", "2021-01-05", "1rPCC", "GAMMA", "21", 3),
    ("2021-01-05 09:00:00", "2022-01-05", "1rPAA", "ALPHA", "5", 3),
    # Without a name now; the company keeps its id.
    ("2022-01-05 09:00:00", "2022-01-05", "1rPBB", None, "13", 1),
]


def test_load_by_landing_year(spark, tmp_path):
    found = warehouse.load_by_landing_year(*inputs(spark, YEARS), str(tmp_path))
    assert sorted((row.symbol, str(row.date), row.cid, row.open, row.close, row.volume) for row in found.collect()) == [
        ("1rPAA", "2021-01-05", 4, 5.0, 5.0, 3),
        ("1rPBB", "2020-03-02", 1, 10.0, 12.0, 7),
        ("1rPBB", "2022-01-05", 1, 13.0, 13.0, 1),
        ("1rPCC", "2020-03-02", 3, 20.0, 20.0, 1),
        ("1rPCC", "2021-01-05", 3, 21.0, 21.0, 3),
    ]
    wh = Warehouse(spark, str(tmp_path))
    ids = {"1rPAA": 4, "1rPBB": 1, "1rPCC": 3, "1rPDD": 2}
    assert {row.symbol: row.id for row in wh.companies().collect()} == ids
    ticks = wh.stocks().collect()
    assert len(ticks) == 7 and all(row.cid == ids[row.symbol] for row in ticks)
    names = [row.name for row in wh.ledger().collect()]
    assert len(names) == len(set(names)) == len(YEARS)
    assert wh.last_load() == 3 and wh.quotes(3).count() == len(YEARS)


def test_load_by_landing_year_without_files(spark, tmp_path):
    files, rows = inputs(spark, YEARS)
    assert warehouse.load_by_landing_year(files.limit(0), rows, str(tmp_path)).collect() == []


def test_merged_companies(spark, tmp_path):
    quotes = warehouse.read_snapshots(warehouse.snapshot_manifest(inputs(spark, YEARS)[0]), inputs(spark, YEARS)[1])
    master = [(7, "1rPBB", "BETA", 11, False), (3, "1rPBB", "BETA", 11, False), (9, "1rPBB", "B", 11, False), (4, "1rPCC", "BETA", 11, False)]
    master += [(5, None, "X", 11, False), (6, None, "X", 11, False), (11, "NONE", "Y", 11, False), (10, "NONE", "Y", 11, False)]
    wh = Warehouse(spark, str(tmp_path))
    warehouse.load_under_dimension(wh, quotes, spark.createDataFrame(master, schemas.COMPANIES))
    assert {row.cid for row in wh.stocks().where("symbol = '1rPBB'").collect()} == {0}
    merged = sorted(tuple(row) for row in warehouse.merge_duplicate_companies(wh).collect())
    assert merged == [("1rPBB", 3, [7, 9], 3), ("NONE", 10, [11], 0)]
    assert sorted(row.id for row in wh.companies().collect()) == [3, 4, 5, 6, 10]
    labels = {("1rPBB", 3), ("1rPCC", 4), ("1rPDD", None), ("1rPAA", None)}
    assert {(row.symbol, row.cid) for row in wh.stocks().collect()} == labels
    assert {(row.symbol, row.cid) for row in wh.daystocks().collect()} == labels - {("1rPDD", None)}
    assert warehouse.merge_duplicate_companies(wh).collect() == []


def test_reports_read_the_stored_tables(spark, tmp_path):
    for _ in range(2):
        warehouse.load_warehouse(*inputs(spark, YEARS), str(tmp_path))
    wh = Warehouse(spark, str(tmp_path))
    spark.createDataFrame([(1,)], "mine int").createOrReplaceTempView("companies")
    query = "SELECT name, count(*) AS ticks FROM stocks JOIN companies ON id = cid WHERE name <> :name GROUP BY name"
    assert sorted(map(tuple, wh.sql(query, {"name": "it's"}).collect())) == [("ALPHA", 1), ("DELTA", 1), ("GAMMA", 2)]
    assert spark.table("companies").columns == ["mine"]
    spark.catalog.dropTempView("companies")
    for table, column in ((wh.stocks(), "day"), (wh.daystocks(), "month")):
        chosen = dashboard.filter_dates(table, "2020-03-02", "2020-03-31")
        plan = chosen._jdf.queryExecution().executedPlan().toString()
        assert column in plan.split("PartitionFilters: [")[1].split("]")[0]
        assert {row.date.year for row in chosen.collect()} == {2020}
    timings = wh.load_timings().collect()
    assert len({row.run for row in timings}) == 2
    for run in {row.run for row in timings}:
        seconds = {row.phase: row.seconds for row in timings if row.run == run}
        assert set(seconds) == {"companies", "stocks", "daystocks", "file_done", "total"}
        assert 0 < min(seconds.values()) and max(seconds.values()) == seconds["total"]


def test_later_loads_list_only_newly_landed_files(spark, tmp_path, monkeypatch):
    listed = []
    monkeypatch.setattr(warehouse, "incremental_load", lambda files, *_: listed.append(files.count()))
    warehouse.load_by_landing_year(*inputs(spark, YEARS), str(tmp_path))
    assert listed == [3, 2]


def test_tasks_grow_with_the_quotes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", 1)
    wh = Warehouse(spark, str(tmp_path))
    files, rows = inputs(spark, YEARS)
    wh.write_quotes(warehouse.stamp_snapshots(warehouse.snapshot_manifest(files), rows), 1)
    plan = wh.quotes(1).groupBy("symbol").count()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(symbol#\d+, (\d+)", plan)[1] == str(len(YEARS))
    assert spark.conf.get("spark.sql.shuffle.partitions") != str(len(YEARS))


def test_listings_need_few_quotes(spark, monkeypatch):
    files, rows = inputs(spark, YEARS)
    quotes = warehouse.read_snapshots(warehouse.snapshot_manifest(files), rows)
    found = sorted(map(str, companies.feed_listings(quotes).collect()))
    latest = companies.latest_in_feed(quotes)
    assert latest.count() == len({quote[2] for quote in YEARS})
    assert sorted(map(str, companies.feed_listings(latest).collect())) == found
    monkeypatch.setattr(companies, "LOOKUP_LISTINGS", 0)
    assert companies.latest_in_feed(quotes).count() == len(YEARS)
