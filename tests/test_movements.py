"""Reports over bars and quotes, and the cleaning, against rows worked out by hand. All data is made up."""

import math
import random
from datetime import date, timedelta

import pytest

from tests.helpers import quotes
from ticklake import schemas
from ticklake.operators import companies as company_ops
from ticklake.operators import indicators, movements
from ticklake.plans.warehouse import Warehouse


def bars(spark, rows):
    """Bars from (company, day, close); only the close matters."""
    out = [(f"S{cid}", date.fromisoformat(day), cid, close, close, close, close, 1) for cid, day, close in rows]
    return spark.createDataFrame(out, schemas.DAYSTOCKS)


def companies(spark, *ids, mid=11):
    return spark.createDataFrame([(i, f"S{i}", f"NAME {i}", mid, False) for i in ids], schemas.COMPANIES)


def test_yearly_performance(spark):
    rows = [
        (1, "2020-12-31", 100.0), (1, "2021-01-04", 10.0), (1, "2021-01-05", 0.0), (1, "2021-01-06", None), (1, "2021-01-07", 20.0),
        (1, "2021-01-08", 15.0), (2, "2021-01-04", 4.0), (2, "2021-01-05", 5.0), (None, "2021-01-04", 1.0), (None, "2021-01-05", 2.0),
    ]
    found = {row.cid: row for row in movements.yearly_performance(bars(spark, rows), companies(spark, 1, 2)).collect()}
    assert set(found) == {1, 2}
    up, down = math.log(2), math.log(0.75)
    expected = (1, "S1", "NAME 1", 2021, 3, 0.5, math.sqrt((up - down) ** 2 / 2), 0.25)
    assert tuple(found[1]) == pytest.approx(expected)
    assert (found[2].bars, found[2].total_return, found[2].volatility, found[2].max_drawdown) == (2, 0.25, None, 0.0)


def test_top_movers(spark):
    rows = [(cid, "2021-01-04", 10.0) for cid in range(1, 10)]
    # Seven rise, three of them equally; one stays; one falls after a bar without price.
    rows += [(cid, "2021-01-05", close) for cid, close in enumerate([11.0, 12.0, 11.0, 15.0, 10.5, 11.0, 13.0, 10.0, 0.0], 1)]
    rows += [(9, "2021-01-06", 9.0)]
    result = movements.top_movers(bars(spark, rows), companies(spark, *range(1, 10)))
    assert "WindowGroupLimit" in result._jdf.queryExecution().toString()
    found = sorted((row.direction, row.date.day, row["rank"], row.cid) for row in result.collect())
    assert found == [("down", 6, 1, 9), ("up", 5, 1, 4), ("up", 5, 2, 7), ("up", 5, 3, 2), ("up", 5, 4, 1), ("up", 5, 5, 3)]


def test_market_index(spark):
    rows = [(1, "2021-01-04", 10.0), (2, "2021-01-04", 10.0), (3, "2021-01-04", 10.0), (None, "2021-01-04", 1.0)]
    # One doubles, one falls by half, one stays; then one moves alone, after a bar without price.
    rows += [(1, "2021-01-05", 20.0), (2, "2021-01-05", 5.0), (3, "2021-01-05", 10.0), (1, "2021-01-06", 0.0), (1, "2021-01-07", 10.0)]
    found = sorted(tuple(row) for row in movements.market_index(bars(spark, rows), companies(spark, 1, 2, 3)).collect())
    assert [(row[0], row[1].day, *row[4:]) for row in found] == [("paris", 5, 1, 1), ("paris", 7, 0, 1)]
    assert [x for row in found for x in row[2:4]] == pytest.approx([1 / 6, 700 / 6, -0.5, 350 / 6])


def test_backtest_bands(spark):
    """Trades equal those of a walk over each company's days."""
    rng = random.Random(3)
    rows, expected = [], []
    for cid in range(1, 9):
        held = None
        for day in range(60):
            when, close = date(2021, 1, 1) + timedelta(day), float(rng.choice([0, 5, 8, 10, 12, 15]))
            low, high = (None, None) if day < 9 else (8.0, 12.0)
            rows.append((cid, when, close, low, high))
            if low is None or not close:
                continue
            if held is None and close < low:
                held = when, close
            elif held and close > high:
                expected.append((cid, *held, when, close, close / held[1] - 1))
                held = None
        if held:
            expected.append((cid, *held, None, None, None))
    bands = spark.createDataFrame(rows, "cid long, date date, close double, lower_band double, upper_band double")
    assert sorted(map(tuple, indicators.backtest_bands(bands).collect()), key=lambda row: row[:2]) == expected


def test_volume_kind(spark):
    rows = [
        ("compA", "2021-01-04 09:00:00", "A", "N", "1", 5), ("compA", "2021-01-04 10:00:00", "A", "N", "1", 9),
        # The same time again: only the larger volume counts.
        ("compA", "2021-01-04 10:00:00", "A", "N", "1", 2), ("compA", "2021-01-04 11:00:00", "A", "N", "1", 4),
        ("compA", "2021-01-05 09:00:00", "A", "N", "1", 1), ("compA", "2021-01-05 10:00:00", "A", "N", "1", None),
        ("compB", "2021-01-04 09:00:00", "A", "N", "1", 1),
    ]
    assert [tuple(row) for row in movements.volume_kind(quotes(spark, rows)).collect()] == [("compA", 2, 1, 0.5)]


def test_company_changes(spark):
    master = [(1, "SAME", "N", 11, None), (2, "GONE", "N", 11, False), (4, "TWICE", "LATE", 11, False), (3, "TWICE", "FIRST", 11, False)]
    master += [(5, "CHANGED", "N", 11, False), (6, None, "N", 11, False)]
    built = [(1, "SAME", "N", 11, None), (2, "TWICE", "NOW", 11, False), (3, "CHANGED", "N", 11, True), (4, "NEW", None, 11, False)]
    tables = [spark.createDataFrame(rows, schemas.COMPANIES) for rows in (built, master)]
    assert sorted(tuple(row) for row in company_ops.company_changes(*tables).collect()) == [
        ("CHANGED", "changed", "N", "N"), ("GONE", "gone", "N", None), ("NEW", "new", None, None),
        ("SAME", "same", "N", "N"), ("TWICE", "duplicate", "FIRST", "NOW"),
    ]


def test_cleaning(spark, tmp_path):
    at = "2021-01-04 09:00:00"
    rows = [
        ("compA", at, "A", "Straße ", "1 000.0(c)", 5), ("peapme", at, "A", "OLD", "1000", 5), ("compA", at, "A", None, "7", 5),
        ("compA", at, "b!", "B", "1", 5), ("compA", at, "A", "OLD", "n/a", 5), ("compA", at, "A", "OLD", "-1", 5), ("compA", at, "A", "OLD", "1", -5),
        ("compB", "2021-01-04 10:00:00", "A", "été ", "2", 0),
    ]
    wh = Warehouse(spark, str(tmp_path))
    counts = wh.write_clean_quotes(quotes(spark, rows))
    assert counts == {
        "missing_value": 1, "index_mismatch": 0, "bad_symbol": 1, "bad_price": 2, "negative_volume": 1, "renamed": 3, "repeated": 1
    }
    assert {row.rule: row.quotes for row in spark.read.parquet(wh.path("cleaning_report")).collect()} == counts
    assert sorted((row.ts.hour, row.name, row.price, row.volume) for row in wh.clean_quotes().collect()) == [(9, "ÉTÉ", 1000.0, 5), (10, "ÉTÉ", 2.0, 0)]
    assert set(wh.write_clean_quotes(quotes(spark, rows).limit(0)).values()) == {0}
