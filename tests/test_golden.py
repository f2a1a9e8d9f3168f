"""Small hand-built cases for the tricky semantics (prices, bars, companies, bands, lookup)."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import quotes
from ticklake.functions.markets import market_id
from ticklake.functions.prices import clean_price
from ticklake.operators import bars, companies, indicators, lookup, quality, ticks


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.5", 12.5), ("12.5(c)", 12.5), ("12.5 (s)", 12.5), ("1 234.50(s)", 1234.5), ("1e3", 1000.0),
        ("-3.2", -3.2), ("+5", 5.0), (".5", 0.5), ("5.", 5.0), ("12,5", None), ("(c)", None), ("12d", None),
        ("", None), ("nan", None), ("inf", None), ("n/a", None), (None, None), ("12.5\n", None),
        ("1 234.5", None),
    ],
)
def test_clean_price(spark, text, expected):
    got = spark.createDataFrame([(text,)], "last string").select(clean_price(F.col("last"))).first()[0]
    assert got == expected


def test_ticks_and_bars_from_unordered_quotes(spark):
    # Made-up quotes of one day, deliberately out of time order.
    q = quotes(
        spark,
        [
            ("compA", "2024-01-02 12:00:00", "A", "ALPHA", "12.0", 100),
            ("compA", "2024-01-02 09:00:00", "A", "ALPHA", "10.0(c)", 0),
            ("compA", "2024-01-02 17:40:00", "A", "ALPHA", None, 5),
            ("compA", "2024-01-02 10:00:00", "A", "ALPHA", "9.0", -20),
            ("compA", "2024-01-02 17:30:00", "A", "ALPHA", "11.0(s)", 50),
            ("compA", "2024-01-02 09:00:00", "B", "BETA", "5.0", 0),
            ("compA", "2024-01-02 09:00:00", "C", "GAMMA", "7.0", 10),
            ("compA", "2024-01-02 10:00:00", "C", "GAMMA", "8.0", -10),
        ],
    )
    built = companies.build_companies(q)
    tick_rows = ticks.build_ticks(q, built).collect()
    assert len(tick_rows) == 4
    assert sum(r.value is None for r in tick_rows) == 1
    traded = bars.traded_bars(bars.daily_bars(q, built)).collect()
    assert len(traded) == 1
    bar = traded[0]
    assert (bar.symbol, bar.open, bar.high, bar.low, bar.close, bar.volume) == ("A", 10.0, 12.0, 9.0, 11.0, 135)


def test_bar_ties_take_smallest_open_and_greatest_close(spark):
    # Made-up quotes: two rows of one file tie on the whole order key.
    q = quotes(
        spark,
        [
            ("compA", "2024-01-02 09:00:00", "A", "ALPHA", "3.0", 1),
            ("compA", "2024-01-02 09:00:00", "A", "ALPHA", "2.0", 1),
            ("compA", "2024-01-02 10:00:00", "A", "ALPHA", "4.0", 1),
            ("compA", "2024-01-02 10:00:00", "A", "ALPHA", "6.0", 1),
        ],
    )
    row = bars.day_aggregates(q).first()
    assert (row.open, row.close) == (2.0, 6.0)


def test_open_skips_missing_price(spark):
    # Made-up quotes: the first quote of the day has no usable price.
    q = quotes(
        spark,
        [
            ("compA", "2024-01-02 09:00:00", "A", "ALPHA", "n/a", 1),
            ("compA", "2024-01-02 10:00:00", "A", "ALPHA", "4.0", 1),
        ],
    )
    row = bars.day_aggregates(q).first()
    assert (row.open, row.close, row.high, row.low) == (4.0, 4.0, 4.0, 4.0)


def test_companies_merge_by_feed_priority(spark):
    # Made-up listings across feeds and two days.
    q = quotes(
        spark,
        [
            ("compA", "2024-01-01 10:00:00", "1rPN", "OLD", "1", 1),
            ("compA", "2024-01-02 10:00:00", "1rPN", "NEW", "1", 1),
            ("peapme", "2024-01-01 10:00:00", "1rPP", "BETA", "1", 1),
            ("compB", "2024-01-02 10:00:00", "1rPP", "BETA TWO", "1", 1),
            ("peapme", "2024-01-02 10:00:00", "1rAQ", "GAMMA", "1", 1),
            ("amsterdam", "2024-01-01 10:00:00", "1rAQ", "GAMMA", "1", 1),
            ("compA", "2024-01-01 10:00:00", "FF11_R", "DELTA", "1", 1),
            ("compA", "2024-01-01 10:00:00", "1rPZ", "ZED", "1", 1),
            ("compA", "2024-01-02 10:00:00", "1rPZ", None, "1", 1),
        ],
    )
    got = [tuple(r) for r in companies.build_companies(q).orderBy("id").collect()]
    assert got == [
        (1, "1rAQ", "GAMMA", 6, False),
        (2, "1rPN", "NEW", 11, False),
        (3, "1rPP", "BETA", 11, True),
        (4, "FF11_R", "DELTA", 10, False),
    ]


def test_market_prefix_is_literal(spark):
    df = spark.createDataFrame([("FF11_X",), ("FF11X",), ("1rAB",), ("1rPB",), ("1ra",)], "symbol string")
    got = dict(df.select("symbol", market_id(F.col("symbol"))).collect())
    assert got == {"FF11_X": 10, "FF11X": 11, "1rAB": 6, "1rPB": 11, "1ra": 11}


def test_bollinger_bands(spark):
    rows = [(1, date(2024, 1, d), float(d)) for d in range(1, 13)]
    df = spark.createDataFrame(rows, "cid long, date date, close double")
    got = indicators.bollinger_bands(df).orderBy("date").collect()
    assert all(r.middle_band is None and r.upper_band is None for r in got[:9])
    assert math.isclose(got[9].middle_band, 5.5)
    assert math.isclose(got[9].upper_band, 11.555301, abs_tol=1e-6)
    assert math.isclose(got[9].lower_band, -0.555301, abs_tol=1e-6)
    assert math.isclose(got[10].middle_band, 6.5) and math.isclose(got[11].upper_band, 13.555301, abs_tol=1e-6)


def test_missing_close_blanks_its_frames(spark):
    rows = [(1, date(2024, 1, d), None if d == 3 else float(d)) for d in range(1, 15)]
    df = spark.createDataFrame(rows, "cid long, date date, close double")
    got = indicators.bollinger_bands(df).orderBy("date").collect()
    assert all(r.middle_band is None for r in got[:12])
    assert got[12].middle_band is not None


LOOKUP_MASTER = [(1, "1rPAB"), (2, "1rPABC"), (3, "1rAXY"), (4, "FF11_ZZ")]


@pytest.mark.parametrize(
    "term, strict, getmax, tier, id_, ids",
    [
        ("1rPAB", False, 1, 1, 1, [1]),
        ("1rpab", False, 1, 2, 1, [1]),
        ("1rpab", True, 1, None, 0, []),
        ("1rPAB_", False, 1, 2, 2, [2]),
        ("1rAX", False, 1, 3, 3, [3]),
        ("1rPA", False, 1, 3, 0, []),
        ("ZZ", False, 1, 4, 4, [4]),
        ("zz", False, 1, 5, 4, [4]),
        ("nope", False, 1, None, 0, []),
        ("ab", False, 3, 5, 0, [1, 2]),
        ("ab", False, 2, 5, 0, []),
        ("%", False, 1, 2, 0, []),
        (None, None, 1, None, 0, []),
        ("a\\b", False, 1, None, 0, []),
    ],
)
def test_resolve_symbols(spark, term, strict, getmax, tier, id_, ids):
    master = spark.createDataFrame(LOOKUP_MASTER, "id long, symbol string")
    req = spark.createDataFrame([(1, term, strict, getmax)], "request_id long, term string, strict boolean, getmax int")
    row = lookup.resolve_symbols(req, master).first()
    assert (row.tier, row.id, list(row.ids)) == (tier, id_, ids)


def test_search_matches_brute_force(spark):
    master = spark.createDataFrame(LOOKUP_MASTER + [(5, "1rPAB"), (6, None)], "id long, symbol string")
    terms = ["ab", "AB", "%", "_", "1r_a", "zz", "x", "", "f%z", "Z_"]
    req = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: list(r.ids) for r in lookup.search_symbols(req, master).collect()}
    import re

    def brute(term):
        pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.lower())
        return sorted(i for i, s in LOOKUP_MASTER + [(5, "1rPAB")] if re.fullmatch(f".*{pattern}.*", s.lower(), re.S))

    assert got == {t: brute(t) for t in terms}


def test_dedup_prefers_feed_rank_then_path(spark):
    # Made-up repeats of one quote across feeds.
    q = quotes(
        spark,
        [
            ("compA", "2024-01-02 09:00:00", "A", "X", "1", 1),
            ("peapme", "2024-01-02 09:00:00", "A", "Y", "1", 1),
            ("compB", "2024-01-02 09:00:00", "A", "Z", "1", 1),
            ("compA", "2024-01-02 09:00:00", None, None, None, None),
            ("compA", "2024-01-02 09:00:00", None, None, None, None),
        ],
    )
    got = quality.dedup_quotes(q).collect()
    assert len(got) == 2
    assert {r.symbol: r.feed for r in got} == {"A": "peapme", None: "compA"}
