"""Physical plans: pruned scans, no Python in the bar path, dimensions joined without a fact shuffle."""

from ticklake import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bars_run_without_python(spark, small):
    text = plan(jobs.traded_bars(spark, small))
    assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(jobs.audit_volumes(spark, small))
    assert "ReadSchema: struct<path:string,volume:bigint>" in text


def test_markets_need_no_join(spark, small):
    text = plan(jobs.join_listing(spark, small))
    assert "markets" not in text.lower()


def test_bars_combine_before_the_shuffle(spark, small):
    text = plan(jobs.daily_bars(spark, small))
    assert "partial_min" in text and "partial_sum" in text


def test_candle_dates_reach_the_listing_scan(spark, small):
    lines = plan(jobs.candles(spark, small)).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "snapshot_files" in line]
    # The filter directly above each listing scan carries the date range.
    assert scans and all("Filter" in lines[i - 1] and "2021-01-01" in lines[i - 1] for i in scans)


def test_symbol_search_has_no_pairwise_join(spark, small):
    text = plan(jobs.resolve_symbols(spark, small))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_quote_scan_carries_no_name_parsing(spark, small):
    text = plan(jobs.read_snapshots(spark, small))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "snapshot_quotes" in line]
    assert scans and all("regexp" not in line for line in scans)
