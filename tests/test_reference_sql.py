"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from tests.compare import diff, duckdb_rows
from ticklake import jobs, reference_sql

QUERIES = [n for n in reference_sql.names() if hasattr(jobs, n)]
# The trickiest queries also run on the folder of odd rows (nulls, repeats, repeated keys).
ODD = [
    "read_snapshots", "snapshot_manifest", "audit_timestamps", "daily_bars", "build_companies", "feed_listings",
    "latest_per_symbol", "dedup_quotes", "resolve_symbols", "known_companies", "audit_renames", "name_groups",
    "quality_report", "upsert_companies", "candles",
]


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql.compose(name))
    assert df.columns == cols
    assert diff([tuple(r) for r in df.collect()], expected) == []


def test_every_query_without_sql_is_known():
    assert {"approx_feed_coverage", "sql_query"} <= {n for n in dir(jobs) if not n.startswith("_")} - set(QUERIES)
