"""Builders of small quote tables for tests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

QUOTES = (
    "path string, feed string, ts timestamp_ntz, dir_year int, index_symbol string, "
    "symbol string, name string, last string, volume bigint"
)


def quotes(spark: SparkSession, rows) -> DataFrame:
    """Quotes from (feed, 'YYYY-MM-DD HH:MM:SS', symbol, name, last, volume) tuples.

    Each row gets a path derived from its feed and time, as a snapshot file would.
    """
    out = []
    for feed, when, symbol, name, last, volume in rows:
        ts = datetime.fromisoformat(when)
        path = f"{ts.year}/{feed} {when}.000000.bz2"
        out.append((path, feed, ts, ts.year, symbol, symbol, name, last, volume))
    return spark.createDataFrame(out, QUOTES)
