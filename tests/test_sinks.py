"""Generic table writes and unions by name."""

import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from ticklake import schemas
from ticklake.sources.sinks import conform_schema, write_table
from ticklake.sources.snapshots import union_feeds


def test_write_modes(spark):
    path = tempfile.mkdtemp(prefix="ticklake-sink-") + "/companies"
    df = spark.createDataFrame([("1rPA", 1, "ALPHA", 11, True)], "symbol string, id int, name string, mid int, pea boolean")
    write_table(df, path, schemas.COMPANIES)
    write_table(df, path, schemas.COMPANIES, if_exists="append")
    assert spark.read.parquet(path).count() == 2
    write_table(df, path, schemas.COMPANIES, if_exists="replace")
    stored = spark.read.parquet(path)
    assert stored.count() == 1 and stored.columns == ["id", "symbol", "name", "mid", "pea"]
    with pytest.raises(AnalysisException):
        write_table(df, path, schemas.COMPANIES, if_exists="fail")


def test_conform_casts_by_name(spark):
    df = spark.createDataFrame([(True, 11, "A", "1rPA", 1)], "pea boolean, mid int, name string, symbol string, id int")
    out = conform_schema(df, schemas.COMPANIES)
    assert out.schema["id"].dataType.simpleString() == "bigint"


def test_union_feeds_fills_missing_columns(spark):
    a = spark.createDataFrame([("1rPA", "A")], "symbol string, name string")
    b = spark.createDataFrame([("1rPB", 6)], "symbol string, mid int")
    rows = sorted(tuple(r) for r in union_feeds([a, b]).collect())
    assert rows == [("1rPA", "A", None), ("1rPB", None, 6)]


def test_partitioned_replace_keeps_other_partitions(spark):
    path = tempfile.mkdtemp(prefix="ticklake-sink-") + "/bars"
    first = spark.createDataFrame([("A", "2024-01"), ("B", "2024-02")], "symbol string, month string")
    write_table(first, path, partition_by=["month"])
    again = spark.createDataFrame([("C", "2024-02")], "symbol string, month string")
    write_table(again, path, if_exists="replace", partition_by=["month"])
    rows = sorted((r.symbol, r.month) for r in spark.read.parquet(path).collect())
    assert rows == [("A", "2024-01"), ("C", "2024-02")]
