"""Raw snapshot files: every value as written, and a record for each file that can't be decoded. All files are made up."""

import bz2
import io
import pickle
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ticklake.plans import warehouse

CSV = (
    'index_symbol,symbol,name,last,volume\n'
    '"00123","00123","NAN","84.0",5\n'
    '"NA","NA","","n/a",\n'
    ',"A","with ""quotes"", and\na line end",,0\n'
    '"B","B",,12.50,7\n'
)
CSV_ROWS = [
    ("00123", "00123", "NAN", "84.0", 5),
    ("NA", "NA", "", "n/a", None),
    (None, "A", 'with "quotes", and\na line end', None, 0),
    ("B", "B", None, "12.5", 7),
]


class Harmful:
    """What a file could hold to run code when it is read."""

    def __reduce__(self):
        return print, ("this must not run",)


def frame(last, volume=None, symbols=None):
    symbols = symbols or [f"S{i}" for i in range(len(last))]
    index = pd.Index(symbols, name="symbol", dtype=object)
    columns = {"symbol": symbols, "name": ["NULL"] * len(last), "last": last, "volume": volume or [1] * len(last)}
    return pd.DataFrame(columns, index=index)


def pickled(value):
    return bz2.compress(pickle.dumps(value))


def parquet(**changed):
    columns = {"index_symbol": ["P"], "symbol": ["P"], "name": [None], "last": ["nan"], "volume": [3]} | changed
    out = io.BytesIO()
    pd.DataFrame({name: column for name, column in columns.items() if column}).to_parquet(out)
    return out.getvalue()


def test_stored_rows_and_failures(spark, tmp_path):
    contents = spark.createDataFrame([("a.bz2", pickled(frame(["1", "1"], symbols=["A", "A"]))), ("b.bz2", b"")], "path string, content binary")
    for _ in range(2):
        assert warehouse.store_decoded_files(contents, str(tmp_path)).count() == 2
    assert [tuple(row) for row in spark.read.parquet(f"{tmp_path}/undecodable_files").collect()] == [("b.bz2", 0, "empty")]
    assert warehouse.store_decoded_files(contents.limit(0), str(tmp_path)).count() == 0
