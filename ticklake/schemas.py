"""Declared schemas of the input tables and of the stored warehouse tables.

Every read and write names its schema, so a drifted file fails loudly
instead of being silently re-inferred.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def with_field(schema: StructType, name: str, dtype) -> StructType:
    """A copy of `schema` with one more nullable field (StructType.add would change it in place)."""
    return StructType(list(schema.fields) + [StructField(name, dtype, True)])


# Listing of the drop folder: one row per snapshot file.
SNAPSHOT_FILES = _schema(
    ("path", StringType()),
    ("bytes", LongType()),
    ("landed_at", TimestampNTZType()),
)

# Decoded snapshot rows: one row per listing per file.
SNAPSHOT_QUOTES = _schema(
    ("path", StringType()),
    ("index_symbol", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("last", StringType()),
    ("volume", LongType()),
)

# Snapshot rows stamped with their file's feed, time and folder year.
QUOTES = _schema(
    ("path", StringType()),
    ("feed", StringType()),
    ("ts", TimestampNTZType()),
    ("dir_year", IntegerType()),
    ("index_symbol", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("last", StringType()),
    ("volume", LongType()),
)

# Ledger of loaded files.
FILE_DONE = _schema(("name", StringType()))

# Company dimension as a previous load left it.
COMPANY_MASTER = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("mid", IntegerType()),
    ("symbol", StringType()),
    ("symbol_nf", StringType()),
    ("isin", StringType()),
    ("reuters", StringType()),
    ("source_ref", StringType()),
    ("pea", BooleanType()),
    ("sector", IntegerType()),
)

# Symbol searches typed by users.
SEARCH_TERMS = _schema(
    ("request_id", LongType()),
    ("term", StringType()),
    ("strict", BooleanType()),
    ("getmax", IntegerType()),
    ("asked_at", TimestampNTZType()),
)

# Raw snapshot files with their bytes.
SNAPSHOT_CONTENTS = _schema(("path", StringType()), ("content", BinaryType()))

INPUTS = {
    "snapshot_files": SNAPSHOT_FILES,
    "snapshot_quotes": SNAPSHOT_QUOTES,
    "file_done": FILE_DONE,
    "company_master": COMPANY_MASTER,
    "search_terms": SEARCH_TERMS,
    "snapshot_contents": SNAPSHOT_CONTENTS,
}

# Stored tables of the warehouse.
COMPANIES = _schema(
    ("id", LongType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("mid", IntegerType()),
    ("pea", BooleanType()),
)

STOCKS = _schema(
    ("date", TimestampNTZType()),
    ("symbol", StringType()),
    ("cid", LongType()),
    ("value", DoubleType()),
    ("volume", LongType()),
)

DAYSTOCKS = _schema(
    ("symbol", StringType()),
    ("date", DateType()),
    ("cid", LongType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("volume", LongType()),
)

MARKETS = _schema(
    ("id", IntegerType()),
    ("name", StringType()),
    ("alias", StringType()),
)

FEED_LISTINGS = _schema(
    ("feed", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("ts", TimestampNTZType()),
    ("path", StringType()),
    ("pea", BooleanType()),
    ("kept", BooleanType()),
)

# One row per phase of each whole load.
LOAD_TIMINGS = _schema(
    ("run", StringType()),
    ("phase", StringType()),
    ("started_at", TimestampType()),
    ("rows", LongType()),
    ("seconds", DoubleType()),
    ("rows_per_second", DoubleType()),
)

# Quotes after cleaning.
CLEAN_QUOTES = _schema(
    ("ts", TimestampNTZType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("price", DoubleType()),
    ("volume", LongType()),
)
