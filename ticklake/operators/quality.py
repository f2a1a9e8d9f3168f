"""Data-quality checks over quotes: report what is wrong, and repair on request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.feeds import feed_rank
from ticklake.functions.prices import clean_price

# A well-formed symbol: ASCII letters, digits, underscore, dot and hyphen.
SYMBOL_PATTERN = r"^[A-Za-z0-9_.-]+\z"

VALUE_COLUMNS = ["index_symbol", "symbol", "name", "last", "volume"]


def _count() -> "F.Column":
    return F.count(F.lit(1))


def audit_nulls(quotes: DataFrame) -> DataFrame:
    """Missing values per column, the unparseable prices counted as missing price.

    One pass: a single global aggregate, unpivoted into one row per column.
    """
    cols = VALUE_COLUMNS + ["price"]
    priced = quotes.select(*VALUE_COLUMNS, clean_price(F.col("last")).alias("price"))
    counts = priced.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols], _count().alias("rows"))
    return counts.unpivot("rows", cols, "column", "nulls").select("column", "nulls", "rows")


def drop_null_rows(quotes: DataFrame) -> DataFrame:
    """Quotes with every value present and a parseable price."""
    priced = quotes.withColumn("price", clean_price(F.col("last")))
    return priced.na.drop("any", subset=VALUE_COLUMNS + ["price"]).select(
        "path", "feed", "ts", "index_symbol", "symbol", "name", "last", "volume", "price"
    )


def audit_symbol_index(quotes: DataFrame) -> DataFrame:
    """Quotes whose symbol differs from the file's row label (NULL-safe comparison)."""
    return quotes.where(~F.col("symbol").eqNullSafe(F.col("index_symbol"))).select(
        "path", "ts", "index_symbol", "symbol"
    )


def price_class(last, price):
    """Class of a price text: missing, invalid, non_positive, subscription (s), cum_dividend (c) or plain."""
    return (
        F.when(last.isNull(), F.lit("missing"))
        .when(price.isNull(), F.lit("invalid"))
        .when(price <= 0, F.lit("non_positive"))
        .when(last.contains("(s)"), F.lit("subscription"))
        .when(last.contains("(c)"), F.lit("cum_dividend"))
        .otherwise(F.lit("plain"))
    )


def audit_prices(quotes: DataFrame) -> DataFrame:
    """Quotes per price class."""
    last = F.col("last")
    classed = quotes.select(price_class(last, clean_price(last)).alias("class"))
    return classed.groupBy("class").agg(_count().alias("quotes"))


def volume_class(volume):
    return (
        F.when(volume.isNull(), F.lit("missing"))
        .when(volume < 0, F.lit("negative"))
        .when(volume == 0, F.lit("zero"))
        .otherwise(F.lit("positive"))
    )


def audit_volumes(quotes: DataFrame) -> DataFrame:
    """Quotes with missing, negative, zero and positive volume."""
    return quotes.select(volume_class(F.col("volume")).alias("class")).groupBy("class").agg(_count().alias("quotes"))


def normalize_names(quotes: DataFrame) -> DataFrame:
    """Names that are not all upper case, their upper-cased form and how many quotes carry them."""
    named = quotes.where(F.col("name").isNotNull()).groupBy("name").agg(_count().alias("quotes"))
    return named.select("name", F.upper("name").alias("fixed_name"), "quotes").where(
        F.col("name") != F.col("fixed_name")
    )


def audit_symbols(quotes: DataFrame) -> DataFrame:
    """Malformed symbols (NULL, or characters outside letters, digits, '_', '.', '-') and their quotes."""
    bad = quotes.where(F.col("symbol").isNull() | ~F.col("symbol").rlike(SYMBOL_PATTERN))
    return bad.groupBy("symbol").agg(_count().alias("quotes"))


def dedup_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per (ts, symbol, last, volume), NULLs equal, from the highest-ranked feed.

    Ties on feed go to the smallest path. A grouped `min` over (-rank, path, ...)
    is one partial+final aggregate; a window would pull a hot group into one task.
    """
    best = quotes.groupBy("ts", "symbol", "last", "volume").agg(
        F.min(
            F.struct(
                (-feed_rank(F.col("feed"))).alias("neg_rank"),
                F.col("path"),
                F.col("feed"),
                F.col("name"),
                F.col("index_symbol"),
            )
        ).alias("_k")
    )
    return best.select(
        "ts",
        "symbol",
        "last",
        "volume",
        F.col("_k.path").alias("path"),
        F.col("_k.feed").alias("feed"),
        F.col("_k.name").alias("name"),
        F.col("_k.index_symbol").alias("index_symbol"),
    )


REJECT_REASONS = ["bad_symbol", "index_mismatch", "missing_name", "bad_price", "bad_volume"]


def reject_reason():
    """First failing check of a quote, or NULL when it is accepted."""
    symbol, index_symbol, name, volume = (F.col(c) for c in ("symbol", "index_symbol", "name", "volume"))
    return (
        F.when(symbol.isNull() | ~symbol.rlike(SYMBOL_PATTERN), F.lit("bad_symbol"))
        .when(~symbol.eqNullSafe(index_symbol), F.lit("index_mismatch"))
        .when(name.isNull(), F.lit("missing_name"))
        .when(clean_price(F.col("last")).isNull(), F.lit("bad_price"))
        .when(volume.isNull() | (volume < 0), F.lit("bad_volume"))
    )


def quarantine_quotes(quotes: DataFrame) -> DataFrame:
    """Every quote with the first reason it is rejected (NULL when accepted)."""
    return quotes.select("path", "ts", "symbol", "last", "volume", reject_reason().alias("reason"))


def quote_check_counts(quotes: DataFrame) -> DataFrame:
    """Quote-level failure counts of every check, in one pass over the quotes."""
    last, symbol, name = F.col("last"), F.col("symbol"), F.col("name")
    price = clean_price(last)
    checks = {
        "null_value": F.count_if(F.greatest(*[F.col(c).isNull() for c in VALUE_COLUMNS])),
        "index_mismatch": F.count_if(~symbol.eqNullSafe(F.col("index_symbol"))),
        "invalid_price": F.count_if(last.isNotNull() & price.isNull()),
        "non_positive_price": F.count_if(price <= 0),
        "negative_volume": F.count_if(F.col("volume") < 0),
        "zero_volume": F.count_if(F.col("volume") == 0),
        "lower_case_name": F.count_if(name.isNotNull() & (name != F.upper(name))),
        "bad_symbol": F.count_if(symbol.isNull() | ~symbol.rlike(SYMBOL_PATTERN)),
        "quotes": _count(),
    }
    counts = quotes.agg(*[expr.alias(k) for k, expr in checks.items()])
    return counts.unpivot([], list(checks), "check", "count")


FILE_CHECKS = {"malformed": "malformed_file", "unknown_feed": "unknown_feed", "year_mismatch": "year_mismatch"}
REPORT_CHECKS = [
    "malformed_file", "unknown_feed", "year_mismatch", "unreadable_file", "null_value", "index_mismatch",
    "invalid_price", "non_positive_price", "negative_volume", "zero_volume", "lower_case_name", "bad_symbol",
    "renamed_symbol", "repeated_quote",
]


def repeated_quotes(quotes: DataFrame) -> DataFrame:
    """Number of quotes that repeat an earlier one on (ts, symbol, last, volume), as one row."""
    groups = quotes.groupBy("ts", "symbol", "last", "volume").agg(_count().alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("count")).select(
        F.lit("repeated_quote").alias("check"), "count"
    )


def quality_report(file_audit: DataFrame, unreadable: DataFrame, quotes: DataFrame, renames: DataFrame) -> DataFrame:
    """One row per cleaning check with its number of failing files or quotes, zeros included.

    `file_audit` is `audit_timestamps`, `unreadable` is `unreadable_files`,
    `renames` is `audit_renames`. Every part is a small aggregate; the report
    is their union, completed with zero counts from the fixed check list.
    """
    spark = quotes.sparkSession
    reason = F.col("reason")
    file_counts = file_audit.groupBy("reason").agg(_count().alias("count")).select(
        F.element_at(F.create_map(*[F.lit(x) for kv in FILE_CHECKS.items() for x in kv]), reason).alias("check"), "count"
    )
    parts = [
        file_counts,
        unreadable.agg(_count().alias("count")).select(F.lit("unreadable_file").alias("check"), "count"),
        quote_check_counts(quotes).where(F.col("check") != "quotes"),
        renames.agg(_count().alias("count")).select(F.lit("renamed_symbol").alias("check"), "count"),
        repeated_quotes(quotes),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    checks = spark.createDataFrame([(c,) for c in REPORT_CHECKS], "check string")
    return checks.join(F.broadcast(found.where(F.col("check").isNotNull())), "check", "left").select(
        "check", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )
