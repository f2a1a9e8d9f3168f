"""Prices, traded quotes and the tick table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.prices import clean_price

TICK_COLUMNS = ["date", "cid", "value", "volume"]


def clean_prices(quotes: DataFrame) -> DataFrame:
    """Each quote's path, symbol, price text and parsed price."""
    return quotes.select("path", "symbol", "last", clean_price(F.col("last")).alias("price"))


def filter_traded(quotes: DataFrame) -> DataFrame:
    """Quotes with a positive volume; zero, negative and missing volumes go."""
    return quotes.where(F.col("volume") > 0)


def company_ids(companies: DataFrame) -> DataFrame:
    """The symbol -> cid lookup of a company table."""
    return companies.select("symbol", F.col("id").alias("cid"))


def attach_company_id(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Left lookup of each quote's company id by exact symbol; unknown symbols keep NULL.

    The lookup side has one row per company. Spark broadcasts it when its
    measured size allows; otherwise it is a shuffle join, and a hot symbol on
    the quote side is split by adaptive skew handling.
    """
    return quotes.join(company_ids(companies), "symbol", "left")


def symbol_ticks(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Ticks of traded quotes as stored: with their symbol, by which a later load can correct their company id."""
    traded = filter_traded(quotes).select("symbol", "ts", "last", "volume")
    return attach_company_id(traded, companies).select(
        F.col("ts").alias("date"),
        "symbol",
        "cid",
        clean_price(F.col("last")).alias("value"),
        "volume",
    )


def build_ticks(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Tick table rows (date, cid, value, volume) of traded quotes, repeated rows kept."""
    return symbol_ticks(quotes, companies).select(*TICK_COLUMNS)


def master_company_ids(master: DataFrame) -> DataFrame:
    """symbol -> cid in an existing dimension: the id when unique, 0 when the symbol is held twice."""
    return (
        master.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id"))
        .select("symbol", F.when(F.col("_n") == 1, F.col("_id")).otherwise(F.lit(0)).cast("long").alias("cid"))
    )


def attach_master_id(quotes: DataFrame, master: DataFrame) -> DataFrame:
    """Each quote with its id in an existing company dimension (0 when ambiguous, NULL when absent)."""
    return quotes.join(master_company_ids(master), "symbol", "left")


def orphan_ticks(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Traded quotes per symbol whose symbol has no company id."""
    traded = filter_traded(quotes).where(F.col("symbol").isNotNull())
    counts = traded.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"))
    return counts.join(companies.select("symbol"), "symbol", "left_anti")
