"""Daily open-high-low-close-volume bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.feeds import quote_key
from ticklake.functions.markets import market_alias
from ticklake.functions.prices import clean_price
from ticklake.operators.ticks import company_ids

BAR_COLUMNS = ["symbol", "date", "cid", "open", "close", "high", "low", "volume"]


def day_aggregates(quotes: DataFrame) -> DataFrame:
    """Per symbol and calendar day: open, high, low, close of the priced quotes and summed volume.

    Reads all quotes, whatever their volume: zero-volume quotes still set
    prices and negative volumes still reduce the sum. Open and close are the
    first and last priced quote in (time, feed rank, path) order, ties going
    to the smallest and greatest price. One aggregate, combined map-side
    before the shuffle, so a symbol holding a large share of all quotes is
    reduced to one partial row per map task.
    """
    priced = quotes.where(F.col("symbol").isNotNull()).select(
        "symbol",
        F.to_date("ts").alias("date"),
        "ts",
        "feed",
        # Of one feed and time, files differ only in their folder and in what follows the time.
        F.concat(F.substring("path", 1, 4), F.expr("substring(path, length(feed) + 26)")).alias("path"),
        clean_price(F.col("last")).alias("price"),
        "volume",
    )
    key = F.when(F.col("price").isNotNull(), quote_key(F.col("price").alias("price")))
    agg = priced.groupBy("symbol", "date").agg(
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
    )
    return agg.select(
        "symbol",
        "date",
        F.col("_first.price").alias("open"),
        "high",
        "low",
        F.col("_last.price").alias("close"),
        "volume",
    )


def daily_bars(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily bars of every symbol and day, with the company id of the symbol (NULL when none)."""
    bars = day_aggregates(quotes).join(company_ids(companies), "symbol", "left")
    return bars.select("symbol", "date", "cid", "open", "high", "low", "close", "volume")


def traded_bars(bars: DataFrame) -> DataFrame:
    """The stored bar table: bars whose summed volume is positive."""
    return bars.where(F.col("volume") > 0).select(*BAR_COLUMNS)


def bar_sanity(bars: DataFrame) -> DataFrame:
    """Bars with a missing price, or an open or close outside the day's low-high range."""
    o, c, h, lo = (F.col(x) for x in ("open", "close", "high", "low"))
    problem = F.when(o.isNull() | c.isNull() | h.isNull() | lo.isNull(), F.lit("null_price")).when(
        (o < lo) | (o > h) | (c < lo) | (c > h) | (lo > h), F.lit("out_of_range")
    )
    return bars.select("symbol", "date", problem.alias("problem")).where(F.col("problem").isNotNull())


def join_listing(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Bars with their company's symbol and name and the market alias; unknown companies drop out.

    The company side is the dimension (one row per company); the market is a
    lookup in the fixed 11-row dimension, so no join is needed for it.
    """
    listing = companies.select(
        F.col("id").alias("cid"),
        F.col("symbol").alias("_symbol"),
        "name",
        market_alias(F.col("mid")).alias("alias"),
    ).where(F.col("alias").isNotNull())
    joined = bars.where(F.col("cid").isNotNull()).drop("symbol").join(listing, "cid", "inner")
    return joined.select(
        "date",
        "cid",
        F.col("_symbol").alias("symbol"),
        "name",
        "alias",
        "open",
        "close",
        "high",
        "low",
        "volume",
    )
