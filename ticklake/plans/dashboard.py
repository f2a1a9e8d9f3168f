"""Dashboard queries over the stored tables: candles, volumes, price history, names and ad-hoc SQL.

Each query is one lazy plan for all selected companies: the name and market
filters apply to the company dimension first, the date range to the fact
table (and so to its partition column when read from the warehouse), then
the fact rows join the small filtered dimension.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.markets import market_alias
from ticklake.operators.bars import join_listing
from ticklake.operators.indicators import bollinger_bands

CANDLE_COLUMNS = [
    "name", "cid", "date", "open", "close", "high", "low", "volume", "middle_band", "upper_band", "lower_band",
]


def filter_companies(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose company name is one of `names` (exact: case, spaces and Unicode as stored)."""
    return df.where(F.col("name").isin(list(names)))


def filter_markets(df: DataFrame, markets: Sequence[str] | None) -> DataFrame:
    """Rows whose market alias is one of `markets`; an empty or missing list means no filter."""
    return df.where(F.col("alias").isin(list(markets))) if markets else df


def filter_dates(df: DataFrame, start: date | str | None, end: date | str | None, column: str = "date") -> DataFrame:
    """Rows whose calendar date lies in [start, end]; applied only when both ends are given.

    Comparing the date of a timestamp keeps the whole last day's trading. On the stored ticks and bars the
    range also applies to the partition column `day` or `month`, so other partitions aren't read.
    """
    if start is None or end is None:
        return df
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = df.where(F.to_date(F.col(column)).between(first, last))
    if "day" in df.columns:
        rows = rows.where(F.col("day").between(first, last))
    if "month" in df.columns:
        rows = rows.where(F.col("month").between(F.date_format(first, "yyyy-MM"), F.date_format(last, "yyyy-MM")))
    return rows


def choose_companies(companies: DataFrame, names: Sequence[str], markets: Sequence[str] | None = None) -> DataFrame:
    """Companies with one of `names`, on one of `markets` if any are given."""
    listed = companies.withColumn("alias", market_alias(F.col("mid")))
    return filter_markets(filter_companies(listed, names), markets).drop("alias")


def candles(
    bars: DataFrame,
    companies: DataFrame,
    names: Sequence[str],
    markets: Sequence[str] | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
    size: int = 10,
    width: float = 2.0,
) -> DataFrame:
    """Daily candles with Bollinger bands for chosen names, markets and dates.

    Bands are computed per company over the selected rows only, so the first
    size-1 rows in range have none.
    """
    listing = join_listing(filter_dates(bars, start, end), choose_companies(companies, names, markets))
    return bollinger_bands(listing, size=size, width=width).select(*CANDLE_COLUMNS)


def candles_all(bars: DataFrame, companies: DataFrame, size: int = 10, width: float = 2.0) -> DataFrame:
    """Candles with bands for every company, market and date at once."""
    return bollinger_bands(join_listing(bars, companies), size=size, width=width).select(
        "name", "alias", *CANDLE_COLUMNS[1:]
    )


def volume_series(candle_rows: DataFrame) -> DataFrame:
    """Daily volume of a candle selection."""
    return candle_rows.select("name", "cid", "date", "volume")


def price_history(
    ticks: DataFrame,
    companies: DataFrame,
    names: Sequence[str],
    markets: Sequence[str] | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Tick-level (date, value, name, cid) for chosen names and markets, optionally within dates.

    Ticks with no company id drop out; repeated ticks stay repeated.
    """
    chosen = choose_companies(companies, names, markets).where(market_alias(F.col("mid")).isNotNull())
    picked = filter_dates(ticks.where(F.col("cid").isNotNull()), start, end)
    return picked.join(chosen.select(F.col("id").alias("cid"), "name"), "cid").select("date", "value", "name", "cid")


def order_series(df: DataFrame) -> DataFrame:
    """Orders a result by name, date and company, as the last step of a query."""
    return df.orderBy("name", "date", "cid")


def sql_query(spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict | None = None) -> DataFrame:
    """Runs ad-hoc Spark SQL over the given tables, which become views of their session.

    Named parameters (`:name`) are bound, never pasted into the text. Errors are raised. Commands run at once, so
    this is for trusted callers.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
