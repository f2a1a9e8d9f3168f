"""How prices and volumes move: returns and falls by year, the day's strongest moves, and what a feed's volume means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.markets import market_alias
from ticklake.operators.quality import SYMBOL_PATTERN


def yearly_performance(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return, volatility and largest fall of each company and calendar year, from its bars with a positive close.

    A year counts from two such bars on. Volatility is the sample deviation of the logarithmic changes between
    neighbouring bars, NULL for one change. Windows hold one company's year, so they are bounded by the calendar.
    """
    priced = bars.where(F.col("cid").isNotNull() & (F.col("close") > 0)).select("cid", F.year("date").alias("year"), "date", "close")
    series = Window.partitionBy("cid", "year").orderBy("date")
    highest = F.max("close").over(series.rowsBetween(Window.unboundedPreceding, 0))
    moves = priced.withColumns(
        {"change": F.log(F.col("close") / F.lag("close").over(series)), "fall": 1 - F.col("close") / highest}
    )
    years = moves.groupBy("cid", "year").agg(
        F.count("*").alias("bars"),
        (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("total_return"),
        F.stddev_samp("change").alias("volatility"),
        F.max("fall").alias("max_drawdown"),
    )
    listed = companies.select(F.col("id").alias("cid"), "symbol", "name")
    return years.where("bars >= 2").join(listed, "cid").select(
        "cid", "symbol", "name", "year", "bars", "total_return", "volatility", "max_drawdown"
    )


def top_movers(bars: DataFrame, companies: DataFrame, most: int = 5) -> DataFrame:
    """The companies whose close rose and fell most against their bar before, for each market and day.

    Changes that agree to 9 decimal places rank by company id. Spark keeps the best few rows of each group in every
    task before it shuffles them, so no task sorts a whole market's day.
    """
    series = Window.partitionBy("cid").orderBy("date")
    priced = bars.where(F.col("cid").isNotNull() & (F.col("close") > 0)).select("cid", "date", "close")
    moved = priced.withColumn("change", F.col("close") / F.lag("close").over(series) - 1).where("change <> 0")
    listed = companies.select(F.col("id").alias("cid"), "name", market_alias(F.col("mid")).alias("alias"))
    directed = moved.join(listed, "cid").withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down"))
    strength = Window.partitionBy("alias", "date", "direction").orderBy(F.desc(F.round(F.abs("change"), 9)), "cid")
    ranked = directed.withColumn("rank", F.row_number().over(strength)).where(F.col("rank") <= most)
    return ranked.select("alias", "date", "direction", "rank", "cid", "name", "close", "change")


def market_index(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily index of each market, with the number of companies that rose and fell.

    A day's change is the mean of its companies' changes against their bar before, each weighing the same; the level
    starts from 100. Companies with a malformed symbol take no part. Only the daily means, a row for each market and
    day, meet in one window.
    """
    series = Window.partitionBy("cid").orderBy("date")
    priced = bars.where(F.col("cid").isNotNull() & (F.col("close") > 0) & F.col("symbol").rlike(SYMBOL_PATTERN)).select("cid", "date", "close")
    moved = priced.withColumn("change", F.col("close") / F.lag("close").over(series) - 1).where("change IS NOT NULL")
    listed = companies.select(F.col("id").alias("cid"), market_alias(F.col("mid")).alias("alias")).where("alias IS NOT NULL")
    days = moved.join(listed, "cid").groupBy("alias", "date").agg(
        F.avg("change").alias("change"), F.count_if(F.col("change") > 0).alias("risers"), F.count_if(F.col("change") < 0).alias("fallers")
    )
    market = Window.partitionBy("alias").orderBy("date")
    level = 100 * F.exp(F.sum(F.log1p("change")).over(market))
    return days.select("alias", "date", "change", level.alias("level"), "risers", "fallers")


def volume_kind(quotes: DataFrame) -> DataFrame:
    """Per feed, how often a symbol's volume falls from one snapshot to the next of the same day.

    A running daily total never falls. A snapshot counts once, with the largest volume it has for the symbol.
    """
    known = quotes.where(F.col("symbol").isNotNull() & F.col("volume").isNotNull())
    snapshots = known.groupBy("feed", "symbol", "ts").agg(F.max("volume").alias("volume"))
    day = Window.partitionBy("feed", "symbol", F.to_date("ts")).orderBy("ts")
    pairs = snapshots.withColumn("before", F.lag("volume").over(day)).where("before IS NOT NULL")
    counts = pairs.groupBy("feed").agg(F.count("*").alias("pairs"), F.count_if(F.col("volume") < F.col("before")).alias("falls"))
    return counts.withColumn("fall_share", F.col("falls") / F.col("pairs"))
