"""Moving average, moving standard deviation and Bollinger bands of daily closes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _frame(partition: str, order: str, size: int):
    return Window.partitionBy(partition).orderBy(order).rowsBetween(-(size - 1), 0)


def _full(frame, size: int) -> Column:
    """True when the frame holds `size` rows, none with a missing close."""
    return (F.count(F.lit(1)).over(frame) == size) & (F.count("close").over(frame) == size)


def moving_average(bars: DataFrame, size: int = 10, partition: str = "cid", order: str = "date") -> DataFrame:
    """Adds `ma`, the mean close of this row and the size-1 rows before it; NULL unless all are present."""
    frame = _frame(partition, order, size)
    return bars.withColumn("ma", F.when(_full(frame, size), F.avg("close").over(frame)))


def moving_stddev(bars: DataFrame, size: int = 10, partition: str = "cid", order: str = "date") -> DataFrame:
    """Adds `sd`, the sample standard deviation of the same frame, with the same NULL rule."""
    frame = _frame(partition, order, size)
    return bars.withColumn("sd", F.when(_full(frame, size), F.stddev_samp("close").over(frame)))


def bollinger_bands(
    bars: DataFrame, size: int = 10, width: float = 2.0, partition: str = "cid", order: str = "date"
) -> DataFrame:
    """Adds middle, upper and lower bands: the moving mean and mean +/- width x sample deviation.

    Frames count rows, not calendar days. The window is partitioned by
    company, so listings sharing a name never mix; a company's partition is
    its daily series, bounded by the calendar rather than by the data volume.
    """
    frame = _frame(partition, order, size)
    full = _full(frame, size)
    mean = F.when(full, F.avg("close").over(frame))
    dev = F.when(full, F.stddev_samp("close").over(frame))
    return (
        bars.withColumn("middle_band", mean)
        .withColumn("_dev", dev)
        .withColumn("upper_band", F.col("middle_band") + F.lit(width) * F.col("_dev"))
        .withColumn("lower_band", F.col("middle_band") - F.lit(width) * F.col("_dev"))
        .drop("_dev")
    )


def backtest_bands(bands: DataFrame) -> DataFrame:
    """Trades of each company under the rule: buy below the lower band, sell at the first close above the upper one.

    `bands` is the result of `bollinger_bands`. A close has to pass a band by more than a billionth of itself. Of the
    closes outside the bands, one trades if the close outside before it was on the other side, so a company never holds
    two positions. A buy without a later sale has NULL for the sale and the gain; a first sale without a buy is none.
    """
    series = Window.partitionBy("cid").orderBy("date")
    margin = F.col("close") * 1e-9
    side = F.when(F.col("lower_band") - F.col("close") > margin, "buy").when(F.col("close") - F.col("upper_band") > margin, "sell")
    outside = bands.where("close > 0").select("cid", "date", "close", side.alias("side")).where("side IS NOT NULL")
    turns = outside.withColumn("before", F.lag("side").over(series)).where("before IS NULL OR before <> side")
    sales = turns.withColumns({"sell_date": F.lead("date").over(series), "sell_price": F.lead("close").over(series)})
    return sales.where("side = 'buy'").select(
        "cid", F.col("date").alias("buy_date"), F.col("close").alias("buy_price"), "sell_date", "sell_price",
        (F.col("sell_price") / F.col("close") - 1).alias("gain"),
    )
