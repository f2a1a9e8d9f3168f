"""Streaming tick table: traded quotes of landing files with their company ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.prices import clean_price
from ticklake.operators.ticks import filter_traded, master_company_ids
from ticklake.streaming.landing import landed_quotes

STREAM_TICK_COLUMNS = ["ts", "symbol", "cid", "value", "volume"]


def tick_stream(landed: DataFrame, master: DataFrame) -> DataFrame:
    """Ticks (ts, symbol, cid, value, volume) of landing files, late files included.

    The company lookup is a stream-static join against the dimension (one
    row per symbol), re-read at each micro-batch.
    """
    traded = filter_traded(landed_quotes(landed))
    joined = traded.join(master_company_ids(master), "symbol", "left")
    return joined.select("ts", "symbol", "cid", clean_price(F.col("last")).alias("value"), "volume")


def start_tick_sink(ticks: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends ticks to a Parquet table, partitioned by day; a micro-batch adds one file to each of its days.

    The file sink's commit log and the checkpoint make the output
    exactly-once: a restarted query neither loses nor repeats a file.
    """
    writer = (
        ticks.withColumn("day", F.to_date("ts"))
        .repartition("day")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)
