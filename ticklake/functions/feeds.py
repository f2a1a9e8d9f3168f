"""Feeds and the order in which quotes of one symbol are read."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote feeds by priority, lowest first: a listing from a later feed wins.
FEEDS = ["compA", "compB", "peapme", "amsterdam"]
FEED_RANK = {feed: rank for rank, feed in enumerate(FEEDS)}
PEA_FEED = "peapme"


def feed_rank(feed: Column) -> Column:
    """Priority of a feed (compA 0, compB 1, peapme 2, amsterdam 3)."""
    expr = F.when(feed == FEEDS[0], F.lit(0))
    for rank, name in enumerate(FEEDS[1:], start=1):
        expr = expr.when(feed == name, F.lit(rank))
    return expr.cast("int")


def quote_key(*values: Column) -> Column:
    """Order key of a quote within a symbol, followed by tie-breaking values.

    Quotes are ordered by (snapshot time, feed rank, file path). `max` of this
    struct is the last quote and `min` the first; when quotes tie on the whole
    key, the trailing values decide, NULL counting lowest, so 'last' takes the
    greatest value and 'first' the smallest.
    """
    fields = [F.col("ts").alias("ts"), feed_rank(F.col("feed")).alias("rank"), F.col("path").alias("path")]
    fields += list(values)
    return F.struct(*fields)
