"""Snapshot rows stamped with their file's feed, time and folder year ("quotes")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.session import checkpoint_dir, shuffle_tasks
from ticklake.sources.manifest import with_parsed_path

QUOTE_COLUMNS = ["path", "feed", "ts", "dir_year", "index_symbol", "symbol", "name", "last", "volume"]

# So many paths at most are looked up in the memory of each task.
LOOKUP_PATHS = 200_000
# So many paths or so each task compares.
PATHS_PER_TASK = 500_000


def read_snapshots(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Decoded snapshot rows of the manifest's files, each stamped with feed, ts and dir_year.

    Rows of files outside the manifest (unparseable names, unlisted files) are
    left out. Values stay exactly as stored, repeated rows included. The join
    key is the file path: the manifest side is file-grained (about one row per
    five quotes), so Spark broadcasts it when its size allows and otherwise
    shuffles both sides on the path.

    The manifest's key is written as an expression of its path. Joined on the
    bare attribute, Catalyst would copy the manifest's name-parsing test onto
    the rows' path and run it once per row instead of once per file.
    """
    files = manifest.select(
        F.when(F.col("ts").isNotNull(), F.col("path")).alias("_key"), "feed", "ts", "dir_year"
    )
    joined = rows.join(files, rows["path"] == files["_key"], "inner")
    return joined.select(*QUOTE_COLUMNS)


def stamp_snapshots(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """The quotes of `read_snapshots`, nearly all without moving a row: for loads, which read every quote.

    A row's path holds all that its file stamps on it; only whether the file is listed must be looked up. So paths
    are compared first, once a file, and the rows then lose those of the few files that aren't in the manifest. Only
    rows of days with too many such files, or with files listed twice, are joined to the manifest.
    """
    checkpoint_dir(rows.sparkSession)
    # The days are few: bounded by the calendar.
    sizes = manifest.groupBy("day").count().collect()
    days = [row.day for row in sizes]
    day = F.to_date("ts")
    stamped = with_parsed_path(rows).where(day.isin(days))
    # One aggregate over both sides: a join would sort all paths.
    both = stamped.select("path", day.alias("_day"), F.lit(0).alias("_listed")).unionByName(
        manifest.select("path", F.col("day").alias("_day"), F.lit(1).alias("_listed"))
    )
    found = both.groupBy("path").agg(F.min("_day").alias("_day"), F.sum("_listed").alias("_times"), F.count_if(F.col("_listed") == 0).alias("_rows"))
    with shuffle_tasks(rows.sparkSession, sum(row["count"] for row in sizes) // PATHS_PER_TASK):
        odd = found.where((F.col("_rows") > 0) & (F.col("_times") != 1)).checkpoint(eager=True)
    looked_up, joined, paths = [], [], 0
    for row in odd.groupBy("_day").agg(F.count("*").alias("size"), F.max("_times").alias("twice")).orderBy("size").collect():
        paths += row["size"]
        (joined if row["twice"] or paths > LOOKUP_PATHS else looked_up).append(row["_day"])
    quotes = stamped
    if looked_up:
        unlisted = odd.where(F.col("_day").isin(looked_up)).select("path")
        quotes = quotes.join(F.broadcast(unlisted), "path", "left_anti")
    quotes = quotes.select(*QUOTE_COLUMNS)
    if joined:
        moved = stamped.where(day.isin(joined)).join(manifest.select("path"), "path").select(*QUOTE_COLUMNS)
        quotes = quotes.where(~day.isin(joined)).unionByName(moved)
    return quotes


def union_feeds(frames) -> DataFrame:
    """Bag union of quote tables by column name; a column missing from one side becomes NULL.

    One union of all inputs, never a chain built per file.
    """
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
