"""File-level operators: boundaries, coverage, the ledger of loaded files and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def boundary_snapshots(manifest: DataFrame) -> DataFrame:
    """First and last file (by binary path order) of each feed and day; a lone file is kept once."""
    ends = manifest.groupBy("feed", "day").agg(F.min("path").alias("_first"), F.max("path").alias("_last"))
    kept = ends.select("feed", "day", "_first", "_last", F.explode(F.array_distinct(F.array("_first", "_last"))).alias("path"))
    return kept.select(
        "path",
        "feed",
        "day",
        (F.col("path") == F.col("_first")).alias("is_first"),
        (F.col("path") == F.col("_last")).alias("is_last"),
    )


def loaded_paths(rows: DataFrame) -> DataFrame:
    """Distinct paths that hold at least one decoded row (deduplicated map-side before the shuffle)."""
    return rows.select("path").distinct()


def unreadable_files(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Manifest files with no decoded row: 'empty' when zero bytes, 'no_rows' otherwise."""
    missing = manifest.join(loaded_paths(rows), "path", "left_anti")
    reason = F.when(F.col("bytes") == 0, F.lit("empty")).otherwise(F.lit("no_rows"))
    return missing.select("path", "feed", "day", "bytes", reason.alias("reason"))


def pending_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Non-empty manifest files that the ledger does not hold yet (exact name match)."""
    done = ledger.select(F.col("name").alias("path"))
    return manifest.where(F.col("bytes") > 0).join(done, "path", "left_anti").select("path", "feed", "day", "landed_at")


def update_ledger(ledger: DataFrame, pending: DataFrame, rows: DataFrame) -> DataFrame:
    """The ledger after loading every pending file that holds rows; old names are kept."""
    loaded = pending.select("path").join(loaded_paths(rows), "path", "left_semi")
    return ledger.select("name").unionByName(loaded.select(F.col("path").alias("name"))).distinct()


def late_files(manifest: DataFrame) -> DataFrame:
    """Files that landed on a later calendar day than their snapshot time."""
    days_late = F.datediff(F.to_date("landed_at"), F.col("day"))
    return manifest.select("path", "feed", "ts", "landed_at", days_late.alias("days_late")).where(
        F.col("days_late") > 0
    )


def affected_days(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Days an incremental load must rebuild: pending files per day and files already loaded that day."""
    pending = pending_files(manifest, ledger).groupBy("day").agg(F.count(F.lit(1)).alias("pending"))
    done = ledger.select(F.col("name").alias("path"))
    loaded = (
        manifest.where(F.col("bytes") > 0)
        .join(done, "path", "left_semi")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("loaded"))
    )
    return pending.join(loaded, "day", "left").select(
        "day", "pending", F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded")
    )


def feed_day_coverage(manifest: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per feed and day: files, quotes, distinct symbols and the first and last snapshot time."""
    files = manifest.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("files"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    rows = (
        quotes.withColumn("day", F.to_date("ts"))
        .groupBy("feed", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols"))
    )
    joined = files.join(rows, ["feed", "day"], "left")
    return joined.select(
        "feed",
        "day",
        "files",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("symbols", F.lit(0)).cast("long").alias("symbols"),
        "first_ts",
        "last_ts",
    )


def approx_feed_coverage(manifest: DataFrame, quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per feed and day (HyperLogLog++, relative deviation `rsd`).

    Each group keeps a fixed-size sketch instead of its set of symbols, so
    the estimate costs the same however many symbols a feed quotes.
    """
    groups = manifest.select("feed", "day").distinct()
    est = (
        quotes.withColumn("day", F.to_date("ts"))
        .groupBy("feed", "day")
        .agg(F.approx_count_distinct("symbol", rsd).alias("_est"))
    )
    return groups.join(est, ["feed", "day"], "left").select(
        "feed", "day", F.coalesce("_est", F.lit(0)).cast("double").alias("symbols_est")
    )
