"""A drop folder of snapshot files: its listing, and the contents of its files.

Files are named `<year folder>/<feed> <YYYY-MM-DD HH:MM:SS.ffffff>` and an ending
that tells their form (see `decoder`). Both come from Spark's `binaryFile` source:
the listing without reading any content, the contents on the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.sources.manifest import with_parsed_path

# Hadoop's checksummed local file system cannot open names with ':'; the raw
# one can. These options only apply to `file:` paths.
LOCAL_FS_OPTIONS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

_RELATIVE = r"([^/]*/[^/]*)$"  # '<year folder>/<file name>': the last two path segments


def _binary_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").options(**LOCAL_FS_OPTIONS).load(root)


def list_drop_folder(spark: SparkSession, root: str) -> DataFrame:
    """The folder's listing (path as '<year folder>/<name>', bytes, landed_at); no content is read.

    Spark's file sources skip zero-length files, so empty snapshots (which hold
    no rows and never enter the ledger) do not appear in this listing.
    """
    files = _binary_files(spark, root)
    return files.select(
        F.regexp_extract("path", _RELATIVE, 1).alias("path"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
    )


def read_drop_folder(spark: SparkSession, root: str) -> DataFrame:
    """Path and content of each file that is named like a snapshot; `audit_timestamps` reports the others."""
    files = _binary_files(spark, root).select(F.regexp_extract("path", _RELATIVE, 1).alias("path"), "content")
    return with_parsed_path(files).where(F.col("ts").isNotNull()).select("path", "content")
