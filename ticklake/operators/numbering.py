"""Dense, ordered numbering of rows without moving them into one task."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.session import checkpoint_dir

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order_col: str, id_col: str = "id", start: int = 1) -> DataFrame:
    """Adds `id_col` numbering rows start, start+1, ... in ascending order of `order_col`.

    `order_col` must be unique. A global `row_number()` window would pull every
    row into one task; instead rows are range-partitioned and sorted, tagged
    with a per-partition position, and checkpointed so the tags are stable.
    Only one count per partition is then combined (a table of at most
    `shuffle.partitions` rows) into offsets that are broadcast back.
    """
    checkpoint_dir(df.sparkSession)
    # Range partitioning samples its input in a job of its own; persisting the
    # input (one row per key) keeps that sample from recomputing the upstream plan.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (
        source.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    source.unpersist()
    part = F.shiftright(F.col("_pos"), _PARTITION_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        (F.lit(start) + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long").alias(id_col),
        *[F.col(c) for c in df.columns],
    )
