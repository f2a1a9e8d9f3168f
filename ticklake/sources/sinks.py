"""Writing a DataFrame to a named table of a warehouse folder."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# How an existing table is treated: add rows, replace it, or refuse.
IF_EXISTS = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns matched by name, cast to the storage types and put in the stored order.

    Casts follow the session's ANSI rules, so an overflowing id fails instead
    of wrapping.
    """
    return df.to(schema)


def write_table(
    df: DataFrame,
    path: str,
    schema: StructType | None = None,
    if_exists: str = "append",
    partition_by: list[str] | None = None,
) -> None:
    """Bulk-writes `df` as Parquet at `path`, matching columns by name.

    `if_exists` is 'append', 'replace' or 'fail'. With `partition_by`, a
    replace rewrites only the partitions present in `df` (dynamic overwrite).
    """
    if if_exists not in IF_EXISTS:
        raise ValueError(f"if_exists must be one of {sorted(IF_EXISTS)}")
    out = conform_schema(df, schema) if schema is not None else df
    writer = out.write.mode(IF_EXISTS[if_exists])
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
