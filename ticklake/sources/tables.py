"""Read the input tables of a folder with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from ticklake import schemas


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with the declared schema of that table."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "snapshot_files")


def snapshot_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "snapshot_quotes")


def file_done(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "file_done")


def company_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "company_master")


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "search_terms")


def snapshot_contents(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "snapshot_contents")
