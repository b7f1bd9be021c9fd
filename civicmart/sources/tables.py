"""Read the landed tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicmart.schema import REQUEST_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_request_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed feed record: one row per record per load, with lineage columns."""
    return read_table(spark, folder, "request_loads").select(*REQUEST_COLUMNS)


def read_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw page log of today's API pulls: one row per requested page."""
    return read_table(spark, folder, "api_pages")


def read_check_specs(spark: SparkSession, folder: str) -> DataFrame:
    """The configured quality suite: one row per check."""
    return read_table(spark, folder, "check_specs")
