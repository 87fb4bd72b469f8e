"""Readers for the captured-marketplace tables.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame read with the declared schema, so filters and column pruning
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_captures")


def read_watch_captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_watch_captures")


def read_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_terms")


def read_categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bestseller_categories")


def read_image_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_fetches")


def read_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_sheet_rows")
