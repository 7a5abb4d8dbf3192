"""Readers for the Parquet tables the jobs consume.

All readers take the folder that holds the tables; column pruning and filter
pushdown are left to the Parquet scan, so callers should select the columns
they need right after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def retail_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_lines")


def machine_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_readings")


def item_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_ratings")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines")
