"""Readers of the landed feed tables.

Each table is one Parquet dataset under a common folder; readers only name
the dataset, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def place_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed place records, one row per record of a feed file, with landing columns."""
    return read_table(spark, tables_dir, "place_feed")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON text lines of the feed files, as landed."""
    return read_table(spark, tables_dir, "feed_lines")


def feed_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request for a feed file."""
    return read_table(spark, tables_dir, "feed_pulls")


def cipher_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric column-encryption keys with their validity period."""
    return read_table(spark, tables_dir, "cipher_keys")
