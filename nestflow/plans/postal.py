"""Postal-code jobs: distinct codes, the code-to-province map and places per province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.postal import province_of
from nestflow.operators.lookup import range_mapping, ranges_frame
from nestflow.sources.tables import place_feed


def _codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return place_feed(spark, tables_dir).select(F.col("address.postalcode").alias("postalcode"))


def distinct_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct postal code text in the feed, NULL included."""
    return _codes(spark, tables_dir).distinct()


def postal_range_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct code that falls in a province range, with the province.

    The distinct codes (a small set) are joined to the broadcast range table.
    """
    codes = _codes(spark, tables_dir).distinct()
    return range_mapping(codes, "postalcode", ranges_frame(spark), output="province")


def places_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct places per province over all rows; unmatched codes form the NULL group.

    A single distinct aggregate: Spark first aggregates ``(province, placeId)``
    pairs map-side, so a hot place costs one row per partition before the shuffle.
    """
    feed = place_feed(spark, tables_dir)
    return (feed.select(province_of(F.col("address.postalcode")).alias("province"), "placeId")
            .groupBy("province").agg(F.count_distinct("placeId").alias("places")))
