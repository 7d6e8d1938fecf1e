"""Flattening jobs over the parsed place records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators.nested import expand_structs, explode_with_position, flatten, flatten_once
from nestflow.sources.tables import place_feed

KEEP = ("sellingPartners",)


def flatten_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully flattened place records: structs expanded in place, every array but
    ``sellingPartners`` exploded (sibling arrays multiply), landing columns kept."""
    return flatten(place_feed(spark, tables_dir), keep=KEEP)


def flatten_one_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flattening pass: structs expanded, arrays exploded once; array elements
    that are structs stay struct columns."""
    return flatten_once(place_feed(spark, tables_dir), keep=KEEP)


def expand_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address struct replaced, at its position, by six ``address_*`` columns."""
    return expand_structs(place_feed(spark, tables_dir), ["address"])


def explode_opening_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per opening-hours entry with its 0-based position; records without
    entries give one row with NULL ``pos`` and ``entry``."""
    feed = place_feed(spark, tables_dir).select("placeId", "brand", "pulled_at", "placeSearchOpeningHours")
    out = explode_with_position(feed, "placeSearchOpeningHours", "pos", "entry")
    return out.select("placeId", "brand", "pulled_at", F.col("pos").cast("int"), "entry")
