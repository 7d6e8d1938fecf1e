"""Handover-service vocabulary: fitting it and indexing newer pulls with a saved one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators.encoding import fit_vocabulary, index_column
from nestflow.operators.nested import flatten
from nestflow.runtime import cut_lineage
from nestflow.sources.tables import place_feed

SERVICE = "handoverServices"


def fitting_rows(feed: DataFrame) -> DataFrame:
    """Rows the vocabulary is fitted on: opening hours dropped, then fully flattened,
    so a record with k closures counts its labels k times."""
    return flatten(feed, keep=("sellingPartners",), drop=("placeSearchOpeningHours",))


def handover_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(label, frequency, label_index)`` of the flattened handover services."""
    return fit_vocabulary(fitting_rows(place_feed(spark, tables_dir)), SERVICE)


def apply_saved_vocabulary(spark: SparkSession, tables_dir: str,
                           cutoff: dt.datetime = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Index pulls at or after ``cutoff`` with the vocabulary fitted on earlier pulls."""
    feed = place_feed(spark, tables_dir)
    c = F.lit(cutoff)
    vocab = cut_lineage(fit_vocabulary(fitting_rows(feed.where(F.col("pulled_at") < c)), SERVICE), "vocabulary")
    newer = fitting_rows(feed.where(F.col("pulled_at") >= c))
    indexed = index_column(newer, SERVICE, vocab)
    return indexed.select("placeId", "brand", "pulled_at", SERVICE, f"{SERVICE}_index")
