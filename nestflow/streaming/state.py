"""Latest state of every place, maintained from the feed read as a stream.

The state table is partitioned into hash buckets of ``placeId``.  Each
micro-batch reads only the buckets it touches, keeps the row with the greatest
``(pulled_at, ingested_at)`` of each place among these and its own rows, in one
aggregation (map-side combined, so a re-sent hot place costs one row per
partition), and overwrites just those buckets.  Re-applying a batch changes nothing, so
replays after a failure are harmless; late rows of older pulls never replace
newer state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nestflow.operators.latest import latest_by_key
from nestflow.runtime import path_exists, temporary_copy
from nestflow.sinks.parquet import overwrite_partitions

ORDER = ["pulled_at", "ingested_at"]


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.col("placeId"), F.lit(buckets)).cast("int"))


def merge_into_state(spark: SparkSession, rows: DataFrame, table_dir: str, buckets: int = 32) -> None:
    """Upsert ``rows`` (place records) into the bucketed latest-state table at ``table_dir``."""
    rows = _bucketed(rows.where(F.col("placeId").isNotNull()), buckets)
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    if not touched:
        return
    if path_exists(spark, table_dir):
        current = spark.read.schema(rows.schema).parquet(table_dir).where(F.col("bucket").isin(touched))
        rows = current.unionByName(rows)
    merged = latest_by_key(rows.drop("bucket"), ["placeId"], ORDER)
    with temporary_copy(_bucketed(merged, buckets), "state-merge") as staged:
        overwrite_partitions(staged, table_dir, ["bucket"])


def start_latest_state(spark: SparkSession, landing_dir: str, schema: T.StructType, table_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 20, buckets: int = 32,
                       available_now: bool = True) -> StreamingQuery:
    """Stream landing files of place records (oldest first) into the latest-state table."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_state(spark, batch.where(F.col("placeId").isNotNull()).select(*schema.fieldNames()),
                         table_dir, buckets)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_state(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).drop("bucket")
