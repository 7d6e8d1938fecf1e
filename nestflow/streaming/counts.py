"""Daily feed counts from the feed read as a stream, each day closed after a lateness allowance.

A row belongs to its pull day (UTC date of ``pulled_at``); the day closes
48 hours after it ends.  A row is counted when it landed (``ingested_at``)
before its day closed; later rows are diverted to a late-row table.  The
stream's clock is the latest landing time seen; a day's counts are emitted
once, by the first micro-batch whose clock reaches the day's close.

Per-batch partial counts per ``(brand, pull_date, placeId)`` are kept as a
table partitioned by pull date, so a day's distinct places are counted in a
distributed aggregation when the day closes, never gathered in one task.
Every write is keyed by the batch id, so a replayed batch rewrites only its
own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nestflow.functions.dates import utc_date, utc_midnight
from nestflow.runtime import path_exists
from nestflow.sinks.parquet import overwrite_partitions

LATENESS_DAYS = 2

# A clock value that closes every day (end of input).
END_OF_TIME = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)

PARTIALS = T.StructType([
    T.StructField("brand", T.StringType()), T.StructField("placeId", T.IntegerType()),
    T.StructField("rows", T.LongType()), T.StructField("pull_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
CLOCK = "clock timestamp, batch_id bigint"
DAILY = "brand string, pull_date date, rows bigint, places bigint, batch_id bigint"


def closes_at(pull_date) -> F.Column:
    """When a pull day closes: its end plus the lateness allowance."""
    return utc_midnight(F.date_add(pull_date, 1 + LATENESS_DAYS))


def _day_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("brand", "pull_date").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count_distinct("placeId").alias("places"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Count one micro-batch: divert late rows, store partials, emit days that closed."""
    rows = batch.withColumn("pull_date", utc_date("pulled_at"))
    on_time = F.col("ingested_at") < closes_at(F.col("pull_date"))
    rows.where(~on_time).drop("pull_date").write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
    partial = (rows.where(on_time).groupBy("brand", "pull_date", "placeId")
               .agg(F.count(F.lit(1)).alias("rows")).withColumn("batch_id", F.lit(batch_id).cast("long")))
    overwrite_partitions(partial.select(*PARTIALS.fieldNames()), f"{out_dir}/partials", ["pull_date", "batch_id"])
    clock = rows.agg(F.max("ingested_at").alias("clock"))
    clock.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .parquet(f"{out_dir}/clock/batch_id={batch_id}")
    now = spark.read.schema(CLOCK).parquet(f"{out_dir}/clock").where(F.col("batch_id") <= batch_id) \
        .agg(F.max("clock")).first()[0]
    emit_closed(spark, out_dir, batch_id, now)


def emit_closed(spark: SparkSession, out_dir: str, batch_id: int, now) -> None:
    """Write the counts of every day closed by ``now`` and not emitted by an earlier batch."""
    if now is None:
        return
    partials = spark.read.schema(PARTIALS).parquet(f"{out_dir}/partials").where(F.col("batch_id") <= batch_id)
    closed = partials.where(closes_at(F.col("pull_date")) <= F.lit(now))
    if path_exists(spark, f"{out_dir}/daily"):
        emitted = spark.read.schema(DAILY).parquet(f"{out_dir}/daily").where(F.col("batch_id") < batch_id)
        closed = closed.join(emitted.select("brand", "pull_date").distinct(), ["brand", "pull_date"], "left_anti")
    counts = _day_counts(closed).withColumn("batch_id", F.lit(batch_id).cast("long"))
    counts.write.mode("overwrite").parquet(f"{out_dir}/daily/batch_id={batch_id}")


def start_daily_counts(spark: SparkSession, landing_dir: str, schema: T.StructType, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 20,
                       available_now: bool = True) -> StreamingQuery:
    """Stream landing files of place records (oldest first) into the daily counts."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(lambda df, i: apply_batch(spark, df.select(*schema.fieldNames()), i,
                                                                        out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def close_all(spark: SparkSession, out_dir: str) -> None:
    """End of input: emit every day still open, as a final batch."""
    if not path_exists(spark, f"{out_dir}/partials"):
        return
    ids = spark.read.schema(PARTIALS).parquet(f"{out_dir}/partials").agg(F.max("batch_id")).first()[0]
    final = (ids or 0) + 1
    emit_closed(spark, out_dir, final, END_OF_TIME)


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """The emitted daily counts (one row per brand and pull day)."""
    return spark.read.schema(DAILY).parquet(f"{out_dir}/daily").drop("batch_id")

