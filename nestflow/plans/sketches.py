"""Approximate and sampled summaries for dashboards and review.

Sketches run as ordinary partial aggregations: each task folds its rows into
a small sketch (HyperLogLog++ registers, quantile summaries) and only the
sketches are shuffled, so hot keys cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions.dates import hhmm_minutes, iso_date, iso_weekday, utc_date
from nestflow.functions.postal import province_of, trim_ws
from nestflow.operators.latest import latest_place_rows
from nestflow.sources.tables import place_feed

QUARTILES = (0.25, 0.5, 0.75)


def approx_distinct_places(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct places per brand and pull day (relative error ``rsd``)."""
    feed = place_feed(spark, tables_dir)
    return (feed.groupBy("brand", utc_date("pulled_at").alias("pull_date"))
            .agg(F.approx_count_distinct("placeId", rsd).cast("bigint").alias("approx_places")))


def approx_opening_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of opening and closing minutes per brand and ISO weekday.

    ``percentile_approx`` returns values of the group whose rank error is at
    most ``1 / accuracy`` of the group's size.
    """
    feed = place_feed(spark, tables_dir).select("brand", F.explode("placeSearchOpeningHours").alias("e"))
    day = iso_date(F.col("e.date"))
    vals = (feed.where((F.col("e.isOpenForTheDay") == F.lit(True)) & day.isNotNull()
                       & F.col("e.opens").isNotNull() & F.col("e.closes").isNotNull())
            .select("brand", iso_weekday(day).alias("weekday"),
                    hhmm_minutes(F.col("e.opens")).alias("o"), hhmm_minutes(F.col("e.closes")).alias("c")))
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    agg = vals.groupBy("brand", "weekday").agg(
        F.percentile_approx("o", qs, accuracy).alias("po"), F.percentile_approx("c", qs, accuracy).alias("pc"))
    return agg.select("brand", "weekday", F.posexplode(qs).alias("i", "q"), "po", "pc").select(
        "brand", "weekday", F.col("q").cast("double"),
        F.element_at("po", F.col("i") + 1).cast("double").alias("opens_min"),
        F.element_at("pc", F.col("i") + 1).cast("double").alias("closes_min"))


def approx_top_postal_codes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k trimmed postal codes carrying most feed rows, with their row counts.

    Postal codes are a low-cardinality key, so per-code counts combined on
    the map side are both exact (zero count error) and cheaper than a
    count-min sketch; the top k is a bounded ``limit`` on that small result.
    """
    feed = place_feed(spark, tables_dir)
    code = trim_ws(F.col("address.postalcode"))
    counts = (feed.select(code.alias("code")).where(F.length("code") > 0)
              .groupBy("code").agg(F.count(F.lit(1)).alias("approx_rows")))
    top = counts.orderBy(F.col("approx_rows").desc(), F.col("code").asc()).limit(k)
    w = Window.orderBy(F.col("approx_rows").desc(), F.col("code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "code", "approx_rows")


def _uniform(col: str, seed: int):
    """A repeatable uniform value in [0, 1) from a hash of ``col`` and ``seed``."""
    h = F.xxhash64(F.col(col), F.lit(seed))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def stratified_place_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each place chosen independently with probability ``fraction`` (repeatable by seed), with
    every province stratum yielding at least one place.

    A stratum where chance chose nobody gets its place with the smallest
    draw; the per-stratum fallback is found with a map-side-combined
    aggregation, never by gathering a stratum into one task.
    """
    places = (latest_place_rows(place_feed(spark, tables_dir), ["address"])
              .select("placeId", province_of(F.col("address.postalcode")).alias("province"))
              .withColumn("u", _uniform("placeId", seed)))
    strata = places.groupBy(F.col("province").alias("stratum")).agg(
        F.count(F.when(F.col("u") < fraction, 1)).alias("chosen"),
        F.min_by("placeId", F.struct("u", "placeId")).alias("fallback"))
    # One row per province value (at most the range labels and NULL): a proven-small broadcast.
    j = places.join(F.broadcast(strata), F.col("province").eqNullSafe(F.col("stratum")))
    keep = (F.col("u") < fraction) | ((F.col("chosen") == 0) & (F.col("placeId") == F.col("fallback")))
    return j.where(keep).select("placeId", "province")
