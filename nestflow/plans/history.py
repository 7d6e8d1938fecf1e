"""Feed volume, current state and change history of places.

Per-place timelines are computed over *pull rows* — one row per place and
pull (brand and UTC date of ``pulled_at``), reduced by a map-side-combined
aggregation — so a window partition holds at most one row per daily pull of
a place, however often the feed re-sent it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions.dates import iso_date, iso_weekday, utc_date, utc_midnight, week_start
from nestflow.functions.postal import province_of, trim_ws
from nestflow.operators.latest import latest_place_rows, pull_rows
from nestflow.sources.schemas import RECORD_FIELDS
from nestflow.sources.tables import place_feed

#: Record fields whose change makes a new version (all but the id and the opening hours).
TRACKED = tuple(f for f in RECORD_FIELDS if f not in ("placeId", "placeSearchOpeningHours"))

_MICROS_PER_SECOND = 1_000_000


def latest_place_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record of every place (greatest ``pulled_at``, then ``ingested_at``)."""
    return latest_place_rows(place_feed(spark, tables_dir))


def dedupe_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows equal in every column but ``ingested_at`` collapse to one, keeping the earliest landing."""
    return without_repeats(place_feed(spark, tables_dir))


def _beside_repeats(feed: DataFrame) -> DataFrame:
    """``feed`` dealt so that copies of a record share a partition.

    Few rows are copies, so grouping where the rows are read would first hold nearly all of a
    file block's records, which compress well, in one task.
    """
    return feed.repartition("placeId", "brand", "pulled_at")


def without_repeats(feed: DataFrame) -> DataFrame:
    """``feed`` with one row, the earliest landed, for rows that differ in ``ingested_at`` alone."""
    keys = [c for c in feed.columns if c != "ingested_at"]
    return _beside_repeats(feed).groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at")).select(*feed.columns)


def daily_place_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand and pull day: rows, distinct places, active places, NULL ids, repeated rows.

    Three pre-aggregated steps (distinct records, places, days) replace
    several distinct aggregates, which Spark would otherwise run by
    expanding every row once per distinct column.
    """
    feed = place_feed(spark, tables_dir).withColumn("pull_date", utc_date("pulled_at"))
    record = [c for c in feed.columns if c != "ingested_at"]
    records = _beside_repeats(feed).groupBy(*record).agg(F.count(F.lit(1)).alias("copies"))
    per_place = (records.groupBy("brand", "pull_date", "placeId")
                 .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
                      F.bool_or(F.coalesce(F.col("isActive"), F.lit(False))).alias("active")))
    return (per_place.groupBy("brand", "pull_date")
            .agg(F.sum("rows").alias("rows"),
                 F.count("placeId").alias("places"),
                 F.count(F.when(F.col("active") & F.col("placeId").isNotNull(), F.lit(1))).alias("active_places"),
                 F.coalesce(F.sum(F.when(F.col("placeId").isNull(), F.col("rows"))), F.lit(0)).alias("null_ids"),
                 F.sum("records").alias("records"))
            .select("brand", "pull_date", F.col("rows").cast("bigint"), "places",
                    F.col("active_places").cast("bigint"), F.col("null_ids").cast("bigint"),
                    (F.col("rows") - F.col("records")).cast("bigint").alias("repeated_rows")))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand and pull day: all rows, rows landing over 24 h after their pull, and the largest delay."""
    feed = place_feed(spark, tables_dir)
    delay = F.unix_micros("ingested_at") - F.unix_micros("pulled_at")
    return (feed.groupBy("brand", utc_date("pulled_at").alias("pull_date"))
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count(F.when(delay > F.lit(24 * 3600 * _MICROS_PER_SECOND), F.lit(1))).alias("late_rows"),
                 F.max(delay).alias("_max")))\
        .select("brand", "pull_date", "total_rows", "late_rows",
                F.floor(F.col("_max") / F.lit(_MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"))


def heavy_hitter_places(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k places with most rows (ties: smaller id), their share of all rows and rows per pull day.

    The top k is taken with a bounded ``orderBy().limit()`` (per-partition
    top-k, then a merge of k rows per partition), never a global sort.
    """
    feed = place_feed(spark, tables_dir)
    total = feed.select(F.count(F.lit(1))).scalar()
    per_day = (feed.where(F.col("placeId").isNotNull())
               .groupBy("placeId", utc_date("pulled_at").alias("d")).agg(F.count(F.lit(1)).alias("n")))
    per_place = per_day.groupBy("placeId").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("days"))
    top = per_place.orderBy(F.col("rows").desc(), F.col("placeId").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("placeId").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "placeId",
                      F.col("rows").cast("bigint"),
                      (F.col("rows") / total).cast("double").alias("share"),
                      (F.col("rows") / F.col("days")).cast("double").alias("rows_per_pull"))


def _profile_fields(feed: DataFrame) -> list[tuple[str, Column]]:
    fields: list[tuple[str, Column]] = []
    for f in feed.schema.fields:
        if f.name not in RECORD_FIELDS:
            continue
        fields.append((f.name, F.col(f.name)))
        if f.name in ("ensign", "placeType", "geoCoordinates", "address"):
            for child in f.dataType.fields:
                fields.append((f"{f.name}.{child.name}", F.col(f.name).getField(child.name)))
    return fields


def field_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand and field (record columns and struct fields as ``parent.child``): NULL share.

    One pass over the feed computes every field's NULL count per brand; the
    result is then unpivoted to one row per field.
    """
    feed = place_feed(spark, tables_dir)
    fields = _profile_fields(feed)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(c.isNull(), F.lit(1))).alias(f"n{i}") for i, (_, c) in enumerate(fields)]
    wide = feed.groupBy("brand").agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"n{i}").alias("nulls"))
                                for i, (name, _) in enumerate(fields)]))
    return (wide.select("brand", "rows", pairs.alias("p"))
            .select("brand", F.col("p.field").alias("field"), "rows", F.col("p.nulls").alias("nulls"),
                    (F.col("p.nulls") / F.col("rows")).cast("double").alias("null_share")))


def _pull_calendar(feed: DataFrame) -> Column:
    """Every brand's sorted pull dates, as one map; it holds an entry per brand and day, however many rows there are."""
    days = feed.groupBy(F.coalesce("brand", F.lit("")).alias("brand")).agg(
        F.array_sort(F.collect_set(utc_date("pulled_at"))).alias("days"))
    return days.agg(F.map_from_entries(F.collect_list(F.struct("brand", "days")))).scalar()


def place_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting of each place, pulls present and brand pulls missed in between.

    A place that several brands list is described in the brand that listed it last.
    """
    feed = place_feed(spark, tables_dir)
    per_brand = (feed.where(F.col("placeId").isNotNull()).groupBy("placeId", "brand")
                 .agg(F.min("pulled_at").alias("first_seen"), F.max("pulled_at").alias("last_seen"),
                      F.size(F.collect_set(utc_date("pulled_at"))).alias("pulls_present")))
    life = F.struct("brand", "first_seen", "last_seen", "pulls_present")
    per_place = per_brand.groupBy("placeId").agg(F.max_by(life, F.struct("last_seen", "brand")).alias("life")).select("placeId", "life.*")
    days = F.element_at(_pull_calendar(feed), F.coalesce("brand", F.lit("")))
    pulls = F.array_position(days, utc_date("last_seen")) - F.array_position(days, utc_date("first_seen")) + 1
    return per_place.withColumn("pulls_missed", (pulls - F.col("pulls_present")).cast("int"))


def churn_by_province_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province and ISO week: places first seen (after their brand's first pull) and
    places last seen (before their brand's last pull)."""
    feed = place_feed(spark, tables_dir)
    life = place_lifetime(spark, tables_dir)
    span = feed.groupBy("brand").agg(utc_date(F.min("pulled_at")).alias("b_first"),
                                     utc_date(F.max("pulled_at")).alias("b_last"))
    prov = latest_place_rows(feed, ["address"]).select(
        "placeId", province_of(F.col("address.postalcode")).alias("province"))
    x = life.join(span, "brand").join(prov, "placeId")
    opened = x.where(utc_date("first_seen") > F.col("b_first")).select(
        "province", week_start(utc_date("first_seen")).alias("week"), F.lit(1).alias("o"), F.lit(0).alias("g"))
    gone = x.where(utc_date("last_seen") < F.col("b_last")).select(
        "province", week_start(utc_date("last_seen")).alias("week"), F.lit(0).alias("o"), F.lit(1).alias("g"))
    return (opened.unionByName(gone).groupBy("province", "week")
            .agg(F.sum("o").cast("bigint").alias("openings"), F.sum("g").cast("bigint").alias("disappearances")))


def _ordered(cols=("pulled_at",)):
    return Window.partitionBy("placeId").orderBy(*cols)


def status_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of cleaned status or active flag between a place's consecutive pulls."""
    rows = pull_rows(place_feed(spark, tables_dir), ["sourceStatus", "isActive"]).select(
        "placeId", "brand", "pulled_at", F.upper(trim_ws("sourceStatus")).alias("status"), "isActive")
    w = _ordered()
    prev = rows.select("*", F.lag("status").over(w).alias("from_status"),
                       F.lag("isActive").over(w).alias("from_active"),
                       F.row_number().over(w).alias("_n"))
    changed = (F.col("_n") > 1) & ~(F.col("status").eqNullSafe(F.col("from_status"))
                                    & F.col("isActive").eqNullSafe(F.col("from_active")))
    return prev.where(changed).select(
        "placeId", "brand", F.col("pulled_at").alias("changed_at"), "from_status",
        F.col("status").alias("to_status"), "from_active", F.col("isActive").alias("to_active"))


def opening_hours_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and weekday, each pull whose hours for its own date differ from the previous such pull.

    Where several brands list a place on one day, the last pull of that day counts.
    """
    rows = pull_rows(place_feed(spark, tables_dir), ["placeSearchOpeningHours"])
    today = F.try_element_at(
        F.filter("placeSearchOpeningHours", lambda e: iso_date(e.getField("date")) == F.col("pull_date")), F.lit(1))
    days = (rows.select("placeId", "brand", "pull_date", "pulled_at", today.alias("e"))
            .where(F.col("e").isNotNull())
            .select("placeId", "brand", "pull_date", "pulled_at", iso_weekday("pull_date").alias("weekday"),
                    F.col("e.opens").alias("opens"), F.col("e.closes").alias("closes")))
    w = Window.partitionBy("placeId", "weekday").orderBy("pull_date", "pulled_at", "brand")
    days = days.withColumn("next_date", F.lead("pull_date").over(w)).where("next_date IS NULL OR next_date > pull_date")
    prev = days.select("*", F.lag("opens").over(w).alias("old_opens"), F.lag("closes").over(w).alias("old_closes"),
                       F.row_number().over(w).alias("_n"))
    changed = (F.col("_n") > 1) & ~(F.col("opens").eqNullSafe(F.col("old_opens"))
                                    & F.col("closes").eqNullSafe(F.col("old_closes")))
    return prev.where(changed).select("placeId", "weekday", F.col("pull_date").alias("changed_on"),
                                      "old_opens", "old_closes", F.col("opens").alias("new_opens"),
                                      F.col("closes").alias("new_closes"))


def place_snapshot_diff(spark: SparkSession, tables_dir: str, d1: dt.date | None = None,
                        d2: dt.date | None = None) -> DataFrame:
    """Places added, removed or changed between two pull days of each brand, naming changed fields.

    The default days, the two latest pull dates, are scalar subqueries, so
    the job stays one lazy plan.  The scan skips what was pulled before the first day.
    """
    feed = place_feed(spark, tables_dir)

    def start(day: dt.date | None, pulls: DataFrame) -> Column:
        """Midnight of ``day``, by default of the last day of ``pulls``."""
        if day is not None:
            return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
        return pulls.select(utc_midnight(F.max(utc_date("pulled_at")))).scalar()

    start2 = start(d2, feed)
    start1 = start(d1, feed.where(F.col("pulled_at") < start2))
    day1, day2 = utc_date(start1), utc_date(start2)
    both = (F.col("pulled_at") >= start1) & utc_date("pulled_at").isin(day1, day2)
    rows = pull_rows(feed.where(both), TRACKED)
    tracked = [F.col(c) for c in TRACKED]
    a = rows.where(F.col("pull_date") == day1).select("brand", "placeId", F.struct(*tracked).alias("a"))
    b = rows.where(F.col("pull_date") == day2).select("brand", "placeId", F.struct(*tracked).alias("b"))
    j = a.join(b, ["brand", "placeId"], "full_outer")
    diff = F.array_compact(F.array(*[
        F.when(~F.col("a").getField(c).eqNullSafe(F.col("b").getField(c)), F.lit(c)) for c in TRACKED]))
    change = (F.when(F.col("a").isNull(), F.lit("added"))
              .when(F.col("b").isNull(), F.lit("removed"))
              .when(F.size(diff) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (j.select("brand", "placeId", change.alias("change"),
                     F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), diff).otherwise(empty)
                     .alias("changed_fields"))
            .where(F.col("change").isNotNull()))


def place_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing history: one version per run of consecutive pulls with equal tracked fields."""
    rows = pull_rows(place_feed(spark, tables_dir), TRACKED).select(
        "placeId", "pulled_at", "pull_date", F.struct(*[F.col(c) for c in TRACKED]).alias("t"))
    w = Window.partitionBy("placeId").orderBy("pulled_at", "pull_date")
    flagged = rows.select("*", F.when(F.lag("t").over(w).eqNullSafe(F.col("t")), 0).otherwise(1).alias("new"))
    versioned = flagged.select("*", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))
                               .cast("int").alias("version"))
    per_version = versioned.groupBy("placeId", "version").agg(
        F.min("pulled_at").alias("valid_from"), F.min_by("t", "pulled_at").alias("t"))
    wv = Window.partitionBy("placeId").orderBy("version")
    nxt = F.lead("valid_from").over(wv)
    return per_version.select(
        "placeId", "version", "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
        *[F.col("t").getField(c).alias(c) for c in TRACKED])


def feed_volume_anomalies(spark: SparkSession, tables_dir: str, window_pulls: int = 7,
                          tolerance: float = 0.3) -> DataFrame:
    """Per brand and pull day: rows and distinct places against the brand's average over its
    previous ``window_pulls`` pull days, flagged when either departs by more than ``tolerance``.

    An alert for broken or partial feeds.  The window runs over one row per
    brand and day (a small table), after map-side-combined counts.
    """
    feed = place_feed(spark, tables_dir).withColumn("pull_date", utc_date("pulled_at"))
    per_place = feed.groupBy("brand", "pull_date", "placeId").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_place.groupBy("brand", "pull_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("placeId").alias("places"))
    w = Window.partitionBy("brand").orderBy("pull_date").rowsBetween(-window_pulls, -1)
    out = per_day.select("*", F.avg("rows").over(w).alias("trailing_rows"),
                         F.avg("places").over(w).alias("trailing_places"))
    rows_ratio = F.col("rows") / F.col("trailing_rows")
    places_ratio = F.col("places") / F.col("trailing_places")
    off = (F.abs(rows_ratio - 1) > tolerance) | (F.abs(places_ratio - 1) > tolerance)
    return out.select("brand", "pull_date", "rows", "places", "trailing_rows", "trailing_places",
                      rows_ratio.alias("rows_ratio"), places_ratio.alias("places_ratio"),
                      F.coalesce(off, F.lit(False)).alias("anomaly"))
