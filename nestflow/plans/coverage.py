"""Coverage of brands, services, partners, opening hours and closures over the latest state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions.dates import hhmm_minutes, iso_date, iso_weekday, utc_date
from nestflow.functions.postal import province_of, trim_ws
from nestflow.functions.text import clean_label
from nestflow.operators.latest import latest_by_key, latest_place_rows
from nestflow.sources.tables import place_feed


def _latest_with_province(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    rows = latest_place_rows(place_feed(spark, tables_dir), ["address", *columns])
    return rows.withColumn("province", province_of(F.col("address.postalcode")))


def brand_coverage_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active places per province and brand, and the brand's share of the province."""
    rows = _latest_with_province(spark, tables_dir, ["brand", "isActive"]).where(F.col("isActive") == F.lit(True))
    counts = rows.groupBy("province", "brand").agg(F.count(F.lit(1)).alias("active_places"))
    total = F.sum("active_places").over(Window.partitionBy("province"))
    return counts.select("province", "brand", "active_places",
                         (F.col("active_places") / total).cast("double").alias("share"))


def postal_code_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k trimmed postal codes with most active places (ties by code)."""
    rows = latest_place_rows(place_feed(spark, tables_dir), ["address", "isActive"]).where(
        F.col("isActive") == F.lit(True))
    code = trim_ws(F.col("address.postalcode"))
    counts = (rows.select(code.alias("code")).where(F.length("code") > 0)
              .groupBy("code").agg(F.count(F.lit(1)).alias("places")))
    top = counts.orderBy(F.col("places").desc(), F.col("code").asc()).limit(k)
    w = Window.orderBy(F.col("places").desc(), F.col("code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "code", "places")


def _partner_set(col: str = "sellingPartners") -> Column:
    return F.array_distinct(F.filter(col, lambda p: p.isNotNull() & (F.length(p) > 0)))


def selling_partner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places per brand listing each selling partner in their latest record."""
    rows = latest_place_rows(place_feed(spark, tables_dir), ["brand", "sellingPartners"])
    return (rows.select("brand", F.explode(_partner_set()).alias("partner"))
            .groupBy("brand", "partner").agg(F.count(F.lit(1)).alias("places")))


def partner_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places listing each unordered pair of selling partners together (``partner_a < partner_b``).

    Pairs are formed inside one place's own partner list, which is short; no
    pairs are formed across places.
    """
    rows = latest_place_rows(place_feed(spark, tables_dir), ["sellingPartners"]).select(
        F.array_sort(_partner_set()).alias("s"))
    n = F.size("s")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.sequence(i + 1, n - 1),
                              lambda j: F.struct(F.col("s")[i].alias("partner_a"), F.col("s")[j].alias("partner_b")))))
    return (rows.where(n >= 2).select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.partner_a").alias("partner_a"), F.col("p.partner_b").alias("partner_b"))
            .agg(F.count(F.lit(1)).alias("places")))


def service_mix_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places per province offering each cleaned handover service, and their share of the province."""
    rows = _latest_with_province(spark, tables_dir, ["handoverServices"])
    services = F.array_distinct(F.filter(F.transform("handoverServices", clean_label), lambda s: s.isNotNull()))
    per_place = rows.select("province", "placeId", services.alias("s"))
    totals = per_place.groupBy("province").agg(F.count(F.lit(1)).alias("_total"))
    counts = (per_place.select("province", F.explode("s").alias("service"))
              .groupBy("province", "service").agg(F.count(F.lit(1)).alias("places")))
    return (counts.join(totals, counts["province"].eqNullSafe(totals["province"]))
            .select(counts["province"], "service", "places",
                    (F.col("places") / F.col("_total")).cast("double").alias("share")))


def weekly_opening_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open days and announced opening minutes over the first seven entries of each latest record."""
    rows = latest_place_rows(place_feed(spark, tables_dir), ["brand", "placeSearchOpeningHours"])
    week = F.slice(F.coalesce(F.col("placeSearchOpeningHours"), F.array()), 1, 7)
    open_days = F.size(F.filter(week, lambda e: e.getField("isOpenForTheDay") == F.lit(True)))

    def minutes(e):
        o, c = e.getField("opens"), e.getField("closes")
        return F.when(o.isNotNull() & c.isNotNull() & (c > o), hhmm_minutes(c) - hhmm_minutes(o)).otherwise(0.0)

    total = F.aggregate(week, F.lit(0.0), lambda acc, e: acc + minutes(e))
    has = F.coalesce(F.size("placeSearchOpeningHours") > 0, F.lit(False))
    return rows.select("placeId", "brand", has.alias("has_hours"),
                       F.when(has, open_days).otherwise(0).cast("int").alias("open_days"),
                       F.when(has, total).otherwise(0).cast("bigint").alias("open_minutes"))


def open_places_at_time(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                        hhmm: int = 1200) -> DataFrame:
    """Places listing hours for ``day`` and those open at clock time ``hhmm``, per province and brand.

    Each place is judged by its latest row listing that day.  ``day``
    defaults to the latest pull date in the feed.
    """
    feed = place_feed(spark, tables_dir).where(F.col("placeId").isNotNull())
    d = F.lit(day) if day is not None else feed.select(F.max(utc_date("pulled_at"))).scalar()
    entry = F.try_element_at(
        F.filter("placeSearchOpeningHours", lambda e: iso_date(e.getField("date")) == F.col("_day")), F.lit(1))
    listed = (feed.withColumn("_day", d).withColumn("_e", entry)
              .select("placeId", "brand", "address", "_e", "pulled_at", "ingested_at")
              .where(F.col("_e").isNotNull()))
    rows = latest_by_key(listed, ["placeId"], ["pulled_at", "ingested_at"])
    o, c = F.col("_e.opens"), F.col("_e.closes")
    is_open = ((F.col("_e.isOpenForTheDay") == F.lit(True)) & o.isNotNull() & c.isNotNull()
               & (o <= F.lit(hhmm)) & (F.lit(hhmm) < c))
    return (rows.select(province_of(F.col("address.postalcode")).alias("province"), "brand",
                        F.coalesce(is_open, F.lit(False)).alias("open"))
            .groupBy("province", "brand")
            .agg(F.count(F.lit(1)).alias("places_listed"), F.count(F.when(F.col("open"), 1)).alias("places_open")))


def _announced_closures(feed: DataFrame) -> DataFrame:
    """Valid closures per listing row: ``placeId, brand, pulled_at, c_from, c_till`` as dates."""
    c = (feed.where(F.col("placeId").isNotNull())
         .select("placeId", "brand", "pulled_at", F.explode("temporaryClosures").alias("c")))
    c = c.select("placeId", "brand", "pulled_at",
                 iso_date(F.col("c.from")).alias("c_from"), iso_date(F.col("c.till")).alias("c_till"))
    return c.where(F.col("c_from").isNotNull() & F.col("c_till").isNotNull() & (F.col("c_from") <= F.col("c_till")))


def merged_closures(feed: DataFrame) -> DataFrame:
    """``placeId, closed_from, closed_till, n_announcements``: announced closures merged per place.

    Distinct announcements are reduced first (a closure is re-listed in every
    pull); the per-place window then only sees distinct intervals.
    """
    distinct = _announced_closures(feed).select("placeId", "c_from", "c_till").distinct()
    w = Window.partitionBy("placeId").orderBy("c_from", "c_till")
    prev_end = F.max("c_till").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = distinct.select("*", F.when(prev_end.isNull() | (F.col("c_from") > F.date_add(prev_end, 1)), 1)
                             .otherwise(0).alias("_start"))
    grouped = starts.select("*", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_g"))
    return grouped.groupBy("placeId", "_g").agg(
        F.min("c_from").alias("closed_from"), F.max("c_till").alias("closed_till"),
        F.count(F.lit(1)).alias("n_announcements")).drop("_g")


def opening_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and day the opening hours last announced for it, overruled by temporary closures.

    ``state`` is ``temporarily_closed`` where the same announcement lists a closure over that
    day, else ``open``, ``closed`` or ``unknown``; only open days have times.  A later pull
    replaces an earlier one, whenever it landed.
    """
    feed = place_feed(spark, tables_dir).where(F.col("placeId").isNotNull())
    # Grouping sorts the entries of a task, and a file block, which compresses well, can hold very many.
    # Rebalanced partitions have a limited size, also for a hot place, since the grouping needs another
    # shuffle after this one.  A place's pulls, which list the same days, mostly meet there.
    dealt = (feed.select("placeId", "brand", "pulled_at", "ingested_at", "temporaryClosures", "placeSearchOpeningHours")
             .hint("rebalance", "placeId", "brand"))
    listed = dealt.select("placeId", "brand", "pulled_at", "ingested_at", "temporaryClosures",
                          F.posexplode("placeSearchOpeningHours").alias("at", "entry"))
    listed = listed.withColumn("day", iso_date("entry.date")).where(F.col("day").isNotNull())
    closed = F.exists("temporaryClosures", lambda c: F.col("day").between(iso_date(c["from"]), iso_date(c["till"])))
    is_open = F.col("entry.isOpenForTheDay")
    state = (F.when(closed, "temporarily_closed").when(is_open, "open").when(~is_open, "closed").otherwise("unknown"))
    entry = F.struct("pulled_at", "ingested_at", (-F.col("at")).alias("first"), "brand", state.alias("state"), "entry.opens", "entry.closes")
    latest = listed.select("placeId", "day", entry.alias("e")).groupBy("placeId", "day").agg(F.max("e").alias("e"))

    def when_open(column: str) -> Column:
        return F.when(F.col("e.state") == "open", F.col(f"e.{column}")).alias(column)

    return latest.select("placeId", "day", "e.brand", "e.state", when_open("opens"), when_open("closes"))


def closure_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place, all announced temporary closures merged into disjoint date intervals."""
    return merged_closures(place_feed(spark, tables_dir))


def closures_by_province_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province and day, the places under an announced closure (province of the latest row)."""
    feed = place_feed(spark, tables_dir)
    merged = merged_closures(feed)
    prov = latest_place_rows(feed, ["address"]).select(
        "placeId", province_of(F.col("address.postalcode")).alias("province"))
    days = merged.select("placeId", F.explode(F.sequence("closed_from", "closed_till")).alias("day"))
    return (days.join(prov, "placeId").groupBy("province", "day")
            .agg(F.count(F.lit(1)).alias("closed_places")))


def closure_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between the first pull listing a closure and the closure's start, per announcement."""
    c = _announced_closures(place_feed(spark, tables_dir))
    first = (c.groupBy("placeId", "c_from", "c_till")
             .agg(F.min(F.struct("pulled_at", "brand")).alias("m")))
    listed = utc_date(F.col("m.pulled_at"))
    return first.select(F.col("m.brand").alias("brand"), "placeId", F.col("c_from").alias("closed_from"),
                        F.col("c_till").alias("closed_till"), listed.alias("first_listed"),
                        F.datediff("c_from", listed).cast("int").alias("lead_days"))


def opening_hours_by_province(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Typical opening and closing times per province, ISO weekday and place type, from the
    hours each place announces in its latest record.

    Entries count when open for the day with both times set and a valid date;
    times are minutes after midnight.  ``median_opens``/``median_closes`` are
    ``percentile_approx`` medians (exact below ``accuracy`` values per group).
    """
    rows = _latest_with_province(spark, tables_dir, ["placeType", "placeSearchOpeningHours"])
    e = rows.select("placeId", "province", F.col("placeType.longName").alias("place_type"),
                    F.explode("placeSearchOpeningHours").alias("e"))
    day = iso_date(F.col("e.date"))
    ok = (F.col("e.isOpenForTheDay") == F.lit(True)) & day.isNotNull() & F.col("e.opens").isNotNull() \
        & F.col("e.closes").isNotNull()
    vals = e.where(ok).select("placeId", "province", "place_type", iso_weekday(day).alias("weekday"),
                              hhmm_minutes(F.col("e.opens")).alias("o"), hhmm_minutes(F.col("e.closes")).alias("c"))
    return vals.groupBy("province", "weekday", "place_type").agg(
        F.count_distinct("placeId").alias("places"), F.count(F.lit(1)).alias("entries"),
        F.percentile_approx("o", 0.5, accuracy).cast("double").alias("median_opens"),
        F.percentile_approx("c", 0.5, accuracy).cast("double").alias("median_closes"))
