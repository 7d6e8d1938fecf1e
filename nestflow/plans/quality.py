"""Feed quality checks over the latest state of each place and over raw entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.dates import iso_date, utc_date
from nestflow.functions.geo import coordinate_issue
from nestflow.functions.postal import trim_ws
from nestflow.operators.latest import latest_place_rows
from nestflow.operators.nested import explode_with_position
from nestflow.sources.tables import place_feed


def latest(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return latest_place_rows(place_feed(spark, tables_dir), columns)


def coordinate_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places whose latest coordinates are missing, zero, swapped or outside the service area."""
    rows = latest(spark, tables_dir, ["brand", "geoCoordinates"]).select(
        "placeId", "brand", F.col("geoCoordinates.latitude").alias("latitude"),
        F.col("geoCoordinates.longitude").alias("longitude"), coordinate_issue(F.col("geoCoordinates")).alias("issue"))
    return rows.where(F.col("issue").isNotNull())


def _url_issue(url, place_id=None):
    u = F.col(url)
    issue = (F.when(u.isNull() | (F.length(trim_ws(u)) == 0), F.lit("missing"))
             .when(~F.lower(u).startswith("https://"), F.lit("not_https"))
             .when(u.rlike(r"\s"), F.lit("has_space")))
    if place_id is not None:
        issue = issue.when(~u.endswith(F.concat(F.lit("/"), F.col(place_id).cast("string"))), F.lit("wrong_place"))
    return issue


def url_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information and route links of the latest records that are missing, insecure,
    contain blanks or (information link) do not end with the place id."""
    rows = latest(spark, tables_dir, ["moreInfoUrl", "routeUrl"]).select(
        "placeId", _url_issue("moreInfoUrl", "placeId").alias("moreInfoUrl"), _url_issue("routeUrl").alias("routeUrl"))
    long = rows.unpivot("placeId", ["moreInfoUrl", "routeUrl"], "url_field", "issue")
    return long.where(F.col("issue").isNotNull())


def postal_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest records whose postal code is missing, malformed for Belgium, or Belgian-looking
    while the country is not Belgium."""
    rows = latest(spark, tables_dir, ["address"])
    cc = F.upper(trim_ws(F.col("address.countryCode")))
    code = trim_ws(F.col("address.postalcode"))
    four = code.rlike(r"^[1-9][0-9]{3}$")
    is_be = F.coalesce(cc == F.lit("BE"), F.lit(False))
    issue = (F.when(code.isNull() | (F.length(code) == 0), F.lit("missing_code"))
             .when(is_be & ~four, F.lit("bad_belgian_code"))
             .when(~is_be & four, F.lit("foreign_code_in_be_range")))
    return (rows.select("placeId", F.col("address.postalcode").alias("postalcode"),
                        F.col("address.countryCode").alias("countryCode"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def opening_hours_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening-hours entries breaking a consistency rule, with the first rule broken.

    Exact repeated input rows yield the same findings, which are reported once.
    """
    feed = place_feed(spark, tables_dir).where(F.col("placeId").isNotNull()).select(
        "placeId", "brand", "pulled_at", "placeSearchOpeningHours")
    e = explode_with_position(feed, "placeSearchOpeningHours", "pos", "e").where(F.col("e").isNotNull())
    opens, closes = F.col("e.opens"), F.col("e.closes")
    day = iso_date(F.col("e.date"))

    def bad_clock(v):
        return v.isNotNull() & ((v < 0) | (v > 2400) | ((v % 100) >= 60))

    either = opens.isNotNull() | closes.isNotNull()
    rule = (F.when(day.isNull(), F.lit("bad_date"))
            .when(bad_clock(opens) | bad_clock(closes), F.lit("out_of_range"))
            .when(opens.isNotNull() & closes.isNotNull() & (closes <= opens), F.lit("closes_before_opens"))
            .when((F.col("e.isOpenForTheDay") == F.lit(True)) & (opens.isNull() | closes.isNull()),
                  F.lit("open_without_hours"))
            .when((F.col("e.isOpenForTheDay") == F.lit(False)) & either, F.lit("closed_with_hours"))
            .when(~F.col("e.isToday").eqNullSafe(day == utc_date("pulled_at")), F.lit("today_mismatch")))
    return (e.select("placeId", "brand", "pulled_at", F.col("pos").cast("int").alias("pos"), rule.alias("rule"))
            .where(F.col("rule").isNotNull()).distinct())
