"""Learned scores over the place history: home-delivery propensity and closure risk.

Features are built with DataFrame aggregations over the whole feed (one row
per place), then fitted with Spark ML, which trains distributed over the
partitions; nothing is collected to the driver but the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions.dates import hhmm_minutes, utc_date
from nestflow.functions.geo import coordinate_issue
from nestflow.functions.postal import province_of
from nestflow.functions.text import clean_label
from nestflow.operators.latest import latest_place_rows, pull_rows
from nestflow.runtime import cut_lineage
from nestflow.sources.tables import place_feed

HELD_OUT_MOD = 5


def _hours(col: str = "placeSearchOpeningHours"):
    week = F.slice(F.coalesce(F.col(col), F.array()), 1, 7)
    opened = F.filter(week, lambda e: (e.getField("isOpenForTheDay") == F.lit(True))
                      & e.getField("opens").isNotNull() & e.getField("closes").isNotNull())
    mins = F.transform(opened, lambda e: hhmm_minutes(e.getField("closes")) - hhmm_minutes(e.getField("opens")))
    return (F.size(opened).cast("double"), F.aggregate(mins, F.lit(0.0), lambda a, x: a + x),
            F.array_max(F.transform(opened, lambda e: e.getField("closes"))),
            F.array_min(F.transform(opened, lambda e: e.getField("opens"))))


def place_features(feed: DataFrame) -> DataFrame:
    """One row per place: attributes of its latest row and summaries of its history
    (no handover services are used)."""
    latest = latest_place_rows(feed)
    days, minutes, last_close, first_open = _hours()
    geo_ok = coordinate_issue(F.col("geoCoordinates")).isNull()
    lat = F.when(geo_ok, F.col("geoCoordinates.latitude").cast("double")).otherwise(F.lit(0.0))
    lon = F.when(geo_ok, F.col("geoCoordinates.longitude").cast("double")).otherwise(F.lit(0.0))
    now = latest.select(
        "placeId", "brand",
        F.coalesce(F.col("placeType.id").cast("string"), F.lit("none")).alias("place_type"),
        F.coalesce(F.col("ensign.id").cast("string"), F.lit("none")).alias("ensign"),
        F.coalesce(clean_label("sourceStatus"), F.lit("none")).alias("status"),
        F.coalesce(province_of(F.col("address.postalcode")), F.lit("none")).alias("province"),
        F.coalesce(F.array_distinct(F.filter("sellingPartners", lambda p: p.isNotNull())),
                   F.array().cast("array<string>")).alias("partners"),
        F.coalesce(F.size("sellingPartners"), F.lit(-1)).cast("double").alias("n_partners"),
        F.coalesce(F.col("isActive").cast("double"), F.lit(-1.0)).alias("active"),
        days.alias("open_days"), minutes.alias("open_minutes"),
        F.coalesce(last_close, F.lit(-1.0)).alias("last_close"), F.coalesce(first_open, F.lit(-1.0)).alias("first_open"),
        lat.alias("lat"), lon.alias("lon"),
        F.coalesce(F.size("temporaryClosures"), F.lit(-1)).cast("double").alias("n_closures"),
        F.length("commercialName").cast("double").alias("name_len"))
    history = (feed.where(F.col("placeId").isNotNull())
               .groupBy("placeId").agg(F.count(F.lit(1)).cast("double").alias("rows"),
                                       F.count_distinct(utc_date("pulled_at")).cast("double").alias("pulls"),
                                       F.count_distinct("sourceStatus").cast("double").alias("statuses")))
    joined = now.join(history, "placeId")
    # Missing values become -1, so every numeric feature is a finite number.
    return joined.select(*[F.coalesce(F.nanvl(F.col(c), F.lit(-1.0)), F.lit(-1.0)).alias(c) if c in NUMERIC
                           else F.col(c) for c in joined.columns])


CATEGORICAL = ("brand", "place_type", "ensign", "status", "province")
NUMERIC = ("n_partners", "active", "open_days", "open_minutes", "last_close", "first_open", "lat", "lon",
           "n_closures", "name_len", "rows", "pulls", "statuses")


def _pipeline(label: str) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                            outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    partners = CountVectorizer(inputCol="partners", outputCol="partners_v", binary=True, minDF=1.0)
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["partners_v", *NUMERIC],
                                outputCol="features", handleInvalid="keep")
    # Logistic regression (features standardised internally) held out better than tree ensembles here.
    lr = LogisticRegression(labelCol=label, featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, partners, assembler, lr])


def score(fitted: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline ending in logistic regression, adding ``probability`` (a double).

    The feature stages transform as usual; the final linear model is applied
    as a column expression over its coefficients, so the scoring plan holds
    plain built-ins and never the fitted model object (whose training
    summary references the session).
    """
    *prep, lr = fitted.stages
    feats = PipelineModel(prep).transform(df)
    weights = F.array(*[F.lit(float(x)) for x in lr.coefficients.toArray()])
    margin = F.aggregate(F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w),
                         F.lit(float(lr.intercept)), lambda acc, v: acc + v)
    return feats.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def delivery_service_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a place offers home delivery, for held-out places (id mod 5 = 0),
    learned from the other places' attributes and history."""
    feed = place_feed(spark, tables_dir)
    latest = latest_place_rows(feed).where(F.col("handoverServices").isNotNull())
    labels = latest.select("placeId", F.exists("handoverServices", lambda s: F.coalesce(clean_label(s) == "DELIVERY", F.lit(False)))
                           .alias("label"))
    # Written once: every stage of the fit reads the places again.
    data = cut_lineage(place_features(feed).join(labels, "placeId").withColumn("y", F.col("label").cast("double")), "place-features")
    train = data.where(F.pmod("placeId", F.lit(HELD_OUT_MOD)) != 0)
    test = data.where(F.pmod("placeId", F.lit(HELD_OUT_MOD)) == 0)
    scored = score(_pipeline("y").fit(train), test)
    return scored.select("placeId", "label", "probability")


def with_outcome(rows: DataFrame, horizon_days: int) -> DataFrame:
    """Add what became of a place after each of its pulls ``(placeId, brand, pull_date, status)``.

    * ``to_end``: days from the pull to its brand's last one.
    * ``leaves``: within ``horizon_days`` the place reported a status other than OPEN, or was
      seen for the last time although its brand's pulls went on.  A gap is no departure.
    """
    last = rows.groupBy("brand").agg(F.max("pull_date").alias("brand_last"))
    history = Window.partitionBy("placeId", "brand").orderBy("pull_date")
    ahead = history.rowsBetween(1, Window.unboundedFollowing)
    closed_on = F.min(F.when(F.col("status") != "OPEN", F.col("pull_date"))).over(ahead)
    last_seen = F.max("pull_date").over(Window.partitionBy("placeId", "brand"))
    closes = F.coalesce(F.datediff(closed_on, "pull_date") <= horizon_days, F.lit(False))
    seen = rows.withColumns({"closes": closes, "last_seen": last_seen}).join(last, rows["brand"].eqNullSafe(last["brand"])).drop(last["brand"])
    gone = (F.col("last_seen") < F.col("brand_last")) & (F.datediff("last_seen", "pull_date") < horizon_days)
    return (seen.withColumns({"to_end": F.datediff("brand_last", "pull_date"), "leaves": F.col("closes") | gone})
            .drop("closes", "last_seen", "brand_last"))


def place_status_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Risk that each open place closes or leaves its brand's feed within ``horizon_days``.

    Places are scored as of their brand's latest pull, if they are in it and open.  The model
    learns from earlier pulls of open places, described by their history up to that day.  They
    lie two horizons back or more, so that a departure has lasted for a horizon at least.
    """
    rows = pull_rows(place_feed(spark, tables_dir), ["sourceStatus", "isActive", "temporaryClosures", "placeType"]).select(
        "placeId", "brand", "pull_date", F.coalesce(F.upper(F.trim("sourceStatus")), F.lit("OPEN")).alias("status"),
        F.coalesce(F.col("isActive").cast("double"), F.lit(-1.0)).alias("active"),
        F.coalesce(F.size("temporaryClosures"), F.lit(-1)).cast("double").alias("n_closures"),
        F.coalesce(F.col("placeType.id").cast("string"), F.lit("none")).alias("place_type"))
    w = Window.partitionBy("placeId", "brand").orderBy("pull_date")
    feats = with_outcome(rows, horizon_days).select(
        "*", F.row_number().over(w).cast("double").alias("age_pulls"),
        F.datediff("pull_date", F.first("pull_date").over(w)).cast("double").alias("age_days"),
        F.coalesce(F.datediff("pull_date", F.lag("pull_date").over(w)), F.lit(0)).cast("double").alias("gap"),
        F.sum(F.when(F.col("status") != "OPEN", 1).otherwise(0)).over(w).cast("double").alias("not_open_so_far"))
    feats = feats.where("status = 'OPEN'").withColumn("y", F.col("leaves").cast("double"))

    labels = ["brand", "place_type"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in labels]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in labels], outputCols=[f"{c}_v" for c in labels], handleInvalid="keep")
    numeric = ["age_pulls", "age_days", "gap", "not_open_so_far", "active", "n_closures"]
    assembler = VectorAssembler(inputCols=[*(f"{c}_v" for c in labels), *numeric], outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol="y", featuresCol="features", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(feats.where(F.col("to_end") >= 2 * horizon_days))
    scored = score(model, feats.where("to_end = 0"))
    return scored.select("placeId", "brand", F.col("pull_date").alias("as_of"), "probability",
                         (F.col("probability") >= 0.5).alias("at_risk"))
