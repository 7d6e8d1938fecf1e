"""Learned scores: held-out quality of the delivery model and shape of the closure forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from nestflow.plans import models


def test_delivery_model_held_out_auc(spark, sf01):
    # The largest test tables hold out the most places (a few hundred); smaller ones are too noisy.
    out = models.delivery_service_model(spark, sf01).cache()
    assert out.columns == ["placeId", "label", "probability"]
    assert out.where("placeId % 5 != 0 or probability < 0 or probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(
        out.withColumn("y", F.col("label").cast("double")))
    assert auc >= 0.70


def test_status_forecast_scores_open_places_of_the_latest_pull(spark, sf001):
    out = models.place_status_forecast(spark, sf001).cache()
    feed = spark.read.parquet(sf001 + "/place_feed.parquet").where("placeId is not null").withColumn("d", F.to_date("pulled_at"))
    latest = feed.join(feed.groupBy("brand").agg(F.max("d").alias("d")), ["brand", "d"])
    closed = latest.where("upper(trim(sourceStatus)) != 'OPEN'").select("placeId")
    assert out.count() == latest.select("placeId").distinct().join(closed, "placeId", "left_anti").count() > 0
    assert out.where("probability < 0 or probability > 1").count() == 0


def test_outcomes_of_places(spark):
    """Histories made up for the test: one letter per day, O open, C closed, - not in the feed."""
    histories = {1: "O" * 20, 2: "OOOOOO" + "-" * 14, 3: "OOO--" + "O" * 15, 4: "OOOOOOOC" + "O" * 12}
    start = dt.date(2024, 1, 1)
    rows = [(place, "clp", start + dt.timedelta(k), {"O": "OPEN", "C": "CLOSED"}[s])
            for place, days in histories.items() for k, s in enumerate(days) if s != "-"]
    out = models.with_outcome(spark.createDataFrame(rows, "placeId int, brand string, pull_date date, status string"), 3)
    leaves = {(r.placeId, (r.pull_date - start).days) for r in out.where("leaves").collect()}
    assert leaves == {(2, 3), (2, 4), (2, 5), (4, 4), (4, 5), (4, 6)}
    assert {r.to_end for r in out.where("placeId = 1").collect()} == set(range(20))


def test_delivery_scores_come_from_features_written_once(spark, sf0001):
    scored = models.delivery_service_model(spark, sf0001)
    assert not any("place_feed" in file for file in scored.inputFiles())
