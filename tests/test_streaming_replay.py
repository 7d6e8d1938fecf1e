"""Replaying a micro-batch (as after a failure before its commit) changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from nestflow.operators.latest import latest_place_rows
from nestflow.runtime import new_work_dir
from nestflow.streaming import counts, state


def test_state_merge_is_idempotent_and_order_safe(spark, sf0001):
    feed = spark.read.parquet(sf0001 + "/place_feed.parquet").where("placeId is not null")
    table = new_work_dir(spark, "replay-state")
    cut = feed.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    late_first = feed.where(F.unix_micros("ingested_at") > cut)
    early = feed.where(F.unix_micros("ingested_at") <= cut)
    for batch in (late_first, early, early, late_first):  # out of order and replayed
        state.merge_into_state(spark, batch, table, buckets=8)
    got = state.read_state(spark, table)
    key = ["placeId", "pulled_at", "ingested_at"]
    expected = latest_place_rows(feed)
    assert got.count() == expected.count()
    assert got.select(key).exceptAll(expected.select(key)).count() == 0


def test_state_merge_leaves_only_the_table(spark, sf0001):
    feed = spark.read.parquet(sf0001 + "/place_feed.parquet")
    table = new_work_dir(spark, "lean-state")
    folder = os.path.dirname(table)
    before = set(os.listdir(folder))
    state.merge_into_state(spark, feed, table)
    state.merge_into_state(spark, feed, table)
    assert set(os.listdir(folder)) == before
    assert state.read_state(spark, table).count() == latest_place_rows(feed).count()


def test_daily_counts_batch_replay_adds_nothing(spark, sf0001):
    feed = spark.read.parquet(sf0001 + "/place_feed.parquet")
    out = new_work_dir(spark, "replay-counts")
    counts.apply_batch(spark, feed, 0, out)
    counts.apply_batch(spark, feed, 0, out)
    counts.close_all(spark, out)
    daily = counts.read_daily(spark, out)
    assert daily.count() == daily.select("brand", "pull_date").distinct().count()
    total = daily.agg(F.sum("rows")).first()[0]
    late = spark.read.parquet(out + "/late").count()
    assert total + late == feed.count()


def test_place_seen_in_two_batches_counts_once(spark):
    # Made-up rows: place 1 lands in both batches of its pull day.
    rows = spark.sql("""SELECT 'clp' AS brand, placeId, timestamp'2026-08-24 05:00:00' AS pulled_at, timestamp'2026-08-24 06:00:00' AS ingested_at
                        FROM VALUES (1), (2), (CAST(NULL AS INT)) AS t(placeId)""")
    out = new_work_dir(spark, "counts-two-batches")
    counts.apply_batch(spark, rows, 0, out)
    counts.apply_batch(spark, rows.where("placeId = 1"), 1, out)
    counts.close_all(spark, out)
    assert [(r.rows, r.places) for r in counts.read_daily(spark, out).collect()] == [(4, 2)]
