"""Volume, latest-state and history jobs against DuckDB, plus invariants."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nestflow.plans import history, reference_sql
from tests.conftest import data_root
from tests.oracle import assert_same, duck


# Jobs that pick one of several differing rows tied on both times; the odd
# tables hold such ties on purpose, and either pick is right.
TIE_SENSITIVE = {"latest_place_state", "status_change_events"}


@pytest.mark.parametrize("name", [
    "latest_place_state", "dedupe_feed_rows", "daily_place_counts", "late_rows_report",
    "heavy_hitter_places", "place_lifetime", "status_change_events", "field_null_profile",
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    if name in TIE_SENSITIVE and folder == "odd":
        pytest.skip("ties between differing rows may pick either row")
    assert_same(getattr(history, name)(spark, tables), duck(tables), reference_sql(name))


def test_scd2_versions_cover_pull_rows(spark, sf001):
    out = history.place_history_scd2(spark, sf001)
    assert out.columns[:5] == ["placeId", "version", "valid_from", "valid_to", "is_current"]
    per_place = out.groupBy("placeId").agg(F.count("*").alias("n"), F.max("version").alias("v"),
                                           F.sum(F.col("is_current").cast("int")).alias("cur"))
    assert per_place.where("n != v or cur != 1").count() == 0
    bad = out.where("valid_to is not null and valid_to <= valid_from").count()
    assert bad == 0


def test_snapshot_diff_shape(spark, sf001):
    out = history.place_snapshot_diff(spark, sf001)
    assert out.columns == ["brand", "placeId", "change", "changed_fields"]
    rows = out.collect()
    assert {r.change for r in rows} <= {"added", "removed", "changed"}
    assert all((r.change == "changed") == (len(r.changed_fields) > 0) for r in rows)


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_jobs_read_only_what_they_need(spark, sf001):
    assert "placeSearchOpeningHours" not in plan_of(history.status_change_events(spark, sf001)).split("Physical Plan")[1]
    days = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    assert "GreaterThanOrEqual(pulled_at," in plan_of(history.place_snapshot_diff(spark, sf001, *days))


def test_one_row_per_place(spark, odd):
    for job, key in ((history.place_lifetime, ["placeId"]), (history.opening_hours_changes, ["placeId", "weekday", "changed_on"])):
        assert job(spark, odd).groupBy(*key).count().where("count > 1").count() == 0


def test_opening_hours_changes_and_churn_run(spark, sf001):
    oc = history.opening_hours_changes(spark, sf001)
    assert oc.where("weekday < 1 or weekday > 7").count() == 0
    ch = history.churn_by_province_week(spark, sf001)
    assert ch.where("dayofweek(week) != 2").count() == 0
    assert ch.select(F.sum("openings") + F.sum("disappearances")).first()[0] > 0


def test_feed_volume_anomalies_brute_force(spark, sf001):
    out = {(r.brand, r.pull_date): r for r in history.feed_volume_anomalies(spark, sf001).collect()}
    feed = spark.read.parquet(sf001 + "/place_feed.parquet").select(
        "brand", F.to_date("pulled_at").alias("d"), "placeId").toPandas()
    days = (feed.groupby(["brand", "d"]).agg(rows=("placeId", "size"), places=("placeId", "nunique"))
            .reset_index().sort_values(["brand", "d"]))
    for brand, g in days.groupby("brand"):
        g = g.reset_index(drop=True)
        for i, row in g.iterrows():
            prev = g.iloc[max(0, i - 7):i]
            got = out[(brand, row.d)]
            assert (got.rows, got.places) == (row.rows, row.places)
            if len(prev) == 0:
                assert got.trailing_rows is None and not got.anomaly
                continue
            tr, tp = prev.rows.mean(), prev.places.mean()
            assert abs(got.trailing_rows - tr) < 1e-9 and abs(got.trailing_places - tp) < 1e-9
            assert got.anomaly == bool(abs(row.rows / tr - 1) > 0.3 or abs(row.places / tp - 1) > 0.3)


@pytest.mark.parametrize("job", [history.dedupe_feed_rows, history.daily_place_counts])
def test_records_are_not_grouped_where_they_are_read(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    below_first_shuffle = plan[plan.rindex("REPARTITION_BY_COL"):]
    assert "Aggregate" not in below_first_shuffle
