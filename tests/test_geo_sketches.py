"""Geographic jobs and approximate summaries: DuckDB statements, brute force and error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestflow.operators.graph import connected_components
from nestflow.operators.spatial import nearest_other, neighbour_pairs
from nestflow.plans import history, sketches


def _points(spark, rows):
    return spark.createDataFrame(rows, "placeId int, brand string, lat double, lon double")


def test_spatial_operators_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, "ab"[i % 2], float(50 + rng.normal(0, 0.01)), float(4 + rng.normal(0, 0.015))) for i in range(300)]
    rows += [(1000, "a", 50.0, 4.0), (1001, "b", 50.0, 4.0), (1002, "a", 51.5, 6.4)]  # twins and an outlier
    df = _points(spark, rows)

    def hav(p, q):
        p1, p2 = math.radians(p[2]), math.radians(q[2])
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(q[3] - p[3]) / 2) ** 2
        return 2 * 6371000 * math.asin(min(1, math.sqrt(a)))

    pairs = {(r.a_placeId, r.b_placeId) for r in neighbour_pairs(df, 500, 52).collect()}
    brute = {(p[0], q[0]) for p in rows for q in rows if p[0] != q[0] and hav(p, q) <= 500}
    assert pairs == brute
    near = {r.id: (r.nearest_id, round(r.distance_m, 3)) for r in nearest_other(df, "brand").collect()}
    for p in rows:
        best = min((hav(p, q), q[0]) for q in rows if q[1] != p[1])
        assert near[p[0]] == (best[1], round(best[0], 3))


def test_connected_components_chain(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 11), (12, 12)], "src int, dst int")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10}


def test_approx_distinct_within_bound(spark, sf001):
    exact = {(r.brand, r.pull_date): r.places for r in history.daily_place_counts(spark, sf001).collect()}
    for r in sketches.approx_distinct_places(spark, sf001).collect():
        e = exact[(r.brand, r.pull_date)]
        assert abs(r.approx_places - e) <= 0.05 * e and (e != 1 or r.approx_places == 1)


def test_approx_quantiles_rank_error(spark, sf001):
    out = sketches.approx_opening_quantiles(spark, sf001).collect()
    feed = spark.read.parquet(sf001 + "/place_feed.parquet")
    vals = (feed.select("brand", F.explode("placeSearchOpeningHours").alias("e"))
            .where("e.isOpenForTheDay and e.opens is not null and e.closes is not null and e.date rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'")
            .select("brand", F.expr("(dayofweek(to_date(e.date)) + 5) % 7 + 1").alias("wd"),
                    F.expr("floor(e.opens / 100) * 60 + e.opens % 100").alias("o")).collect())
    groups = {}
    for v in vals:
        groups.setdefault((v.brand, v.wd), []).append(v.o)
    for r in out:
        xs = sorted(groups[(r.brand, r.weekday)])
        n = len(xs)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.opens_min]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _feed_of_points(spark, folder, points):
    """A place_feed table holding one active, latest row per (placeId, brand, lat, lon)."""
    import datetime as dt
    from nestflow.sources.schemas import schema_for_brand
    t = dt.datetime(2026, 9, 1, 5, 0)
    rows = [(pid, None, None, None, "OPEN", None, None, None, {"latitude": la, "longitude": lo}, None, None, None,
             True, None, [], brand, "f.json", t, t) for pid, brand, la, lo in points]
    schema = schema_for_brand().add("brand", "string").add("source_file", "string").add("pulled_at", "timestamp") \
        .add("ingested_at", "timestamp")
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "place_feed.parquet"))
    return str(folder)
