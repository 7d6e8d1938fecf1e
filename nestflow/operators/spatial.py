"""Distance joins without cross joins: grid-bucketed candidate search.

Points are bucketed in a latitude/longitude grid whose cells are at least
as wide as the search radius, so every pair within the radius lies in the
same or an adjacent cell.  One side is replicated to its 3x3 neighbourhood
and equi-joined on the cell, then exact haversine distances filter the
candidates.  Candidates per point are bounded by the local density within
about three radii — the same order as the answer itself — and no pair is
formed between points far apart.

Nearest-neighbour search runs the same join on a ladder of growing cells:
a point is settled at the first level whose best candidate is closer than
any point outside its 3x3 block can be; only unsettled points go on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.geo import EARTH_RADIUS_M, haversine_m
from nestflow.runtime import cut_lineage

METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0
NEIGHBOURS = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]


def _cells(lat: Column, lon: Column, size_lat: float, size_lon: float) -> tuple[Column, Column]:
    return F.floor(lat / size_lat).cast("long"), F.floor(lon / size_lon).cast("long")


def cell_sizes(radius_m: float, max_abs_lat: float) -> tuple[float, float]:
    """Cell sizes in degrees (lat, lon) no narrower than ``radius_m`` anywhere up to ``max_abs_lat``."""
    size_lat = radius_m / METRES_PER_DEGREE
    shrink = max(math.cos(math.radians(min(89.9, max_abs_lat))), 1e-6)
    return size_lat * 1.0001, size_lat / shrink * 1.0001


def neighbour_pairs(points: DataFrame, radius_m: float, max_abs_lat: float,
                    id_col: str = "placeId", lat: str = "lat", lon: str = "lon",
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """All ordered pairs ``(a, b)`` of distinct points at most ``radius_m`` apart, with ``distance_m``.

    Output columns: ``a_<id>``, ``b_<id>``, ``a_<extra>``/``b_<extra>`` and ``distance_m``.
    """
    s_lat, s_lon = cell_sizes(radius_m, max_abs_lat)
    cy, cx = _cells(F.col(lat), F.col(lon), s_lat, s_lon)
    base = points.select(F.col(id_col).alias("id"), F.col(lat).alias("la"), F.col(lon).alias("lo"),
                         *[F.col(e).alias("x_" + e) for e in extra], cy.alias("cy"), cx.alias("cx"))
    a = base.select(*[F.col(c).alias("a_" + c) for c in base.columns])
    shifts = F.explode(F.array(*[F.struct(F.lit(i).alias("dy"), F.lit(j).alias("dx")) for i, j in NEIGHBOURS]))
    b = (base.select("*", shifts.alias("s"))
         .select(*[F.col(c).alias("b_" + c) for c in base.columns],
                 (F.col("cy") + F.col("s.dy")).alias("k_cy"), (F.col("cx") + F.col("s.dx")).alias("k_cx")))
    j = a.join(b, (F.col("a_cy") == F.col("k_cy")) & (F.col("a_cx") == F.col("k_cx")))
    d = haversine_m(F.col("a_la"), F.col("a_lo"), F.col("b_la"), F.col("b_lo"))
    j = j.where(F.col("a_id") != F.col("b_id")).withColumn("distance_m", d).where(F.col("distance_m") <= radius_m)
    return j.select(F.col("a_id").alias("a_" + id_col), F.col("b_id").alias("b_" + id_col),
                    *[F.col("a_x_" + e).alias("a_" + e) for e in extra],
                    *[F.col("b_x_" + e).alias("b_" + e) for e in extra], "distance_m")


def _outside_block_bound(lat: Column, size_deg: float) -> Column:
    """Lower bound (m) of the distance from a point to anything outside its 3x3 block of
    ``size_deg`` cells: at least one full cell away in latitude or longitude."""
    far = F.least(F.abs(lat) + F.lit(size_deg), F.lit(89.9))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.cos(F.radians(far)) * F.lit(math.sin(math.radians(size_deg) / 2)))


def nearest_other(points: DataFrame, group_col: str, levels_deg=(0.01, 0.04, 0.16, 0.64, 2.56, 10.24, 40.96, 180.0),
                  id_col: str = "placeId", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """For every point, the nearest point with a different ``group_col`` (ties: smaller id).

    Returns ``id, group, nearest_id, nearest_group, distance_m``; points with
    no point of another group are absent.  Exact: candidates come from a
    ladder of grids and a point is settled only once nothing outside the
    searched block can be closer.
    """
    # The points are read by every level: materialise them once rather than
    # re-deriving them (and whatever produced them) per level.
    base = cut_lineage(points.select(F.col(id_col).alias("id"), F.col(group_col).alias("g"),
                                     F.col(lat).alias("la"), F.col(lon).alias("lo")), "nearest-points")
    pending = base
    settled = []
    for i, size in enumerate(levels_deg):
        last = i == len(levels_deg) - 1
        cy, cx = _cells(F.col("la"), F.col("lo"), size, size)
        a = pending.select(*[F.col(c).alias("a_" + c) for c in base.columns], cy.alias("a_cy"), cx.alias("a_cx"))
        shifts = F.explode(F.array(*[F.struct(F.lit(y).alias("dy"), F.lit(x).alias("dx")) for y, x in NEIGHBOURS]))
        b = (base.select("*", cy.alias("cy"), cx.alias("cx"), shifts.alias("s"))
             .select(*[F.col(c).alias("b_" + c) for c in base.columns],
                     (F.col("cy") + F.col("s.dy")).alias("k_cy"), (F.col("cx") + F.col("s.dx")).alias("k_cx")))
        j = a.join(b, (F.col("a_cy") == F.col("k_cy")) & (F.col("a_cx") == F.col("k_cx"))
                   & (F.col("a_g") != F.col("b_g")))
        d = haversine_m(F.col("a_la"), F.col("a_lo"), F.col("b_la"), F.col("b_lo"))
        best = (j.groupBy("a_id")
                .agg(F.min(F.struct(d.alias("distance_m"), F.col("b_id").alias("nearest_id"),
                                    F.col("b_g").alias("nearest_group"))).alias("m")))
        bound = F.lit(float("inf")) if last else _outside_block_bound(F.col("la"), size)
        # One table per level holds both outcomes: the settled points with their answer
        # and the points still pending.  Materialising it in the checkpoint folder keeps
        # each level's plan short (the next level reads it instead of re-deriving).
        level = cut_lineage(
            pending.join(best, pending["id"] == best["a_id"], "left")
            .select("id", "g", "la", "lo", "m", F.coalesce(F.col("m.distance_m") <= bound, F.lit(False)).alias("done")),
            "nearest-level")
        settled.append(level.where("done").select("id", "g", "m.nearest_id", "m.nearest_group", "m.distance_m"))
        if last:
            break
        pending = level.where(~F.col("done")).select("id", "g", "la", "lo")
        if pending.isEmpty():
            break
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out
