"""Quality checks and coverage jobs against DuckDB statements and edge rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from nestflow.plans import coverage, quality

JOBS = {
    "coordinate_validation": quality.coordinate_validation,
    "url_validation": quality.url_validation,
    "postal_country_mismatch": quality.postal_country_mismatch,
    "opening_hours_anomalies": quality.opening_hours_anomalies,
    "brand_coverage_by_province": coverage.brand_coverage_by_province,
    "postal_code_top_k": coverage.postal_code_top_k,
    "selling_partner_counts": coverage.selling_partner_counts,
    "partner_pair_counts": coverage.partner_pair_counts,
    "service_mix_by_province": coverage.service_mix_by_province,
    "weekly_opening_minutes": coverage.weekly_opening_minutes,
    "closure_intervals": coverage.closure_intervals,
    "closure_lead_time": coverage.closure_lead_time,
}
# Jobs reading each place's latest row: the odd tables hold differing rows
# tied on both times, and either pick is right.
USES_LATEST = {"coordinate_validation", "url_validation", "postal_country_mismatch", "brand_coverage_by_province",
               "postal_code_top_k", "selling_partner_counts", "partner_pair_counts", "service_mix_by_province",
               "weekly_opening_minutes"}


def test_closure_merge_touching_and_overlapping(spark):
    from nestflow.plans.coverage import merged_closures
    schema = "placeId int, brand string, pulled_at timestamp, temporaryClosures array<struct<`from`:string,till:string>>"
    rows = [(1, "clp", None, [("2026-08-01", "2026-08-03"), ("2026-08-04", "2026-08-05"), ("2026-08-10", "2026-08-09"),
                              ("2026-08-20", "2026-08-25"), ("2026-08-21", "2026-08-22"), ("01/08/2026", "2026-08-30")]),
            (1, "clp", None, [("2026-08-01", "2026-08-03")]), (None, "clp", None, [("2026-08-01", "2026-08-03")])]
    df = spark.createDataFrame(rows, schema)
    got = sorted((str(r.closed_from), str(r.closed_till), r.n_announcements) for r in merged_closures(df).collect())
    assert got == [("2026-08-01", "2026-08-05", 2), ("2026-08-20", "2026-08-25", 2)]


def test_open_places_and_by_day_run(spark, sf001):
    out = coverage.open_places_at_time(spark, sf001)
    assert out.columns == ["province", "brand", "places_listed", "places_open"]
    assert out.where("places_open > places_listed").count() == 0
    assert out.count() > 0
    by_day = coverage.closures_by_province_day(spark, sf001)
    assert by_day.where("closed_places <= 0").count() == 0


def test_opening_hours_by_province_brute_force(spark, sf001):
    import math
    from nestflow.plans.quality import latest
    out = {(r.province, r.weekday, r.place_type): r for r in coverage.opening_hours_by_province(spark, sf001).collect()}
    rows = latest(spark, sf001, ["placeType", "placeSearchOpeningHours"]).collect()
    from nestflow.functions.postal import province_of
    prov = {r.placeId: r.p for r in latest(spark, sf001, ["address"]).select(
        "placeId", province_of(F.col("address.postalcode")).alias("p")).collect()}
    import datetime as dt
    import re
    groups = {}
    for r in rows:
        for e in r.placeSearchOpeningHours or []:
            if not (e.isOpenForTheDay and e.opens is not None and e.closes is not None and e.date
                    and re.fullmatch(r"\d{4}-\d{2}-\d{2}", e.date)):
                continue
            try:
                d = dt.date.fromisoformat(e.date)
            except ValueError:
                continue
            key = (prov[r.placeId], d.isoweekday(), r.placeType.longName if r.placeType else None)
            groups.setdefault(key, []).append((r.placeId, e.opens // 100 * 60 + e.opens % 100,
                                               e.closes // 100 * 60 + e.closes % 100))
    assert set(groups) == set(out)
    for key, vals in groups.items():
        got = out[key]
        n = len(vals)
        opens = sorted(v[1] for v in vals)
        closes = sorted(v[2] for v in vals)
        assert got.entries == n and got.places == len({v[0] for v in vals})
        assert got.median_opens == opens[math.ceil(0.5 * n) - 1] and got.median_closes == closes[math.ceil(0.5 * n) - 1]
