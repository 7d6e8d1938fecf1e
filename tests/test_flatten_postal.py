"""Flattening, postal lookups and the service vocabulary against DuckDB and edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestflow.functions.postal import PROVINCE_RANGES, province_of
from nestflow.operators.encoding import fit_vocabulary, index_column
from nestflow.operators.nested import flatten, flatten_once
from nestflow.plans import flatten as fl
from nestflow.plans import postal, vocabulary

FLAT_COLUMNS = [
    "placeId", "ensign_id", "ensign_name", "commercialName", "branchId", "sourceStatus",
    "placeType_id", "placeType_longName", "placeType_placeTypeDescription", "sellingPartners",
    "handoverServices", "geoCoordinates_latitude", "geoCoordinates_longitude", "address_streetName",
    "address_houseNumber", "address_postalcode", "address_cityName", "address_countryName",
    "address_countryCode", "moreInfoUrl", "routeUrl", "isActive", "placeSearchOpeningHours_date",
    "placeSearchOpeningHours_opens", "placeSearchOpeningHours_closes", "placeSearchOpeningHours_isToday",
    "placeSearchOpeningHours_isOpenForTheDay", "temporaryClosures_from", "temporaryClosures_till",
    "brand", "source_file", "pulled_at", "ingested_at",
]


def test_flatten_columns_and_row_count(spark, sf001):
    out = fl.flatten_places(spark, sf001)
    assert out.columns == FLAT_COLUMNS
    one = fl.flatten_one_level(spark, sf001)
    assert one.count() == out.count()
    assert dict(one.dtypes)["placeSearchOpeningHours"].startswith("struct")


def test_expand_address_keeps_other_columns(spark, sf001):
    out = fl.expand_address(spark, sf001)
    assert out.columns[9:15] == ["address_streetName", "address_houseNumber", "address_postalcode",
                                 "address_cityName", "address_countryName", "address_countryCode"]
    assert out.count() == spark.read.parquet(sf001 + "/place_feed.parquet").count()


def test_flatten_edge_cases(spark):
    # Made-up nested records for the test.
    df = spark.createDataFrame(
        [(1, ["A", "A", None], [[1, 2], [], [3]], {"k": "v"}, ["p"], {"sellingPartners": ["x", "y"]}),
         (2, [], None, None, [], None)],
        "id int, s array<string>, a array<array<int>>, m map<string,string>, sellingPartners array<string>,"
        " x struct<sellingPartners: array<string>>")
    out = flatten(df)
    rows = out.orderBy("id").collect()
    # id 1: 3 services x 4 inner values (1, 2, NULL for [], 3) x 2 nested partners = 24
    assert sum(1 for r in rows if r.id == 1) == 24
    assert sorted({r.a for r in rows if r.id == 1}, key=lambda v: (v is None, v)) == [1, 2, 3, None]
    two = [r for r in rows if r.id == 2]
    assert len(two) == 1 and two[0].sellingPartners == [] and two[0].s is None
    assert "x_sellingPartners" in out.columns and dict(out.dtypes)["m"].startswith("map")


def test_flatten_name_collision_is_an_error(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        flatten_once(df)


def test_province_edges(spark):
    cases = []
    for lo, hi, label in PROVINCE_RANGES:
        cases += [(str(lo), label), (str(hi), label)]
    cases += [("999", None), ("10000", None), ("-1", None), (" 1000 ", "Brussels"), ("+1000", "Brussels"),
              ("01000", "Brussels"), (None, None), ("", None), ("L-1234", None), ("1000.0", None),
              ("1_000", None), ("-0", None), ("00000000000000000000001000", "Brussels"), ("\t9999\n", "Oost-Vlaanderen")]
    df = spark.createDataFrame(cases, "code string, expected string")
    got = df.select("expected", province_of(F.col("code")).alias("got")).collect()
    assert all(r.expected == r.got for r in got), [r for r in got if r.expected != r.got]


def test_vocabulary_ties_and_unseen(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "c", "a", "Z", None, None, None]], "s string")
    vocab = {r.label: r.label_index for r in fit_vocabulary(df, "s").collect()}
    assert vocab == {"b": 0, "Z": 1, "a": 2, "c": 3}
    new = spark.createDataFrame([("b",), ("q",), (None,)], "s string")
    idx = sorted((r.s or "", r.s_index) for r in index_column(new, "s", fit_vocabulary(df, "s")).collect())
    assert idx == [("", 4), ("b", 0), ("q", 4)]
    empty = spark.createDataFrame([(None,)], "s string")
    assert index_column(empty, "s", fit_vocabulary(empty, "s")).first().s_index == 0


def test_saved_vocabulary_columns(spark, sf001):
    out = vocabulary.apply_saved_vocabulary(spark, sf001)
    assert out.columns == ["placeId", "brand", "pulled_at", "handoverServices", "handoverServices_index"]
    assert out.where("pulled_at < timestamp'2026-09-01 00:00:00'").count() == 0


def test_curated_row_count_and_index(spark, sf0001):
    from nestflow.plans import basics, publish
    flat = publish.curated_flat(spark, sf0001)
    assert basics.curated_row_count(spark, sf0001).first().rows == flat.count()
    idx = basics.index_services(spark, sf0001)
    from nestflow.operators.encoding import fit_vocabulary as fit
    vocab = fit(flat, "handoverServices").count()
    assert idx.where(f"handoverServices_index < 0 or handoverServices_index > {vocab}").count() == 0
    assert idx.where("handoverServices is null and handoverServices_index != " + str(vocab)).count() == 0
