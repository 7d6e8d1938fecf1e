"""Raw-line parsing, validation, reconciliation, schema review and request-log jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from nestflow.sources.json_feed import parse_lines, read_json
from nestflow.sources.schemas import schema_for_brand

T0 = dt.datetime(2026, 9, 1, 6, 0)


def lines_df(spark, bodies, source_file="clp_20260901_s000p000.json"):
    rows = [(i + 1, source_file, i + 1, b, T0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, body string, landed_at timestamp")


def test_parse_rules(spark):
    # Made-up feed lines for the test, including deliberately broken JSON.
    bodies = ['{"placeId": 1, "branchId": 7, "isActive": "yes"}',
              '[{"placeId": 2}, {"placeId": 3}]', "[]", "   ", '{"placeId": 4',
              '  "placeId": 5,', '{"PlaceId": 6, "commercialName": "x", "extra": 1}',
              '{"placeId": "00000007", "geoCoordinates": {"latitude": "50,1", "longitude": 4}}']
    got = parse_lines(lines_df(spark, bodies)).orderBy("line_id").collect()
    assert [r.line_id for r in got] == [1, 2, 2, 5, 6, 7, 8]
    assert (got[0].placeId, got[0].branchId, got[0].isActive) == (1, "7", None)
    assert [r.placeId for r in got[1:3]] == [2, 3]
    assert all(r.placeId is None and r.commercialName is None for r in got[3:5])
    assert got[5].placeId is None and got[5].commercialName == "x"
    assert got[6].placeId is None and got[6].geoCoordinates.latitude is None and got[6].geoCoordinates.longitude == 4.0
    assert {r.brand for r in got} == {"clp"}


def test_infer_schema_types(spark):
    # Made-up records for the test; the last line is deliberately not JSON.
    bodies = ['{"a": 1, "b": 1.5, "c": true, "d": {"e": "x"}, "f": [{"g": 1}], "h": null, "m": 1}',
              '{"a": 2, "b": 2, "c": false, "f": [], "h": null, "m": "1", "i": [1, 2]}', "{oops"]
    from nestflow.sources.inference import inferred_type, line_records, record_paths
    paths = record_paths(line_records(lines_df(spark, bodies)))
    per = (paths.groupBy("path").agg(F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("k"))
           .select("path", inferred_type(F.col("k")).alias("t")))
    got = {r.path: r.t for r in per.collect()}
    assert got == {"a": "bigint", "b": "double", "c": "boolean", "d": "struct", "d.e": "string", "f": "array",
                   "f[].g": "bigint", "h": "string", "m": "string", "i": "array"}


def test_read_json_files(spark, tmp_path):
    folder = tmp_path / "feeds"
    folder.mkdir()
    (folder / "clp_feed.json").write_text('{"placeId": 1}\n[{"placeId": 2}, {"placeId": 3}]\n')
    (folder / "spar_feed.json").write_text('{"placeId": 9, "handoverServices": ["X"]}\n')
    df = read_json(spark, str(folder), schema=schema_for_brand("clp"), name_contains="clp")
    assert sorted(r.placeId for r in df.collect()) == [1, 2, 3]
    every = read_json(spark, str(folder), schema=schema_for_brand())
    assert every.count() == 4 and every.where("placeId = 9").first().sellingPartners is None
    inferred = read_json(spark, str(folder))
    assert dict(inferred.dtypes)["placeId"] == "bigint"
    with pytest.raises(FileNotFoundError):
        read_json(spark, str(folder), schema=schema_for_brand(), name_contains="dats")


def test_json_reader_edge_cases(spark, tmp_path):
    # Made-up JSON lines for the test, one of them deliberately truncated.
    folder = tmp_path / "edge"
    folder.mkdir()
    (folder / "a.json").write_text('[{"id":1},{"id":2}]\n[]\n{"id":"x","p":1000}\n{"ID":1,"p":"a"}\n{"id":1\n{"id":2}\n')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("p", T.StringType())])
    key = (lambda t: (t[0] is None, t[0] or 0, t[1] or ""))
    got = sorted(((r.id, r.p) for r in read_json(spark, str(folder), schema=schema).collect()), key=key)
    assert got == sorted([(1, None), (2, None), (None, "1000"), (None, "a"), (None, None), (2, None)],
                         key=key)


def test_inferred_scan_keeps_keys_that_differ_in_case(spark, tmp_path):
    from nestflow.sources.json_feed import read_json

    # Made-up records.
    (tmp_path / "a.json").write_text('{"PlaceId": 1, "placeId": 2, "list": [{"b": 3, "B": 4}]}\n{"PlaceId": 5, "placeid_2": 6}\n')
    found = read_json(spark, str(tmp_path))
    assert sorted(found.columns) == ["PlaceId_3", "list", "placeId", "placeid_2"]
    rows = [r.asDict(recursive=True) for r in found.orderBy("PlaceId_3").collect()]
    assert rows == [{"PlaceId_3": 1, "placeId": 2, "placeid_2": None, "list": [{"b": 3, "B_2": 4}]},
                    {"PlaceId_3": 5, "placeId": None, "placeid_2": 6, "list": None}]
    assert found.select("placeId").where("placeId = 2").count() == 1


def test_paths_are_searched_once_per_record_structure(spark):
    from nestflow.sources.inference import line_shapes, record_shapes
    # Made-up records that differ in values and array lengths alone.
    lines = spark.range(500).selectExpr("""concat('{"id1":', id, ',"a:false,12":"x', id, '","l":[', array_join(array_repeat('{"b":false}', int(id % 7)), ','),
                                        if(id % 7 = 0, '{"b":true}', ''), ']}') AS body""")
    shapes = record_shapes(line_shapes(lines)).select("raw", "n").collect()
    assert [tuple(r) for r in shapes] == [('{"id1":1,"a:false,12":"","l":[{"b":true}]}', 500)]


def test_lines_of_one_file_block_are_stripped_in_many_tasks(spark, monkeypatch):
    from nestflow.sources import inference
    # Made-up lines, all read by one task.
    lines = spark.range(0, 50_000, 1, 1).selectExpr("concat('{\"id', id, '\":\"', repeat(sha2(string(id), 256), 9), '\"}') AS body")
    monkeypatch.setattr(inference, "value_free", lambda text: F.concat(F.spark_partition_id().cast("string"), F.substr(text, F.lit(1), F.lit(1))))
    assert inference.line_shapes(lines).count() > 1


def test_value_free_text_keeps_kinds_faults_and_records(spark):
    from nestflow.sources.inference import value_free
    cases = {
        '[{"a":1},{"a":2}]': '[{"a":1},{"a":1}]',
        '{"a":12.50,"b":-3,"c":null}': '{"a":1.1,"b":-1,"c":null}',
        '{"a":007,"b":"x"}': '{"a":007,"b":""}',
        r'{"a":"\q","b":"x"}': r'{"a":"\q","b":"x"}',
        '{"a":"cut off': '{"a":"cut off',
    }
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", value_free(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in got} == cases
