"""The parsed feed table against the raw files, on lines made up for the test."""

from __future__ import annotations

import datetime as dt
from nestflow.sources.json_feed import records_of_lines

UTC = dt.timezone.utc


def test_string_elements_are_not_objects(spark):
    lines = ['["{\\"placeId\\":5}"]', '[{"placeId":6,"commercialName":"{a} \\"{b}"},"{}"]', '["\\u007b}",{"placeId":7,"placeId":8}]']
    out = records_of_lines(spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "line int, body string"))
    found = {(r.line, r._position): (r.record or {}) and (r.record.placeId, r.record.commercialName) for r in out.collect()}
    assert {k: v for k, v in found.items() if v and v[0]} == {(1, 0): (6, '{a} "{b}'), (2, 1): (8, None)}
    assert len(found) == 5
