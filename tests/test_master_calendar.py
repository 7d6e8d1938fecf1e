"""Master records and the opening calendar: reference SQL, ties, blanks and the published table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nestflow.operators.crypto import current_key, decrypt_columns
from nestflow.operators.latest import latest_filled
from nestflow.plans import basics, coverage, publish, reference_sql
from nestflow.sources.tables import cipher_keys, place_feed
from tests.oracle import assert_same, duck


def test_master_places_match_reference_sql(spark, sf001):
    assert_same(publish.master_places(place_feed(spark, sf001)), duck(sf001), reference_sql("master_places"))


def test_published_master_places_decrypt_to_the_same_records(spark, odd, tmp_path):
    target = str(tmp_path / "master")
    publish.publish_master_places(spark, odd, target)
    out = publish.publish_master_places(spark, odd, target)  # replaces the first publication
    plain = publish.master_places(place_feed(spark, odd))
    assert out.columns == plain.columns and out.count() == plain.count() == out.select("placeId").distinct().count() > 0
    back = decrypt_columns(out, publish.ADDRESS_SECRETS, current_key(cipher_keys(spark, odd)))
    assert back.exceptAll(plain).count() == 0
    doubled = place_feed(spark, odd).unionAll(place_feed(spark, odd))
    assert publish.master_places(doubled).exceptAll(plain).count() == 0


def test_latest_filled_takes_each_column_by_itself(spark):
    rows = [(1, 1, "old", [1], True), (1, 3, " \t", [], None), (1, 2, "new", None, False), (1, 2, "nes", [5], True), (2, 1, None, None, None),
            (None, 9, "x", [1], True)]
    df = spark.createDataFrame(rows, "k int, t int, s string, a array<int>, b boolean")
    assert sorted(map(tuple, latest_filled(df, ["k"], ["t"]).collect())) == [(1, 3, "new", [], True), (2, 1, None, None, None)]


def test_opening_calendar_matches_reference_sql(spark, sf001):
    assert_same(coverage.opening_calendar(spark, sf001), duck(sf001), reference_sql("opening_calendar"))


def test_opening_calendar_equals_a_written_out_version(spark, odd):
    def day(text):
        try:
            return dt.date.fromisoformat(text) if text and len(text) == 10 and text.isascii() else None
        except ValueError:
            return None

    best = {}
    for r in place_feed(spark, odd).where("placeId IS NOT NULL").collect():
        seen = set()
        for e in r.placeSearchOpeningHours or []:
            d = day(e and e.date)
            if d is None or d in seen:
                continue
            seen.add(d)
            spans = [(day(c["from"]), day(c["till"])) for c in r.temporaryClosures or [] if c]
            closed = any(a and b and a <= d <= b for a, b in spans)
            state = "temporarily_closed" if closed else {True: "open", False: "closed", None: "unknown"}[e.isOpenForTheDay]
            row = (r.brand, state, *((e.opens, e.closes) if state == "open" else (None, None)))
            time = (r.pulled_at, r.ingested_at)
            if (r.placeId, d) not in best or time > best[r.placeId, d][0]:
                best[r.placeId, d] = time, {row}
            elif time == best[r.placeId, d][0]:
                best[r.placeId, d][1].add(row)
    got = coverage.opening_calendar(spark, odd).collect()
    assert len(got) == len(best) > 0
    assert all((r.brand, r.state, r.opens, r.closes) in best[r.placeId, r.day][1] for r in got)


def test_opening_calendar_groups_entries_in_partitions_of_limited_size(spark, sf0001):
    plan = coverage.opening_calendar(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    where_read = plan[plan.rindex("REBALANCE_PARTITIONS_BY_COL"):]
    assert "Aggregate" not in where_read and "Generate" not in where_read
    # Spark splits a hot place's partition only if the grouping does not rely on it.
    plan = coverage.opening_calendar(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(placeId" in plan[:plan.rindex("REBALANCE_PARTITIONS_BY_COL")]


def test_rows_are_not_shuffled_to_index_them(spark, sf0001):
    indexed = basics.index_services(spark, sf0001)
    plan = indexed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning(handoverServices" not in plan
    assert indexed.where(F.col("handoverServices_index").isNull()).count() == 0
