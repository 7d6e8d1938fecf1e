"""More jobs compared with their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from nestflow.plans import coverage, flatten, history, reference_sql, vocabulary
from tests.oracle import assert_same, duck

JOBS = {
    "opening_hours_changes": history.opening_hours_changes,
    "place_snapshot_diff": history.place_snapshot_diff,
    "place_history_scd2": history.place_history_scd2,
    "churn_by_province_week": history.churn_by_province_week,
    "closures_by_province_day": coverage.closures_by_province_day,
    "apply_saved_vocabulary": vocabulary.apply_saved_vocabulary,
    "expand_address": flatten.expand_address,
    "feed_volume_anomalies": history.feed_volume_anomalies,
    "opening_hours_by_province": coverage.opening_hours_by_province,
}
# Jobs that do not pick among rows tied on both times, so the odd tables compare exactly too.
TIE_FREE = ("apply_saved_vocabulary", "expand_address", "feed_volume_anomalies")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), duck(sf001), reference_sql(name))


@pytest.mark.parametrize("name", TIE_FREE)
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    assert_same(JOBS[name](spark, odd), duck(odd), reference_sql(name))
