"""Tests for the pushdown predicate that lets a scan skip rows outside all intervals."""

from airmerge.operators.intervals import build_pushdown_predicate
from tests.support import assert_rows, at


def test_pushdown_predicate_checks_timestamp_before_key(table):
    spans = [("a", at(10), at(20)), ("b", at(30), at(40))]
    intervals_df = table(
        "flight_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP", spans
    )
    predicate = build_pushdown_predicate(intervals_df, "flight_id")
    assert all(clause.startswith("ts >=") for clause in predicate.split(" OR "))
    inside = [("a", at(10)), ("b", at(40))]
    outside = [("a", at(50)), ("c", at(15))]
    assert_rows(
        table("flight_id STRING, ts TIMESTAMP", inside + outside).filter(predicate),
        inside,
    )
