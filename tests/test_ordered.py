"""Tests that chunked operators match unchunked window functions for any chunk size."""

import random

import pytest

from airmerge.operators import ordered
from tests.support import assert_rows, at

UNCHUNKED_WINDOW = "OVER (PARTITION BY k ORDER BY ts)"
PARAMETRIZE_CHUNK_SECONDS = pytest.mark.parametrize(
    "chunk_seconds", [1, 25, 200, 10**6]
)


@pytest.fixture
def series(table):
    rng = random.Random(3)
    rows = [
        (key, at(seconds), rng.choice([None, 1, 1, 2]))
        for key, size in [("long", 300), ("sparse", 12), (None, 5), ("single", 1)]
        for seconds in rng.sample(range(0, 4000, 10), size)
    ]
    return table("k STRING, ts TIMESTAMP, v INT", rows)


@PARAMETRIZE_CHUNK_SECONDS
def test_lag_and_lead_cross_chunk_boundaries(series, chunk_seconds):
    offset_specs = {"a": ("v", -2), "b": ("ts", -1), "c": ("v", 3)}
    expected = series.selectExpr(
        "*",
        f"lag(v, 2) {UNCHUNKED_WINDOW}",
        f"lag(ts) {UNCHUNKED_WINDOW}",
        f"lead(v, 3) {UNCHUNKED_WINDOW}",
    )
    assert_rows(
        ordered.with_lag_lead(series, ["k"], offset_specs, chunk_seconds), expected
    )


def expected_running_count(series, start_condition):
    flagged_df = series.selectExpr(
        "*", f"lag(ts) {UNCHUNKED_WINDOW} IS NULL OR {start_condition} AS starts"
    )
    return flagged_df.selectExpr("k", "ts", "v", f"count_if(starts) {UNCHUNKED_WINDOW}")


@PARAMETRIZE_CHUNK_SECONDS
def test_run_ids_span_chunks_and_are_null_safe(series, chunk_seconds):
    actual = ordered.with_run_ids(series, ["k"], "v", chunk_seconds=chunk_seconds)
    assert_rows(
        actual, expected_running_count(series, f"NOT (v <=> lag(v) {UNCHUNKED_WINDOW})")
    )


@PARAMETRIZE_CHUNK_SECONDS
def test_sessions_split_only_when_gap_exceeds_threshold(series, chunk_seconds):
    actual = ordered.with_session_ids(series, ["k"], 20, chunk_seconds=chunk_seconds)
    assert_rows(
        actual,
        expected_running_count(
            series, f"bigint(ts) - bigint(lag(ts) {UNCHUNKED_WINDOW}) > 20"
        ),
    )


@PARAMETRIZE_CHUNK_SECONDS
def test_consecutive_buckets_merge_across_chunks_before_length_filter(
    series, chunk_seconds
):
    runs_df = expected_running_count(
        series, f"bigint(ts) - bigint(lag(ts) {UNCHUNKED_WINDOW}) > 10"
    )
    summary_df = ordered.summarise_runs(
        runs_df.toDF("k", "ts", "v", "c"), ["k", "c"], v="sum(v)"
    )
    row_number_expr = "row_number() OVER (PARTITION BY k ORDER BY c)"
    expected = summary_df.filter("n_buckets >= 4").selectExpr(
        "k", row_number_expr, "* EXCEPT (k, c)"
    )
    assert_rows(
        ordered.aggregate_consecutive_buckets(
            series, ["k"], {"v": "sum(v)"}, 4, "n", chunk_seconds
        ),
        expected,
    )


def test_row_numbers_span_partitions_with_nulls_last(series):
    row_number_expr = "row_number() OVER (PARTITION BY k ORDER BY v NULLS LAST, ts)"
    expected = series.selectExpr("*", row_number_expr)
    assert_rows(ordered.with_row_number(series, ["k"], ["v", "ts"], "n"), expected)


def test_elapsed_time_does_not_reset_at_midnight(table):
    df = table("k INT, ts TIMESTAMP", [(1, at(86390)), (1, at(86420)), (2, at(5))])
    expected = [(1, at(86390), 0), (1, at(86420), 30), (2, at(5), 0)]
    assert_rows(ordered.with_elapsed_time(df, ["k"]), expected)
