import random
from collections import defaultdict
from statistics import fmean, median

import pytest

from airmerge.operators import nearby
from tests.support import assert_rows, at

SERIES_SCHEMA = "k INT, ts TIMESTAMP, v DOUBLE"
PARAMETRIZE_CHUNK_SECONDS = pytest.mark.parametrize("chunk_seconds", [6, 3600])


@pytest.fixture
def ticks():
    """Map tenths of a second to values, with dense and sparse ranges and duplicate values."""
    rng = random.Random(5)
    offsets = {*rng.sample(range(2000), 150), *range(400, 640), 5000}
    return {offset: float(rng.randrange(40)) for offset in sorted(offsets)}


@pytest.fixture
def series(table, ticks):
    rows = [(1, at(offset / 10), value) for offset, value in ticks.items()]
    return table(SERIES_SCHEMA, [*rows, (1, at(700), None)])


@PARAMETRIZE_CHUNK_SECONDS
def test_interpolation_fills_only_short_gaps(table, chunk_seconds):
    reference_df = table(
        SERIES_SCHEMA,
        [(1, at(0), 0.0), (1, at(10), 5.0), (1, at(21), 9.0), (2, at(15), 1.0)],
    )
    expected = {-1: None, 0: 0.0, 7: 3.5, 10: 5.0, 15: None, 21: 9.0, 22: None}
    df = table("k INT, ts TIMESTAMP", [(1, at(seconds)) for seconds in expected])
    assert_rows(
        nearby.interpolate_at(df, reference_df, ["k"], ["v"], 10, chunk_seconds),
        [
            (1, at(seconds), seconds in (0, 10, 21), value)
            for seconds, value in expected.items()
        ],
    )


@PARAMETRIZE_CHUNK_SECONDS
def test_asof_join_tolerance_is_inclusive(table, chunk_seconds):
    reference_df = table(SERIES_SCHEMA, [(1, at(0), 1.0), (1, at(121), 2.0)])
    df = table("k INT, ts TIMESTAMP", [(1, at(60)), (1, at(61))])
    actual = nearby.asof_join(df, reference_df, ["k"], 60, chunk_seconds)
    expected = [(at(60), 1.0, None), (at(61), None, 2.0)]
    assert_rows(actual.select("ts", "earlier.v", "later.v"), expected)


@PARAMETRIZE_CHUNK_SECONDS
def test_moving_median_matches_brute_force(series, ticks, chunk_seconds):
    expected = []
    for offset, value in ticks.items():
        window_values = [
            v for other_offset, v in ticks.items() if abs(other_offset - offset) <= 100
        ]
        window_median = median(window_values)
        mad = median(abs(v - window_median) for v in window_values)
        expected.append(
            (1, at(offset / 10), value, len(window_values), window_median, mad)
        )
    assert_rows(nearby.moving_median(series, ["k"], "v", 10, chunk_seconds), expected)


@PARAMETRIZE_CHUNK_SECONDS
def test_two_sample_deviation_pairs_adjacent_periods_only(series, ticks, chunk_seconds):
    expected = []
    for period_ms in (100, 500, 6000):
        buckets = defaultdict(list)
        for offset, value in ticks.items():
            buckets[offset * 100 // period_ms].append(value)
        diffs = [
            fmean(buckets[n + 1]) - fmean(buckets[n])
            for n in buckets
            if n + 1 in buckets
        ]
        expected.append(
            (1, period_ms, len(diffs), (fmean(diff**2 for diff in diffs) / 2) ** 0.5)
        )
    actual = nearby.two_sample_deviation(
        series, ["k"], "v", [100, 500, 6000], chunk_seconds
    )
    assert_rows(actual, expected)


def test_two_sample_deviation_rejects_periods_that_span_chunks(series):
    with pytest.raises(ValueError, match="must divide"):
        nearby.two_sample_deviation(series, ["k"], "v", [7000])


def test_lagged_pairs_returns_each_pair_once(table):
    left_seconds = range(0, 60, 3)
    right_seconds = range(1, 70, 2)
    actual = nearby.lagged_pairs(
        table("k INT, ts TIMESTAMP", [(1, at(seconds)) for seconds in left_seconds]),
        table(
            "k INT, ts TIMESTAMP, b INT",
            [(1, at(seconds), seconds) for seconds in right_seconds],
        ),
        ["k"],
        7,
    )
    expected = [
        (1, at(a), b, b - a)
        for a in left_seconds
        for b in right_seconds
        if abs(b - a) <= 7
    ]
    assert_rows(actual, expected)
