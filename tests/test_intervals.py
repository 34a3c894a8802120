import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from airmerge import jobs
from airmerge.operators import intervals
from airmerge.plans.air_masses.learning import with_crew_labels
from airmerge.plans.campaign import Campaign
from airmerge.plans.report.series import COMPARED_SEGMENTS
from tests.awkward_archive import build_edge_case_tables, write_archive
from tests.support import assert_matches_statement, assert_rows, at

BOUND_COLUMNS = ("start_ts", "end_ts")
SPAN_SCHEMA = "id INT, start_ts TIMESTAMP, end_ts TIMESTAMP"


@pytest.fixture(params=["as usual", "mostly long"])
def any_length(request, monkeypatch):
    if request.param == "mostly long":
        monkeypatch.setattr(intervals, "LISTED_CELLS", 0)


def random_spans(seed, count=25):
    """Generate intervals of widely varying length, some reversed and one with a null end."""
    rng = random.Random(seed)
    starts = [rng.randrange(600) for _ in range(count)]
    spans = [
        (at(start), at(start + rng.choice([-5, 0, 3, 20, 300]))) for start in starts
    ]
    return [(span_id, *span) for span_id, span in enumerate([*spans, (at(10), None)])]


@pytest.mark.parametrize(
    ("how", "cell_seconds"), [("inner", 7), ("left", 7), ("left", 3600)]
)
def test_binned_range_join_matches_nested_loop_join(
    table, any_length, how, cell_seconds
):
    points_df = table(
        "ts TIMESTAMP", [(at(seconds),) for seconds in range(-9, 700)] + [(None,)]
    )
    spans_df = table(SPAN_SCHEMA, random_spans(1))
    expected = points_df.join(spans_df, F.expr("ts BETWEEN start_ts AND end_ts"), how)
    actual = intervals.assign_intervals(
        points_df, spans_df, how=how, cell_seconds=cell_seconds
    )
    assert_rows(actual, expected)


def test_assign_intervals_requires_matching_join_keys(table):
    points_df = table("id INT, ts TIMESTAMP", [(1, at(5)), (2, at(5))])
    actual = intervals.assign_intervals(
        points_df, table(SPAN_SCHEMA, [(1, at(0), at(9))]), keys=["id"]
    )
    assert_rows(actual, [(1, at(5), at(0), at(9))])


def test_overlap_join_returns_each_pair_once(table, any_length):
    left_df = table(SPAN_SCHEMA, random_spans(2))
    right_df = table(SPAN_SCHEMA, random_spans(3)).toDF("other", "a", "b")
    actual = intervals.overlapping_intervals(
        left_df, BOUND_COLUMNS, right_df, ("a", "b"), cell_seconds=11
    )
    overlap = F.expr("start_ts <= end_ts AND a <= b AND start_ts <= b AND a <= end_ts")
    assert_rows(
        actual.select("id", "other"),
        left_df.join(right_df, overlap).select("id", "other"),
    )


def test_average_over_intervals_preserves_all_interval_rows(table):
    series = [(at(0), 1.0), (at(10), 3.0), (at(20), None), (at(30), 8.0)]
    spans = [
        (at(0), at(10)),
        (at(5), at(30)),
        (at(11), at(19)),
        (at(0), at(10)),
        (None, at(9)),
    ]
    actual = intervals.average_over_intervals(
        table(SPAN_SCHEMA, [(span_id, *span) for span_id, span in enumerate(spans)]),
        table("ts TIMESTAMP, v DOUBLE", series),
        BOUND_COLUMNS,
        8,
        ["v"],
    )
    assert_rows(
        actual.select("id", "v"), [(0, 2.0), (1, 5.5), (2, None), (3, 2.0), (4, None)]
    )


@pytest.mark.parametrize("cell_seconds", [7, 3600])
def test_moments_from_partial_aggregates_match_direct_aggregation(
    table, any_length, cell_seconds
):
    rng = random.Random(5)
    times = [*range(-5, 500), *(second + 0.000001 for second in range(500)), *[77] * 50]
    rows = [
        (at(t), rng.choice("ab"), rng.choice([None, 1e7, 1e7 + 0.5])) for t in times
    ]
    points_df = table("ts TIMESTAMP, name STRING, value DOUBLE", rows)
    spans_df = table(SPAN_SCHEMA, random_spans(6) * 2)
    expected = (
        points_df.join(
            spans_df.select(*BOUND_COLUMNS).distinct(),
            F.expr("ts BETWEEN start_ts AND end_ts"),
        )
        .dropna()
        .groupBy(*BOUND_COLUMNS, "name")
        .agg(F.avg("value"), F.count("value"), F.stddev(F.col("value") - 1e7))
    )
    actual = intervals.moments_over_intervals(
        spans_df, points_df, BOUND_COLUMNS, cell_seconds, ["name"]
    )
    assert_rows(actual, expected, tolerance=1e-8)


@pytest.mark.parametrize("chunk_seconds", [4, 60, 3600])
def test_merge_spans_matches_sequential_merge(table, chunk_seconds):
    rng = random.Random(4)
    starts = sorted(rng.sample(range(3000), 70))
    spans = [(start, start + rng.choice([0, 0, 1, 8, 140])) for start in starts]
    merged = []
    for start, end in spans:
        if merged and start - merged[-1][1] <= 15:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2] + 1)
        else:
            merged.append((start, end, 1))
    spans_df = table(
        f"{SPAN_SCHEMA}, n BIGINT", [(1, at(start), at(end), 1) for start, end in spans]
    )
    actual = intervals.merge_spans(spans_df, ["id"], 15, "n", chunk_seconds)
    assert_rows(actual, [(1, at(start), at(end), n) for start, end, n in merged])


def test_handles_sample_and_label_intervals_ending_in_year_9999(spark, tmp_path):
    tables = build_edge_case_tables()
    far_future = datetime(9999, 1, 1, tzinfo=UTC)
    sample = tables["lab_samples"][1]
    tables["lab_samples"].append((999, *sample[1:3], far_future, *sample[4:]))
    tables["air_mass_labels"] = [(1, "a2", at(40000), far_future, "smoke")]
    data_dir = write_archive(tmp_path, tables)
    for name in ("canister_locations", "canister_native_means", "canister_label_audit"):
        assert_matches_statement(getattr(jobs, name)(spark, data_dir), name, data_dir)
    campaign = Campaign(spark, data_dir)
    buckets_df = campaign.core.select("flight_id", "ts")
    labelled_df = with_crew_labels(
        buckets_df, campaign.archive.table("air_mass_labels")
    ).dropna()
    expected = buckets_df.filter("flight_id = 'a2'").filter(F.col("ts") >= at(40000))
    assert_rows(labelled_df.select(*buckets_df.columns), expected)


def test_segments_exclude_start_and_optionally_include_end(table):
    times = [35500, 35501, 36000, 40500, 41000, 86400 + 35500.5]
    df = table("ts TIMESTAMP", [(at(seconds),) for seconds in times])
    assert_rows(
        intervals.extract_segments(df, COMPARED_SEGMENTS),
        [(at(35501), "A", 1.0), (at(41000), "B", 500.0), (at(times[-1]), "A", 0.5)],
    )
