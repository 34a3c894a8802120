"""Tests for incremental updates that merge only the hours with changed inputs."""

from itertools import combinations_with_replacement, product

from airmerge.functions.clock import DAY, HOUR
from airmerge.operators.hours import (
    HOUR_START,
    FlightHours,
    flight_hours_in_spans,
    distinct_flight_hours,
)
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.stages import MERGE, CampaignRun
from airmerge.plans.merge.stale import changed_spans, find_stale_hours
from airmerge.plans.merge.update import update_merge
from airmerge.sources import flight_groups
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import RAW_TABLES
from tests.support import (
    assert_matches_statement,
    assert_rows,
    at,
    collect_rows,
    run_statement,
    write_rows,
)

CLOCK_SCHEMA = "flight_id STRING, ts TIMESTAMP"
SPAN_SCHEMA = "flight_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP"
WEEK = 7 * DAY


def test_changed_spans_are_symmetric_difference_of_intervals(table):
    choices = [None, *combinations_with_replacement([1, 3, 5, 7], 2)]
    pairs = {str(pair): pair for pair in product(choices, repeat=2)}

    def build_intervals(side):
        bounds = {name: pair[side] for name, pair in pairs.items() if pair[side]}
        return table(
            SPAN_SCHEMA,
            [(name, at(a * HOUR), at(b * HOUR)) for name, (a, b) in bounds.items()],
        )

    def contains(interval, hour):
        return interval is not None and interval[0] <= hour <= interval[1]

    readings_df = table(
        CLOCK_SCHEMA, [(name, at(hour * HOUR)) for name in pairs for hour in range(9)]
    )
    result_df = flight_hours_in_spans(
        readings_df, changed_spans(build_intervals(0), build_intervals(1))
    )
    expected = [
        (name, at(hour * HOUR))
        for (name, (old, new)), hour in product(pairs.items(), range(9))
        if contains(old, hour) != contains(new, hour)
    ]
    assert_rows(result_df.selectExpr("flight_id", HOUR_START), expected)


def test_very_long_span_returns_only_hours_with_rows(table):
    readings_df = table(CLOCK_SCHEMA, [("f", at(10)), ("f", None), ("g", at(10))])
    result_df = flight_hours_in_spans(
        readings_df, table(SPAN_SCHEMA, [("f", at(0), at(7000 * 365 * DAY))])
    )
    assert_rows(result_df.selectExpr("flight_id", HOUR_START), [("f", at(0))])


def test_read_hours_prunes_weekly_partitions_of_long_flight(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(flight_groups, "LONG_FLIGHT_ROWS", 3)
    rows = [
        ("k100", at(week * WEEK + offset))
        for week in range(6)
        for offset in (0, HOUR - 1, HOUR)
    ]
    target = OutputFolder(spark, tmp_path).table("t")
    target.replace_by_flight(table(CLOCK_SCHEMA, rows[:1]))
    target.upsert(table(CLOCK_SCHEMA, rows), ["flight_id", "ts"])

    result_df = target.read_hours(
        FlightHours(distinct_flight_hours(table(CLOCK_SCHEMA, [rows[1], rows[15]])))
    )
    assert_rows(result_df, rows[:2] + rows[15:17])
    assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) == 2
    assert target.read_hours(
        FlightHours(distinct_flight_hours(table(CLOCK_SCHEMA, [])))
    ).isEmpty()


def test_merge_of_selected_hours_matches_full_merge(spark, table, awkward_dir, capsys):
    selected_hours = [("a1", at(10 * HOUR)), ("n1", at(24 * HOUR))]
    merged_df = (
        Campaign(spark, awkward_dir)
        .during(FlightHours(distinct_flight_hours(table(CLOCK_SCHEMA, selected_hours))))
        .merged
    )
    all_rows = collect_rows(run_statement("campaign_merge", awkward_dir))
    expected = [
        row
        for row in all_rows
        if (row[0], row[1].replace(minute=0, second=0)) in selected_hours
    ]
    assert 0 < len(expected) < len(all_rows) / 2
    assert_rows(merged_df, expected)

    merged_df.explain("formatted")
    plan_text = capsys.readouterr().out
    for name in ("core_readings", "nox_readings", "gas_readings"):
        pushed_filters = plan_text.split(f"{name}.parquet")[1].splitlines()[1]
        assert (
            "EqualTo(flight_id,a1)" in pushed_filters
            and "LessThanOrEqual(ts," in pushed_filters
        )


def test_late_files_invalidate_only_affected_hours_of_long_flight(spark, tmp_path):
    def altitude_rows(file_id, value, *hours):
        return [
            (file_id, "f", at(hour * HOUR), "sps32", "ALT_GIN", value) for hour in hours
        ]

    def prepare_run(part, **tables):
        for name, schema in RAW_TABLES.items():
            path = tmp_path / f"{name}.parquet" / f"{part}.parquet"
            write_rows(path, tables.get(name, []), schema)
        return CampaignRun(
            Campaign(spark, str(tmp_path)), OutputFolder(spark, tmp_path / "out")
        )

    first_run = prepare_run(
        0,
        archive_files=[(1, "core.nc", "f", "core.nc"), (2, "gas.na", "f", "gas.na")],
        wheel_states=[(1, "f", at(hour * HOUR), True) for hour in (0, 500)],
        core_readings=altitude_rows(1, 1.0, *range(503)),
        gas_readings=[(2, "f", at(40 * HOUR), 400.0), (2, "f", None, 400.0)],
    )
    first_run.build_stages([*MERGE.after, MERGE])
    previous_lineage = first_run.origin(MERGE)
    # A new file volume moves the landing later, which brings in another hour of the first volume.
    second_run = prepare_run(
        1,
        archive_files=[(3, "volume/core.nc", "f", "core.nc")],
        wheel_states=[(3, "f", at(501 * HOUR), True)],
        core_readings=altitude_rows(3, 3.0, 300) + altitude_rows(1, 5.0, 200),
        gas_calibrations=[(2, "f", "co2", 1.0)],
        particle_files=[("AMS.csv", at(0), f"secs,org_f\n{7 * HOUR},2.0")],
    )
    assert_rows(update_merge(second_run), [("f",)])

    hours_by_reason = {
        "file": [300],
        "late_rows": [200, 300],
        "calibration": [40],
        "interval": [501],
        "particles": [7],
    }
    assert_rows(
        find_stale_hours(second_run, previous_lineage).selectExpr("reason", HOUR_START),
        [
            (reason, at(hour * HOUR))
            for reason, hours in hours_by_reason.items()
            for hour in hours
        ],
    )
    assert_matches_statement(
        second_run.output.table(MERGE.name).read(), MERGE.name, str(tmp_path)
    )
