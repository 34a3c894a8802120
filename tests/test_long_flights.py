"""Tests for long flights, which are partitioned by week so updates never rewrite a whole flight."""

from pathlib import Path

import pytest

from airmerge.functions.clock import DAY
from airmerge.operators.changes import changed_rows
from airmerge.operators.execution import materialize
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.release import publish_release
from airmerge.plans.merge.stages import CampaignRun
from airmerge.sources import flight_groups, tables
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import RAW_TABLES
from tests.awkward_archive import write_archive
from tests.support import assert_matches_statement, assert_rows, at, write_rows

SERIES_SCHEMA = "flight_id STRING, ts TIMESTAMP, v INT"
KEYS = ["flight_id", "ts"]
WEEK = 7 * DAY


@pytest.fixture(autouse=True)
def four_rows_are_long(monkeypatch):
    monkeypatch.setattr(flight_groups, "LONG_FLIGHT_ROWS", 3)


def weekly_rows(flight_id, weeks, value=0):
    return [(flight_id, at(week * WEEK), value) for week in weeks]


def read_last_written_rows(target):
    """Read the rows in the partitions written by the latest table version."""
    latest = target.versions.require()
    return target.read(
        folders=[
            name for name, version in latest.parts.items() if version == latest.number
        ]
    )


def test_long_flight_is_partitioned_separately_from_its_group(spark, table, tmp_path):
    output = OutputFolder(spark, tmp_path)
    target = output.table("t")
    export = output.csv("t")
    long_rows = [*weekly_rows("k'100", [-5000, 0, 1, 2]), ("k'100", None, 0)]
    target.replace_by_flight(
        table(SERIES_SCHEMA, long_rows + weekly_rows("k'101", [0]))
    )
    for value in (1, 2):
        export.mirror(target)
        short_rows = weekly_rows("k'101", [0], value)
        target.replace_flights(
            table(SERIES_SCHEMA, short_rows), table(SERIES_SCHEMA, short_rows)
        )
    export.mirror(target)

    assert_rows(read_last_written_rows(target), short_rows)
    assert len(list(tmp_path.glob("t_csv/v000003/*=*"))) == 1
    assert_rows(target.read(), long_rows + short_rows)
    assert_rows(export.read(), long_rows + short_rows)
    assert_rows(target.read_flight("k'100"), long_rows)
    assert_rows(target.read_groups(table(SERIES_SCHEMA, long_rows[:1])), long_rows)
    assert_rows(target.read_groups(table(SERIES_SCHEMA, short_rows)), short_rows)

    target.replace_by_flight(table(SERIES_SCHEMA, long_rows + short_rows))
    assert_rows(target.read_groups(table(SERIES_SCHEMA, short_rows)), short_rows)
    for rows in ([], weekly_rows("k'100", [9])):
        target.replace_flights(
            table(SERIES_SCHEMA, long_rows), table(SERIES_SCHEMA, rows)
        )
        export.mirror(target)
        assert_rows(export.read(), rows + short_rows)


@pytest.mark.parametrize("defer", [False, True])
def test_upserts_to_growing_flight_write_only_affected_weeks(
    spark, table, tmp_path, monkeypatch, defer
):
    monkeypatch.setattr(tables, "PENDING_BYTES", 0)
    target = OutputFolder(spark, tmp_path).table("t")
    written_counts = []
    target.replace_by_flight(
        table(SERIES_SCHEMA, weekly_rows("k100", [0, 1]) + weekly_rows("k101", [0]))
    )
    for week in range(2, 6):
        target.upsert(
            table(SERIES_SCHEMA, weekly_rows("k100", [week])), KEYS, defer=defer
        )
        written_counts.append(read_last_written_rows(target).count())
    assert written_counts == [4, 5, 1, 1]

    deleted_rows = weekly_rows("k100", [0])
    new_rows = weekly_rows("k100", [3], 7)
    target.upsert(
        tables.build_replacement_changes(
            table(SERIES_SCHEMA, deleted_rows), table(SERIES_SCHEMA, new_rows), KEYS
        ),
        KEYS,
        defer=defer,
    )
    assert_rows(read_last_written_rows(target), new_rows)
    assert_rows(
        target.read(),
        weekly_rows("k100", [1, 2, 4, 5]) + new_rows + weekly_rows("k101", [0]),
    )


def test_upsert_moves_row_between_weeks_when_timestamp_is_not_a_key(
    spark, table, tmp_path
):
    target = OutputFolder(spark, tmp_path).table("t")
    keys = ["flight_id", "v"]
    rows = [("k100", at(n * WEEK), n) for n in range(5)]
    target.replace_by_flight(table(SERIES_SCHEMA, rows[:1]))
    target.upsert(table(SERIES_SCHEMA, rows), keys)
    target.upsert(table(SERIES_SCHEMA, weekly_rows("k100", [4])), keys)
    assert_rows(target.read(), weekly_rows("k100", [4]) + rows[1:])


def test_partition_layout_tracks_only_the_longest_flights(table, monkeypatch):
    monkeypatch.setattr(flight_groups, "MAX_LONG_FLIGHTS", 2)
    row_counts = {"k1": 4, "k2": 6, "k3": 5, None: 9}
    df = table(
        SERIES_SCHEMA,
        [
            row
            for flight_id, n in row_counts.items()
            for row in weekly_rows(flight_id, range(n))
        ],
    )
    layout = flight_groups.PartitionLayout().with_long_flights_of(df)
    assert (
        layout.long_flights == ["k2", "k3"]
        and layout.with_long_flights_of(df) == layout
    )


def test_changed_rows_ignores_rounding_differences(table):
    schema = "id INT, v DOUBLE"
    old_df = table(schema, [(1, 1e6), (2, 1.0), (3, None), (4, None)])
    new_df = table(schema, [(1, 1e6 + 1e-4), (2, None), (3, None), (5, None)])
    expected = [(2, None, False), (4, None, True), (5, None, False)]
    assert_rows(changed_rows(old_df, new_df, ["id"]), expected)


def test_changed_rows_query_can_be_planned_for_wide_table(spark):
    old_df = spark.range(3).selectExpr(
        "id", *(f"double(id + {n}) AS v{n}" for n in range(60))
    )
    new_df = old_df.withColumn("v59", old_df.v59 * old_df.id)
    changes_df = materialize(changed_rows(old_df, new_df, ["id"]))
    assert_rows(changes_df.select("id", "v59"), [(0, 0.0), (2, 122.0)])


def test_release_writes_and_logs_revised_weeks_of_long_flight(spark, tmp_path):
    # Altitudes by revision and week. The last revision changes one week and drops another.
    revisions = {1: [1.0] * 6, 2: [2.0] * 6, 3: [2.0, 3.0, 2.0, 2.0, 2.0]}
    archive_files = [(n, f"core_r{n}.nc", "k100", "core.nc", at(n)) for n in revisions]
    readings = [
        (n, at(i * WEEK), alt)
        for n, altitudes in revisions.items()
        for i, alt in enumerate(altitudes)
    ]
    archive = {
        "wheel_states": [(n, "k100", ts, True) for n, ts, _ in readings],
        "core_readings": [
            (n, "k100", ts, "sps32", "ALT_GIN", alt) for n, ts, alt in readings
        ],
    }
    raw_dir = write_archive(tmp_path / "raw", archive)
    output = OutputFolder(spark, tmp_path / "out")
    for n in revisions:
        write_rows(
            Path(raw_dir) / "archive_files.parquet",
            archive_files[:n],
            RAW_TABLES["archive_files"],
        )
        change_log = publish_release(CampaignRun(Campaign(spark, raw_dir), output))

    assert_rows(change_log, [("campaign_merge", "k100", 5, 0, 1, 1, True)])
    assert_rows(
        read_last_written_rows(output.table("campaign_merge")).select("alt_gin"),
        [(3.0,)],
    )
    assert_matches_statement(
        output.csv("campaign_merge").read(), "campaign_merge", raw_dir
    )
