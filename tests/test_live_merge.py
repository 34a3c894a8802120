"""Test the streaming merge when the manifest arrives after the readings and is later updated."""

from itertools import count

import pytest

from airmerge.plans.campaign import Campaign
from airmerge.sources import tables as saved_tables
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import RAW_TABLES
from airmerge.sources.storage import Location
from airmerge.streaming import journal
from airmerge.streaming.live_table import Inbox
from airmerge.streaming.merge import live_merge, open_journal
from tests.support import assert_rows, at, stopping_at, write_rows

DAY = 86400


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Write rows to the inbox, restart the stream from its checkpoint, and return its output."""
    file_counter = count()
    inbox_dir = tmp_path / "inbox"

    def run(**tables):
        for name, rows in tables.items():
            write_rows(
                inbox_dir / name / f"{next(file_counter)}.parquet",
                rows,
                RAW_TABLES[name],
            )
        empty_campaign = Campaign(spark, tmp_path / "absent")
        live_table = live_merge(
            empty_campaign, Inbox(Location(spark, inbox_dir)), output
        )
        live_table.catch_up()
        return live_table.read()

    return run


def archive_file_row(file_id, flight="k1", revision=0, kind="core.nc"):
    return file_id, f"{file_id}/core_r{revision}_{flight}.nc", flight, kind, at(0)


def airborne_rows(file_id, *times, flight="k1"):
    return [(file_id, flight, at(seconds), True) for seconds in times]


def altitude_row(file_id, seconds, value, flight="k1"):
    return file_id, flight, at(seconds), "sps32", "ALT_GIN", value


def test_readings_are_buffered_until_manifest_arrives_and_remerged_on_updates(deliver):
    early_readings = [
        altitude_row(1, 1, 10.0),
        altitude_row(1, 7, 30.0),
        altitude_row(1, 7200, 5.0),
    ]
    assert deliver(
        core_readings=early_readings, gas_readings=[(9, "k1", at(2), 400.0)]
    ).isEmpty()

    def run_merge(**tables):
        return deliver(**tables).select("ts", "alt_gin", "co2_drymole")

    initial_df = run_merge(
        archive_files=[archive_file_row(1), archive_file_row(9, kind="gas.na")],
        wheel_states=airborne_rows(1, 0, 5),
    )
    assert_rows(initial_df, [(at(0), 10.0, 400.0)])
    extended_df = run_merge(
        wheel_states=airborne_rows(1, 7200), core_readings=[altitude_row(2, 3, 77.0)]
    )
    assert_rows(extended_df, [(at(0), 20.0, 400.0), (at(7200), 5.0, None)])
    calibrated_df = run_merge(
        gas_calibrations=[(9, "k1", "co2", 1.5, 0.1)],
        wheel_states=airborne_rows(2, 0, 9),
    )
    assert_rows(calibrated_df, [(at(0), 20.0, 398.5), (at(7200), 5.0, None)])
    assert_rows(
        run_merge(archive_files=[archive_file_row(2, revision=1)]),
        [(at(0), 77.0, 398.5)],
    )
    assert run_merge(archive_files=[archive_file_row(3, revision=2)]).isEmpty()


def test_particle_timestamps_shift_when_labelled_flight_takeoff_date_changes(deliver):
    def merge_black_carbon(**tables):
        return deliver(**tables).select("flight_id", "ts", "n_bc")

    initial_df = merge_black_carbon(
        archive_files=[archive_file_row(1), archive_file_row(2, "k2")],
        wheel_states=[
            *airborne_rows(1, 10),
            *airborne_rows(2, -DAY, 9000, flight="k2"),
        ],
        core_readings=[
            altitude_row(2, seconds, 1.0, "k2") for seconds in (5000 - DAY, 5000)
        ],
        particle_files=[("SP2_K1.csv", at(0), "secs_bc,mass_bc_ugm3,n_bc\n5003,1,8\n")],
    )
    assert_rows(initial_df, [("k2", at(5000 - DAY), None), ("k2", at(5000), 8.0)])
    shifted_df = merge_black_carbon(wheel_states=airborne_rows(1, -10))
    assert_rows(shifted_df, [("k2", at(5000 - DAY), 8.0), ("k2", at(5000), None)])


def test_retries_are_idempotent_and_only_affected_hours_are_recomputed(deliver, output):
    deliver(
        archive_files=[archive_file_row(1)],
        wheel_states=airborne_rows(1, 0, 90 * DAY),
        core_readings=[altitude_row(1, 1, 10.0), altitude_row(1, 80 * DAY, 1.0)],
    )
    with stopping_at("live_merge_journal/"):
        deliver(core_readings=[altitude_row(1, 2, 20.0)])
    for committed in (False, True):
        with stopping_at("live_merge/", after_finishing=committed):
            deliver()
    actual = deliver(
        core_readings=[altitude_row(1, 3, 60.0)],
        wheel_states=airborne_rows(1, 91 * DAY),
    )
    assert_rows(actual.select("ts", "alt_gin"), [(at(0), 30.0), (at(80 * DAY), 1.0)])
    stale_df = open_journal(output).last("stale")
    assert_rows(
        stale_df.selectExpr("flight_id", "timestamp_seconds(3600 * hour)"),
        [("k1", at(0))],
    )


def test_small_batch_write_volume_is_independent_of_history_size(
    deliver, output, monkeypatch
):
    monkeypatch.setattr(journal, "SEGMENTS_PER_FOLD", 2)
    flight_files = [(n, f"k{n}") for n in range(1, 40)]
    deliver(
        archive_files=[archive_file_row(*file) for file in flight_files],
        wheel_states=[
            row
            for n, flight in flight_files
            for row in airborne_rows(n, 0, DAY, flight=flight)
        ],
        core_readings=[altitude_row(n, 0, 1.0, flight) for n, flight in flight_files],
    )
    for hour in range(1, 4):
        actual = deliver(core_readings=[altitude_row(1, 3600 * hour, 2.0)])
        merge_journal = open_journal(output)
        row_counts = [
            merge_journal.last(name).count()
            for name in ("core_readings", "index", "stale", "labels")
        ]
        assert row_counts == [1, 1, 1, 0]
        assert (
            len(
                {
                    path.rpartition("/")[0]
                    for path in merge_journal.table("index").inputFiles()
                }
            )
            == 2
        )
    assert_rows(actual.groupBy("alt_gin").count(), [(1.0, 39), (2.0, 3)])


def test_output_is_partitioned_by_flight_group_when_pending_updates_exceed_limit(
    deliver, monkeypatch
):
    monkeypatch.setattr(saved_tables, "PENDING_BYTES", 0)
    deliver(
        archive_files=[archive_file_row(1, "k101"), archive_file_row(2, "k201")],
        wheel_states=[
            *airborne_rows(1, 0, 9, flight="k101"),
            *airborne_rows(2, 0, 9, flight="k201"),
        ],
        core_readings=[
            altitude_row(1, 1, 10.0, "k101"),
            altitude_row(2, 1, 20.0, "k201"),
        ],
    )
    actual = deliver(core_readings=[altitude_row(1, 2, 30.0, "k101")])
    assert_rows(actual.select("flight_id", "alt_gin"), [("k101", 20.0), ("k201", 20.0)])
    partitions = {path.split("/")[-2] for path in actual.inputFiles()}
    assert partitions == {"flight_group=k1xx", "flight_group=k2xx"}


def test_journal_compacts_only_small_segments(spark, output, monkeypatch):
    monkeypatch.setattr(journal, "SMALL_SEGMENT_BYTES", 10_000)
    journal_dir = output.files("journal")
    dirs_read = []
    for batch_id in range(40):
        batch_journal = journal.Journal(journal_dir, {"numbers": "id BIGINT"}, ["id"])
        batch_df = spark.range(1 if batch_id else 100_000, numPartitions=1)
        batch_journal.record(
            {"after": batch_id}, lambda: batch_journal.save("numbers", batch_df)
        )
        dirs_read.append(
            {
                path.split("/")[-3]
                for path in batch_journal.table("numbers").inputFiles()
            }
        )
    assert max(map(len, dirs_read)) == 1 + journal.SEGMENTS_PER_FOLD
    assert all("v000001" in dirs for dirs in dirs_read)
    counts_df = batch_journal.table("numbers").groupBy("batch").count()
    assert_rows(counts_df, [(1, 100_000), *((batch, 1) for batch in range(2, 41))])
    assert (
        not {path.split("/")[-1] for path in journal_dir.superseded()} & dirs_read[-1]
    )
