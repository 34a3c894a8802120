"""Streaming tests for late-arriving rows that update saved results, and for mid-batch failures."""

from itertools import count

import pytest

from airmerge.cli import main
from airmerge.plans.campaign import Campaign
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import RAW_TABLES
from airmerge.sources.storage import Location
from airmerge.streaming import flights, means
from airmerge.streaming.live_table import Inbox
from tests.awkward_archive import write_archive
from tests.support import assert_rows, at, stopping_at, write_rows

SQUARE = [(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]


@pytest.fixture(scope="module")
def one_flight(spark, tmp_path_factory):
    tables = {
        "archive_files": [(1, "core.nc", "f", "core.nc", at(0))],
        "wheel_states": [(1, "f", at(0), True), (1, "f", at(10**7), True)],
        "gas_calibrations": [(1, "f", "ch4", 50.0, 1.0)],
        "region_vertices": [
            ("square", seq, *vertex) for seq, vertex in enumerate(SQUARE)
        ],
    }
    return write_archive(tmp_path_factory.mktemp("one-flight"), tables)


@pytest.fixture
def deliver(spark, one_flight, tmp_path):
    """Write rows to the inbox, run a new stream from its checkpoint, and return its output."""
    file_counter = count()

    def write_and_process(job, **tables):
        for name, rows in tables.items():
            path = tmp_path / "inbox" / name / f"{next(file_counter)}.parquet"
            write_rows(path, rows, RAW_TABLES[name])
        inbox = Inbox(Location(spark, tmp_path / "inbox"))
        live_table = job(
            Campaign(spark, one_flight), inbox, OutputFolder(spark, tmp_path / "out")
        )
        live_table.catch_up()
        return live_table.read()

    return write_and_process


def core(seconds, name, value):
    return 1, "f", at(seconds), "sps32" if name.endswith("GIN") else "Time", name, value


def nox(seconds, **values):
    return [(1, "f", at(seconds), name, float(value)) for name, value in values.items()]


@pytest.mark.parametrize("saved", [False, True])
def test_failed_batch_is_applied_exactly_once(deliver, saved):
    job = means.live_core_means
    deliver(
        job, core_readings=[core(1, "ALT_GIN", 10.0), core(9 * 10**6, "ALT_GIN", 1.0)]
    )
    with stopping_at("live_core_means/", after_finishing=saved):
        deliver(job, core_readings=[core(2, "ALT_GIN", 20.0)])
    result_df = deliver(job, core_readings=[core(3, "ALT_GIN", 60.0)])
    assert_rows(
        result_df.select("ts", "alt_gin"), [(at(0), 30.0), (at(9 * 10**6), 1.0)]
    )


def test_late_invalid_flag_retracts_tick_and_empty_bucket(deliver):
    job = means.live_nox_detection
    assert deliver(job).isEmpty()
    initial_rows = [
        *nox(1, no_mr=10, no_u=1),
        *nox(2, no_mr=90, no_u=1),
        *nox(15, no_mr=7),
    ]
    assert deliver(job, nox_readings=initial_rows).count() == 2
    late_rows = [*nox(1, no_lod=4), *nox(2.05, no_flag=3), *nox(15, no_flag=3)]
    assert_rows(
        deliver(job, nox_readings=late_rows),
        [("f", at(0), "no", 1, 10.0, 1.0, 4.0, False)],
    )


def test_gas_readings_are_emitted_only_after_core_readings_arrive(deliver):
    job = means.live_core_with_gas
    assert deliver(job, gas_readings=[(1, "f", at(4), 400.0, 1920.0)]).isEmpty()
    core_rows = [
        core(1, "ALT_GIN", 9000.0),
        core(1, "O3_TECO", 350.0),
        core(1, "RH_LIQ", 5.0),
    ]
    expected = [("f", at(0), 9000.0, 350.0, 5.0, 400.0, 1870.0, True)]
    assert_rows(deliver(job, core_readings=core_rows), expected)


def test_only_a_higher_revision_replaces_the_current_files(deliver):
    def deliver_files(*revisions):
        files = [
            (file_id, f"core_r{r}.nc", "f", "core.nc", at(0))
            for file_id, r in revisions
        ]
        result_df = deliver(flights.live_current_files, archive_files=files)
        return result_df.select("file_id", "n_superseded")

    assert_rows(deliver_files((1, 2), (2, 2), (3, 1)), [(1, 1), (2, 1)])
    with stopping_at("live_current_files/", after_finishing=True):
        deliver_files((4, 10))
    assert_rows(deliver_files((5, 9), (6, 10)), [(4, 4), (6, 4)])


def test_late_row_merges_two_sessions(deliver):
    def deliver_airborne(*times):
        rows = [(1, "f", at(seconds), True) for seconds in times]
        return deliver(flights.live_airborne_sessions, wheel_states=rows)

    assert deliver_airborne(3570, 3585, 3615, 3631).count() == 3
    assert_rows(
        deliver_airborne(3600, 3585),
        [("f", at(3570), at(3615), 4), ("f", at(3631), at(3631), 1)],
    )


def test_late_reading_completes_position_fix_or_moves_it_out_of_region(deliver):
    def deliver_positions(*rows):
        return deliver(flights.live_region_coverage, core_readings=rows)

    assert deliver_positions(core(1, "LAT_GIN", 0.5), core(1, "LON_GIN", 0.5)).isEmpty()
    assert_rows(
        deliver_positions(core(1, "ALT_GIN", 7.0)),
        [("f", "square", 1, at(1), at(1), 7.0)],
    )
    assert deliver_positions(core(1, "LAT_GIN", 1.5)).isEmpty()


def test_reading_received_before_manifest_update_is_recovered(spark, tmp_path):
    archive_files = [(1, "core.nc", "f", "core.nc", at(0))]
    data_dir = write_archive(tmp_path / "raw", {"archive_files": archive_files})
    output = OutputFolder(spark, tmp_path / "out")

    def set_landing_time(seconds):
        rows = [(1, "f", at(0), True), (1, "f", at(seconds), True)]
        write_rows(
            tmp_path / "raw" / "wheel_states.parquet", rows, RAW_TABLES["wheel_states"]
        )

    def write_and_follow(*times):
        for seconds in times:
            path = tmp_path / "inbox" / "core_readings" / f"{seconds}.parquet"
            write_rows(
                path, [core(seconds, "ALT_GIN", 1.0)], RAW_TABLES["core_readings"]
            )
        main(
            [
                "follow",
                "live_core_means",
                data_dir,
                str(tmp_path / "inbox"),
                output.location.path,
            ]
        )
        return output.live("live_core_means").read().select("ts")

    set_landing_time(20)
    assert_rows(write_and_follow(5, 35), [(at(0),)])
    assert_rows(write_and_follow(15), [(at(0),), (at(10),)])
    assert output.files("live_core_means").numbers() == [1]
    set_landing_time(40)
    assert_rows(write_and_follow(), [(at(0),), (at(10),), (at(30),)])
