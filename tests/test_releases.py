"""Tests for flight-partitioned tables, their CSV exports and incremental releases."""

import shutil
from pathlib import Path

import pytest

from airmerge.cli import main
from airmerge.operators.changes import count_changes
from airmerge.plans.campaign import Campaign
from airmerge.plans.merge.instruments import merge_saved_instruments, save_instruments
from airmerge.plans.merge.release import publish_release
from airmerge.plans.merge.stages import CampaignRun
from airmerge.sources import tables
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import RAW_TABLES
from tests.awkward_archive import write_archive
from tests.support import (
    assert_matches_statement,
    assert_rows,
    at,
    stopping_at,
    write_rows,
)

VALUE_SCHEMA = "flight_id STRING, v INT"


def list_written_partitions(table_dir, pattern):
    """Return the (version, flight group) pairs of all data files matching the pattern."""
    paths = Path(table_dir).glob(f"v*/*/{pattern}")
    return {
        (int(path.parts[-3][1:]), path.parent.name.partition("=")[2]) for path in paths
    }


def test_replace_flights_reads_and_writes_only_affected_partitions(
    spark, table, tmp_path, capsys
):
    output = OutputFolder(spark, tmp_path)
    target = output.table("t")
    export = output.csv("t")
    rows = [("k101", 1), ("k102", 2), ("k201", 3), ("k301", 4), (None, 5)]
    target.replace_by_flight(table(VALUE_SCHEMA, rows))
    export.mirror(target)

    [unaffected_file] = tmp_path.glob("t/*/flight_group=k2xx/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_text("deliberately corrupted for this test")
    flights_df = table("flight_id STRING", [("k101",), ("k301",), ("k401",), (None,)])
    target.replace_flights(
        flights_df,
        table(VALUE_SCHEMA, [("k101", 6), ("k102", 0), ("k401", 7), (None, 8)]),
    )
    export.mirror(target)
    unaffected_file.write_bytes(original_bytes)

    expected = [("k101", 6), ("k102", 2), ("k201", 3), ("k401", 7), (None, 8)]
    assert_rows(target.read(), expected)
    assert_rows(export.read(), expected)
    assert_rows(target.read(version=1), rows)
    for partitions in (
        list_written_partitions(tmp_path / "t", "*.parquet"),
        list_written_partitions(tmp_path / "t_csv", "*.csv"),
    ):
        assert {group for version, group in partitions if version > 1} == {
            "k1xx",
            "k4xx",
            "xx",
        }
    assert (tmp_path / "t_csv/_CURRENT").read_text().split()[:2] == [
        "v000002/flight_group=k1xx",
        "v000001/flight_group=k2xx",
    ]
    assert [path.rpartition("=")[2] for path in target.superseded()] == [
        "k1xx",
        "k3xx",
        "xx",
    ]
    target.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Join" not in plan


def test_replace_flights_partitions_unpartitioned_table_and_can_empty_it(
    spark, table, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    target = output.table("t")
    export = output.csv("t")
    target.replace(table(VALUE_SCHEMA, [("k101", 1), ("k201", 2)]))
    export.mirror(target)
    target.replace_flights(
        table("flight_id STRING", [("k101",)]), table(VALUE_SCHEMA, [("k101", 3)])
    )
    export.mirror(target)
    assert_rows(export.read(), [("k101", 3), ("k201", 2)])
    target.replace_flights(target.read(), table(VALUE_SCHEMA, []))
    export.mirror(target)
    assert target.read().isEmpty() and export.read().isEmpty()


def test_deferred_upserts_compact_only_affected_partitions_above_size_threshold(
    spark, table, tmp_path, monkeypatch, capsys
):
    output = OutputFolder(spark, tmp_path)
    target = output.table("t")
    export = output.csv("t")
    keys = ["flight_id"]
    target.replace_by_flight(
        table(VALUE_SCHEMA, [("k101", 1), ("k102", 2), ("k201", 3), ("k301", 4)])
    )
    target.upsert(table(VALUE_SCHEMA, [("k102", 5)]), keys)

    def get_plan():
        target.read().explain()
        return capsys.readouterr().out

    def assert_no_active_files_superseded():
        active_files = target.read().inputFiles()
        assert not any(
            f"{path}/" in file for path in target.superseded() for file in active_files
        )

    changes_df = tables.build_replacement_changes(
        table(VALUE_SCHEMA, [("k301", 4)]), table(VALUE_SCHEMA, [("k101", 6)]), keys
    )
    target.upsert(changes_df, keys, {"batch": 1}, defer=True)
    export.mirror(target)
    for df in (target.read(), export.read()):
        assert_rows(df, [("k101", 6), ("k102", 5), ("k201", 3)])
    assert max(list_written_partitions(tmp_path / "t", "*.parquet"))[0] == 2
    assert "BroadcastHashJoin" in get_plan() and "SortMergeJoin" not in get_plan()
    assert not any("k2xx" in file for file in target.read_flight("k101").inputFiles())
    assert_no_active_files_superseded()

    monkeypatch.setattr(tables, "PENDING_BYTES", 0)
    target.upsert(table(VALUE_SCHEMA, [("k401", 7)]), keys, {"batch": 2}, defer=True)
    export.mirror(target)
    for df in (target.read(), export.read()):
        assert_rows(df, [("k101", 6), ("k102", 5), ("k201", 3), ("k401", 7)])
    compacted_groups = {
        group
        for version, group in list_written_partitions(tmp_path / "t", "*.parquet")
        if version > 2
    }
    assert compacted_groups == {"k1xx", "k4xx"} and target.note() == {"batch": 2}
    assert "Join" not in get_plan() and "Exchange" not in get_plan()
    assert_no_active_files_superseded()


@pytest.mark.parametrize("key", ["flight_id", "label"])
def test_failed_compaction_preserves_upserts_and_is_retried(
    spark, table, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(tables, "PENDING_BYTES", 0)
    target = OutputFolder(spark, tmp_path).table("t")
    schema = f"{key} STRING, v INT"
    target.upsert(table(schema, [("k101", 1), ("k201", 2)]), [key], defer=True)
    with stopping_at("t/v000003"):
        target.upsert(table(schema, [("k101", 3)]), [key], {"batch": 1}, defer=True)
    assert target.note() == {"batch": 1}
    target.upsert(table(schema, [("k301", 4)]), [key], defer=True)
    assert_rows(target.read(), [("k101", 3), ("k201", 2), ("k301", 4)])
    latest = target.versions.require()
    assert latest.layers == [latest.number] and bool(latest.parts) == (
        key == "flight_id"
    )


def test_count_changes_ignores_rounding_differences(table):
    schema = "id INT, flight_id STRING, v DOUBLE"
    old_rows = [
        (1, "a", 1e6),
        (2, "a", 0.0),
        (3, "a", None),
        (4, "a", 1.0),
        (5, None, 1.0),
        (6, "b", 1.0),
    ]
    new_rows = [
        (1, "a", 1e6 + 1e-4),
        (2, "a", 2e-9),
        (3, "a", None),
        (4, "a", None),
        (6, "c", 1.0),
    ]
    assert_rows(
        count_changes(table(schema, old_rows), table(schema, new_rows), ["id"]),
        [("a", 4, 0, 0, 2), (None, 0, 0, 1, 0), ("b", 0, 0, 1, 0), ("c", 1, 1, 0, 0)],
    )


def test_release_rewrites_only_changed_partitions_and_resumes_after_failure(
    spark, tmp_path
):
    # File 4 revises k101, and file 5 revises k301 with identical values. Canister 2 is mislabelled.
    files = [(1, "k101", 0, 10.0), (2, "k201", 100, 20.0), (3, "k301", 200, 30.0)]
    files += [(4, "k101", 0, 11.0), (5, "k301", 200, 30.0)]
    archive_files = [
        (n, f"core_r{n}.nc", flight_id, "core.nc", at(n)) for n, flight_id, *_ in files
    ]
    canister_fills = [(1, "K201", 100), (2, "K901", 0), (3, None, 0), (4, "K901", 200)]
    archive = {
        "archive_files": archive_files[:3],
        "wheel_states": [
            (n, flight_id, at(t + 5), True) for n, flight_id, t, _ in files
        ],
        "core_readings": [
            (n, flight_id, at(t + 5), "sps32", "ALT_GIN", alt)
            for n, flight_id, t, alt in files
        ],
        "lab_samples": [
            (
                n,
                "lab",
                at(t),
                at(t + 2),
                None,
                None,
                flight_id,
                None,
                None,
                1.0,
                None,
                0,
            )
            for n, flight_id, t in canister_fills
        ],
    }
    raw_dir = write_archive(tmp_path / "raw", archive)
    out_dir = tmp_path / "out"

    def run_release():
        return publish_release(
            CampaignRun(Campaign(spark, raw_dir), OutputFolder(spark, out_dir))
        )

    assert {
        (row.n_rows == row.n_added, row.republished) for row in run_release().collect()
    } == {(True, True)}
    write_rows(
        Path(raw_dir) / "archive_files.parquet",
        archive_files,
        RAW_TABLES["archive_files"],
    )
    with stopping_at("campaign_merge_csv/", after_finishing=True):
        run_release()
    with stopping_at("change_log/"):
        run_release()
    assert_rows(
        run_release(),
        [
            ("campaign_merge", "k101", 1, 0, 0, 1, True),
            ("campaign_merge", "k201", 1, 0, 0, 0, False),
            ("campaign_merge", "k301", 1, 0, 0, 0, False),
            ("canister_merge", "k201", 1, 0, 0, 0, False),
            ("canister_merge", "k901", 2, 0, 0, 1, True),
            ("canister_merge", None, 1, 0, 0, 1, True),
        ],
    )
    for name, groups in {
        "campaign_merge": {"k1xx"},
        "canister_merge": {"k9xx", "xx"},
    }.items():
        for partitions in (
            list_written_partitions(out_dir / name, "*.parquet"),
            list_written_partitions(out_dir / f"{name}_csv", "*.csv"),
        ):
            assert {group for version, group in partitions if version > 1} == groups
    assert (
        "v000002/flight_group=k1xx"
        in (out_dir / "campaign_merge_csv/_CURRENT").read_text()
    )
    published_df = OutputFolder(spark, out_dir).csv("canister_merge").read()
    assert_rows(
        published_df.select("sample_id", "alt_gin"),
        [(1, 20.0), (2, 11.0), (3, 11.0), (4, 30.0)],
    )

    mtimes_before = {path: path.stat().st_mtime_ns for path in out_dir.rglob("*")}
    assert main(["release", raw_dir, str(out_dir)]) == 0
    assert {
        path: path.stat().st_mtime_ns for path in out_dir.rglob("*")
    } == mtimes_before


def test_saved_instruments_merge_without_shuffle_and_rebuild_independently(
    spark, awkward_dir, tmp_path, capsys
):
    raw_dir = shutil.copytree(awkward_dir, tmp_path / "raw")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    output = OutputFolder(session, tmp_path / "out")

    def save():
        return save_instruments(
            CampaignRun(Campaign(session, raw_dir), output), buckets=5
        )

    calibrations = (raw_dir / "gas_calibrations.parquet").read_bytes()
    write_rows(raw_dir / "gas_calibrations.parquet", [], RAW_TABLES["gas_calibrations"])
    assert save() == ["core", "nox", "gas", "aerosol", "black_carbon"]
    (raw_dir / "gas_calibrations.parquet").write_bytes(calibrations)
    assert save() == ["gas"]

    merged_df = merge_saved_instruments(output)
    merged_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 4 and "Exchange" not in plan
    assert_matches_statement(merged_df, "campaign_merge", awkward_dir)
    assert merge_saved_instruments(output, ["black_carbon"]).columns[-3:] == [
        "rh_liq",
        "mass_bc_ugm3",
        "n_bc",
    ]
    assert not session.catalog.listTables()
    with pytest.raises(ValueError, match="choose instruments"):
        merge_saved_instruments(output, ["lidar"])
