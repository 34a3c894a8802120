"""Tests for interrupting, resuming, rerunning and updating jobs that write tables."""

from pathlib import Path

import pytest

from airmerge import jobs
from airmerge.cli import main
from airmerge.plans.campaign import Campaign
from airmerge.plans.canisters.laboratory import merge_lab_delivery
from airmerge.plans.merge.stages import STAGES, CampaignRun
from airmerge.plans.merge.update import update_merge
from airmerge.sources.archive import InputError
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import RAW_TABLES
from airmerge.sources.storage import Location
from tests.awkward_archive import build_edge_case_tables, write_archive
from tests.support import (
    assert_matches_statement,
    assert_rows,
    at,
    run_statement,
    stopping_at,
    write_rows,
)


def start(spark, data_dir, output_dir):
    return CampaignRun(Campaign(spark, data_dir), OutputFolder(spark, output_dir))


def test_interrupted_run_resumes_and_builds_report(
    spark, awkward_dir, tmp_path, capsys
):
    with stopping_at("campaign_merge/"):
        start(spark, awkward_dir, tmp_path).run()
    assert list(tmp_path.glob("campaign_merge/*/flight_group=*/*.parquet"))

    run = start(spark, awkward_dir, tmp_path)
    assert run.run() == ["campaign_merge", "canister_merge"]
    for stage in STAGES:
        assert_matches_statement(
            run.output.table(stage.name).read(), stage.name, awkward_dir
        )
        if stage.published:
            published_df = run.output.csv(stage.name).read(line_breaks=True)
            assert_matches_statement(published_df, stage.name, awkward_dir)

    files = sorted(tmp_path.rglob("*"))
    assert main(["merge", awkward_dir, str(tmp_path)]) == 0
    assert "up to date" in capsys.readouterr().out
    assert sorted(tmp_path.rglob("*")) == files

    assert main(["report", awkward_dir, str(tmp_path)]) == 0
    rerun_df = jobs.report_run(spark, awkward_dir, str(tmp_path))
    assert_matches_statement(rerun_df, "report_run", awkward_dir)
    for name in Location(spark, tmp_path / "report").names():
        assert_matches_statement(
            run.output.table(f"report/{name}").read(), name, awkward_dir
        )
    assert run.output.table("campaign_merge").versions.numbers() == [1, 2]


def test_update_writes_only_affected_flights_and_resumes_after_failure(spark, tmp_path):
    tables = build_edge_case_tables()
    all_files = tables["archive_files"]
    initial_files = [file for file in all_files if file[1] != "gas_r1_n1.na"]
    data_dir = write_archive(
        tmp_path / "raw", {**tables, "archive_files": initial_files}
    )
    start(spark, data_dir, tmp_path).run()

    write_rows(
        Path(data_dir) / "archive_files.parquet", all_files, RAW_TABLES["archive_files"]
    )
    with stopping_at("campaign_merge/"):
        update_merge(start(spark, data_dir, tmp_path))
    run = start(spark, data_dir, tmp_path)
    assert_rows(update_merge(run), [("n1",)])
    merge_table = run.output.table("campaign_merge")
    written_df = spark.read.parquet(merge_table.versions.require().path)
    assert_rows(written_df.select("flight_id").distinct(), [("n1",)])

    assert update_merge(run).isEmpty()
    assert_matches_statement(merge_table.read(), "campaign_merge", data_dir)
    assert run.run() == ["canister_merge"]


def test_update_applies_late_rows_calibrations_and_corrections(spark, tmp_path):
    flights = [(1, "f"), (2, "g")]
    tables = {
        "archive_files": [
            (n, f"core_{name}.nc", name, "core.nc", at(0)) for n, name in flights
        ],
        "wheel_states": [
            (n, name, at(n * s), True) for n, name in flights for s in (100, 120)
        ],
        "gas_readings": [(2, "g", at(200), 400.0)],
    }

    def write_part(name, part, *rows):
        write_rows(
            tmp_path / f"{name}.parquet" / f"{part}.parquet", rows, RAW_TABLES[name]
        )

    def altitude_row(flight_index, seconds, value):
        return *flights[flight_index], at(seconds), "sps32", "ALT_GIN", value

    def create_run():
        campaign = Campaign(spark, str(tmp_path), str(export_path.parent))
        return CampaignRun(campaign, OutputFolder(spark, tmp_path / "out"))

    def assert_update(affected_flights, *expected_rows):
        assert_rows(
            update_merge(create_run()), [(flight,) for flight in affected_flights]
        )
        merged_df = create_run().output.table("campaign_merge").read()
        assert_rows(
            merged_df.select("alt_gin", "co2_drymole", "org"), list(expected_rows)
        )

    for name in RAW_TABLES:
        write_part(name, 0, *tables.get(name, []))
    export_path = tmp_path / "exports" / "_AMS.csv"
    export_path.parent.mkdir()
    export_path.write_text("secs,org_f\n100,2.0")
    write_part(
        "core_readings", 0, altitude_row(0, 100, 10.0), altitude_row(1, 200, 7.0)
    )
    create_run().build_stages(STAGES[:-1])

    write_part(
        "core_readings", 1, altitude_row(0, 101, 30.0), altitude_row(0, 110, 5.0)
    )
    assert_update("f", (20.0, None, 2.0), (5.0, None, None), (7.0, 400.0, None))
    write_part("gas_calibrations", 1, (2, "g", "co2", 1.0))
    export_path.write_text("secs,org_f\n100,9.0")
    assert_update("fg", (20.0, None, 9.0), (5.0, None, None), (7.0, 399.0, None))
    write_part("core_readings", 1, altitude_row(1, 201, 9.0))
    assert_update("fg", (10.0, None, 9.0), (8.0, 399.0, None))
    assert create_run().build_stages(STAGES[:-1]) == []


def test_invalid_input_fails_run_before_any_write(spark, tmp_path, capsys):
    data_dir = write_archive(tmp_path / "raw", {})
    write_rows(Path(data_dir) / "gas_readings.parquet", [], "file_id BIGINT")
    assert main(["merge", data_dir, str(tmp_path / "out")]) == 1
    assert "gas_readings: column flight_id is missing" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_corrupt_file_error_names_instrument_table(spark, tmp_path):
    data_dir = write_archive(tmp_path / "raw", build_edge_case_tables())
    path = Path(data_dir) / "nox_readings.parquet"
    # Deliberately corrupt the data pages but keep the footer, so that only the scan fails.
    path.write_bytes(b"PAR1" + bytes(5000) + path.read_bytes()[5004:])
    with pytest.raises(InputError, match="nox_readings: cannot be read"):
        jobs.campaign_merge(spark, data_dir, str(tmp_path))
    assert OutputFolder(spark, tmp_path).table("campaign_merge").note() is None


def test_lab_delivery_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    lab_df = Campaign(spark, awkward_dir).lab
    output = OutputFolder(spark, tmp_path)
    for delivery_filter in ("sample_id >= 64", "sample_id < 64", "sample_id < 66"):
        merge_lab_delivery(lab_df.filter(delivery_filter), output)
    latest_df = output.table("canister_analyses").read()
    assert_matches_statement(latest_df, "canister_reanalysis_upsert", awkward_dir)
    identified_df = lab_df.dropna(
        subset=["swas_case", "swas_bottle", "start_sample_date_time"]
    )
    assert_rows(
        output.table("unidentified_analyses").read().select("sample_id"),
        lab_df.join(identified_df, "sample_id", "anti").select("sample_id"),
    )


def test_accepted_readings_are_deduplicated_and_saved_by_flight(
    spark, awkward_dir, tmp_path
):
    jobs.readings_validation(spark, awkward_dir, str(tmp_path))
    saved_df = (
        OutputFolder(spark, tmp_path).table("validated_readings").read_flight("a1")
    )
    columns = ["source", "ts", "name", "value"]
    expected = {
        tuple(row[name] for name in columns)
        for row in run_statement("airborne_readings", awkward_dir).to_pylist()
        if row["flight_id"] == "a1"
        and row["value"] is not None
        and abs(row["value"]) <= 1e6
    }
    actual = (
        saved_df.filter("status = 'accepted'").select(*columns).toArrow().to_pylist()
    )
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_cli_lists_jobs_and_saves_results(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "smoke_plumes" in capsys.readouterr().out
    assert main(["job", "flight_manifest", awkward_dir, str(tmp_path), "--csv"]) == 0
    saved_df = OutputFolder(spark, tmp_path).csv("results/flight_manifest").read()
    assert_matches_statement(saved_df, "flight_manifest", awkward_dir)


def test_report_table_builds_from_saved_merge_without_raw_readings(
    spark, awkward_dir, tmp_path
):
    start(spark, awkward_dir, tmp_path).build_stages(STAGES[:-1])
    lookups = {
        name: build_edge_case_tables()[name]
        for name in ("flight_list", "region_vertices")
    }
    lookup_dir = write_archive(tmp_path / "without readings", lookups)
    assert (
        main(
            [
                "job",
                "region_altitude_summary",
                lookup_dir,
                str(tmp_path),
                "--from-saved",
            ]
        )
        == 0
    )
    saved_df = (
        OutputFolder(spark, tmp_path).table("results/region_altitude_summary").read()
    )
    assert_matches_statement(saved_df, "region_altitude_summary", awkward_dir)


def test_nox_tick_filters_are_pushed_down(spark, awkward_dir, capsys):
    excerpt_df = jobs.nox_ticks(
        spark, awkward_dir, "a1", (at(35500), at(35601)), worst_flag=0
    )
    expected = [
        tuple(row.values())
        for row in run_statement("nox_ticks", awkward_dir).to_pylist()
        if row["flight_id"] == "a1"
        and at(35500) <= row["ts"] <= at(35601)
        and row["flag"] == 0
    ]
    assert len(expected) > 20
    assert_rows(
        excerpt_df.drop("ts"), [(flight, *rest) for flight, _, *rest in expected]
    )
    excerpt_df.explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.split("nox_readings.parquet")[1].splitlines()[1]
    )
    assert (
        "EqualTo(flight_id,a1)" in pushed_filters
        and "LessThanOrEqual(ts," in pushed_filters
    )


def test_cli_accepts_size_bounds_and_lab_dir(spark, awkward_dir, tmp_path):
    (tmp_path / "lab").mkdir()
    (tmp_path / "lab" / "a.csv").write_text("flight,ethane_ppb_v,ethane_flag\nK1,2,0")

    def run_job(name, *options):
        assert main(["job", name, awkward_dir, str(tmp_path), *options]) == 0
        return OutputFolder(spark, tmp_path).table(f"results/{name}").read()

    bins_df = run_job("size_distributions", "--bounds-nm", "10", "100", "1000")
    assert_rows(
        bins_df.select("diameter_start", "diameter_end").distinct(),
        [(1.0, 2.0), (2.0, 3.0)],
    )
    species_df = run_job("lab_species_long", "--lab-dir", str(tmp_path / "lab"))
    assert_rows(species_df.select("species", "value"), [("ethane", 2.0)])
