"""Test instrument processing rules and the non-default options that the jobs do not exercise."""

import math

from airmerge.functions.size_bins import bins_from_centres
from airmerge.instruments import core, gas, nox, particles, sizes, track
from airmerge.instruments.manifest import CurrentFiles, Manifest
from airmerge.plans.air_masses.learning import (
    cluster_air_masses,
    train_and_classify_air_masses,
)
from airmerge.plans.campaign import Campaign
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import RAW_TABLES
from tests.support import assert_rows, at, collect_rows


def current(table, *files):
    listing = [
        (file_id, path, flight, "core.nc", at(0)) for file_id, path, flight in files
    ]
    return CurrentFiles.of(table(RAW_TABLES["archive_files"], listing))


def test_manifest_keeps_tied_revisions_and_combines_their_intervals(table):
    files = current(
        table, (1, "x_r2", "a"), (2, "x_r10", "a"), (3, "y_r10", "a"), (4, "x", "b")
    )
    states = [(1, 0, True), (2, 5, None), (2, 10, True), (2, 20, False), (3, 30, True)]
    wheel_states_df = table(
        RAW_TABLES["wheel_states"], [(f, "a", at(s), up) for f, s, up in states]
    )
    assert_rows(
        Manifest.of(files, wheel_states_df)
        .table()
        .select("file_id", "revision", "start_ts", "end_ts"),
        [(2, 10, at(10), at(30)), (3, 10, at(10), at(30)), (4, 0, None, None)],
    )


def test_particle_readings_are_assigned_to_flights_by_timestamp_not_label(table):
    flights = [
        ("a", at(100), at(200)),
        ("b", at(300), at(400)),
        ("c", at(400), at(500)),
    ]
    manifest = Manifest(
        current(table),
        table("flight_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP", flights),
    )
    readings = [
        *(("a", seconds) for seconds in (100, 250, 400, None)),
        ("unknown", 100),
    ]
    actual = particles.assign_flights(
        table("label STRING, seconds DOUBLE", readings), manifest
    )
    assert_rows(
        actual.select("ts", "flight_id"),
        [(at(100), "a"), (at(400), "b"), (at(400), "c")],
    )


def test_resample_core_supports_custom_channels_and_period(table):
    readings = [
        (1, "sps32", "PS_RVSM", 300.0),
        (59, "Time", "CABIN_T", 293.0),
        (59, "sps32", "CABIN_T", 0.0),
        (61, "Time", "CABIN_T", 294.0),
        (121, "sps32", "PS_RVSM", math.nan),
    ]
    df = table(
        RAW_TABLES["core_readings"], [(1, "a", at(s), *rest) for s, *rest in readings]
    )
    actual = core.resample_core(
        df, 60, core.Channels(fast=("PS_RVSM",), slow=("CABIN_T",))
    )
    assert_rows(actual, [("a", at(0), 300.0, 293.0), ("a", at(120), None, None)])


def test_stricter_quality_threshold_drops_ticks_with_worse_or_null_flags(table):
    flags = {0: 0.0, 1: 1.0, 2: 2.0, 3: 3.0, 4: None}
    rows = [(1, "a", at(second), "no_flag", flag) for second, flag in flags.items()]
    df = table(RAW_TABLES["nox_readings"], rows)
    for max_flag, expected in {
        nox.GOOD: [0],
        nox.REDUCED: [0, 1],
        nox.SUSPECT: [0, 1, 2, 4],
    }.items():
        assert_rows(
            nox.get_screened_ticks(df, max_flag).select("ts"),
            [(at(s),) for s in expected],
        )


def test_gas_bias_correction_is_applied_per_file(table):
    files = current(table, (1, "x", "a"), (2, "y", "a"))
    readings = [
        (file_id, "a", at(file_id), 400.0, 1900.0, 0, None) for file_id in (1, 2, 3)
    ]
    calibrated_df = gas.calibrate_readings(
        table(RAW_TABLES["gas_readings"], readings),
        table(RAW_TABLES["gas_calibrations"], [(1, "a", "co2", 2.0, 0.5)] * 2),
        files,
    )
    expected = [("a", at(0), 399.0, 1900.0, 0.0, None, 2.0, None, 0.5, None)]
    assert_rows(gas.resample_gas(calibrated_df), expected)


def test_level_flight_uses_two_row_lag_regardless_of_time_gap(table):
    altitudes = {0: 9000, 10: 9005, 20: 9019, 30: 9025, 900000: 9030}
    rows = [("a", at(second), altitude) for second, altitude in altitudes.items()]
    features_df = track.with_flight_features(
        table("flight_id STRING, ts TIMESTAMP, alt_gin DOUBLE", rows)
    )
    level_flags = [
        flag for _, flag in sorted(collect_rows(features_df.select("ts", "is_level")))
    ]
    assert level_flags == [None, None, True, False, True]


def test_regrid_scans_supports_custom_bin_centres(table):
    schema = "path STRING, scan INT, seconds DOUBLE, diameters ARRAY<DOUBLE>, counts ARRAY<DOUBLE>"
    scans_df = table(schema, [("f", 1, 5.0, [10, 100, 1000], [7, 7, 999])])
    actual = sizes.regrid_scans(scans_df, bins_from_centres("array(10, 100)"))
    assert_rows(
        actual.select("bin_no", "width", "n_out"), [(1, 1.5, 7.0), (2, 2.5, 7.0)]
    )


def test_held_out_labels_affect_accuracy_but_not_predictions(
    spark, awkward_dir, tmp_path
):
    campaign = Campaign(spark, awkward_dir)
    output = OutputFolder(spark, tmp_path)
    merged_df = campaign.merged.checkpoint()
    labels_df = campaign.archive.table("air_mass_labels")
    mislabelled_df = labels_df.selectExpr(
        "* EXCEPT (air_mass)", "IF(flight_id = 'a2', 'smoke', air_mass) AS air_mass"
    )
    first_df, second_df = (
        train_and_classify_air_masses(merged_df, df, output)
        for df in (labels_df, mislabelled_df)
    )
    assert_rows(first_df.drop("label"), second_df.drop("label"))
    accuracy_df = output.table("air_mass_accuracy").read()
    assert_rows(accuracy_df.select("label", "accuracy"), [("smoke", 0.0)])


def test_clustering_scales_constant_channel_to_zero(table):
    schema = "flight_id STRING, ts TIMESTAMP, o3_teco DOUBLE, rh_liq DOUBLE, ch4_drymole DOUBLE"
    rows = [
        ("a", at(0), 400, 0.1, 1800),
        ("a", at(10), 60, 0.1, 2000),
        ("a", at(20), 1, 2, None),
    ]
    clustered_df, model_df = cluster_air_masses(table(schema, rows))
    assert_rows(
        clustered_df,
        [("a", at(0), 1.0, 0.0, -1.0, 2), ("a", at(10), -1.0, 0.0, 1.0, 1)],
    )
    assert_rows(
        model_df.filter("cluster_no = 2").select("channel", "mean", "sd", "z_mean"),
        [
            ("o3_teco", 230.0, 170.0, 1.0),
            ("rh_liq", 0.1, 0.0, 0.0),
            ("ch4_drymole", 1900.0, 100.0, -1.0),
        ],
    )
