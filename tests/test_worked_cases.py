"""Test jobs on small archives against hand-computed results: ties, nulls and boundaries."""

import math

import pytest

from airmerge import jobs
from airmerge.plans.nox.exhaust import find_exhaust
from tests.awkward_archive import COMPOUNDS, write_archive
from tests.support import assert_rows, at

# Flights a and b each have one file. Their airborne intervals are (start, end) in seconds.
AIRBORNE = {"a": (0, 200), "b": (1000, 1200)}
FILE_KEYS = {"a": (1, "a"), "b": (2, "b")}
SQUARE = [(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]
BASE_TABLES = {
    "archive_files": [
        (n, f"{name}_r5.nc", name, "core.nc", at(0)) for n, name in FILE_KEYS.values()
    ],
    "wheel_states": [
        (*FILE_KEYS[name], at(s), True)
        for name, bounds in AIRBORNE.items()
        for s in bounds
    ],
    "region_vertices": [("square", seq, *vertex) for seq, vertex in enumerate(SQUARE)],
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on the two-flight base tables plus any extra rows."""

    def run_job(job, **extra_rows):
        tables = {
            name: [*BASE_TABLES.get(name, []), *extra_rows.get(name, [])]
            for name in {*BASE_TABLES, *extra_rows}
        }
        return job(spark, write_archive(tmp_path_factory.mktemp("worked"), tables))

    return run_job


def core(flight, times, **values):
    groups = {name: "sps32" if name.endswith("GIN") else "Time" for name in values}
    return [
        (*FILE_KEYS[flight], at(s), groups[key], key, values[key])
        for s in times
        for key in values
    ]


def in_region_rows(flight, times, altitude, **values):
    return core(flight, times, LAT_GIN=0.5, LON_GIN=0.5, ALT_GIN=altitude, **values)


def nitric_oxide_rows(flight, times, **values):
    return [
        (*FILE_KEYS[flight], at(s), f"no_{name}", values[name])
        for s in times
        for name in values
    ]


def canister_row(sample_id, start, stop, flight="A", case="B1", **valid_values):
    results = (
        x
        for name in COMPOUNDS
        for x in (valid_values.get(name), None, 0 if name in valid_values else 1)
    )
    return (
        sample_id,
        "lab.csv",
        at(start),
        at(stop),
        None,
        None,
        flight,
        case,
        1,
        *results,
    )


def export_file_row(name, header, values):
    lines = (f"{10 * step},{value}" for step, value in enumerate(values))
    return name, at(0), "\n".join([header, *lines])


def test_revisions_are_compared_and_counted(run):
    files = [
        (3, "r4/core_r4.nc", "a", "core.nc", at(9)),
        (4, "core_r5.nc", "b", "core.nc", at(1)),
    ]
    new = [(1, 0, 1.0), (1, 1, 2.0), (1, 1, 7.0), (1, 2, 3.0), (1, 3, math.nan)]
    old = [(3, 0, 1.0), (3, 1, 2.0), (3, 3, 4.0)]
    readings = [
        (file_id, "a", at(s), "Time", "X", value) for file_id, s, value in new + old
    ]
    diff_df = run(jobs.revision_diff, archive_files=files, core_readings=readings)
    assert_rows(diff_df, [("a", "core.nc", "X", 1, 1, 1, 1, 5.0)])
    completeness_df = run(
        jobs.archive_completeness, archive_files=files, flight_list=[("p",)]
    )
    assert completeness_df.count() == 12
    assert_rows(
        completeness_df.filter("file_type = 'core.nc'").drop("file_type"),
        [
            ("a", False, 2, 1, 5, at(9), "ok"),
            ("b", False, 2, 2, 5, at(1), "tied"),
            ("p", True, 0, 0, None, None, "missing"),
        ],
    )


def test_dropouts_require_gap_longer_than_ten_seconds(run):
    readings = core("a", [10, 20.5, 190], X=1.0) + core("a", [100], X=None, Y=math.nan)
    assert_rows(
        run(jobs.channel_dropouts, core_readings=readings).drop("source", "flight_id"),
        [("X", at(10), at(20.5), 10.5), ("X", at(20.5), at(190), 169.5)]
        + [("Y", at(0), at(200), 200.0)],
    )


def test_averaging_four_ticks_exactly_meets_limit_of_detection(run):
    flags = {0: 0, 0.1: 0, 0.2: 1, 0.3: None}
    ticks = [
        row
        for s, flag in flags.items()
        for row in nitric_oxide_rows("a", [s], mr=7, u=2, lod=10, flag=flag)
    ]
    ticks += nitric_oxide_rows("a", [15], mr=12, lod=10, flag=2) + nitric_oxide_rows(
        "a", [30], mr=99, u=1, lod=1, flag=3
    )
    assert_rows(
        run(jobs.lod_recovery, nox_readings=ticks).drop("flight_id", "species"),
        [
            (100, 5, 4, 0, 0.0),
            (1000, 2, 1, 1, 1.0),
            (10000, 2, 1, 1, 1.0),
            (60000, 1, 0, 0, None),
        ],
    )
    assert_rows(
        run(jobs.nox_quality_levels, nox_readings=ticks).drop("flight_id", "species"),
        [("good", 2, 7.0, 1, 0), ("reduced", 3, 7.0, 1, 0), ("suspect", 5, 8.0, 2, 1)],
    )


def test_detects_and_corrects_synthetic_inlet_lag(run):
    signal = {second: 100.0 * (second == 28) for second in range(60)}
    tables = {
        "nox_readings": [
            row
            for s, value in signal.items()
            for row in nitric_oxide_rows("a", [s], mr=value)
        ],
        "gas_readings": [
            (*FILE_KEYS["a"], at(s + 4), 400 + value) for s, value in signal.items()
        ],
    }
    assert_rows(run(jobs.inlet_lag, **tables), [("a", 4, 1.0, 60)])
    corrected_df = run(jobs.lag_corrected_gas, **tables).select(
        "ts", "lag_s", "co2_drymole"
    )
    assert_rows(
        corrected_df,
        [(at(s), 4, 410.0 if s == 20 else 400.0) for s in range(0, 60, 10)],
    )


def test_plot_envelope_keeps_earliest_peak(run):
    values = {0: 3, 0.1: 9, 0.2: 9, 0.3: 1, 0.4: 2, 0.5: 5, 99.9: 6}
    ticks = [
        row
        for s, value in values.items()
        for row in nitric_oxide_rows("a", [s], mr=value)
    ]
    envelope_df = run(jobs.nox_plot_envelope, nox_readings=ticks).drop(
        "flight_id", "species"
    )
    assert_rows(envelope_df.select("slot", "n_ticks"), [(0, 5), (1, 1), (199, 1)])
    assert_rows(
        envelope_df.filter("slot = 0"),
        [(0, 5, at(0), at(0.4), 3.0, 2.0, 1.0, 9.0, at(0.1))],
    )


def test_computes_gradient_from_double_flight_level_samples(run):
    times_a = range(0, 50, 10)
    times_b = range(1030, 1060, 10)
    low_altitude_rows = in_region_rows("b", range(1000, 1030, 10), 8000)
    ticks = nitric_oxide_rows("a", [20], mr=10, u=1, lod=10) + nitric_oxide_rows(
        "a", [30, 40], mr=11, u=1, lod=10
    )
    tables = {
        "core_readings": in_region_rows("a", times_a, 9000)
        + low_altitude_rows
        + in_region_rows("b", times_b, 9500),
        "nox_readings": ticks
        + nitric_oxide_rows("b", range(1000, 1060, 10), mr=31, u=1, lod=10),
    }
    samples_df = run(jobs.region_level_samples, **tables).select(
        "ts", "alt_band", "mr", "elapsed_s"
    )
    assert_rows(
        samples_df,
        [(at(30), 9000, 11.0, 0), (at(40), 9000, 11.0, 10), (at(1050), 10000, 31.0, 0)],
    )
    assert_rows(
        run(jobs.double_flight_comparison, **tables),
        [("a", "square", "no", "b", 2, 1, 11.0, 31.0, 9000.0, 9500.0, 40.0)],
    )


def test_methane_fit_breaks_ties_by_lowest_threshold(run):
    core_rows = core("a", [0], ALT_GIN=9000, O3_TECO=400, RH_LIQ=5)
    core_rows += core("a", [10], ALT_GIN=9000, O3_TECO=300, RH_LIQ=5)
    gas_rows = [
        (*FILE_KEYS["a"], at(0), None, 1850.0),
        (*FILE_KEYS["a"], at(10), None, 1900.0),
    ]
    scores_df = run(
        jobs.methane_threshold_fit, core_readings=core_rows, gas_readings=gas_rows
    )
    assert_rows(
        scores_df.filter("threshold IN (1850, 1901) OR is_best"),
        [(1850, 0, 0, 1, 1, 0.0, False), (1851, 1, 0, 0, 1, 1.0, True)]
        + [(1901, 1, 1, 0, 0, 2 / 3, False)],
    )


def test_label_audit_uses_closed_intervals(run):
    samples = [(1, 200, 210, " A "), (2, 201, 210), (3, 9, 8)]
    samples += [(4, 190, 1010, None), (5, 199, 1002, "x")]
    assert_rows(
        run(
            jobs.canister_label_audit,
            lab_samples=[canister_row(*sample) for sample in samples],
        ),
        [
            (1, "a", 1, "ok", "a"),
            (2, "a", 0, "on_ground", None),
            (3, "a", 0, "bad_times", None),
        ]
        + [(4, None, 2, "wrong_label", "a"), (5, "x", 2, "wrong_label", "b")],
    )


def test_canister_indices_stacked_composition_and_tracer_correlation(run):
    tables = {
        "core_readings": in_region_rows("a", [0], 9000, O3_TECO=10)
        + in_region_rows("a", [10], 9000, O3_TECO=20),
        "lab_samples": [
            canister_row(1, 0, 5, case=None, ethane=3.0, benzene=-1.0),
            canister_row(2, 0, 5, ethane=3.0, benzene=4.0),
            canister_row(3, 5, 10, ethane=5.0),
            canister_row(4, 11, 19, ethane=9.0),
        ],
    }
    assert_rows(
        run(jobs.canister_locations, **tables).select(
            "sample_id", "region", "bottle_index"
        ),
        [(2, "square", 1), (1, "square", 2), (3, "square", 3), (4, "other", 1)],
    )
    assert_rows(
        run(jobs.canister_composition, **tables)
        .filter("sample_id = 1")
        .drop("region", "flight_id"),
        [
            (1, "benzene", 2, -1.0, 0.0, -1.0, 2.0),
            (1, "ethane", 2, 3.0, -1.0, 2.0, 2.0),
        ],
    )
    assert_rows(
        run(jobs.voc_tracer_correlation, **tables).filter("n_pairs > 0"),
        [
            ("ethane", "o3_teco", 3, 1.0, 0.2, 1.0),
            ("benzene", "o3_teco", 2, None, None, None),
        ],
    )


def test_size_moments_of_two_equal_bins(run):
    scan = ("a.csv", at(0), "d\n1,100,10000\n\nn\n3,3,99\n\nt,tn\n5,24")
    surface = 6 * math.pi * (1e2 + 1e6) / 1e6
    volume = 6 * math.pi * (1e3 + 1e9) / 6e9
    expected = [("a.csv", 1, 12.0, surface, volume, 100.0, 10.0, 0.5)]
    assert_rows(run(jobs.size_moments, particle_files=[scan]), expected)


def test_legs_require_six_level_buckets_and_break_ties_by_lowest_class(run):
    track = core("a", range(0, 50, 10), ALT_GIN=9410) + core(
        "a", range(50, 80, 10), ALT_GIN=9400
    )
    track += core("a", range(80, 150, 10), ALT_GIN=9380) + core("b", [1000], ALT_GIN=-1)
    assert_rows(
        run(jobs.level_legs, core_readings=track),
        [("a", 1, at(20), at(70), 6, 1, 9405.0, None, None, None)],
    )
    occupancy_df = run(jobs.altitude_bin_occupancy, core_readings=track)
    empty_bins = [(200 * bin_index, bin_index + 1, 0, 0, 0) for bin_index in range(46)]
    assert_rows(occupancy_df, [*empty_bins, (9200, 47, 7, 5, 1), (9400, 48, 8, 6, 1)])


def test_detects_synthetic_plume_and_computes_enhancement_ratio(run):
    black_carbon = [0, 0.05, 1, 2, 4, 3, 0, 5] + [0] * 12
    files = [
        export_file_row("SP2_A.csv", "secs_bc,mass_bc_ugm3", black_carbon),
        export_file_row(
            "AMS.csv", "secs,org_a", [1 + 7 * mass for mass in black_carbon]
        ),
    ]
    plumes_df = run(jobs.smoke_plumes, particle_files=files)
    assert_rows(plumes_df, [("a", at(20), at(50), 4, 4.0, 100.0, 18.5)])
    ratios_df = run(jobs.plume_enhancement_ratios, particle_files=files)
    assert_rows(ratios_df, [("a", at(20), "org", 4, 7.0, 1.0)])


def test_exhaust_requires_both_gases_above_threshold_twice_within_five_seconds(table):
    # The first event spans an hour boundary. Seconds 3605 and 3606 only equal a threshold, so 3609 is isolated.
    enhancements = {
        3598: (300, 1),
        3603: (500, 3),
        3605: (200, 9),
        3606: (900, 0.5),
        3609: (900, 9),
    }
    readings = [
        ("a", at(second), 100.0 + nox, 400.0 + co2)
        for second in range(3500, 3700)
        for nox, co2 in [enhancements.get(second, (0, 0))]
    ]
    null_co2_readings = [
        ("b", at(second), 1000.0 * (second < 2), None) for second in range(9)
    ]
    readings_df = table(
        "flight_id STRING, ts TIMESTAMP, nox DOUBLE, co2 DOUBLE",
        readings + null_co2_readings,
    )
    assert_rows(
        find_exhaust(readings_df), [("a", at(3598), at(3603), 2, 800.0, 4.0, 200.0)]
    )


def test_detects_exhaust_when_co2_lag_exceeds_plume_width(run):
    plume = {100: 1.0, 101: 2.0, 102: 1.0}
    nox_rows = [
        (*FILE_KEYS["a"], at(second), name, 50 + slope * plume.get(second, 0.0))
        for second in range(200)
        for name, slope in (("no_mr", 700), ("no2_mr", 300))
    ]
    gas_rows = [
        (*FILE_KEYS["a"], at(second), 400 + plume.get(second - 7, 0.0))
        for second in range(200)
    ]
    ratios_df = run(
        jobs.exhaust_emission_ratios, nox_readings=nox_rows, gas_readings=gas_rows
    )
    assert_rows(ratios_df, [("a", at(100), at(102), 3, 4000.0, 4.0, 1000.0)])
