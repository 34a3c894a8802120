"""Tests for ad hoc jobs: excerpts, extracts and products built from input directories."""

import math

import pytest

from airmerge import jobs
from airmerge.cli import main
from airmerge.functions.size_bins import SizeGrid
from airmerge.operators.intervals import DaySegment, build_pushdown_predicate
from airmerge.plans.report.extract import ChannelRequest, extract_saved_data
from airmerge.plans.report.periods import compare_periods
from airmerge.plans.report.products import describe_products, save_products
from airmerge.sources.output import OutputFolder
from airmerge.sources.schemas import RAW_TABLES
from tests.awkward_archive import build_edge_case_tables, write_archive
from tests.support import (
    assert_matches_statement,
    assert_rows,
    at,
    run_statement,
    write_rows,
)

PERIOD_SCHEMA = "flight_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP"


def nitric_oxide_rows(seconds, file_id=2, **values):
    return [
        (file_id, "f", at(seconds), f"no_{name}", float(values[name]))
        for name in values
    ]


@pytest.fixture(scope="module")
def marked_dir(tmp_path_factory):
    """Write an archive with a superseded and a current file for a flight that never took off."""
    intervals = [(at(1), at(3.02)), (at(3), at(4)), (at(4), at(1)), (at(0), None)]
    tables = {
        "archive_files": [
            (n, f"nox_r{n}.nc", "f", "core-nitrates.nc", at(0)) for n in (1, 2)
        ],
        "air_mass_labels": [
            (n, "f", *bounds, "smoke") for n, bounds in enumerate(intervals, 1)
        ],
        "nox_readings": [
            *nitric_oxide_rows(1, file_id=1, mr=99),
            *nitric_oxide_rows(1, mr=5, u=1, lod=4, flag=0),
            *nitric_oxide_rows(2, mr=2e6, flag=1),
            *nitric_oxide_rows(3.02, mr=2, u=1, lod=4),
            *nitric_oxide_rows(3.07, mr=10),
            *nitric_oxide_rows(4, mr=1, flag=3),
        ],
    }
    return write_archive(tmp_path_factory.mktemp("marked"), tables)


def test_nox_excerpts_compute_ticks_per_labelled_interval(spark, marked_dir):
    assert_rows(
        jobs.nox_excerpts(spark, marked_dir).select(
            "label_id", "ts", "mr", "quality", "below_lod"
        ),
        [
            (1, at(1), 5.0, "good", False),
            (1, at(2), 2e6, "reduced", None),
            (1, at(3), 2.0, "suspect", True),
            (2, at(3), 6.0, "suspect", False),
        ],
    )


def test_flight_and_period_filters_are_pushed_down(spark, marked_dir, capsys):
    excerpt_df = jobs.nox_excerpts(
        spark, marked_dir, "f", (at(2), at(9)), quality="reduced"
    )
    excerpt_df.explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.split("nox_readings.parquet")[1].splitlines()[1]
    )
    for predicate in (
        "EqualTo(flight_id,f)",
        "GreaterThanOrEqual(ts,",
        "LessThanOrEqual(ts,",
    ):
        assert predicate in pushed_filters
    assert_rows(excerpt_df.select("label_id", "ts"), [(0, at(2))])


@pytest.mark.parametrize("max_listed", [3, 100])
def test_pushdown_predicate_keeps_all_requested_rows(table, max_listed):
    periods_df = table(
        PERIOD_SCHEMA, [(f"f'{n}", at(10 * n), at(10 * n + 5)) for n in range(40)]
    )
    expected = [(f"f'{n}", at(10 * n + offset)) for n in range(40) for offset in (0, 5)]
    df = table(
        "flight_id STRING, ts TIMESTAMP",
        [*expected, ("f'0", at(-1)), ("f'39", at(396))],
    )
    assert_rows(
        df.filter(build_pushdown_predicate(periods_df, "flight_id", max_listed)),
        expected,
    )
    assert df.filter(
        build_pushdown_predicate(periods_df.limit(0), "flight_id", max_listed)
    ).isEmpty()


def test_extracts_channels_and_reports_without_raw_readings(
    spark, awkward_dir, tmp_path
):
    raw_dir = str(tmp_path / "raw")
    out_dir = str(tmp_path / "out")
    flights = build_edge_case_tables()["flight_list"]
    write_rows(
        tmp_path / "raw" / "flight_list.parquet", flights, RAW_TABLES["flight_list"]
    )
    assert main(["extract", raw_dir, out_dir]) == 1
    merged_df = spark.createDataFrame(run_statement("campaign_merge", awkward_dir))
    OutputFolder(spark, out_dir).table("campaign_merge").replace(merged_df)

    request = ChannelRequest(
        ["ts"], ["CH4", "ps_", "."], ["absent", "ch4_bias"], ["FLAG"]
    )
    assert (
        extract_saved_data(spark, raw_dir, out_dir, request).columns
        == "ts ch4_drymole ch4_uncert ps_rvsm".split()
    )
    assert (
        main(
            [
                "extract",
                raw_dir,
                out_dir,
                "--report",
                "flight_overview",
                "--save-as",
                "mine",
            ]
        )
        == 0
    )
    saved_df = OutputFolder(spark, out_dir).table("results/mine").read()
    assert_matches_statement(saved_df, "flight_overview", awkward_dir)
    with pytest.raises(ValueError, match="give only"):
        extract_saved_data(spark, raw_dir, out_dir, "lod_comparison")


def test_period_queries_read_only_requested_flight_partitions(spark, table, tmp_path):
    ozone = {
        0: 99.0,
        10: 1.0,
        20: 2.0,
        130: 10.0,
        140: None,
        150: 30.0,
        160: 4.0,
        270: 8.0,
        280: 99.0,
    }
    rows = [
        (flight_id, at(t), value)
        for flight_id in ("k101", "k201")
        for t, value in ozone.items()
    ]
    output = OutputFolder(spark, tmp_path)
    merged_df = table("flight_id STRING, ts TIMESTAMP, o3_teco DOUBLE", rows)
    output.table("campaign_merge").replace_by_flight(merged_df)
    for path in tmp_path.rglob("flight_group=k2xx/*.parquet"):
        path.write_text("deliberately corrupted for this test")

    periods = [
        ("k101", at(130), at(150)),
        ("k101", at(150), at(130)),
        ("k101", at(0), None),
    ]
    labelled_periods = [
        (n, *period) for n, period in enumerate([*periods, ("k901", at(0), at(9))])
    ]
    actual = compare_periods(
        output, table(f"label_id INT, {PERIOD_SCHEMA}", labelled_periods), ["o3_teco"]
    )
    unmatched_rows = [(n, 0, 0, None, None) for n in (1, 2, 3)]
    assert_rows(
        actual.drop("name", "flight_id"), [(0, 2, 4, 20.0, 3.0), *unmatched_rows]
    )

    cli_args = [
        "absent",
        str(tmp_path),
        "--flight",
        "k101",
        "--save-as",
        "mine",
        "--period",
    ]
    cli_args += ["2024-03-05T00:02:10", "2024-03-05T00:02:30"]
    assert main(["compare", *cli_args, "--channels", "o3_teco"]) == 0
    assert_rows(
        output.table("results/mine").read(), [(0, "o3_teco", "k101", 2, 4, 20.0, 3.0)]
    )
    assert main(["extract", *cli_args]) == 0
    assert_rows(output.table("results/mine").read(), rows[3:6])


def test_lod_jobs_return_counts_and_series_for_custom_segments(spark, table, tmp_path):
    # Four ticks halve the limit of detection. The spike counts as a tick but is excluded from its bucket.
    ticks = [(1, 4), (2, 4), (3, 4), (4, 2e6), (11, 9), (12, -9), (25, 1), (35, 1)]
    tables = {
        "archive_files": [(2, "core.nc", "f", "core.nc", at(0))],
        "wheel_states": [(2, "f", at(seconds), True) for seconds in (0, 50)],
        "core_readings": [
            (2, "f", at(seconds), "sps32", "ALT_GIN", 1.0) for seconds in (0, 10, 30)
        ],
        "nox_readings": [
            row for t, mr in ticks for row in nitric_oxide_rows(t, mr=mr, u=1, lod=4)
        ],
    }
    raw_dir = write_archive(tmp_path, tables)
    periods = [
        ("both", "f", at(0), at(20)),
        ("late", "f", at(1), at(10)),
        ("none", "g", at(0), None),
    ]
    segments_df = table(f"segment STRING, {PERIOD_SCHEMA}", periods)

    def get_agreement_counts(segments):
        return (
            jobs.lod_segment_agreement(spark, raw_dir, segments)
            .filter("species = 'no'")
            .drop("species")
        )

    late_row = ("f", "late", 2, 0, 0, 1, 1, 0.0)
    expected = [("f", "both", 6, 1, 3, 1, 1, 0.75), late_row]
    assert_rows(
        get_agreement_counts(segments_df),
        [*expected, ("g", "none", 0, 0, 0, 0, 0, None)],
    )
    assert_rows(
        get_agreement_counts([DaySegment("both", -1, 21), DaySegment("late", 9, 10.5)]),
        expected,
    )
    series_df = jobs.lod_segment_agreement(
        spark, raw_dir, segments_df, series=True
    ).filter("segment = 'late'")
    assert_rows(
        series_df.select("resolution", "offset_s", "below_lod"),
        [("10hz", 1.0, False), ("10hz", 2.0, True), ("10s", 0.0, True)],
    )
    assert (
        main(
            ["job", "lod_comparison", raw_dir, str(tmp_path), "--segments", "mine:9:11"]
        )
        == 0
    )
    comparison_df = OutputFolder(spark, tmp_path).table("results/lod_comparison").read()
    assert_rows(
        comparison_df.select("segment", "offset_s", "mr"),
        [("mine", 1.0, 0.0), ("mine", 2.0, 9.0)],
    )


def test_saved_products_match_job_results(spark, awkward_dir, tmp_path):
    products = save_products(spark, awkward_dir, str(tmp_path))
    products["size_distributions"] = products["size_distributions"].drop("flight_id")
    assert len(products) == 4
    for name, df in products.items():
        assert_matches_statement(df, name, awkward_dir)


def test_size_distributions_build_without_archive_on_custom_grids(spark, tmp_path):
    (tmp_path / "in" / "_late").mkdir(parents=True)
    blocks = ["a,b,c\n10,100,1000", "a,b,c\n4,4,9", "t,tn\n60,8"]
    (tmp_path / "in" / "_late" / "_K1.csv").write_text("\n\n".join(blocks))
    cli_args = [
        "products",
        "absent",
        str(tmp_path),
        "--particle-dir",
        str(tmp_path / "in"),
    ]

    def build_distributions(*grid_args):
        assert main([*cli_args, "--only", "size_distributions", *grid_args]) == 0
        return OutputFolder(spark, tmp_path).table("products/size_distributions").read()

    edge_columns = ["diameter_start", "diameter_end"]
    assert_rows(
        build_distributions("--centres", "10", "100").select(edge_columns),
        [(0.0, 1.5), (1.5, 4.0)],
    )
    rebuilt_df = build_distributions("--bounds", "1", "2.5", "--log10")
    assert_rows(rebuilt_df.select(edge_columns), [(1.0, 2.5)])
    summary_df = describe_products({"size_distributions": rebuilt_df})
    assert_rows(summary_df, [("size_distributions", "k1", "1", 1, 1, 4.0)])


@pytest.mark.parametrize(
    "diameters", [[], [10], [0, 10], [10, 10], [20, 10], [10, math.nan]]
)
def test_size_grid_rejects_invalid_diameters(diameters):
    with pytest.raises(ValueError, match="size grid"):
        SizeGrid(diameters)
