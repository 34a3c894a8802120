import math
from datetime import UTC, datetime

import numpy as np
import pytest

from airmerge.functions import atmosphere, clock, geo, numeric, size_bins, text
from airmerge.functions.sql import literal, aliased_columns
from tests.support import at, collect_rows

NAN = float("nan")


@pytest.fixture
def apply(table):
    """Evaluate a column expression on the given rows. Single-column rows may be bare values."""

    def evaluate(column, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [value for (value,) in collect_rows(table(schema, rows).select(column))]

    return evaluate


def test_literals_round_trip_through_sql_parser(apply):
    for value in ["it's a \\ test", -1e-300, 0.1, math.inf, -7]:
        assert apply(aliased_columns(v=literal(value))[0], "x INT", [0]) == [value]


def test_time_buckets_round_down_including_before_epoch(apply):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 55, tzinfo=UTC)
    times = [at(0), at(9.999999), at(10), pre_epoch]
    assert apply(clock.time_bucket_id("t"), "t TIMESTAMP", times) == [
        at(0),
        at(0),
        at(10),
        pre_epoch.replace(second=50),
    ]
    assert apply(clock.time_bucket_id("t", 0.1), "t TIMESTAMP", [at(0.35)]) == [at(0.3)]
    assert apply(clock.time_cells("t", "t", 10, 6, 5), "t TIMESTAMP", [pre_epoch]) == [
        [-2, -1, 0]
    ]


def test_day_seconds_round_to_microseconds_and_roll_over_midnight(apply):
    rows = [(at(50000), seconds) for seconds in (4.1, 86405.0, -1.0, None, 1e300)]
    actual = apply(clock.from_day_seconds("day", "s"), "day TIMESTAMP, s DOUBLE", rows)
    assert actual == [at(4.1), at(86405), at(-1), None, None]
    assert apply(clock.to_day_seconds("t"), "t TIMESTAMP", [at(86405.25)]) == [5.25]


def test_utc_date_uses_utc_day_boundaries(apply):
    assert (
        apply(clock.utc_date("t"), "t TIMESTAMP", [at(0), at(86399)])
        == [at(0).date()] * 2
    )


def test_range_masking_binning_and_rounding(apply):
    masked = apply(
        numeric.mask_outside("x", -1e6, 1e6), "x DOUBLE", [-1e6, 1e6, 1e6 + 1, NAN]
    )
    assert masked == [-1e6, 1e6, None, None]
    bins = apply(numeric.floor_bin("x", 200), "x DOUBLE", [-5.0, 199.0, 200.0, None])
    assert bins == [-200, 0, 200, None]
    bands = apply(
        numeric.round_to_multiple("x", 1000),
        "x DOUBLE",
        [8500.0, 9500.0, 10500.0, -400.0],
    )
    assert bands == [8000, 10000, 10000, 0]


def test_pseudo_log_preserves_sign_and_zero(apply):
    actual = apply(numeric.pseudo_log("x"), "x DOUBLE", [-100.0, 0.0, 1.0, 100.0])
    assert actual == pytest.approx([-2.000043, 0, 0.208988, 2.000043], abs=1e-6)
    assert apply(numeric.pseudo_log("x"), "x DOUBLE", [-1e6]) == pytest.approx(
        [-6], abs=1e-11
    )


def test_number_parsing_accepts_only_finite_decimals(apply):
    valid = {"1": 1, " -2.5 ": -2.5, ".5": 0.5, "5.": 5, "+1e-3": 0.001, "2E2": 200}
    invalid = [
        "",
        "NA",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        "1 2",
        "#ERR",
        "1\r",
        '"1"',
        None,
    ]
    actual = apply(text.parse_number("x"), "x STRING", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]
    assert apply(text.parse_numeric_array("x"), "x STRING", ["1,,NA, 2"]) == [
        [1, None, None, 2]
    ]


def test_file_revision_is_parsed_from_basename(apply):
    paths = ["a/core_r10_k1.nc", "old_r7/core_k1.nc", "core_raw_r02_r9.nc", "core_r.nc"]
    assert apply(text.file_revision("p"), "p STRING", paths) == [10, 0, 2, 0]


def test_header_parsing_and_line_splitting(apply):
    content = '"Mass BC (ugm3)", Org_K1_export_export \r\n1,2\n\n3\r\n\n'
    names = apply(
        text.parse_header_names("c", remove=["_export"]), "c STRING", [content]
    )
    assert names == [["mass_bc_ugm3", "org_k1_export"]]
    assert apply(text.split_lines("c"), "c STRING", [content])[0][1:] == [
        "1,2",
        "",
        "3",
    ]
    assert apply(text.remove_first("c", ".csv"), "c STRING", ["acsv.csv.csv"]) == [
        "acsv.csv"
    ]


def test_below_lod_flag_uses_strict_comparison_and_propagates_null(apply):
    rows = [(10.0, 3.0, 7.0), (10.0, 3.0, 8.0), (10.0, None, 7.0)]
    actual = apply(atmosphere.flag_below_lod(), "mr DOUBLE, u DOUBLE, lod DOUBLE", rows)
    assert actual == [False, True, None]


def test_classify_altitude_returns_first_matching_class(apply):
    altitudes = [9000.0, 9400.0, 9600.0, 9800.0, 10000.0, 10001.0, None]
    assert apply(atmosphere.classify_altitude("x"), "x DOUBLE", altitudes) == [
        1,
        1,
        2,
        0,
        0,
        3,
        0,
    ]


def test_stratospheric_flag_uses_three_valued_logic(apply):
    rows = [(301, 19, 1899), (300, None, 1899), (301, None, 1899), (301, 19, 1900)]
    flag = atmosphere.flag_stratospheric("o3", "rh", "ch4")
    assert apply(flag, "o3 INT, rh INT, ch4 INT", rows) == [True, False, None, False]


def test_variable_labels_and_tags(apply):
    labels = apply(atmosphere.label_variables("n"), "n STRING", ["no_mr", "cabin_t"])
    assert labels == ["NO / pptv", None]
    tags = apply(
        atmosphere.tag_variables("n", ["ethane"]), "n STRING", ["ethane", "org"]
    )
    assert tags == ["voc", "other"]


def test_great_circle_distances(apply):
    rows = [(0, 0, 0, 90), (179.5, 0, -179.5, 0), (10, 20, -170, -20), (0, None, 0, 0)]
    distance = geo.great_circle_m("a", "b", "c", "d")
    actual = apply(distance, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", rows)
    m_per_degree = math.radians(geo.EARTH_RADIUS_M)
    assert actual[:3] == pytest.approx(
        [90 * m_per_degree, m_per_degree, 180 * m_per_degree]
    )
    assert actual[3] is None


def test_wkt_formatting_and_point_construction(apply):
    rows = [([], []), ([1.5], [2.0]), ([1.0, 3.0], [2.0, 4.0])]
    assert apply(geo.line_wkt("x", "y"), "x ARRAY<DOUBLE>, y ARRAY<DOUBLE>", rows) == [
        "LINESTRING EMPTY",
        "POINT (1.5 2.0)",
        "LINESTRING (1.0 2.0, 3.0 4.0)",
    ]
    points = apply(
        geo.make_point("x", "y"), "x DOUBLE, y DOUBLE", [(1, 2), (1, None), (NAN, 2)]
    )
    assert points == [{"lon": 1, "lat": 2}, None, None]


@pytest.mark.parametrize(
    ("make_bins", "edges", "means"),
    [
        (size_bins.bins_from_lower_bounds, [1, 2, 3, 4], [12.5, 26.25, 21.25]),
        (size_bins.bins_from_centres, [0, 1.5, 2.5, 3.5, 8], [10, 20, 25, 20]),
    ],
)
def test_regridding_ignores_last_count(table, make_bins, edges, means):
    scan_df = table(
        "d ARRAY<DOUBLE>, n ARRAY<DOUBLE>", [([10, 100, 1e3, 1e4], [10, 30, 20, 999])]
    )
    binned_df = scan_df.withColumn("bins", make_bins("d"))
    regridded_col = size_bins.regrid_distribution("d", "n", "bins")
    [(bins, actual)] = collect_rows(binned_df.select("bins", regridded_col))
    assert [tuple(size_bin.values()) for size_bin in bins] == list(
        zip(edges, edges[1:])
    )
    assert actual == pytest.approx(means)


def test_regridding_and_interpolation_match_numpy_reference(table):
    rng = np.random.default_rng(1)
    diameters = np.sort(rng.uniform(12, 600, 15))
    counts = rng.uniform(0, 900, 15)
    bounds = [3.0, 20.0, 21.0, 300.0, 2000.0]
    scan_df = table(
        "d ARRAY<DOUBLE>, n ARRAY<DOUBLE>, bounds ARRAY<DOUBLE>",
        [(diameters, counts, bounds)],
    ).withColumn("bins", size_bins.bins_from_lower_bounds("bounds"))
    [(means, interpolated)] = collect_rows(
        scan_df.select(
            size_bins.regrid_distribution("d", "n", "bins"),
            size_bins.interpolate_distribution("d", "n", "bounds"),
        )
    )

    def interpolate(x):
        return np.interp(x, np.log10(diameters[:-1] * diameters[1:]) / 2, counts[:-1])

    edges = np.log10(bounds)
    midpoints = (np.arange(100_000) + 0.5) / 100_000
    assert interpolated == pytest.approx(interpolate(edges))
    assert means == pytest.approx(
        [interpolate(a + (b - a) * midpoints).mean() for a, b in zip(edges, edges[1:])]
    )


def test_regridding_returns_null_for_too_few_points_or_zero_width_bins(table):
    rows = [([10, 100], [1, 2], [1, 2]), ([10, 20, 30], [1, 2, 3], [1, 1])]
    scans_df = table("d ARRAY<DOUBLE>, n ARRAY<DOUBLE>, edges ARRAY<DOUBLE>", rows)
    binned_df = scans_df.withColumn(
        "bins", size_bins.bins_from_lower_bounds("edges", log10=False)
    )
    means_df = binned_df.select(size_bins.regrid_distribution("d", "n", "bins"))
    assert collect_rows(means_df) == [([None],), ([None],)]
