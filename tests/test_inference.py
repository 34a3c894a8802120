"""Test gridded fields, censored quantiles and the jackknife against pure Python references."""

import math
import random
from collections import defaultdict
from statistics import fmean

import pytest

from airmerge import jobs
from airmerge.operators.censored import censored_quantiles
from airmerge.operators.gridded import Axis, sample_field
from airmerge.plans.nox.inference import contrast_levels, screen_samples
from airmerge.sources.output import OutputFolder
from tests.support import assert_rows, at

NODE_SCHEMA = "x DOUBLE, y DOUBLE, value DOUBLE"
AXES = [Axis("x", "px", 0.25, 0.5), Axis("y", "py", 0, 100)]


def test_sample_field_interpolates_over_available_nodes(table):
    rng = random.Random(0)
    grid = [(0.25 + i / 2, 100.0 * j) for i in range(-3, 3) for j in range(-2, 3)]
    nodes = [(*coords, rng.random()) for coords in rng.sample(grid, 14)]
    points = [(rng.uniform(-2, 2), rng.uniform(-300, 300)) for _ in range(200)] + grid

    def interpolate(px, py):
        weights = [
            max(0, 1 - abs(px - x) * 2) * max(0, 1 - abs(py - y) / 100)
            for x, y, _ in nodes
        ]
        return fmean([value for *_, value in nodes], weights) if any(weights) else None

    field_df = table(
        NODE_SCHEMA, [*nodes, nodes[0], (*grid[0], math.nan), (None, 0.0, 9.0)]
    )
    actual = sample_field(
        table("px DOUBLE, py DOUBLE", [*points, (None, 0.0)]), field_df, AXES, "v"
    )
    assert_rows(
        actual,
        [*((*point, interpolate(*point)) for point in points), (None, 0.0, None)],
    )
    with pytest.raises(Exception, match="x = 0.5 is not on the grid"):
        sample_field(actual, table(NODE_SCHEMA, [(0.5, 0.0, 1.0)]), AXES, "w")


def test_custom_field_is_sampled_and_saved(spark, awkward_dir, table, tmp_path):
    corners = [
        (lat, lon, alt)
        for lat in (-90, 90)
        for lon in (-180, 180)
        for alt in (-1e4, 2e4)
    ]
    field_df = table("lat INT, lon INT, alt DOUBLE", corners).selectExpr(
        "*", "alt + 7 * lat AS value"
    )
    scores_df = jobs.model_track_evaluation(
        spark, awkward_dir, str(tmp_path), field_df, (180, 360, 3e4)
    )
    samples = (
        OutputFolder(spark, tmp_path)
        .table("model_samples")
        .read()
        .toArrow()
        .to_pandas()
    )
    assert samples.modelled.tolist() == pytest.approx(
        samples.alt_gin + 7 * samples.lat_gin
    )
    assert sum(row.n_samples for row in scores_df.collect()) == len(samples) > 0


def product_limit(observations, probabilities):
    detected = sorted(level for level, is_detected in observations if is_detected)

    def cdf(x):
        higher_levels = {v for v in detected if v > x}
        return math.prod(
            1 - detected.count(v) / sum(level <= v for level, _ in observations)
            for v in higher_levels
        )

    unresolved = float(cdf(-math.inf))
    quantiles = [
        (
            None
            if round(unresolved, 9) >= p
            else min(v for v in detected if round(cdf(v), 9) >= p)
        )
        for p in probabilities
    ]
    return (
        len(observations),
        len(detected),
        fmean(detected) if detected else None,
        unresolved,
        *quantiles,
    )


def test_censored_quantiles_match_kaplan_meier_across_ranges(table):
    rng = random.Random(1)
    groups = {
        "large": [(float(rng.randint(-5, 60)), rng.random() < 0.6) for _ in range(150)],
        "all detected": [(float(level), True) for level in range(8)],
        "none detected": [(3.0, False), (4.0, False)],
        "half unresolved": [(1.0, False), (2.0, False), (5.0, True), (6.0, True)],
    }
    rows = [
        (name, *observation) for name, group in groups.items() for observation in group
    ]
    probabilities = {"p25": 0.25, "p50": 0.5, "p95": 0.95}
    actual = censored_quantiles(
        table("k STRING, level DOUBLE, detected BOOLEAN", rows), ["k"], probabilities
    )
    assert_rows(
        actual,
        [
            (name, *product_limit(group, probabilities.values()))
            for name, group in groups.items()
        ],
    )


def test_contrast_standard_error_matches_leave_one_flight_out_jackknife(table):
    rng, flights = random.Random(2), defaultdict(list)
    for _ in range(60):
        flights[f"k{rng.randint(1, 5)}"].append(
            (rng.choice([9999.0, 1e4]), rng.random())
        )
    flights["only low"] = [(9000.0, 4.0)]

    def mean_difference(exclude=None):
        samples = [
            sample
            for name, group in flights.items()
            if name != exclude
            for sample in group
        ]
        return fmean(mr for alt, mr in samples if alt >= 1e4) - fmean(
            mr for alt, mr in samples if alt < 1e4
        )

    replicates = [mean_difference(name) for name in flights]
    std_error = math.sqrt(5 / 6 * sum((x - fmean(replicates)) ** 2 for x in replicates))
    rows = [
        ("A", "no", name, *sample, False)
        for name, group in flights.items()
        for sample in group
    ]
    rows += [
        ("A", "no", "smoky", 9e3, 99.0, True),
        ("B", "no", "smoky", 9e3, 99.0, True),
    ]
    rows += [
        ("C", "no", name, alt, alt, False)
        for name, alt in [("a", 9e3), ("b", 9e3), ("b", 1e4)]
    ]
    schema = (
        "region STRING, species STRING, flight_id STRING, alt_gin DOUBLE, mr DOUBLE"
    )
    actual = contrast_levels(table(f"{schema}, screened BOOLEAN", rows))
    assert_rows(
        actual.select(
            "region", "n_screened", "n_flights", "difference", "standard_error"
        ),
        [
            ("A", 1, 6, mean_difference(), std_error),
            ("B", 1, 0, None, None),
            ("C", 0, 2, 1000.0, None),
        ],
    )


def test_screening_flags_smoke_and_stratospheric_air_without_duplicating_rows(table):
    readings = [
        (0, 400.0, 5.0),
        (10, 400.0, None),
        (20, 400.0, 5.0),
        (30, 50.0, 5.0),
        (40, 300.0, 5.0),
    ]
    samples = [("k1", at(seconds), *channels) for seconds, *channels in readings]
    samples.append(("k2", at(30), None, None))
    plumes_df = table(
        "flight_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP",
        [("k1", at(20), at(30))],
    )
    samples_df = table(
        "flight_id STRING, ts TIMESTAMP, o3_teco DOUBLE, rh_liq DOUBLE", samples
    )
    flags = [True, False, True, True, False, False]
    assert_rows(
        screen_samples(samples_df, plumes_df),
        [(*row, flag) for row, flag in zip(samples, flags)],
    )
