import numpy as np
import pytest

from airmerge.models.factors import fit_two_factors, split_by_factor
from airmerge.models.kmeans import fit_kmeans
from airmerge.models.lognormal import fit_modes
from airmerge.models.naive_bayes import classify, train_classifier
from airmerge.models.regression import fit_linear_regression
from tests.brute_force import assert_good_factorisation
from tests.support import assert_rows, collect_rows


def test_linear_regression_matches_least_squares_unless_ill_posed(table):
    a, b, noise = np.random.default_rng(10).normal(size=(3, 40))
    y = 2 + 3 * a - b + noise
    groups = {
        "sound": (a + 1000, b, y),
        "few": (a[:9], b[:9], y[:9]),
        "constant": (np.full(40, 0.1), b, y),
        "collinear": (a, 2 * a + 1e-3 * b, y),
    }
    rows = [(key, *row) for key, columns in groups.items() for row in zip(*columns)]
    samples_df = table("k STRING, p DOUBLE, q DOUBLE, r DOUBLE", rows)
    coefficients, [rss], *_ = np.linalg.lstsq(
        np.column_stack([np.ones(40), a + 1000, b]), y
    )
    expected = [
        (key, len(groups[key][0]), *[None] * 4) for key in groups if key != "sound"
    ]
    expected.append(("sound", 40, *coefficients, np.sqrt(rss / 40)))
    assert_rows(
        fit_linear_regression(samples_df, ["k"], "r", {"first": "p", "second": "q"}),
        expected,
    )


def test_classifier_ignores_missing_channels(table):
    rng = np.random.default_rng(11)
    schema = "label STRING, a DOUBLE, b DOUBLE, fixed DOUBLE, absent DOUBLE"
    centres = {"common": (0, 0, 80), "high a": (10, 0, 30), "high b": (0, 10, 30)}
    train_rows = [
        (label, *rng.normal((a, b)), 0.1, None)
        for label, (a, b, size) in centres.items()
        for _ in range(size)
    ]
    channels = ["a", "b", "fixed", "absent"]
    test_rows = [
        ("common", 0.5, -1.0, 0.1, None),
        ("high a", 9.0, None, 7.0, 1.0),
        ("high b", None, 12.0, None, None),
        ("common", None, None, None, None),
    ]
    model = train_classifier(table(schema, train_rows), channels)
    assert (
        classify(table(schema, test_rows), model).filter("predicted <=> label").count()
        == 4
    )
    empty_model = train_classifier(table(schema, []), channels)
    assert (
        classify(table(schema, test_rows), empty_model)
        .filter("predicted IS NULL")
        .count()
        == 4
    )


def cluster(table, points, num_partitions=1):
    df = table("x DOUBLE, y DOUBLE", points).repartition(num_partitions)
    return sorted(collect_rows(fit_kmeans(df, ["x", "y"], 4).assign(df, "cluster")))


def test_kmeans_finds_imbalanced_clusters_regardless_of_partitioning(table):
    rng = np.random.default_rng(12)
    blobs = [((-2, 0), 600), ((0, 2), 40), ((1, -2), 300), ((6, 6), 8)]
    expected = [
        (*rng.normal(centre, 0.2), cluster_id)
        for cluster_id, (centre, size) in enumerate(blobs, start=1)
        for _ in range(size)
    ]
    for num_partitions in (1, 5):
        assert cluster(table, [row[:2] for row in expected], num_partitions) == sorted(
            expected
        )


def test_kmeans_assigns_one_cluster_per_distinct_point(table):
    close_points = [(0.0, 0.0)] * 5 + [(0.001, 0.0), (0.003, 0.0), (0.007, 0.0)]
    assert [row[2] for row in cluster(table, close_points)] == [1] * 5 + [2, 3, 4]
    assert [row[2] for row in cluster(table, [(0.1, 0.1)] * 3 + [(1.0, 1.0)])] == [
        1,
        1,
        1,
        2,
    ]
    assert cluster(table, []) == []


@pytest.mark.parametrize(
    "kind", ["two sources", "sparse", "one source", "separate", "zeros"]
)
def test_two_factor_fit_approximates_unconstrained_fit(table, kind):
    rng = np.random.default_rng(13)
    values = {
        "two sources": rng.exponential(size=(60, 2)) @ [[5, 1, 0.2, 0], [0.1, 0, 2, 1]],
        "sparse": rng.exponential(size=(60, 4)) ** 3 * (rng.random((60, 4)) < 0.5),
        "one source": np.outer(rng.random(60), [1, 2, 0, 3]),
        "separate": np.eye(4)[[0, 1, 2] * 20],
        "zeros": np.zeros((60, 4)),
    }[kind]
    schema = "id INT, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    df = table(schema, [(row_id, *row) for row_id, row in enumerate(values)])
    profiles = fit_two_factors(df, list("abcd"), order_by="c")
    actual = sorted(collect_rows(split_by_factor(df, ["id"], list("abcd"), profiles)))
    contributions = np.array(actual)[:, 2:].reshape(60, 2, 4)
    assert_good_factorisation(values, contributions)
    assert contributions[:, 0, 2].sum() >= contributions[:, 1, 2].sum() - 1e-9


def test_fit_modes_recovers_known_modes_from_noisy_scans(table):
    rng = np.random.default_rng(14)
    ground_truth = {
        1: (24, [(500, 60, 1.6)]),
        2: (32, [(900, 30, 1.4), (300, 160, 1.5)]),
        3: (64, [(2000, 18, 1.3), (800, 60, 1.35), (200, 220, 1.4)]),
        4: (16, []),
    }
    scans = []
    for scan_id, (num_bins, modes) in ground_truth.items():
        bounds = np.geomspace(10, 600, num_bins)
        log_midpoints = np.log10(bounds) + np.log10(bounds[1] / bounds[0]) / 2
        counts = np.zeros(num_bins)
        for concentration, diameter, geometric_std in modes:
            z = (log_midpoints - np.log10(diameter)) / np.log10(geometric_std)
            counts += (
                concentration
                * np.exp(-z * z / 2)
                / np.log10(geometric_std)
                / np.sqrt(2 * np.pi)
            )
        scans.append((scan_id, bounds, counts * rng.normal(1, 0.02, num_bins)))
    schema = "id INT, diameters ARRAY<DOUBLE>, counts ARRAY<DOUBLE>"
    fitted_df = fit_modes(table(schema, scans), ["id"])
    expected = [
        (scan_id, mode_number, len(modes), *map(float, mode), 0.0)
        for scan_id, (_, modes) in ground_truth.items()
        for mode_number, mode in enumerate(modes, start=1)
    ]
    assert_rows(
        fitted_df, [*expected, (4, 0, 0, None, None, None, None)], tolerance=0.06
    )
