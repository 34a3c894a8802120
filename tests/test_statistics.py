import numpy as np
import pytest

from airmerge.operators.clipping import sigma_clip
from airmerge.operators.density import grouped_density
from airmerge.operators.quantiles import summarise_with_quantiles
from tests.brute_force import sigma_clip_stats, direct_density
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(6)
    return {
        "skewed": rng.lognormal(0, 0.6, 3000),
        "mostly one value": np.concatenate([np.full(900, 0.1), rng.normal(0, 1, 300)]),
        "two values": np.repeat([1.0, 3.0], 200),
        "constant": np.full(400, -0.7),
        "zeros": np.zeros(3),
        "pair": np.array([2.0, 5.0]),
        "single": np.array([9.5]),
    }


def groups_to_df(table, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return table(
        "k STRING, v DOUBLE", [*rows, ("pair", None), ("empty", None)]
    ).repartition(4)


@pytest.mark.parametrize("sort_limit", [100, 10**6])
def test_quantiles_are_exact_above_and_below_sort_limit(table, groups, sort_limit):
    groups = {**groups, None: groups["skewed"][:501]}
    probabilities = {
        "least": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    result_df = summarise_with_quantiles(
        groups_to_df(table, groups),
        ["k"],
        "v",
        probabilities,
        {"n": "count(*)"},
        sort_limit,
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows(result_df, expected, tolerance=1e-12)


def test_grouped_density_matches_brute_force_kde(table, groups):
    actual = sorted(
        collect_rows(grouped_density(groups_to_df(table, groups), ["k"], "v"))
    )
    all_values = np.concatenate(list(groups.values()))
    grid = np.linspace(all_values.min(), all_values.max(), 512)
    assert {row[0] for row in actual} == set(groups) - {"single"}
    for key in set(groups) - {"single"}:
        indices, counts, bandwidths, xs, densities = zip(
            *(row[1:] for row in actual if row[0] == key)
        )
        bandwidth, expected = direct_density(groups[key], grid)
        assert indices == tuple(range(1, 513))
        assert (counts[0], bandwidths[0]) == (
            len(groups[key]),
            pytest.approx(bandwidth),
        )
        np.testing.assert_allclose(xs, grid, atol=1e-12)
        np.testing.assert_allclose(
            densities, np.where(expected < 1e-12, 0, expected), rtol=1e-10
        )


def test_grouped_density_handles_constant_and_empty_input(table):
    result_df = grouped_density(
        table("k INT, v DOUBLE", [(1, 2.0)] * 2), ["k"], "v", points=3
    )
    bandwidth, [density] = direct_density(np.full(2, 2.0), np.array([2.0]))
    assert_rows(
        result_df, [(1, index, 2, bandwidth, 2.0, density) for index in (1, 2, 3)]
    )
    assert grouped_density(table("k INT, v DOUBLE", []), ["k"], "v").isEmpty()


@pytest.mark.parametrize("task_values", [100, 10**6])
def test_single_task_and_distributed_sigma_clip_match_brute_force(
    table, groups, task_values
):
    groups = {
        **groups,
        "few outliers": np.concatenate([np.full(300, 0.1), [5.0, 70, -900]]),
        "heavy tails": np.random.default_rng(15).standard_cauchy(20_000) + 1e4,
    }
    expected = [(key, *sigma_clip_stats(values)) for key, values in groups.items()]
    assert_rows(
        sigma_clip(groups_to_df(table, groups), ["k"], "v", task_values=task_values),
        expected,
    )
