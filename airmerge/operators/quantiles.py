"""Exact quantiles of groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airmerge.functions.sql import literal, literals, aliased_columns
from airmerge.operators.execution import BROADCAST_ROWS, materialize
from airmerge.operators.joins import lookup_join

# Groups up to this size are sorted in full.
SORT_LIMIT = 250_000

_UNBOUNDED = ("double('-inf')", "double('inf')")

Bracket = tuple[str, str]


def _bracket_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    sort_limit: int,
) -> tuple[DataFrame, list[Bracket]]:
    """Add lower and upper bounds guaranteed to bracket each quantile to the rows of large groups.

    A sketch with accuracy ``a`` has a rank error of at most ``n / a``, so querying it a few times
    that error to either side gives safe bounds. With ``a`` near ``sqrt(n)``, both the sketch size
    and the number of values between the bounds stay near ``sqrt(n)``.
    """
    large_groups = df.groupBy(*keys).count().filter(f"count > {sort_limit}")
    largest_group = large_groups.orderBy("count", ascending=False).head()
    if largest_group is None:
        return df, [_UNBOUNDED] * len(probabilities)

    accuracy = 4 * math.isqrt(largest_group["count"])
    margin = 2 / accuracy + 2 / sort_limit
    bound_probabilities = [
        min(max(p + sign * margin, 0.0), 1.0) for p in probabilities for sign in (-1, 1)
    ]
    # Use a struct for a null-safe join: structs compare equal even when their fields are null.
    keyed = df.selectExpr("*", f"struct({', '.join(keys)}) AS _group")
    sketch = f"percentile_approx({value_col}, array({literals(bound_probabilities)}), {accuracy})"
    bounds = materialize(
        keyed.groupBy("_group")
        .agg(*aliased_columns(_size="count(*)", _bounds=sketch))
        .filter(f"_size > {sort_limit}")
    )
    can_broadcast = bounds.count() <= BROADCAST_ROWS
    with_bounds = lookup_join(
        keyed, bounds, ["_group"], broadcast=can_broadcast, spread_by=value_col
    )
    brackets = [
        tuple(
            f"coalesce(_bounds[{2 * index + side}], {_UNBOUNDED[side]})"
            for side in (0, 1)
        )
        for index in range(len(probabilities))
    ]
    return with_bounds, brackets


def _bracket_contents(value_col: str, bracket: Bracket) -> str:
    """Build an aggregate of the sorted values strictly inside a bracket and the count below them."""
    low, high = bracket
    return (
        f"named_struct('low', min({low}), 'high', min({high}),"
        f" 'before', count_if({value_col} <= {low}), 'inside',"
        f" sort_array(collect_list(IF({value_col} > {low} AND {value_col} < {high}, {value_col}, NULL))))"
    )


def _interpolate_quantile_sql(bracket_col: str, probability: float) -> str:
    def get_value_at_rank(rank: str) -> str:
        index = f"least({rank} - {bracket_col}.before, size({bracket_col}.inside))"
        element = f"get({bracket_col}.inside, int({index}))"
        return f"IF({index} < 0, {bracket_col}.low, coalesce({element}, {bracket_col}.high))"

    position = f"(_size - 1) * {literal(float(probability))}"
    lower = get_value_at_rank(f"floor({position})")
    upper = get_value_at_rank(f"ceil({position})")
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def summarise_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    aggregates: Mapping[str, str],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Aggregate the rows with a non-null ``value_col``, adding exact quantiles of that column.

    Quantiles interpolate linearly at position ``(n - 1) * p`` of the sorted values. Spark's own
    ``percentile`` holds a whole group in one task; here a group larger than ``sort_limit`` collects
    only the few values around each quantile. ``df`` is read several times, so materialize it
    unless it is cheap to recompute.
    """
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    with_bounds, brackets = _bracket_large_groups(
        non_null_df, keys, value_col, list(quantiles.values()), sort_limit
    )
    bracket_cols = {
        bracket: f"_bracket{index}" for index, bracket in enumerate(brackets)
    }
    bracket_aggregates = {
        name: _bracket_contents(value_col, bracket)
        for bracket, name in bracket_cols.items()
    }
    quantile_exprs = {
        name: _interpolate_quantile_sql(bracket_cols[bracket], probability)
        for (name, probability), bracket in zip(quantiles.items(), brackets)
    }
    summary = with_bounds.groupBy(*keys).agg(
        *aliased_columns(_size="count(*)", **bracket_aggregates, **aggregates)
    )
    return summary.select(*keys, *aggregates, *aliased_columns(**quantile_exprs))
