"""Per-group Gaussian kernel density estimation (KDE) on a shared grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airmerge.functions.sql import literal, aliased_columns
from airmerge.operators.execution import (
    BROADCAST_ROWS,
    materialize,
    repartition_across_cores,
)
from airmerge.operators.joins import lookup_join
from airmerge.operators.quantiles import summarise_with_quantiles

GRID_POINTS = 512

# Densities below this are reported as 0.
EPSILON = 1e-12

# With cells half a bandwidth wide, 20 terms match the direct sum to about 12 digits wherever the
# density is not negligible. At 11 bandwidths from its centre, a kernel is below 1e-25.
_CELL_BANDWIDTHS = 0.5
_SERIES_TERMS = 20
_CUTOFF_BANDWIDTHS = 11


def _estimate_bandwidths(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply Silverman's rule of thumb (1986), with fallbacks for near-constant groups."""
    summary = summarise_with_quantiles(
        values,
        keys,
        "_value",
        {"p25": 0.25, "p75": 0.75},
        {
            "n_samples": "count(*)",
            "low": "min(_value)",
            "high": "max(_value)",
            "sd": "IF(min(_value) < max(_value), stddev_samp(_value), 0D)",
        },
    )
    candidate_scales = "array(least(sd, (p75 - p25) / 1.34D), sd, abs(low), 1D)"
    scale = f"filter({candidate_scales}, _scale -> _scale > 0)[0]"
    return summary.selectExpr(
        *keys,
        "n_samples",
        "low",
        "high",
        f"0.9D * {scale} * pow(n_samples, -0.2D) AS bandwidth",
    )


def _cell_moments(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Bin values into narrow cells and compute the series coefficients of each cell's kernel sum."""
    width = f"(bandwidth * {literal(_CELL_BANDWIDTHS)})"
    moments = {
        f"_m{k}": f"sum({' * '.join(['_weight'] + ['_offset'] * k)})"
        for k in range(_SERIES_TERMS)
    }
    return (
        values.selectExpr("*", f"rint(_value / {width}) * {width} AS _centre")
        .selectExpr("*", "(_value - _centre) / bandwidth AS _offset")
        .selectExpr("*", "exp(-_offset * _offset / 2) AS _weight")
        .groupBy(*group_cols, "_centre")
        .agg(*aliased_columns(**moments))
    )


def _kernel_sums(
    cells: DataFrame, group_cols: Sequence[str], origin: float, step: float, points: int
) -> DataFrame:
    """Evaluate each cell's Taylor series at the grid points within the kernel cutoff."""
    first, last = "0", str(points - 1)
    if step > 0:
        first, last = (
            f"least(greatest(rint((_centre + {cutoff} * bandwidth - {literal(origin)})"
            f" / {literal(step)}), 0), {points - 1})"
            for cutoff in (-_CUTOFF_BANDWIDTHS, _CUTOFF_BANDWIDTHS)
        )
    series = f"_m{_SERIES_TERMS - 1}"
    for k in reversed(range(_SERIES_TERMS - 1)):
        series = f"_m{k} + _z * {literal(1 / (k + 1))} * ({series})"
    x = f"{literal(origin)} + _point * {literal(step)}"
    return (
        cells.selectExpr("*", f"explode(sequence(int({first}), int({last}))) AS _point")
        .selectExpr("*", f"({x} - _centre) / bandwidth AS _z")
        .filter(f"abs(_z) <= {_CUTOFF_BANDWIDTHS}")
        .selectExpr(
            *group_cols, "_point", f"exp(-_z * _z / 2) * ({series}) AS _kernels"
        )
    )


def grouped_density(
    df: DataFrame, keys: Sequence[str], value_col: str, points: int = GRID_POINTS
) -> DataFrame:
    """Estimate the density of ``value_col`` for each group with at least two values.

    Returns ``grid_no, n_samples, bandwidth, x, density`` per group, on a grid that spans the values
    of all groups. Keys must not be null.

    Evaluating every kernel at every grid point would multiply the row count by the grid size.
    Instead, values are aggregated map-side into a Taylor series per narrow cell, as in the fast
    Gauss transform (Greengard and Strain, 1991). Only those series are evaluated on the grid.
    """
    values = materialize(
        df.selectExpr(*keys, f"double({value_col}) AS _value").filter(
            "_value IS NOT NULL"
        )
    )
    group_stats = materialize(_estimate_bandwidths(values, keys))
    n_groups, low, high = group_stats.selectExpr(
        "count(*)", "coalesce(min(low), 0D)", "coalesce(max(high), 0D)"
    ).head()
    step = (high - low) / (points - 1)

    group_cols = [*keys, "n_samples", "bandwidth"]
    bandwidths = group_stats.filter("n_samples >= 2").select(*group_cols)
    with_bandwidth = lookup_join(
        values,
        bandwidths,
        keys,
        "inner",
        broadcast=n_groups <= BROADCAST_ROWS,
        spread_by="_value",
    )
    cells = repartition_across_cores(
        _cell_moments(with_bandwidth, group_cols), *group_cols, "_centre"
    )
    grid_expr = f"explode(sequence(0, {points - 1})) AS _point"
    zero_grid = bandwidths.selectExpr("*", grid_expr, "0D AS _kernels")
    return (
        _kernel_sums(cells, group_cols, low, step, points)
        .unionByName(zero_grid)
        .groupBy(*group_cols, "_point")
        .agg(
            *aliased_columns(
                density="sum(_kernels) / (n_samples * bandwidth * sqrt(2 * pi()))"
            )
        )
        .selectExpr(
            *keys,
            "_point + 1 AS grid_no",
            "n_samples",
            "bandwidth",
            f"{literal(low)} + _point * {literal(step)} AS x",
            f"IF(density < {literal(EPSILON)}, 0D, density) AS density",
        )
    )
