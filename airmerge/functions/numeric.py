"""Masking, binning and scaling of measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airmerge.functions.sql import literal


def nan_to_null(value: str) -> Column:
    """Replace NaN with null. In Spark, NaN propagates through means and exceeds any threshold."""
    return F.expr(f"nanvl({value}, NULL)")


def mask_outside(value: str, low: float, high: float) -> Column:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    return F.expr(
        f"IF({value} >= {literal(low)} AND {value} <= {literal(high)}, {value}, NULL)"
    )


def floor_bin(value: str, width: int) -> Column:
    """Floor to a multiple of ``width``, rounding towards negative infinity."""
    return F.expr(f"floor(({value}) / {literal(width)}) * {literal(width)}")


def round_to_multiple(value: str, width: int) -> Column:
    """Round to the nearest multiple of ``width`` using half-even rounding."""
    return F.expr(f"bigint(rint(({value}) / {literal(width)})) * {literal(width)}")


def pseudo_log(value: str, sigma: float = 1.0, base: float = 10.0) -> Column:
    """Scale linearly near zero and logarithmically beyond ``sigma``, preserving the sign."""
    # Use the absolute value because Spark's asinh loses precision on large negative inputs.
    magnitude = f"asinh(abs({value}) / {literal(2.0 * sigma)})"
    return F.expr(f"sign({value}) * {magnitude} / ln({literal(base)})")


def is_non_constant(value: str) -> Column:
    """Aggregate: whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.expr(f"coalesce(min({value}) < max({value}), false)")


def correlation(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation of complete pairs, or null if either column is constant."""
    return F.expr(
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}),"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )
