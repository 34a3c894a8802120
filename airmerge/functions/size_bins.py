"""Array expressions for the size bins and size distribution of a single scan.

A scan's diameters are the lower bounds of its bins. Its distribution is piecewise linear in log10
diameter, passing through each count at the bin midpoint, with constant extrapolation at both ends.
The last count is excluded because its bin has no upper bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airmerge.functions.sql import bind, literals, pairwise

# Bound on constant extrapolation, far beyond the log10 of any double.
_EXTRAPOLATION_LIMIT = "1e4"


def _scale_values(values: str, log10: bool) -> str:
    return f"transform({values}, _value -> {'log10' if log10 else 'double'}(_value))"


def _bins_from_edges(edges: str) -> str:
    bin_struct = "named_struct('diameter_start', _this, 'diameter_end', _next)"
    return bind("_edges", edges, pairwise("_edges", bin_struct))


def bins_from_lower_bounds(bounds: str, log10: bool = True) -> Column:
    """Build n - 1 bins from n lower bounds by pairing consecutive bounds."""
    return F.expr(_bins_from_edges(_scale_values(bounds, log10)))


def bins_from_centres(centres: str, log10: bool = True) -> Column:
    """Build one bin per centre, with edges at 0, the midpoints and twice the largest centre."""
    midpoints = pairwise("_centres", "(_this + _next) / 2")
    edges = f"concat(array(0D), {midpoints}, array(2 * array_max(_centres)))"
    return F.expr(
        bind("_centres", _scale_values(centres, log10), _bins_from_edges(edges))
    )


@dataclass(frozen=True)
class SizeGrid:
    """A size grid shared by all scans.

    ``diameters`` are strictly increasing lower bounds, or bin centres if ``centres`` is set.
    They are in nm, or in log10 nm if ``in_log10`` is set.
    """

    diameters: Sequence[float]
    centres: bool = False
    in_log10: bool = False

    def __post_init__(self) -> None:
        padded = [-math.inf if self.in_log10 else 0, *self.diameters, math.inf]
        if not all(low < high for low, high in zip(padded, padded[1:])):
            raise ValueError("a size grid needs positive, rising diameters")
        if len(self.diameters) < (1 if self.centres else 2):
            raise ValueError("a size grid needs a centre, or two or more rising bounds")

    def bins(self) -> Column:
        """Return the array of bins, with edges in log10 nm."""
        build_bins = bins_from_centres if self.centres else bins_from_lower_bounds
        return build_bins(
            f"array({literals(map(float, self.diameters))})", log10=not self.in_log10
        )


def _linear_segments(diameters: str, counts: str) -> str:
    """Build SQL for a scan's linear segments ``(x0, x1, y0, slope)``, including constant tails."""
    midpoints = pairwise(diameters, "(log10(_this) + log10(_next)) / 2")
    bounded_counts = f"slice({counts}, 1, size({counts}) - 1)"
    knots = (
        f"zip_with(concat(array(-{_EXTRAPOLATION_LIMIT}), {midpoints}, array({_EXTRAPOLATION_LIMIT})),"
        f" concat(slice({counts}, 1, 1), {bounded_counts}, slice({counts}, -2, 1)),"
        " (_x, _y) -> named_struct('x', _x, 'y', _y))"
    )
    segment = (
        "named_struct('x0', _this.x, 'x1', _next.x, 'y0', _this.y,"
        " 'slope', coalesce(try_divide(_next.y - _this.y, _next.x - _this.x), 0D))"
    )
    return f"IF(size({counts}) > 2, {bind('_knots', knots, pairwise('_knots', segment))}, NULL)"


def interpolate_distribution(
    diameters: str, counts: str, target_diameters: str
) -> Column:
    """Interpolate a scan's size distribution at each of ``target_diameters``."""
    segment = "get(filter(_curve, _piece -> _piece.x1 > _at), 0)"
    value = bind("_found", segment, "_found.y0 + _found.slope * (_at - _found.x0)")
    interpolated = (
        f"transform({_scale_values(target_diameters, log10=True)}, _at -> {value})"
    )
    return F.expr(bind("_curve", _linear_segments(diameters, counts), interpolated))


def regrid_distribution(diameters: str, counts: str, bins: str) -> Column:
    """Average a scan's size distribution over each log10 bin in ``bins``.

    Trapezoidal integration is exact because the distribution is piecewise linear. Zero-width bins
    and scans with fewer than three counts yield null.
    """
    left = "greatest(_piece.x0, _bin.low)"
    right = "least(_piece.x1, _bin.high)"
    midpoint_value = f"_piece.y0 + _piece.slope * (({left} + {right}) / 2 - _piece.x0)"
    integral = (
        "aggregate(filter(_curve, _piece -> _piece.x1 > _bin.low AND _piece.x0 < _bin.high), 0D,"
        f" (_area, _piece) -> _area + ({right} - {left}) * ({midpoint_value}))"
    )
    bin_ranges = (
        f"transform({bins}, _bin -> named_struct("
        "'low', least(_bin.diameter_start, _bin.diameter_end),"
        " 'high', greatest(_bin.diameter_start, _bin.diameter_end)))"
    )
    means = (
        f"transform({bin_ranges}, _bin -> try_divide({integral}, _bin.high - _bin.low))"
    )
    return F.expr(bind("_curve", _linear_segments(diameters, counts), means))


def particles_per_bin(diameters: str, counts: str) -> Column:
    """Return a scan's bins as an array of ``(diameter, count, number)`` structs.

    ``diameter`` is the geometric mean of the bin's bounds, and ``number`` is the count multiplied
    by the bin width in log10 units.
    """
    low = f"{diameters}[_i]"
    high = f"{diameters}[_i + 1]"
    count = f"{counts}[_i]"
    return F.expr(
        f"transform(sequence(0, size({diameters}) - 2), _i -> named_struct("
        f"'diameter', sqrt({low} * {high}), 'count', {count},"
        f" 'number', {count} * (log10({high}) - log10({low}))))"
    )
