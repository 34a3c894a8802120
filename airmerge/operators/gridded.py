"""Multilinear interpolation of a field defined at the nodes of a regular grid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airmerge.functions.sql import literal, aliased_columns, quoted
from airmerge.operators.joins import size_aware_lookup_join

# Nodes may be off the grid by this fraction of a step, to allow for single-precision coordinates.
GRID_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Axis:
    """A grid axis with nodes at ``origin`` plus integer multiples of ``step``.

    ``node`` and ``point`` name the coordinate columns of the grid nodes and the query points.
    """

    node: str
    point: str
    origin: float
    step: float

    def __post_init__(self):
        if not self.step > 0:
            raise ValueError(f"the step of {self.node} must be positive")

    def steps(self, column: str) -> str:
        """Return SQL for a coordinate's offset from the origin, in grid steps."""
        origin = literal(float(self.origin))
        step = literal(float(self.step))
        return f"((nanvl(double({column}), NULL) - {origin}) / {step})"

    def node_number(self) -> str:
        """Return SQL for a node's integer index, which raises an error for off-grid nodes."""
        steps = self.steps(self.node)
        off_grid_error = (
            f"raise_error('{self.node} = ' || {self.node} || ' is not on the grid')"
        )
        is_off_grid = f"abs({steps} - rint({steps})) > {GRID_TOLERANCE}"
        return f"IF({is_off_grid}, {off_grid_error}, bigint(rint({steps})))"


def sample_field(
    points: DataFrame, nodes: DataFrame, axes: Sequence[Axis], output_col: str
) -> DataFrame:
    """Add ``output_col``, the multilinear interpolation of the nodes' ``value`` at each point.

    Missing nodes and values are excluded, and the result is null if the remaining weight is zero.
    Duplicate nodes are averaged, and no axis wraps around. The corners of each grid cell are pivoted
    into one row, so the points need a single lookup join with no fan-out.
    """
    cell_keys = [f"_cell{dim}" for dim in range(len(axes))]
    corners = range(2 ** len(axes))
    cell_indexes = {
        key: f"{axis.node_number()} - getbit(_corner, {dim})"
        for dim, (key, axis) in enumerate(zip(cell_keys, axes))
    }
    corner_values = {
        f"_at{corner}": f"avg(nanvl(value, NULL)) FILTER (WHERE _corner = {corner})"
        for corner in corners
    }
    cells = (
        nodes.selectExpr("*", f"explode(sequence(0, {corners[-1]})) AS _corner")
        .groupBy(*aliased_columns(**cell_indexes))
        .agg(*aliased_columns(**corner_values))
    )

    def weight_sql(corner: int) -> str:
        fractions = (
            f"({axis.steps(axis.point)} - {key})" for key, axis in zip(cell_keys, axes)
        )
        factors = (
            frac if corner >> dim & 1 else f"(1 - {frac})"
            for dim, frac in enumerate(fractions)
        )
        return f"IF(_at{corner} IS NULL, 0D, {' * '.join(factors)})"

    weighted_sum = " + ".join(
        f"{weight_sql(corner)} * coalesce(_at{corner}, 0D)" for corner in corners
    )
    weighted_mean = (
        f"try_divide({weighted_sum}, {' + '.join(map(weight_sql, corners))})"
    )
    join_keys = aliased_columns(
        **{
            key: f"floor({axis.steps(axis.point)})"
            for key, axis in zip(cell_keys, axes)
        }
    )
    salt = ", ".join(map(quoted, points.columns))
    joined = size_aware_lookup_join(
        points.select("*", *join_keys), cells, cell_keys, spread_by=salt
    )
    return joined.selectExpr(
        *map(quoted, points.columns), f"{weighted_mean} AS {quoted(output_col)}"
    )
