"""Study regions: polygon construction from vertex rows, and the point-in-polygon join.

Each region is projected onto a plane where its edges are straight, then split into horizontal
bands at its vertices. Points are joined to candidate regions by 3D grid cell, and to one band per
region by codegen-friendly range predicates. Only the few edges in that band are then tested.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.geo import (
    EARTH_RADIUS_M,
    spatial_cell_id,
    neighbouring_cell_ids,
    unit_vector,
)
from airmerge.functions.sql import bind, pairwise, quoted
from airmerge.operators.reshape import nest

# Cell size of the spatial index, chosen for polygons a few degrees across.
INDEX_CELL_M = 100_000

# Points within this distance of an edge, in Earth radii (a few micrometres), count as on the edge.
_EDGE_TOLERANCE = "1e-12"

Vector = tuple[str, str, str]


@dataclass(frozen=True)
class _Projection:
    """A planar projection of a point's vector ``v``.

    Coordinates are ``x = dot(east, v) / dot(up, v)`` and ``y = dot(north, v) / dot(up, v)``.
    The axes depend on the region's centre ``(_lon0, _lat0)``. ``reach`` is an angular distance from
    that centre to a vertex ``_v``, defined so that no edge extends further than its endpoints.
    """

    vector: Callable[[str, str], Vector]
    east: Vector
    north: Vector
    up: Vector
    reach: str


def _dot(axis: str, vector: Vector) -> str:
    return (
        "("
        + " + ".join(f"_{axis}{i} * {component}" for i, component in enumerate(vector))
        + ")"
    )


_PROJECTIONS = {
    # The gnomonic projection maps great circles to straight lines.
    "sphere": _Projection(
        unit_vector,
        east=unit_vector("_lon0 + 90", "0"),
        north=unit_vector("_lon0", "_lat0 + 90"),
        up=unit_vector("_lon0", "_lat0"),
        reach=f"acos(least({_dot('up', unit_vector('_v.lon', '_v.lat'))}, 1D))",
    ),
    "plane": _Projection(
        lambda lon, lat: (f"radians({lon})", f"radians({lat})", "1D"),
        east=("1D", "0D", "0D"),
        north=("0D", "1D", "0D"),
        up=("0D", "0D", "1D"),
        reach="radians(abs(_v.lon - _lon0) + abs(_v.lat - _lat0))",
    ),
}


def build_polygons(vertices: DataFrame) -> DataFrame:
    """Collect ``(region, seq, lon, lat)`` rows into one closed ``ring`` of points per region."""
    ordered = nest(vertices, ["region"], ["seq", "lon", "lat"], into="_vertices")
    points = "transform(_vertices, _v -> named_struct('lon', _v.lon, 'lat', _v.lat))"
    closed_ring = (
        "IF(_ring[0] = element_at(_ring, -1), _ring, array_append(_ring, _ring[0]))"
    )
    return ordered.selectExpr("region", f"{bind('_ring', points, closed_ring)} AS ring")


def _project_vector(vector: Vector) -> tuple[str, str]:
    x, y = (
        f"try_divide({_dot(axis, vector)}, {_dot('up', vector)})"
        for axis in ("east", "north")
    )
    return x, y


def _project_polygons(polygons: DataFrame, projection: _Projection) -> DataFrame:
    """Compute each region's projection axes, projected ``_edges`` and covering grid cells."""
    x, y, z = (
        f"aggregate(ring, 0D, (_sum, _v) -> _sum + {component})"
        for component in unit_vector("_v.lon", "_v.lat")
    )
    axes = [
        f"{component} AS _{axis}{i}"
        for axis in ("east", "north", "up")
        for i, component in enumerate(getattr(projection, axis))
    ]
    vertex = "named_struct('x', {}, 'y', {})".format(
        *_project_vector(projection.vector("_v.lon", "_v.lat"))
    )
    edge = (
        "named_struct('x', _this.x, 'y', _this.y, 'dx', _next.x - _this.x, 'dy', _next.y - _this.y,"
        " 'west', least(_this.x, _next.x), 'east', greatest(_this.x, _next.x),"
        " 'south', least(_this.y, _next.y), 'north', greatest(_this.y, _next.y))"
    )
    edges = bind(
        "_corners", f"transform(ring, _v -> {vertex})", pairwise("_corners", edge)
    )
    radius = f"array_max(transform(ring, _v -> {projection.reach})) * {EARTH_RADIUS_M}"
    return (
        polygons.selectExpr(
            "region",
            "ring",
            f"degrees(atan2({y}, {x})) AS _lon0",
            f"degrees(atan2({z}, hypot({x}, {y}))) AS _lat0",
        )
        .selectExpr("*", *axes)
        .selectExpr("*", f"{edges} AS _edges", f"{radius} AS _radius")
        .withColumn(
            "_cubes", neighbouring_cell_ids("_lon0", "_lat0", "_radius", INDEX_CELL_M)
        )
        .drop("ring", "_lon0", "_lat0", "_radius")
    )


def _build_band_index(projected_polygons: DataFrame) -> DataFrame:
    """Return one row per grid cell and band ``[_south, _north)``, with spanning and touching edges.

    Two thin bands beyond the lowest and highest vertices capture the boundary points there.
    """
    boundaries = (
        "array_sort(array_distinct(concat(_edges.y,"
        f" array(array_min(_edges.y) - {_EDGE_TOLERANCE}, array_max(_edges.y) + {_EDGE_TOLERANCE}))))"
    )
    touches_band = f"_e.south <= _next + {_EDGE_TOLERANCE} AND _e.north >= _this - {_EDGE_TOLERANCE}"
    band = bind(
        "_near",
        f"filter(_edges, _e -> {touches_band})",
        "named_struct('_south', _this, '_north', _next, '_touching', _near,"
        " '_spanning', filter(_near, _e -> _e.south <= _this AND _e.north >= _next),"
        f" '_west', array_min(_near.west) - {_EDGE_TOLERANCE},"
        f" '_east', array_max(_near.east) + {_EDGE_TOLERANCE})",
    )
    bands = bind("_levels", boundaries, pairwise("_levels", band))
    return projected_polygons.selectExpr(
        "* EXCEPT (_edges)", f"inline({bands})"
    ).selectExpr("* EXCEPT (_cubes)", "explode(_cubes) AS _covered")


def _point_in_polygon_condition(vector: Vector) -> str:
    """Build the ray-casting predicate: an odd number of eastward crossings, or a point on an edge."""
    x, y = _project_vector(vector)
    cross_product = "(_e.dx * (_p.y - _e.y) - _e.dy * (_p.x - _e.x))"
    crossings = f"size(filter(_spanning, _e -> {cross_product} * _e.dy > 0))"
    on_edge = (
        f"abs({cross_product}) <= {_EDGE_TOLERANCE} * hypot(_e.dx, _e.dy)"
        f" AND _p.y >= _e.south - {_EDGE_TOLERANCE} AND _p.y <= _e.north + {_EDGE_TOLERANCE}"
        f" AND _p.x >= _e.west - {_EDGE_TOLERANCE} AND _p.x <= _e.east + {_EDGE_TOLERANCE}"
    )
    is_inside = bind(
        "_p",
        f"named_struct('x', {x}, 'y', {y})",
        f"{crossings} % 2 = 1 OR exists(_touching, _e -> {on_edge})",
    )
    return (
        f"{y} >= _south AND {y} < _north AND {x} >= _west AND {x} <= _east"
        f" AND {_dot('up', vector)} > 0 AND {is_inside}"
    )


def join_regions(
    points: DataFrame,
    polygons: DataFrame,
    lon: str,
    lat: str,
    how: str = "left",
    edges: str = "sphere",
) -> DataFrame:
    """Add ``region`` with a spatial join, returning one row per point and containing region.

    With ``how="left"``, unmatched points and points without coordinates get a null region.
    Regions may be concave, use either winding order and cross the antimeridian or a pole, but must
    be much smaller than a hemisphere. Boundaries are inclusive. Edges are great-circle arcs, or
    straight lines in longitude and latitude with ``edges="plane"``.
    """
    if edges not in _PROJECTIONS:
        raise ValueError(f"edges must be one of {sorted(_PROJECTIONS)}, not {edges!r}")
    projection = _PROJECTIONS[edges]
    bands = _build_band_index(_project_polygons(polygons, projection))
    position = f"nanvl({lon}, NULL)", f"nanvl({lat}, NULL)"
    vector = ("_v0", "_v1", "_v2")
    vector_columns = dict(zip(vector, map(F.expr, projection.vector(*position))))
    indexed = points.withColumns(
        {**vector_columns, "_cell": spatial_cell_id(*position, INDEX_CELL_M)}
    )
    joined = indexed.join(
        bands,
        F.expr(f"_cell = _covered AND {_point_in_polygon_condition(vector)}"),
        how,
    )
    return joined.selectExpr(*map(quoted, points.columns), "region")
