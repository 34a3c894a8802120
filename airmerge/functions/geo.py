"""Points, distances and spatial grid cells on a spherical Earth. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airmerge.functions.sql import bind, literal

EARTH_RADIUS_M = 6_371_000

# Radix for packing three axis indexes into one cell ID. Supports cell sizes down to about 15 m.
_CUBE_RADIX = 1 << 20


def make_point(lon: str, lat: str) -> Column:
    """Build a ``(lon, lat)`` struct, or null if either coordinate is null or NaN."""
    point = f"named_struct('lon', {lon}, 'lat', {lat})"
    return F.expr(f"IF(nanvl({lon} + {lat}, NULL) IS NOT NULL, {point}, NULL)")


def great_circle_m(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Compute the haversine distance between two points in metres."""
    lat_term = f"sin(radians({lat2} - {lat1}) / 2)"
    lon_term = f"sin(radians({lon2} - {lon1}) / 2)"
    cos_lat_product = f"cos(radians({lat1})) * cos(radians({lat2}))"
    haversine = f"{lat_term} * {lat_term} + {cos_lat_product} * {lon_term} * {lon_term}"
    return F.expr(f"{2 * EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def unit_vector(lon: str, lat: str) -> tuple[str, str, str]:
    """Return SQL expressions for a point's Earth-centred x, y and z, in Earth radii."""
    return (
        f"cos(radians({lat})) * cos(radians({lon}))",
        f"cos(radians({lat})) * sin(radians({lon}))",
        f"sin(radians({lat}))",
    )


def _encode_cell_id(x: str, y: str, z: str) -> str:
    return f"({x} * {_CUBE_RADIX} + {y}) * {_CUBE_RADIX} + {z}"


def spatial_cell_id(lon: str, lat: str, size_m: float) -> Column:
    """Return the ID of the cell containing a point in an Earth-centred cubic grid.

    Unlike a latitude/longitude grid, this needs no special handling at the poles or antimeridian.
    """
    scale = literal(EARTH_RADIUS_M / size_m)
    return F.expr(
        _encode_cell_id(*(f"floor({axis} * {scale})" for axis in unit_vector(lon, lat)))
    )


def neighbouring_cell_ids(lon: str, lat: str, radius_m: str, size_m: float) -> Column:
    """Return the :func:`spatial_cell_id` of each cell that may be within ``radius_m`` of a point."""
    scale = literal(EARTH_RADIUS_M / size_m)
    radius = f"(double({radius_m}) + 1) / {EARTH_RADIUS_M}"
    xs, ys, zs = (
        f"sequence(floor(({axis} - {radius}) * {scale}), floor(({axis} + {radius}) * {scale}))"
        for axis in unit_vector(lon, lat)
    )
    cell_ids = (
        f"flatten(transform({xs}, _x -> flatten(transform(_ys, _y ->"
        f" transform(_zs, _z -> {_encode_cell_id('_x', '_y', '_z')})))))"
    )
    return F.expr(bind("_ys", ys, bind("_zs", zs, cell_ids)))


def _wkt_coordinates(lons: str, lats: str) -> str:
    return f"array_join(zip_with({lons}, {lats}, (_lon, _lat) -> _lon || ' ' || _lat), ', ')"


def line_wkt(lons: str, lats: str) -> Column:
    """Format coordinate arrays as a WKT ``LINESTRING``, or a ``POINT`` for a single position."""
    coordinates = _wkt_coordinates(lons, lats)
    return F.expr(
        f"CASE size({lons}) WHEN 0 THEN 'LINESTRING EMPTY'"
        f" WHEN 1 THEN 'POINT (' || {coordinates} || ')'"
        f" ELSE 'LINESTRING (' || {coordinates} || ')' END"
    )


def polygon_wkt(lons: str, lats: str) -> Column:
    """Format the coordinates of a closed ring as a WKT ``POLYGON``."""
    return F.expr(f"'POLYGON ((' || {_wkt_coordinates(lons, lats)} || '))'")
