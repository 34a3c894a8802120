"""Track simplification using the Douglas-Peucker algorithm (1973)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from airmerge.functions.clock import overlapping_time_buckets
from airmerge.operators.execution import apply_in_time_order, materialize

METRES_PER_DEGREE = 111_195

# Long tracks are simplified in parts of about this many fixes, split at time chunk boundaries.
MAX_FIXES_PER_PART = 50_000
CHUNK_SECONDS = 600


def _segment_distances_m(lon, lat, points, starts, ends) -> np.ndarray:
    """Compute point-to-segment distances in an equirectangular projection at each segment's start."""
    lon_scale = np.cos(np.radians(lat[starts]))
    x = (lon[points] - lon[starts]) * lon_scale
    y = lat[points] - lat[starts]
    dx = (lon[ends] - lon[starts]) * lon_scale
    dy = lat[ends] - lat[starts]
    length_sq = dx * dx + dy * dy
    fraction = ((x * dx + y * dy) / np.where(length_sq > 0, length_sq, 1)).clip(0, 1)
    return np.hypot(x - fraction * dx, y - fraction * dy) * METRES_PER_DEGREE


def _douglas_peucker(
    lon: np.ndarray, lat: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return the indices of the points to retain.

    Each vectorised pass splits every segment that exceeds the tolerance at its farthest point.
    """
    retained = np.unique([0, len(lon) - 1])
    pending = np.arange(1, len(lon) - 1)
    while len(pending):
        segment = np.searchsorted(retained, pending)
        distances = _segment_distances_m(
            lon, lat, pending, retained[segment - 1], retained[segment]
        )
        max_distances = np.zeros(len(retained))
        np.maximum.at(max_distances, segment, distances)
        needs_split = max_distances[segment] > tolerance_m
        farthest = np.flatnonzero(needs_split & (distances == max_distances[segment]))
        splits = farthest[np.unique(segment[farthest], return_index=True)[1]]
        retained = np.union1d(retained, pending[splits])
        needs_split[splits] = False
        pending = pending[needs_split]
    return retained


def simplify_tracks(
    fixes: DataFrame,
    keys: Sequence[str],
    tolerance_m: float,
    fixes_per_part: int = MAX_FIXES_PER_PART,
) -> DataFrame:
    """Keep the fixes ``(ts, lat, lon)`` needed to approximate each track within ``tolerance_m``.

    Tracks are simplified in parts, each of which keeps its endpoints. Parts are sized by row count
    rather than duration, so sparse tracks are not split more often than dense ones.
    """
    partition_keys = ", ".join(keys)
    track = materialize(fixes.select(*keys, "ts", "lat", "lon"))
    chunked = track.withColumn("_chunk", overlapping_time_buckets("ts", CHUNK_SECONDS))
    row_offset = (
        f"sum(count) OVER (PARTITION BY {partition_keys} ORDER BY _chunk) - count"
    )
    parts = (
        chunked.groupBy(*keys, "_chunk")
        .count()
        .selectExpr(*keys, "_chunk", f"({row_offset}) DIV {fixes_per_part} AS _piece")
    )

    def simplify_part(table):
        lon = table["lon"].to_numpy()
        lat = table["lat"].to_numpy()
        return table.drop_columns("_piece").take(
            _douglas_peucker(lon, lat, tolerance_m)
        )

    fixes_with_part = chunked.join(parts, [*keys, "_chunk"]).drop("_chunk")
    return apply_in_time_order(
        fixes_with_part, [*keys, "_piece"], simplify_part, track.schema.toDDL()
    )
