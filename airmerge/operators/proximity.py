"""Self-join of tracks by distance and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.clock import to_micros, overlapping_time_buckets, time_cells
from airmerge.functions.geo import (
    great_circle_m,
    spatial_cell_id,
    neighbouring_cell_ids,
)
from airmerge.functions.sql import literal, aliased_columns
from airmerge.operators.execution import materialize

# Cells with more points than this are sharded across tasks.
SHARD_POINTS = 2000


def _join_other_tracks(
    query_points: DataFrame,
    indexed_points: DataFrame,
    track_col: str,
    points_per_shard: int,
) -> DataFrame:
    """Join query points to other tracks' indexed points in the same cell, sharding dense cells."""
    cell_keys = ["_space", "_time"]
    cell_stats = indexed_points.groupBy(*cell_keys).agg(
        *aliased_columns(
            _shards=f"int(ceil(count(*) / {points_per_shard}))",
            _only=f"IF(min(other.{track_col}) = max(other.{track_col}), min(other.{track_col}), NULL)",
        )
    )
    replicated_queries = (
        query_points.join(cell_stats.hint("merge"), cell_keys)
        .filter(f"NOT ({track_col} <=> _only)")
        .selectExpr(
            "* EXCEPT (_shards, _only)", "explode(sequence(0, _shards - 1)) AS _shard"
        )
    )
    sharded_points = indexed_points.join(
        cell_stats.hint("merge"), cell_keys
    ).selectExpr(
        *cell_keys,
        "other",
        f"pmod(hash(other.{track_col}, other.ts), _shards) AS _shard",
    )
    pairs = replicated_queries.join(sharded_points, [*cell_keys, "_shard"]).drop(
        *cell_keys, "_shard"
    )
    return pairs.filter(f"{track_col} != other.{track_col}")


def proximity_join(
    points: DataFrame,
    track_col: str,
    lon: str,
    lat: str,
    radius_m: float,
    within_seconds: float,
    points_per_shard: int = SHARD_POINTS,
) -> DataFrame:
    """Join each point to the points of other tracks within ``radius_m`` and ``within_seconds``.

    Adds ``other``, a struct of the matched point's columns, and ``distance_m``. Points are indexed
    on a space-time grid, and each probes only the cells in range. Cells containing only the point's
    own track are pruned before pairs are generated, so a platform that circles for months is never
    compared with itself.
    """
    cell_m = 3 * radius_m
    cell_seconds = 3 * within_seconds
    points = materialize(points.filter(f"{lon} IS NOT NULL AND {lat} IS NOT NULL"))
    indexed_points = points.select(
        spatial_cell_id(lon, lat, cell_m).alias("_space"),
        overlapping_time_buckets("ts", cell_seconds).alias("_time"),
        F.expr("struct(*) AS other"),
    )
    nearby_spatial_cells = F.explode(
        neighbouring_cell_ids(lon, lat, literal(radius_m), cell_m)
    )
    nearby_time_cells = F.explode(
        time_cells("ts", "ts", cell_seconds, within_seconds, within_seconds)
    )
    query_points = points.withColumn("_space", nearby_spatial_cells).withColumn(
        "_time", nearby_time_cells
    )
    return (
        _join_other_tracks(query_points, indexed_points, track_col, points_per_shard)
        .filter(
            f"abs(unix_micros(ts) - unix_micros(other.ts)) <= {to_micros(within_seconds)}"
        )
        .withColumn(
            "distance_m", great_circle_m(lon, lat, f"other.{lon}", f"other.{lat}")
        )
        .filter(f"distance_m <= {literal(radius_m)}")
    )
