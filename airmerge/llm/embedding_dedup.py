"""Exact cosine similarity range join of vectors, partitioned by pivots.

Each vector is assigned to the cell of its nearest pivot and replicated (as a ``guest``) to every
higher-indexed cell that could contain a neighbour. Cells are then joined independently, and each
pair is found exactly once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmerge.functions.sql import aliased_columns
from airmerge.llm.components import connected_components, with_representatives
from airmerge.llm.corpus import (
    bounded_sample,
    nest_columns,
    checkpoint_to_parquet,
    unnest_columns,
)
from airmerge.llm.tiles import all_meetings, assign_tiles
from airmerge.operators.components import least_linked
from airmerge.operators.execution import repartition_across_cores

CELL_VECTORS = 4096
MAX_PIVOTS = 2048

_BLOCK_ROWS = 256

# Prevents rounding error from excluding a vector from a cell it belongs in.
_ANGLE_TOLERANCE = 1e-6

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    " AND exists(embedding, x -> x != 0)"
)
_DIGEST = f"IF({_IS_VALID_EMBEDDING}, array(xxhash64(embedding), xxhash64(1, embedding)), NULL)"


def _l2_normalise(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and avoids overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _RangeJoin:
    """Executor-side join steps. ``pivots`` maps each dimension to a matrix of unit vectors."""

    pivots: dict[int, np.ndarray]
    threshold: float

    def _cells(self, points: np.ndarray) -> list[list[int]]:
        pivots = self.pivots[points.shape[1]]
        radius = math.acos(self.threshold) + _ANGLE_TOLERANCE
        cosines = (points @ pivots.T).clip(-1, 1)
        nearest_pivot = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1, keepdims=True)
        # Triangle inequality: a neighbour's pivot is at most 2 * radius farther than the nearest.
        is_candidate = np.arccos(cosines) <= np.arccos(max_cosine) + 2 * radius
        # The hyperplane bisecting the two pivots must also be within the radius.
        pivot_distances = (
            np.sqrt((2 - 2 * pivots[nearest_pivot] @ pivots.T).clip(0))
            + _ANGLE_TOLERANCE
        )
        is_candidate &= max_cosine - cosines <= pivot_distances * math.sin(
            min(radius, math.pi / 2)
        )
        is_candidate &= np.arange(len(pivots)) >= nearest_pivot[:, None]
        return [np.flatnonzero(row).tolist() for row in is_candidate]

    def route(self, vectors: pa.Array) -> pa.Array:
        """Return the pivot indices of each vector's cells, with its nearest pivot first."""
        dimensions = vectors.value_lengths().to_numpy()
        routes = [[0]] * len(vectors)
        for dimension in self.pivots:
            row_indices = np.flatnonzero(dimensions == dimension)
            for start in range(0, len(row_indices), _BLOCK_ROWS):
                block = row_indices[start : start + _BLOCK_ROWS]
                for row_index, cells in zip(
                    block, self._cells(_l2_normalise(vectors.take(block)))
                ):
                    routes[row_index] = cells
        return pa.array(routes, pa.list_(pa.int32()))

    def join(self, tile_pair: pa.Table) -> pa.Table:
        """Join a tile with itself or another tile, returning link counts and a spanning forest."""
        tile_pair = tile_pair.sort_by([("tile", "ascending"), ("node", "ascending")])
        points = _l2_normalise(tile_pair["embedding"].combine_chunks())
        nodes, tiles, copies = (
            tile_pair[name].to_numpy() for name in ("node", "tile", "copies")
        )
        n_nodes = len(nodes)
        left_size = np.count_nonzero(tiles == tiles[0])
        roots = np.arange(n_nodes)
        n_links = np.zeros(n_nodes, np.int64)
        for left_start in range(0, left_size, _BLOCK_ROWS):
            right_start = left_size if left_size < n_nodes else left_start
            cosines = (
                points[left_start : min(left_start + _BLOCK_ROWS, left_size)]
                @ points[right_start:].T
            )
            left, right = np.divmod(
                np.flatnonzero(cosines >= self.threshold), n_nodes - right_start
            )
            upper_triangle = left + left_start < right + right_start
            left = left[upper_triangle] + left_start
            right = right[upper_triangle] + right_start
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = least_linked(n_nodes, roots[left], roots[right])[roots]
        edges = pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links})
        return edges.filter(n_links > 0)


def _choose_pivots(vectors: DataFrame, vectors_per_cell: int) -> dict[int, np.ndarray]:
    n_pivots = min(MAX_PIVOTS, math.ceil(vectors.count() / vectors_per_cell))
    sample = [row["embedding"] for row in bounded_sample(vectors, n_pivots).collect()]
    return {
        dimension: _l2_normalise(
            pa.array([vector for vector in sample if len(vector) == dimension])
        )
        for dimension in set(map(len, sample))
    }


def cluster_similar_vectors(
    df: DataFrame, threshold: float = 0.9, vectors_per_cell: int = CELL_VECTORS
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows, adding ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags rows with that
    id. One pivot is sampled per ``vectors_per_cell`` distinct vectors, up to ``MAX_PIVOTS``, and
    oversized cells are split into tiles. Neither affects the result. Pivots only prune comparisons
    on clustered data; the cost is quadratic for uniformly distributed high-dimensional vectors.

    Vectors that are null, empty, all zero, or contain a null or non-finite value have no links, and
    vectors of different dimensions are never linked. Duplicate rows count as links to each other.
    A null id participates in links, but never identifies a component and is not kept. Existing
    columns with the output names are overwritten. Empty input produces empty output.
    """
    if not -1 < threshold < 1:
        raise ValueError("threshold must be a cosine between -1 and 1")
    hashed_rows = nest_columns(df, f"{_DIGEST} AS digest")
    vectors = checkpoint_to_parquet(
        hashed_rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *aliased_columns(
                embedding="first(row.embedding)",
                copies="count(*)",
                id="min(row.vec_id)",
            )
        )
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    range_join = _RangeJoin(
        _choose_pivots(vectors.select("embedding"), vectors_per_cell), threshold
    )

    route_udf = F.arrow_udf(lambda column: range_join.route(column), "ARRAY<INT>")
    routed = checkpoint_to_parquet(
        vectors.select(
            "node",
            *aliased_columns(size="size(embedding)"),
            route_udf("embedding").alias("pivots"),
        )
    )
    cell_members = routed.selectExpr(
        "*", "posexplode(pivots) AS (place, pivot)"
    ).selectExpr(
        "node",
        "array(size, pivot) AS cell",
        "place > 0 AS guest",
        f"0.5D / {vectors_per_cell} AS load",
    )
    tile_pair_rows = (
        all_meetings(assign_tiles(cell_members))
        .join(vectors, "node")
        .select("meeting", "tile", "node", "copies", "embedding")
    )
    edges = checkpoint_to_parquet(
        repartition_across_cores(tile_pair_rows, "meeting")
        .groupBy("meeting")
        .applyInArrow(
            lambda table: range_join.join(table),
            "node BIGINT, other BIGINT, n_links BIGINT",
        )
    )

    link_counts = edges.groupBy("node").agg(*aliased_columns(n_links="sum(n_links)"))
    clusters = checkpoint_to_parquet(
        with_representatives(
            vectors.join(link_counts, "node", "left"), connected_components(edges), "id"
        ).selectExpr("digest", "leader", "coalesce(n_links, 0) + copies - 1 AS n_links")
    )
    component_id = "coalesce(leader, row.vec_id)"
    return unnest_columns(
        hashed_rows.join(clusters, "digest", "left"),
        n_links="coalesce(n_links, 0)",
        component_id=component_id,
        kept=f"coalesce(row.vec_id = {component_id}, false)",
    )
