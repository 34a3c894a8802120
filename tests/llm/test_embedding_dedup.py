import math

import numpy as np
import pyarrow as pa
import pytest

from airmerge.llm.embedding_dedup import _RangeJoin, cluster_similar_vectors
from tests.llm.support import (
    assert_clashing_columns_survive,
    connected_components,
    with_clashing_columns,
)
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


@pytest.mark.parametrize(
    "size, threshold, cell_vectors", [(3, 0.98, 12), (8, 0.9, 30), (8, 0.9, 999)]
)
def test_links_match_brute_force(table, size, threshold, cell_vectors):
    points = np.random.default_rng(size).normal(size=(300, size))
    points[:80] = points[0] + 0.15 * points[:80]
    points[80:120] = points[120]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = [
        min(component)
        for component in connected_components(len(points), lambda a, b: adjacency[a, b])
    ]
    expected = [
        (i, int(adjacency[i].sum()) - 1, root, i == root)
        for i, root in enumerate(roots)
    ]
    assert 5 < len(set(roots)) < 180
    vectors_df = table(VECTOR_SCHEMA, list(enumerate(points.tolist())))
    assert_rows(
        cluster_similar_vectors(vectors_df, threshold, cell_vectors).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_replicates_only_vectors_near_cell_boundary():
    vectors = pa.array([[1, 0.1], [1, 0.9], [0.9, 1], [1, 2, 3]])
    assert _RangeJoin({2: np.eye(2)}, 0.9).route(vectors).tolist() == [
        [0],
        [0, 1],
        [1],
        [0],
    ]


def test_edge_case_rows_and_exact_threshold(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.001]),
        (4, [1e300, 0.0]),
        (4, [1e300, 0.0]),
        (None, [1e-300, 0.0]),
        (None, [0.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    result = cluster_similar_vectors(
        with_clashing_columns(table(VECTOR_SCHEMA, rows), "kept")
    ).collect()
    assert_clashing_columns_survive(result)
    assert_rows(
        [tuple(row[name] for name in RESULT_COLUMNS) for row in result],
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            (3, 0, 3, True),
            (4, 2, 4, True),
            (4, 2, 4, True),
        ]
        + [(None, 2, 4, False), (None, 0, None, False)]
        + [(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
    )


def test_empty_input(table):
    assert cluster_similar_vectors(table(VECTOR_SCHEMA, [])).count() == 0
