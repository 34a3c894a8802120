import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airmerge.functions.geo import great_circle_m
from airmerge.operators.components import grid_clusters
from airmerge.operators.proximity import proximity_join
from airmerge.operators.regions import build_polygons, join_regions
from airmerge.operators.simplify import simplify_tracks
from tests.brute_force import assert_valid_simplification
from tests.support import assert_rows, at, collect_rows

# Polygon vertices as (lon, lat). "notch" has clockwise winding, and "cap" is an unclosed ring.
OUTLINES = {
    "notch": [(0, 0), (0, 3), (1, 3), (1.5, 1), (2, 3), (3, 3), (3, 0), (0, 0)],
    "overlap": [(2, -1), (4, -1), (4, 0.5), (2, 0.5), (2, -1)],
    "lane": [(10, 60), (14, 60), (14, 60.01), (10, 60.01), (10, 60)],
    "date line": [(179, -40), (-179, -40), (-179, -38), (179, -38), (179, -40)],
    "cap": [(0, 88), (120, 88), (-120, 88)],
}


@pytest.fixture
def locate(table):
    def find_regions(points, names=tuple(OUTLINES), **options):
        rows = [
            (name, seq, *xy) for name in names for seq, xy in enumerate(OUTLINES[name])
        ]
        vertices_df = table(
            "region STRING, seq INT, lon DOUBLE, lat DOUBLE", rows[::-1]
        )
        points_df = table(
            "id INT, x DOUBLE, y DOUBLE", [(i, *xy) for i, xy in enumerate(points)]
        )
        matches = collect_rows(
            join_regions(points_df, build_polygons(vertices_df), "x", "y", **options)
        )
        return [
            sorted(row[3] for row in matches if row[0] == i) for i in range(len(points))
        ]

    return find_regions


def test_points_match_all_containing_regions(locate):
    expected = {
        (0.5, 2): ["notch"],
        (1.5, 2): [None],
        (0.5, 1): ["notch"],
        (2.5, 0.25): ["notch", "overlap"],
        (-179.5, -2): [None],
        (180, -39): ["date line"],
        (-179.5, -39): ["date line"],
        (0, -39): [None],
        (33, 90): ["cap"],
        (60, 88): [None],
        (None, 1): [None],
        (math.nan, 1): [None],
    }
    assert locate(list(expected)) == list(expected.values())


def test_region_boundary_is_inclusive(locate):
    boundary_points = [*OUTLINES["notch"][:6], (0, 1.234), (1.1, 0)]
    assert locate([*boundary_points, (-1e-7, 1.234)]) == [["notch"]] * len(
        boundary_points
    ) + [[None]]


def test_great_circle_edges_curve_towards_the_pole(locate):
    points = [(12, 60.005), (12, 60.02)]
    assert locate(points, ["lane"]) == [[None], ["lane"]]
    assert locate(points, ["lane"], edges="plane", how="inner") == [["lane"], []]


@pytest.mark.parametrize("shard_points", [3, 1000])
def test_proximity_join_matches_brute_force(table, shard_points):
    rng = random.Random(7)
    coordinates = [
        *((rng.uniform(0, 0.1), rng.uniform(50, 50.1)) for _ in range(150)),
        *(((rng.uniform(359.98, 360.02)) % 360 - 180, 0.0) for _ in range(30)),
        *((rng.uniform(-180, 180), 89.99) for _ in range(30)),
        (None, 50.0),
    ]
    rows = [(rng.choice("aaabc"), at(37 * i), *xy) for i, xy in enumerate(coordinates)]
    points_df = table("k STRING, ts TIMESTAMP, x DOUBLE, y DOUBLE", rows)
    join_condition = F.expr("k != k2 AND abs(bigint(ts) - bigint(ts2)) <= 740")
    expected_df = (
        points_df.join(points_df.toDF("k2", "ts2", "x2", "y2"), join_condition)
        .select("ts", "ts2", great_circle_m("x", "y", "x2", "y2").alias("metres"))
        .filter("metres <= 2000")
    )
    result_df = proximity_join(points_df, "k", "x", "y", 2000.0, 740, shard_points)
    assert_rows(
        result_df.selectExpr("ts", "other.ts AS ts2", "distance_m"), expected_df
    )


def flood_fill(cells):
    roots = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            row, column = cell = stack.pop()
            if cell in cells and cell not in roots:
                roots[cell] = root
                stack += [
                    (row + dr, column + dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)
                ]
    return roots


@pytest.mark.parametrize("tile", [4, 256])
def test_grid_clusters_match_flood_fill(table, tile):
    rng = random.Random(8)
    grid = [(row, column) for row in range(-15, 15) for column in range(-15, 15)]
    zigzag_path = {
        (r, c) for r, c in grid if r % 2 == 0 or c == (14 if r % 4 == 1 else -15)
    }
    layers = {1: set(rng.sample(grid, 330)), 2: zigzag_path, 3: {(0, 0)}}
    cells_df = table(
        "z INT, r BIGINT, c BIGINT", [(z, *cell) for z in layers for cell in layers[z]]
    )
    expected = [
        (z, *cell, *root)
        for z in layers
        for cell, root in flood_fill(layers[z]).items()
    ]
    assert_rows(grid_clusters(cells_df, ["z"], "r", "c", tile), expected)


@pytest.mark.parametrize("piece_fixes", [500, 50_000])
def test_simplified_tracks_preserve_shape_with_few_points(table, piece_fixes):
    heading = np.random.default_rng(9).normal(0, 0.05, 3000).cumsum()
    angles = np.linspace(0, 2 * np.pi, 200)
    tracks = {
        "winding": (
            1,
            55 + 0.001 * np.column_stack([np.sin(heading), np.cos(heading)]).cumsum(0),
        ),
        "loop": (1, 0.05 * np.column_stack([np.sin(angles), np.cos(angles)]).round(12)),
        "sparse and straight": (
            5000,
            np.column_stack([np.linspace(0, 1, 90), np.zeros(90)]),
        ),
        "single": (1, np.zeros((1, 2))),
    }
    rows = [
        (key, at(step * index), *point)
        for key, (step, track) in tracks.items()
        for index, point in enumerate(track)
    ]
    fixes_df = table("k STRING, ts TIMESTAMP, lat DOUBLE, lon DOUBLE", rows[::-1])
    actual = set(collect_rows(simplify_tracks(fixes_df, ["k"], 100, piece_fixes)))
    assert actual <= set(rows)
    for key, (_, track) in tracks.items():
        track_rows = [row for row in rows if row[0] == key]
        assert_valid_simplification(
            track, [index for index, row in enumerate(track_rows) if row in actual]
        )
