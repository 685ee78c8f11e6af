"""Tests for point-in-polygon joins, covering boundary points, holes, exclaves and invalid geometries."""

import math

from tallyloom.operators.spatial import points_in_polygons
from tests.support import assert_rows_equal


def square(low, high):
    return [(low, low), (high, low), (high, high), (low, high), (low, low)]


def test_strict_containment_across_polygon_scales(table):
    polygons = {
        "ring and exclave": [square(0, 8), square(2, 4)[::-1], square(20, 22)],
        "diamond": [[(-8, 0), (-6, 2), (-4, 0), (-6, -2), (-8, 0)]],
        "continent": [square(10, 1e9)],
        "unclosed": [square(-99, 99)[:-1]],
        "not finite": [square(-99, 99), square(0, math.nan)],
        "with a missing ring": [square(-99, 99), None],
        "a single point": [[(1, 1)]],
        "empty": [],
        "missing": None,
    }
    inside = {
        (1, 1): ["ring and exclave"],
        (1, 2): ["ring and exclave"],
        (21, 21): ["ring and exclave", "continent"],
        (-6, 0): ["diamond"],
    }
    outside = [
        (3, 3),
        (2, 3),
        (3, 4),
        (0, 0),
        (8, 5),
        (-7, 1),
        (-9, 0),
        (-7, 2),
        (math.nan, 1),
        (None, 1),
        (1e300, 1),
    ]
    joined_df = points_in_polygons(
        table([*inside, *outside], "x double, y double"),
        table(
            polygons.items(),
            "name string, boundary array<array<struct<x: double, y: double>>>",
        ),
    )
    assert_rows_equal(
        joined_df, [(*point, name) for point, names in inside.items() for name in names]
    )
