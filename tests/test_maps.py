"""Test exports, extracts and map tiles by reading them as an external consumer would."""

import json
import math
from itertools import product

import numpy as np
import pytest
from emberline.operators.grid import Grid
from emberline.operators.raster import find_intersecting_cells
from tests import brute_force
from tests.brute_force import extract_pieces
from tests.compare import index_by_key
from tests.shapes import degree_rectangle, make_shapes_df, generate_random_shapes, shape

GEOHASH_DEG = 360 / 2**13


def reference_geohash(lon, lat):
    ranges, bits = [[-180, 180], [-90, 90]], ""
    for bit_index in range(25):
        midpoint = sum(ranges[bit_index % 2]) / 2
        is_upper = (lon, lat)[bit_index % 2] >= midpoint
        ranges[bit_index % 2][not is_upper] = midpoint
        bits += "01"[is_upper]
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[n : n + 5], 2)]
        for n in range(0, 25, 5)
    )


def squares_met(pieces, size):
    west, south, east, north = (
        math.floor(bound / size) for bound in brute_force.bounds(pieces)
    )
    return [
        (x, y)
        for x, y in product(range(west - 1, east + 1), range(south - 1, north + 1))
        if brute_force.intersects(
            pieces,
            [[degree_rectangle(x * size, y * size, (x + 1) * size, (y + 1) * size)]],
        )
    ]


def orient_ring(ring, anticlockwise):
    return [
        list(point)
        for point in (
            ring
            if (brute_force.signed_planar_area(ring) > 0) == anticlockwise
            else ring[::-1]
        )
    ]


def test_intersecting_cells_include_touching_cells_and_exclude_holes(spark):
    shapes = generate_random_shapes(5, 20)
    cell_size = 2.0**-10
    expected = {
        (n, *cell)
        for n, geom in enumerate(shapes)
        for cell in squares_met(extract_pieces(geom), cell_size)
    }
    assert (
        index_by_key(
            find_intersecting_cells(
                make_shapes_df(spark, "n", shapes), Grid(cell_size)
            ),
            "n",
            "cell_x",
            "cell_y",
        ).keys()
        == expected
    )
