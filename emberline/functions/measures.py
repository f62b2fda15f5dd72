"""Area, perimeter and compactness of valid outlines on the ellipsoid.

Edges are linear in longitude and latitude, so each measure is a sum of line integrals along the edges.
Three-point Gauss-Legendre quadrature is accurate to about eight digits, even for a 1000 km edge.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from emberline.functions.batches import arrow_udf_column, numbers
from emberline.functions.geodesy import metres_per_degree
from emberline.functions.rings import oriented_rings
from emberline.functions.sql import Point
from emberline.functions.vectors import stretch

_GAUSS_LEGENDRE_NODES_AND_WEIGHTS = (
    (0.5 - math.sqrt(0.15), 5 / 18),
    (0.5, 8 / 18),
    (0.5 + math.sqrt(0.15), 5 / 18),
)


def area_and_perimeter(geom: str) -> Column:
    """Return ``struct<area_m2, perimeter_m>``. Holes are subtracted from the area and add to the perimeter."""

    def compute_measures(pieces: pa.Array) -> pa.Array:
        rings = oriented_rings(pieces)
        # Offset longitudes by each ring's first point to keep the area terms small.
        local_points = rings.points - rings.points.real[rings.first[rings.ring]]
        totals = (
            np.maximum(
                0.0, np.bincount(rings.row[rings.ring], edge_values, len(pieces))
            )
            for edge_values in _integrate_edges(
                local_points, local_points[rings.following]
            )
        )
        return pa.StructArray.from_arrays(list(totals), ["area_m2", "perimeter_m"])

    return arrow_udf_column(
        compute_measures, "struct<area_m2:double,perimeter_m:double>", f"{geom}.pieces"
    )


def edge_length(a: Point, b: Point) -> Column:
    """Return the length of edge ``ab`` in metres."""

    def compute_length(*coordinates: pa.Array) -> pa.Array:
        ax, ay, bx, by = map(numbers, coordinates)
        return pa.array(_integrate_edges(ax + 1j * ay, bx + 1j * by)[1])

    return arrow_udf_column(compute_length, "double", *a, *b)


def isoperimetric_quotient(area: str, perimeter: str) -> str:
    """Return the compactness: 1 for a circle, pi/4 for a square, and null if the perimeter is zero."""
    return f"try_divide(4D * pi() * {area}, pow({perimeter}, 2D))"


def _integrate_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the signed area between each edge and longitude 0, and the length of each edge."""
    area, length = np.zeros(len(a)), np.zeros(len(a))
    for node, weight in _GAUSS_LEGENDRE_NODES_AND_WEIGHTS:
        sample_point = a + node * (b - a)
        scale = metres_per_degree(sample_point.imag)
        edge_m = stretch(b - a, scale)
        area += weight * sample_point.real * scale.real * edge_m.imag
        length += weight * np.abs(edge_m)
    return area, length
