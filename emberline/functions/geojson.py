"""Serialize outlines as GeoJSON features (RFC 7946)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

from emberline.functions.batches import (
    arrow_udf_column,
    build_list_array,
    numbers,
    expand_ranges,
    start_offsets,
    flatten_lists,
)
from emberline.functions.rings import extract_rings


def feature(geom: str, properties: Sequence[str]) -> Column:
    """Build a single-line MultiPolygon feature with anticlockwise shells and the named columns as properties."""
    coordinates = arrow_udf_column(
        _build_coordinates, "array<array<array<array<double>>>>", f"{geom}.pieces"
    )
    members = (
        expr("'Feature' AS type"),
        expr(f"struct({', '.join(properties)}) AS properties"),
        struct(expr("'MultiPolygon' AS type"), coordinates.alias("coordinates")).alias(
            "geometry"
        ),
    )
    return to_json(struct(*members), {"ignoreNullFields": "false"})


def _build_coordinates(shapes: pa.Array) -> pa.Array:
    pieces, piece_counts = flatten_lists(shapes)
    rings, ring_counts = flatten_lists(pieces)
    points, point_counts = flatten_lists(rings)
    input_rings, is_shell = extract_rings(shapes)
    needs_reversal = (input_rings.signed_areas() >= 0) != is_shell
    ring_idx, position = expand_ranges(0, point_counts)
    order = start_offsets(point_counts)[ring_idx] + np.where(
        needs_reversal[ring_idx], point_counts[ring_idx] - 1 - position, position
    )
    coordinates = np.column_stack(
        [numbers(points.field(axis))[order] for axis in "xy"]
    ).ravel()
    for counts in (np.full(len(order), 2), point_counts, ring_counts, piece_counts):
        coordinates = build_list_array(coordinates, counts)
    return coordinates
