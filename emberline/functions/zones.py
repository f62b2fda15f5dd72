"""Exposure zones: an outline buffered by a distance in metres.

A zone is the union of the polygon, a strip outside every edge and a round join at every
convex corner, approximated by two chords per quarter circle. Directions and offsets are computed
in metres at each vertex, and edges are straight lines in longitude/latitude.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, struct, when

from emberline.functions.batches import (
    arrow_udf_column,
    build_list_array,
    numbers,
    expand_ranges,
    start_offsets,
)
from emberline.functions.geodesy import degree_margin, metres_per_degree
from emberline.functions.outlines import PIECES_TYPE, SRID
from emberline.functions.overlay import (
    STEP_DEG,
    MAX_EXTENT_STEPS,
    trace_pieces,
    wound_positively,
)
from emberline.functions.rings import Rings, oriented_rings
from emberline.functions.vectors import (
    bounding_boxes,
    cross,
    dot,
    divide_per_axis,
    stretch,
)

CHORDS_PER_QUARTER_CIRCLE = 2
# Adjacent pieces overlap by 0.01 mm so that rounding errors cannot leave a gap between them.
_SEAM_OVERLAP_DEG = 1e-10
# Limits for dissolving a zone cheaply in one task: total edges, and edges per buffer distance of perimeter.
_MOST_EDGES, _MOST_EDGES_IN_REACH = 20_000, 32
# Tracing drops features thinner than its precision grid, so narrower zones are left undissolved.
_MIN_TRACE_DISTANCE_M = 0.01


class OffsetRays(NamedTuple):
    """The offset rays of a zone: its boundary at distance ``d`` passes through ``origin + d * ray``.

    An edge has one ray at its start, one at its end, and one more for each chord of the round join
    at its end. ``edge``, ``origin`` and ``ray`` are per ray; ``counts`` and ``turn`` are per edge.
    """

    edge: np.ndarray
    origin: np.ndarray
    ray: np.ndarray
    counts: np.ndarray
    turn: np.ndarray


def compute_offset_rays(
    a: np.ndarray,
    b: np.ndarray,
    c: np.ndarray,
    quarter_chords: int = CHORDS_PER_QUARTER_CIRCLE,
) -> OffsetRays:
    """Compute the offset rays of edges ``ab``, with the interior on their left and ``c`` as the next vertex."""
    a_scale = metres_per_degree(a.imag)
    b_scale = metres_per_degree(b.imag)
    edge_at_a = stretch(b - a, a_scale)
    edge_at_b = stretch(b - a, b_scale)
    next_edge = stretch(c - b, b_scale)
    # Adding 0.0 removes a negative zero, so that a 180-degree turn counts as convex.
    turn = np.arctan2(
        cross(b - a, c - b) * b_scale.real * b_scale.imag + 0.0,
        dot(edge_at_b, next_edge),
    )
    chord_counts = (turn > 0) * np.maximum(
        1, np.floor(turn / (np.pi / 2) * quarter_chords + 0.5)
    ).astype(np.int64)

    edge, position = expand_ranges(0, chord_counts + 2)
    direction = (-1j * edge_at_b / np.abs(edge_at_b))[edge]
    in_join = position > 1
    direction[in_join] *= np.exp(
        1j * (position[in_join] - 1) * turn[edge[in_join]] / chord_counts[edge[in_join]]
    )
    origin = b[edge]
    ray = divide_per_axis(direction, b_scale[edge])
    origin[position == 0], ray[position == 0] = a, divide_per_axis(
        -1j * edge_at_a / np.abs(edge_at_a), a_scale
    )
    return OffsetRays(edge, origin, ray, chord_counts + 2, turn)


def zone(
    geom: str, metres: str, quarter_chords: int = CHORDS_PER_QUARTER_CIRCLE
) -> Column:
    """Buffer a usable outline into overlapping pieces: those of the polygon, plus one per edge.

    An edge's piece is its strip together with the round join at its end. This representation suits
    intersection tests. To draw or measure a zone, use ``operators.zones``.
    """
    return zones(geom, {"zone": metres}, quarter_chords)[0]


def zones(
    geom: str,
    metres: Mapping[str, str],
    quarter_chords: int = CHORDS_PER_QUARTER_CIRCLE,
) -> list[Column]:
    """Return a named ``zone`` column per distance, unpacking the outline and computing its offset rays only once."""

    def buffer_batch(pieces: pa.Array, *distances: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _buffer_edges(pieces, map(numbers, distances), quarter_chords), list(metres)
        )

    fields = ", ".join(f"{name} {PIECES_TYPE}" for name in metres)
    edge_buffers = arrow_udf_column(
        buffer_batch,
        fields,
        f"{geom}.pieces",
        *(f"double({distance})" for distance in metres.values()),
    )
    srid = expr(f"{SRID} AS srid")
    outline_pieces = expr(f"{geom}.pieces")
    return [
        struct(srid, concat(outline_pieces, edge_buffers[name]).alias("pieces")).alias(
            name
        )
        for name in metres
    ]


def compact_zones(geom: str, metres: Mapping[str, str]) -> list[Column]:
    """Return the same areas as ``zones``, to about 0.1 mm, with about a quarter of the points. Suited to storage.

    The pieces of each zone are dissolved, unless the outline is very large, very detailed or self-intersecting.
    """

    def buffer_batch(pieces: pa.Array, *distances: pa.Array) -> pa.Array:
        buffers = []
        for distance, is_traceable in zip(
            map(numbers, distances), _can_trace_whole(pieces, distances), strict=True
        ):
            traceable_rows = np.flatnonzero(is_traceable)
            fallback_rows = np.flatnonzero(~is_traceable)
            parts = (
                _buffer_edges(pieces.take(fallback_rows), [distance[fallback_rows]])
                if len(fallback_rows)
                else []
            )
            if len(traceable_rows):
                offset_curves = offset_rings(
                    oriented_rings(pieces.take(traceable_rows)),
                    distance[traceable_rows],
                )
                parts.append(
                    trace_pieces(offset_curves, len(traceable_rows), wound_positively)
                )
            ordered_pieces = pa.concat_arrays(parts).take(
                np.argsort(np.append(fallback_rows, traceable_rows))
            )
            buffers.append(
                pa.StructArray.from_arrays(
                    [pa.array(is_traceable), ordered_pieces], ["is_dissolved", "pieces"]
                )
            )
        return pa.StructArray.from_arrays(buffers, list(metres))

    def build_zone(buffer: Column) -> Column:
        pieces = when(buffer.is_dissolved, buffer.pieces).otherwise(
            concat(expr(f"{geom}.pieces"), buffer.pieces)
        )
        return struct(expr(f"{SRID} AS srid"), pieces.alias("pieces"))

    fields = ", ".join(
        f"{name} struct<is_dissolved: boolean, pieces: {PIECES_TYPE}>"
        for name in metres
    )
    zone_buffers = arrow_udf_column(
        buffer_batch,
        fields,
        f"{geom}.pieces",
        *(f"double({distance})" for distance in metres.values()),
    )
    return [build_zone(zone_buffers[name]).alias(name) for name in metres]


def offset_rings(rings: Rings, metres_by_row: np.ndarray) -> Rings:
    """Return zones as self-intersecting rings whose winding number is positive exactly inside the zone.

    This is the raw offset curve of Chen and McMains (2005), which returns to the vertex at
    every concave corner. Where both adjacent strips already cover the area that this loop would
    add, a mitre join at the intersection of their offset edges is used instead. One loop per ring
    is always kept; otherwise the winding number inside a hole could drop back to zero.
    """
    a = rings.points
    b = rings.points[rings.following]
    metres = metres_by_row[rings.row[rings.ring]]
    rays = compute_offset_rays(a, b, b[rings.following])
    edge_length = np.abs(stretch(b - a, metres_per_degree(b.imag)))
    is_mitred = (rays.turn <= 0) & (rays.turn >= -np.pi / 2)
    is_mitred &= metres * np.sin(-rays.turn) <= np.minimum(
        edge_length, edge_length[rings.following]
    )
    is_mitred[rings.first] = False

    # Each corner consists of the rays at the end of its edge, optionally the vertex, and the next edge's first ray.
    offset_points = rays.origin + metres[rays.edge] * rays.ray
    first_ray = start_offsets(rays.counts)
    incoming = offset_points[first_ray + 1]
    outgoing = offset_points[first_ray[rings.following]]
    end_ray_counts = np.where(is_mitred, 0, rays.counts - 1)
    sizes = np.where(is_mitred, 1, end_ray_counts + 2 * (rays.turn < 0))
    points = np.repeat(b, sizes)
    mitre = b + (incoming - b + (outgoing - b)) / np.maximum(1, 1 + np.cos(rays.turn))
    points[np.cumsum(sizes) - 1] = np.where(is_mitred, mitre, outgoing)
    points[expand_ranges(start_offsets(sizes), end_ray_counts)[1]] = offset_points[
        expand_ranges(first_ray + 1, end_ray_counts)[1]
    ]
    return Rings(points, rings.total(sizes).astype(np.int64), rings.row)


def _buffer_edges(
    pieces: pa.Array,
    distances: Iterable[np.ndarray],
    quarter_chords: int = CHORDS_PER_QUARTER_CIRCLE,
) -> list[pa.Array]:
    """Return the per-edge buffer pieces of each outline, as one array per distance column."""
    rings = oriented_rings(pieces)
    a = rings.points
    b = rings.points[rings.following]
    row = rings.row[rings.ring]
    rays = compute_offset_rays(a, b, b[rings.following], quarter_chords)
    sizes = rays.counts + 2
    next_edge = b[rings.following] - b
    boundary_indices = expand_ranges(start_offsets(sizes) + 1, rays.counts)[1]
    buffers = []
    for distance in distances:
        points = np.repeat(b, sizes)
        points[start_offsets(sizes)] = a
        points[boundary_indices] = rays.origin + distance[row[rays.edge]] * rays.ray
        points[np.cumsum(sizes) - 2] += (
            (rays.turn >= 0) * _SEAM_OVERLAP_DEG * next_edge / np.abs(next_edge)
        )
        strips = Rings(points, sizes, row)
        strips = strips if (distance > 0).all() else strips.take(distance[row] > 0)
        edge_pieces = build_list_array(strips.to_arrow(), np.ones_like(strips.sizes))
        buffers.append(
            build_list_array(
                edge_pieces, np.bincount(strips.row, minlength=len(pieces))
            )
        )
    return buffers


def _can_trace_whole(pieces: pa.Array, distances: Sequence[pa.Array]) -> np.ndarray:
    """Return a mask per distance column of the outlines whose whole zone can be traced correctly and cheaply."""
    rings = oriented_rings(pieces)
    metres = np.array([numbers(distance) for distance in distances])
    edge_counts = np.bincount(rings.row[rings.ring], minlength=len(pieces))
    edge_vectors = stretch(
        rings.points[rings.following] - rings.points,
        metres_per_degree(rings.points.imag),
    )
    perimeter = np.add.reduceat(np.abs(edge_vectors), start_offsets(edge_counts))
    west, south, east, north = bounding_boxes(rings.points, start_offsets(edge_counts))
    margin = degree_margin(metres, south, north)
    # A mitre join extends up to 1.5 times the buffer distance.
    extent = np.maximum(east - west + 3 * margin.real, north - south + 3 * margin.imag)
    is_traceable = (
        (metres >= _MIN_TRACE_DISTANCE_M)
        & (extent < MAX_EXTENT_STEPS * STEP_DEG)
        & (edge_counts <= _MOST_EDGES)
    )
    is_traceable &= (
        edge_counts * np.minimum(metres, perimeter) <= _MOST_EDGES_IN_REACH * perimeter
    )
    if len(rows := np.flatnonzero(is_traceable.any(axis=0))):
        invalid_regions = trace_pieces(
            oriented_rings(pieces.take(rows)),
            len(rows),
            lambda winding: (winding < 0) | (winding > 1),
        )
        is_traceable[:, rows] &= numbers(invalid_regions.value_lengths()) == 0
    return is_traceable
