"""Polygon overlay: build valid polygons from arbitrary, possibly intersecting rings.

Dissolving a zone, repairing a self-intersecting ring and computing a polygon difference all use
this algorithm, with different fill rules for which winding numbers are interior. Edges are first
noded on a fine grid by snap rounding (Hobby, 1999). They then intersect only at their endpoints and
all arithmetic on them is exact, so shared and nearly parallel edges need no special cases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from emberline.functions.batches import (
    BLOCK_COST,
    blocks,
    build_list_array,
    expand_ranges,
)
from emberline.functions.rings import Rings
from emberline.functions.vectors import box_corners, cross, dot, ray_crossing, straddle

STEP_DEG = 2.0**-30
# Maximum extent, in grid steps, for which products of coordinates are exact.
MAX_EXTENT_STEPS = 2**25

# A row index and two grid coordinates are packed into one 63-bit sort key.
_COORDINATE_BITS, _ROWS_PER_BLOCK = 27, 512
# Offset pixel boundaries from the half-integers so that no edge passes exactly through a pixel corner.
_PIXEL_SHIFT = 0.0137035999 + 0.0271828183j

FillRule = Callable[[np.ndarray], np.ndarray]


def wound_positively(winding: np.ndarray) -> np.ndarray:
    return winding > 0


def wound_oddly(winding: np.ndarray) -> np.ndarray:
    return winding % 2 == 1


def trace_pieces(
    rings: Rings,
    row_count: int,
    fill_rule: FillRule,
    step: float = STEP_DEG,
    exact_vertices: bool = False,
) -> pa.Array:
    """Return, for each row, valid polygons covering the points whose winding number satisfies ``fill_rule``.

    A row may span at most ``MAX_EXTENT_STEPS``; ``operators.tracing`` splits larger geometries. Points are
    snapped to multiples of ``step``, by default 0.1 mm. With ``exact_vertices``, only new points are snapped:
    retained input vertices get their original coordinates back, which preserves existing points of contact.
    """
    results = []
    for rows in blocks(
        BLOCK_COST // _ROWS_PER_BLOCK
        + 2 * np.bincount(rings.row[rings.ring], minlength=row_count)
    ):
        block_rings = rings.take(
            np.arange(*np.searchsorted(rings.row, [rows[0], rows[-1] + 1]))
        )
        row = block_rings.row[block_rings.ring] - rows[0]
        coords = np.column_stack([block_rings.points.real, block_rings.points.imag])
        min_coords = np.full((len(rows), 2), np.finfo(np.float32).max, float)
        np.minimum.at(min_coords, row, coords)
        if (coords - min_coords[row] > MAX_EXTENT_STEPS * step).any():
            raise ValueError(
                f"Rings that are traced together may span {MAX_EXTENT_STEPS * step} at most"
            )
        origin = np.floor(min_coords[:, 0] / step) + 1j * np.floor(
            min_coords[:, 1] / step
        )
        points = np.rint(block_rings.points / step) - origin[row]
        traced, ring_counts, polygon_row = _trace_boundaries(
            points, points[block_rings.following], row, fill_rule, exact_vertices
        )
        traced_row = traced.row[traced.ring]
        node_keys = _composite_key(
            _composite_key(traced_row, traced.points.imag), traced.points.real
        )
        traced.points = (traced.points + origin[traced_row]) * step
        if exact_vertices:
            input_keys, input_idx = np.unique(
                _composite_key(_composite_key(row, points.imag), points.real),
                return_index=True,
            )
            is_input_vertex = np.isin(node_keys, input_keys)
            traced.points[is_input_vertex] = block_rings.points[
                input_idx[np.searchsorted(input_keys, node_keys[is_input_vertex])]
            ]
        results.append(
            build_list_array(
                build_list_array(traced.to_arrow(), ring_counts),
                np.bincount(polygon_row, minlength=len(rows)),
            )
        )
    return pa.concat_arrays(results)


def _composite_key(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return (major.astype(np.int64) << _COORDINATE_BITS) + minor.astype(np.int64)


def _mean_length_steps(lengths: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return the mean length per row, rounded to a positive whole number."""
    return 1 + np.bincount(row, lengths) // np.maximum(1, np.bincount(row))


def _iter_range_pairs(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (range index, value) pairs for every value in each half-open range, in blocks of bounded size."""
    for block in blocks(ends - starts):
        range_idx, values = expand_ranges(starts[block], ends[block] - starts[block])
        yield block[range_idx], values


def _snap_round(
    a: np.ndarray, b: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Snap each edge to the vertices and intersections whose pixels it passes through (hot pixels).

    Returns the nodes sorted south to north, their rows, and the node indices of each resulting segment.
    Candidate pairs are found by sweeping along horizontal strips a few edges high.
    """
    low, high = box_corners(a, b)
    strip_height = 3 * _mean_length_steps((high - low).imag, row)
    min_strip, max_strip = (
        _composite_key(row, corner.imag // strip_height[row]) for corner in (low, high)
    )
    edge, strip = expand_ranges(min_strip, max_strip - min_strip + 1)
    order = np.argsort(_composite_key(strip, low.real[edge]))
    edge, strip = edge[order], strip[order]
    west = _composite_key(strip, low.real[edge])
    east = _composite_key(strip, high.real[edge])

    # Nodes are the input vertices plus the proper intersections, where each edge straddles the other.
    nodes, node_rows = [a], [row]
    for entry, candidate in _iter_range_pairs(
        np.arange(len(edge)) + 1, np.searchsorted(west, east, "right")
    ):
        i, j = edge[entry], edge[candidate]
        for _ in range(2):
            straddles = straddle(a[i], b[i], a[j], b[j]) < 0
            i, j = j[straddles], i[straddles]
        fraction = cross(a[j] - a[i], b[j] - a[j]) / cross(b[i] - a[i], b[j] - a[j])
        nodes.append(a[i] + np.rint(fraction * (b[i] - a[i]) - _PIXEL_SHIFT))
        node_rows.append(row[i])
    node = np.concatenate(nodes)
    node_row = np.concatenate(node_rows)
    unique_idx = np.unique(
        _composite_key(_composite_key(node_row, node.imag), node.real),
        return_index=True,
    )[1]
    node = node[unique_idx]
    node_row = node_row[unique_idx]

    # Split each edge at the nodes whose pixels it passes through, ordered by distance from its start.
    node_key = _composite_key(
        _composite_key(node_row, node.imag // strip_height[node_row]), node.real
    )
    node_order, hits = np.argsort(node_key), []
    node_key = node_key[node_order]
    for entry, candidate in _iter_range_pairs(
        np.searchsorted(node_key, west), np.searchsorted(node_key, east, "right")
    ):
        i, n = edge[entry], node_order[candidate]
        delta, offset = b[i] - a[i], node[n] - a[i]
        is_hit = 2 * np.abs(cross(delta, offset + _PIXEL_SHIFT)) <= np.abs(
            delta.real
        ) + np.abs(delta.imag)
        is_hit &= (node.imag[n] >= low.imag[i]) & (node.imag[n] <= high.imag[i])
        hits.append(
            [
                _composite_key(i, np.abs(offset.real) + np.abs(offset.imag))[is_hit],
                n[is_hit],
            ]
        )
    hit_key, hit_node = np.concatenate(hits, axis=1)
    order = np.argsort(hit_key)
    hit_node = hit_node[order]
    same_edge = np.diff(hit_key[order] >> _COORDINATE_BITS) == 0
    return node, node_row, np.array([hit_node[:-1][same_edge], hit_node[1:][same_edge]])


def _winding_numbers(
    a: np.ndarray, b: np.ndarray, weight: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Return the winding number just east of each segment's midpoint, or just north of it if horizontal.

    As in ``operators.tiles``, only segments in the same small cell are tested, each with a correction for
    endpoints east of the cell. The remaining segments contribute through a cumulative sum along its column.
    """
    low, high = box_corners(a, b)
    cell_size = _mean_length_steps(np.abs(high - low), row)[row]
    midpoint = (a + b) / 2
    west, east, a_column, b_column, mid_column = (
        _composite_key(row, point.real // cell_size)
        for point in (low, high, a, b, midpoint)
    )
    segment, column = expand_ranges(west, east - west + 1)
    starts_east = (a_column[segment] > column) * 1
    ends_east = (b_column[segment] > column) * 1
    south, north = (
        _composite_key(column, (corner.imag // cell_size)[segment])
        for corner in (low, high)
    )
    cell = _composite_key(mid_column, midpoint.imag // cell_size)

    south_order = np.argsort(south)
    cell_order = np.argsort(cell)
    prefix_sum = np.append(
        0, np.cumsum((weight[segment] * (ends_east - starts_east))[south_order])
    )
    winding = prefix_sum[np.searchsorted(south[south_order], cell, "right")]
    sorted_cells = cell[cell_order]
    for entry, position in _iter_range_pairs(
        np.searchsorted(sorted_cells, south),
        np.searchsorted(sorted_cells, north, "right"),
    ):
        probe_idx = cell_order[position]
        start = a[segment[entry]]
        end = b[segment[entry]]
        probe = midpoint[probe_idx]
        correction = starts_east[entry] * (start.imag > probe.imag) - ends_east[
            entry
        ] * (end.imag > probe.imag)
        np.add.at(
            winding,
            probe_idx,
            weight[segment[entry]] * (ray_crossing(start, end, probe) + correction),
        )
    return winding


def _trace_boundaries(
    a: np.ndarray,
    b: np.ndarray,
    row: np.ndarray,
    fill_rule: FillRule,
    keep_collinear: bool,
) -> tuple[Rings, np.ndarray, np.ndarray]:
    """Trace the interior's boundary from edges on the grid. Returns the same tuple as ``assign_holes_to_shells``."""
    node, node_row, (tail, head) = _snap_round(a[a != b], b[a != b], row[a != b])
    # Merge duplicate segments, weighted by the number of northward copies minus southward copies.
    segment_key, inverse = np.unique(
        np.minimum(tail, head) * len(node) + np.maximum(tail, head), return_inverse=True
    )
    weight = np.bincount(inverse, np.sign(head - tail), len(segment_key)).astype(
        np.int64
    )
    south, north = np.divmod(segment_key[weight != 0], max(1, len(node)))
    a = node[south]
    b = node[north]
    row = node_row[south]
    weight = weight[weight != 0]

    right_winding = _winding_numbers(a, b, weight, row) - weight * (a.imag == b.imag)
    interior_on_left = fill_rule(right_winding + weight)
    is_boundary = interior_on_left != fill_rule(right_winding)
    tail, head = np.where(interior_on_left, [south, north], [north, south])[
        :, is_boundary
    ]

    edge_order, sizes = assemble_rings(
        tail, head, node[head] - node[tail], node[tail] - node[head]
    )
    rings = Rings(
        node[tail[edge_order]], sizes, node_row[tail[edge_order[np.cumsum(sizes) - 1]]]
    )
    delta = rings.points[rings.following] - rings.points
    is_corner = np.zeros(len(delta), bool)
    is_corner[rings.following] = (cross(delta, delta[rings.following]) != 0) | (
        dot(delta, delta[rings.following]) < 0
    )
    is_sliver = np.abs(rings.signed_areas()) < rings.total(np.abs(delta)) / 2
    return assign_holes_to_shells(
        rings.keep_points(is_corner | keep_collinear).take(np.flatnonzero(~is_sliver))
    )


def assemble_rings(
    tail: np.ndarray,
    head: np.ndarray,
    tail_direction: np.ndarray,
    head_direction: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Order directed edges into rings, returning the edge order and the edge count of each ring.

    Each edge is given by its two node indices and its direction as seen from each node. Where several
    edges meet, each ring continues along the face on its left.
    """
    tail_angle = np.angle(tail_direction + 0j)
    head_angle = np.angle(head_direction + 0j)
    outgoing = np.lexsort([tail_angle, tail])
    incoming = np.lexsort([head_angle, head])
    first = np.searchsorted(tail[outgoing], tail[outgoing])
    degree = np.bincount(tail)[tail[outgoing]]
    offset = (
        np.arange(len(tail))
        - first
        - (tail_angle[outgoing[first]] > head_angle[incoming[first]])
    ) % degree
    successor = np.empty(len(tail), np.int64)
    successor[incoming] = outgoing[first + offset]

    unvisited = successor.tolist()
    order = []
    ring_offsets = [0]
    for start in range(len(unvisited)):
        edge = start
        while unvisited[edge] >= 0:
            order.append(edge)
            unvisited[edge], edge = -1, unvisited[edge]
        if len(order) > ring_offsets[-1]:
            ring_offsets.append(len(order))
    return np.array(order, np.int64), np.diff(ring_offsets)


def assign_holes_to_shells(rings: Rings) -> tuple[Rings, np.ndarray, np.ndarray]:
    """Place each hole after its smallest enclosing shell. Also return each polygon's ring count and row."""
    area = rings.signed_areas()
    shells = np.flatnonzero(area > 0)
    holes = np.flatnonzero(area < 0)
    shell_rings = rings.take(shells)
    hole_start = rings.first[holes]
    probes = (rings.points[hole_start] + rings.points[hole_start + 1]) / 2
    # Complex numbers sort by real part first, so this key orders by row and then south to north.
    probe_key = rings.row[holes] + 1j * probes.imag
    a = shell_rings.points
    b = shell_rings.points[shell_rings.following]
    probe_order, crossings = np.argsort(probe_key), []
    spans = (
        np.searchsorted(
            probe_key[probe_order], shell_rings.row[shell_rings.ring] + 1j * corner.imag
        )
        for corner in box_corners(a, b)
    )
    for edge, position in _iter_range_pairs(*spans):
        is_crossed = ray_crossing(a[edge], b[edge], probes[probe_order[position]]) != 0
        crossings.append(
            (holes[probe_order[position]] * len(area) + shells[shell_rings.ring[edge]])[
                is_crossed
            ]
        )
    pair_key, crossing_count = np.unique(np.concatenate(crossings), return_counts=True)
    hole, shell = np.divmod(pair_key[crossing_count % 2 == 1], max(1, len(area)))
    area_order = np.argsort(area[shell])
    hole, smallest_idx = np.unique(hole[area_order], return_index=True)
    ring_idx = np.concatenate([shells, hole])
    parent_shell = np.concatenate([shells, shell[area_order][smallest_idx]])
    return (
        rings.take(ring_idx[np.argsort(parent_shell, kind="stable")]),
        np.bincount(parent_shell)[shells],
        shell_rings.row,
    )
