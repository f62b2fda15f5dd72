"""Refinement step of the spatial joins: exact geometry tests on a batch of joined tile pairs.

Each tile has a bounded number of edges, so the work per pair is also bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberline.functions.batches import (
    blocks,
    numbers,
    expand_ranges,
    start_offsets,
    unpack_points,
)
from emberline.functions.geodesy import (
    closest_point,
    degree_margin,
    ground_distance,
    metres_per_degree,
)
from emberline.functions.vectors import (
    box_corners,
    bounding_boxes,
    cross,
    dot,
    safe_divide,
    ray_crossing,
    is_south_west_of,
    stretch,
)
from emberline.functions.zones import compute_offset_rays

# A chord spans less than 67.5 degrees, so a buffer of this multiple of a point's true distance always contains it.
MAX_REACH_FACTOR = 1.21


class PathBatch:
    """The paths on one side of a batch of tile pairs. Edge ``n`` starts at point ``n``."""

    def __init__(self, batch: pa.RecordBatch, side: str) -> None:
        self.points, self.sizes = unpack_points(batch[f"{side}_path"])
        self.first = start_offsets(self.sizes)
        self.low, self.high = box_corners(self.points[:-1], self.points[1:])

    def edges(
        self, pairs: np.ndarray, sealed: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``pairs`` and the edge index of each outline edge of the given pairs.

        With ``sealed``, also include the closing edge at each end of the path.
        """
        trim = 0 if sealed else 1
        return expand_ranges(
            self.first[pairs] + trim, np.maximum(0, self.sizes[pairs] - 1 - 2 * trim)
        )

    def run_box(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the south-west and north-east corners of each path's bounding box, excluding its closing edges."""
        points = self.points.copy()
        last = self.first + self.sizes - 1
        points[self.first], points[last] = points[self.first + 1], points[last - 1]
        west, south, east, north = bounding_boxes(points, self.first)
        return west + 1j * south, east + 1j * north

    def winding(self, pairs: np.ndarray, query_points: np.ndarray) -> np.ndarray:
        """Return this side's contribution to the winding number of each pair's query point, or 0 if it has none."""
        position, edge = self.edges(pairs, sealed=True)
        crossings = ray_crossing(
            self.points[edge], self.points[edge + 1], query_points[position]
        )
        return np.bincount(pairs[position], crossings, len(self.sizes)).astype(np.int64)


class EdgePairs(NamedTuple):
    """Pairs of a left edge ``ab`` (with next vertex ``c``) and a right edge ``pq``, with their outline indices."""

    pair: np.ndarray
    left_edge: np.ndarray
    right_edge: np.ndarray
    a: np.ndarray
    b: np.ndarray
    c: np.ndarray
    p: np.ndarray
    q: np.ndarray

    def take(self, selection: np.ndarray) -> EdgePairs:
        return self._make(column[selection] for column in self)


def compute_distance_upper_bounds(left: PathBatch, right: PathBatch) -> np.ndarray:
    """Return an upper bound in metres on the distance between the two outline sections of each pair.

    The bound is the distance between two close vertices, found by alternating nearest-vertex searches
    between the sides. Neighbours that share a border usually get 0 and then need no edge tests.
    """
    pairs = np.flatnonzero((left.sizes > 2) & (right.sizes > 2))
    vertices = []
    for side in (left, right):
        pair_idx, point_idx = expand_ranges(
            side.first[pairs] + 1, side.sizes[pairs] - 2
        )
        vertices.append(
            (pair_idx, side.points[point_idx], start_offsets(side.sizes[pairs] - 2))
        )
    current = previous = right.points[right.first[pairs] + 1]
    for pair_idx, points, starts in (*vertices, vertices[0]):
        offset = points - current[pair_idx]
        squared_distance = dot(offset, offset)
        nearest = np.flatnonzero(
            squared_distance == np.minimum.reduceat(squared_distance, starts)[pair_idx]
        )
        current, previous = points[nearest[np.searchsorted(nearest, starts)]], current
    upper_bounds = np.full(len(left.sizes), np.inf)
    upper_bounds[pairs] = ground_distance(current, previous)
    return upper_bounds


def find_nearby_edge_pairs(
    batch: pa.RecordBatch,
    left: PathBatch,
    right: PathBatch,
    max_distance_m: float | np.ndarray,
) -> Iterator[EdgePairs]:
    """Yield blocks of edge pairs whose bounding boxes are at most ``max_distance_m`` metres apart.

    The distance can be given per tile pair. Pairs with a negative distance are skipped.
    """
    candidates = np.flatnonzero(numbers(batch["runs_are_near"]) & (max_distance_m >= 0))
    left_start = numbers(batch["left_first_edge"])
    right_start = numbers(batch["right_first_edge"])
    point_after_run = numbers(batch["next_x"]) + 1j * numbers(batch["next_y"])
    run_low, run_high = right.run_box()
    margin = degree_margin(max_distance_m, run_low.imag, run_high.imag)
    for block in blocks((left.sizes * right.sizes)[candidates]):
        position, left_edge = left.edges(candidates[block])
        pair = candidates[block][position]
        low = left.low[left_edge] - margin[pair]
        high = left.high[left_edge] + margin[pair]
        near_run = np.flatnonzero(
            is_south_west_of(low, run_high[pair])
            & is_south_west_of(run_low[pair], high)
        )
        position, right_edge = right.edges(pair[near_run])
        left_idx = near_run[position]
        is_near = is_south_west_of(
            low[left_idx], right.high[right_edge]
        ) & is_south_west_of(right.low[right_edge], high[left_idx])
        pair = pair[left_idx[is_near]]
        left_edge = left_edge[left_idx[is_near]]
        right_edge = right_edge[is_near]
        edge_offset = left_edge - left.first[pair] - 1
        next_point = np.where(
            edge_offset == left.sizes[pair] - 4,
            point_after_run[pair],
            left.points[left_edge + 2],
        )
        vertices = (
            left.points[left_edge],
            left.points[left_edge + 1],
            next_point,
            right.points[right_edge],
            right.points[right_edge + 1],
        )
        yield EdgePairs(
            pair,
            left_start[pair] + edge_offset,
            right_start[pair] + right_edge - right.first[pair] - 1,
            *vertices,
        )


def edge_distance(edges: EdgePairs) -> np.ndarray:
    """Return the distance in metres between non-intersecting edges.

    The minimum occurs at an endpoint of one of the edges. Every edge ends where another starts, so
    only start points are checked.
    """
    distance_from_p = ground_distance(edges.p, closest_point(edges.a, edges.b, edges.p))
    return np.minimum(
        distance_from_p,
        ground_distance(edges.a, closest_point(edges.p, edges.q, edges.a)),
    )


def edge_reach(edges: EdgePairs) -> np.ndarray:
    """Return the buffer distance at which the offset strip and corner fan of ``ab`` reach ``pq``, or infinity.

    Both consist of sectors between adjacent offset rays. An expanding sector first touches an edge either
    where the edge crosses a ray or at an endpoint. As in ``edge_distance``, only the start point is checked.
    """
    fan = compute_offset_rays(edges.a, edges.b, edges.c)
    p = edges.p[fan.edge] - fan.origin
    q = edges.q[fan.edge] - fan.origin
    p_side = cross(fan.ray, p)
    q_side = cross(fan.ray, q)

    # Find the rays whose supporting lines the edge crosses.
    crossed_rays = np.flatnonzero(p_side * q_side <= 0)
    crossing_distance = safe_divide(
        cross(p[crossed_rays], q[crossed_rays]), (q_side - p_side)[crossed_rays]
    )

    # Find the sectors that contain the edge's start point, and interpolate the ray that points at it.
    first_ray = np.flatnonzero(
        (fan.edge[:-1] == fan.edge[1:]) & (p_side[:-1] >= 0) & (p_side[1:] <= 0)
    )
    next_ray = first_ray + 1
    fraction = safe_divide(p_side[first_ray], p_side[first_ray] - p_side[next_ray], 0.0)
    scale = metres_per_degree(fan.origin.imag[first_ray])
    offset, ray = (
        stretch(v[first_ray] + fraction * (v[next_ray] - v[first_ray]), scale)
        for v in (p, fan.ray)
    )
    start_distance = dot(offset, ray) / dot(ray, ray)

    reach = np.full(len(edges.a), np.inf)
    for ray_idx, distance_m in (
        (crossed_rays, crossing_distance),
        (first_ray, start_distance),
    ):
        np.minimum.at(
            reach, fan.edge[ray_idx[distance_m > 0]], distance_m[distance_m > 0]
        )
    return reach
