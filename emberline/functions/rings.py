"""Flat-array representation of a batch of polygon rings, with conversion to and from nested Arrow lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from emberline.functions.batches import (
    build_list_array,
    numbers,
    parent_indices,
    expand_ranges,
    start_offsets,
    flatten_lists,
    unpack_points,
)
from emberline.functions.vectors import cross


class Rings:
    """Rings stored without their closing points. Edge ``n`` runs from point ``n`` to point ``following[n]``.

    Attributes:
        points: The points of all rings, concatenated.
        sizes: The number of points in each ring.
        row: The batch row index of each ring, in ascending order.
        first: The index of each ring's first point.
        ring: The ring index of each point.
        following: The index of the next point in the same ring.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, row: np.ndarray) -> None:
        self.points = points
        self.sizes = sizes
        self.row = row
        self.first = start_offsets(sizes)
        self.ring = parent_indices(sizes)
        self.following = np.arange(1, len(points) + 1)
        self.following[(self.first + sizes - 1)[sizes > 0]] = self.first[sizes > 0]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-point or per-edge values by ring."""
        return np.bincount(self.ring, values, len(self.sizes))

    def signed_areas(self) -> np.ndarray:
        """Return the planar signed area of each ring, positive for anticlockwise rings."""
        local_points = self.points - self.points[self.first[self.ring]]
        return self.total(cross(local_points, local_points[self.following])) / 2

    def take(self, indices: np.ndarray) -> Rings:
        return Rings(
            self.points[expand_ranges(self.first[indices], self.sizes[indices])[1]],
            self.sizes[indices],
            self.row[indices],
        )

    def followed_by(self, other: Rings) -> Rings:
        """Concatenate two sets of rings. Use ``take`` afterwards to restore row order."""
        points = np.append(self.points, other.points)
        sizes = np.append(self.sizes, other.sizes)
        return Rings(points, sizes, np.append(self.row, other.row))

    def keep_points(self, mask: np.ndarray) -> Rings:
        return Rings(
            self.points[mask],
            np.bincount(self.ring[mask], minlength=len(self.sizes)),
            self.row,
        )

    def reverse(self, mask: np.ndarray | bool = True) -> Rings:
        """Reverse the point order of the rings selected by ``mask``."""
        point_idx = np.arange(len(self.points))
        mask = np.broadcast_to(mask, len(self.sizes))
        reversed_idx = (2 * self.first + self.sizes - 1)[self.ring] - point_idx
        return Rings(
            self.points[np.where(mask[self.ring], reversed_idx, point_idx)],
            self.sizes,
            self.row,
        )

    def closed(self) -> np.ndarray:
        """Return the points of all rings, closing each ring by repeating its first point."""
        ring, position = expand_ranges(0, self.sizes + 1)
        return self.points[self.first[ring] + position % self.sizes[ring]]

    def to_arrow(self) -> pa.Array:
        """Return one closed ``array<struct<x, y>>`` per ring."""
        points = self.closed()
        return build_list_array(
            pa.StructArray.from_arrays([points.real, points.imag], ["x", "y"]),
            self.sizes + 1,
        )


def extract_rings(polygons: pa.Array) -> tuple[Rings, np.ndarray]:
    """Extract the closed rings from a column of polygon lists, dropping consecutive duplicate points.

    Returns the rings and a mask marking the shells.
    """
    flat_polygons, polygons_per_row = flatten_lists(polygons)
    flat_rings, rings_per_polygon = flatten_lists(flat_polygons)
    flat_points, sizes = flatten_lists(flat_rings)
    points = numbers(flat_points.field("x")) + 1j * numbers(flat_points.field("y"))
    is_edge_start = points != np.roll(points, -1)
    is_edge_start[np.cumsum(sizes) - 1] = False
    edge_counts = np.bincount(
        parent_indices(sizes)[is_edge_start], minlength=len(sizes)
    )
    polygon_idx, position = expand_ranges(0, rings_per_polygon)
    return (
        Rings(
            points[is_edge_start],
            edge_counts,
            parent_indices(polygons_per_row)[polygon_idx],
        ),
        position == 0,
    )


def oriented_rings(polygons: pa.Array) -> Rings:
    """Return the rings of usable geometries, each oriented with the polygon interior on its left."""
    rings, is_shell = extract_rings(polygons)
    return rings.reverse((rings.signed_areas() >= 0) != is_shell)


def unpack_rings(ring_lists: pa.Array) -> Rings:
    """Unpack a column in which each row is a list of packed rings without closing points."""
    rings, counts = flatten_lists(ring_lists)
    return Rings(*unpack_points(rings), parent_indices(counts))
