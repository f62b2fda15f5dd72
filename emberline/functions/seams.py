"""Stitch together polygons that were traced per grid cell, without repeating the overlay.

Where a polygon continues into the adjacent cell, both parts have an edge along the cell boundary, in opposite
directions. These *seam* edges are reduced to signed endpoints, so summing the signs at each point cancels
matching seams. The unmatched seams are then linked with the *chains* of non-seam edges, which are unchanged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberline.functions.batches import build_list_array, expand_ranges
from emberline.functions.overlay import STEP_DEG, assemble_rings, assign_holes_to_shells
from emberline.functions.rings import Rings
from emberline.functions.vectors import cross, dot

# A seam vertex is dropped as collinear if it is within this fraction of a grid step from a straight line.
_COLLINEAR_TOLERANCE = 2.0**-10


class SeamEndpoints(NamedTuple):
    """Grid points where the net count of eastward edges, or northward edges on a meridian, changes."""

    row: np.ndarray
    on_meridian: np.ndarray
    node: np.ndarray
    change: np.ndarray


def split_at_seams(parts: Rings, cell_deg: float) -> tuple[Rings, SeamEndpoints]:
    """Split geometries into chains, which include both endpoints, and seam endpoints.

    Each geometry must be bounded by grid lines spaced ``cell_deg`` apart.
    """
    nodes = np.rint(parts.points / STEP_DEG)
    row = parts.row[parts.ring]

    def is_on_cell_boundary(coords: np.ndarray) -> np.ndarray:
        _, first, geom_idx = np.unique(row, return_index=True, return_inverse=True)
        low, high = (
            ufunc.reduceat(coords, first)[geom_idx]
            for ufunc in (np.minimum, np.maximum)
        )
        nearest_line = np.rint(
            np.rint(coords * STEP_DEG / cell_deg) * cell_deg / STEP_DEG
        )
        return (
            ((coords == low) | (coords == high))
            & (coords == nearest_line)
            & (coords == coords[parts.following])
        )

    on_meridian = is_on_cell_boundary(nodes.real)
    is_seam = on_meridian | is_on_cell_boundary(nodes.imag)
    seams = np.flatnonzero(is_seam)
    endpoint_idx = np.append(seams, parts.following[seams])
    seam_endpoints = SeamEndpoints(
        row[endpoint_idx],
        np.tile(on_meridian[seams], 2),
        nodes[endpoint_idx],
        np.repeat([1, -1], len(seams)),
    )

    # Chains are also split at the end of each ring and wherever the geometry touches itself.
    _, inverse, counts = np.unique(
        [row, nodes.real, nodes.imag], axis=1, return_inverse=True, return_counts=True
    )
    is_break = is_seam | np.roll(is_seam, 1) | (counts[inverse.ravel()] > 1)
    is_break[parts.first] = True
    breaks = np.flatnonzero(is_break)
    first = breaks[~is_seam[breaks]]
    edge_counts = np.diff(breaks, append=len(nodes))[~is_seam[breaks]]
    point_idx = expand_ranges(first, edge_counts + 1)[1]
    point_idx[np.cumsum(edge_counts + 1) - 1] = parts.following[first + edge_counts - 1]
    return Rings(parts.points[point_idx], edge_counts + 1, row[first]), seam_endpoints


def join_chains(
    chains: Rings, seam_endpoints: SeamEndpoints, row_count: int
) -> pa.Array:
    """Return, for each row, the polygons enclosed by its chains and unmatched seams."""
    chains = chains.followed_by(_unmatched_seams(chains, seam_endpoints))
    nodes = np.rint(chains.points / STEP_DEG)
    first = chains.first
    last = chains.first + chains.sizes - 1
    endpoint_idx = np.append(first, last)
    node_keys = (
        np.tile(chains.row, 2),
        nodes.real[endpoint_idx],
        nodes.imag[endpoint_idx],
    )
    node_id = np.unique(node_keys, axis=1, return_inverse=True)[1].ravel()
    tail, head = node_id.reshape(2, -1)
    # Give all endpoints at a node the same coordinates, preferring those of an unsnapped vertex.
    offset = chains.points[endpoint_idx] - nodes[endpoint_idx] * STEP_DEG
    node_order = np.lexsort([offset.imag, offset.real, offset == 0, node_id])
    chains.points[endpoint_idx] = chains.points[
        endpoint_idx[node_order[np.searchsorted(node_id[node_order], node_id)]]
    ]
    # Sort chains by start point so that the rings are deterministic regardless of input order.
    tail_direction = nodes[first + 1] - nodes[first]
    head_direction = nodes[last - 1] - nodes[last]
    sort_order = np.lexsort([tail_direction.imag, tail_direction.real, tail])
    chain_order, chain_counts = assemble_rings(
        *(values[sort_order] for values in (tail, head, tail_direction, head_direction))
    )
    chain_order = sort_order[chain_order]
    ring_ends = np.cumsum(chain_counts) - 1

    chain_idx, point_idx = expand_ranges(
        first[chain_order], chains.sizes[chain_order] - 1
    )
    sizes = np.diff(np.cumsum(chains.sizes[chain_order] - 1)[ring_ends], prepend=0)
    rings = Rings(chains.points[point_idx], sizes, chains.row[chain_order[ring_ends]])
    delta = rings.points[rings.following] - rings.points
    next_delta = delta[rings.following]
    is_redundant = np.zeros(len(delta), bool)
    is_collinear = np.abs(
        cross(delta, next_delta)
    ) <= _COLLINEAR_TOLERANCE * STEP_DEG * np.abs(delta + next_delta)
    is_redundant[rings.following] = is_collinear & (dot(delta, next_delta) > 0)
    stitched, ring_counts, polygon_row = assign_holes_to_shells(
        rings.keep_points(~is_redundant | (point_idx != first[chain_order][chain_idx]))
    )
    return build_list_array(
        build_list_array(stitched.to_arrow(), ring_counts),
        np.bincount(polygon_row, minlength=row_count),
    )


def _unmatched_seams(chains: Rings, seam_endpoints: SeamEndpoints) -> Rings:
    """Return the cell boundary segments with interior on one side only, as chains split at every chain endpoint."""
    chain_endpoints = np.rint(
        chains.points[np.append(chains.first, chains.first + chains.sizes - 1)]
        / STEP_DEG
    )
    split_points = SeamEndpoints(
        np.tile(chains.row, 4),
        np.repeat([False, True], len(chain_endpoints)),
        np.tile(chain_endpoints, 2),
        np.zeros(2 * len(chain_endpoints)),
    )
    row, on_meridian, node, change = map(
        np.concatenate, zip(seam_endpoints, split_points, strict=True)
    )
    order = np.lexsort(
        [
            *np.where(on_meridian, [node.imag, node.real], [node.real, node.imag]),
            on_meridian,
            row,
        ]
    )
    node = node[order]
    direction = np.cumsum(change[order])[:-1]
    start = np.flatnonzero((direction != 0) & (node[:-1] != node[1:]))
    points = np.column_stack([node[start], node[start + 1]]).ravel() * STEP_DEG
    return Rings(points, np.full(len(start), 2), row[order][start]).reverse(
        direction[start] < 0
    )
