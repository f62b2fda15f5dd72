"""Split outlines into small tiles, so that joins never shuffle or compare a whole outline.

A forest may have a million points and cover thousands of grid cells. Each ring is therefore split
into *runs* of a few edges, and each run is replicated only to the cells that its bounding box
overlaps. Each resulting row is a *tile*. Coordinates are unchanged, so tests on tiles are exact.

Point-in-polygon tests must also work in a cell that has only part of a ring. For this, every tile
stores a *path*: its run plus one *closing edge* at each end. A closing edge extends south from an
endpoint east of the cell, and has zero length otherwise. Cells that the ring encloses from the
north also get a *fill* tile, whose path is a single edge east of the cell. The winding number of
any point is then the sum of ``ray_crossing`` over the paths in its own cell.
Nehab and Hoppe (2008) use the same technique to render vector graphics cell by cell.

Tile columns, in addition to the caller's passthrough columns:

* ``cell_x``, ``cell_y``: the grid cell.
* ``xmin`` to ``ymax``: the bounding box of the whole ring, expanded by the margin.
* ``run_xmin`` to ``run_ymax``: the bounding box of the run, expanded likewise. Null for fill tiles.
* ``path_ymin``, ``path_ymax``: the latitude range of the path.
* ``is_whole``: whether the run covers its entire ring.
* ``first_edge``: the index of the run's first edge within the outline. Null for fill tiles.
* ``is_westmost``, ``is_southmost``: whether the cell is in the first column and row of the run's box.
* ``probe_x``, ``probe_y``: the ring's first point, in the one tile that contains it. Otherwise null.
* ``xs`` and ``ys``, or a packed ``path``: the path. Its first and last edges are not part of the outline.
* ``next_x``, ``next_y``: the point that follows the run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.batches import (
    DerivedBlock,
    blocks,
    flat_map_batches,
    build_list_array,
    pack_points,
    expand_ranges,
    start_offsets,
)
from emberline.functions.geodesy import degree_margin
from emberline.functions.rings import Rings, oriented_rings
from emberline.functions.sql import Point, columns_except
from emberline.functions.vectors import bounding_boxes
from emberline.operators.grid import Grid

MAX_RUN_EDGES = 32

# Endpoint column names for two edges, AB and PQ.
A, B, P, Q = (Point(f"{name}_x", f"{name}_y") for name in "abpq")

_BOUNDS = ("xmin", "ymin", "xmax", "ymax")
_TILE_SCHEMA = ", ".join(
    [
        "cell_x bigint, cell_y bigint",
        *(f"{prefix}{bound} double" for prefix in ("", "run_") for bound in _BOUNDS),
        "path_ymin double, path_ymax double, is_whole boolean",
        "first_edge bigint, is_westmost boolean, is_southmost boolean",
        "probe_x double, probe_y double, next_x double, next_y double",
    ]
)


class EdgeRuns:
    """The rings of a batch, split into runs of at most ``MAX_RUN_EDGES`` edges.

    Attributes:
        points: The concatenated points of all runs. Consecutive runs of a ring share an endpoint.
        sizes: The number of points in each run.
        first: The offset of each run's first point in ``points``.
        ring: The ring index of each run.
        starts_ring: Whether each run is the first in its ring.
        first_edge: The index of each run's first edge within its outline.
        next_point: The point that follows each run's last point.
    """

    def __init__(self, rings: Rings) -> None:
        self.ring, run_number = expand_ranges(0, -(-rings.sizes // MAX_RUN_EDGES))
        ring_start = rings.first[self.ring]
        ring_size = rings.sizes[self.ring]
        offset = run_number * MAX_RUN_EDGES
        self.sizes = np.minimum(MAX_RUN_EDGES, ring_size - offset) + 1
        self.first = start_offsets(self.sizes)
        run_idx, position = expand_ranges(offset, self.sizes)
        self.points = rings.points[ring_start[run_idx] + position % ring_size[run_idx]]
        self.next_point = rings.points[ring_start + (offset + self.sizes) % ring_size]
        self.starts_ring = run_number == 0
        self.first_edge = (
            ring_start
            + offset
            - rings.first[np.searchsorted(rings.row, rings.row[self.ring])]
        )


def tile_outlines(
    shapes: DataFrame,
    grid: Grid,
    margin_m: float = 0.0,
    packed: bool = False,
    transform_rings: Callable[[Rings, pa.RecordBatch], Rings] | None = None,
) -> DataFrame:
    """Tile the valid outlines in ``geom``, expanding their bounding boxes by ``margin_m`` metres.

    Use ``packed`` paths for batch functions and unpacked paths for ``explode_path_edges``.
    ``transform_rings`` optionally replaces each batch's rings, and its output may self-intersect.
    """

    def generate_tiles(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
        rings = oriented_rings(batch["pieces"])
        rings = transform_rings(rings, batch) if transform_rings else rings
        runs = EdgeRuns(rings)
        ring_boxes = bounding_boxes(rings.points, rings.first)
        run_boxes = bounding_boxes(runs.points, runs.first)
        margin = degree_margin(margin_m, ring_boxes[1], ring_boxes[3])
        padding = np.array([-margin.real, -margin.imag, margin.real, margin.imag])
        ring_boxes = ring_boxes + padding
        run_boxes = run_boxes + padding[:, runs.ring]
        for build_tiles in (_build_run_tiles, _build_fill_tiles):
            for ring_idx, columns in build_tiles(runs, run_boxes, grid.cell_deg):
                columns |= _build_path_columns(*columns.pop("path"), packed) | {
                    "is_whole": rings.sizes[ring_idx] <= MAX_RUN_EDGES
                }
                yield rings.row[ring_idx], columns | dict(
                    zip(_BOUNDS, ring_boxes[:, ring_idx], strict=True)
                )

    passthrough_cols = columns_except(shapes, "geom")
    path_schema = "path binary" if packed else "xs array<double>, ys array<double>"
    return flat_map_batches(
        shapes.selectExpr(*passthrough_cols, "geom.pieces"),
        passthrough_cols,
        generate_tiles,
        f"{_TILE_SCHEMA}, {path_schema}",
    )


def explode_outline_edges(shapes: DataFrame) -> DataFrame:
    """Return one row per edge AB of the valid outlines in ``geom``, with the same ``edge`` index as in tiles."""

    def generate_edges(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
        rings = oriented_rings(batch["pieces"])
        row_idx = rings.row[rings.ring]
        a = rings.points
        b = rings.points[rings.following]
        edge_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        yield row_idx, {
            "edge": edge_idx,
            A.x: a.real,
            A.y: a.imag,
            B.x: b.real,
            B.y: b.imag,
        }

    passthrough_cols = columns_except(shapes, "geom")
    added_schema = ", ".join(["edge bigint", *(f"{n} double" for n in (*A, *B))])
    return flat_map_batches(
        shapes.selectExpr(*passthrough_cols, "geom.pieces"),
        passthrough_cols,
        generate_edges,
        added_schema,
    )


def explode_path_edges(df: DataFrame, prefix: str = "") -> DataFrame:
    """Return one row per edge PQ of each tile's path. ``on_outline`` is false for closing and fill edges.

    ``prefix`` qualifies the tile's columns, for example ``"r."``.
    """
    return df.selectExpr(
        "*", f"explode(sequence(0, size({prefix}xs) - 2)) AS position"
    ).selectExpr(
        "*",
        f"position > 0 AND position < size({prefix}xs) - 2 AS on_outline",
        *(
            f"{prefix}{axis}s[position] AS {name}"
            for axis, name in zip("xy", P, strict=True)
        ),
        *(
            f"{prefix}{axis}s[position + 1] AS {name}"
            for axis, name in zip("xy", Q, strict=True)
        ),
    )


def _build_path_columns(
    points: np.ndarray, sizes: np.ndarray, packed: bool
) -> dict[str, np.ndarray | pa.Array]:
    _, south, _, north = bounding_boxes(points, start_offsets(sizes))
    path_columns = (
        {"path": pack_points(points, sizes)}
        if packed
        else {
            "xs": build_list_array(points.real, sizes),
            "ys": build_list_array(points.imag, sizes),
        }
    )
    return path_columns | {"path_ymin": south, "path_ymax": north}


def _to_cell_indices(coordinates: np.ndarray, cell_deg: float) -> np.ndarray:
    return np.floor(coordinates / cell_deg).astype(np.int64)


def _build_run_tiles(
    runs: EdgeRuns, bounds: np.ndarray, cell_deg: float
) -> Iterator[DerivedBlock]:
    """Replicate each run to every cell in its bounding box and add the closing edges for that cell."""
    west, south, east, north = _to_cell_indices(bounds, cell_deg)
    height = north - south + 1
    cell_counts = (east - west + 1) * height
    tile_run_idx, cell_offset = expand_ranges(0, cell_counts)
    for block in blocks(runs.sizes[tile_run_idx]):
        run_idx = tile_run_idx[block]
        cell_x = west[run_idx] + cell_offset[block] // height[run_idx]
        cell_y = south[run_idx] + cell_offset[block] % height[run_idx]
        # Duplicate both endpoints of the run, then move any duplicate east of the cell to below the cell.
        sizes = runs.sizes[run_idx] + 2
        tile_idx, position = expand_ranges(-1, sizes)
        path = runs.points[
            runs.first[run_idx][tile_idx] + np.clip(position, 0, sizes[tile_idx] - 3)
        ]
        for endpoint_idx in (start_offsets(sizes), np.cumsum(sizes) - 1):
            is_east_of_cell = (
                _to_cell_indices(path.real[endpoint_idx], cell_deg) > cell_x
            )
            path.imag[endpoint_idx[is_east_of_cell]] = np.minimum(
                path.imag[endpoint_idx], (cell_y - 1) * cell_deg
            )[is_east_of_cell]
        start = runs.points[runs.first[run_idx]]
        has_probe = runs.starts_ring[run_idx] & (
            _to_cell_indices(start.real, cell_deg) == cell_x
        )
        has_probe &= _to_cell_indices(start.imag, cell_deg) == cell_y
        columns = {
            "cell_x": cell_x,
            "cell_y": cell_y,
            "first_edge": runs.first_edge[run_idx],
            "is_westmost": cell_x == west[run_idx],
            "is_southmost": cell_y == south[run_idx],
            "probe_x": pa.array(start.real, mask=~has_probe),
            "probe_y": pa.array(start.imag, mask=~has_probe),
            "path": (path, sizes),
            "next_x": runs.next_point.real[run_idx],
            "next_y": runs.next_point.imag[run_idx],
        }
        yield runs.ring[run_idx], columns | {
            f"run_{name}": bounds[i, run_idx] for i, name in enumerate(_BOUNDS)
        }


def _build_fill_tiles(
    runs: EdgeRuns, bounds: np.ndarray, cell_deg: float
) -> Iterator[DerivedBlock]:
    """Build fill tiles for the spans of each grid column that a multi-run ring encloses from the north.

    A closed ring crosses a column's eastern boundary equally often westwards and eastwards. The
    crossings are paired in sorted order, and the cells between each pair are filled.
    """
    start_cell_x, end_cell_x = (
        _to_cell_indices(runs.points.real[endpoint_idx], cell_deg)
        for endpoint_idx in (runs.first, runs.first + runs.sizes - 1)
    )

    def find_crossings(west: np.ndarray, east: np.ndarray) -> np.ndarray:
        run_idx, cell_x = expand_ranges(west, np.maximum(0, east - west))
        crossings = np.array(
            [_to_cell_indices(bounds[1, run_idx], cell_deg), cell_x, runs.ring[run_idx]]
        )
        return crossings[:, np.lexsort(crossings)]

    (westward_y, cell_x, ring_idx), (eastward_y, _, _) = find_crossings(
        end_cell_x, start_cell_x
    ), find_crossings(start_cell_x, end_cell_x)
    heights = np.abs(westward_y - eastward_y)
    for block in blocks(heights):
        position, cell_y = expand_ranges(
            np.minimum(westward_y, eastward_y)[block], heights[block]
        )
        span_idx = block[position]
        num_tiles = len(position)
        # The fill edge lies east of the cell and points north where the ring is anticlockwise.
        y_offsets = np.where(
            (westward_y > eastward_y)[span_idx, None], [-1, 2], [2, -1]
        )
        edge = cell_x[span_idx, None] + 2 + 1j * (cell_y[:, None] + y_offsets)
        columns = {
            "cell_x": cell_x[span_idx],
            "cell_y": cell_y,
            "first_edge": pa.nulls(num_tiles, pa.int64()),
            "is_westmost": np.zeros(num_tiles, bool),
            "is_southmost": np.zeros(num_tiles, bool),
            "path": (edge.ravel() * cell_deg, np.full(num_tiles, 2)),
        }
        null_cols = [
            "probe_x",
            "probe_y",
            "next_x",
            "next_y",
            *(f"run_{bound}" for bound in _BOUNDS),
        ]
        yield ring_idx[span_idx], columns | dict.fromkeys(
            null_cols, pa.nulls(num_tiles, pa.float64())
        )
