"""Compute the intersection area of two shapes without constructing the intersection geometry.

Rings are split into parts of a few edges, each within one grid cell, and only parts whose bounding boxes
overlap are joined. The cost therefore scales with the sum of the two outline lengths, not their product.

A part is represented as the signed sum of the regions west of its edges. The intersection area of two
shapes is then a signed sum over edge pairs, which can be partitioned arbitrarily across parts and tasks
and aggregated by Spark. Shared boundaries cancel out and need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.batches import (
    DerivedBlock,
    blocks,
    flat_map_batches,
    numbers,
    pack_points,
)
from emberline.functions.clipping import cut_to_cells
from emberline.functions.geodesy import metres_per_degree
from emberline.functions.rings import oriented_rings
from emberline.functions.sql import aggregate, columns_except
from emberline.functions.vectors import bounding_boxes, safe_divide
from emberline.operators.contact import PathBatch
from emberline.operators.grid import DEFAULT_GRID, Grid, join_cells
from emberline.operators.spatial_join import PATH_COLUMNS, get_passthrough_columns

NOISE_M2 = 1e-4
MAX_PART_POINTS = 40


def overlap_join(
    left: DataFrame, right: DataFrame, where: str = "true", grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return one row per pair of overlapping shapes, with their intersection area in ``shared_m2``.

    ``left`` and ``right`` follow the conventions of ``spatial_join``. Square degrees are converted
    to square metres at the latitude of each cell's centre, which is accurate to about 0.01% with
    the default grid.
    """
    passthrough_cols = get_passthrough_columns(left, right)
    pairs = join_overlapping_parts(left, right, where, grid).selectExpr(
        *passthrough_cols,
        *PATH_COLUMNS,
        "greatest(l.xmin, r.xmin) AS west",
        "greatest(l.ymin, r.ymin) AS south",
        "least(l.xmax, r.xmax) AS east",
        "least(l.ymax, r.ymax) AS north",
        f"{grid.line('l.cell_y + 0.5D')} AS latitude",
    )
    partial_areas = flat_map_batches(
        pairs, passthrough_cols, _compute_intersection_areas, "signed_m2 double"
    )
    return aggregate(
        partial_areas, passthrough_cols, "sum(signed_m2) AS shared_m2"
    ).filter(f"shared_m2 > {NOISE_M2}D")


def join_overlapping_parts(
    left: DataFrame, right: DataFrame, where: str = "true", grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Join the parts ``l`` and ``r`` whose bounding boxes overlap. Each part has its ring as a closed ``path``."""

    def clip_batch(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
        for parts, (cell_x, cell_y) in cut_to_cells(
            oriented_rings(batch["pieces"]), grid.cell_deg, MAX_PART_POINTS
        ):
            bbox = dict(
                zip(
                    ("xmin", "ymin", "xmax", "ymax"),
                    bounding_boxes(parts.points, parts.first),
                    strict=True,
                )
            )
            yield parts.row, {
                "cell_x": cell_x,
                "cell_y": cell_y,
                "path": pack_points(parts.closed(), parts.sizes + 1),
                **bbox,
            }

    def split_into_parts(shapes: DataFrame) -> DataFrame:
        passthrough_cols = columns_except(shapes, "geom")
        part_schema = "cell_x bigint, cell_y bigint, xmin double, ymin double, xmax double, ymax double, path binary"
        return flat_map_batches(
            shapes.selectExpr(*passthrough_cols, "geom.pieces"),
            passthrough_cols,
            clip_batch,
            part_schema,
        )

    return join_cells(
        split_into_parts(left), split_into_parts(right), grid, where=where
    )


def _compute_intersection_areas(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
    """Compute each part pair's signed area within the window where the two bounding boxes overlap."""
    left = PathBatch(batch, "left")
    right = PathBatch(batch, "right")
    west, south, east, north = (
        numbers(batch[name]) for name in ("west", "south", "east", "north")
    )
    square_degrees = np.zeros(len(batch))
    for block in blocks(left.sizes * right.sizes):
        idx, left_edge = left.edges(block, sealed=True)
        pair = block[idx]
        low = np.maximum(left.low.imag[left_edge], south[pair])
        high = np.minimum(left.high.imag[left_edge], north[pair])
        in_window = np.flatnonzero(
            (low < high) & (left.high.real[left_edge] > west[pair])
        )

        # An edge pair contributes area only over the latitude range, low to high, that both edges span.
        idx, right_edge = right.edges(pair[in_window], sealed=True)
        idx = in_window[idx]
        low = np.maximum(low[idx], right.low.imag[right_edge])
        high = np.minimum(high[idx], right.high.imag[right_edge])
        mask = low < high
        pair = pair[idx[mask]]
        left_edge = left_edge[idx[mask]]
        right_edge = right_edge[mask]
        low = low[mask]
        high = high[mask]

        *left_offsets, left_sign = _compute_edge_offsets(
            left, left_edge, west[pair], low, high
        )
        *right_offsets, right_sign = _compute_edge_offsets(
            right, right_edge, west[pair], low, high
        )
        width = _mean_min_width(*left_offsets, *right_offsets, (east - west)[pair])
        np.add.at(square_degrees, pair, left_sign * right_sign * (high - low) * width)
    nonzero_idx = np.flatnonzero(square_degrees)
    scale = metres_per_degree(numbers(batch["latitude"])[nonzero_idx])
    yield nonzero_idx, {
        "signed_m2": square_degrees[nonzero_idx] * scale.real * scale.imag
    }


def _compute_edge_offsets(
    paths: PathBatch,
    edge: np.ndarray,
    west: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's eastward offset from ``west`` at two latitudes, and its direction (1 north, -1 south)."""
    start = paths.points[edge]
    delta = paths.points[edge + 1] - paths.points[edge]
    offset_low, offset_high = (
        start.real - west + (lat - start.imag) / delta.imag * delta.real
        for lat in (low, high)
    )
    return offset_low, offset_high, np.sign(delta.imag)


def _mean_min_width(
    left_low: np.ndarray,
    left_high: np.ndarray,
    right_low: np.ndarray,
    right_high: np.ndarray,
    window_width: np.ndarray,
) -> np.ndarray:
    """Return the mean width of the part of the window west of both edges, which may cross once."""
    t_cross = np.clip(
        safe_divide(
            left_low - right_low, left_low - right_low - left_high + right_high, 0.0
        ),
        0,
        1,
    )
    crossing_offset = np.minimum(
        left_low + t_cross * (left_high - left_low),
        right_low + t_cross * (right_high - right_low),
    )
    mean_below = _clamped_linear_mean(
        np.minimum(left_low, right_low), crossing_offset, window_width
    )
    mean_above = _clamped_linear_mean(
        crossing_offset, np.minimum(left_high, right_high), window_width
    )
    return t_cross * mean_below + (1 - t_cross) * mean_above


def _clamped_linear_mean(
    start: np.ndarray, end: np.ndarray, upper_bound: np.ndarray
) -> np.ndarray:
    """Return the mean of a linear ramp from ``start`` to ``end``, clamped between 0 and ``upper_bound``."""
    low = np.minimum(start, end)
    high = np.maximum(start, end)
    clamped_low = np.clip(low, 0, upper_bound)
    clamped_high = np.clip(high, 0, upper_bound)
    fraction_within = safe_divide(clamped_high - clamped_low, high - low, 1.0)
    fraction_above = safe_divide(
        np.maximum(0, high - np.maximum(low, upper_bound)), high - low, 0.0
    )
    return (
        fraction_within * (clamped_low + clamped_high) / 2
        + fraction_above * upper_bound
    )
