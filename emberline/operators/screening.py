"""A fast prefilter for housing that may be near fuel, using raster bitmaps instead of edge comparisons.

Each shape is rasterized to the cells that contain its sampled boundary points and the cells whose centres it
contains. Housing also gets the cells within a buffer around those points. Every 64 cells of a row are packed
into one word, so that merging sources and testing housing are both bitwise operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.batches import (
    DerivedBlock,
    blocks,
    flat_map_batches,
    numbers,
    expand_ranges,
)
from emberline.functions.geodesy import EQUATOR_DEGREE_M, degree_margin
from emberline.functions.rings import Rings, oriented_rings
from emberline.functions.sql import aggregate, columns_except

_MIN_REACH_M = 100
# Cell size and boundary sample spacing, as fractions of the search distance.
_CELL_SHARE, _SPACING_SHARE = 0.55, 0.45
_WORD_BITS = 6


def screen_exposure(land: DataFrame, distance_m: float) -> DataFrame:
    """Return the ``is_housing`` rows, with ``maybe_exposed`` in place of ``geom``, ``is_source`` and ``is_housing``.

    The flag is always true within ``distance_m`` of any ``is_source`` row, and always false beyond three
    times that distance or 300 m, whichever is greater. Holes count as outside the polygon.
    """
    keys = columns_except(land, "geom", "is_source", "is_housing")
    passthrough_cols = [*keys, "is_source", "is_housing"]
    rasterize = partial(_rasterize_to_bitmasks, reach_m=max(distance_m, _MIN_REACH_M))
    bitmask_schema = "cell_y bigint, word bigint, own bigint, reached bigint"
    bitmasks = flat_map_batches(
        land.selectExpr(*passthrough_cols, "geom.pieces"),
        passthrough_cols,
        rasterize,
        bitmask_schema,
    )
    # Each word covers a small, fixed area, so few shapes fall in the same window partition.
    with_fuel = bitmasks.selectExpr(
        "*", "bit_or(IF(is_source, own, 0L)) OVER (PARTITION BY cell_y, word) AS fuel"
    )
    return aggregate(
        with_fuel.filter("is_housing"),
        keys,
        "bool_or(reached & fuel != 0) AS maybe_exposed",
    )


def _rasterize_to_bitmasks(
    batch: pa.RecordBatch, reach_m: float
) -> Iterator[DerivedBlock]:
    cell_deg, spacing_deg = (
        fraction * reach_m / EQUATOR_DEGREE_M
        for fraction in (_CELL_SHARE, _SPACING_SHARE)
    )
    all_rings = oriented_rings(batch["pieces"])
    is_housing = numbers(batch["is_housing"])
    sample_counts = (
        1
        + np.abs(all_rings.points[all_rings.following] - all_rings.points)
        // spacing_deg
    )
    for rows in blocks(
        np.bincount(all_rings.row[all_rings.ring], sample_counts, len(batch))
    ):
        rings = all_rings.take(
            np.arange(*np.searchsorted(all_rings.row, [rows[0], rows[-1] + 1]))
        )
        shape_idx, points = _sample_boundary_points(rings, spacing_deg)
        housing_idx = shape_idx[is_housing[shape_idx]]
        housing_points = points[is_housing[shape_idx]]
        margin = degree_margin(
            1.01 * (1 + _SPACING_SHARE) * reach_m,
            housing_points.imag,
            housing_points.imag,
        )
        footprint = np.hstack(
            [
                _compute_bbox_spans(shape_idx, points, points, cell_deg),
                _compute_interior_spans(rings, cell_deg),
            ]
        )
        spans = np.hstack(
            [
                footprint,
                _compute_bbox_spans(
                    housing_idx,
                    housing_points - margin,
                    housing_points + margin,
                    cell_deg,
                ),
            ]
        )
        yield _spans_to_bitmasks(spans, np.arange(spans.shape[1]) < footprint.shape[1])


def _sample_boundary_points(
    rings: Rings, spacing_deg: float
) -> tuple[np.ndarray, np.ndarray]:
    delta = rings.points[rings.following] - rings.points
    counts = 1 + (np.abs(delta) // spacing_deg).astype(np.int64)
    edge, sample_idx = expand_ranges(0, counts)
    return rings.row[rings.ring[edge]], rings.points[edge] + delta[edge] * (
        sample_idx / counts[edge]
    )


def _compute_bbox_spans(
    shape_idx: np.ndarray, bbox_min: np.ndarray, bbox_max: np.ndarray, cell_deg: float
) -> np.ndarray:
    """Return the cells covered by bounding boxes as *spans*: shape index, cell row, first column and last column."""
    bounds = np.array([bbox_min.real, bbox_min.imag, bbox_max.real, bbox_max.imag])
    west, south, east, north = np.floor(bounds / cell_deg).astype(np.int64)
    bbox_idx, cell_y = expand_ranges(south, north - south + 1)
    return np.array([shape_idx[bbox_idx], cell_y, west[bbox_idx], east[bbox_idx]])


def _compute_interior_spans(rings: Rings, cell_deg: float) -> np.ndarray:
    """Return the spans inside each shape, using a scanline through the centre of each cell row."""
    a = rings.points / cell_deg - 0.5j
    b = a[rings.following]
    start_y, end_y = (
        np.ceil(bound(a.imag, b.imag)).astype(np.int64)
        for bound in (np.minimum, np.maximum)
    )
    edge, cell_y = expand_ranges(start_y, end_y - start_y)
    delta = b[edge] - a[edge]
    shape_idx = rings.row[rings.ring[edge]]
    cell_x = np.floor(
        a.real[edge] + (cell_y - a.imag[edge]) / delta.imag * delta.real
    ).astype(np.int64)
    entry_idx, exit_idx = np.lexsort([cell_x, cell_y, shape_idx]).reshape(-1, 2).T
    return np.array(
        [shape_idx[entry_idx], cell_y[entry_idx], cell_x[entry_idx], cell_x[exit_idx]]
    )


def _spans_to_bitmasks(spans: np.ndarray, is_footprint: np.ndarray) -> DerivedBlock:
    shape_idx, cell_y, west, east = spans
    span, word = expand_ranges(
        west >> _WORD_BITS, (east >> _WORD_BITS) - (west >> _WORD_BITS) + 1
    )
    low_bit, high_bit = (
        np.clip(cell_x[span] - (word << _WORD_BITS), 0, 63) for cell_x in (west, east)
    )
    bits = (-1 << low_bit) & ~(-2 << high_bit)
    group_keys = np.array([word, cell_y[span], shape_idx[span]])
    order = np.lexsort(group_keys)
    group_starts = np.flatnonzero(np.diff(group_keys[:, order], prepend=-1).any(axis=0))
    word, cell_y, shape_idx = group_keys[:, order[group_starts]]
    footprint, buffered = (
        np.bitwise_or.reduceat(masks[order], group_starts)
        for masks in (bits * is_footprint[span], bits)
    )
    return shape_idx, {
        "cell_y": cell_y,
        "word": word,
        "own": footprint,
        "reached": buffered,
    }
