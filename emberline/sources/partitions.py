"""Spatial and hash partitioning of stored tables, with updates that rewrite only the affected partitions.

Updates are copy-on-write: an anti-join and union over the affected partitions, so reads remain plain scans.
Partitions are pruned by name, and the driver handles at most one value per partition.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from emberline.functions.geodesy import degree_margin
from emberline.functions.sql import aggregate, double, with_computed_once, union_all
from emberline.operators.keys import KeySet
from emberline.runtime import checkpoint, rebalance_by_keys
from emberline.sources.store import PART, TableSet

CELL_DEG = 0.25
ROWS_PER_PARTITION = 2_000_000
FILES_PER_PARTITION = 24
# A shape's cell is at least four times its size. Cell width grows by a factor of 2**_GROWTH_BITS per grid level.
_SHAPES_PER_CELL, _GROWTH_BITS = 4, 4


class BoundingBox(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def grown(self, metres: float) -> BoundingBox:
        margin = degree_margin(metres, self.south, self.north)
        return BoundingBox(
            self.west - margin.real,
            self.south - margin.imag,
            self.east + margin.real,
            self.north + margin.imag,
        )


def assign_spatial_partitions(
    bbox_df: DataFrame, cell_deg: float = CELL_DEG
) -> DataFrame:
    """Assign each row to the grid cell containing its bounding box centre, named ``<log2 of width>_<column>_<row>``.

    ``cell_deg`` is rounded to a power of two. Large shapes get coarser cells, so small ones can be pruned precisely.
    """
    min_width_bits = round(math.log2(cell_deg))
    required_scale = f"greatest(1D, greatest(xmax - xmin, ymax - ymin) * {double(_SHAPES_PER_CELL / 2**min_width_bits)})"
    sized_df = with_computed_once(
        bbox_df,
        width_bits=f"{min_width_bits} + {_GROWTH_BITS} * ceil(log2({required_scale}) / {_GROWTH_BITS})",
    )
    column, row = (
        f"floor(({axis}min + {axis}max) / pow(2, width_bits + 1))" for axis in "xy"
    )
    return sized_df.selectExpr(
        *bbox_df.columns,
        f"concat_ws('_', string(width_bits), string({column}), string({row})) AS {PART}",
    )


def compute_partition_extents(partitioned_df: DataFrame) -> dict[str, BoundingBox]:
    """Return the combined bounding box of the given rows in each partition."""
    bounds = aggregate(
        partitioned_df, [PART], "min(xmin)", "min(ymin)", "max(xmax)", "max(ymax)"
    )
    return {part: BoundingBox(*box) for part, *box in bounds.collect()}


def find_partitions_near(
    parts: Collection[str], boxes: Iterable[BoundingBox], metres: float = 0.0
) -> set[str]:
    """Return the spatial partitions that may contain a shape within ``metres`` of any of the boxes."""
    width_bits, column, row = (
        np.array([part.split("_") for part in parts], float).reshape(-1, 3).T
    )
    # A shape extends beyond its cell by at most half its size. The extra margin allows for rounding errors.
    width = 2**width_bits
    half_extent = 2**width_bits * (0.5 + 0.51 / _SHAPES_PER_CELL)
    x, y, is_near = (
        (column + 0.5) * width,
        (row + 0.5) * width,
        np.zeros(len(parts), bool),
    )
    for west, south, east, north in (box.grown(metres) for box in boxes):
        is_near |= (
            (west <= x + half_extent)
            & (x - half_extent <= east)
            & (south <= y + half_extent)
            & (y - half_extent <= north)
        )
    return {part for part, near in zip(parts, is_near, strict=True) if near}


def scan_near(
    tables: TableSet, name: str, boxes: Collection[BoundingBox], metres: float = 0.0
) -> DataFrame:
    """Scan a spatially partitioned table for rows whose bounding box is within ``metres`` of any of the boxes.

    May also return rows between the boxes. Distant partitions are pruned, and predicate pushdown skips Parquet pages.
    """
    df = tables.scan(name, find_partitions_near(tables.folders(name), boxes, metres))
    if not boxes:
        return df
    wests, souths, easts, norths = zip(
        *(box.grown(metres) for box in boxes), strict=True
    )
    west, south, east, north = map(
        double, (min(wests), min(souths), max(easts), max(norths))
    )
    return df.filter(
        f"xmax >= {west} AND xmin <= {east} AND ymax >= {south} AND ymin <= {north}"
    )


def collect_partition_values(rows: DataFrame) -> set[str]:
    return {part for (part,) in rows.select(PART).distinct().collect()}


def replace_rows(
    tables: TableSet,
    name: str,
    affected_parts: Collection[str],
    retired: KeySet,
    rows: DataFrame,
    order: Sequence[str] = (),
) -> None:
    """Rewrite the ``affected_parts`` of a table, deleting rows with ``retired`` keys and inserting ``rows``."""
    if affected_parts:
        retained_df = retired.dropped_from(tables.scan(name, affected_parts))
        tables.write_parts(
            [name],
            rebalance_by_keys(retained_df.unionByName(rows), PART),
            order,
            affected_parts,
        )


def merge_without_shuffle(
    tables: TableSet,
    name: str,
    affected_parts: Collection[str],
    retired: KeySet,
    rows: DataFrame,
) -> DataFrame:
    """Return what ``replace_rows`` would write, with the columns of ``rows``, for rows too large to shuffle cheaply.

    Each existing row is read and written by the same task. The new ``rows`` should already be rebalanced by
    ``PART`` and are written to separate files. All rows are rebalanced only when the average file count exceeds
    ``FILES_PER_PARTITION``, or when deleting the retired keys requires a shuffle anyway.
    """
    existing_df = tables.scan(name, affected_parts)
    retained_df = retired.dropped_from(existing_df).select(*rows.columns)
    if retired.shuffles_rows or len(
        existing_df.inputFiles()
    ) > FILES_PER_PARTITION * len(affected_parts):
        return rebalance_by_keys(retained_df.union(rows), PART)
    return retained_df.union(rows)


def write_bucketed_table(
    tables: TableSet,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int,
    order: Sequence[str] = (),
) -> None:
    """Create or replace a table, hash-bucketed by ``keys``. The approximate ``row_count`` sets the bucket count."""
    tables.write_parts(
        [name],
        rebalance_by_keys(
            _assign_hash_buckets(rows, keys, 1 + row_count // ROWS_PER_PARTITION), PART
        ),
        order,
    )


def read_by_key(tables: TableSet, name: str, lookup_keys: KeySet) -> DataFrame:
    """Look up rows in a table bucketed by the given keys, scanning only the buckets that can contain them."""
    return lookup_keys.picked_from(
        tables.read(
            name,
            _find_partitions_for_keys(
                lookup_keys.rows, _get_bucket_count(tables, name)
            ),
        )
    )


def upsert(
    tables: TableSet,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    retired: KeySet | None = None,
    order: Sequence[str] = (),
) -> None:
    """Delete existing rows with ``retired`` keys, which default to the keys of ``rows``, and insert ``rows``.

    The table is bucketed by ``keys`` and created if it does not exist. It is rebucketed once the affected
    partitions average more than twice their target size.
    """
    rows = checkpoint(rows)
    if name not in tables:
        return write_bucketed_table(tables, name, rows, keys, rows.count(), order)
    retired = KeySet(rows.select(*keys)) if retired is None else retired
    if num_buckets := _get_bucket_count(tables, name):
        affected_parts = _find_partitions_for_keys(
            rows.select(*keys).union(retired.rows), num_buckets
        )
        if tables.scan(name, affected_parts).count() <= 2 * ROWS_PER_PARTITION * len(
            affected_parts
        ):
            return replace_rows(
                tables,
                name,
                affected_parts,
                retired,
                _assign_hash_buckets(rows, keys, num_buckets),
                order,
            )
    merged_df = retired.dropped_from(tables.read(name)).unionByName(rows)
    return write_bucketed_table(tables, name, merged_df, keys, merged_df.count(), order)


def append(tables: TableSet, name: str, rows: DataFrame) -> None:
    """Append rows to a table, creating it if needed. The last partition is filled first to avoid small partitions."""
    last_part = max(map(int, tables.folders(name)), default=0) if name in tables else 0
    existing_dfs = [tables.read(name, [str(last_part)])] if name in tables else []
    if existing_dfs and existing_dfs[0].count() >= ROWS_PER_PARTITION:
        last_part, existing_dfs = last_part + 1, []
    partitioned_df = union_all([*existing_dfs, rows]).selectExpr(
        "*", f"'{last_part}' AS {PART}"
    )
    tables.write_parts(
        [name], rebalance_by_keys(partitioned_df), replaced=[str(last_part)]
    )


def _assign_hash_buckets(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Assign each row a hash bucket. Keys are cast to strings so that integer width does not affect the hash."""
    bucket_expr = (
        f"pmod(xxhash64({', '.join(f'string({key})' for key in keys)}), {num_buckets})"
    )
    return rows.selectExpr(
        "*", f"concat(string({bucket_expr}), '-of-{num_buckets}') AS {PART}"
    )


def _get_bucket_count(tables: TableSet, name: str) -> int:
    """Return the number of buckets, or 0 if the table is empty or not bucketed."""
    return int(next(iter(tables.folders(name)), "").partition("-of-")[2] or 0)


def _find_partitions_for_keys(keys: DataFrame, num_buckets: int) -> set[str] | None:
    return (
        collect_partition_values(_assign_hash_buckets(keys, keys.columns, num_buckets))
        if num_buckets
        else None
    )
