"""Build exposure buffer zones per band and dissolve them into outlines for mapping and measurement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.batches import numbers
from emberline.functions.rings import Rings, oriented_rings
from emberline.functions.sql import double, stack
from emberline.functions.zones import offset_rings
from emberline.operators.grid import DEFAULT_GRID, Grid
from emberline.operators.keys import KeySet
from emberline.operators.tracing import CELL, POINTS_PER_PART, cut_rings, traced_parts
from emberline.runtime import run_concurrently


def explode_bands(df: DataFrame, distances: Mapping[int, float]) -> DataFrame:
    """Replicate each row once per band, adding ``band`` and its distance in ``metres``."""
    return df.selectExpr(
        "*",
        stack(
            "band, metres",
            [(band, double(metres)) for band, metres in distances.items()],
        ),
    )


def dissolve_zones(
    shapes: DataFrame,
    keys: Sequence[str],
    grid: Grid = DEFAULT_GRID,
    points_per_part: int = POINTS_PER_PART,
    around: DataFrame | None = None,
) -> DataFrame:
    """Return the union of the shapes' buffer zones, grouped by ``keys``, in the ``traced_parts`` format.

    Each outline in ``geom`` is buffered by its ``metres`` value. If ``around`` is given, only the
    cells that overlap its outlines are traced.
    """

    def buffer_rings(batch: pa.RecordBatch) -> Rings:
        return offset_rings(oriented_rings(batch["pieces"]), numbers(batch["metres"]))

    def split_buffered_rings() -> DataFrame:
        return cut_rings(
            shapes.selectExpr(*keys, "geom.pieces", "double(metres) AS metres"),
            keys,
            buffer_rings,
            grid,
        )

    def find_target_cells() -> KeySet:
        return KeySet(
            cut_rings(
                around.select("geom.pieces"),
                [],
                lambda batch: oriented_rings(batch[0]),
                grid,
            ).select(*CELL)
        )

    if around is None:
        return traced_parts(split_buffered_rings(), keys, grid, points_per_part)
    ring_fragments, target_cells = run_concurrently(
        shapes.sparkSession, split_buffered_rings, find_target_cells
    )
    return traced_parts(
        target_cells.picked_from(ring_fragments), keys, grid, points_per_part
    )
