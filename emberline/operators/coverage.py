"""Compute the fraction of each geometry covered by the union of all sources' exposure zones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate, clamp, columns_except, total, union_all
from emberline.operators.grid import DEFAULT_GRID, Grid
from emberline.operators.outlines import with_measures
from emberline.operators.overlap import overlap_join
from emberline.operators.tracing import POINTS_PER_PART
from emberline.operators.zones import explode_bands, dissolve_zones
from emberline.runtime import checkpoint


def compute_zone_coverage(
    targets_df: DataFrame,
    sources_df: DataFrame,
    distances: Mapping[int, float],
    grid: Grid = DEFAULT_GRID,
    points_per_part: int = POINTS_PER_PART,
) -> DataFrame:
    """Replace each target's ``geom`` with its ``area_m2`` and a coverage fraction ``covered<band>`` per band.

    Each band's zones are dissolved into non-overlapping parts, and their intersection areas with the
    target are summed. No sampling is involved, so even very thin zones are counted in full.
    """
    zones_df = explode_bands(sources_df.select("geom"), distances)
    targets_with_area_df = checkpoint(
        with_measures(targets_df).select(*targets_df.columns, "area_m2")
    )
    dissolved_df = dissolve_zones(
        zones_df, ["band"], grid, points_per_part, around=targets_with_area_df
    )
    overlaps_df = overlap_join(
        targets_with_area_df, dissolved_df.select("band", "geom"), grid=grid
    )

    def build_coverage_expr(band: int) -> str:
        # A wider zone contains the narrower ones, so take the maximum to keep coverage monotonic despite rounding.
        area_exprs = (
            total("shared_m2", f"band = {other}")
            for other in distances
            if distances[other] <= distances[band]
        )
        return clamp(
            f"try_divide(greatest(0D, {', '.join(area_exprs)}), area_m2)", "0D", "1D"
        )

    coverage_exprs = (
        f"{build_coverage_expr(band)} AS covered{band}" for band in distances
    )
    return aggregate(
        union_all([overlaps_df, targets_with_area_df.drop("geom")]),
        columns_except(targets_with_area_df, "geom"),
        *coverage_exprs,
    )
