"""Map shapes to regular grid cells. Cells are derived from each tile, which avoids joining a cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.functions.segments import edge_intersects_box
from emberline.functions.sql import Point, columns_except, double, with_computed_once
from emberline.operators.grid import DEFAULT_GRID, Grid
from emberline.operators.spatial_join import filter_points_in_polygon
from emberline.operators.tiles import P, Q, explode_path_edges, tile_outlines

# An edge that lies exactly on a grid line must be assigned to the cells on both sides of it.
_TOLERANCE_M = 0.001


def find_intersecting_cells(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per shape and cell (``cell_x``, ``cell_y``) that it intersects, cell boundary included."""
    cell_min = Point("cell_west", "cell_south")
    centre = Point("x", "y")
    cell_max = Point("cell_east", "cell_north")
    coordinate_exprs = {
        name: grid.line(f"cell_{axis} + {double(fraction)}")
        for point, fraction in ((cell_min, 0), (centre, 0.5), (cell_max, 1))
        for axis, name in zip("xy", point, strict=True)
    }
    edges = explode_path_edges(
        with_computed_once(
            tile_outlines(shapes, grid, _TOLERANCE_M), **coordinate_exprs
        )
    )
    keys = [*columns_except(shapes, "geom"), "cell_x", "cell_y"]
    return filter_points_in_polygon(
        edges, keys, touches=edge_intersects_box(P, Q, cell_min, cell_max)
    )


def rasterize_shapes(
    shapes: DataFrame, cells_per_degree: int, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return one row per shape and raster cell (``raster_x``, ``raster_y``) whose centre is inside it or on its boundary.

    An edge only affects centres that are within its latitude range and not east of it.
    """
    edges = explode_path_edges(tile_outlines(shapes, grid))
    for axis, edge_low, edge_high in (
        ("y", f"least({P.y}, {Q.y})", f"greatest({P.y}, {Q.y})"),
        ("x", "xmin", f"greatest({P.x}, {Q.x})"),
    ):
        low = f"greatest({edge_low}, {axis}min, {grid.line(f'cell_{axis}')})"
        high = f"least({edge_high}, {axis}max, {grid.line(f'cell_{axis} + 1')})"
        bounds = {
            f"first_{axis}": f"floor({low} * {cells_per_degree:d})",
            f"last_{axis}": f"floor({high} * {cells_per_degree:d})",
        }
        cells = with_computed_once(edges, **bounds).filter(
            f"first_{axis} <= last_{axis}"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence(first_{axis}, last_{axis})) AS raster_{axis}"
        )
        edges = with_computed_once(
            cells, **{axis: f"(raster_{axis} + 0.5D) / {cells_per_degree:d}"}
        ).filter(
            f"{axis} >= {axis}min AND {axis} <= {axis}max AND {grid.index(axis)} = cell_{axis}"
        )
    return filter_points_in_polygon(
        edges, [*columns_except(shapes, "geom"), "raster_x", "raster_y"]
    )
