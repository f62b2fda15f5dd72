"""Validate, measure and filter polygon outlines, and join them to other DataFrames."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.batches import arrow_udf_column
from emberline.functions.measures import isoperimetric_quotient, area_and_perimeter
from emberline.functions.outlines import bounding_box, outline_status
from emberline.functions.rings import oriented_rings
from emberline.functions.sql import with_computed_once
from emberline.functions.vectors import (
    box_corners,
    ray_crossing,
    is_south_west_of,
    straddle,
)

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")


def with_status(shapes: DataFrame) -> DataFrame:
    """Add the validation ``status`` of the outline in ``geom``: ``'ok'``, or the reason it is invalid."""
    return with_computed_once(shapes, status=outline_status("geom"))


def filter_valid_outlines(shapes: DataFrame) -> DataFrame:
    """Return the rows whose ``geom`` is a valid longitude/latitude polygon."""
    return with_status(shapes).filter("status = 'ok'").drop("status")


def with_outlines(df: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join ``polygons`` on ``id_polygon``, dropping rows without a valid outline."""
    return filter_valid_outlines(df.join(polygons, "id_polygon"))


def with_bounding_box(shapes: DataFrame) -> DataFrame:
    """Add ``xmin``, ``ymin``, ``xmax`` and ``ymax`` for the valid outline in ``geom``."""
    return shapes.selectExpr(
        "*", *(f"{bound} AS {name}" for name, bound in bounding_box("geom").items())
    )


def filter_intersecting_bbox(
    shapes: DataFrame, geom: str, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Return the rows whose valid outline or zone intersects a bounding box.

    A shape matches if one of its edges intersects the box, or if it contains the box.
    """
    bbox_min = complex(west, south)
    bbox_max = complex(east, north)
    anti_diagonal = complex(west, north), complex(east, south)

    def intersects_bbox(pieces: pa.Array) -> pa.Array:
        rings = oriented_rings(pieces)
        a = rings.points
        b = rings.points[rings.following]
        row = rings.row[rings.ring]
        edge_min, edge_max = box_corners(a, b)
        splits_box = (straddle(a, b, bbox_min, bbox_max) <= 0) | (
            straddle(a, b, *anti_diagonal) <= 0
        )
        intersects = (
            splits_box
            & is_south_west_of(edge_min, bbox_max)
            & is_south_west_of(bbox_min, edge_max)
        )
        edge_hits, winding = (
            np.bincount(row, values, len(pieces))
            for values in (intersects, ray_crossing(a, b, bbox_min))
        )
        return pa.array((edge_hits > 0) | (winding > 0))

    return shapes.filter(arrow_udf_column(intersects_bbox, "boolean", f"{geom}.pieces"))


def with_measures(shapes: DataFrame, geom: str = "geom") -> DataFrame:
    """Add ``area_m2``, ``perimeter_m`` and ``isoperimetric_quotient`` for a valid outline."""
    return shapes.withColumn("measured", area_and_perimeter(geom)).selectExpr(
        "* EXCEPT (measured)",
        "measured.*",
        f"{isoperimetric_quotient('measured.area_m2', 'measured.perimeter_m')} AS isoperimetric_quotient",
    )
