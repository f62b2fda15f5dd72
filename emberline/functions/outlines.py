"""The outline geometry schema, with SQL expressions for validation and bounding boxes.

An outline is a multipolygon: an array of pieces (polygons), each an array of rings (the shell first,
then the holes), each an array of points, with ``x`` the longitude and ``y`` the latitude in degrees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from emberline.functions.sql import Point, is_in

# EPSG code of ETRS89 longitude and latitude, the only coordinate system used for analysis.
SRID = 4258

RING_TYPE = "array<struct<x:double,y:double>>"
PIECES_TYPE = f"array<array<{RING_TYPE}>>"
OUTLINE_TYPE = f"struct<srid:int,pieces:{PIECES_TYPE}>"


def outline(pieces: str) -> str:
    """Build an outline struct from the given pieces, tagged with the longitude/latitude SRID."""
    return f"named_struct('srid', {SRID}, 'pieces', {pieces})"


def all_points(geom: str) -> str:
    return f"flatten(flatten({geom}.pieces))"


def first_point(geom: str) -> Point:
    """Return the first point of an outline.

    The result is null for an empty outline, since Catalyst may evaluate a join key before the validity filter.
    """
    return Point.of(f"get(get(get({geom}.pieces, 0), 0), 0)")


def bounding_box(geom: str) -> dict[str, str]:
    """Return expressions for ``xmin``, ``ymin``, ``xmax`` and ``ymax`` of a valid outline."""
    return {
        f"{axis}{bound}": f"array_{bound}({all_points(geom)}.{axis})"
        for bound in ("min", "max")
        for axis in "xy"
    }


def box_centre(geom: str) -> Point:
    bbox = bounding_box(geom)
    return Point(
        f"({bbox['xmin']} + {bbox['xmax']}) / 2D",
        f"({bbox['ymin']} + {bbox['ymax']}) / 2D",
    )


def is_lon_lat(point: str) -> str:
    """Check whether a point is within the longitude and latitude ranges.

    Never null. Spark orders NaN above every number, so NaN is out of range.
    """
    return f"coalesce(abs({point}.x) <= 180D AND abs({point}.y) <= 90D, false)"


def has_three_distinct_points(ring: str) -> str:
    first, second, third = (f"get({ring}, {index})" for index in range(3))
    # array_distinct is quadratic on structs, so the fallback scan tracks at most three distinct points.
    distinct_points = f"""aggregate({ring}, CAST(array() AS {RING_TYPE}), (seen, p) ->
                     IF(size(seen) = 3 OR array_contains(seen, p), seen, concat(seen, array(p))))"""
    return f"""(coalesce({first} != {second} AND {second} != {third} AND {first} != {third}, false)
                OR size({distinct_points}) = 3)"""


def outline_status(
    geom: str,
    srids: Iterable[int] = (SRID,),
    in_range: Callable[[str], str] = is_lon_lat,
) -> str:
    """Return ``'ok'`` for a valid outline, otherwise the first validation error that applies.

    The errors are ``'missing'``, ``'wrong_srid'``, ``'bad_coordinate'`` (null, NaN or out of
    range) and ``'bad_ring'`` (an empty piece, or a ring that is null, unclosed or degenerate).
    Override ``srids`` and ``in_range`` to accept other coordinate systems.
    """
    has_invalid_point = f"exists(ring, p -> NOT {in_range('p')})"
    is_valid_ring = f"get(ring, 0) = try_element_at(ring, -1) AND {has_three_distinct_points('ring')}"
    return f"""CASE
        WHEN coalesce(size({geom}.pieces), 0) <= 0 THEN 'missing'
        WHEN NOT ({is_in(f"{geom}.srid", map(str, srids))} <=> true) THEN 'wrong_srid'
        WHEN exists({geom}.pieces, piece -> exists(piece, ring -> {has_invalid_point})) THEN 'bad_coordinate'
        WHEN forall({geom}.pieces, piece -> size(piece) > 0 AND forall(piece, ring -> {is_valid_ring})) THEN 'ok'
        ELSE 'bad_ring' END"""
