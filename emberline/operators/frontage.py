"""Frontage: the length of a shape's boundary that lies on or inside other shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.functions.measures import edge_length
from emberline.functions.segments import dot, orientation
from emberline.functions.sql import (
    Point,
    aggregate,
    clamp,
    columns_except,
    stack,
    union_all,
)
from emberline.operators.spatial_join import edge_join, point_join
from emberline.operators.tiles import A, B, P, Q, explode_outline_edges
from emberline.runtime import checkpoint

_FROM = Point("from_x", "from_y")
_TO = Point("to_x", "to_y")


def compute_frontage(
    shapes: DataFrame, other_shapes: DataFrame, where: str = "true"
) -> DataFrame:
    """Sum the ``find_frontage_segments`` lengths per shape as ``frontage_m``. Shapes without frontage are omitted."""
    segments = find_frontage_segments(shapes, other_shapes, where)
    return aggregate(
        segments, columns_except(shapes, "geom"), "sum(length_m) AS frontage_m"
    )


def find_frontage_segments(
    shapes: DataFrame, other_shapes: DataFrame, where: str = "true"
) -> DataFrame:
    """Return the distinct segments of each shape's boundary that lie on or inside any of ``other_shapes``.

    A segment runs from ``from_x``, ``from_y`` to ``to_x``, ``to_y`` with its shape on the left, and
    has a ``length_m``. The inputs and ``where`` follow the conventions of ``spatial_join``.

    Every edge is split where it intersects another outline. Each resulting segment either overlaps
    such an outline or is entirely inside or outside, which a point-in-polygon test on its midpoint decides.
    """
    keys = columns_except(shapes, "geom")
    events_expr = stack("start, change", [("meets_from", 1), ("meets_to", -1)])
    intersections = edge_join(shapes, other_shapes, where=where).selectExpr(
        *keys, "left_edge AS edge", *A, *B, *_shared_segment_exprs()
    )
    edge_starts = explode_outline_edges(shapes).selectExpr(
        "*", "0D AS start", "0 AS change"
    )
    split_points = union_all(
        [intersections.selectExpr(*keys, "edge", *A, *B, events_expr), edge_starts]
    )

    edge_window = f"OVER (PARTITION BY {', '.join(keys)}, edge ORDER BY start)"
    endpoint_exprs = zip(
        (*_FROM, *_TO),
        (*A.towards(B, "start"), *B.towards(A, "(1D - finish)")),
        strict=True,
    )
    segments = checkpoint(
        split_points.selectExpr(
            "*",
            f"lead(start, 1, 1D) {edge_window} AS finish",
            f"sum(change) {edge_window} > 0 AS runs_along",
        )
        .filter("start < finish")
        .selectExpr(
            *keys, "runs_along", *(f"{expr} AS {name}" for name, expr in endpoint_exprs)
        )
    )
    midpoint = _FROM.towards(_TO, "0.5D")
    candidates = segments.filter("NOT runs_along").selectExpr(
        "*", f"{midpoint.x} AS x", f"{midpoint.y} AS y"
    )
    interior_segments = (
        point_join(candidates, other_shapes, where).select(*segments.columns).distinct()
    )
    frontage_segments = union_all(
        [segments.filter("runs_along"), interior_segments]
    ).drop("runs_along")
    return frontage_segments.withColumn("length_m", edge_length(_FROM, _TO))


def _shared_segment_exprs() -> list[str]:
    """Return SQL for the start and end of the intersection of AB with PQ, as fractions of the length of AB."""
    crossing_fraction = f"try_divide({orientation(P, Q, A)}, {orientation(P, Q, A)} - {orientation(P, Q, B)})"
    direction = B.minus(A)
    projections = ", ".join(
        f"try_divide({dot(endpoint.minus(A), direction)}, {dot(direction, direction)})"
        for endpoint in (P, Q)
    )
    return [
        f"{clamp(f'coalesce({crossing_fraction}, {bound_fn}({projections}))', '0D', '1D')} AS {name}"
        for name, bound_fn in (("meets_from", "least"), ("meets_to", "greatest"))
    ]
