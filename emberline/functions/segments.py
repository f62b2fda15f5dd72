"""SQL predicates on points and line segments, for DataFrames with one edge per row.

Predicates use the signs of cross products with no tolerance, so any gap counts as disjoint.
"""

from __future__ import annotations

from emberline.functions.sql import Point


def dot(u: Point, v: Point) -> str:
    return f"({u.x} * {v.x} + {u.y} * {v.y})"


def orientation(a: Point, b: Point, p: Point) -> str:
    """Return an expression that is positive if ``p`` is left of the line from ``a`` to ``b``, and zero if on it."""
    u, v = b.minus(a), p.minus(a)
    return f"({u.x} * {v.y} - {u.y} * {v.x})"


def boxes_intersect(a: Point, b: Point, p: Point, q: Point) -> str:
    """Test whether the box with corners ``a`` and ``b`` intersects the box with corners ``p`` and ``q``."""
    return " AND ".join(
        f"least({a_}, {b_}) <= greatest({p_}, {q_}) AND least({p_}, {q_}) <= greatest({a_}, {b_})"
        for a_, b_, p_, q_ in zip(a, b, p, q, strict=True)
    )


def straddle(a: Point, b: Point, p: Point, q: Point) -> str:
    """Return an expression that is negative if ``p`` and ``q`` are on opposite sides of line ``ab``.

    It is zero if either point lies on the line.
    """
    return f"signum({orientation(a, b, p)}) * signum({orientation(a, b, q)})"


def edges_cross(a: Point, b: Point, p: Point, q: Point) -> str:
    """Test whether edges ``ab`` and ``pq`` intersect at exactly one point that is not an endpoint of either."""
    return f"({straddle(a, b, p, q)} < 0D AND {straddle(p, q, a, b)} < 0D)"


def edge_intersects_box(a: Point, b: Point, low: Point, high: Point) -> str:
    """Test whether edge ``ab`` intersects the box with corners ``low`` and ``high``."""
    diagonals = ((low, high), (Point(low.x, high.y), Point(high.x, low.y)))
    return f"({boxes_intersect(a, b, low, high)} AND least({', '.join(straddle(a, b, *diagonal) for diagonal in diagonals)}) <= 0D)"


def on_edge(a: Point, b: Point, p: Point) -> str:
    return f"({orientation(a, b, p)} = 0D AND {boxes_intersect(a, b, p, p)})"


def ray_crossing(a: Point, b: Point, p: Point) -> str:
    """Return the signed crossing of edge ``ab`` with an eastward ray from ``p``: 1 northward, -1 southward, else 0."""
    return f"""CASE WHEN ({a.y} > {p.y}) = ({b.y} > {p.y}) THEN 0
                    WHEN {b.y} > {p.y} THEN IF({orientation(a, b, p)} > 0D, 1, 0)
                    ELSE IF({orientation(a, b, p)} < 0D, -1, 0) END"""
