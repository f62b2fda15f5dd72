"""Vectorised planar geometry on batches of points, each represented as a complex number ``x + iy``."""

from __future__ import annotations

import numpy as np


def cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    # Avoid ``(u.conj() * v).imag``: a fused multiply-add would make ``cross(u, u)`` non-zero.
    return u.real * v.imag - u.imag * v.real


def dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return u.real * v.real + u.imag * v.imag


def stretch(u: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Multiply each axis by its own scale factor."""
    return u.real * scale.real + 1j * (u.imag * scale.imag)


def divide_per_axis(u: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return u.real / scale.real + 1j * (u.imag / scale.imag)


def box_corners(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the south-west and north-east corners of the bounding box of two points."""
    low, high = (
        ufunc(a.real, b.real) + 1j * ufunc(a.imag, b.imag)
        for ufunc in (np.minimum, np.maximum)
    )
    return low, high


def bounding_boxes(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the west, south, east and north bounds of the point lists starting at ``offsets``."""
    axes = (points.real, points.imag)
    return np.array(
        [
            ufunc.reduceat(axis, offsets)
            for ufunc in (np.minimum, np.maximum)
            for axis in axes
        ]
    )


def is_south_west_of(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p.real <= q.real) & (p.imag <= q.imag)


def straddle(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return a negative value if ``p`` and ``q`` are on opposite sides of line ``ab``, and zero if either is on it."""
    return np.sign(cross(b - a, p - a)) * np.sign(cross(b - a, q - a))


def edges_intersect(
    a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray
) -> np.ndarray:
    """Test whether edges ``ab`` and ``pq`` intersect. There is no tolerance, so any gap counts as disjoint."""
    (low, high), (other_low, other_high) = box_corners(a, b), box_corners(p, q)
    boxes_intersect = is_south_west_of(low, other_high) & is_south_west_of(
        other_low, high
    )
    return boxes_intersect & (straddle(a, b, p, q) <= 0) & (straddle(p, q, a, b) <= 0)


def ray_crossing(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return the signed crossing of edge ``ab`` with an eastward ray from ``p``: 1 northward, -1 southward, else 0.

    The sum over a closed ring is the ring's winding number around ``p``.
    """
    direction = (b.imag > p.imag).astype(np.int64) - (a.imag > p.imag)
    return direction * (direction * cross(b - a, p - a) > 0)


def safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, fill_value: float = np.nan
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(len(numerator), fill_value),
        where=denominator != 0,
    )
