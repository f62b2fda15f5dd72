"""Vectorized distances on the GRS80 ellipsoid. Points are complex numbers, ``longitude + i latitude`` in degrees."""

from __future__ import annotations

import math

import numpy as np

from emberline.functions.vectors import dot, safe_divide, stretch

# The defining constants of the GRS80 ellipsoid.
SEMI_MAJOR_M = 6378137.0
ECCENTRICITY_SQUARED = 0.00669438002290

FLATTENING = 1 - math.sqrt(1 - ECCENTRICITY_SQUARED)
EQUATOR_DEGREE_M = math.radians(SEMI_MAJOR_M)
MIN_LATITUDE_DEGREE_M = EQUATOR_DEGREE_M * (1 - ECCENTRICITY_SQUARED)
# Up to this distance, the planar approximation of a minimum distance has a relative error below 1e-6.
_MAX_PLANAR_DISTANCE_M = 5_000


def metres_per_degree(lat: np.ndarray) -> np.ndarray:
    """Return the metres per degree of longitude (real part) and of latitude (imaginary part)."""
    cos_lat = np.cos(np.radians(lat))
    curvature = 1 / (1 - ECCENTRICITY_SQUARED * (1 - cos_lat**2))
    return np.sqrt(curvature) * (
        EQUATOR_DEGREE_M * cos_lat + 1j * MIN_LATITUDE_DEGREE_M * curvature
    )


def degree_margin(
    metres: float | np.ndarray, south: np.ndarray, north: np.ndarray
) -> np.ndarray:
    """Return the margin in degrees along each axis that covers at least ``metres`` around a latitude range."""
    lat_margin = metres / MIN_LATITUDE_DEGREE_M
    max_abs_lat = np.minimum(90, np.maximum(-south, north) + lat_margin)
    return (
        np.minimum(360, metres / (EQUATOR_DEGREE_M * np.cos(np.radians(max_abs_lat))))
        + 1j * lat_margin
    )


def to_ecef(points: np.ndarray) -> np.ndarray:
    """Convert points to Earth-centred, Earth-fixed (ECEF) coordinates in metres, one row per point."""
    scale = metres_per_degree(points.imag)
    lat = np.radians(points.imag)
    xy = np.degrees(scale.real) * np.exp(1j * np.radians(points.real))
    z_numerator = SEMI_MAJOR_M * (1 - ECCENTRICITY_SQUARED) * np.sin(lat)
    return np.column_stack(
        [
            xy.real,
            xy.imag,
            z_numerator / np.sqrt(1 - ECCENTRICITY_SQUARED * np.sin(lat) ** 2),
        ]
    )


def ground_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the geodesic distance in metres between points, valid at any range.

    Uses Andoyer's correction to the great-circle distance (Meeus, *Astronomical Algorithms*, ch. 11).
    Its relative error is of the order of the squared flattening, about 0.001%.
    """
    hav_lat_sum, hav_dlat, hav_dlon = (
        np.sin(np.radians(angle) / 2) ** 2
        for angle in (a.imag + b.imag, a.imag - b.imag, a.real - b.real)
    )
    haversine = np.minimum(1, hav_dlat * (1 - hav_dlon) + (1 - hav_lat_sum) * hav_dlon)
    half_arc = np.arcsin(np.sqrt(haversine))
    sine_term = 3 * np.sqrt(haversine * (1 - haversine))
    h1_term = (sine_term - half_arc) * safe_divide(
        hav_lat_sum * (1 - hav_dlat), 1 - haversine, 0.0
    )
    h2_term = (sine_term + half_arc) * safe_divide(
        (1 - hav_lat_sum) * hav_dlat, haversine, 0.0
    )
    return SEMI_MAJOR_M * (2 * half_arc + FLATTENING * (h1_term - h2_term))


def closest_point(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return the point on edge ``ab`` closest to ``p``, using a planar approximation valid within a few kilometres."""
    scale = metres_per_degree(p.imag)
    edge = stretch(b - a, scale)
    fraction = np.clip(
        safe_divide(dot(stretch(p - a, scale), edge), dot(edge, edge), 0.0), 0, 1
    )
    return np.where(fraction == 1, b, a + fraction * (b - a))


def distance_to_edge(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return the distance in metres from ``p`` to edge ``ab``, valid at any range.

    For a distant edge, the planar closest point is refined by Gauss-Newton iterations that minimize
    the ECEF chord length, which increases with the geodesic distance.
    """
    closest = closest_point(a, b, p)
    min_distance = ground_distance(p, closest)
    far_indices = np.flatnonzero((min_distance > _MAX_PLANAR_DISTANCE_M) & (a != b))
    start = a[far_indices]
    edge = (b - a)[far_indices]
    target = to_ecef(p[far_indices])
    fraction = np.abs(closest[far_indices] - start) / np.abs(edge)
    epsilon = 1e-3
    for _ in range(5):
        current = to_ecef(start + fraction * edge)
        tangent = (to_ecef(start + (fraction + epsilon) * edge) - current) / epsilon
        fraction = np.clip(
            fraction
            + safe_divide(
                ((target - current) * tangent).sum(axis=1),
                (tangent**2).sum(axis=1),
                0.0,
            ),
            0,
            1,
        )
    min_distance[far_indices] = np.minimum(
        min_distance[far_indices],
        ground_distance(p[far_indices], start + fraction * edge),
    )
    return min_distance
