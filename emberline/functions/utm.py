"""Inverse projection from northern UTM zones on GRS80 to longitude and latitude.

Uses the Krueger series, as given by Karney, "Transverse Mercator with an accuracy of a few
nanometers" (2011). Four terms are accurate to a few micrometres at 1,000 km from the central meridian.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from emberline.functions.batches import (
    arrow_udf_column,
    build_list_array,
    numbers,
    flatten_lists,
)
from emberline.functions.geodesy import FLATTENING, SEMI_MAJOR_M
from emberline.functions.outlines import PIECES_TYPE

# The EPSG code of an ETRS89 zone is this base plus the zone number. The other values define UTM.
ZONE_SRID_BASE = 25800
ZONE_SRIDS = range(25828, 25839)
_SCALE, _FALSE_EASTING_M = 0.9996, 500_000

_N = FLATTENING / (2 - FLATTENING)
_RECTIFYING_RADIUS_M = SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
# Series coefficients from the plane to the conformal sphere, and from conformal to geodetic latitude.
_TO_SPHERE_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_TO_ELLIPSOID_COEFFS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def is_easting_northing(point: str) -> str:
    """Test whether a point is within the easting and northing range accepted for input data. Never null."""
    return f"coalesce({point}.x BETWEEN -5e5 AND 15e5 AND {point}.y BETWEEN 30e5 AND 94e5, false)"


def utm_to_lon_lat(
    easting: np.ndarray, northing: np.ndarray, zone: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert UTM coordinates to longitude and latitude in degrees.

    Avoids complex arithmetic so that equal points give equal results regardless of their position in a batch.
    """
    xi, eta = (
        metres / (_SCALE * _RECTIFYING_RADIUS_M)
        for metres in (northing, easting - _FALSE_EASTING_M)
    )
    terms = list(zip(range(2, 10, 2), _TO_SPHERE_COEFFS, strict=True))
    xi_prime = xi - sum(
        coeff * np.sin(order * xi) * np.cosh(order * eta) for order, coeff in terms
    )
    eta_prime = eta - sum(
        coeff * np.cos(order * xi) * np.sinh(order * eta) for order, coeff in terms
    )
    conformal_lat = np.arcsin(np.sin(xi_prime) / np.cosh(eta_prime))
    lat = conformal_lat + sum(
        coeff * np.sin(2 * order * conformal_lat)
        for order, coeff in enumerate(_TO_ELLIPSOID_COEFFS, 1)
    )
    return 6 * zone - 183 + np.degrees(
        np.arctan2(np.sinh(eta_prime), np.cos(xi_prime))
    ), np.degrees(lat)


def unproject_pieces(polygons: str, srid: str) -> Column:
    """Reproject well-formed polygons from the UTM zone of ``srid`` to degrees, vertex by vertex.

    Null input yields an empty list.
    """

    def unproject_batch(nested: pa.Array, srids: pa.Array) -> pa.Array:
        zone = numbers(srids) - ZONE_SRID_BASE
        counts_by_level = []
        for _ in ("pieces", "rings", "points"):
            nested, counts = flatten_lists(nested)
            zone = np.repeat(zone, counts)
            counts_by_level.append(counts)
        nested = pa.StructArray.from_arrays(
            utm_to_lon_lat(*(numbers(nested.field(axis)) for axis in "xy"), zone),
            ["x", "y"],
        )
        for counts in reversed(counts_by_level):
            nested = build_list_array(nested, counts)
        return nested

    return arrow_udf_column(unproject_batch, PIECES_TYPE, polygons, srid)
