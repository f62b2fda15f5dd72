"""Test UTM to longitude/latitude reprojection by round-tripping through an independent forward projection."""

import numpy as np
import pytest

from emberline.functions.geodesy import ECCENTRICITY_SQUARED, SEMI_MAJOR_M
from emberline.functions.utm import utm_to_lon_lat
from emberline.plans.ingest import reproject_outlines
from emberline.sources.store import TableSet
from emberline.sources.tables import Inputs
from tests.brute_force import extract_pieces
from tests.compare import index_by_key
from tests.shapes import degree_rectangle, make_shapes_df, shape


def reference_transverse_mercator(lon, lat, zone):
    """Project to UTM using the definition of transverse Mercator: the meridian arc at a complex latitude."""
    e = ECCENTRICITY_SQUARED**0.5

    def isometric_latitude(phi):
        return np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi))

    target = isometric_latitude(np.radians(lat)) + 1j * np.radians(
        lon - (6 * zone - 183)
    )
    complex_lat = 0j
    for _ in range(12):
        complex_lat = np.arcsin(
            np.tanh(target + e * np.arctanh(e * np.sin(complex_lat)))
        )
    nodes, weights = np.polynomial.legendre.leggauss(24)
    radii = (1 - e**2) / (
        1 - (e * np.sin(np.outer(complex_lat, nodes + 1) / 2)) ** 2
    ) ** 1.5
    arc = 0.9996 * SEMI_MAJOR_M * (radii @ weights) * complex_lat / 2
    return 500_000 + arc.imag, arc.real


def test_utm_round_trip_is_within_tolerance_across_supported_range():
    easting, northing = (
        axis.ravel()
        for axis in np.meshgrid(
            np.linspace(-5e5, 15e5, 21), np.linspace(30e5, 94e5, 33)
        )
    )
    round_trip = reference_transverse_mercator(
        *utm_to_lon_lat(easting, northing, 30), 30
    )
    assert np.abs(np.array(round_trip) - [easting, northing]).max() < 1e-4


def test_reprojection_preserves_vertices_and_shared_borders(
    spark, location, tables, out
):
    input_rows = index_by_key(tables.rows("land_polygons_utm"), "id_polygon")
    seen_vertices = {}
    rows = index_by_key(reproject_outlines(spark, location, out), "id_polygon")
    valid_rows = {
        polygon: row for polygon, row in rows.items() if row["status"] == "ok"
    }
    assert rows.keys() == input_rows.keys() and len(valid_rows) > 0.8 * len(rows)
    assert (
        index_by_key(Inputs(spark, out).polygons(), "id_polygon").keys()
        == valid_rows.keys()
    )
    for polygon, row in valid_rows.items():
        input_geom = input_rows[polygon]["geom"]
        assert (row["source_srid"], row["geom"]["srid"]) == (input_geom["srid"], 4258)
        if input_geom["srid"] == 4258:
            assert row["geom"] == input_geom
            continue
        for ring, input_ring in zip(
            sum(extract_pieces(row["geom"]), []),
            sum(extract_pieces(input_geom), []),
            strict=True,
        ):
            round_trip = np.transpose(
                reference_transverse_mercator(
                    *np.transpose(ring), input_geom["srid"] - 25800
                )
            )
            assert round_trip == pytest.approx(np.array(input_ring), rel=0, abs=1e-4)
            for input_vertex, output_vertex in zip(input_ring, ring, strict=True):
                assert (
                    seen_vertices.setdefault(
                        (input_geom["srid"], input_vertex), output_vertex
                    )
                    == output_vertex
                )


def test_invalid_outlines_are_quarantined_unchanged(spark, tmp_path, out):
    utm_ring = degree_rectangle(-5e5, 30e5, 15e5, 94e5)
    lon_lat_ring = degree_rectangle(0, 40, 1, 41)
    cases = [
        (shape([utm_ring], srid=25838), "ok"),
        (None, "missing"),
        (shape([utm_ring], srid=None), "wrong_srid"),
        (shape([utm_ring], srid=23030), "wrong_srid"),
        (shape([utm_ring]), "bad_coordinate"),
        (shape([lon_lat_ring], srid=25830), "bad_coordinate"),
        (shape([utm_ring[:-1]], srid=25830), "bad_ring"),
    ]
    make_shapes_df(spark, "id_polygon", [geom for geom, _ in cases]).selectExpr(
        "*", "'north' AS area_code"
    ).write.parquet(str(tmp_path / "land_polygons_utm.parquet"))
    rows = sorted(reproject_outlines(spark, str(tmp_path), out).collect())
    assert reproject_outlines(spark, str(tmp_path), out).count() == len(rows)
    assert [(row.status, row.geom is None) for row in rows] == [
        (status, status != "ok") for _, status in cases
    ]
    quarantined_rows = index_by_key(
        TableSet(spark, out).read("quarantine"), "id_polygon"
    )
    assert [
        (row["geom"], row["status"]) for _, row in sorted(quarantined_rows.items())
    ] == cases[1:]
