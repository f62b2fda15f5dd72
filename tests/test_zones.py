"""Tests for buffer zones as overlapping pieces, dissolved outlines and area coverage."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline import DEFAULT_CONFIG
from emberline.functions.overlay import trace_pieces, wound_oddly
from emberline.functions.rings import extract_rings
from emberline.functions.zones import compact_zones, zone
from emberline.operators.coverage import compute_zone_coverage
from emberline.operators.grid import Grid
from emberline.plans import districts, products, proximity
from tests import brute_force
from tests.brute_force import extract_pieces
from tests.compare import index_by_key, to_records
from tests.shapes import (
    PIECES_ARROW_TYPE,
    box,
    detailed_ring,
    make_shapes_df,
    ring,
    generate_random_shapes,
    shape,
)

DISTANCES = DEFAULT_CONFIG.distances


def assert_same_coverage(actual, expected, num_samples=300):
    x, y = brute_force.sample_lattice_points(expected, num_samples, margin_deg=1e-4)
    assert (
        brute_force.covers(actual, x, y) == brute_force.covers(expected, x, y)
    ).all()


@pytest.fixture(scope="module")
def zones(sources):
    return {
        band: {
            polygon_id: brute_force.zone(extract_pieces(row["geom"]), distance_m)
            for polygon_id, row in sources.items()
        }
        for band, distance_m in DISTANCES.items()
    }


def test_buffer_zones(spark, location, outlines):
    rows = index_by_key(
        products.buffer_zones(spark, location), "id_polygon", "distance_m"
    )
    assert rows.keys() == {
        (polygon_id, distance_m)
        for polygon_id in outlines
        for distance_m in DISTANCES.values()
    }
    for (polygon_id, distance_m), row in rows.items():
        expected = brute_force.zone(extract_pieces(outlines[polygon_id]), distance_m)
        west, south, east, north = brute_force.bounds(expected)
        assert (row["width_deg"], row["height_deg"]) == pytest.approx(
            (east - west, north - south), abs=1e-12
        )
        assert row["zone"]["srid"] == 4258 and all(
            r[0] == r[-1] for piece in row["zone"]["pieces"] for r in piece
        )
        assert_same_coverage(extract_pieces(row["zone"]), expected)


def test_zone_pieces_have_no_self_intersections_or_gaps(spark):
    shapes_df = make_shapes_df(spark, "n", generate_random_shapes(9, 10))
    for row in to_records(
        shapes_df.select(
            "geom", zone("geom", "100").alias("grown"), zone("geom", "0").alias("same")
        )
    ):
        buffer_pieces = brute_force.zone(extract_pieces(row["geom"]), 99.998)[
            len(row["geom"]["pieces"]) :
        ]
        assert brute_force.covers(
            extract_pieces(row["grown"]), *brute_force.edges(buffer_pieces).T[:2]
        ).all()
        assert not any(
            brute_force.count_self_crossings([piece])
            for piece in extract_pieces(row["grown"])
        )
        assert row["same"] == row["geom"]


def test_compact_zones_preserve_coverage(spark):
    strip_fallback_shapes = [
        box(0, 0, 9000, 9000),
        shape([detailed_ring(0, 0, 50, 3000)]),
        shape([ring((0, 0), (900, 600), (900, 0), (0, 400))]),
    ]
    shapes_df = make_shapes_df(
        spark, "n", strip_fallback_shapes + generate_random_shapes(9, 20)
    )
    zone_columns = compact_zones("geom", {"near": "10", "far": "100", "same": "0"})
    for row in to_records(
        shapes_df.select(
            "n", "geom", zone("geom", "100").alias("strips"), *zone_columns
        )
    ):
        assert row["same"] == row["geom"]
        if row["n"] < len(strip_fallback_shapes):
            assert row["far"] == row["strips"]
            continue
        for name, distance_m in (("near", 10), ("far", 100)):
            assert row[name]["srid"] == 4258
            assert_same_coverage(
                extract_pieces(row[name]),
                brute_force.zone(extract_pieces(row["geom"]), distance_m),
            )


def test_fuel_polygons(spark, location, tables, zones):
    rows = index_by_key(products.fuel_polygons(spark, location), "id_polygon")
    expected = {
        row["id"]: row for row in tables.expected("mapped_totals") if row["fuel_rows"]
    }
    assert rows.keys() == expected.keys()
    for polygon_id, row in rows.items():
        assert row["geom"] == expected[polygon_id]["geom"]
        for column in ("accum_fuel_rel_area", "accum_fuel_ha"):
            assert row[column] == pytest.approx(expected[polygon_id][column])
    for band, zones_by_source in zones.items():
        for polygon_id, pieces in zones_by_source.items():
            assert_same_coverage(
                extract_pieces(rows[polygon_id][f"exposure{band}"]), pieces
            )


_TANGLED_RINGS = st.lists(
    st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=3, max_size=14
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(_TANGLED_RINGS, min_size=1, max_size=3))
def test_trace_pieces_returns_valid_outline_for_self_intersecting_rings(point_lists):
    rings = [
        [(x / 1024, 40 + y / 1024) for x, y in (*points, points[0])]
        for points in point_lists
    ]
    batch = pa.array([None, shape(rings)["pieces"]], PIECES_ARROW_TYPE)
    null_input_result, traced = trace_pieces(
        extract_rings(batch)[0], 2, wound_oddly
    ).to_pylist()
    traced = extract_pieces({"pieces": traced})
    assert null_input_result == []
    if traced:
        brute_force.assert_valid(traced)
    x, y = brute_force.sample_lattice_points(
        [[[(0, 40), (7 / 1024, 40 + 7 / 1024)]]], 300
    )
    enclosing_ring_counts = sum(
        brute_force.covers([[r]], x, y).astype(int) for r in rings if len(set(r)) > 1
    )
    assert (brute_force.covers(traced, x, y) == (enclosing_ring_counts % 2 == 1)).all()


def test_coverage_is_independent_of_grid_size_and_cell_splitting(spark):
    zero_area_shape = shape([ring((0, 0), (10, 0), (20, 0))])
    targets = [*generate_random_shapes(7, 20), zero_area_shape]
    sources = generate_random_shapes(8, 20)
    input_dfs = make_shapes_df(spark, "n", targets), make_shapes_df(
        spark, "source", sources
    )
    default_coverage = index_by_key(
        compute_zone_coverage(*input_dfs, {1: 0, 2: 40}), "n"
    )
    split_coverage = index_by_key(
        compute_zone_coverage(
            *input_dfs, {1: 0, 2: 40}, grid=Grid(0.007), points_per_part=60
        ),
        "n",
    )
    assert split_coverage == {
        n: pytest.approx(row, abs=1e-4) for n, row in default_coverage.items()
    }
    assert default_coverage.pop(20)["covered2"] == 0
    source_zones = [brute_force.zone(extract_pieces(source), 40) for source in sources]
    estimates = brute_force.estimate_coverage_fractions(
        {n: extract_pieces(targets[n]) for n in default_coverage}, source_zones
    )
    assert {n: row["covered2"] for n, row in default_coverage.items()} == pytest.approx(
        estimates, abs=0.01
    )


@pytest.mark.parametrize(
    ("width", "height", "half_strip", "middles"),
    [(2000, 25_600, 30, range(1000, 10_001, 1000)), (300, 1280, 4, (300, 600, 900))],
)
def test_coverage_fully_counts_thin_east_west_zones(
    spark, width, height, half_strip, middles
):
    strips = [box(-200, y - half_strip, width + 200, y + half_strip) for y in middles]
    target_df = make_shapes_df(spark, "n", [box(0, 0, width, height)])
    row = compute_zone_coverage(
        target_df, make_shapes_df(spark, "s", strips), DISTANCES
    ).first()
    for band, distance_m in DISTANCES.items():
        assert row[f"covered{band}"] == pytest.approx(
            len(middles) * 2 * (half_strip + distance_m) / height, rel=2e-3
        )


def test_exposed_area_clipped(spark, location, tables, outlines, zones):
    rows = index_by_key(proximity.exposed_area_clipped(spark, location), "id_polygon")
    interface_rows = tables.expected("interface")
    assert rows.keys() == {row["id_polygon"] for row in interface_rows}
    targets = {polygon_id: extract_pieces(outlines[polygon_id]) for polygon_id in rows}
    estimates = [
        brute_force.estimate_coverage_fractions(targets, [*zones_by_source.values()])
        for zones_by_source in zones.values()
    ]
    for summary in interface_rows:
        row = rows[summary["id_polygon"]]
        fractions = [row[f"covered{band}"] for band in zones]
        assert fractions == pytest.approx(
            [
                estimates_by_target[row["id_polygon"]]
                for estimates_by_target in estimates
            ],
            abs=0.01,
        )
        assert fractions == sorted(fractions) and (
            fractions == [1, 1, 1] or not summary["selfexposed"]
        )
        assert not any(fractions[: summary["prevalent_exposure"] - 1])
        assert row["clipped_ha"] == pytest.approx(
            summary["exposed_ha"] and summary["exposed_ha"] * fractions[2]
        )


def test_zone_area_by_district(spark, location, borders, zones):
    rows = index_by_key(
        districts.zone_area_by_district(spark, location), "district_id", "band"
    )
    assert rows.keys() == {
        (district_id, band) for district_id in borders for band in zones
    }
    targets = {
        district_id: extract_pieces(geom) for district_id, geom in borders.items()
    }
    estimates = {
        band: brute_force.estimate_coverage_fractions(
            targets, [*zones[band].values()], 30_000
        )
        for band in zones
    }
    for (district_id, band), row in rows.items():
        expected_fraction = estimates[band][district_id]
        assert row["district_ha"] == pytest.approx(
            brute_force.area(targets[district_id]) / 1e4, rel=1e-5
        )
        assert row["zone_ha"] / row["district_ha"] == pytest.approx(
            expected_fraction, abs=0.003 if expected_fraction else 0
        )
