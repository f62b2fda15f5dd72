"""Tests that check the products of an eight-polygon example against hand-calculated results."""

from decimal import Decimal

import pytest

from emberline import Config
from emberline.operators.observations import cover_totals, residential
from emberline.plans import products
from emberline.runtime import create_small_dataframe
from tests.compare import index_by_key
from tests.shapes import COVER_SCHEMA, WORKED_EXAMPLE, write_map_tables

EXPECTED_PAIRS = {1: {(1, 1), (1, 2)}}
EXPECTED_PAIRS[2] = EXPECTED_PAIRS[1] | {(1, 3), (5, 2)}
EXPECTED_PAIRS[3] = EXPECTED_PAIRS[2] | {(1, 4), (5, 1), (5, 3)}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_map_tables(tmp_path_factory.mktemp("example"), WORKED_EXAMPLE)


def group_pairs_by_band(pairs_df):
    rows = pairs_df.collect()
    return {
        band: {(row.fuel_polygon, row.pop_polygon) for row in rows if row.band == band}
        for band in EXPECTED_PAIRS
    }


def test_intermix_joins_observations_without_requiring_an_outline(spark, example):
    rows = products.intermix(spark, example).collect()
    assert sorted(row.id_polygon for row in rows) == [1, 1, 1, 1, 3, 8]
    assert {
        (row.accum_pop_rel_area, row.accum_fuel_rel_area)
        for row in rows
        if row.id_polygon == 1
    } == {(20, 80)}
    assert index_by_key(
        products.intermix_polygons(spark, example), "id_polygon"
    ).keys() == {1, 3}


def test_bands_are_cumulative_and_buffer_corners_are_approximated_by_chords(
    spark, example
):
    # Polygon 6 is 95 m from a corner of polygon 1, yet outside its 100 m buffer zone.
    assert (
        group_pairs_by_band(products.exposure_pairs(spark, example)) == EXPECTED_PAIRS
    )


def test_bands_follow_config_order_with_descending_distances(spark, example):
    descending_config = Config(exposure_distance1=100, exposure_distance3=10)
    assert group_pairs_by_band(
        products.exposure_pairs(spark, example, descending_config)
    ) == {1: EXPECTED_PAIRS[3], 2: EXPECTED_PAIRS[2], 3: EXPECTED_PAIRS[1]}


def test_interface(spark, example):
    rows = sorted(
        products.interface(spark, example).collect(), key=lambda row: row.id_polygon
    )
    expected = [
        (1, 0.785, 1, 0.2, 1, 1, 2, 0.8, 0.8, 1.55, True),
        (1, 0.698, 2, 0.5, 1, 2, 2, 0.8, 1.55, 1.55, False),
        (2, 0.698, 3, 0.25, 0, 1, 2, 0, 0.8, 1.55, False),
        (3, 0.785, 4, 0.4, 0, 0, 1, 0, 0, 0.8, False),
    ]
    assert [tuple(row) for row in rows] == [
        pytest.approx(row, abs=1e-3) for row in expected
    ]


def test_residential_matches_only_a_single_code_with_optional_space_padding(spark):
    # Synthetic, deliberately malformed attribute values.
    invalid_codes = [
        "21,28",
        "021",
        "21.0",
        "",
        None,
        "ab",
        "\t21",
        "21\n",
        "\xa021",
        "２1",
        "2 1",
        "25",
    ]
    cover_df = create_small_dataframe(
        spark,
        [(n, 1, text, 1, 1) for n, text in enumerate(["21", "  24 ", *invalid_codes])],
        COVER_SCHEMA,
    )
    assert [
        (row.id_polygon, row.category) for row in residential(cover_df).collect()
    ] == [(0, 21), (1, 24)]


def test_decimal_percentages_sum_exactly_to_threshold(spark):
    rows = [(1, 312, "21", Decimal("0.1"), 1.0)] * 10
    cover_df = create_small_dataframe(
        spark,
        rows,
        COVER_SCHEMA.replace("superf_por double", "superf_por decimal(5,2)"),
    )
    assert cover_totals(cover_df, Config(intermix_min_fuel_area=1)).first().is_intermix
