"""Test validation, measurement and WKB encoding of individual outlines."""

import math
import struct

import numpy as np
import pytest

from emberline.functions.geodesy import ground_distance
from emberline.functions.wkb import from_wkb, to_wkb
from emberline.operators.outlines import with_measures, with_status
from emberline.operators.revisions import decode_outlines
from emberline.runtime import create_small_dataframe
from tests import brute_force
from tests.compare import to_records
from tests.shapes import (
    box,
    degree_rectangle,
    make_shapes_df,
    rectangle,
    generate_random_shapes,
    shape,
    wkb,
)

SQUARE = rectangle(0, 0, 100, 100)


def test_status_reports_first_failed_validation(spark):
    a, b, c = SQUARE[:3]
    valid_piece = shape([SQUARE])["pieces"][0]
    out_of_range_piece = shape([[(181, 0), a, b, (181, 0)]])["pieces"][0]
    cases = {
        "ok": [
            shape([SQUARE]),
            shape([[a, a, a, b, b, c, a]]),
            shape([degree_rectangle(-180, -90, 180, 90)]),
        ],
        "missing": [None, {"srid": 4258, "pieces": None}, {"srid": None, "pieces": []}],
        "wrong_srid": [
            shape([SQUARE], srid=None),
            {"srid": 25830, "pieces": [out_of_range_piece]},
        ],
        "bad_coordinate": [
            shape([[a, b, (math.nan, 40), a]]),
            shape([[a, b, (0, -math.inf)]]),
            {"srid": 4258, "pieces": [None, [None], out_of_range_piece]},
            {"srid": 4258, "pieces": [[[None, *valid_piece[0]]]]},
            {"srid": 4258, "pieces": [[[{"x": 0.0, "y": None}]]]},
        ],
        "bad_ring": [
            shape([SQUARE[:-1]]),
            shape([[a, b, a, b, a]]),
            shape([SQUARE, []]),
            shape([SQUARE], []),
            {"srid": 4258, "pieces": [valid_piece, None]},
            {"srid": 4258, "pieces": [[*valid_piece, None]]},
        ],
    }
    validated_df = with_status(
        make_shapes_df(
            spark, "n", [geom for shapes in cases.values() for geom in shapes]
        )
    )
    assert [row.status for row in validated_df.collect()] == [
        status for status, shapes in cases.items() for _ in shapes
    ]


def test_measures_of_known_shapes(spark):
    shape_with_hole = shape([rectangle(0, 0, 500, 500), rectangle(100, 100, 400, 400)])
    large_shape = shape([degree_rectangle(-5, 35, 5, 44)])
    degenerate_shape = shape([[(0, 0), (1, 0), (2, 0), (0, 0)]])
    rows = with_measures(
        make_shapes_df(
            spark,
            "n",
            [shape([SQUARE[::-1]]), shape_with_hole, large_shape, degenerate_shape],
        )
    ).collect()
    assert rows[0].isoperimetric_quotient == pytest.approx(math.pi / 4)
    assert (rows[1].area_m2, rows[1].perimeter_m) == pytest.approx(
        (160_000, 3200), rel=1e-4
    )
    assert rows[2].area_m2 == pytest.approx(
        brute_force.area(brute_force.extract_pieces(large_shape)), rel=1e-9
    )
    assert (rows[3].area_m2, rows[3].perimeter_m) == pytest.approx(
        (0, math.radians(4) * 6378137)
    )


def test_ground_distance_over_long_lines():
    # Reference distances: a quarter of the equator, a quarter meridian, and Flinders Peak to Buninyong.
    starts, ends = np.array(
        [[0, 0, 144.42486789 - 37.95103342j], [90, 90j, 143.92649553 - 37.65282114j]]
    )
    assert ground_distance(starts, ends) == pytest.approx(
        [10018754.171, 10001965.729, 54972.271], rel=2e-5
    )


def test_wkb_round_trip_for_all_variants(spark):
    shapes = generate_random_shapes(1, 12)
    blobs = [
        (wkb(geom, byte_order, srid, multi=srid is None or len(geom["pieces"]) > 1),)
        for geom in shapes
        for byte_order, srid in (("<", None), (">", None), ("<", 4258), (">", 4258))
    ]
    decoded_df = create_small_dataframe(spark, blobs, "wkb binary").select(
        from_wkb("wkb").alias("geom")
    )
    rows = to_records(decoded_df.withColumn("wkb", to_wkb("geom")))
    assert rows == [
        {"geom": geom, "wkb": wkb(geom)} for geom in shapes for _ in range(4)
    ]


def test_malformed_wkb_is_flagged_without_failing_the_job(spark):
    # Synthetic, deliberately corrupted WKB values.
    valid_wkb = wkb(box(0, 0, 1, 1))
    cases = {
        "unreadable": [
            *(valid_wkb[:size] for size in range(len(valid_wkb))),
            valid_wkb + b"\x00",
            b"\x02" + valid_wkb[1:],
            struct.pack("<BII4d", 1, 2, 2, 0, 0, 1, 1),
            struct.pack("<BII", 1, 1003, 0),
            struct.pack("<BII", 1, 0x80000003, 0),
            struct.pack("<BIII", 1, 3, 2**32 - 1, 2**32 - 1),
            struct.pack("<BII", 1, 6, 1) + valid_wkb,
        ],
        "missing": [None, struct.pack("<BII", 1, 3, 0), struct.pack(">BII", 0, 6, 0)],
        "wrong_srid": [wkb(box(0, 0, 1, 1), srid=0)],
        "bad_coordinate": [wkb(shape([[(math.nan, 0), *SQUARE]]))],
        "bad_ring": [wkb(shape([])), wkb(shape([[]]))],
    }
    rows = [(blob,) for blobs in cases.values() for blob in blobs]
    decoded_df = decode_outlines(create_small_dataframe(spark, rows, "geom binary"))
    assert [row.status for row in decoded_df.collect()] == [
        status for status, blobs in cases.items() for _ in blobs
    ]
