"""Test spatial joins against brute-force results across grid sizes."""

import re
from itertools import product

import numpy as np
import pytest

from emberline.operators.grid import DEFAULT_GRID, Grid, join_cells
from emberline.operators.overlap import overlap_join, join_overlapping_parts
from emberline.operators.spatial_join import (
    intersects_join,
    point_join,
    prefilter_by_distance,
    proximity_join,
    tile_pairs,
)
from emberline.operators.tiles import MAX_RUN_EDGES, tile_outlines
from emberline.runtime import create_small_dataframe
from tests import brute_force
from tests.brute_force import extract_pieces
from tests.compare import index_by_key
from tests.shapes import (
    box,
    degree_rectangle,
    detailed_ring,
    make_shapes_df,
    rectangle,
    ring,
    generate_random_shapes,
    shape,
)

GRIDS = [Grid(2.0**-10), Grid(0.0031), DEFAULT_GRID, Grid(4.0)]
LEFT = generate_random_shapes(1, 40)
RIGHT = generate_random_shapes(2, 40)
ALL_PAIRS = {
    (a, b): (extract_pieces(LEFT[a]), extract_pieces(RIGHT[b]))
    for a, b in product(range(40), repeat=2)
}


@pytest.fixture(scope="module")
def sides(spark):
    return make_shapes_df(spark, "a", LEFT), make_shapes_df(spark, "b", RIGHT)


@pytest.mark.parametrize("grid", GRIDS, ids=str)
def test_intersects_join(sides, grid):
    expected = {
        pair for pair, shapes in ALL_PAIRS.items() if brute_force.intersects(*shapes)
    }
    assert index_by_key(intersects_join(*sides, grid=grid), "a", "b").keys() == expected


@pytest.mark.parametrize("grid", GRIDS[1::2], ids=str)
def test_proximity_join_distance_and_reach(sides, grid):
    actual = index_by_key(
        proximity_join(*sides, 100, ["distance_m", "reach_m"], grid=grid), "a", "b"
    )
    distances = {
        pair: brute_force.distance(*shapes) for pair, shapes in ALL_PAIRS.items()
    }
    expected = {pair: metres for pair, metres in distances.items() if metres <= 100}
    assert {pair: row["distance_m"] for pair, row in actual.items()} == pytest.approx(
        expected, rel=1e-4
    )
    for pair, row in actual.items():
        source, target = ALL_PAIRS[pair]
        assert row["reach_m"] > 100 or brute_force.buffer_intersects(
            source, row["reach_m"] + 1e-4, target
        )
        assert row["reach_m"] == 0 or not brute_force.buffer_intersects(
            source, min(100, row["reach_m"]) - 1e-4, target
        )


@pytest.mark.parametrize("grid", GRIDS[::2], ids=str)
def test_point_join(spark, sides, grid):
    x, y = np.array(list(product(range(-100, 100, 4), repeat=2))).T * 2.0**-13 + [
        [0],
        [40],
    ]
    points_df = create_small_dataframe(
        spark, zip(range(len(x)), x, y, strict=True), "n bigint, x double, y double"
    )
    is_covered = [brute_force.covers(extract_pieces(geom), x, y) for geom in RIGHT]
    expected = {(n, b) for b, n in np.argwhere(is_covered)}
    assert (
        index_by_key(point_join(points_df, sides[1], grid=grid), "n", "b").keys()
        == expected
    )


def test_overlap_join(sides):
    areas = {
        pair: brute_force.intersection_area(*shapes)
        for pair, shapes in ALL_PAIRS.items()
    }
    expected = {pair: area for pair, area in areas.items() if area > 1e-3}
    for grid in GRIDS[:3]:
        actual = index_by_key(overlap_join(*sides, grid=grid), "a", "b")
        assert {
            pair: row["shared_m2"] for pair, row in actual.items()
        } == pytest.approx(expected, rel=5e-4)


def test_prefilter_keeps_all_nearby_shapes_with_or_without_broadcast(
    spark, sides, monkeypatch
):
    small_df = make_shapes_df(spark, "a", LEFT[1:4])
    nearby_ids = {
        b
        for (a, b), shapes in ALL_PAIRS.items()
        if a in (1, 2, 3) and brute_force.distance(*shapes) <= 100
    }
    candidate_ids = index_by_key(
        prefilter_by_distance(sides[1], small_df, 100, GRIDS[1]), "b"
    ).keys()
    assert nearby_ids <= candidate_ids < set(range(len(RIGHT)))
    monkeypatch.setattr("emberline.operators.spatial_join.MOST_BROADCAST_CELLS", 3)
    assert (
        index_by_key(
            prefilter_by_distance(sides[1], small_df, 100, GRIDS[1]), "b"
        ).keys()
        == candidate_ids
    )


def test_proximity_join_reach_edge_cases(spark):
    shape_with_hole = shape([rectangle(0, 0, 500, 500), rectangle(100, 100, 400, 400)])
    l_shape = shape(
        [ring((0, 0), (500, 0), (500, 100), (100, 100), (100, 500), (0, 500))]
    )
    cases = [
        (shape_with_hole, box(150, 150, 350, 350), 50),
        (shape_with_hole, box(240, 240, 260, 260), None),
        (shape_with_hole, box(100, 100, 400, 400), 0),
        (box(0, 0, 9000, 9000), box(4000, 4000, 4001, 4001), 0),
        (box(240, 240, 260, 260), box(0, 0, 500, 500), 0),
        (l_shape, box(300, 300, 350, 350), None),
        (box(-500, -5, 500, 5), box(-5, -500, 5, 500), 0),
        (
            shape([rectangle(0, 0, 50, 50)], [rectangle(112, 0, 160, 50)]),
            box(55, 0, 105, 50),
            5,
        ),
        (box(0, 0, 50, 50), box(50, 50, 100, 100), 0),
        (box(0, 0, 50, 50), box(90, 70, 100, 100), 40 + 20 * (2**0.5 - 1)),
        (shape([ring((0, 0), (10, 0), (20, 0))]), box(40, -5, 50, 5), 20),
    ]
    sources_df, targets_df = (
        make_shapes_df(spark, "n", [case[side] for case in cases]) for side in (0, 1)
    )
    actual = {
        row.n: row.reach_m
        for row in proximity_join(
            sources_df, targets_df, 100, ["reach_m"], within=["n"]
        ).collect()
    }
    assert actual == pytest.approx(
        {n: case[2] for n, case in enumerate(cases) if case[2] is not None}, rel=1e-3
    )


def test_shapes_one_ulp_apart_do_not_intersect(spark):
    left = [shape([degree_rectangle(0.1, 40, 0.2, 40.1)])]
    right = [
        shape([degree_rectangle(west, 40, 0.3, 40.1)])
        for west in (0.2, np.nextafter(0.2, 1))
    ]
    assert intersects_join(
        make_shapes_df(spark, "a", left), make_shapes_df(spark, "b", right)
    ).collect() == [(0, 0)]


def test_long_thin_shape_is_tiled_along_outline_not_bounding_box(spark):
    centreline = [(50 * n, 50 * n + 20 * (n % 2)) for n in range(4000)]
    road = shape([ring(*centreline, *((x, y + 15) for x, y in reversed(centreline)))])
    tiles_df = tile_outlines(make_shapes_df(spark, "n", [road]), DEFAULT_GRID)
    tile_count, max_vertices = tiles_df.selectExpr("count(*)", "max(size(xs))").first()
    assert tile_count < 1500 and max_vertices == MAX_RUN_EDGES + 3


def test_join_size_within_one_cell_scales_linearly_with_vertex_count(spark):
    def count_joined_rows(num_vertices):
        left_df, right_df = (
            make_shapes_df(
                spark, key, [shape([detailed_ring(930, 850, 500, num_vertices)])]
            )
            for key in "ab"
        )
        key_counts_df = (
            join_overlapping_parts(left_df, right_df)
            .groupBy("l.lane", "l.fine_x", "l.fine_y")
            .count()
        )
        return (
            *key_counts_df.selectExpr("count(*)", "sum(count)").first(),
            tile_pairs(left_df, right_df, 0, probed=True).count(),
        )

    (_, baseline_parts, baseline_tiles), (num_keys, num_parts, num_tiles) = (
        count_joined_rows(8000),
        count_joined_rows(32_000),
    )
    assert (
        num_keys > 10
        and num_parts < 5 * baseline_parts
        and num_tiles < 5 * baseline_tiles
        and max(num_parts, num_tiles) < 20_000
    )


def test_self_join_on_skewed_cell_avoids_all_pairs_comparison(spark, configure, capsys):
    boxes_per_side, step = 500, 2.0**-16
    boxes_df = spark.range(boxes_per_side * boxes_per_side).selectExpr(
        "0L AS cell_x",
        "0L AS cell_y",
        *(
            f"({index_expr} + {offset}) * {step}D AS {axis}{suffix}"
            for axis, index_expr in (
                ("x", f"id % {boxes_per_side}"),
                ("y", f"id DIV {boxes_per_side}"),
            )
            for offset, suffix in enumerate(("min", "max"))
        ),
    )
    aqe_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "1m",
        "advisoryPartitionSizeInBytes": "1m",
    }
    configure(
        {"spark.sql.shuffle.partitions": "64"}
        | {f"spark.sql.adaptive.{k}": v for k, v in aqe_conf.items()}
    )
    # A cross join within this single cell would need over 60 billion comparisons.
    pair_count_df = join_cells(boxes_df, boxes_df, DEFAULT_GRID).selectExpr("count(*)")
    assert pair_count_df.collect() == [((3 * boxes_per_side - 2) ** 2,)]
    pair_count_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_plan_uses_equi_join_and_codegen_fits_jit_limit(sides, capsys):
    pairs_df = intersects_join(*sides, where="a < b")
    pairs_df.collect()
    pairs_df.explain("codegen")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and not re.search(
        "CartesianProduct|NestedLoopJoin|Broadcast", plan
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


def test_skewed_cell_is_spread_across_partitions_without_aqe(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    step = 2.0**-15
    cell_exprs = ("0L AS cell_x", "0L AS cell_y")
    corner_exprs = (
        f"id {operator} 300 * {step}D AS {axis}min"
        for axis, operator in (("x", "%"), ("y", "DIV"))
    )
    small_boxes_df = spark.range(90_000).selectExpr(
        "id",
        *cell_exprs,
        *corner_exprs,
        *(f"{axis}min + {step}D AS {axis}max" for axis in "xy"),
    )
    large_box_df = spark.range(1).selectExpr(
        *cell_exprs, "0D AS xmin", "0D AS ymin", "0.01D AS xmax", "0.01D AS ymax"
    )
    pairs = (
        join_cells(large_box_df, small_boxes_df, DEFAULT_GRID)
        .selectExpr("id", "spark_partition_id() AS task")
        .toArrow()
    )
    assert (
        sorted(pairs["id"].to_pylist()) == list(range(90_000))
        and np.bincount(pairs["task"]).max() < 30_000
    )


def test_salting_does_not_change_join_results(sides, monkeypatch):
    monkeypatch.setattr("emberline.operators.skew.ROWS_PER_SALT", 8)
    baseline_df, salted_df = (
        proximity_join(*sides, 50, ["distance_m"], grid=Grid(census=use_census))
        for use_census in (False, True)
    )
    assert sorted(salted_df.collect()) == sorted(baseline_df.collect())
