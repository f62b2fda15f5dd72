"""Tests for the disk footprint of builds: stored bytes per geometry vertex and shuffle volume."""

from pathlib import Path
from unittest.mock import patch

import pytest

from emberline.operators import keys, spatial_join
from emberline.operators.nearest import nearest_join
from emberline.plans.build import build_areas, build_products
from emberline.plans.editions import exposure_change_causes
from emberline.sources.tables import Inputs
from tests.shapes import box, detailed_ring, make_shapes_df, shape, write_map_tables
from tests.traffic import traffic

WOODS, CORNERS = 100, 200
TOTAL_POINTS = WOODS * CORNERS


@pytest.fixture
def woods(tmp_path):
    """Write a map of roughly circular forest polygons and one residential polygon, and return its path."""
    geometries = (
        shape([detailed_ring(n * 70, 2000 + n * 90, 500, CORNERS)])
        for n in range(WOODS)
    )
    land = {n: (geom, [(312, None, 90, 1)]) for n, geom in enumerate(geometries)}
    land[WOODS] = box(0, 1440, 20, 1460), [(101, "21", 100, 0.1)]
    return write_map_tables(tmp_path / "map", land, dict.fromkeys(land, "north"))


@pytest.mark.parametrize("make", [build_products, build_areas])
def test_stored_zones_stay_within_size_budget(spark, woods, out, make):
    directories = make(spark, woods, out).folders("fuelpolygons").values()
    assert (
        0
        < sum(
            file.stat().st_size
            for directory in directories
            for file in Path(directory).glob("*.parquet")
        )
        < 80 * TOTAL_POINTS
    )


def test_geometries_are_shuffled_once_before_write(spark, woods, out, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with traffic(spark) as baseline_metrics:
        Inputs(spark, woods).polygons().repartition("id_polygon").write.save(
            format="noop", mode="overwrite"
        )
    with traffic(spark) as build_metrics:
        build_products(spark, woods, out, stop_before="interface1")
    assert (
        0 < build_metrics["shuffled_bytes"] < 1.5 * baseline_metrics["shuffled_bytes"]
    )


def test_exposure_change_causes_uses_one_spatial_join(spark, location):
    with patch.object(
        spatial_join, "tile_pairs", wraps=spatial_join.tile_pairs
    ) as join_spy:
        assert exposure_change_causes(spark, location).count()
    assert join_spy.call_count == 1


def test_nearest_join_shuffles_few_rows_for_distant_neighbours(spark):
    corners = [(200 * (n % 16), 250 * (n // 16)) for n in range(256)] + [(900_000, 0)]
    targets_df = make_shapes_df(
        spark, "target", [box(x, y, x + 20, y + 20) for x, y in corners]
    )
    shapes_df = make_shapes_df(
        spark, "shape", [box(-500 - n, 5, -490 - n, 15) for n in range(1000)]
    )
    with traffic(spark) as metrics:
        matches = nearest_join(shapes_df, targets_df).collect()
    assert sorted((row.shape, row.target) for row in matches) == [
        (n, 0) for n in range(1000)
    ]
    assert 0 < metrics["shuffled_rows"] < 40 * len(matches)


def test_key_filter_avoids_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(keys, "MOST_BROADCAST_KEYS", 500)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_set = keys.KeySet(spark.range(-1000, 1000, 2))
    df = spark.range(-1200, 1200).selectExpr(
        "id AS number", "int(nullif(id, 0)) AS polygon"
    )
    with traffic(spark) as metrics:
        matched, unmatched = (
            filter_fn(df, "polygon").collect()
            for filter_fn in (key_set.picked_from, key_set.dropped_from)
        )
    expected_keys = set(range(-1000, 1000, 2)) - {0}
    assert sorted(matched) == [(n, n) for n in sorted(expected_keys)]
    assert sorted(unmatched) == [
        (n, n or None) for n in range(-1200, 1200) if n not in expected_keys
    ]
    assert metrics["shuffled_rows"] == 0


def test_file_with_few_rows_has_small_bloom_filter(spark, woods, out):
    [directory] = (
        build_products(spark, woods, out).folders("residentialpolygons").values()
    )
    assert (
        0
        < sum(file.stat().st_size for file in Path(directory).glob("*.parquet"))
        < 16_000
    )
