"""Tests for building, resuming, editing and querying the stored products."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberline import DEFAULT_CONFIG, Config
from emberline.operators.keys import DuplicateKeyError
from emberline.plans.build import (
    build_areas,
    build_edition,
    build_products,
    read_areas,
    refresh_products,
)
from emberline.plans.stored import Build
from emberline.sources.tables import NoEditionError, SchemaError
from tests.compare import index_by_key
from tests.expected import parameters
from tests.shapes import WORKED_EXAMPLE, box, write_map_tables


def files(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_duplicate_polygon_fails_build_and_reports_key(spark, tmp_path, out):
    polygons_path = Path(
        write_map_tables(tmp_path / "map", WORKED_EXAMPLE), "land_polygons.parquet"
    )
    table = pq.read_table(polygons_path)
    pq.write_table(pa.concat_tables([table, table.slice(4, 1)]), polygons_path)
    with pytest.raises(
        DuplicateKeyError, match="fuelpolygons has 2 rows for id_polygon=5"
    ):
        build_products(spark, str(polygons_path.parent), out)
    assert Build(spark, out).version == 0


def test_invalid_inputs_are_rejected_before_any_write(spark, tmp_path, out):
    cover_path = Path(
        write_map_tables(tmp_path / "map", WORKED_EXAMPLE), "land_cover.parquet"
    )
    table = pq.read_table(cover_path)
    for invalid_table in (
        table.drop_columns("superf_ha"),
        table.set_column(4, "superf_ha", table["atributos"]),
    ):
        pq.write_table(invalid_table, cover_path)
        with pytest.raises(SchemaError, match="superf_ha"):
            build_products(spark, str(cover_path.parent), out)
    with pytest.raises(NoEditionError):
        build_edition(spark, str(cover_path.parent), out, [2014, 2011])
    assert not Path(out).exists()


def test_failed_refresh_commits_neither_config_nor_products(
    spark, tmp_path, out, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("a made-up failure")

    build_products(spark, write_map_tables(tmp_path / "map", WORKED_EXAMPLE), out)
    monkeypatch.setattr("emberline.operators.exposure.exposure_pairs", raise_os_error)
    with pytest.raises(OSError):
        refresh_products(spark, out, Config(exposure_distance3=250))
    assert (Build(spark, out).version, Build(spark, out).config) == (1, DEFAULT_CONFIG)


def test_rebuilding_one_area_leaves_others_unchanged(spark, tmp_path, out):
    fuel_cover = [(312, None, 80, 1)]
    residential_cover = [(101, "21", 80, 1)]
    land = {
        n: (box(60 * n, 0, 60 * n + 55, 50), fuel_cover if n % 2 else residential_cover)
        for n in range(4)
    }
    area_codes = {0: "west", 1: "west", 2: "east", 3: "east"}
    build_areas(spark, write_map_tables(tmp_path / "before", land, area_codes), out)
    mtimes_before = files(out)
    updated_location = write_map_tables(
        tmp_path / "after",
        {n: (geom, residential_cover) for n, (geom, _) in land.items()},
        area_codes,
    )
    build = build_areas(spark, updated_location, out, only=["east"])
    assert index_by_key(
        read_areas(build, "interface1"), "area_code", "fuel_polygon", "pop_polygon"
    ).keys() == {("west", 1, 0)}
    assert index_by_key(
        read_areas(build, "residentialpolygons"), "id_polygon"
    ).keys() == {0, 2, 3}
    assert mtimes_before.items() <= files(out).items()
