"""Test map window queries, polygon lookups and searches on a stored build."""

from collections import Counter

import pytest

from emberline import DEFAULT_CONFIG
from emberline.plans.build import build_products
from emberline.plans.reading import (
    WINDOWS,
    Window,
    look_up_polygon,
    read_map_window,
    read_polygons,
    read_window,
)
from emberline.plans.search import Range, find_rows, search_products
from emberline.plans.stored import ID_AND_HECTARE_COLUMNS, STORED_PRODUCTS
from emberline.sources.tables import SchemaError
from tests import brute_force
from tests.brute_force import extract_pieces
from tests.compare import assert_same_rows, index_by_key, to_records
from tests.shapes import box, degree_rectangle, rectangle, shape, write_map_tables

WOODED_HOMES = [(312, "21", 80, 1)]


@pytest.fixture(scope="module")
def build(spark, location, tmp_path_factory):
    return build_products(spark, location, str(tmp_path_factory.mktemp("build")))


def window(west, south, east, north):
    corners = rectangle(west, south, east, north)
    return Window(*corners[0], *corners[2])


def count_scanned_rows(df):
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_read_map_window(spark, location, tables, outlines, build):
    fuel_ids = {
        row["id_polygon"] for row in tables.expected("fuel_observations")
    } & outlines.keys()
    layers = {
        f"exposure{band}": (fuel_ids, metres)
        for band, metres in DEFAULT_CONFIG.distances.items()
    }
    layers["fuelpolygons"] = fuel_ids, 0
    for query_name in (
        "residential_polygons",
        "intermix_polygons",
        "interface_polygons",
    ):
        layers[query_name.replace("residential_", "residential")] = (
            index_by_key(tables.expected(query_name), "id_polygon"),
            0,
        )

    def intersects_window(polygon, metres, bbox):
        pieces = extract_pieces(outlines[polygon])
        window_pieces = [[degree_rectangle(*bbox)]]
        return (
            brute_force.buffer_intersects(pieces, metres, window_pieces)
            if metres
            else brute_force.intersects(pieces, window_pieces)
        )

    expected = {
        (name, layer, polygon)
        for name, bbox in WINDOWS.items()
        for layer, (polygons, metres) in layers.items()
        for polygon in polygons
        if intersects_window(polygon, metres, bbox)
    }
    rows = index_by_key(
        read_map_window(spark, location, build.location),
        "window_name",
        "layer",
        "id_polygon",
    )
    assert rows.keys() == expected
    assert all(row["geom"] == outlines[row["id_polygon"]] for row in rows.values())


def test_look_up_polygon(spark, location, tables, build):
    pairs = [row for row in tables.expected("exposure_pairs") if row["band"] == 3]
    counts = [
        Counter(row[column] for row in pairs)
        for column in ("pop_polygon", "fuel_polygon")
    ]
    most_frequent_ids = [
        min(count, key=lambda polygon, count=count: (-count[polygon], polygon))
        for count in counts
    ]
    unexposed_id = min(
        index_by_key(tables.expected("residential_polygons"), "id_polygon").keys()
        - counts[0].keys()
    )
    rows_by_product = {
        product: to_records(build.read(product)) for product in STORED_PRODUCTS
    }
    expected = Counter(
        (
            request,
            polygon,
            product,
            row.get("category"),
            row.get("fuel_polygon"),
            row[ID_AND_HECTARE_COLUMNS[product][1]],
        )
        for request, polygon in zip(
            ("most_exposed", "most_exposing", "unexposed"),
            (*most_frequent_ids, unexposed_id),
            strict=True,
        )
        for product, rows in rows_by_product.items()
        for row in rows
        if polygon in map(row.get, ("id_polygon", "fuel_polygon", "pop_polygon"))
    )
    actual_df = look_up_polygon(spark, location, build.location).drop(
        "pop_polygon", "prevalent_exposure", "rel_area"
    )
    assert Counter(map(tuple, actual_df.collect())) == expected
    assert (
        read_polygons(spark, build.location, [-987]).isEmpty()
        and read_polygons(spark, build.location, []).isEmpty()
    )


def test_window_and_id_lookups_avoid_full_scan(spark, tmp_path, out, configure):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    positions = [(2000 * (n % 20), 2000 * (n // 20)) for n in range(400)]
    polygons = {
        n * 37 % 401: (box(x, y, x + 50, y + 50), WOODED_HOMES)
        for n, (x, y) in enumerate(positions)
    }
    polygons[999] = (
        shape(
            [
                rectangle(-9000, -9000, 49_000, 49_000),
                rectangle(-500, -500, 40_000, 40_000),
            ]
        ),
        WOODED_HOMES,
    )
    build = build_products(
        spark, write_map_tables(tmp_path / "map", polygons), out, cell_deg=1 / 8
    )
    assert len(build.folders("fuelpolygons")) == 16

    single_polygon_df = read_window(spark, out, "fuelpolygons", window(10, 10, 20, 20))
    assert (
        index_by_key(single_polygon_df, "id_polygon").keys() == {0}
        and count_scanned_rows(single_polygon_df) < 100
    )
    assert index_by_key(
        read_window(spark, out, "exposure2", window(75, 0, 80, 5)), "id_polygon"
    ).keys() == {0}
    assert read_window(spark, out, "exposure1", window(75, 0, 80, 5)).isEmpty()
    assert (
        count_scanned_rows(
            read_polygons(spark, out, [200]).filter(
                "product NOT IN ('fuel', 'residential')"
            )
        )
        < 300
    )


def test_search_products(spark, location, tables, build):
    assert_same_rows(
        search_products(spark, location, build.location),
        tables.expected("product_searches"),
    )
    for unsatisfiable_filter in (Range(above=5, at_most=5), [], 312.5):
        assert find_rows(
            spark, build.location, "fuel", {"category": unsatisfiable_filter}
        ).isEmpty()
    with pytest.raises(SchemaError, match="selfexposed"):
        find_rows(spark, build.location, "interface", {"selfexposed": 1})


def test_selective_search_avoids_full_scan(spark, tmp_path, out):
    positions = {n: (140 * (n % 110), 140 * (n // 110)) for n in range(12_000)}
    polygons = {
        n: (box(x, y, x + 9, y + 9), [(312 + n % 2, "21", 80, n * 37 % 1000)])
        for n, (x, y) in positions.items()
    }
    build_products(spark, write_map_tables(tmp_path / "map", polygons), out)
    fuel_df = find_rows(
        spark, out, "fuel", {"category": 313, "ha": Range(at_least=500, below=510)}
    )
    interface_df = find_rows(
        spark,
        out,
        "interface",
        {"prevalent_exposure": 1, "exposure1_fuel_ha": Range(above=989)},
    )
    assert (fuel_df.count(), interface_df.count()) == (60, 120)
    assert (
        max(count_scanned_rows(fuel_df), count_scanned_rows(interface_df))
        <= len(polygons) / 4
    )
