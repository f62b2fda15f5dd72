"""Selective reads from a build: bounding-box queries for map windows and polygon lookups by id.

Partition pruning limits a window query to nearby partitions, and an id lookup to the partition of its observations.
Other filters are pushed down to Parquet, which skips pages by bounding box and files by the Bloom filters on ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from emberline.config import BANDS
from emberline.functions.cover import is_intermix
from emberline.functions.sql import aggregate, text, union_all
from emberline.operators.exposure import PAIR_KEY
from emberline.operators.keys import KeySet
from emberline.operators.observations import TOTAL_COLUMNS
from emberline.operators.outlines import filter_intersecting_bbox
from emberline.plans.build import build_products
from emberline.plans.stored import (
    OBSERVATION_TABLES,
    SPATIAL_COLUMNS,
    ID_AND_HECTARE_COLUMNS,
    STORED_PRODUCTS,
    Build,
)
from emberline.runtime import run_concurrently, new_scratch_path, create_small_dataframe
from emberline.sources.partitions import BoundingBox, read_by_key, scan_near

Window = BoundingBox
ZONE_LAYERS = {f"exposure{band}": band for band in BANDS}
LAYERS = (
    "fuelpolygons",
    "residentialpolygons",
    "intermix_polygons",
    "interface_polygons",
    *ZONE_LAYERS,
)
WINDOWS = {
    "street": Window(0.001, 40.001, 0.005, 40.004),
    "town": Window(-0.02, 39.985, 0.01, 40.01),
    "transect": Window(-12, 39.996, 10, 39.997),
}
_SHARE_COLUMNS = ("rel_area", "accum_fuel_rel_area", "accum_pop_rel_area")
_DETAIL_COLUMNS = ("category", *PAIR_KEY, "prevalent_exposure")


def read_window(spark: SparkSession, out: str, layer: str, window: Window) -> DataFrame:
    """Read the rows of a layer in the build at ``out`` whose geometry intersects ``window``, without clipping.

    The layers ``exposure1`` to ``exposure3`` are ``fuelpolygons`` filtered on the corresponding zone's geometry.
    """
    if layer not in LAYERS or not (
        window.west <= window.east and window.south <= window.north
    ):
        raise ValueError(
            f"Expected one of the layers {', '.join(LAYERS)} and a window from south-west to north-east"
        )
    build = Build(spark, out)

    def read_nearby(product: str, buffer_metres: float = 0.0) -> DataFrame:
        return scan_near(build, product, [window], buffer_metres).drop(*SPATIAL_COLUMNS)

    if layer in ZONE_LAYERS:
        return filter_intersecting_bbox(
            read_nearby(
                "fuelpolygons", build.recipe.config.distances[ZONE_LAYERS[layer]]
            ),
            layer,
            *window,
        )
    if layer == "interface_polygons":
        df = read_nearby("interface")
    elif layer == "intermix_polygons":
        joined = read_nearby("residentialpolygons").join(
            read_nearby("fuelpolygons").drop("geom"), "id_polygon"
        )
        intermix_df = joined.filter(
            is_intermix("true", "accum_fuel_rel_area", build.config)
        )
        df = intermix_df.select("id_polygon", *TOTAL_COLUMNS, "geom")
    else:
        df = read_nearby(layer)
    return filter_intersecting_bbox(df, "geom", *window)


def read_polygons(spark: SparkSession, out: str, ids: Sequence[int | str]) -> DataFrame:
    """Return one row per id and matching record in any ``product`` stored at ``out``. Unknown ids are ignored."""
    build, results = Build(spark, out), []
    lookup_keys = KeySet(
        create_small_dataframe(
            spark,
            zip(ids),
            f"id_polygon {dict(build.read('fuel').dtypes)['id_polygon']}",
        )
    )
    for product in STORED_PRODUCTS:
        df = (
            read_by_key(build, product, lookup_keys)
            if product in OBSERVATION_TABLES
            else build.read(product)
        )
        key_columns = [name for name in ("id_polygon", *PAIR_KEY) if name in df.columns]
        share_column = next(
            (name for name in _SHARE_COLUMNS if name in df.columns), "NULL"
        )
        matches = df.filter(
            col(key_columns[0]).isin(*ids) | col(key_columns[-1]).isin(*ids)
        ).selectExpr(
            f"explode(array_distinct(array({', '.join(key_columns)}))) AS id_polygon",
            f"'{product}' AS product",
            *(name for name in _DETAIL_COLUMNS if name in df.columns),
            f"double({share_column}) AS rel_area",
            f"double({ID_AND_HECTARE_COLUMNS[product][1]}) AS ha",
        )
        results.append(matches.filter(col("id_polygon").isin(*ids)))
    return union_all(results).select(
        "id_polygon", "product", *_DETAIL_COLUMNS, "rel_area", "ha"
    )


def read_map_window(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    windows: Mapping[str, Window] = WINDOWS,
) -> DataFrame:
    """Build the products if needed, then return the rows of every layer that intersect each named window."""
    out = build_products(
        spark, location, out or new_scratch_path(spark, "build")
    ).location

    def read_layer(window_name: str, layer: str) -> DataFrame:
        hectare_column = ID_AND_HECTARE_COLUMNS[
            "fuelpolygons" if layer in ZONE_LAYERS else layer
        ][1]
        labels = f"{text(window_name)} AS window_name", f"'{layer}' AS layer"
        df = read_window(spark, out, layer, windows[window_name])
        return df.selectExpr(*labels, "id_polygon", f"{hectare_column} AS ha", "geom")

    return union_all(
        read_layer(window_name, layer) for window_name in windows for layer in LAYERS
    )


def look_up_polygon(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Build the products if needed, then look up the most exposed, the most exposing and one unexposed polygon."""
    build = build_products(spark, location, out or new_scratch_path(spark, "build"))

    def rank_by_pair_count(key: str) -> DataFrame:
        return aggregate(build.read("interface3"), [key], "count(*) AS pairs").orderBy(
            desc("pairs"), key
        )

    unexposed = build.read("residentialpolygons").join(
        build.read("interface"), "id_polygon", "left_anti"
    )
    rankings = {
        "most_exposed": rank_by_pair_count("pop_polygon"),
        "most_exposing": rank_by_pair_count("fuel_polygon"),
        "unexposed": unexposed.select("id_polygon").orderBy("id_polygon"),
    }
    top_rows = run_concurrently(
        spark, *(ranking.first for ranking in rankings.values())
    )
    return union_all(
        read_polygons(spark, build.location, top_row[:1] if top_row else []).selectExpr(
            f"'{request}' AS request", "*"
        )
        for request, top_row in zip(rankings, top_rows, strict=True)
    )
