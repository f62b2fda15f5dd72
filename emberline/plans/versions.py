"""Build versioning: diff two versions or roll back to an earlier one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.sql import aggregate, double, with_computed_once, union_all
from emberline.operators.exposure import PAIR_KEY
from emberline.plans.build import build_products
from emberline.plans.refresh import apply_revisions
from emberline.plans.stored import (
    OBSERVATION_TABLES,
    PAIR_TABLES,
    ID_AND_HECTARE_COLUMNS,
    STORED_PRODUCTS,
    Build,
)
from emberline.runtime import new_scratch_path
from emberline.sources.files import Folder
from emberline.sources.store import NotPublishedError
from emberline.sources.tables import Inputs

TOLERANCE = 1e-9
DIFF_COLUMNS = (
    *(
        "product",
        "change_type",
        "id_polygon",
        "fuel_polygon",
        "category",
        "rel_area",
        "changed_columns",
    ),
    *("old_ha", "new_ha", "old_class", "new_class"),
)
# Spark hashes nested arrays as if they were flattened, so include their sizes in the hash.
_OUTLINE_HASH_EXPR = """xxhash64(geom, transform(geom.pieces, piece ->
    array_prepend(transform(piece, ring -> size(ring)), size(piece)))) AS geom"""


def open_version(spark: SparkSession, out: str, version: int) -> Build:
    """Open a published build version. Raises ``NotPublishedError`` if it is unknown or no longer retained."""
    build = Build(spark, out, version)
    root = Folder(spark, out)
    superseded_folders = build.all_folders() - Build(spark, out).all_folders()
    if not all(
        root.holds(folder.removeprefix(f"{out}/")) for folder in superseded_folders
    ):
        raise NotPublishedError(f"Version {version} is no longer kept at {out}")
    return build


def restore_version(spark: SparkSession, out: str, version: int) -> Build:
    """Roll back to a retained version. Rolled-back revisions are treated as new if they are redelivered."""
    build = open_version(spark, out, version)
    build.publish_again()
    return build


def compare_versions(
    spark: SparkSession, out: str, old_version: int, new_version: int
) -> DataFrame:
    """Return one row per product row that was ``'removed'``, ``'added'`` or ``'changed'`` between two versions.

    Polygons are joined on their id and pairs on both ids; ``changed_columns`` lists the columns that differ.
    Totals and ratios are compared within ``TOLERANCE``, and zones by their outline and distance.
    Observations have no key, so they are matched one-to-one on all columns. Partitions shared by both
    versions are skipped, and outlines are compared by a 64-bit hash to avoid shuffling geometries.
    """
    old, new = (
        open_version(spark, out, version) for version in (old_version, new_version)
    )
    distances = old.recipe.config.distances, new.recipe.config.distances
    distance_changed = {
        f"exposure{band}": distances[0][band] != distances[1][band]
        for band in distances[0]
    }

    def diff_product(product: str) -> DataFrame:
        version_dfs = (
            build.read(
                product,
                {
                    part
                    for part, _ in build.folders(product).items()
                    - other.folders(product).items()
                },
            )
            for build, other in ((old, new), (new, old))
        )
        if product in OBSERVATION_TABLES:
            return _diff_observations(*version_dfs)
        keys = PAIR_KEY if product in PAIR_TABLES.values() else ["id_polygon"]
        diff_df = _diff_keyed_rows(
            *version_dfs, keys, ID_AND_HECTARE_COLUMNS[product][1], distance_changed
        )
        return diff_df.withColumnRenamed("pop_polygon", "id_polygon")

    product_diffs = (
        diff_product(product).selectExpr("*", f"'{product}' AS product")
        for product in STORED_PRODUCTS
    )
    return union_all(product_diffs).select(*DIFF_COLUMNS)


def compare_build_versions(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    out: str | None = None,
) -> DataFrame:
    """Build the products if needed, apply both change logs, and return the resulting row-level diff."""
    inputs = Inputs(spark, location)
    old = build_products(
        spark, location, out or new_scratch_path(spark, "build"), config
    )
    new = apply_revisions(
        old.location, inputs.cover_revisions(), inputs.outline_revisions()
    )
    return compare_versions(spark, old.location, old.version, new.version)


def _diff_observations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    signed_df = old_df.selectExpr("*", "-1 AS sign").union(
        new_df.selectExpr("*", "1 AS sign")
    )
    count_deltas = aggregate(signed_df, old_df.columns, "sum(sign) AS gain").filter(
        "gain != 0"
    )
    return count_deltas.selectExpr(
        "explode(array_repeat(IF(gain > 0, 'added', 'removed'), int(abs(gain)))) AS change_type",
        "id_polygon",
        "category",
        "double(rel_area) AS rel_area",
        "double(IF(gain < 0, ha, NULL)) AS old_ha",
        "double(IF(gain > 0, ha, NULL)) AS new_ha",
    )


def _diff_keyed_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    hectares_col: str,
    distance_changed: Mapping[str, bool],
) -> DataFrame:
    types = {name: dtype for name, dtype in sorted(old_df.dtypes) if name not in keys}

    def is_changed_expr(name: str) -> str:
        if name in distance_changed:
            return f"{distance_changed[name]} OR {is_changed_expr('geom')}"
        a, b = f"old.{name}", f"new.{name}"
        exceeds_tolerance = (
            f"abs({a} - {b}) > {double(TOLERANCE)} * greatest(1D, abs({a}), abs({b}))"
        )
        return (
            f"coalesce({exceeds_tolerance}, NOT {a} <=> {b})"
            if types[name] == "double"
            else f"NOT {a} <=> {b}"
        )

    fields = (
        _OUTLINE_HASH_EXPR if name == "geom" else name
        for name in types
        if name not in distance_changed
    )
    struct_expr = f"struct({', '.join(fields)})"
    joined_df = old_df.selectExpr(*keys, f"{struct_expr} AS old").join(
        new_df.selectExpr(*keys, f"{struct_expr} AS new"), list(keys), "full"
    )
    changed_names = ", ".join(
        f"IF({is_changed_expr(name)}, '{name}', NULL)" for name in types
    )
    compared_df = with_computed_once(
        joined_df,
        changed_columns=f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_names}))",
    )
    output_columns = {"ha": hectares_col, "class": "prevalent_exposure"}
    return compared_df.filter("NOT changed_columns <=> ''").selectExpr(
        *keys,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        "changed_columns",
        *(
            f"{side}.{name} AS {side}_{suffix}"
            for suffix, name in output_columns.items()
            if name in types
            for side in ("old", "new")
        ),
    )
