"""Jobs on connected components of adjacent polygons: settlements, and fuel patches through which fire could spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.sql import aggregate, double, total, union_all
from emberline.operators.exposure import exposure_class_expr, find_exposure_pairs
from emberline.operators.graph import (
    connected_components,
    compute_shortest_paths,
    build_adjacency_edges,
)
from emberline.operators.ranking import round_for_ranking
from emberline.operators.skew import salted_join
from emberline.plans.analysis import Analysis
from emberline.runtime import checkpoint, checkpoint_all


def fuel_patches(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each source with the id and size of its patch, a connected component labelled by its minimum polygon id."""
    return _build_patches(checkpoint(Analysis(spark, location, config).sources)).drop(
        "accum_fuel_ha"
    )


def connected_fuel_exposure(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each housing polygon's exposure to entire fuel patches that have a source within the outer band."""
    analysis = Analysis(spark, location, config)
    sources = checkpoint(analysis.sources)
    exposure_pairs = find_exposure_pairs(
        checkpoint(_build_patches(sources)).join(
            sources.select("id_polygon", "geom"), "id_polygon"
        ),
        analysis.housing.select("id_polygon", "geom"),
        analysis.outer_metres,
    )
    exposure_by_patch = aggregate(
        exposure_pairs.withColumnRenamed("pop_polygon", "id_polygon"),
        ["id_polygon", "patch_id", "patch_polygons", "patch_fuel_ha"],
        "sum(accum_fuel_ha) AS near_fuel_ha",
    )
    return aggregate(
        exposure_by_patch,
        ["id_polygon"],
        "count(*) AS patch_count",
        "sum(patch_polygons) AS connected_polygons",
        "sum(patch_fuel_ha) AS connected_fuel_ha",
        f"min(struct(-{round_for_ranking('patch_fuel_ha')}, patch_id)).patch_id AS largest_patch",
        f"{total('near_fuel_ha')} AS direct_fuel_ha",
    )


def settlement_exposure(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Group adjacent housing polygons into settlements and aggregate exposure per settlement."""
    analysis = Analysis(spark, location, config)
    housing = checkpoint(
        _with_component_ids(
            checkpoint(analysis.housing.drop("accum_pop_rel_area")), "settlement_id"
        )
    )
    exposure_pairs = checkpoint(
        find_exposure_pairs(
            analysis.sources.drop("accum_fuel_rel_area"),
            housing,
            config.widest_distance,
        )
    )
    exposed_housing = aggregate(
        exposure_pairs,
        ["settlement_id", "pop_polygon", "accum_pop_ha"],
        "min(reach_m) AS reach_m",
    )
    outer_band_pairs = exposure_pairs.filter(
        f"reach_m <= {double(analysis.outer_metres)}"
    )
    nearby_sources = outer_band_pairs.select(
        "settlement_id", "fuel_polygon", "accum_fuel_ha"
    ).distinct()
    return aggregate(
        union_all([housing, exposed_housing, nearby_sources]),
        ["settlement_id"],
        "count(id_polygon) AS polygon_count",
        f"{total('accum_pop_ha', 'id_polygon IS NOT NULL')} AS housing_ha",
        "count(pop_polygon) AS exposed_polygons",
        f"{total('accum_pop_ha', 'pop_polygon IS NOT NULL')} AS exposed_ha",
        "count(fuel_polygon) AS source_count",
        f"{total('accum_fuel_ha')} AS fuel_ha",
        f"{exposure_class_expr('min(reach_m)', config)} AS worst_exposure",
    )


def fuel_steps_to_housing(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the minimum hop count through adjacent sources from each source to one with housing in its first band."""
    analysis = Analysis(spark, location, config)
    sources = checkpoint(analysis.sources.select("id_polygon", "geom"))
    exposure_pairs = find_exposure_pairs(
        sources,
        analysis.housing.select("id_polygon", "geom"),
        config.exposure_distance1,
    )
    edges, seed_nodes = checkpoint_all(
        build_adjacency_edges(sources),
        exposure_pairs.selectExpr("fuel_polygon AS node"),
    )
    shortest_paths = compute_shortest_paths(edges, seed_nodes).toDF(
        "id_polygon", "step_count", "front_polygon"
    )
    return sources.select("id_polygon").join(shortest_paths, "id_polygon", "left")


def _with_component_ids(shapes: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the minimum polygon id in each shape's connected component."""
    components = connected_components(
        checkpoint(build_adjacency_edges(shapes))
    ).withColumnRenamed("node", "id_polygon")
    labelled_shapes = shapes.join(components, "id_polygon", "left")
    return labelled_shapes.selectExpr(
        "* EXCEPT (component)", f"coalesce(component, id_polygon) AS {output_col}"
    )


def _build_patches(sources: DataFrame) -> DataFrame:
    members = checkpoint(
        _with_component_ids(sources, "patch_id").select(
            "id_polygon", "patch_id", "accum_fuel_ha"
        )
    )
    patch_sizes = aggregate(
        members,
        ["patch_id"],
        "count(*) AS patch_polygons",
        f"{total('accum_fuel_ha')} AS patch_fuel_ha",
    )
    members_with_sizes = salted_join(
        members, patch_sizes, "patch_id", counted_in="patch_polygons"
    )
    return members_with_sizes.select(
        "id_polygon", "patch_id", "patch_polygons", "patch_fuel_ha", "accum_fuel_ha"
    )
