"""Data products of the analysis, each computed directly from the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.config import BANDS, DEFAULT_CONFIG, Config
from emberline.functions.outlines import bounding_box
from emberline.functions.zones import zone
from emberline.operators import exposure, observations
from emberline.operators import intermix as mixing
from emberline.operators.outlines import with_measures
from emberline.plans.analysis import Analysis
from emberline.runtime import checkpoint


def fuel_observations(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the cover observations classified as wildland fuel."""
    return Analysis(spark, location, config).fuel


def residential_observations(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the cover observations classified as housing."""
    return Analysis(spark, location, config).residential


def polygon_totals(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return fuel and housing totals for every polygon that has either, including polygons without an outline."""
    return Analysis(spark, location, config).totals


def fuel_with_totals(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each fuel observation with its polygon's fuel totals, to show which stands contribute the most fuel."""
    return observations.with_polygon_totals(
        Analysis(spark, location, config).fuel, "fuel"
    )


def intermix(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return all housing and fuel observation pairs within each polygon that meets the intermix fuel threshold."""
    analysis = Analysis(spark, location, config)
    totals = checkpoint(
        analysis.totals.filter("is_intermix").withColumnRenamed(
            "housing_rows", "pop_rows"
        )
    )
    return mixing.intermix(analysis.residential, analysis.fuel, config, totals)


def intermix_polygons(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the polygons where housing is intermixed with fuel, with their outlines."""
    analysis = Analysis(spark, location, config)
    return mixing.intermix_polygons(
        analysis.residential, analysis.fuel, analysis.polygons, config
    )


def fuel_polygons(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the outline, three exposure zones and fuel totals of every polygon that contains fuel."""
    analysis = Analysis(spark, location, config)
    return exposure.build_fuel_polygons(analysis.fuel, analysis.polygons, config)


def residential_polygons(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the outline and housing totals of every polygon that contains housing."""
    return Analysis(spark, location, config).housing


def exposure_pairs(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Pair each fuel source with the housing polygons that intersect its zone, for each band."""
    return Analysis(spark, location, config).pairs


def band_stats(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return source counts and fuel statistics, with one row per band and exposed housing polygon."""
    return exposure.compute_band_stats(Analysis(spark, location, config).pairs)


def band_summary(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot the statistics of the three bands into one row per exposed housing polygon."""
    stats = checkpoint(band_stats(spark, location, config))
    return exposure.combine_bands(*(stats.filter(f"band = {band}") for band in BANDS))


def self_exposure(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Flag exposed housing polygons that are themselves fuel sources, where owners can act on their own land."""
    return Analysis(spark, location, config).exposed.select("id_polygon", "selfexposed")


def interface(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each exposed housing polygon's per-band source statistics, exposure class, self-exposure and compactness."""
    return Analysis(spark, location, config).interface


def interface_polygons(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the exposed housing polygons from ``interface`` with their outlines."""
    return Analysis(spark, location, config).interface_polygons


def polygon_measures(spark: SparkSession, location: str) -> DataFrame:
    """Compute the area, perimeter and compactness of every valid outline on the ellipsoid."""
    measures = with_measures(Analysis(spark, location).outlines)
    return measures.select(
        "id_polygon", "area_m2", "perimeter_m", "isoperimetric_quotient"
    )


def buffer_zones(
    spark: SparkSession, location: str, distances_m: Sequence[int] = (10, 30, 100)
) -> DataFrame:
    """Buffer every valid outline by each distance, and return the zones with their bounding box dimensions."""
    distance_expr = f"explode(array({', '.join(f'{distance_m:d}' for distance_m in distances_m)})) AS distance_m"
    outlines = Analysis(spark, location).outlines.selectExpr(
        "id_polygon", distance_expr, "geom"
    )
    bbox = bounding_box("zone")
    return outlines.withColumn("zone", zone("geom", "distance_m")).selectExpr(
        "* EXCEPT (geom)",
        f"{bbox['xmax']} - {bbox['xmin']} AS width_deg",
        f"{bbox['ymax']} - {bbox['ymin']} AS height_deg",
    )
