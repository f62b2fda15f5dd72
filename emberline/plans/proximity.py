"""Jobs that compute polygon adjacency and the proximity of housing to fuel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.config import BANDS, DEFAULT_CONFIG, Config
from emberline.functions.sql import aggregate, double
from emberline.operators.coverage import compute_zone_coverage
from emberline.operators.exposure import summarize_exposure
from emberline.operators.frontage import compute_frontage, find_frontage_segments
from emberline.operators.nearest import nearest_join
from emberline.operators.outlines import with_measures
from emberline.operators.screening import screen_exposure
from emberline.operators.spatial_join import intersects_join, proximity_join
from emberline.plans.analysis import OUTER_BAND, Analysis
from emberline.runtime import checkpoint, checkpoint_all

_NOT_SELF_PAIR = "fuel_polygon != pop_polygon"


def polygon_adjacency(spark: SparkSession, location: str) -> DataFrame:
    """Build the map's adjacency graph as pairs of intersecting polygons, flagging pairs whose area codes differ."""
    outlines = Analysis(spark, location).outlines
    join_sides = (
        outlines.selectExpr(
            f"id_polygon AS polygon_{side}", f"area_code AS area_{side}", "geom"
        )
        for side in "ab"
    )
    adjacent_pairs = intersects_join(*join_sides, where="polygon_a < polygon_b")
    return adjacent_pairs.selectExpr(
        "polygon_a", "polygon_b", "area_a != area_b AS crosses_areas"
    )


def nearest_fuel(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find each housing polygon's nearest fuel source and the distance to it, with no limit on the search radius."""
    analysis = Analysis(spark, location, config)
    housing, sources = checkpoint_all(
        analysis.housing.selectExpr("id_polygon AS shape", "geom"),
        analysis.sources.selectExpr("id_polygon AS target", "geom"),
    )
    nearest_sources = housing.join(nearest_join(housing, sources), "shape", "left")
    return nearest_sources.selectExpr(
        "shape AS id_polygon", "distance_m", "target AS fuel_polygon"
    )


def pairs_within_distance(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return source and housing pairs within the exact outer band distance, flagging those in the chord-approximated zone."""
    analysis = Analysis(spark, location, config)
    pairs = proximity_join(
        *_select_sources_and_housing(analysis),
        analysis.outer_metres,
        ["distance_m", "reach_m"],
    )
    return pairs.selectExpr(
        "* EXCEPT (reach_m)", f"reach_m <= {double(analysis.outer_metres)} AS in_zone"
    )


def exposure_screening(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Flag potentially exposed housing in a single pass, with no false negatives and no exact geometry comparisons."""
    role_conditions = {
        "is_source": f"coalesce(accum_fuel_rel_area >= {double(config.interface_min_fuel_area)}, false)",
        "is_housing": "housing_rows > 0",
    }
    land = Analysis(spark, location, config).land.filter(
        " OR ".join(role_conditions.values())
    )
    flag_exprs = (
        f"{condition} AS {name}" for name, condition in role_conditions.items()
    )
    return screen_exposure(
        land.selectExpr("id_polygon", "accum_pop_ha", *flag_exprs, "geom"),
        config.widest_distance,
    )


def exposed_area_clipped(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the fraction of each exposed housing polygon that is covered by the zones of each band."""
    analysis = Analysis(spark, location, config)
    pairs = checkpoint(analysis.pairs)
    outlines = analysis.polygons.select("id_polygon", "geom")
    exposed = summarize_exposure(pairs)
    non_self_exposed = outlines.join(
        exposed.filter("NOT selfexposed"), "id_polygon", "left_semi"
    )
    source_outlines = outlines.join(
        pairs.selectExpr("fuel_polygon AS id_polygon").distinct(), "id_polygon"
    )
    coverage = compute_zone_coverage(
        non_self_exposed, source_outlines, config.distances
    )
    coverage_exprs = (
        f"CASE WHEN selfexposed THEN 1D WHEN exposure{band}_cardinality = 0 THEN 0D ELSE covered{band} END"
        f" AS covered{band}"
        for band in BANDS
    )
    clipped = exposed.join(coverage, "id_polygon", "left").selectExpr(
        "id_polygon", "exposed_ha", *coverage_exprs
    )
    return clipped.selectExpr("*", f"exposed_ha * covered{OUTER_BAND} AS clipped_ha")


def fuel_frontage(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the boundary length that each housing polygon shares with fuel sources, for firebreak planning."""
    sources, housing, touching_counts = _count_touching_sources(
        Analysis(spark, location, config)
    )
    frontage_lengths = compute_frontage(
        housing.join(touching_counts, "pop_polygon", "left_semi"),
        sources,
        _NOT_SELF_PAIR,
    )
    return (
        with_measures(housing)
        .join(touching_counts, "pop_polygon", "left")
        .join(frontage_lengths, "pop_polygon", "left")
        .selectExpr(
            "pop_polygon AS id_polygon",
            "coalesce(touching, 0L) AS touching_sources",
            "perimeter_m",
            "IF(touching IS NULL, 0D, least(perimeter_m, coalesce(frontage_m, 0D))) AS frontage_m",
        )
    )


def firebreak_lines(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the housing boundary segments shared with fuel sources, as lines for mapping and cost estimation."""
    sources, housing, touching_counts = _count_touching_sources(
        Analysis(spark, location, config)
    )
    segments = find_frontage_segments(
        housing.join(touching_counts, "pop_polygon", "left_semi"),
        sources,
        _NOT_SELF_PAIR,
    )
    return segments.withColumnRenamed("pop_polygon", "id_polygon")


def _count_touching_sources(
    analysis: Analysis,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return sources, housing, and non-zero ``touching`` source counts per housing polygon, excluding self-pairs."""
    sources, housing = checkpoint_all(*_select_sources_and_housing(analysis))
    adjacent_pairs = intersects_join(housing, sources, where=_NOT_SELF_PAIR)
    return (
        sources,
        housing,
        checkpoint(aggregate(adjacent_pairs, ["pop_polygon"], "count(*) AS touching")),
    )


def _select_sources_and_housing(analysis: Analysis) -> tuple[DataFrame, DataFrame]:
    return (
        analysis.sources.selectExpr("id_polygon AS fuel_polygon", "geom"),
        analysis.housing.selectExpr("id_polygon AS pop_polygon", "geom"),
    )
