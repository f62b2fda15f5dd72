"""Reports on housing exposure, the fuel types that cause it, and fuel treatment priorities."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.cover import is_intermix
from emberline.functions.sql import aggregate, exact_sum, total, union_all
from emberline.operators.exposure import find_exposure_pairs
from emberline.operators.ranking import (
    round_for_ranking,
    greedy_max_coverage,
    with_rank,
)
from emberline.plans.analysis import OUTER_BAND, Analysis
from emberline.runtime import checkpoint, create_small_dataframe


def housing_classes(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Classify every housing polygon as intermix, interface, both or neither."""
    return Analysis(spark, location, config).classes.drop("area_code")


def housing_type_exposure(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Break down each housing type by exposure class, using class 0 for unexposed housing."""
    analysis = Analysis(spark, location, config)
    classified = (
        _aggregate_by_category(analysis.residential)
        .join(analysis.housing, "id_polygon", "left_semi")
        .join(analysis.exposed, "id_polygon", "left")
        .selectExpr(
            "category",
            "coalesce(prevalent_exposure, 0) AS exposure_class",
            "observations",
            "ha",
        )
    )
    report = aggregate(
        classified,
        ["category", "exposure_class"],
        "sum(observations) AS observation_count",
        "count(*) AS polygon_count",
        f"{total('ha')} AS housing_ha",
    )
    category_names = analysis.inputs.attribute_codes().withColumnRenamed(
        "attribute_code", "category"
    )
    return report.join(category_names, "category", "left").selectExpr(
        "category",
        "exposure_class",
        "attribute_name",
        "observation_count",
        "polygon_count",
        "housing_ha",
        "try_divide(housing_ha, sum(housing_ha) OVER (PARTITION BY category)) AS share_of_category",
    )


def intermix_type_matrix(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Cross-tabulate housing types and fuel types in intermix polygons, without double-counting area within a cell.

    Observations are pre-aggregated by category, so each polygon has at most one row per configured code in the join.
    """
    analysis = Analysis(spark, location, config)
    fuel_share = exact_sum("rel_area", "sum({}) OVER (PARTITION BY id_polygon)")
    fuel = _aggregate_by_category(analysis.fuel).selectExpr(
        "*", f"{fuel_share} AS fuel_share"
    )
    housing, fuel = (
        df.selectExpr(
            "id_polygon",
            f"category AS {prefix}_type",
            f"observations AS {prefix}_rows",
            f"ha AS {prefix}_ha",
        )
        for prefix, df in (
            ("pop", _aggregate_by_category(analysis.residential)),
            ("fuel", fuel.filter(is_intermix("true", "fuel_share", config))),
        )
    )
    return aggregate(
        housing.join(fuel, "id_polygon"),
        ["pop_type", "fuel_type"],
        "count(*) AS polygon_count",
        "sum(pop_rows * fuel_rows) AS pair_count",
        "sum(pop_ha) AS pop_ha",
        "sum(fuel_ha) AS fuel_ha",
    )


def exposure_by_fuel_type(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate each housing polygon's outer-band exposure by fuel type and flag the dominant type."""
    analysis = Analysis(spark, location, config)
    # The collected list is bounded: it has at most one entry per fuel code.
    fuel_types = aggregate(
        _aggregate_by_category(analysis.fuel),
        ["id_polygon"],
        "sort_array(collect_list(struct(category, ha))) AS kinds",
    )
    pairs = find_exposure_pairs(
        analysis.sources.select("id_polygon", "geom").join(fuel_types, "id_polygon"),
        analysis.housing.select("id_polygon", "geom"),
        analysis.outer_metres,
    )
    by_fuel_type = aggregate(
        pairs.selectExpr(
            "pop_polygon AS id_polygon", "inline(kinds) AS (fuel_type, ha)"
        ),
        ["id_polygon", "fuel_type"],
        "count(*) AS source_count",
        f"{total('ha')} AS fuel_ha",
    )
    window_spec = f"PARTITION BY id_polygon ORDER BY {round_for_ranking('fuel_ha')} DESC, fuel_type"
    return by_fuel_type.selectExpr(
        "*", f"row_number() OVER ({window_spec}) = 1 AS is_dominant"
    )


def fuel_threat_ranking(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank fuel sources by the housing they expose in the outer band, and report the housing only they expose."""
    pairs = checkpoint(
        Analysis(spark, location, config).pairs.filter(f"band IN (1, {OUTER_BAND})")
    )
    is_outer = f"band = {OUTER_BAND}"
    single_source_housing = aggregate(
        pairs.filter(is_outer),
        ["pop_polygon", "accum_pop_ha"],
        "min(fuel_polygon) AS fuel_polygon",
        "count(*) = 1 AS is_sole",
    ).filter("is_sole")
    threats = aggregate(
        union_all([pairs, single_source_housing]),
        ["fuel_polygon"],
        f"count_if({is_outer}) AS housing_polygons",
        f"{total('accum_pop_ha', is_outer)} AS housing_ha",
        "count(is_sole) AS sole_polygons",
        f"{total('accum_pop_ha', 'is_sole')} AS sole_ha",
        "count_if(band = 1) AS close_polygons",
    )
    return with_rank(
        threats.filter("housing_polygons > 0"),
        round_for_ranking("housing_ha"),
        "fuel_polygon",
        "threat_rank",
    )


def most_exposed_per_area(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most exposed housing polygons per area. Spark limits each partition before the shuffle."""
    analysis = Analysis(spark, location, config)
    window_spec = f"""PARTITION BY area_code ORDER BY prevalent_exposure, {round_for_ranking("exposure3_fuel_ha")} DESC,
                {round_for_ranking("exposed_ha")} DESC NULLS LAST, id_polygon"""
    ranked = analysis.exposed.join(analysis.polygons, "id_polygon").selectExpr(
        "area_code",
        f"row_number() OVER ({window_spec}) AS place",
        "id_polygon",
        "prevalent_exposure",
        "exposure3_fuel_ha",
        "exposed_ha",
    )
    return ranked.filter(f"place <= {top_n:d}")


def treatment_plan(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    budget: int = 20,
) -> DataFrame:
    """Greedily select the fuel sources whose treatment benefits the most housing, without double-counting housing."""
    pairs = Analysis(spark, location, config).pairs.filter(f"band = {OUTER_BAND}")
    coverage = pairs.selectExpr(
        "fuel_polygon AS choice",
        "pop_polygon AS item",
        "greatest(0D, accum_pop_ha) AS weight",
    )
    picks = greedy_max_coverage(coverage, budget)
    running_totals = accumulate(pick.gain for pick in picks)
    return create_small_dataframe(
        spark,
        [
            (rank, *pick, total_ha)
            for rank, (pick, total_ha) in enumerate(
                zip(picks, running_totals, strict=True), 1
            )
        ],
        f"""pick_no int, fuel_polygon {dict(coverage.dtypes)["choice"]}, gained_polygons bigint,
            gained_ha double, cumulative_ha double""",
    )


def _aggregate_by_category(observations: DataFrame) -> DataFrame:
    return aggregate(
        observations.filter("id_polygon IS NOT NULL"),
        ["id_polygon", "category"],
        "count(*) AS observations",
        f"{exact_sum('rel_area')} AS rel_area",
        "double(sum(ha)) AS ha",
    )
