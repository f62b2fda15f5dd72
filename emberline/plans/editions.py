"""Jobs that compare two editions of the map. Per-edition columns are suffixed with the edition year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.batches import limit_arrow_batch_size
from emberline.functions.cover import is_fuel, is_housing
from emberline.functions.sql import aggregate, double, exact_sum, total, union_all
from emberline.operators.exposure import (
    exposure_class_expr,
    sources,
    find_exposure_pairs,
)
from emberline.operators.outlines import with_measures
from emberline.operators.overlap import overlap_join
from emberline.plans.analysis import OUTER_BAND, Analysis
from emberline.plans.districts import home_districts
from emberline.runtime import checkpoint, checkpoint_all, run_concurrently
from emberline.sources.tables import BASE_EDITION, Inputs

EDITIONS = (BASE_EDITION, 2011)
UNCHANGED_SHARE_PERCENT = 0.001
SKETCH_RELATIVE_ERROR = 0.0125

Editions = tuple[int, int]


def edition_cover_totals(
    spark: SparkSession, location: str, editions: Editions = EDITIONS
) -> DataFrame:
    """Compute total hectares and polygon counts per land cover family for both editions."""
    inputs = Inputs(spark, location)
    family_lookup = inputs.cover_codes().withColumnRenamed(
        "cover_code", "id_coberturas"
    )
    cover = (
        _union_edition_covers(inputs, editions)
        .join(family_lookup, "id_coberturas", "left")
        .fillna({"cover_family": "unknown"})
    )
    per_polygon = aggregate(
        cover, ["cover_family", "edition", "id_polygon"], "sum(superf_ha) AS ha"
    )
    return aggregate(
        per_polygon,
        ["cover_family"],
        *(f"{total('ha', f'edition = {year}')} AS ha_{year}" for year in editions),
        *(
            f"count(IF(edition = {year}, id_polygon, NULL)) AS polygons_{year}"
            for year in editions
        ),
    ).selectExpr("*", _ha_ratio_expr(editions))


def edition_cover_change(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    editions: Editions = EDITIONS,
) -> DataFrame:
    """Return the polygons that were added or retired, or whose fuel or housing share changed."""
    earlier_year, later_year = editions
    share_exprs = {
        f"{cover_type}_{year}": exact_sum(
            f"IF(edition = {year}, coalesce(IF({condition}, superf_por, NULL), 0D), NULL)"
        )
        for year in editions
        for cover_type, condition in (
            ("fuel", is_fuel(config)),
            ("housing", is_housing(config)),
        )
    }
    per_polygon = aggregate(
        _union_edition_covers(Inputs(spark, location), editions).filter(
            "id_polygon IS NOT NULL"
        ),
        ["id_polygon"],
        *(f"{expr} AS {name}" for name, expr in share_exprs.items()),
    )
    max_delta = f"greatest(abs(fuel_{later_year} - fuel_{earlier_year}), abs(housing_{later_year} - housing_{earlier_year}))"
    change_type_expr = f"""CASE WHEN fuel_{earlier_year} IS NULL THEN 'added'
                      WHEN fuel_{later_year} IS NULL THEN 'retired'
                      WHEN {max_delta} > {UNCHANGED_SHARE_PERCENT} THEN 'changed' END AS change_type"""
    return per_polygon.selectExpr("id_polygon", change_type_expr, *share_exprs).filter(
        "change_type IS NOT NULL"
    )


def approx_distinct_polygons(
    spark: SparkSession, location: str, editions: Editions = EDITIONS
) -> DataFrame:
    """Estimate distinct polygon counts per cover code, by edition and combined, to help choose fuel codes.

    HyperLogLog++ keeps the shuffle to a few kilobytes per code, with a relative error of about 1%. The
    estimate depends only on the set of ids, so duplicates and row order do not affect it.
    """
    id_exprs = {
        year: f"IF(edition = {year}, id_polygon, NULL)" for year in editions
    } | {"either": "id_polygon"}
    return aggregate(
        _union_edition_covers(Inputs(spark, location), editions).filter(
            "id_coberturas IS NOT NULL"
        ),
        ["id_coberturas"],
        "count(*) AS observation_count",
        *(
            f"approx_count_distinct({expr}, {SKETCH_RELATIVE_ERROR}D) AS polygons_{suffix}"
            for suffix, expr in id_exprs.items()
        ),
    )


def edition_class_transitions(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    editions: Editions = EDITIONS,
) -> DataFrame:
    """Summarize intermix and interface class transitions between editions. ``'none'`` means no housing."""
    earlier_df, later_df = (
        Analysis(spark, location, config, year).classes.selectExpr(
            "id_polygon",
            f"housing_class AS class_{year}",
            f"housing_ha AS housing_ha_{year}",
        )
        for year in editions
    )
    class_cols = [f"class_{year}" for year in editions]
    return aggregate(
        earlier_df.join(later_df, "id_polygon", "full").fillna("none", class_cols),
        class_cols,
        "count(*) AS polygon_count",
        *(f"{total(f'housing_ha_{year}')} AS housing_ha_{year}" for year in editions),
    )


def edition_overlay(
    spark: SparkSession,
    location: str,
    editions: Editions = EDITIONS,
    min_overlap_m2: float = 10.0,
) -> DataFrame:
    """Match polygons across editions by overlapping area, which tracks splits and merges."""
    with limit_arrow_batch_size(spark):
        edition_dfs = (
            with_measures(Analysis(spark, location, edition=year).outlines).selectExpr(
                f"id_polygon AS polygon_{year}", f"area_m2 AS area_{year}", "geom"
            )
            for year in editions
        )
        overlaps = checkpoint(
            overlap_join(*edition_dfs).filter(f"shared_m2 >= {min_overlap_m2}")
        )
    return overlaps.selectExpr(
        *(f"polygon_{year}" for year in editions),
        "shared_m2",
        *(
            f"least(1D, try_divide(shared_m2, area_{year})) AS fraction_of_{year}"
            for year in editions
        ),
    )


def district_exposure_trend(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    editions: Editions = EDITIONS,
) -> DataFrame:
    """Compare exposed housing counts and hectares between editions for each district."""

    def compute_exposed_housing(year: int) -> DataFrame:
        analysis = Analysis(spark, location, config, year)
        exposed_polygons = analysis.exposed.join(analysis.polygons, "id_polygon")
        return checkpoint(
            exposed_polygons.selectExpr(
                f"{year} AS edition", "id_polygon", "exposed_ha", "geom"
            )
        )

    earlier_df, later_df = run_concurrently(
        spark,
        lambda: compute_exposed_housing(editions[0]),
        lambda: compute_exposed_housing(editions[1]),
    )
    later_df = later_df.join(
        earlier_df.selectExpr("id_polygon", "true AS was_exposed"), "id_polygon", "left"
    )
    districts = Inputs(spark, location).districts()
    return aggregate(
        union_all(
            [
                home_districts(union_all([earlier_df, later_df]), districts),
                districts.select("district_id"),
            ]
        ),
        ["district_id"],
        *(f"count_if(edition = {year}) AS exposed_{year}" for year in editions),
        *(
            f"{total('exposed_ha', f'edition = {year}')} AS ha_{year}"
            for year in editions
        ),
        f"count_if(edition = {editions[1]} AND was_exposed IS NULL) AS newly_exposed",
    ).selectExpr("*", _ha_ratio_expr(editions))


def exposure_change_causes(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    editions: Editions = EDITIONS,
) -> DataFrame:
    """Attribute each gain or loss of exposure to a change in the housing, the surrounding fuel, or both.

    Each polygon exposed in only one edition is tested against the fuel sources of the other edition, and
    ``other_sources`` counts those in range. If there are any, ``cause`` is ``'outline'`` when the polygon
    has housing in both editions and ``'housing'`` otherwise. If there are none, ``cause`` is ``'fuel'``
    when it has housing in both editions and ``'both'`` otherwise.
    """

    def load_land(year: int) -> DataFrame:
        columns = (
            "id_polygon",
            "accum_fuel_rel_area",
            "accum_pop_ha AS exposed_ha",
            "housing_rows",
            "geom",
        )
        return Analysis(spark, location, config, year).land.selectExpr(
            f"{year:d} AS edition", *columns
        )

    # Join housing to sources for both editions in a single spatial join, so each outline is tiled only once.
    land = union_all(checkpoint_all(*map(load_land, editions)))
    housing = land.filter("housing_rows > 0").select(
        "edition", "id_polygon", "exposed_ha", "geom"
    )
    fuel_sources = sources(land, config).selectExpr(
        "edition AS fuel_edition", "id_polygon", "geom"
    )
    exposure_stats = aggregate(
        find_exposure_pairs(
            fuel_sources, housing, config.widest_distance
        ).withColumnRenamed("pop_polygon", "id_polygon"),
        ["id_polygon", "edition", "exposed_ha"],
        f"min(IF(fuel_edition = edition, {exposure_class_expr('reach_m', config)}, NULL)) AS prevalent_exposure",
        f"count_if(fuel_edition != edition AND reach_m <= {double(config.distances[OUTER_BAND])}) AS other_sources",
    )
    is_changed = "min(edition) OVER (PARTITION BY id_polygon) = max(edition) OVER (PARTITION BY id_polygon)"
    exposed = exposure_stats.filter("prevalent_exposure IS NOT NULL").selectExpr(
        "*", f"{is_changed} AS is_changed"
    )
    other_edition_housing = housing.selectExpr(
        "id_polygon", f"{sum(editions):d} - edition AS edition", "true AS in_both"
    )
    return (
        exposed.filter(f"is_changed AND {editions[0] != editions[1]}")
        .join(other_edition_housing, ["id_polygon", "edition"], "left")
        .selectExpr(
            "id_polygon",
            f"IF(edition = {editions[0]:d}, 'lost', 'gained') AS change_type",
            "prevalent_exposure",
            "exposed_ha",
            "other_sources",
            "IF(other_sources > 0, IF(in_both, 'outline', 'housing'), IF(in_both, 'fuel', 'both')) AS cause",
        )
    )


def _union_edition_covers(inputs: Inputs, editions: Editions) -> DataFrame:
    return union_all(
        inputs.cover(year).selectExpr(f"{year:d} AS edition", "*") for year in editions
    )


def _ha_ratio_expr(editions: Editions) -> str:
    return f"try_divide(ha_{editions[1]}, ha_{editions[0]}) AS ha_ratio"
