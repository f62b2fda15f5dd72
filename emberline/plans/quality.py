"""Data quality jobs that detect problems in the input tables before they affect a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.cover import is_fuel, is_housing, is_housing_code, is_intermix
from emberline.functions.sql import aggregate, exact_sum, union_all
from emberline.operators import keys
from emberline.operators.outlines import with_measures
from emberline.operators.overlap import overlap_join
from emberline.operators.revisions import validate_outline_revisions
from emberline.plans.analysis import Analysis
from emberline.sources.tables import Inputs

TABLE_KEYS = {
    "land_polygons": "id_polygon",
    "land_polygons_2011": "id_polygon",
    "cover_revisions": "revision_id",
    "outline_revisions": "revision_id",
}
COMPLETE_SHARE_PERCENT = (99.5, 100.5)


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Report duplicate keys in each keyed table, distinguishing exact duplicates from conflicting rows."""
    inputs = Inputs(spark, location)
    return union_all(
        keys.profile_duplicate_keys(inputs.table(name), key).selectExpr(
            f"'{name}' AS table_name",
            f"{key} AS key_value",
            "row_count",
            "distinct_rows",
        )
        for name, key in TABLE_KEYS.items()
    )


def cover_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check each polygon id for a missing outline, duplicates, unknown codes, invalid numbers and incomplete shares."""
    inputs = Inputs(spark, location)
    cover = inputs.cover()
    known_codes = inputs.cover_codes().selectExpr(
        "cover_code AS id_coberturas", "true AS is_listed"
    )
    distinct_rows = aggregate(cover, cover.columns, "count(*) AS copies").join(
        known_codes, "id_coberturas", "left"
    )
    polygon_ids = inputs.delivered_polygons().selectExpr(
        "id_polygon", "true AS is_mapped", "0L AS copies"
    )
    min_share, max_share = COMPLETE_SHARE_PERCENT
    return aggregate(
        union_all([distinct_rows, polygon_ids]),
        ["id_polygon"],
        "count(is_mapped) > 0 AS has_polygon_row",
        "sum(copies) AS observation_count",
        "sum(greatest(0, copies - 1)) AS repeated_rows",
        "sum(IF(is_listed, 0, copies)) AS unknown_codes",
        "sum(IF(superf_por >= 0 AND superf_por <= 100 AND superf_ha >= 0, 0, copies)) AS bad_numbers",
        "sum(superf_por * copies) AS share_total",
    ).selectExpr(
        "*",
        f"coalesce(share_total BETWEEN {min_share} AND {max_share}, false) AS shares_complete",
    )


def area_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare the hectares declared in each polygon's observations with the area computed from its outline."""
    analysis = Analysis(spark, location)
    declared_areas = aggregate(
        analysis.cover,
        ["id_polygon"],
        "sum(superf_ha) AS declared_ha",
        "count_if(superf_ha IS NULL) AS unmeasured",
    )
    outline_areas = with_measures(analysis.outlines).selectExpr(
        "id_polygon", "area_m2 / 1e4 AS outline_ha"
    )
    return outline_areas.join(declared_areas, "id_polygon", "left").selectExpr(
        "* EXCEPT (unmeasured)",
        "coalesce(unmeasured, 0L) AS unmeasured_rows",
        "try_divide(declared_ha, outline_ha) AS declared_ratio",
    )


def multi_code_housing(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find housing that the single-code rule misses because its attribute has multiple codes or unusual whitespace."""
    item_is_housing = is_housing_code(r"btrim(item, ' \t\n')", config)
    is_missed = f"NOT {is_housing(config)} AND exists(split(atributos, ','), item -> {item_is_housing})"
    per_polygon = aggregate(
        Inputs(spark, location)
        .cover()
        .filter("id_polygon IS NOT NULL")
        .selectExpr("*", f"{is_missed} AS is_missed"),
        ["id_polygon"],
        "count_if(is_missed) AS missed_rows",
        "sum(IF(is_missed, superf_ha, NULL)) AS missed_ha",
        f"count_if({is_housing(config)}) AS housing_rows",
        f"{exact_sum(f'IF({is_fuel(config)}, superf_por, NULL)')} AS fuel_share",
    )
    return per_polygon.filter("missed_rows > 0").selectExpr(
        "* EXCEPT (fuel_share)",
        f"{is_intermix('housing_rows = 0', 'fuel_share', config)} AS would_join_intermix",
    )


def outline_overlaps(
    spark: SparkSession, location: str, min_overlap_m2: float = 1.0
) -> DataFrame:
    """Find pairs of overlapping polygons, whose shared area would be double-counted."""
    outlines = Analysis(spark, location).outlines
    join_sides = (
        outlines.selectExpr(f"id_polygon AS {name}", "geom")
        for name in ("polygon_a", "polygon_b")
    )
    overlaps = overlap_join(
        *join_sides, where="polygon_a < polygon_b"
    ).withColumnRenamed("shared_m2", "overlap_m2")
    return overlaps.filter(f"overlap_m2 >= {min_overlap_m2}")


def self_crossing_outlines(spark: SparkSession, location: str) -> DataFrame:
    """Count the self-intersections (pairs of crossing edges) in each otherwise valid outline revision."""
    validated = validate_outline_revisions(Inputs(spark, location).outline_revisions())
    return validated.filter("edge_count IS NOT NULL").selectExpr(
        "revision_id",
        "id_polygon",
        "edge_count",
        "crossing_count",
        "crossing_count > 0 AS is_self_crossing",
    )
