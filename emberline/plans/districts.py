"""District-level jobs. District boundaries can cut across land polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.config import BANDS, DEFAULT_CONFIG, Config
from emberline.functions.outlines import box_centre
from emberline.functions.sql import (
    aggregate,
    columns_except,
    stack,
    total,
    union_all,
    append_null_row,
)
from emberline.operators.coverage import compute_zone_coverage
from emberline.operators.outlines import filter_valid_outlines, with_measures
from emberline.operators.overlap import overlap_join
from emberline.operators.spatial_join import intersects_join, point_join
from emberline.plans.analysis import Analysis


def home_districts(polygons: DataFrame, districts: DataFrame) -> DataFrame:
    """Replace ``geom`` with the ``district_id`` containing its bounding box centre, dropping unmatched rows.

    If the centre lies on a boundary or in overlapping districts, the smallest district id is used.
    """
    passthrough_cols = columns_except(polygons, "geom")
    centre = box_centre("geom")
    centres = polygons.selectExpr(
        *passthrough_cols, f"inline(array(struct({centre.x} AS x, {centre.y} AS y)))"
    )
    return aggregate(
        point_join(centres, _select_district_outlines(districts)),
        passthrough_cols,
        "min(district_id) AS district_id",
    )


def spatial_intersects_join(spark: SparkSession, location: str) -> DataFrame:
    """Return every intersecting district and polygon pair, for splitting the map into district extracts."""
    analysis = Analysis(spark, location)
    districts = filter_valid_outlines(analysis.inputs.districts().drop("province"))
    pairs = intersects_join(analysis.outlines.select("id_polygon", "geom"), districts)
    return pairs.select("district_id", "id_polygon", "district_name")


def district_exposure_report(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up housing, intermix and interface metrics by district and province, with unassigned and total rows."""
    analysis = Analysis(spark, location, config)
    districts = analysis.inputs.districts()
    polygon_districts = home_districts(
        analysis.housing.select("id_polygon", "geom"), districts
    )
    metrics = {
        "housing_polygons": "count(id_polygon)",
        "housing_ha": total("housing_ha"),
    }
    for housing_class in ("intermix", "interface"):
        class_filter = f"housing_class IN ('{housing_class}', 'both')"
        metrics |= {
            f"{housing_class}_count": f"count_if({class_filter})",
            f"{housing_class}_ha": total("housing_ha", class_filter),
        }
    input_dfs = [
        analysis.classes.join(polygon_districts, "id_polygon", "left"),
        districts.select("district_id", "province"),
    ]
    by_district = aggregate(
        append_null_row(union_all(input_dfs)),
        ["district_id"],
        "max(province) AS province",
        *(f"{expr} AS {name}" for name, expr in metrics.items()),
    )
    levels_expr = "IF(district_id IS NULL, array('unassigned', 'total'), array('district', 'province', 'total'))"
    rollup_rows = by_district.selectExpr(
        "*", f"explode({levels_expr}) AS level"
    ).selectExpr(
        "level",
        "IF(level IN ('district', 'province'), province, NULL) AS province",
        "IF(level = 'district', district_id, NULL) AS district_id",
        *metrics,
    )
    return aggregate(
        rollup_rows,
        ["level", "province", "district_id"],
        *(f"sum({name}) AS {name}" for name in metrics),
    )


def district_cover_apportion(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Apportion fuel and housing hectares to districts, weighted by the fraction of each polygon's area in them."""
    analysis = Analysis(spark, location, config)
    district_outlines = _select_district_outlines(analysis.inputs.districts())
    polygons = with_measures(analysis.outlines.join(analysis.totals, "id_polygon"))
    overlaps = overlap_join(
        polygons.select(
            "id_polygon", "area_m2", "accum_fuel_ha", "accum_pop_ha", "geom"
        ),
        district_outlines,
    )
    district_areas = with_measures(district_outlines).selectExpr(
        "district_id", "area_m2 / 1e4 AS district_ha"
    )
    return aggregate(
        union_all(
            [
                overlaps.selectExpr("*", "try_divide(shared_m2, area_m2) AS weight"),
                district_areas,
            ]
        ),
        ["district_id"],
        "max(district_ha) AS district_ha",
        f"{total('weight * accum_fuel_ha')} AS fuel_ha",
        f"{total('weight * accum_pop_ha')} AS housing_ha",
    )


def zone_area_by_district(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the area of each district covered by fuel source zones per band, counting overlaps once."""
    analysis = Analysis(spark, location, config)
    district_outlines = _select_district_outlines(analysis.inputs.districts())
    coverage = compute_zone_coverage(
        district_outlines, analysis.sources, config.distances
    )
    unpivot_expr = stack(
        "band, district_ha, zone_ha",
        [(band, "area_m2 / 1e4", f"covered{band} * area_m2 / 1e4") for band in BANDS],
    )
    return coverage.selectExpr("district_id", unpivot_expr)


def _select_district_outlines(districts: DataFrame) -> DataFrame:
    return filter_valid_outlines(districts.select("district_id", "geom"))
