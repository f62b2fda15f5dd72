"""Exposure statistics jobs: quantiles, hotspot detection and stratified sampling for field validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.outlines import box_centre
from emberline.functions.sql import aggregate, double, stack, total
from emberline.plans.analysis import Analysis
from emberline.runtime import checkpoint

MEASURES = ("exposed_ha", "exposure3_fuel_ha", "isoperimetric_quotient")
# Critical z-score for a one-tailed test at the 2.5% significance level.
HOTSPOT_Z_THRESHOLD = 1.96


def approx_exposure_quantiles(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate percentiles of exposed hectares, nearby fuel and compactness per exposure class, for map legends.

    Mergeable sketches keep the rank error within 0.01% and avoid sorting each class.
    """
    values = Analysis(spark, location, config).interface.unpivot(
        "prevalent_exposure", MEASURES, "measure", "value"
    )
    quantiles = aggregate(
        values,
        ["prevalent_exposure", "measure"],
        "count(value) AS value_count",
        f"approx_percentile(value, array({', '.join(double(pct / 100) for pct in percentiles)})) AS estimates",
    )
    stack_rows = [
        (f"{pct:d}", "value_count", f"estimates[{i}]")
        for i, pct in enumerate(percentiles)
    ]
    return quantiles.filter("value_count > 0").selectExpr(
        "prevalent_exposure", "measure", stack("pct, value_count, estimate", stack_rows)
    )


def exposure_hotspots(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Compute the Getis-Ord Gi* score of exposed hectares over the 3x3 neighbourhood of each non-empty grid cell."""
    analysis = Analysis(spark, location, config)
    centre = box_centre("geom")._asdict()
    cell_exprs = (
        f"int(floor({cells_per_degree:d} * ({coord}))) AS cell_{axis}"
        for axis, coord in centre.items()
    )
    gridded = analysis.outlines.selectExpr("id_polygon", *cell_exprs).join(
        analysis.exposed, "id_polygon", "left"
    )
    cells = checkpoint(
        aggregate(gridded, ["cell_x", "cell_y"], f"{total('exposed_ha')} AS exposed_ha")
    )
    stddev_expr = "IF(min(exposed_ha) < max(exposed_ha), stddev_pop(exposed_ha), 0)"
    n, mean, stddev = map(
        double,
        cells.selectExpr(
            "count(*)", "coalesce(avg(exposed_ha), 0)", stddev_expr
        ).first(),
    )

    neighbours = [
        (f"cell_x + {dx}", f"cell_y + {dy}", dx == dy == 0)
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    ]
    neighbourhoods = aggregate(
        cells.selectExpr(
            stack("cell_x, cell_y, is_own", neighbours), "exposed_ha AS ha"
        ),
        ["cell_x", "cell_y"],
        "max(IF(is_own, ha, NULL)) AS exposed_ha",
        "int(count(*)) AS window_cells",
        "sum(ha) AS window_ha",
    ).filter("exposed_ha IS NOT NULL")
    std_error = (
        f"{stddev} * sqrt(try_divide(({n} - window_cells) * window_cells, {n} - 1))"
    )
    z_score = f"try_divide(window_ha - {mean} * window_cells, {std_error})"
    return neighbourhoods.selectExpr(
        "* EXCEPT (window_ha)",
        f"{z_score} AS gi_star",
        f"coalesce({z_score} > {HOTSPOT_Z_THRESHOLD}, false) AS is_hotspot",
    )


def field_check_sample(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    per_stratum: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw a random sample of housing polygons for field validation, stratified by area and class, with weights.

    Polygons are ranked by a seeded hash of their id, so the sample is independent of input
    row order. Spark applies the limit within each partition before the shuffle.
    """
    strata_columns = ["area_code", "housing_class"]
    population = checkpoint(
        Analysis(spark, location, config).classes.select(*strata_columns, "id_polygon")
    )
    window_spec = f"PARTITION BY {', '.join(strata_columns)} ORDER BY xxhash64({seed:d}, id_polygon), id_polygon"
    ranked = population.selectExpr(
        *strata_columns, f"row_number() OVER ({window_spec}) AS draw_no", "id_polygon"
    )
    stratum_sizes = aggregate(population, strata_columns, "count(*) AS stratum_size")
    join_condition = expr(
        " AND ".join(f"drawn.{name} <=> sizes.{name}" for name in strata_columns)
    )
    return (
        ranked.filter(f"draw_no <= {per_stratum:d}")
        .alias("drawn")
        .join(stratum_sizes.alias("sizes"), join_condition)
        .selectExpr(
            "drawn.*",
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum:d}) AS weight",
        )
    )
