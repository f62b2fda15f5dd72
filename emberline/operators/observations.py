"""Fuel and housing observations, and their totals per polygon."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.cover import is_fuel, is_housing, is_intermix
from emberline.functions.sql import aggregate, exact_sum, union_all
from emberline.operators.skew import salted_join

TOTAL_COLUMNS = (
    "accum_pop_rel_area",
    "accum_pop_ha",
    "accum_fuel_rel_area",
    "accum_fuel_ha",
)


def fuel(cover: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Return the cover rows with a fuel code, as ``id_polygon``, ``category``, ``rel_area`` and ``ha``."""
    return _select_observations(cover.filter(is_fuel(config)), "id_coberturas")


def residential(cover: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Return the cover rows whose attribute text is a single housing code, with the same schema as ``fuel``."""
    return _select_observations(cover.filter(is_housing(config)), "trim(atributos)")


def polygon_totals(observations: DataFrame, kind: str) -> DataFrame:
    """Compute ``accum_<kind>_rel_area`` and ``accum_<kind>_ha`` per polygon. A sum is null if all its inputs are null."""
    return aggregate(
        observations.filter("id_polygon IS NOT NULL"),
        ["id_polygon"],
        *_total_exprs(kind, "rel_area", "ha"),
    )


def with_polygon_totals(observations: DataFrame, kind: str) -> DataFrame:
    """Add the polygon totals to every observation. The totals are null where ``id_polygon`` is null.

    A window would send all rows of a polygon through one task, so totals are joined back instead.
    """
    matched = salted_join(
        observations, polygon_totals(observations, kind), "id_polygon"
    )
    return union_all([matched, observations.filter("id_polygon IS NULL")])


def cover_totals(cover: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Compute row counts, all four totals and ``is_intermix`` for each polygon with fuel or housing.

    This is a single aggregation, so ``cover`` may be a streaming DataFrame.
    """
    housing_filter = is_housing(config)
    fuel_filter = is_fuel(config)
    totals = aggregate(
        cover.filter(f"id_polygon IS NOT NULL AND ({housing_filter} OR {fuel_filter})"),
        ["id_polygon"],
        f"count_if({housing_filter}) AS housing_rows",
        f"count_if({fuel_filter}) AS fuel_rows",
        *_total_exprs(
            "pop",
            f"IF({housing_filter}, superf_por, NULL)",
            f"IF({housing_filter}, superf_ha, NULL)",
        ),
        *_total_exprs(
            "fuel",
            f"IF({fuel_filter}, superf_por, NULL)",
            f"IF({fuel_filter}, superf_ha, NULL)",
        ),
    )
    return totals.selectExpr(
        "*",
        f"{is_intermix('housing_rows > 0', 'accum_fuel_rel_area', config)} AS is_intermix",
    )


def _total_exprs(kind: str, rel_area_expr: str, hectares_expr: str) -> list[str]:
    """Return SQL for both totals. Relative areas are compared to thresholds, so their sum must not depend on row order."""
    return [
        f"{exact_sum(rel_area_expr)} AS accum_{kind}_rel_area",
        f"double(sum({hectares_expr})) AS accum_{kind}_ha",
    ]


def _select_observations(cover: DataFrame, category_expr: str) -> DataFrame:
    return cover.selectExpr(
        "id_polygon",
        f"try_cast({category_expr} AS smallint) AS category",
        "superf_por AS rel_area",
        "superf_ha AS ha",
    )
