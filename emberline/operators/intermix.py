"""Intermix: housing located in polygons that are largely fuel.

The logic is written in SQL so that DataFrames and catalog views share one definition. Names
in braces are table placeholders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.sql import double, exact_sum
from emberline.operators.observations import TOTAL_COLUMNS
from emberline.operators.outlines import with_outlines
from emberline.operators.skew import explode_salts_expr, hot_keys_query, salt_expr

_OBSERVATION_PLACEHOLDERS = {"pop": "{residential}", "fuel": "{fuel}"}


def intermix_query(min_fuel_share: str) -> str:
    """Build the ``intermix`` query over ``{residential}`` and ``{fuel}``. The threshold is a SQL expression."""
    return f"WITH totals AS ({_totals_query(min_fuel_share)}) SELECT * FROM ({_pairs_query('totals')})"


def compute_intermix_totals(
    residential: DataFrame, fuel: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the four totals, ``pop_rows`` and ``fuel_rows`` for each polygon with housing that meets the fuel threshold."""
    query = _totals_query(double(config.intermix_min_fuel_area))
    return fuel.sparkSession.sql(query, residential=residential, fuel=fuel)


def intermix(
    residential: DataFrame,
    fuel: DataFrame,
    config: Config = DEFAULT_CONFIG,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return every pair of housing and fuel observations within each intermix polygon.

    The many-to-many join is intentional. Skewed polygons are salted on both sides, so that neither
    their housing rows nor their fuel rows end up in one task. ``totals``, the result of
    ``compute_intermix_totals``, is read several times, so pass it from a checkpoint unless evaluation must stay lazy.
    """
    totals = (
        compute_intermix_totals(residential, fuel, config) if totals is None else totals
    )
    return fuel.sparkSession.sql(
        _pairs_query("{totals}"), totals=totals, residential=residential, fuel=fuel
    )


def intermix_polygons(
    residential: DataFrame,
    fuel: DataFrame,
    polygons: DataFrame,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the four totals and ``geom`` of each intermix polygon that has a usable outline."""
    return with_outlines(
        compute_intermix_totals(residential, fuel, config), polygons
    ).select("id_polygon", *TOTAL_COLUMNS, "geom")


def _totals_query(min_fuel_share: str) -> str:
    selects = (
        f"SELECT '{kind}' AS kind, id_polygon, rel_area, ha FROM {table}"
        for kind, table in _OBSERVATION_PLACEHOLDERS.items()
    )
    agg_exprs = (
        f"""{exact_sum(f"IF(kind = '{kind}', rel_area, NULL)")} AS accum_{kind}_rel_area,
            double(sum(IF(kind = '{kind}', ha, NULL))) AS accum_{kind}_ha, count_if(kind = '{kind}') AS {kind}_rows"""
        for kind in _OBSERVATION_PLACEHOLDERS
    )
    return f"""SELECT id_polygon, {", ".join(agg_exprs)} FROM ({" UNION ALL ".join(selects)})
               WHERE id_polygon IS NOT NULL GROUP BY id_polygon
               HAVING pop_rows > 0 AND accum_fuel_rel_area >= {min_fuel_share}"""


def _pairs_query(totals: str) -> str:
    def salted_subquery(table: str, hashed_kind: str | None = None) -> str:
        salts = {
            kind: explode_salts_expr(f"{kind}_salts")
            for kind in _OBSERVATION_PLACEHOLDERS
        }
        if hashed_kind:
            salts[hashed_kind] = salt_expr(
                f"{hashed_kind}_salts", ["category", "rel_area", "ha"]
            )
        salt_cols = ", ".join(f"{salt} AS {kind}_salt" for kind, salt in salts.items())
        return f"(SELECT /*+ BROADCAST(hot) */ own.*, {salt_cols} FROM {table} AS own LEFT JOIN hot USING (id_polygon))"

    columns = (
        f"""{kind}.category AS {kind}_type, {kind}.rel_area AS {kind}_rel_area, {kind}.ha AS {kind}_ha,
            accum_{kind}_rel_area, accum_{kind}_ha"""
        for kind in _OBSERVATION_PLACEHOLDERS
    )
    joins = (
        f"JOIN {salted_subquery(table, kind)} AS {kind} USING (id_polygon, pop_salt, fuel_salt)"
        for kind, table in _OBSERVATION_PLACEHOLDERS.items()
    )
    return f"""WITH hot AS ({hot_keys_query(totals, "id_polygon", pop="pop_rows", fuel="fuel_rows")})
               SELECT id_polygon, {", ".join(columns)} FROM {salted_subquery(totals)} {" ".join(joins)}"""
