"""SQL expressions that classify land cover observations as wildland fuel or housing.

``prefix`` is a qualifier such as ``"o."``, used when the observation is a struct rather than the row itself.
"""

from __future__ import annotations

from emberline.config import Config
from emberline.functions.sql import double, exact_sum, is_in

ATTRIBUTE_CODE_LENGTH = 2


def is_fuel(config: Config, prefix: str = "") -> str:
    return is_in(
        f"{prefix}id_coberturas", (f"{code}S" for code in config.fuel_cover_ids)
    )


def is_housing_code(expr: str, config: Config) -> str:
    """Check whether a string exactly matches a two-character housing code."""
    padded_codes = (
        f"{code:0{ATTRIBUTE_CODE_LENGTH}d}" for code in config.residential_attr_ids
    )
    return is_in(
        expr,
        (f"'{code}'" for code in padded_codes if len(code) == ATTRIBUTE_CODE_LENGTH),
    )


def is_housing(config: Config, prefix: str = "") -> str:
    """Check whether ``atributos`` is a housing code.

    Only leading and trailing spaces are trimmed: code lists, other padding and malformed values never match.
    """
    return is_housing_code(f"trim({prefix}atributos)", config)


def is_intermix(has_housing: str, fuel_share: str, config: Config) -> str:
    """Check whether a polygon has housing and meets the fuel threshold. Never null: a null fuel share yields false."""
    return f"coalesce({has_housing} AND {fuel_share} >= {double(config.intermix_min_fuel_area)}, false)"


def _sum_observations(observations: str, predicate: str, field: str) -> str:
    values = (
        f"filter({observations}, o -> {predicate} AND o.{field} IS NOT NULL).{field}"
    )
    return exact_sum(
        "term",
        f"aggregate({values}, double(NULL), (partial, term) -> coalesce(partial, 0D) + {{}})",
    )


def fuel_share_from_array(observations: str, config: Config) -> str:
    """Sum the fuel share over an array of observations. The result is null if there are no values to sum."""
    return _sum_observations(observations, is_fuel(config, "o."), "superf_por")


def housing_ha_from_array(observations: str, config: Config) -> str:
    """Sum the housing hectares over an array of observations. The result is null if there are no values to sum."""
    return _sum_observations(observations, is_housing(config, "o."), "superf_ha")


def is_intermix_from_array(observations: str, config: Config) -> str:
    has_housing = f"exists({observations}, o -> {is_housing(config, 'o.')})"
    return is_intermix(has_housing, fuel_share_from_array(observations, config), config)
