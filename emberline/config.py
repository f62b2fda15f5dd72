"""The seven analysis parameters and their validation."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from numbers import Integral, Real
from typing import Any

BANDS = (1, 2, 3)
CODE_LISTS = ("fuel_cover_ids", "residential_attr_ids")
DISTANCES = tuple(f"exposure_distance{band}" for band in BANDS)
_SMALLINT_RANGE = range(-(2**15), 2**15)


class InvalidConfigError(ValueError):
    """Raised when the analysis parameters are invalid."""


@dataclass(frozen=True)
class Config:
    """Validated analysis parameters. Invalid values raise ``InvalidConfigError`` on construction.

    Attributes:
        fuel_cover_ids: Land cover codes classified as wildland fuel.
        residential_attr_ids: Attribute codes classified as housing.
        intermix_min_fuel_area: Minimum fuel share, in percent, of an intermix polygon.
        exposure_distance1: Distance threshold of band 1 in metres. Distances need not be in ascending order.
        exposure_distance2: Distance threshold of band 2 in metres.
        exposure_distance3: Distance threshold of band 3 in metres.
        interface_min_fuel_area: Minimum fuel share, in percent, of a *source*: a polygon that
            exposes the housing around it.
    """

    # Defaults: four woodland and scrub cover codes, and four dwelling types.
    fuel_cover_ids: tuple[int, ...] = (312, 313, 316, 320)
    residential_attr_ids: tuple[int, ...] = (21, 22, 23, 24)
    intermix_min_fuel_area: float = 50.0
    exposure_distance1: float = 10.0
    exposure_distance2: float = 30.0
    exposure_distance3: float = 100.0
    interface_min_fuel_area: float = 75.0

    def __post_init__(self) -> None:
        for field in fields(self):
            validate = _validate_codes if field.name in CODE_LISTS else _validate_number
            object.__setattr__(
                self, field.name, validate(field.name, getattr(self, field.name))
            )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Config:
        """Create a config from a dict or Spark ``Row`` containing all seven parameters. Extra keys are ignored."""
        return cls(**{name: values[name] for name in PARAMETERS})

    @property
    def distances(self) -> dict[int, float]:
        """The distance threshold in metres, keyed by band."""
        return {
            band: getattr(self, name)
            for band, name in zip(BANDS, DISTANCES, strict=True)
        }

    @property
    def widest_distance(self) -> float:
        return max(self.distances.values())


def _validate_codes(name: str, value: Any) -> tuple[int, ...]:
    if not isinstance(value, list | tuple) or not all(
        isinstance(code, Integral) and code in _SMALLINT_RANGE for code in value
    ):
        raise InvalidConfigError(
            f"{name} must be a list of small integers, not {value!r}"
        )
    return tuple(int(code) for code in value)


def _validate_number(name: str, value: Any) -> float:
    if not isinstance(value, Real) or not math.isfinite(value):
        raise InvalidConfigError(f"{name} must be a finite number, not {value!r}")
    if name in DISTANCES and value < 0:
        raise InvalidConfigError(f"{name} must not be negative, but is {value!r}")
    return float(value)


PARAMETERS = tuple(field.name for field in fields(Config))
DEFAULT_CONFIG = Config()
