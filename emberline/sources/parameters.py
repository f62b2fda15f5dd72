"""Convert configs to and from tables, so that they can be stored and edited alongside the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.config import (
    CODE_LISTS,
    DISTANCES,
    PARAMETERS,
    Config,
    InvalidConfigError,
)
from emberline.functions.sql import double, text


def config_to_dataframe(spark: SparkSession, config: Config) -> DataFrame:
    """Convert a config to a single-row DataFrame."""

    def to_sql_literal(name: str) -> str:
        value = getattr(config, name)
        return (
            f"CAST(array({', '.join(map(str, value))}) AS array<smallint>)"
            if name in CODE_LISTS
            else double(value)
        )

    return spark.range(1, numPartitions=1).selectExpr(
        *(f"{to_sql_literal(name)} AS {name}" for name in PARAMETERS)
    )


def load_config(config_df: DataFrame) -> Config:
    """Load a config from a DataFrame. Raises ``InvalidConfigError`` unless it contains a single, valid row."""
    rows = config_df.take(2)
    if len(rows) != 1:
        raise InvalidConfigError(
            f"Expected one row of parameters, but found {'several' if rows else 'none'}"
        )
    return Config.from_mapping(rows[0])


def load_config_by_name(configs: DataFrame, name: str) -> Config:
    return load_config(configs.filter(f"config_name = {text(name)}"))


def add_validity_flags(configs: DataFrame) -> DataFrame:
    """Add ``has_null``, ``has_negative_distance`` and ``is_valid`` columns to a DataFrame of configs."""
    null_checks = [f"{name} IS NULL" for name in PARAMETERS]
    null_checks += [f"exists({name}, code -> code IS NULL)" for name in CODE_LISTS]
    return configs.selectExpr(
        "*",
        f"coalesce({' OR '.join(null_checks)}, true) AS has_null",
        f"coalesce(least({', '.join(DISTANCES)}) < 0, false) AS has_negative_distance",
    ).selectExpr("*", "NOT (has_null OR has_negative_distance) AS is_valid")


def load_valid_configs(configs: DataFrame) -> dict[str, Config]:
    """Return the valid configs in a DataFrame, keyed by name."""
    return {
        row["config_name"]: Config.from_mapping(row)
        for row in add_validity_flags(configs).filter("is_valid").collect()
    }
