"""Test validation, persistence and comparison of analysis configs."""

import math
from pathlib import Path

import pytest

from emberline import DEFAULT_CONFIG, Config, InvalidConfigError
from emberline.config import PARAMETERS
from emberline.plans.ingest import validate_configs
from emberline.sources.parameters import config_to_dataframe, load_config
from emberline.sources.store import TableSet
from tests.compare import index_by_key
from tests.expected import parameters


def expected_validity_flags(row):
    values = [row[name] for name in PARAMETERS]
    has_null = None in values or None in values[0] + values[1]
    return has_null, any(metres is not None and metres < 0 for metres in values[3:6])


@pytest.mark.parametrize(
    "change",
    [
        {"fuel_cover_ids": None},
        {"fuel_cover_ids": [312, None]},
        {"residential_attr_ids": [70_000]},
        {"intermix_min_fuel_area": None},
        {"interface_min_fuel_area": math.nan},
        {"exposure_distance2": -1},
    ],
    ids=str,
)
def test_config_rejects_invalid_parameters(change):
    with pytest.raises(InvalidConfigError, match=next(iter(change))):
        Config(**change)


def test_load_config_requires_exactly_one_row(spark):
    custom_config = Config([], [23, 24, 23], -5, 100, 0, 1e-3, 150)
    config_df = config_to_dataframe(spark, custom_config)
    assert load_config(config_df) == custom_config
    for invalid_df in (config_df.limit(0), config_df.union(config_df)):
        with pytest.raises(InvalidConfigError, match="one row"):
            load_config(invalid_df)


def test_validate_configs(spark, location, tables, out):
    validate_configs(spark, location, out)
    rows = index_by_key(validate_configs(spark, location, out), "config_name")
    assert len(rows) == len(tables.rows("analysis_configs"))
    for input_row in tables.rows("analysis_configs"):
        row = rows[input_row["config_name"]]
        assert (
            row["has_null"],
            row["has_negative_distance"],
        ) == expected_validity_flags(input_row)
        assert row["is_valid"] is not any(expected_validity_flags(input_row))
        assert [row[name] for name in PARAMETERS] == [
            input_row[name] if row["is_valid"] else None for name in PARAMETERS
        ]
    saved_df = spark.read.parquet(
        TableSet(spark, out).folder("configs") + "/name=_default-*"
    )
    assert load_config(saved_df) == DEFAULT_CONFIG


def test_long_names_with_common_prefix_use_separate_partitions(spark, tmp_path, out):
    names_expr = (
        "explode(array('Σενάριο πυρκαγιάς 1', 'Σενάριο πυρκαγιάς 2')) AS config_name"
    )
    config_to_dataframe(spark, DEFAULT_CONFIG).selectExpr(
        names_expr, "*"
    ).write.parquet(str(tmp_path / "analysis_configs.parquet"))
    assert validate_configs(spark, str(tmp_path), out).count() == 2
    partition_dirs = Path(TableSet(spark, out).folder("configs")).glob("name=*")
    assert [
        load_config(spark.read.parquet(str(partition_dir)))
        for partition_dir in partition_dirs
    ] == [DEFAULT_CONFIG] * 2
