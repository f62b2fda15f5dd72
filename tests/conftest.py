"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing ``sf0.001`` and the larger samples."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from emberline.runtime import session_builder
from tests.compare import DuckDBTables
from tests.expected import merge_polygon_revisions
from tests.odd_rows import EDGE_CASE_ROWS

INPUT_TABLES = (
    *EDGE_CASE_ROWS,
    "analysis_configs",
    "cover_codes",
    "attribute_codes",
    "land_polygons_utm",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("emberline-tests")
        .master("local[4,2]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def location(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a copy of the smallest sample dataset with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("tables")
    for name in INPUT_TABLES:
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        edge_cases = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(edge_cases, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def tables(location: str) -> DuckDBTables:
    return DuckDBTables(location)


@pytest.fixture(scope="session")
def merged(tables: DuckDBTables) -> DuckDBTables:
    """The input tables with both change logs applied."""
    return tables.replacing(
        land_cover=tables.expected("merged_cover"),
        land_polygons=merge_polygon_revisions(tables),
    )


@pytest.fixture(scope="session")
def outlines(tables: DuckDBTables) -> dict[int, dict]:
    """Valid polygon outlines, keyed by id."""
    return {row["id"]: row["geom"] for row in tables.expected("usable_polygons")}


@pytest.fixture(scope="session")
def sources(tables: DuckDBTables) -> dict[int, dict]:
    return {
        row["id"]: row for row in tables.expected("mapped_totals") if row["is_source"]
    }


@pytest.fixture(scope="session")
def housing(tables: DuckDBTables) -> dict[int, dict]:
    return {row["id_polygon"]: row for row in tables.expected("residential_polygons")}


@pytest.fixture(scope="session")
def borders(tables: DuckDBTables) -> dict[int, dict]:
    """Valid district outlines, keyed by id."""
    return {
        row["id"]: row["geom"]
        for row in tables.expected("usable_shapes")
        if row["layer"] == "district"
    }


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")
