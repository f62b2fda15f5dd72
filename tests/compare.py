"""Helpers for comparing results with expected rows and running the SQL definitions in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.definitions import build_definition_sql


def to_records(data: DataFrame | pa.Table | list[dict]) -> list[dict]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pylist() if isinstance(table, pa.Table) else table


def index_by_key(data: DataFrame | pa.Table | list[dict], *keys: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    records = to_records(data)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in records
    }
    assert len(by_key) == len(records), f"{keys} is no key"
    return by_key


def _row_sort_key(row: dict) -> tuple:
    non_float_values = [
        str(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        float(f"{value:.7e}") if isinstance(value, float) else math.inf
        for value in row.values()
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected or repr(actual) == repr(expected)


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that rows and column order match, ignoring row order and comparing floats with a tolerance."""
    actual_rows = sorted(to_records(actual), key=_row_sort_key)
    expected_rows = sorted(to_records(expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


class DuckDBTables:
    """DuckDB views over the Parquet tables in a directory, with optional in-memory overrides."""

    def __init__(self, folder: str, **replaced: pa.Table) -> None:
        self.folder, self._replaced = folder, replaced
        self._kept: dict[str, str] = {}
        self._db = duckdb.connect()
        self._db.execute("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            if file.stem not in replaced:
                self._db.read_parquet(str(file)).create_view(file.stem)
        for name, table in replaced.items():
            self._db.register(name, table)

    def sql(self, query: str) -> pa.Table:
        return self._db.sql(query).to_arrow_table()

    def rows(self, table: str) -> list[dict]:
        return self.sql(f"FROM {table}").to_pylist()

    def expected(self, name: str, **replacements: str) -> list[dict]:
        """Run a SQL definition and return its rows. CTEs that depend only on the outlines are materialized once."""
        for cte_name in ("shape_edges", "touching_shapes"):
            if cte_name not in self._kept and f"{cte_name} AS" in build_definition_sql(
                name
            ):
                self._db.execute(
                    f"CREATE TABLE kept_{cte_name} AS {build_definition_sql(cte_name, **self._kept)}"
                )
                self._kept[cte_name] = f"FROM kept_{cte_name}"
        return self.sql(
            build_definition_sql(name, **self._kept, **replacements)
        ).to_pylist()

    def replacing(self, **tables: list[dict]) -> DuckDBTables:
        arrow_tables = {
            name: pa.Table.from_pylist(rows, self.sql(f"FROM {name}").schema)
            for name, rows in tables.items()
        }
        return DuckDBTables(self.folder, **self._replaced | arrow_tables)
