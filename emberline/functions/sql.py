"""Small helpers for composing Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class Point(NamedTuple):
    """A point or vector, represented as one SQL expression per coordinate."""

    x: str
    y: str

    @classmethod
    def of(cls, struct_expr: str) -> Point:
        """Create a point from an expression of type ``struct<x, y>``."""
        return cls(f"{struct_expr}.x", f"{struct_expr}.y")

    def minus(self, other: Point) -> Point:
        return Point(f"({self.x} - {other.x})", f"({self.y} - {other.y})")

    def towards(self, other: Point, fraction: str) -> Point:
        """Linearly interpolate from this point to ``other`` by ``fraction``."""
        delta = other.minus(self)
        return Point(
            f"({self.x} + {fraction} * {delta.x})",
            f"({self.y} + {fraction} * {delta.y})",
        )

    def struct(self) -> str:
        return f"named_struct('x', {self.x}, 'y', {self.y})"


def double(value: float) -> str:
    """Return a DOUBLE literal. Spark would parse a bare ``1.0`` as a DECIMAL."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return a STRING literal, hex-encoded so that any content is safe to embed."""
    return f"string(X'{value.encode().hex()}')"


def is_in(value: str, literals: Iterable[str]) -> str:
    """Build an IN predicate, or ``false`` for an empty list. Spark pushes this form down to Parquet."""
    in_list = ", ".join(dict.fromkeys(literals))
    return f"({value} IN ({in_list}))" if in_list else "false"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp a value to a range. Null becomes ``low``."""
    return f"least({high}, greatest({low}, {value}))"


def total(value: str, where: str = "true") -> str:
    """Build a conditional sum that ignores nulls and defaults to 0 when there are no values."""
    return f"coalesce(sum(IF({where}, {value}, NULL)), 0D)"


def exact_sum(value: str, sum_template: str = "sum({})") -> str:
    """Build a deterministic sum, independent of row order and partitioning. It is null if all inputs are null.

    Values with up to nine decimal places are summed as whole billionths, so 33.3 + 33.3 + 8.4 is exactly 75.
    Other values are split into components rounded at the 20th and 52nd binary place. DOUBLEs add these
    components without rounding error while the sum stays under nine million. ``sum_template`` is the format
    string for the SQL that sums each component.
    """
    as_double = f"double({value})"
    billionths = f"rint({as_double} * 1e9D)"
    coarse = f"rint({as_double} * {2**20}D) / {2**20}D"
    fine = f"rint(({as_double} - {coarse}) * {2**52}D) / {2**52}D"
    fits_decimal_scale = f"{billionths} / 1e9D = {as_double}"
    binary_sum = " + ".join(
        sum_template.format(f"IF({fits_decimal_scale}, 0D, {part})")
        for part in (coarse, fine)
    )
    return f"({sum_template.format(f'IF({fits_decimal_scale}, {billionths}, 0D)')} / 1e9D + ({binary_sum}))"


def stack(column_names: str, rows: Sequence[Sequence[object]]) -> str:
    """Build a ``stack`` expression that unpivots each input row into one output row per entry in ``rows``."""
    return f"stack({len(rows)}, {', '.join(str(value) for row in rows for value in row)}) AS ({column_names})"


def aggregate(rows: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Group by the key columns and evaluate the SQL aggregate expressions."""
    return rows.groupBy(*keys).agg(*map(expr, expressions))


def with_computed_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines the definition of an ordinary column into every filter and lambda that
    references it. It never inlines the output of a generator.
    """
    fields = ", ".join(f"'{name}', {value}" for name, value in columns.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def columns_except(rows: DataFrame, *excluded: str) -> list[str]:
    return [name for name in rows.columns if name not in excluded]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that a report still emits its fixed rows when the input is empty."""
    return union_all([rows, rows.sparkSession.range(1, numPartitions=1).select()])
