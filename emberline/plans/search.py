"""Search stored products by column value.

Predicates are pushed down to Parquet, which skips pages whose value range cannot match. Observations are sorted by
category and hectares, and ``interface`` by exposure class and band 1 fuel, so filters on those read the least data.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from emberline.functions.sql import text, union_all
from emberline.plans.build import build_products
from emberline.plans.stored import ID_AND_HECTARE_COLUMNS, Build
from emberline.runtime import new_scratch_path
from emberline.sources.tables import SchemaError


@dataclass(frozen=True)
class Range:
    """A numeric range with optional inclusive and exclusive bounds. A value must satisfy every bound that is set."""

    at_least: float | None = None
    above: float | None = None
    at_most: float | None = None
    below: float | None = None

    def holds(self, value: Column) -> Column:
        bounds = {
            operator.ge: self.at_least,
            operator.gt: self.above,
            operator.le: self.at_most,
            operator.lt: self.below,
        }
        condition = value.isNotNull()
        for compare, bound in bounds.items():
            condition = (
                condition if bound is None else condition & compare(value, bound)
            )
        return condition


Conditions = Mapping[str, float | Collection[float] | Range]

SEARCHES: Mapping[str, tuple[str, Conditions]] = {
    "much_fuel": (
        "interface",
        {"prevalent_exposure": 1, "exposure1_fuel_ha": Range(above=50)},
    ),
    "surrounded": (
        "interface",
        {"exposure3_cardinality": Range(at_least=5), "exposed_ha": Range(at_least=1)},
    ),
    "ragged": ("interface", {"isoperimetric_quotient": Range(below=0.3)}),
    "large_stands": ("fuel", {"category": 316, "ha": Range(at_least=5)}),
    "flats": ("residential", {"category": (21, 22), "rel_area": Range(at_least=60)}),
    "almost_source": (
        "fuelpolygons",
        {"accum_fuel_rel_area": Range(at_least=70, below=75)},
    ),
    "built_up": ("residentialpolygons", {"accum_pop_rel_area": Range(at_least=90)}),
}


def find_rows(
    spark: SparkSession, out: str, product: str, conditions: Conditions
) -> DataFrame:
    """Filter a product at ``out`` by numeric columns, matching each against a value, a collection or a ``Range``.

    Nulls never match. A condition on a missing or non-numeric column raises ``SchemaError``.
    """
    df = Build(spark, out).read(product)
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    for name, condition in conditions.items():
        if name not in numeric_columns:
            raise SchemaError(
                f"{name} is none of the numeric columns of {product}: {', '.join(numeric_columns)}"
            )
        values = condition if isinstance(condition, Collection) else [condition]
        df = df.filter(
            condition.holds(col(name))
            if isinstance(condition, Range)
            else col(name).isin(*values)
        )
    return df


def search_products(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    searches: Mapping[str, tuple[str, Conditions]] = SEARCHES,
) -> DataFrame:
    """Build the products if needed, then return the stored rows that match each named search."""
    out = build_products(
        spark, location, out or new_scratch_path(spark, "build")
    ).location

    def run_search(name: str, product: str, conditions: Conditions) -> DataFrame:
        df = find_rows(spark, out, product, conditions)
        detail_exprs = (
            column if column in df.columns else f"{dtype}(NULL) AS {column}"
            for column, dtype in (
                ("category", "smallint"),
                ("prevalent_exposure", "int"),
            )
        )
        id_column, hectare_column = ID_AND_HECTARE_COLUMNS[product]
        label = f"{text(name)} AS search_name"
        return df.selectExpr(
            label,
            f"{id_column} AS id_polygon",
            *detail_exprs,
            f"double({hectare_column}) AS ha",
        )

    return union_all(run_search(name, *search) for name, search in searches.items())
