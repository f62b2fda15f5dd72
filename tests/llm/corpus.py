"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, added to inputs to test for name collisions.
COLLIDING_COLUMNS = (
    "doc",
    "row",
    "salt",
    "node",
    "kept",
    "score",
    "n_words",
    "lines",
    "words",
    "size",
    "content",
    "overlaps",
)


def prose(
    seed: int,
    words: int,
    syllables: str = "ka lo mi ren to su bé an or il the und ñu st ei",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


def changed(text: str, *positions: int, prefix: str = "other") -> str:
    words = text.split(" ")
    return " ".join(
        f"{prefix}{index}" if index in positions else word
        for index, word in enumerate(words)
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n\v\f "),
    (9004, "x"),
    (9005, "X"),
    (9006, "12 345 -- !!"),
    (9007, "漢字 😀😀 é no break\x00nul\x1cfile\x85next �"),
    (9008, "\n".join(prose(9008 + line, 400) for line in range(0, 6000, 100))),
    (9009, "ab " * 3000),
    (9010, prose(9010, 90)),
    (9010, prose(9010, 90)),
    (9011, prose(9011, 90)),
    (9011, prose(9012, 90)),
    (None, prose(9013, 90)),
    (None, prose(9011, 90)),
    (None, None),
    (-5, prose(9014, 90)),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_colliding_columns(table(spark, rows, "doc_id bigint, text string"))


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples."""

    def to_hashable(value: object) -> Hashable:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def expected_document_rows(rows: Iterable[tuple]) -> Counter:
    """Return the multiset of rows that ``documents`` produces for the given input."""
    return to_multiset(
        (*row, *(f"own {name}" for name in COLLIDING_COLUMNS)) for row in rows
    )


def groups(
    items: Iterable[Hashable], are_linked: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each item to its connected component, using brute-force pairwise comparison."""
    components = {item: frozenset([item]) for item in items}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and are_linked(left, right):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
