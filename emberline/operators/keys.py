"""Key uniqueness checks, and key sets for semi-join and anti-join filtering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import IntegralType

from emberline.functions.sql import aggregate, text, union_all
from emberline.operators.skew import salted_join
from emberline.runtime import checkpoint

MOST_LISTED_KEYS = 200
MOST_BROADCAST_KEYS = 1_000_000
# Packing integer keys into arrays (pages) fits ``_PAGING_GAIN`` times as many in a similar-sized broadcast as one key per row.
_PAGING_GAIN, _KEYS_PER_PAGE = 8, 64


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicates."""


def count_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Keys containing a null are ignored."""
    non_null_rows = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return aggregate(non_null_rows, keys, "count(*) AS row_count").filter(
        "row_count > 1"
    )


def profile_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys with ``row_count`` and ``distinct_rows``, which is 1 for exact duplicates.

    Full rows are compared only for keys that a scan of the key column identifies as duplicates.
    """
    duplicate_rows = salted_join(
        rows, count_duplicate_keys(rows, [key]), key, counted_in="row_count"
    )
    distinct_rows = aggregate(duplicate_rows, rows.columns, "count(*) AS copies")
    return aggregate(
        distinct_rows, [key], "sum(copies) AS row_count", "count(*) AS distinct_rows"
    )


def require_unique(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError``, naming the table and the key, if any table has a duplicate key."""
    duplicate = union_all(
        count_duplicate_keys(df, keys).selectExpr(f"{text(name)} AS name", "*")
        for name, df in tables.items()
    ).first()
    if duplicate:
        key = ", ".join(f"{column}={duplicate[column]!r}" for column in keys)
        raise DuplicateKeyError(
            f"{duplicate['name']} has {duplicate['row_count']} rows for {key}"
        )


class KeySet:
    """A deduplicated set of keys, checkpointed in ``rows``. Keys containing a null never match.

    Small sets become an ``IN`` filter, which is pushed down to Parquet and its Bloom filters. Larger sets are
    broadcast, with integer keys packed into arrays (pages) above ``MOST_BROADCAST_KEYS``. Sets too large to
    broadcast use a salted join. All strategies return the same rows.
    """

    def __init__(self, keys: DataFrame) -> None:
        self.rows = checkpoint(keys.dropna().distinct())
        self._first = self.rows.take(MOST_LISTED_KEYS + 1)
        self._count = (
            len(self._first)
            if len(self._first) <= MOST_LISTED_KEYS
            else self.rows.count()
        )
        self._pages = None
        key_field, *other_fields = self.rows.schema
        is_single_integer_key = (
            isinstance(key_field.dataType, IntegralType) and not other_fields
        )
        if (
            is_single_integer_key
            and MOST_BROADCAST_KEYS < self._count <= _PAGING_GAIN * MOST_BROADCAST_KEYS
        ):
            paged_keys = self.rows.selectExpr(
                f"{self._page_of(key_field.name)} AS key_page",
                f"bigint({key_field.name}) AS key",
            )
            self._pages = checkpoint(
                aggregate(paged_keys, ["key_page"], "collect_list(key) AS paged_keys")
            )

    def __len__(self) -> int:
        return self._count

    @property
    def shuffles_rows(self) -> bool:
        """Whether filtering by this key set shuffles the input rows."""
        return self._count > MOST_BROADCAST_KEYS and self._pages is None

    def picked_from(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose key is in the set (semi-join). ``columns`` defaults to the set's own column names."""
        return self._sifted(rows, columns or self.rows.columns, True)

    def dropped_from(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose key is not in the set (anti-join)."""
        return self._sifted(rows, columns or self.rows.columns, False)

    def _page_of(self, column: str) -> str:
        return f"pmod(xxhash64(bigint({column})), {1 + self._count // _KEYS_PER_PAGE})"

    def _sifted(
        self, rows: DataFrame, columns: Sequence[str], keep_matches: bool
    ) -> DataFrame:
        if self._count <= MOST_LISTED_KEYS and len(columns) == 1:
            is_match = col(columns[0]).isin([key for (key,) in self._first])
            return rows.filter(is_match if keep_matches else ~is_match.eqNullSafe(True))
        keys = self.rows.toDF(*columns)
        join_type = "left_semi" if keep_matches else "left_anti"
        if self._pages is not None:
            join_condition = f"key_page = {self._page_of(columns[0])} AND array_contains(paged_keys, bigint({columns[0]}))"
            return rows.join(broadcast(self._pages), expr(join_condition), join_type)
        if not self.shuffles_rows:
            return rows.join(broadcast(keys), list(columns), join_type).select(
                *rows.columns
            )
        composite_key = f"struct({', '.join(columns)}) AS whole_key"
        return salted_join(
            rows.selectExpr("*", composite_key),
            keys.selectExpr(composite_key),
            "whole_key",
            how=join_type,
        ).select(*rows.columns)
