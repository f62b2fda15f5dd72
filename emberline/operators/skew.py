"""Salted joins that keep partitions balanced when join keys are skewed.

The rows of a *hot* key are distributed across salts, and the matching rows on the other side are
replicated to every salt. All other keys have a single salt, so they are not replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from emberline.functions.sql import aggregate, double

ROWS_PER_SALT = 10_000
# Minimum rows per salt, as a fraction of all hot-key rows. This bounds the number of hot keys, and so the broadcast size.
MIN_SHARE_PER_SALT = 1e-6


def hot_keys_query(counts: str, key: str, **row_counts: str) -> str:
    """Return SQL that selects the hot keys and the number of salts each named side needs.

    ``counts`` must have one row of counts per key.
    """
    max_rows = f"greatest(0, {', '.join(row_counts.values())})"
    from_clause = f"FROM {counts} WHERE {max_rows} >= {ROWS_PER_SALT}"
    salt_size_query = f"SELECT greatest({ROWS_PER_SALT}, ceil(sum({max_rows}) * {double(MIN_SHARE_PER_SALT)})) {from_clause}"
    salt_counts = ", ".join(
        f"int(1 + {num_rows} DIV rows_per_salt) AS {side}_salts"
        for side, num_rows in row_counts.items()
    )
    candidates_query = f"SELECT *, ({salt_size_query}) AS rows_per_salt {from_clause}"
    return f"SELECT {key}, {salt_counts} FROM ({candidates_query}) WHERE {max_rows} >= rows_per_salt"


def find_hot_keys(counts: DataFrame, key: str, **row_counts: str) -> DataFrame:
    """Run ``hot_keys_query`` and return the result with a broadcast hint."""
    return broadcast(
        counts.sparkSession.sql(
            hot_keys_query("{counts}", key, **row_counts), counts=counts
        )
    )


def salt_expr(num_salts: str, columns: Sequence[str]) -> str:
    """Return SQL that assigns a row to one of ``num_salts`` salts.

    The hash includes the input partition ID, which spreads out identical rows and is stable across task retries.
    """
    return f"IF({num_salts} IS NULL, 0, pmod(hash(spark_partition_id(), {', '.join(columns)}), {num_salts}))"


def explode_salts_expr(num_salts: str) -> str:
    return f"explode(sequence(0, coalesce({num_salts}, 1) - 1))"


def with_salts(
    df: DataFrame, hot_keys: DataFrame, side: str | None = None
) -> DataFrame:
    """Add a ``<side>_salt`` column for each side in ``hot_keys``.

    Each row is hashed to one salt for its own ``side`` and replicated to every salt of the other sides.
    """
    key, *count_cols = hot_keys.columns
    salted = df.join(hot_keys, key, "left")
    for count_col in count_cols:
        salt = (
            salt_expr(count_col, df.columns)
            if count_col == f"{side}_salts"
            else explode_salts_expr(count_col)
        )
        salted = salted.selectExpr(
            f"* EXCEPT ({count_col})", f"{salt} AS {count_col.removesuffix('s')}"
        )
    return salted


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    counted_in: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to ``lookup``, which has few rows per key. ``how`` is inner or left.

    ``counted_in`` names a column of ``lookup`` that holds the precomputed number of fact rows per key.
    """
    counts = lookup if counted_in else aggregate(facts, [key], "count(*) AS fact_rows")
    hot_keys = find_hot_keys(counts, key, fact=counted_in or "fact_rows")
    return (
        with_salts(facts, hot_keys, "fact")
        .join(with_salts(lookup, hot_keys), [key, "fact_salt"], how)
        .drop("fact_salt")
    )
