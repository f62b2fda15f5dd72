"""Global ranking and greedy maximum coverage, without moving all data to a single partition."""

from __future__ import annotations

from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from emberline.functions.batches import arrow_udf_column, numbers
from emberline.functions.sql import aggregate
from emberline.runtime import PARTITIONS_SETTING, checkpoint

RANK_DECIMALS = 6
# A shortlist of this many sets splits the items into at most 2 ** 16 groups.
SHORTLIST_SIZE = 16


def round_for_ranking(value_expr: str) -> str:
    """Return SQL that rounds a sum for ranking, so that floating-point summation order cannot break a tie."""
    return f"round({value_expr}, {RANK_DECIMALS})"


def with_rank(df: DataFrame, value_expr: str, key: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a larger ``value_expr``, which must not be null.

    Values are range-partitioned by quantile. Each slice is ranked independently, then offset by the
    row count of the higher slices. Each boundary value gets its own slice: a very frequent value
    lands in one of these, and because its rows all tie, they can be salted by ``key`` across many tasks.
    """
    scored = checkpoint(df.selectExpr("*", f"double({value_expr}) AS score"))
    num_partitions = int(df.sparkSession.conf.get(PARTITIONS_SETTING))
    bounds = np.unique(
        scored.approxQuantile(
            "score",
            [n / num_partitions for n in range(num_partitions)],
            0.1 / num_partitions,
        )
    )

    def assign_slices(scores: pa.Array) -> pa.Array:
        return pa.array(
            2 * len(bounds)
            - sum(
                np.searchsorted(bounds, numbers(scores), side)
                for side in ("left", "right")
            )
        )

    sliced = scored.withColumn(
        "slice", arrow_udf_column(assign_slices, "bigint", "score")
    )
    sizes = dict(sliced.groupBy("slice").count().collect())
    offsets = ", ".join(
        f"{offset}L"
        for offset in accumulate(
            (sizes.get(n, 0) for n in range(2 * len(bounds))), initial=0
        )
    )
    window = f"PARTITION BY slice, IF(slice % 2 = 1, pmod(hash({key}), {num_partitions}), 0) ORDER BY score DESC"
    return sliced.selectExpr(
        *df.columns, f"array({offsets})[slice] + rank() OVER ({window}) AS {rank_col}"
    )


class Pick(NamedTuple):
    choice: Any
    items: int
    gain: float

    def precedence(self) -> tuple[float, Any]:
        return -round(self.gain, RANK_DECIMALS), self.choice


def greedy_max_coverage(members: DataFrame, limit: int) -> list[Pick]:
    """Greedily select up to ``limit`` choices, each time taking the one with the largest uncovered weight.

    ``members`` has one row per ``choice`` and ``item``, with the item's non-negative ``weight``.
    Ties go to the smallest choice, and selection stops when no choice has a positive gain.

    Marginal gains never increase, so one pass over the data can yield several picks. Each pass
    shortlists the top choices and aggregates their items by which of those choices cover them.
    Picks are made from these aggregates for as long as they outrank the best choice outside the
    shortlist. The result is identical to running one pass per pick.
    """
    picks: list[Pick] = []
    while len(picks) < limit:
        members = checkpoint(members)
        gains = aggregate(
            members, ["choice"], "count(*) AS items", "sum(weight) AS gain"
        ).filter("gain > 0")
        candidates = [
            Pick(*row)
            for row in gains.orderBy(
                expr(f"-{round_for_ranking('gain')}"), "choice"
            ).take(SHORTLIST_SIZE + 1)
        ]
        if not candidates:
            break
        new_picks = _pick_from_shortlist(
            members, candidates[:SHORTLIST_SIZE], candidates[SHORTLIST_SIZE:]
        )[: limit - len(picks)]
        picks += new_picks
        covered = members.filter(
            col("choice").isin([pick.choice for pick in new_picks])
        ).select("item")
        members = members.join(covered, "item", "left_anti")
    return picks


def _pick_from_shortlist(
    members: DataFrame, shortlist: list[Pick], excluded: list[Pick]
) -> list[Pick]:
    choices = [pick.choice for pick in shortlist]
    shortlisted = members.withColumn(
        "position", array_position(lit(choices), col("choice"))
    ).filter("position > 0")
    items = aggregate(
        shortlisted,
        ["item", "weight"],
        "bit_or(shiftleft(1, int(position) - 1)) AS covered_by",
    )
    groups = aggregate(items, ["covered_by"], "count(*)", "sum(weight)").collect()
    covered_by, counts, weights = (
        np.array(column) for column in zip(*groups, strict=True)
    )

    picks, best = [], shortlist[0]
    while not picks or (
        best.gain > 0
        and all(best.precedence() < other.precedence() for other in excluded)
    ):
        picks.append(best)
        covered_by[(covered_by >> choices.index(best.choice)) & 1 == 1] = 0
        coverage_masks = (
            (choice, (covered_by >> bit) & 1 == 1) for bit, choice in enumerate(choices)
        )
        candidates = (
            Pick(choice, int(counts[mask].sum()), float(weights[mask].sum()))
            for choice, mask in coverage_masks
        )
        best = min(candidates, key=Pick.precedence)
    return picks
