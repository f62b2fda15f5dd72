"""Audit filter interactions: removals under every ordering, unique failures and labelled documents lost.

All filters are evaluated once per document to produce a bitmask of failures. Documents with the same
bitmask have the same outcome under every ordering, so only the per-bitmask counts are expanded across
the orderings, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate, with_computed_once, text
from emberline.llm.documents import TEXT_BYTES
from emberline.llm.shuffles import skew_safe_join, settle, with_group_aggregates
from emberline.llm.transducer import (
    COUNT_COLUMNS,
    DEFAULT_TRANSDUCER,
    Transducer,
    compute_text_stats,
)

# Maps each filter's letter to its failure condition, a SQL predicate on the output of ``measure_documents``.
STANDARD_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
# Seven filters already produce 5,040 orderings.
MAX_FILTERS = 7


def measure_documents(
    docs: DataFrame, part: str = "source", transducer: Transducer = DEFAULT_TRANSDUCER
) -> DataFrame:
    """Return ``doc_id``, the ``part`` column cast to string, the transducer's counts and ``is_copy`` for each row.

    ``is_copy`` flags exact duplicates: rows with the same text as a row with a smaller id in any part,
    compared by SHA-256. Rows that tie for the smallest id (including repeated rows) and rows with a null
    id are never flagged. A null text or part is treated as an empty string, long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    digest_expr = f"coalesce(unhex(sha2({TEXT_BYTES}, 256)), X'') AS digest"
    texts = docs.selectExpr(
        "doc_id", f"coalesce(string(`{part}`), '') AS part", digest_expr, "text"
    )
    stats_df = settle(
        compute_text_stats(texts, ["doc_id", "part", "digest"], transducer)
    )
    stats_with_id_range = with_group_aggregates(
        stats_df,
        ["digest"],
        "min(doc_id) AS first_id",
        "max(doc_id) AS last_id",
        spread_by="doc_id",
        having="first_id < last_id",
        how="left",
    )
    return stats_with_id_range.selectExpr(
        "doc_id",
        "part",
        *COUNT_COLUMNS,
        "coalesce(doc_id > first_id, false) AS is_copy",
    )


def count_failure_patterns(
    measurements: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
) -> DataFrame:
    """Count all ``documents``, ``good`` documents and ``toxic`` documents per ``part`` and ``failures`` bitmask.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A document is good or toxic if any of its labels
    has 1 in the corresponding column; unlabelled documents are neither. A condition that evaluates to
    null does not count as a failure.
    """
    bit_exprs = (
        f"IF({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(filters.values())
    )
    failures_df = measurements.selectExpr(
        "doc_id", "part", f"{' | '.join(bit_exprs)} AS failures", "hash(*) AS spread"
    )
    label_flags = aggregate(
        labels,
        ["doc_id"],
        "bool_or(quality = 1) AS is_good",
        "bool_or(toxic = 1) AS is_toxic",
    )
    return aggregate(
        skew_safe_join(settle(failures_df), label_flags, "doc_id", "spread", "left"),
        ["part", "failures"],
        "count(*) AS documents",
        "count_if(is_good) AS good",
        "count_if(is_toxic) AS toxic",
    )


def audit_filter_orders(
    patterns: DataFrame, filters: Mapping[str, str] = STANDARD_FILTERS
) -> DataFrame:
    """Return document counts, including zeros, per ``part``, ``filter_order`` and one-based ``step``.

    * ``kept``: documents remaining after the step.
    * ``removed``: documents removed by the step; ``good_lost`` and ``toxic_lost`` count the good and toxic ones.
    * ``redundant``: documents that fail the step's filter but were removed earlier.
    * ``unique_fails``: documents that fail only that filter.
    * ``shapley``: documents removed by that filter, summed over all orderings. Divide by the number
      of orderings to get the filter's Shapley value.
    """
    letters = "".join(filters)
    if (
        any(len(letter) != 1 for letter in filters)
        or not 0 < len(letters) <= MAX_FILTERS
    ):
        raise ValueError(
            f"Expected 1 to {MAX_FILTERS} filters, each named by one letter, but got {list(filters)}"
        )
    order_literals = ", ".join(text("".join(order)) for order in permutations(letters))
    orders_df = patterns.selectExpr(
        "*", f"explode(array({order_literals})) AS filter_order"
    )
    # exit_step is the step that removes a pattern, or the last step plus one if it passes every filter.
    failure_step_exprs = (
        f"IF(getbit(failures, {bit}) = 1, instr(filter_order, {text(letter)}), NULL)"
        for bit, letter in enumerate(letters)
    )
    steps_df = with_computed_once(
        orders_df,
        exit_step=f"least({len(letters) + 1}, {', '.join(failure_step_exprs)})",
    ).selectExpr("*", f"explode(sequence(1, {len(letters)})) AS step")
    filter_bit_expr = f"instr({text(letters)}, substring(filter_order, step, 1)) - 1"
    shapley_weight_expr = (
        f"{math.factorial(len(letters))} DIV greatest(1, bit_count(failures))"
    )
    metrics = {
        "kept": ("documents", "exit_step > step"),
        "removed": ("documents", "exit_step = step"),
        "redundant": ("documents", "fails AND exit_step < step"),
        "unique_fails": ("documents", "fails AND bit_count(failures) = 1"),
        "good_lost": ("good", "exit_step = step"),
        "toxic_lost": ("toxic", "exit_step = step"),
        "shapley": (f"documents * ({shapley_weight_expr})", "fails"),
    }
    return aggregate(
        with_computed_once(steps_df, fails=f"getbit(failures, {filter_bit_expr}) = 1"),
        ["part", "filter_order", "step"],
        *(
            f"sum(IF({condition}, {value}, 0)) AS {name}"
            for name, (value, condition) in metrics.items()
        ),
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    part: str = "source",
) -> DataFrame:
    """Measure all documents and run ``audit_filter_orders`` on their failure patterns.

    To try several filter sets on the same corpus, persist the output of ``measure_documents`` instead.
    """
    return audit_filter_orders(
        count_failure_patterns(measure_documents(docs, part), labels, filters), filters
    )
