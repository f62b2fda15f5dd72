"""Build validity periods from state histories, and join periods that overlap.

A history row has a key and a ``since`` timestamp, which is null for the initial state. A period is the half-open
interval from ``valid_from`` to ``valid_to``, where null means unbounded. Histories can be heavily skewed, so no
window sorts all rows of a key. Rows are sorted within hourly spans, and only the span summaries are sorted per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate, with_computed_once
from emberline.operators.skew import salted_join

SPAN_SECONDS = 3600
_SPAN_EXPR = (
    f"coalesce(floor(unix_seconds(since) / {SPAN_SECONDS}), {-(2**62)}) AS span"
)
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Timestamps are encoded as microseconds, offset so that they all fall between 0 and this value.
_END_OF_TIME = 2**62 - 1
# Bucket size per level, as log2 of microseconds: the full range, 51 days, 19 hours, 18 minutes and so on.
_TIME_BUCKET_BITS = (62, 42, 36, 30, 24, 18, 12, 6)
TIME_BUCKET = "era"


def build_periods(states: DataFrame, key: str, value_col: str) -> DataFrame:
    """Collapse each key's consecutive equal, non-null ``value_col`` values into periods, numbered by ``period_no`` from 1.

    ``states`` must have one row per key and timestamp.
    """
    row_window = f"PARTITION BY {key}, span ORDER BY since"
    span_window = f"PARTITION BY {key} ORDER BY span"
    history = states.selectExpr(key, "since", f"{value_col} AS state", _SPAN_EXPR)
    history = history.selectExpr(
        "*", f"lag(struct(state)) OVER ({row_window}) AS previous"
    )
    changed_in_span = "previous IS NOT NULL AND NOT state <=> previous.state"
    span_summaries = (
        aggregate(
            history,
            [key, "span"],
            "min(struct(since, state)) AS opening",
            "max(struct(since, state)).state AS closing",
            f"count_if({changed_in_span} AND state IS NOT NULL) AS inner_starts",
            f"min(IF({changed_in_span}, since, NULL)) AS inner_change",
        )
        .selectExpr("*", f"lag(closing) OVER ({span_window}) AS on_entry")
        .selectExpr("*", "NOT opening.state <=> on_entry AS opens_anew")
        .selectExpr(
            key,
            "span",
            "on_entry",
            f"sum(inner_starts + int(opens_anew AND opening.state IS NOT NULL)) OVER ({span_window} {_PRECEDING_ROWS_FRAME}) AS earlier",
            f"min(IF(opens_anew, opening.since, inner_change)) OVER ({span_window} DESC {_PRECEDING_ROWS_FRAME}) AS later_change",
        )
    )
    changes = history.join(span_summaries, [key, "span"]).filter(
        "NOT state <=> IF(previous IS NULL, on_entry, previous.state)"
    )
    return changes.selectExpr(
        key,
        f"int(coalesce(earlier, 0) + count(state) OVER ({row_window})) AS period_no",
        f"state AS {value_col}",
        "since AS valid_from",
        f"coalesce(lead(since) OVER ({row_window}), later_change) AS valid_to",
    ).filter(f"{value_col} IS NOT NULL")


def build_true_periods(states: DataFrame, key: str) -> DataFrame:
    """Return the periods during which the ``holds`` column is true. See ``build_periods``."""
    return build_periods(
        states.selectExpr(key, "since", "nullif(holds, false) AS holds"), key, "holds"
    ).drop("holds")


def count_active_periods(
    periods: DataFrame, key: str, flag_cols: Sequence[str]
) -> DataFrame:
    """Count a key's active periods for each flag, at every timestamp where one of its periods starts or ends.

    ``flag_cols`` names boolean columns of ``periods``.
    """
    events = periods.selectExpr(
        "*", "stack(2, valid_from, 1, valid_to, -1) AS (since, sign)"
    )
    deltas = aggregate(
        events.filter("sign > 0 OR since IS NOT NULL").selectExpr("*", _SPAN_EXPR),
        [key, "span", "since"],
        *(f"sum(IF({flag}, sign, 0)) AS {flag}" for flag in flag_cols),
    )
    offset_exprs = (
        f"sum({flag}) OVER (PARTITION BY {key} ORDER BY span) - {flag} AS {flag}_before"
        for flag in flag_cols
    )
    span_totals = aggregate(
        deltas, [key, "span"], *(f"sum({flag}) AS {flag}" for flag in flag_cols)
    )
    span_offsets = span_totals.selectExpr(key, "span", *offset_exprs)
    totals = (
        f"{flag}_before + sum({flag}) OVER (PARTITION BY {key}, span ORDER BY since) AS {flag}"
        for flag in flag_cols
    )
    return deltas.join(span_offsets, [key, "span"]).selectExpr(key, "since", *totals)


def assign_time_buckets(periods: DataFrame, side: str) -> DataFrame:
    """Prepare the ``'left'`` or ``'right'`` side of an equi-join on ``TIME_BUCKET`` that matches overlapping periods.

    Like bounding boxes in the spatial grid, each period has a base level (``home``), the finest whose
    buckets are at least as long as the period, and is replicated to all coarser levels. Two periods match
    only at the base level of the longer one, so a frequently changing key is not compared with its
    neighbour's entire history.
    """
    start, end = (
        f"unix_micros(valid_{bound}) + {_END_OF_TIME // 2}" for bound in ("from", "to")
    )
    with_bounds = with_computed_once(
        periods,
        **{
            f"{side}_first": f"coalesce({start}, 0L)",
            f"{side}_last": f"coalesce({end}, {_END_OF_TIME}) - 1",
        },
    )
    base_level = " + ".join(
        f"int({side}_last - {side}_first < {2**bits})" for bits in _TIME_BUCKET_BITS[1:]
    )
    # Lane 2n joins left periods with base level n to all right periods at that level. Lane 2n + 1 joins left periods
    # replicated from finer levels to right periods with base level n.
    lane_filter = (
        "(lane % 2 = 0) = (lane >= 2 * home)"
        if side == "left"
        else "lane % 2 = 0 OR lane > 2 * home"
    )
    lanes = (
        with_computed_once(with_bounds, home=base_level)
        .selectExpr("*", "explode(sequence(0, 2 * home + 1)) AS lane")
        .filter(lane_filter)
    )
    with_bits = with_computed_once(
        lanes,
        bits=f"array({', '.join(map(str, _TIME_BUCKET_BITS))})[shiftright(lane, 1)]",
    )
    bucket_ids = (
        f"sequence(shiftright({side}_first, bits), shiftright({side}_last, bits))"
    )
    return with_bits.selectExpr(
        "* EXCEPT (valid_from, valid_to, home, lane, bits)",
        f"explode(transform({bucket_ids}, n -> named_struct('lane', lane, 'bits', bits, 'number', n))) AS {TIME_BUCKET}",
    )


def period_overlap_condition(bucket_col: str) -> str:
    """Return a SQL predicate that is true if two periods overlap and the overlap starts in the joined bucket.

    Both sides must come from ``assign_time_buckets``.
    """
    start = "greatest(left_first, right_first)"
    return f"{start} <= least(left_last, right_last) AND shiftright({start}, {bucket_col}.bits) = {bucket_col}.number"


def intersect_periods(pairs: DataFrame) -> DataFrame:
    """Replace the columns added by ``assign_time_buckets`` with the intersection of the two periods."""
    start = "nullif(greatest(left_first, right_first), 0)"
    end = f"nullif(least(left_last, right_last) + 1, {_END_OF_TIME})"
    return pairs.selectExpr(
        f"* EXCEPT ({TIME_BUCKET}, left_first, left_last, right_first, right_last)",
        f"timestamp_micros({start} - {_END_OF_TIME // 2}) AS valid_from",
        f"timestamp_micros({end} - {_END_OF_TIME // 2}) AS valid_to",
    )


def clip_to_periods(facts: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Clip the periods in ``facts``, which may have hot keys, to the ``periods`` with the same key."""
    join_key_expr = f"struct({key}, {TIME_BUCKET}) AS slot"
    lookup = assign_time_buckets(periods, "right").selectExpr(
        join_key_expr, "right_first", "right_last"
    )
    joined = salted_join(
        assign_time_buckets(facts, "left").selectExpr("*", join_key_expr),
        lookup,
        "slot",
    )
    return intersect_periods(
        joined.filter(period_overlap_condition(TIME_BUCKET)).drop("slot")
    )
