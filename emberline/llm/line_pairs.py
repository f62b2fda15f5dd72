"""Compute exact Jaccard similarity for isolated pairs: two lines that share LSH bands only with each other.

An isolated pair is either a complete connected component or not a match, so it needs no hub, blocking or
union-find. Its shingles are compared as two arrays in one row, which is much cheaper than grouping by shingle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate, with_computed_once
from emberline.llm.line_signatures import explode_shingle_batches

# Arrays within a row cannot spill to disk, so longer lines are compared in blocks.
MOST_PAIRED_BYTES = 1 << 20


def with_pair_ids(distinct_lines: DataFrame) -> DataFrame:
    """Return each ``node`` and ``line`` with its ``pair`` id, or null if it is unpaired.

    ``distinct_lines`` has one row per node. ``lists`` is a hash of the node's posting lists if each contains
    exactly two nodes, and null otherwise. Two nodes with the same non-null hash have no other candidates.
    """
    size_checked_df = distinct_lines.selectExpr(
        "node",
        "line",
        f"IF(octet_length(line) <= {MOST_PAIRED_BYTES}, lists, NULL) AS lists",
    )
    is_paired = "count(lists) OVER (PARTITION BY coalesce(lists, node)) = 2"
    return size_checked_df.selectExpr(
        "node", "line", f"IF({is_paired}, lists, NULL) AS pair"
    )


def find_similar_pairs(
    paired_lines: DataFrame, shingle_chars: int, percent: int, tasks: int
) -> DataFrame:
    """Return ``node`` and ``component`` for both lines of each ``pair`` whose Jaccard similarity reaches ``percent``."""
    shingle_batches = explode_shingle_batches(
        paired_lines.repartition(tasks, "pair"), shingle_chars
    )
    shingle_sets = aggregate(
        shingle_batches,
        ["pair", "node"],
        "array_distinct(flatten(collect_list(elements))) AS elements",
    )
    pairs = aggregate(
        shingle_sets,
        ["pair"],
        "collect_list(node) AS nodes",
        "collect_list(elements) AS sets",
    )
    compared_pairs = with_computed_once(
        pairs, unshared="bigint(size(array_except(sets[0], sets[1])))"
    )
    similar_pairs = compared_pairs.filter(
        f"100 * (size(sets[0]) - unshared) >= {percent} * (size(sets[1]) + unshared)"
    )
    return similar_pairs.selectExpr(
        "explode(nodes) AS node", "array_min(nodes) AS component"
    )
