"""Exact prefix filter for pruning sets that overlap but miss the similarity threshold, such as templated pages.

With elements sorted by ascending frequency, two similar sets must share an element in their prefixes, and enough
elements must follow it in both (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Elements unique to a set sort first, so a shared template alone generates no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.llm.shuffles import settle, with_group_aggregates


def build_prefix_postings(set_elements: DataFrame, percent: int) -> DataFrame:
    """Build postings (``bucket``, ``node``, ``size``) in which similar sets from different components share a bucket.

    ``set_elements`` has a row per ``node`` and ``element`` (duplicates are allowed), with the node's ``component``.
    Two sets are similar if their Jaccard similarity is at least ``percent``.
    """
    deduplicated = (
        set_elements.select("node", "component", "element")
        .repartition("node")
        .distinct()
    )
    with_set_sizes = settle(
        deduplicated.selectExpr("*", "count(*) OVER (PARTITION BY node) AS elements")
    )
    shared_elements = with_group_aggregates(
        with_set_sizes,
        ["element"],
        "count(*) AS holders",
        spread_by="node",
        having="holders > 1",
    )
    # If this is the rarest element two sets share, their overlap is bounded by each set's suffix length from here.
    suffix_length = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, element)"
    )
    ranked = shared_elements.selectExpr(
        "*",
        f"{100 + percent}L * {suffix_length} DIV {percent} - elements AS largest_partner",
    )
    prefixes = settle(ranked.filter(f"100 * largest_partner >= {percent} * elements"))

    bound_exprs = "min(elements) AS smallest", "max(largest_partner) AS largest"
    with_bounds = with_group_aggregates(
        prefixes, ["element"], *bound_exprs, spread_by="node"
    )
    candidates = settle(
        with_bounds.filter("smallest <= largest_partner AND elements <= largest")
    )
    bucket_aggs = "count(*) AS size", "min(component) < max(component) AS is_open"
    postings = with_group_aggregates(
        candidates, ["element"], *bucket_aggs, spread_by="node", having="is_open"
    )
    return settle(postings.selectExpr("element AS bucket", "node", "size"))
