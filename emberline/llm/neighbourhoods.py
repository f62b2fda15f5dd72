"""Cluster posting lists into connected components using block-wise comparisons within tasks.

Each set is a *node* with a non-negative ID, and each posting list is keyed by ``bucket``. Any two nodes that
share enough lists are compared in some block, unless they are already known to be connected. Candidate pairs
are never materialized: a node is shuffled once to each of its blocks. A *visitor* is a node replicated to a
block only to probe that block's members.

1. Assign each node to a *hub*, the most central node with which it shares enough lists. Split each hub's nodes
   into blocks and replicate the hub to all of them. This connects a large near-duplicate cluster in linear time.
2. Form *groups*: one per component, plus one per hub for the *unmatched* nodes that it did not connect. Split
   the groups by set size. If two groups share enough lists and their set sizes allow a match, replicate the
   nodes of the smaller group to the blocks of the larger one (the *host*).
3. If that would replicate many nodes to many blocks, as with unmatched documents that share a template, rebuild
   the affected groups' posting lists with an exact prefix filter instead and repeat the first two steps on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from emberline.functions.sql import aggregate, union_all
from emberline.llm import shuffles
from emberline.llm.components import connected_components
from emberline.llm.prefix_filter import build_prefix_postings
from emberline.llm.shuffles import (
    is_broadcastable,
    skew_safe_join,
    bloom_prefilter,
    settle,
    with_group_aggregates,
)

# Above this many comparisons per node, or groups per posting list, the prefix filter finds the same links more cheaply.
MOST_COMPARISONS = 256
# Raises the limit for connected hosts, whose visitors are usually too similar for the prefix filter to prune.
_OVERSIZE_FACTOR = 16
# Maximum ratio between set sizes within a group.
_SIZE_BUCKET_RATIO = 1.1

DataFrameTransform = Callable[[DataFrame], DataFrame]


def filter_shared_postings(
    postings: DataFrame, broadcast_threshold: int = 2
) -> DataFrame:
    """Keep the (``node``, ``bucket``) postings whose list has more than one node, and add the list's ``size``.

    Two-node lists are recovered from the aggregation without a join. Lists with more than ``broadcast_threshold``
    nodes use a broadcast join, limited to the largest if they do not all fit. This removes hot keys from the
    shuffle join for the remaining lists, and a Bloom filter keeps the many single-node lists out of that shuffle.
    """
    bucket_stats = aggregate(
        postings,
        ["bucket"],
        "count(*) AS size",
        "min(node) AS lowest",
        "max(node) AS highest",
    )
    shared_buckets = settle(bucket_stats.filter("size > 1"))
    join_buckets = shared_buckets.filter("size > 2").select("bucket", "size")
    bucket_count, posting_count = join_buckets.selectExpr(
        "count(*)", "sum(size)"
    ).first()
    # This bounds the broadcast size: at most n buckets can each hold more than 1/n of the postings.
    size_cutoff = max(
        broadcast_threshold,
        (
            posting_count // shuffles.BROADCAST_ROWS
            if bucket_count > shuffles.BROADCAST_ROWS
            else 0
        ),
    )
    hot_buckets = broadcast(join_buckets.filter(f"size > {size_cutoff}"))
    parts = [
        shared_buckets.filter("size = 2").selectExpr(
            "bucket", "explode(array(lowest, highest)) AS node", "size"
        ),
        postings.join(hot_buckets, "bucket"),
    ]
    if size_cutoff > 2:
        small_buckets = join_buckets.filter(f"size <= {size_cutoff}")
        candidates = bloom_prefilter(
            postings, small_buckets, "xxhash64(bucket)", bucket_count
        )
        parts.append(
            candidates.join(hot_buckets, "bucket", "left_anti").join(
                small_buckets, "bucket"
            )
        )
    return union_all(parts)


def cluster_by_postings(
    postings: DataFrame,
    min_shared: int,
    find_links: DataFrameTransform,
    block_size: int,
    percent: int,
    find_visitor_links: DataFrameTransform | None = None,
    elements: DataFrameTransform | None = None,
    connected: DataFrame | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for every linked node.

    ``postings`` has columns ``node``, ``bucket`` and ``size``, and should already be materialized with ``settle``.

    ``find_links`` takes rows of ``block``, ``node``, ``component`` and ``is_visitor``. It must return edges
    (``a``, ``b``) that connect each node to every similar non-visitor in its block. A block holds up to about
    ``block_size`` non-visitors. A self-loop may report the ``size`` of a node's set, which is used to skip sets
    too large or too small to reach a Jaccard similarity of ``percent``.

    Few comparisons in step 2 yield a new edge, so ``find_visitor_links`` may replace ``find_links`` there. It also
    receives each row's ``size`` and only needs to connect the visitors.

    ``elements`` explodes rows with a ``node`` into one row per ``element`` of its set, for step 3.
    Nodes in ``connected`` already have a known ``component`` and ``size``, and skip step 1.
    """
    pending_postings = (
        postings if connected is None else postings.join(connected, "node", "left_anti")
    )
    hub_assignments = settle(
        _with_group_counts(_assign_hubs(pending_postings, min_shared), block_size)
    )
    block_members = _assign_home_blocks(
        hub_assignments.filter("node != group").selectExpr("*", "node AS component"),
        "group",
    )
    hubs = block_members.selectExpr(
        "block", "group AS node", "group AS component", "true AS is_visitor"
    ).distinct()
    hub_links = settle(find_links(block_members.drop("group").union(hubs)))
    if connected is not None:
        known_links = connected.selectExpr(
            "node AS a", "explode(array_distinct(array(node, component))) AS b", "size"
        )
        hub_links = hub_links.unionByName(known_links)
        hub_assignments = union_all(
            [hub_assignments, connected.selectExpr("node", "node AS group")]
        )
    components = settle(connected_components(hub_links.filter("a != b")))

    regrouped = _regroup_by_size(
        hub_assignments,
        components,
        hub_links.filter("a = b").selectExpr("a AS node", "size"),
    )
    bound_exprs = "min(size) AS smallest", "max(size) AS largest", "min(node) AS first"
    grouped = settle(_with_group_counts(regrouped, block_size, *bound_exprs))
    comparisons = settle(
        _plan_group_comparisons(
            postings, grouped, min_shared, percent, elements is not None
        )
    )
    visitor_count = "double(sum(members))"
    host_count = "max(hosted)"
    cost_limit = f"{MOST_COMPARISONS} * IF(max(host_kin) < 0, 1, {_OVERSIZE_FACTOR})"
    is_costly = f"bool_or(is_crowded) OR {visitor_count} * {host_count} > {cost_limit} * ({visitor_count} + {host_count})"
    host_costs = aggregate(
        comparisons,
        ["host"],
        f"{elements is not None} AND ({is_costly}) AS is_costly",
        "count(*) AS visits",
    )
    counts_by_cost = dict(host_costs.groupBy("is_costly").sum("visits").collect())
    links = [components.toDF("a", "b")]
    cheap_comparisons = comparisons
    if counts_by_cost.get(True):
        flagged = settle(skew_safe_join(comparisons, host_costs, "host", "group"))
        cheap_comparisons = flagged.filter("NOT is_costly")
        costly_groups = (
            flagged.filter("is_costly")
            .selectExpr("explode(array(group, host)) AS group")
            .distinct()
        )
        costly_nodes = skew_safe_join(
            grouped, costly_groups, "group", "node", "left_semi"
        )
        if not (
            prefixes := build_prefix_postings(
                elements(costly_nodes.select("node", "component")), percent
            )
        ).isEmpty():
            connected_nodes = settle(
                grouped.filter("kin >= 0 AND members > 1").join(
                    prefixes.select("node"), "node", "left_semi"
                )
            )
            prefix_components = cluster_by_postings(
                prefixes,
                1,
                find_links,
                block_size,
                percent,
                find_visitor_links,
                connected=connected_nodes,
            )
            links.append(prefix_components.toDF("a", "b"))
    if counts_by_cost.get(False):
        block_assignments = _visited(
            grouped, cheap_comparisons, counts_by_cost[False] <= shuffles.BROADCAST_ROWS
        )
        links.append(
            settle(
                (find_visitor_links or find_links)(block_assignments)
                .filter("a != b")
                .select("a", "b")
            )
        )
    return (
        settle(connected_components(union_all(links))) if len(links) > 1 else components
    )


def _assign_hubs(postings: DataFrame, min_shared: int) -> DataFrame:
    """Return each ``node`` with its hub (possibly itself) as ``group``. Centrality is the total size of its lists."""
    scored = postings.selectExpr(
        "node", "bucket", "sum(size) OVER (PARTITION BY node) AS centrality"
    )
    with_centres = with_group_aggregates(
        scored, ["bucket"], "max(struct(centrality, node)) AS centre", spread_by="node"
    )
    hub_candidates = aggregate(
        with_centres.repartition("node"), ["node", "centre"], "count(*) AS lists"
    )
    return aggregate(
        hub_candidates,
        ["node"],
        f"coalesce(max(IF(lists >= {min_shared}, centre, NULL)).node, node) AS group",
    )


def _with_group_counts(
    nodes: DataFrame, block_size: int, *extra_aggs: str
) -> DataFrame:
    count_exprs = (
        "count(*) AS members",
        f"1 + (count(*) - 1) DIV {block_size} AS blocks",
    )
    return with_group_aggregates(
        nodes, ["group"], *count_exprs, *extra_aggs, spread_by="node"
    )


def _regroup_by_size(
    hub_assignments: DataFrame, components: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Assign each ``node`` a new ``group`` by size bucket and ``kin``: its component, or ``~hub`` (< 0) if unmatched."""
    can_broadcast = is_broadcastable(hub_assignments)
    joined = hub_assignments
    for lookup in (sizes, components):
        joined = joined.join(
            broadcast(lookup) if can_broadcast else lookup, "node", "left"
        )
    joined = skew_safe_join(
        joined,
        components.toDF("group", "of_hub"),
        "group",
        "node",
        "left",
        can_broadcast,
    )
    component_expr = "coalesce(component, node)"
    cluster_expr = f"IF(node = group OR component = of_hub, {component_expr}, ~group)"
    group_expr = f"xxhash64({cluster_expr}, floor(log({_SIZE_BUCKET_RATIO}D, size)))"
    return joined.selectExpr(
        "node",
        "size",
        f"{component_expr} AS component",
        f"{cluster_expr} AS kin",
        f"{group_expr} AS group",
    )


def _plan_group_comparisons(
    postings: DataFrame,
    grouped: DataFrame,
    min_shared: int,
    percent: int,
    can_filter: bool,
) -> DataFrame:
    """Return the (``group``, ``host``) pairs to compare.

    A hub's unmatched nodes may not have been compared yet, so their groups are also paired with each other and
    with themselves. If the prefix filter is available, the groups of an oversized posting list are not paired.
    Each is emitted as a self-pair flagged ``is_crowded`` instead.
    """
    group_struct = "struct(members, group, kin, blocks, smallest, largest, first)"
    bucket_groups = (
        postings.join(grouped, "node")
        .selectExpr("bucket", f"{group_struct} AS guest")
        .distinct()
    )
    is_oversized = f"{can_filter} AND count(*) > {MOST_COMPARISONS} AS is_crowded"
    bucket_groups = settle(
        with_group_aggregates(
            bucket_groups, ["bucket"], is_oversized, spread_by="guest.group"
        )
    )
    small_buckets = bucket_groups.filter("NOT is_crowded").select("bucket", "guest")

    needs_comparison = "guest.kin != host.kin OR guest.kin < 0 AND (guest.group != host.group OR host.members > 1)"
    # A hub in a singleton group has already been compared with each of its unmatched nodes.
    already_compared = "guest.members = 1 AND host.kin = ~guest.first OR host.members = 1 AND guest.kin = ~host.first"
    sizes_compatible = f"100 * least(guest.largest, host.largest) >= {percent} * greatest(guest.smallest, host.smallest)"
    bucket_pairs = small_buckets.join(
        small_buckets.toDF("bucket", "host"), "bucket"
    ).filter(
        f"guest <= host AND ({needs_comparison}) AND NOT ({already_compared}) AND coalesce({sizes_compatible}, true)"
    )
    host_cols = (
        "host.group AS host",
        "host.blocks AS host_blocks",
        "host.members AS hosted",
        "host.kin AS host_kin",
    )
    group_pairs = bucket_pairs.selectExpr("guest.group", "guest.members", *host_cols)
    candidate_pairs = aggregate(
        group_pairs, group_pairs.columns, "count(*) AS lists"
    ).filter(f"lists >= {min_shared}")
    self_pairs = bucket_groups.filter("is_crowded").selectExpr(
        "guest.group", "guest.group AS host", "is_crowded"
    )
    return union_all(
        [candidate_pairs.selectExpr("*", "false AS is_crowded"), self_pairs]
    )


def _visited(grouped: DataFrame, visits: DataFrame, are_few: bool) -> DataFrame:
    """Return the host groups' block assignments, with each visitor replicated to every block of its host."""
    hosts = skew_safe_join(
        grouped,
        visits.selectExpr("host AS group"),
        "group",
        "node",
        "left_semi",
        are_few,
    )
    visitors = skew_safe_join(
        grouped,
        visits.select("group", "host", "host_blocks"),
        "group",
        "node",
        are_few=are_few,
    )
    replicas = visitors.selectExpr(
        "*", "explode(sequence(0, host_blocks - 1)) AS part"
    ).selectExpr(
        "xxhash64(host, part) AS block",
        "node",
        "component",
        "true AS is_visitor",
        "size",
    )
    return _assign_home_blocks(hosts, "size").union(replicas)


def _assign_home_blocks(nodes: DataFrame, *kept: str) -> DataFrame:
    block_expr = "xxhash64(group, pmod(hash(node), blocks)) AS block"
    return nodes.selectExpr(
        block_expr, "node", "component", "false AS is_visitor", *kept
    )
