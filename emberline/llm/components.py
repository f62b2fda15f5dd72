"""Union-find over an edge list, using only DataFrame operations."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate
from emberline.llm import shuffles
from emberline.llm.shuffles import skew_safe_join, stored

_LINKS_PER_FILE = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``bigint`` columns ``a`` and ``b`` with its ``component``, the id of one member node.

    In each round, every root is hooked to the lowest-ranked node among itself and its neighbours, and edges
    are rewritten to connect the new roots. This contracts a star within two rounds. The ranking is then
    re-randomised, so that chains also shrink by a constant fraction. Finally, paths are compressed from the
    last round back to the first. Each round is materialised as a table, which also keeps size estimates accurate.
    """
    edges = stored(edges.select("a", "b"))
    edge_count, rounds = edges.count(), []
    while edge_count or not rounds:
        num_files = 1 + edge_count // _LINKS_PER_FILE
        can_broadcast = 2 * edge_count <= shuffles.BROADCAST_ROWS
        rank_mask = f"{random.Random(len(rounds) // 2).getrandbits(63)}L"
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least(a ^ {rank_mask}, b ^ {rank_mask}) AS rank",
        )
        parents = stored(
            aggregate(
                endpoints, ["node"], f"min(rank) ^ {rank_mask} AS parent"
            ).coalesce(num_files)
        )
        rounds.append((parents, can_broadcast))
        for join_key, other_col in ("ab", "ba"):
            with_parents = skew_safe_join(
                edges,
                parents.withColumnRenamed("node", join_key),
                join_key,
                "a, b",
                are_few=can_broadcast,
            )
            edges = with_parents.selectExpr(f"parent AS {join_key}", other_col)
        remaining_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = stored(remaining_edges.distinct().coalesce(num_files))
        edge_count = edges.count()

    roots, can_broadcast = rounds.pop()
    for parents, can_broadcast_parents in reversed(rounds):
        root_lookup = roots.selectExpr("node AS parent", "parent AS root")
        compressed = skew_safe_join(
            parents, root_lookup, "parent", "node", "left", can_broadcast
        )
        roots = compressed.selectExpr("node", "coalesce(root, parent) AS parent")
        can_broadcast = can_broadcast_parents
    return roots.withColumnRenamed("parent", "component")
