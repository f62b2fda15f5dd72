"""Connected components and shortest paths in the polygon adjacency graph.

Paths can span the whole map, so advancing one edge per Spark job would take thousands of jobs.
The edges are instead range-partitioned along a Z-order curve into *blocks* of bounded size.
Each task solves its block in memory, and Spark reconciles only the nodes that blocks share.
The edges of a high-degree node are split across blocks like any others.

The edge list, ``links``, has the columns ``a``, ``b`` and ``place``, the Z-order index. It is read
several times, so pass it from a checkpoint or a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.batches import expand_ranges, start_offsets
from emberline.functions.geohash import cell_degrees, z_order
from emberline.functions.outlines import first_point
from emberline.functions.sql import (
    Point,
    aggregate,
    is_in,
    with_computed_once,
    union_all,
)
from emberline.operators.grid import Grid
from emberline.operators.spatial_join import intersects_join
from emberline.runtime import checkpoint

LINKS_PER_BLOCK = 1_000_000
_LOCALITY_BITS = 16


def build_adjacency_edges(shapes: DataFrame) -> DataFrame:
    """Return one edge per pair of distinct polygons that intersect. ``shapes`` needs ``id_polygon`` and ``geom``."""
    grid = Grid(cell_degrees(_LOCALITY_BITS))
    anchor_exprs = (
        f"{grid.index(coordinate)} AS anchor_{axis}"
        for axis, coordinate in first_point("geom")._asdict().items()
    )
    left = shapes.selectExpr("id_polygon AS a", "geom")
    right = shapes.selectExpr("id_polygon AS b", *anchor_exprs, "geom")
    pairs = intersects_join(left, right, where="a < b")
    return pairs.selectExpr(
        "a", "b", f"{z_order(Point('anchor_x', 'anchor_y'), _LOCALITY_BITS)} AS place"
    )


def connected_components(
    links: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest node id it is connected to.

    Each block contracts its local components to their smallest nodes. Nodes shared between blocks
    connect those roots, which gives a much smaller graph for the next iteration.
    """
    node_type = dict(links.dtypes)["a"]
    block_count = max(
        links.sparkSession.sparkContext.defaultParallelism,
        _count_required_blocks(links, links_per_block),
    )
    labels_by_level = []
    while block_count:
        contracted = _partition_edges(links, block_count).mapInArrow(
            _contract_components, f"node {node_type}, root {node_type}, place bigint"
        )
        # A node has at most one root per block.
        roots = checkpoint(
            aggregate(
                contracted,
                ["node"],
                "sort_array(collect_set(root)) AS roots",
                "min(place) AS place",
            )
        )
        labels_by_level.append(roots.selectExpr("node", "roots[0] AS component"))
        root_edges = roots.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b", "place"
        )
        links = aggregate(root_edges, ["a", "b"], "min(place) AS place")
        block_count = (
            _count_required_blocks(links, links_per_block) if block_count > 1 else 0
        )

    labels = labels_by_level.pop()
    for fine_labels in reversed(labels_by_level):
        coarse_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = fine_labels.join(coarse_labels, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def compute_shortest_paths(
    links: DataFrame, origins: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return the nearest ``origin`` and its hop count, ``steps``, for each ``node`` reachable from ``origins``.

    ``origins`` has a single column, ``node``. Ties go to the smallest origin. Each iteration searches
    only the blocks with a shared node whose label improved in the previous iteration.
    """
    node_type = dict(links.dtypes)["a"]
    block_count = max(
        links.sparkSession.sparkContext.defaultParallelism,
        _count_required_blocks(links, links_per_block),
    )
    partitioned_edges = checkpoint(
        _partition_edges(links, block_count).selectExpr(
            "a", "b", "spark_partition_id() AS block"
        )
    )
    state_inputs = [
        partitioned_edges.selectExpr("explode(array(a, b)) AS node", "block"),
        origins.selectExpr("node", "0 AS steps", "node AS origin"),
    ]
    state = checkpoint(
        aggregate(
            union_all(state_inputs),
            ["node"],
            "collect_set(block) AS blocks",
            "min(steps) AS steps",
            "min(origin) AS origin",
            "count(steps) > 0 AS is_news",
        )
    )
    while True:
        frontier = state.filter("is_news").selectExpr(
            "explode(blocks) AS block", "node", "steps", "origin"
        )
        active_blocks = frontier.selectExpr("collect_set(block)").first()[0]
        if not active_blocks:
            return state.filter("steps IS NOT NULL").select("node", "steps", "origin")
        block_labels = (
            partitioned_edges.filter(is_in("block", map(str, active_blocks)))
            .groupBy("block")
            .cogroup(frontier.groupBy("block"))
            .applyInArrow(
                _propagate_labels, f"node {node_type}, steps int, origin {node_type}"
            )
        )
        candidates = aggregate(
            block_labels, ["node"], "min(struct(steps, origin)) AS offer"
        )
        is_better = (
            "offer IS NOT NULL AND (steps IS NULL OR offer < struct(steps, origin))"
        )
        state = checkpoint(
            with_computed_once(
                state.join(candidates, "node", "left"), is_better=is_better
            ).selectExpr(
                "node",
                "blocks",
                "IF(is_better, offer.steps, steps) AS steps",
                "IF(is_better, offer.origin, origin) AS origin",
                "is_better AND size(blocks) > 1 AS is_news",
            )
        )


def _count_required_blocks(links: DataFrame, links_per_block: int) -> int:
    return -(-links.count() // links_per_block)


def _partition_edges(links: DataFrame, block_count: int) -> DataFrame:
    return links.repartitionByRange(block_count, "place", "a", "b")


def _index_nodes(links: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct nodes, and both endpoints of each edge as indices into them."""
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    return nodes, endpoints[: len(links)], endpoints[len(links) :]


def _contract_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find a block's connected components by hooking and pointer jumping."""
    block_batches = list(batches)
    if not block_batches:
        return
    links = pa.Table.from_batches(block_batches)
    nodes, a, b = _index_nodes(links)
    root = np.arange(len(nodes))
    z_index = np.zeros(len(nodes), np.int64)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    for endpoint in (a, b):
        np.maximum.at(z_index, endpoint, links["place"].to_numpy())
    node_ids = pa.array(nodes, links["a"].type)
    yield pa.record_batch(
        {"node": node_ids, "root": node_ids.take(root), "place": z_index}
    )


def _propagate_labels(links: pa.Table, news: pa.Table) -> pa.Table:
    """Propagate the updated labels in ``news`` through a block. A label packs hop count and origin rank into one integer."""
    nodes, a, b = _index_nodes(links)
    edge_sources = np.concatenate([a, b])
    neighbours = np.concatenate([b, a])[np.argsort(edge_sources)]
    degree = np.bincount(edge_sources)
    neighbour_offsets = start_offsets(degree)
    origins, rank = np.unique(news["origin"].to_numpy(), return_inverse=True)
    unreached = np.iinfo(np.int64).max
    labels = np.full(len(nodes), unreached)
    frontier = np.searchsorted(nodes, news["node"].to_numpy())
    labels[frontier] = news["steps"].to_numpy().astype(np.int64) * len(origins) + rank
    while len(frontier):
        frontier_idx, edge_idx = expand_ranges(
            neighbour_offsets[frontier], degree[frontier]
        )
        reached = neighbours[edge_idx]
        candidate_labels = labels[frontier[frontier_idx]] + len(origins)
        frontier = np.unique(reached[candidate_labels < labels[reached]])
        np.minimum.at(labels, reached, candidate_labels)
    steps, rank = np.divmod(labels[labels < unreached], len(origins))
    node_ids, origin_ids = (
        pa.array(values, links["a"].type)
        for values in (nodes[labels < unreached], origins[rank])
    )
    return pa.table(
        {"node": node_ids, "steps": steps.astype(np.int32), "origin": origin_ids}
    )
