"""Test connected components and shortest paths against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from emberline.operators.graph import connected_components, compute_shortest_paths
from emberline.plans.connectivity import fuel_steps_to_housing
from emberline.runtime import create_small_dataframe


def search(edges, origins):
    """Run a multi-source BFS and return (hop count, nearest origin) for each reachable node.

    Ties are broken by the smallest origin.
    """
    neighbours = defaultdict(set)
    for a, b, *_ in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited, frontier = {}, {origin: (0, origin) for origin in origins}
    while frontier:
        visited |= frontier
        candidates = sorted(
            ((hops + 1, origin), neighbour)
            for node, (hops, origin) in frontier.items()
            for neighbour in neighbours[node]
        )
        frontier = {
            node: label for label, node in reversed(candidates) if node not in visited
        }
    return visited


@pytest.fixture(scope="module", params=["bigint", "string"])
def graph(request):
    """Return the ID type and edges of a graph with a long chain, a hub and a sparse grid.

    The hub has a third of all edges. Node IDs are random, so they do not correlate with location.
    """
    rng = random.Random(7)
    node_ids = rng.sample(range(-5000, 5000), 1500)
    node_ids = (
        [f"p{node_id}" for node_id in node_ids]
        if request.param == "string"
        else node_ids
    )
    chain = [(n, n + 1) for n in range(399)]
    hub = [(400, n) for n in range(399, 900) if n != 400]
    grid = [
        (n, n + step)
        for n in range(900, 1470)
        for step in (1, 24)
        if rng.random() < 0.5
    ]
    return request.param, [(node_ids[a], node_ids[b], b) for a, b in chain + hub + grid]


def test_connected_components_across_blocks(spark, graph):
    id_type, edges = graph
    expected = {}
    for node in sorted({endpoint for a, b, _ in edges for endpoint in (a, b)}):
        if node not in expected:
            expected |= dict.fromkeys(search(edges, [node]), node)
    edges_df = create_small_dataframe(
        spark, edges, f"a {id_type}, b {id_type}, place bigint"
    )
    assert sorted(
        connected_components(edges_df, links_per_block=100).collect()
    ) == sorted(expected.items())


def test_shortest_paths_across_blocks(spark, graph):
    id_type, edges = graph
    origins = [edges[n][0] for n in (0, 200, 200, 950, 1100, 1101)] + [
        "alone" if id_type == "string" else 9999
    ]
    edges_df = create_small_dataframe(
        spark, edges, f"a {id_type}, b {id_type}, place bigint"
    )
    rows = compute_shortest_paths(
        edges_df,
        create_small_dataframe(spark, zip(origins), f"node {id_type}"),
        links_per_block=300,
    ).collect()
    assert sorted((row.node, (row.steps, row.origin)) for row in rows) == sorted(
        search(edges, origins).items()
    )


def test_graph_without_edges(spark):
    edges_df = create_small_dataframe(spark, [], "a bigint, b bigint, place bigint")
    assert connected_components(edges_df).collect() == []
    assert compute_shortest_paths(
        edges_df, create_small_dataframe(spark, [(5,)], "node bigint")
    ).collect() == [(5, 0, 5)]


def test_fuel_steps_to_housing(spark, location, tables, sources):
    origins = {
        row["fuel_polygon"]
        for row in tables.expected("exposure_pairs")
        if row["band"] == 1
    }
    shortest_paths = search(
        [tuple(row.values()) for row in tables.expected("source_links")], origins
    )
    expected = [
        (source, *shortest_paths.get(source, (None, None)))
        for source in sorted(sources)
    ]
    assert sorted(fuel_steps_to_housing(spark, location).collect()) == expected
