import math
import random
from itertools import combinations, pairwise

from emberline.llm.block_jaccard import (
    BITMAP_WORDS,
    links_of_visitors,
    similar_in_blocks,
)
from emberline.llm.components import connected_components
from emberline.llm.neighbourhoods import cluster_by_postings, filter_shared_postings
from emberline.llm.prefix_filter import build_prefix_postings
from emberline.llm.shuffles import skew_safe_join, with_group_aggregates
from tests.llm.corpus import to_multiset, table
from tests.traffic import traffic


def partition(components_df):
    nodes_by_component = {}
    for node, component in components_df.select("node", "component").collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return set(map(frozenset, nodes_by_component.values()))


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    shuffled_nodes = random.Random(0).sample(range(-900, -800), 100)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    components = partition(
        connected_components(table(spark, edges * 2, "a bigint, b bigint"))
    )
    assert components == set(
        map(frozenset, [range(300), shuffled_nodes, range(1000, 2000), [7000]])
    )


def test_hot_bucket_has_low_replication_and_finds_single_edge_to_outlier(spark):
    bucket_size = 3000
    outlier = 1
    outlier_neighbour = 1234
    assignment_counts = []

    def find_edges(assignments_df):
        assignment_counts.append(assignments_df.count())
        build_side_df = assignments_df.filter("NOT is_visitor").selectExpr(
            "block", "node AS a"
        )
        candidate_pairs_df = build_side_df.join(
            assignments_df.selectExpr("block", "node AS b"), "block"
        )
        edges_df = candidate_pairs_df.filter(
            f"a > 1 AND b = {bucket_size - 1} OR a = {outlier_neighbour} AND b = {outlier}"
        )
        return edges_df.selectExpr("a", "b", "bigint(NULL) AS size")

    postings_df = filter_shared_postings(
        spark.range(bucket_size).selectExpr(
            "id AS node", "explode(array(1L, 2L, 3L)) AS bucket"
        )
    )
    assert partition(cluster_by_postings(postings_df, 1, find_edges, 100, 80)) == {
        frozenset(range(1, bucket_size))
    }
    assert sum(assignment_counts) < 2.1 * bucket_size


def test_finds_all_similar_pairs_across_tiles_of_a_block(spark):
    rng = random.Random(0)
    sets = [rng.choices(range(9), k=rng.randint(1, 12)) for _ in range(130)]
    sets_df = table(spark, enumerate(sets), "node bigint, members array<bigint>")
    assignments_df = sets_df.selectExpr(
        "7L AS block", "node", "node AS component", "node >= 64 AS is_visitor"
    )
    edges_df = similar_in_blocks(
        assignments_df,
        sets_df,
        lambda df: df.selectExpr("*", "explode(members) AS element"),
        80,
    )
    pairs = [
        (a, b, set(sets[a]), set(sets[b]))
        for a, b in combinations(range(130), 2)
        if a < 64
    ]
    expected = [
        (a, b, None)
        for a, b, set_a, set_b in pairs
        if 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
    ]
    assert to_multiset(edges_df) == to_multiset(
        expected + [(node, node, len(set(sets[node]))) for node in range(64)]
    )


def test_probe_node_is_matched_when_top_candidate_is_false_positive(spark):
    matching_probe = list(range(100))
    unmatched_probe = [element + 2 * 64 * BITMAP_WORDS for element in range(100)]
    # These sets map to the same bitmap as both probe sets (the `is_visitor` rows), but share no elements with them.
    colliding_sets = [[element + 64 * BITMAP_WORDS for element in matching_probe]] * 20
    sets = [matching_probe, unmatched_probe, *colliding_sets, matching_probe[:80]]
    sets_df = table(spark, enumerate(sets), "node bigint, members array<bigint>")
    assignments_df = sets_df.selectExpr(
        "7L AS block",
        "node",
        "least(node, 2) AS component",
        "node < 2 AS is_visitor",
        "size(members) AS size",
    )
    edges_df = links_of_visitors(
        assignments_df,
        sets_df,
        lambda df: df.selectExpr("*", "explode(members) AS element"),
        80,
    )
    assert to_multiset(edges_df) == to_multiset([(0, 2)])


def test_hot_key_is_distributed_across_partitions(spark, nothing_is_small, configure):
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    skewed_df = spark.range(6000).selectExpr("id", "IF(id % 2 = 0, -1, id) AS key")
    min_ids_df = skewed_df.groupBy("key").min("id").toDF("key", "first")
    aggregated_df = with_group_aggregates(
        skewed_df, ["key"], "min(id) AS first", spread_by="id"
    )
    for joined_df in (
        aggregated_df,
        skew_safe_join(skewed_df, min_ids_df, "key", "id"),
    ):
        actual = joined_df.selectExpr("id", "first", "spark_partition_id()").collect()
        assert to_multiset(row[:2] for row in actual) == to_multiset(
            (row_id, row_id % 2 * row_id) for row_id in range(6000)
        )
        assert max(to_multiset(row[2:] for row in actual).values()) < 800


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_most_others(spark):
    rng = random.Random(0)
    sets = [
        set(rng.choices(range(30), [0.8**n for n in range(30)], k=rng.randint(1, 40)))
        for _ in range(300)
    ]
    element_rows = [
        (node, node, element)
        for node, elements in enumerate(sets)
        for element in elements
    ] * 2
    buckets_by_node = {node: set() for node in range(len(sets))}
    for row in build_prefix_postings(
        table(spark, element_rows, "node bigint, component bigint, element bigint"), 80
    ).collect():
        buckets_by_node[row.node].add(row.bucket)
    candidate_pairs = {
        (a, b)
        for a, b in combinations(buckets_by_node, 2)
        if buckets_by_node[a] & buckets_by_node[b]
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(buckets_by_node, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert (
        len(similar_pairs) > 100
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < math.comb(len(sets), 2) / 3
    )


def test_filter_shared_postings_avoids_shuffling_singleton_buckets(
    spark, nothing_is_small
):
    postings_df = filter_shared_postings(
        spark.range(50_000).selectExpr(
            "id AS node", "IF(id < 300, id DIV 3, id) AS bucket"
        )
    )
    with traffic(spark) as metrics:
        actual = postings_df.select("node", "bucket", "size").collect()
    assert sorted(actual) == [(node, node // 3, 3) for node in range(300)]
    assert metrics["shuffled_rows"] < 5000
