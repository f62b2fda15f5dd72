"""Exact Jaccard similarity between the sets in a block, using only DataFrame operations.

Pairwise comparison would scan each set once per partner. Instead, the nodes of a block are split
into tiles of 32, and each pair of tiles forms a *cell*, in which each node has one bit. Every element is
reduced to a bitmask of the nodes that contain it. Near-duplicates produce few distinct bitmasks, and all
intersection sizes can be derived from the counts of those bitmasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate
from emberline.llm.shuffles import broadcast_if_small, settle, get_shuffle_partitions

TILE_NODES = 32
BITMAP_WORDS = 64
# A probe node with more candidates than this in one component is compared with the closest candidate first.
_FEW_CANDIDATES_THRESHOLD = 4
_PAIRS_PER_TASK = 100_000


def similar_in_blocks(
    places: DataFrame,
    values: DataFrame,
    elements: Callable[[DataFrame], DataFrame],
    percent: int,
    tasks: int = 1,
) -> DataFrame:
    """Return edges ``a``, ``b`` between the components of nodes that share a block and meet the similarity threshold.

    ``places`` is as in ``cluster_by_postings``, and ``values`` has one row per ``node``. ``elements`` explodes
    rows with those values into one row per ``element`` of the set; duplicates are allowed. A node's
    self-edge carries the ``size`` of its set. Each task holds all elements of its cells, so for large
    inputs set ``tasks`` higher than the session's number of shuffle partitions.
    """
    cell_nodes = _seats(places)
    tasks = max(tasks, get_shuffle_partitions(places))
    # Rows fan out from here, so Spark must not coalesce these partitions based on their size.
    cell_values = (
        cell_nodes.select("cell", "bits", "node")
        .join(values, "node")
        .repartition(tasks, "cell")
    )
    element_masks = aggregate(
        elements(cell_values.sortWithinPartitions("cell")),
        ["cell", "element"],
        "bit_or(bits) AS pattern",
    )
    mask_counts = aggregate(element_masks, ["cell", "pattern"], "count(*) AS elements")

    # The sentinel ``seat`` -1 matches every bitmask, so its intersection with a first-tile node is that node's set size.
    exploded_masks = mask_counts.selectExpr(
        "*", f"explode(sequence(-1, {TILE_NODES - 1})) AS seat"
    )
    sum_exprs = ", ".join(
        f"sum(elements * (shiftright(pattern, {slot}) & 1L))"
        for slot in range(TILE_NODES)
    )
    intersections = aggregate(
        exploded_masks.filter(f"seat < 0 OR getbit(pattern, {TILE_NODES} + seat) = 1"),
        ["cell", "seat"],
        "sum(elements) AS size",
        f"array({sum_exprs}) AS shared",
    )
    with_sizes = intersections.selectExpr(
        "*", "first(shared) OVER (PARTITION BY cell ORDER BY seat) AS sizes"
    ).filter("seat >= 0")

    tile_component_exprs = (
        f"sort_array(collect_list(IF(in_{tile}, struct(seat, component), NULL))).component AS {tile}_tile"
        for tile in ("first", "second")
    )
    pairs = with_sizes.join(
        aggregate(cell_nodes, ["cell"], *tile_component_exprs), "cell"
    ).selectExpr(
        "size",
        "shared",
        "sizes",
        "second_tile[seat] AS b",
        "posexplode(first_tile) AS (other, a)",
    )
    is_similar = (
        f"100 * shared[other] >= {percent} * (size + sizes[other] - shared[other])"
    )
    edge_exprs = (
        "least(a, b) AS a",
        "greatest(a, b) AS b",
        "IF(a = b, size, NULL) AS size",
    )
    return pairs.filter(is_similar).selectExpr(*edge_exprs).distinct()


def links_of_visitors(
    places: DataFrame,
    values: DataFrame,
    elements: Callable[[DataFrame], DataFrame],
    percent: int,
    tasks: int = 1,
) -> DataFrame:
    """Return edges ``a``, ``b`` from each probe node's component to that of every similar indexed node in its blocks.

    Probe nodes are those with ``is_visitor`` set; the rest are indexed nodes. One edge to a component is
    enough, however many of its members a probe node matches. The closest member is therefore compared
    first, and the others only if the two components are still unconnected. Arguments are the same as for
    ``similar_in_blocks``, but elements must be non-negative hashes.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, node, component, true, partner, partner_component, false) AS (node, component, is_visitor)"
        block_nodes = settle(pairs.selectExpr("block", unpivot_expr).distinct())
        return (
            similar_in_blocks(block_nodes, values, elements, percent, tasks)
            .filter("a != b")
            .select("a", "b")
            .coalesce(num_partitions)
        )

    pairs = _find_candidate_pairs(places, values, elements, percent, tasks)
    num_partitions = 1 + pairs.count() // _PAIRS_PER_TASK
    pairs = pairs.coalesce(num_partitions)
    closest_expr = "min(struct(distance, partner)).partner AS partner"
    closest_pairs = aggregate(
        pairs,
        ["node", "component", "partner_component"],
        closest_expr,
        "count(*) AS partners",
    )
    first_pass_pairs = settle(
        closest_pairs.filter(f"partners > {_FEW_CANDIDATES_THRESHOLD}")
    )
    if not first_pass_pairs.count():
        return verify_pairs(pairs)
    edges = settle(
        verify_pairs(
            first_pass_pairs.selectExpr("*", "xxhash64(node, partner) AS block")
        )
    )
    edge_exprs = (
        "least(component, partner_component) AS a",
        "greatest(component, partner_component) AS b",
    )
    return edges.union(
        verify_pairs(
            pairs.selectExpr("*", *edge_exprs).join(
                broadcast_if_small(edges), ["a", "b"], "left_anti"
            )
        )
    )


def _find_candidate_pairs(
    places: DataFrame,
    values: DataFrame,
    elements: Callable[[DataFrame], DataFrame],
    percent: int,
    tasks: int,
) -> DataFrame:
    """Pair each probe ``node`` with every indexed ``partner`` it may be similar to, with an approximate ``distance``.

    Each set is hashed into a bitmap. The Hamming distance between two bitmaps never exceeds the size of the
    sets' symmetric difference, so the filter has no false negatives (Sandes, Teodoro and Melo, "Bitmap
    Filter", 2020). Where a row has no ``size``, the element count including duplicates is used instead.
    """
    word_indices = range(BITMAP_WORDS)
    tasks = max(tasks, get_shuffle_partitions(places))
    places = settle(places.coalesce(tasks))
    node_values = values.repartition(tasks, "node").join(
        places.select("node").distinct(), "node"
    )
    node_elements = elements(node_values).selectExpr(
        "node", "element", f"int(shiftright(element, 6) & {BITMAP_WORDS - 1}) AS word"
    )
    bitmap_exprs = (
        f"coalesce(bit_or(bit) FILTER (WHERE word = {word}), 0L) AS bits{word}"
        for word in word_indices
    )
    with_bits = node_elements.selectExpr("*", "shiftleft(1L, int(element & 63)) AS bit")
    with_bitmaps = places.join(
        settle(aggregate(with_bits, ["node"], "count(*) AS marks", *bitmap_exprs)),
        "node",
    )

    probe_nodes = with_bitmaps.filter("is_visitor").alias("v")
    indexed_nodes = with_bitmaps.filter("NOT is_visitor").alias("r")
    hamming_distance = " + ".join(
        f"bit_count(v.bits{word} ^ r.bits{word})" for word in word_indices
    )
    total_size = "coalesce(v.size, v.marks) + coalesce(r.size, r.marks)"
    is_candidate = f"v.component != r.component AND {100 + percent} * ({hamming_distance}) <= {100 - percent} * ({total_size})"
    pair_exprs = (
        "v.node",
        "v.component",
        "r.node AS partner",
        "r.component AS partner_component",
    )
    pairs = probe_nodes.join(indexed_nodes, "block").filter(is_candidate)
    distance_expr = f"({hamming_distance}) / ({total_size}) AS distance"
    return settle(
        pairs.selectExpr("block", *pair_exprs, distance_expr).repartition(
            "block", "node"
        )
    )


def _seats(places: DataFrame) -> DataFrame:
    """Replicate each node to the cells of its tile. Indexed nodes come first, and two probe-only tiles are never paired."""
    block_window = "OVER (PARTITION BY block)"
    numbered = places.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY block ORDER BY is_visitor, node) - 1 AS number",
        f"(count(*) {block_window} - 1) DIV {TILE_NODES} AS last_tile",
        f"(count_if(NOT is_visitor) {block_window} - 1) DIV {TILE_NODES} AS last_resident_tile",
    )
    tiled = numbered.selectExpr(
        "*", f"number DIV {TILE_NODES} AS tile", f"number % {TILE_NODES} AS seat"
    )
    replicated = tiled.selectExpr(
        "*",
        "explode(sequence(0, IF(tile <= last_resident_tile, last_tile, last_resident_tile))) AS partner",
    )
    return replicated.selectExpr(
        "xxhash64(block, least(tile, partner), greatest(tile, partner)) AS cell",
        "node",
        "component",
        "seat",
        "tile <= partner AS in_first",
        "tile >= partner AS in_second",
        f"shiftleft(IF(tile <= partner, 1L, 0L) | IF(tile >= partner, {1 << TILE_NODES}L, 0L), seat) AS bits",
    )
