"""Build and verify a Merkle manifest: one root hash per dataset and an inclusion proof for each row.

All digests are SHA-256, encoded as lowercase hex before being hashed again. A row's *leaf* is the hash of its
fields, each serialized as ``-`` if null and as ``<byte length>:<value>`` otherwise. Consecutive nodes are hashed
in pairs to form their parent (an unpaired last node is hashed alone) until one node remains. The rows of each
group are reduced to a *subroot* this way, and the subroots to the *root*.

A proof has 33 bytes per level: a marker (1 for a left sibling, 2 for a right sibling, 0 for none) followed by
the sibling's digest. Proofs are assembled by pointer jumping (Wyllie, 1979). Every node stores a pointer to an
ancestor and the proof segment leading to it. Each self-join appends the ancestor's segment and adopts its
pointer, doubling the distance covered, so six joins are enough for any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate, with_computed_once, union_all
from emberline.llm.shuffles import (
    is_broadcastable,
    skew_safe_join,
    settle,
    get_shuffle_partitions,
    stored,
    with_group_aggregates,
)

# Tree levels hashed per shuffle, in blocks of 2 ** LEVELS_AT_ONCE nodes.
LEVELS_AT_ONCE = 10
_PROOF_STEP_BYTES = 33
_ALONE = "X'00'"
_SIBLING_FIRST = "X'01'"
_SIBLING_SECOND = "X'02'"
# A node ID encodes its first leaf's position and, in the low bits, its level. Levels above the groups start at 64.
_LEVEL_BITS, _FIRST_TOP_LEVEL = 7, 64
# Replicate each ancestor once per 2 ** _LEAF_BITS_PER_SALT descendant leaves to avoid hot join keys.
_LEAF_BITS_PER_SALT = 6
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class MerkleLayout:
    """Columns hashed into each leaf, the grouping column (one subroot per value) and the sort key within a group."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    key: str = "doc_id"

    def leaf(self) -> str:
        values = (f"string(`{name}`)" for name in self.fields)
        serialized = (
            f"coalesce(concat(string(octet_length({value})), ':', {value}), '-')"
            for value in values
        )
        return f"coalesce(sha2(concat({', '.join(serialized)}), 256), '')"


DEFAULT_LAYOUT = MerkleLayout()


def build_manifest(docs: DataFrame, layout: MerkleLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each row's key as ``doc_id``, zero-based ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Groups are sorted in ascending byte order and their rows by key, nulls first in both cases. Ties are
    broken by leaf hash, and each duplicate row gets its own leaf. A single-leaf group uses that leaf as
    its subroot, and a single subroot is also the root. Fields are hashed without truncation, and null
    is distinct from the empty string. Other columns are ignored, and empty input returns no rows.
    """
    tree_expr = f"coalesce(concat('+', string(`{layout.group}`)), '') AS tree"
    leaves = _with_global_position(
        docs.selectExpr(
            tree_expr, f"`{layout.key}` AS doc_id", f"{layout.leaf()} AS digest"
        )
    )
    tree_stats = settle(
        aggregate(leaves, ["tree"], "min(position) AS first", "count(*) AS width")
    )
    tree_count, max_width = tree_stats.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()
    group_leaves = skew_safe_join(
        leaves, tree_stats, "tree", "position", are_few=is_broadcastable(tree_stats)
    )
    group_nodes = _build_tree_nodes(
        group_leaves.selectExpr(
            "first", "width", "position - first AS place", "digest"
        ),
        max_width,
        0,
    )

    subroots = _with_global_position(
        group_nodes.filter("up IS NULL").select("node", "digest")
    )
    top_leaves = subroots.selectExpr(
        "0L AS first", f"{tree_count}L AS width", "position AS place", "digest"
    )
    top_nodes = _build_tree_nodes(top_leaves, tree_count, _FIRST_TOP_LEVEL)
    pointers = [
        group_nodes.filter("up IS NOT NULL").drop("digest"),
        subroots.selectExpr(
            "node",
            f"{_node_id('position', _FIRST_TOP_LEVEL)} AS up",
            "X'' AS segment",
            "unhex(digest) AS subroot",
        ),
        top_nodes.selectExpr(
            "node", "up", "segment", "IF(up IS NULL, unhex(digest), NULL) AS root"
        ),
    ]
    paths = _resolve_paths(
        union_all(pointers), _tree_height(max_width) + _tree_height(tree_count) + 2
    )
    return leaves.join(
        paths.selectExpr("*", f"shiftright(node, {_LEVEL_BITS}) AS position"),
        "position",
    ).selectExpr(
        "doc_id",
        "position",
        "digest AS leaf",
        *(f"lower(hex({name})) AS {name}" for name in ("subroot", "root")),
        "segment AS proof",
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, layout: MerkleLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each row's manifest entry, the ``folded_root`` recomputed from its current content, and ``verified``.

    If several entries share a row's key (which may be null), the first with matching content is used,
    falling back to the first for that key. A row whose key is not in the manifest gets null entry
    columns and fails verification. Duplicate rows get the same result, other columns are ignored, and
    empty input returns no rows.
    """
    key_expr = f"named_struct('id', `{layout.key}`) AS key"
    doc_hashes = settle(docs.selectExpr(key_expr, f"{layout.leaf()} AS content"))
    all_hashes = union_all(
        [
            doc_hashes,
            manifest.selectExpr(
                "named_struct('id', doc_id) AS key", "leaf AS content", "position"
            ),
        ]
    )
    versions = settle(
        aggregate(
            all_hashes,
            ["key", "content"],
            "min(position) AS own",
            "count_if(position IS NULL) AS copies",
        )
    )
    doc_versions = with_group_aggregates(
        versions, ["key"], "min(own) AS first", spread_by="content"
    ).filter("copies > 0")
    doc_positions = settle(
        doc_versions.selectExpr(
            "key", "content", "copies", "coalesce(own, first) AS position"
        )
    )
    entries = skew_safe_join(
        doc_positions, manifest.drop("doc_id"), "position", "content", "left"
    )
    recomputed = with_computed_once(
        entries, folded_root=folded_root("content", "proof")
    )
    return recomputed.selectExpr(
        "*", "explode(sequence(1, copies)) AS copy"
    ).selectExpr(
        "key.id AS doc_id",
        *manifest.drop("doc_id").columns,
        "folded_root",
        "coalesce(folded_root = root, false) AS verified",
    )


def folded_root(leaf: str, proof: str) -> str:
    """Return a SQL expression that recomputes the root from a leaf and its proof."""
    hash_input = f"""CASE substring({proof}, at, 1) WHEN {_ALONE} THEN digest
                      WHEN {_SIBLING_FIRST} THEN concat({_sibling_digest(proof)}, digest)
                      ELSE concat(digest, {_sibling_digest(proof)}) END"""
    return f"aggregate({_proof_step_offsets(proof)}, {leaf}, (digest, at) -> sha2({hash_input}, 256))"


def proof_siblings(proof: str) -> str:
    """Return a SQL expression for the sibling digests in a proof, ordered from leaf to root."""
    sibling_offsets = f"filter({_proof_step_offsets(proof)}, at -> substring({proof}, at, 1) != {_ALONE})"
    return f"transform({sibling_offsets}, at -> {_sibling_digest(proof)})"


def _proof_step_offsets(proof: str) -> str:
    return f"IF(length({proof}) = 0, array(), sequence(1, length({proof}), {_PROOF_STEP_BYTES}))"


def _sibling_digest(proof: str) -> str:
    return f"lower(hex(substring({proof}, at + 1, {_PROOF_STEP_BYTES - 1})))"


def _node_id(position: str, level: int | str) -> str:
    return f"shiftleft({position}, {_LEVEL_BITS}) + {level}"


def _tree_height(width: int) -> int:
    return max(0, width - 1).bit_length()


def _with_global_position(rows: DataFrame) -> DataFrame:
    """Add a global ``position``, ordering by all columns. Only one count per partition is collected to the driver."""
    # A unique tiebreaker lets a long run of identical rows be split across partitions.
    sort_cols = [*rows.columns, "serial"]
    serial_expr = "monotonically_increasing_id() AS serial"
    partitioned = settle(rows.selectExpr("*", serial_expr)).repartitionByRange(
        get_shuffle_partitions(rows), *sort_cols
    )
    sorted_rows = settle(
        partitioned.sortWithinPartitions(*sort_cols).selectExpr(
            *rows.columns, serial_expr
        )
    )
    partition_expr = f"int(shiftright(serial, {_ROW_BITS}))"
    partition_sizes = dict(
        sorted_rows.selectExpr(f"{partition_expr} AS partition")
        .groupBy("partition")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offsets_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    return sorted_rows.selectExpr(
        *rows.columns,
        f"{offsets_expr}[{partition_expr}] + serial % {1 << _ROW_BITS}L AS position",
    )


def _build_tree_nodes(leaves: DataFrame, max_width: int, first_level: int) -> DataFrame:
    """Return every ``node`` of a forest with its ``digest``, parent (``up``) and proof ``segment`` to that parent.

    Each input leaf has an index (``place``) in a tree of ``width`` leaves whose global positions start at ``first``.
    """
    passes, height = [], _tree_height(max_width)
    for base_level in range(0, height + 1, LEVELS_AT_ONCE):
        block_leaves = leaves.selectExpr(
            "*", f"shiftright(place, {LEVELS_AT_ONCE}) AS block"
        )
        bottom_level_expr = (
            "sort_array(collect_list(struct(place, digest))).digest AS lowest"
        )
        next_level_expr = """transform(sequence(0, size(rows[size(rows) - 1]) - 1, 2), at ->
                       sha2(concat_ws('', slice(rows[size(rows) - 1], at + 1, 2)), 256))"""
        levels_expr = f"aggregate(sequence(1, {LEVELS_AT_ONCE}), array(lowest), (rows, _) -> array_append(rows, {next_level_expr}))"
        blocks = aggregate(block_leaves, ["first", "width", "block"], bottom_level_expr)
        hashed = settle(
            blocks.selectExpr(
                "first",
                "width",
                "block",
                f"{base_level} AS base",
                f"{levels_expr} AS rows",
            )
        )
        passes.append(hashed)
        unfinished = hashed.filter(f"width > {1 << base_level + LEVELS_AT_ONCE - 1}L")
        leaves = unfinished.selectExpr(
            "first", "width", "block AS place", f"rows[{LEVELS_AT_ONCE}][0] AS digest"
        )

    levels = union_all(passes).selectExpr(
        "*", f"posexplode(slice(rows, 1, {LEVELS_AT_ONCE})) AS (rise, row)"
    )
    levels = levels.selectExpr(
        "first", "width", "block", "rise", "row", "base + rise AS level"
    )
    nodes = levels.filter("shiftleft(1L, level) < 2 * width").selectExpr(
        "*", "posexplode(row) AS (at, digest)"
    )
    index_expr = f"(shiftleft(block, {LEVELS_AT_ONCE} - rise) + at)"
    is_root = "shiftleft(1L, level) >= width"
    parent_id = _node_id(
        f"first + shiftleft(shiftright({index_expr}, 1), level + 1)",
        f"{first_level + 1} + level",
    )
    return nodes.selectExpr(
        f"{_node_id(f'first + shiftleft({index_expr}, level)', f'{first_level} + level')} AS node",
        "digest",
        f"IF({is_root}, NULL, {parent_id}) AS up",
        f"""CASE WHEN {is_root} THEN X''
                 WHEN at % 2 = 1 THEN concat({_SIBLING_FIRST}, unhex(row[at - 1]))
                 WHEN at + 1 < size(row) THEN concat({_SIBLING_SECOND}, unhex(row[at + 1]))
                 ELSE rpad({_ALONE}, {_PROOF_STEP_BYTES}) END AS segment""",
    )


def _resolve_paths(pointers: DataFrame, max_path_length: int) -> DataFrame:
    """Return each leaf with its full proof ``segment``, ``subroot`` and ``root``, resolved by pointer jumping.

    A node is dropped once the leaves' pointers have jumped past it, so each join is smaller than the previous one.
    """
    level_expr = f"node % {1 << _LEVEL_BITS}"
    distance = 1
    while distance < max_path_length:
        distance *= 2
        active_nodes = pointers.filter(
            f"{level_expr} >= {_FIRST_TOP_LEVEL} OR {level_expr} % {distance} = 0"
        )
        ancestors = pointers.filter(f"{level_expr} > 0").selectExpr(
            "node AS up", "struct(* EXCEPT (node)) AS ancestor"
        )
        salt_expr = f"shiftright(node, {_LEVEL_BITS + _LEAF_BITS_PER_SALT})"
        pointers = stored(
            skew_safe_join(active_nodes, ancestors, "up", salt_expr, "left").selectExpr(
                "node",
                "ancestor.up",
                "concat(segment, coalesce(ancestor.segment, X'')) AS segment",
                *(
                    f"coalesce({name}, ancestor.{name}) AS {name}"
                    for name in ("subroot", "root")
                ),
            )
        )
    return pointers.filter(f"{level_expr} = 0")
