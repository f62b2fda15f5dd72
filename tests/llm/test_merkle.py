"""Compare the Merkle manifest with reference trees built level by level in memory. All rows are synthetic."""

import hashlib
from itertools import groupby

import pytest

from emberline.llm import merkle
from emberline.llm.merkle import (
    MerkleLayout,
    build_manifest,
    proof_siblings,
    verify_documents,
)
from emberline.llm.shuffles import stored
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    table,
    add_colliding_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(digests):
    """Return the Merkle root and each leaf's proof as (left siblings, right siblings) per level."""
    proofs, level = [[] for _ in digests], 0
    while len(digests) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index >> level
            proof.append(
                (
                    digests[node_index & ~1 : node_index],
                    digests[node_index + 1 : (node_index | 1) + 1],
                )
            )
        digests, level = [
            sha256_hex(*digests[i : i + 2]) for i in range(0, len(digests), 2)
        ], level + 1
    return digests[0], proofs


def reference_manifest(rows):
    """Return (row, subroot, root, proof) for each row, in leaf order."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf(r),
        ),
    )
    groups = [list(group) for _, group in groupby(sorted_rows, lambda row: row[2])]
    subtrees = [tree(list(map(leaf, group))) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees])
    return [
        (row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def assert_manifest_matches_reference(spark, rows):
    docs_df = add_colliding_columns(table(spark, rows, DOCUMENT_SCHEMA)).selectExpr(
        "*", "1 AS tree", "2 AS position", "3 AS digest"
    )
    manifest_df = stored(build_manifest(docs_df))
    expected = [
        (
            row[0],
            position,
            leaf(row),
            subroot,
            root,
            [node for left, right in proof for node in left + right],
        )
        for position, (row, subroot, root, proof) in enumerate(reference_manifest(rows))
    ]
    assert to_multiset(
        manifest_df.selectExpr("* EXCEPT (proof)", proof_siblings("proof"))
    ) == to_multiset(expected)
    verification_df = verify_documents(docs_df, manifest_df).select(
        "doc_id", "leaf", "verified"
    )
    assert to_multiset(verification_df) == to_multiset(
        (row[0], leaf(row), True) for row in rows
    )


def test_edge_cases_and_varied_tree_shapes_match_reference(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(merkle, "LEVELS_AT_ONCE", 2)
    leaf_counts = {
        "": 1,
        "Z": 2,
        "a": 3,
        "ab": 4,
        "é": 5,
        "\uffff": 8,
        "😀": 16,
        "en": 67,
    }
    rows = [
        (n * 7 - 20, "web", lang, n, f"{lang} {n}")
        for lang, leaf_count in leaf_counts.items()
        for n in range(leaf_count)
    ]
    rows += [
        (doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ] + [(1, "", "copies", 0, "-")] * 40
    assert_manifest_matches_reference(spark, rows)


@pytest.mark.parametrize("count", [1, 1030])
def test_single_group_subroot_equals_root(spark, count):
    assert_manifest_matches_reference(
        spark, [(doc_id, "web", "en", 1, "x") for doc_id in range(count)]
    )


def test_modified_and_unknown_rows_fail_verification(spark):
    layout = MerkleLayout(("name", "body"), group="shard", key="name")
    schema = "name string, shard int, body string"
    manifest_df = stored(
        build_manifest(
            table(spark, [("a", 1, "x"), ("b", 1, None), ("c", 2, "z")], schema), layout
        )
    )
    current_df = table(spark, [("a", 1, "x"), ("b", 1, ""), ("d", 2, "z")], schema)
    verification_df = verify_documents(current_df, manifest_df, layout).selectExpr(
        "doc_id", "folded_root IS NULL", "verified"
    )
    assert to_multiset(verification_df) == to_multiset(
        [("a", False, True), ("b", False, False), ("d", True, False)]
    )


def test_empty_table_produces_empty_manifest(spark):
    docs_df = table(spark, [], DOCUMENT_SCHEMA)
    manifest_df = stored(build_manifest(docs_df))
    assert manifest_df.isEmpty() and verify_documents(docs_df, manifest_df).isEmpty()
