import random
from collections import Counter

import pytest

from emberline.llm import block_jaccard, line_pairs, line_signatures, queries
from emberline.llm.line_dedup import (
    LineSimilarityConfig,
    dedup_lines,
    drop_duplicate_lines,
)
from tests.compare import DuckDBTables
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    changed,
    documents,
    groups,
    prose,
    expected_document_rows,
)


def reference_line_dedup(rows):
    def are_similar(line_a, line_b):
        smaller, larger = sorted((shingles[line_a], shingles[line_b]), key=len)
        return 4 * len(larger) <= 5 * len(smaller) and 100 * len(
            smaller & larger
        ) >= 80 * len(smaller | larger)

    lines_by_row = {
        row: [line.strip(" \t\v\f\r") for line in row[1].split("\n")] if row[1] else []
        for row in rows
    }
    distinct_lines = {
        line for row_lines in lines_by_row.values() for line in row_lines if line
    }
    shingles = {
        line: {line[start : start + 7] for start in range(max(1, len(line) - 6))}
        for line in distinct_lines
    }
    cluster_by_line = groups(distinct_lines, are_similar)
    seen_clusters = set()
    removed_by_row = {row: [] for row in rows}
    for row in sorted(lines_by_row, key=lambda row: (row[0] is None, row[0] or 0)):
        for position, line in enumerate(lines_by_row[row]):
            if line and cluster_by_line[line] in seen_clusters:
                removed_by_row[row].append(position)
            seen_clusters.add(cluster_by_line.get(line))
    for doc_id, text in rows:
        removed_positions = removed_by_row[doc_id, text]
        deduped_text = text and "\n".join(
            line
            for position, line in enumerate(text.split("\n"))
            if position not in removed_positions
        )
        yield doc_id, len(lines_by_row[doc_id, text]), removed_positions, deduped_text


def test_sample_and_edge_cases_match_brute_force(spark, samples, tmp_path):
    rows = [
        (row["doc_id"], row["text"])
        for row in DuckDBTables(samples / "sf0.001").rows("documents")
    ] + EDGE_CASE_DOCUMENTS
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.line_dedup(spark, str(tmp_path))) == to_multiset(
        reference_line_dedup(rows)
    )


def test_signatures_are_independent_of_long_line_threshold(spark, monkeypatch):
    texts = [
        *(prose(n, n) for n in range(1, 120)),
        "abcdefgh" * 500,
        *[prose(0, 90)] * 2,
    ]
    lines_df = documents(spark, enumerate(texts)).selectExpr(
        "xxhash64(text) AS node", "text AS line"
    )
    signatures = []
    for long_line_bytes in (0, 10**9):
        monkeypatch.setattr(line_signatures, "LONG_LINE_BYTES", long_line_bytes)
        signatures.append(
            to_multiset(line_signatures.banded_signatures(lines_df, 7, 12, 4))
        )
    assert signatures[0] == signatures[1] and len(signatures[0]) == len(set(texts))


def test_hot_lines_dense_clusters_and_chains_match_brute_force(spark, nothing_is_small):
    rng = random.Random(0)
    original = prose(1, 40)
    long_text = prose(2, 200)
    near_duplicates = [
        changed(original, *rng.sample(range(0, 40, 3), rng.randint(1, 4)))
        for _ in range(60)
    ]
    chain = [long_text[start : start + 200] for start in range(0, 900, 15)]
    rows = [
        (
            doc_id,
            f"Accept all cookies\r\n{near_duplicate}\n\n  {chain_line}\nok\n{near_duplicate}",
        )
        for doc_id, near_duplicate, chain_line in zip(
            rng.sample(range(100), 60), near_duplicates, chain, strict=True
        )
    ]
    high_recall_config = LineSimilarityConfig(bands=24, rows_per_band=2)
    assert to_multiset(
        dedup_lines(documents(spark, rows), high_recall_config)
    ) == to_multiset(reference_line_dedup(rows))


def test_drops_documents_emptied_by_dedup_and_preserves_columns(spark):
    first, second = prose(1, 50), prose(2, 50)
    unchanged_rows = [(1, first), (4, None), (5, " \n")]
    rows = [
        *unchanged_rows,
        (2, f"{changed(first, 3)}\n \n"),
        (3, f"{first}.\n{second}"),
    ]
    assert to_multiset(
        drop_duplicate_lines(documents(spark, rows))
    ) == expected_document_rows([*unchanged_rows, (3, second)])


def test_empty_table_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_detects_pairs_at_similarity_threshold(spark):
    rng, rows = random.Random(0), []
    for doc_id, shift in enumerate([4, 40] * 1000):
        # Each line has 9 * shift shingles and they share 8 * shift, so the Jaccard similarity is 0.8.
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=10 * shift + 6))
        rows.append((doc_id, f"{text[:-shift]}\n{text[shift:]}"))
    counts_by_length = to_multiset(
        dedup_lines(documents(spark, rows))
        .filter("removed_lines = array(1)")
        .selectExpr("length(text)")
    )
    assert counts_by_length[42,] > 980 and counts_by_length[366,] > 990


def make_pairs_with_few_shingles(count):
    """Yield synthetic (kind, line pair) cases. The second line adds one shingle per four, so Jaccard is exactly 0.8."""
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyzéABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for _ in range(count):
        for length in range(10, 35, 4):
            text = "".join(rng.choices(letters, k=length + (length - 6) // 4))
            yield f"{length} characters", f"{text[:length]}\n{text}"
        heading = "".join(rng.choices(letters, k=10))
        pattern = "".join(rng.sample(letters, 8)) * 12
        yield "with an emoji", f"{heading}\n{heading}\N{FIRE}"
        yield "long but periodic", f"{pattern}\n{pattern}.."


def test_detects_lines_with_few_shingles_at_similarity_threshold(spark):
    kinds, texts = zip(*make_pairs_with_few_shingles(1000), strict=True)
    detected_df = dedup_lines(documents(spark, list(enumerate(texts)))).filter(
        "removed_lines = array(1)"
    )
    counts = Counter(kinds[row.doc_id] for row in detected_df.collect())
    assert all(counts[kind] > 990 for kind in set(kinds)), counts


def test_templated_lines_are_deduplicated_without_all_pairs_comparison(spark, copies):
    rng = random.Random(0)
    template = prose(1, 30)[:110]
    lines = [
        f"{template} {''.join(rng.choices('abcdefghijklmnopqrstuvwxyz', k=20))}"
        for _ in range(4000)
    ]
    lines += [line[:-4] + "0123" for line in lines[:30]]
    duplicates_df = dedup_lines(documents(spark, enumerate(lines))).filter(
        "size(removed_lines) > 0"
    )
    assert {row.doc_id for row in duplicates_df.collect()} == set(range(4000, 4030))
    assert sum(copies) < len(lines)


def test_peripheral_lines_of_dense_cluster_are_not_compared_with_every_candidate(
    spark, monkeypatch
):
    rng = random.Random(0)
    assignment_counts = []
    original_seats = block_jaccard._seats

    def count_assignments(assignments_df):
        assignment_counts.append(assignments_df.count())
        return original_seats(assignments_df)

    def add_typos(line):
        typo_positions = rng.sample(range(6, 294, 7), 3)
        return "".join(
            rng.choice("ABCDEFGH") if position in typo_positions else letter
            for position, letter in enumerate(line)
        )

    monkeypatch.setattr(block_jaccard, "_seats", count_assignments)
    # The typos are synthetic. Lines meet the similarity threshold with three typos, but not with six.
    original = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300))
    variants = [add_typos(original) for _ in range(50)]
    lines = (
        [original] * 300
        + variants * 30
        + [add_typos(variant) for variant in variants * 4]
    )
    rows = [(doc_id, f"{line}{doc_id:04}") for doc_id, line in enumerate(lines)]
    assert to_multiset(
        drop_duplicate_lines(documents(spark, rows))
    ) == expected_document_rows(rows[:1])
    assert sum(assignment_counts) < 2 * len(rows)


def test_pairs_just_below_threshold_are_compared_only_once(spark, copies):
    rng, rows = random.Random(0), []
    for doc_id in range(100):
        # Each line has 8 * 20 shingles and they share 7 * 20, so the Jaccard similarity is 7/9.
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=186))
        rows.append((doc_id, f"{text[:-20]}\n{text[20:]}"))
    assert to_multiset(dedup_lines(documents(spark, rows))) == to_multiset(
        (doc_id, 2, [], text) for doc_id, text in rows
    )
    assert sum(copies) == 0


def test_text_hash_breaks_ties_between_duplicate_ids(spark):
    docs_df = documents(spark, [(1, "shared\nfirst"), (1, "shared\nsecond")])
    lower_hash_text, higher_hash_text = (
        row.text
        for row in docs_df.selectExpr("text", "xxhash64(text) AS hash")
        .orderBy("hash")
        .collect()
    )
    assert to_multiset(dedup_lines(docs_df).select("text")) == to_multiset(
        [(lower_hash_text,), (higher_hash_text.removeprefix("shared\n"),)]
    )


@pytest.fixture
def nodes_in_blocks(monkeypatch):
    """Return a set that records the nodes passed to block comparison."""
    nodes = set()
    original_seats = block_jaccard._seats

    def record_nodes(assignments_df):
        nodes.update(row.node for row in assignments_df.select("node").collect())
        return original_seats(assignments_df)

    monkeypatch.setattr(block_jaccard, "_seats", record_nodes)
    return nodes


def test_only_candidate_groups_of_three_or_more_use_block_comparison(
    spark, nodes_in_blocks
):
    rng, lines = random.Random(0), []
    for i in range(40):
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé\N{FIRE}", k=150 + i))
        shift = 20 if i % 2 else 2
        lines += [text[:-shift], text[shift:]]
    lines += [*lines[:8], *(prose(1, 60) + suffix for suffix in "123")]
    rows = [*enumerate(lines), (None, lines[0]), (0, lines[0])]
    assert to_multiset(dedup_lines(documents(spark, rows))) == to_multiset(
        reference_line_dedup(rows)
    )
    assert len(nodes_in_blocks) == 3


def test_pair_with_oversized_line_falls_back_to_block_comparison(
    spark, monkeypatch, nodes_in_blocks
):
    line = prose(1, 60)
    monkeypatch.setattr(line_pairs, "MOST_PAIRED_BYTES", len(line.encode()))
    assert to_multiset(
        drop_duplicate_lines(documents(spark, [(1, line), (2, f"{line}!")]))
    ) == expected_document_rows([(1, line)])
    assert len(nodes_in_blocks) == 2
