import random
import re
from itertools import combinations

import numpy as np
import pytest

from emberline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from emberline.llm.queries import benchmark_contamination
from emberline.llm.shuffles import bloom_prefilter
from tests.compare import DuckDBTables
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    changed,
    documents,
    prose,
    table,
    expected_document_rows,
    add_colliding_columns,
)


def benchmark(spark, items):
    return add_colliding_columns(table(spark, items, "item_id bigint, text string"))


def list_replacement_positions(num_words):
    return [
        positions
        for count in range(3)
        for positions in combinations(range(num_words), count)
    ]


def overlap_exists(text, item):
    doc_words, item_words = (
        np.array(re.findall(r"[^\W_]+", (value or "").lower()), object)
        for value in (text, item)
    )
    window_size, max_substitutions = (
        (13, 2) if len(item_words) >= 13 else (len(item_words), len(item_words) // 7)
    )
    if not 0 < window_size <= len(doc_words):
        return False
    match_matrix = (doc_words[:, None] == item_words).astype(np.int8)
    num_doc_windows = len(doc_words) - window_size + 1
    num_item_windows = len(item_words) - window_size + 1
    return (
        sum(
            match_matrix[i : i + num_doc_windows, i : i + num_item_windows]
            for i in range(window_size)
        ).max()
        >= window_size - max_substitutions
    )


def test_substitution_tolerance_matches_brute_force(spark, nothing_is_small):
    rng = random.Random(0)
    window_sized_item = prose(1, 13)
    long_item = prose(2, 50)
    short_item = prose(3, 8)
    tiny_item = prose(4, 6)
    items = [
        (1, window_sized_item),
        (2, long_item),
        (3, short_item),
        (4, tiny_item),
        (5, None),
        (6, ""),
    ]
    texts = [
        changed(window_sized_item, *positions)
        for positions in combinations(range(13), 2)
    ]
    texts += [
        changed(window_sized_item, 0, 1, 2),
        short_item,
        changed(short_item, 7),
        tiny_item,
        long_item.upper().replace(" ", ",\n"),
    ]
    for i in range(120):
        passage = changed(long_item, *rng.sample(range(50), rng.randint(5, 18))).split()
        excerpt = " ".join(passage[rng.randint(0, 20) : rng.randint(30, 50)])
        texts.append(f"{prose(100 + i, i % 9)} {excerpt} {prose(300 + i, i % 7)}")
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected = [
        (doc_id, [item_id for item_id, item in items if overlap_exists(text, item)])
        for doc_id, text in rows
    ]
    actual_df = result_df.select("doc_id", "overlaps.item_id", "contaminated")
    assert to_multiset(actual_df) == to_multiset(
        (*row, bool(row[1])) for row in expected
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_short_and_cjk_items_require_full_length_match(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    items = [
        (size, " ".join(f"item{size}word{i}" for i in range(size)))
        for size in range(1, 13)
    ]
    cases = [
        (changed(item, *positions), [size] * (len(positions) <= size // 7))
        for size, item in items
        for positions in list_replacement_positions(size)
    ]
    cases += [(item.rpartition(" ")[0], []) for _, item in items]
    items += [
        (20, "世界上最长的河流是哪一条？"),
        (21, "北京大学创办于哪一年，最初叫什么名字？"),
    ]
    cases += [
        ("请问世界上最长的河流是哪一条呢", [20]),
        ("问：南京大学创办于哪一年，最初叫什么名字", [21]),
        ("最长的河流", []),
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, f"{prose(doc_id, 5)} {text}")
            for doc_id, (text, _) in enumerate(cases)
        ],
    )
    result_df = find_contamination(docs_df, benchmark(spark, items)).select(
        "doc_id", "overlaps.item_id"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, expected) for doc_id, (_, expected) in enumerate(cases)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000).selectExpr("id", "xxhash64(id) AS seed")
    filtered_df = bloom_prefilter(df, df.filter("id < 50000"), "seed", 50_000)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 50000)", "count_if(id >= 50000)"
    ).first()
    assert true_positives == 50_000 and false_positives < 250


def test_reports_overlap_position_and_deduplicates_items(spark):
    item = prose(1, 30)
    rows = [(None, f"{prose(2, 500)} {changed(item, 9)} {prose(3, 5)}")] * 2
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, [(8, item), (7, item.upper()), (None, item)]),
    )
    assert to_multiset(result_df) == to_multiset([(None, True, [(7, 500, 30)])] * 2)


def test_clean_rows_are_preserved_when_sharing_id_with_contaminated_row(spark):
    item = prose(1, 30)
    clean_df = drop_contaminated(
        documents(spark, [(9011, item), *EDGE_CASE_DOCUMENTS]),
        benchmark(spark, [(None, item)]),
    )
    assert to_multiset(clean_df) == expected_document_rows(EDGE_CASE_DOCUMENTS)


def test_detects_benchmark_passages_injected_into_sample(spark, sample):
    known_contaminated = DuckDBTables(sample).sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, sample)
        .filter("contaminated")
        .collect()
    }
    assert set(known_contaminated["doc_id"].to_pylist()) <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(known_contaminated)


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, prose(1, 20))])
        ).collect()
        == []
    )
    assert to_multiset(
        find_contamination(documents(spark, [(1, prose(1, 20))]), benchmark(spark, []))
    ) == to_multiset([(1, False, [])])


def test_config_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        OverlapConfig(substitutions=3)
