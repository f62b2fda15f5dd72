import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm.queries import substring_dedup
from emberline.llm.substring_dedup import remove_repeated_substrings
from emberline.llm.suffix_array import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tests.compare import DuckDBTables
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    get_executed_plan,
    prose,
)


def reference_substring_dedup(rows, size):
    encoded_texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        raw[i : i + size] for raw in encoded_texts for i in range(len(raw) - size + 1)
    )
    for (doc_id, _), raw in zip(rows, encoded_texts, strict=True):
        removed_mask = np.zeros(len(raw), bool)
        for i in range(len(raw) - size + 1):
            if substring_counts[raw[i : i + size]] > 1:
                removed_mask[i : i + size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(raw)), removed_mask.__getitem__)
            if is_removed
        ]
        deduped_bytes = np.frombuffer(raw, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(raw), [(run[0], run[-1] + 1) for run in runs], deduped_bytes


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 23, b"banana" * 9]), max_size=25
    ),
    st.integers(1, 90),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, max_lcp):
    raw = b"".join(parts)
    text = np.frombuffer(raw, np.uint8)
    suffix_array = build_suffix_array(text)
    suffixes = sorted(raw[i:] for i in range(len(raw)))
    assert [raw[i:] for i in suffix_array] == suffixes
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert build_lcp_array(text, suffix_array, max_lcp).tolist() == expected_lcp


@given(st.lists(st.lists(st.integers(0, 9)), min_size=1))
def test_runs_merge_into_one_sorted_run(runs):
    arrays = [
        np.array([(value,) for value in sorted(run)], [("key", "i8")]) for run in runs
    ]
    assert merge_sorted_runs(arrays, "key")["key"].tolist() == sorted(sum(runs, []))


def test_dedup_matches_brute_force_on_sample_and_edge_cases(spark, samples):
    rows = [
        (row["doc_id"], row["text"])
        for row in DuckDBTables(samples / "sf0.001").rows("documents")
    ] + EDGE_CASE_DOCUMENTS
    random_text = "".join(random.Random(1).choices("abcdefgh", k=799))
    rows += [
        (1001, f"<{random_text[:400]}>"),
        (1002, f"[{random_text[:400]}]"),
        (1003, f"<{random_text[400:]}>"),
        (1004, random_text[400:]),
    ]
    rows += [(1005, "y" * 400), (1006, "z" * 401), (1007, "é" * 40_000)]
    assert to_multiset(
        remove_repeated_substrings(documents(spark, rows))
    ) == to_multiset(reference_substring_dedup(rows, 400))


def test_query_matches_brute_force_and_flags_repeated_passages_of_short_words(
    spark, samples, tmp_path
):
    rows = [
        (row["doc_id"], row["text"])
        for row in DuckDBTables(samples / "sf0.001").rows("documents")
    ] + EDGE_CASE_DOCUMENTS
    for word_count in (50, 51):
        short_words = [f"{word_count}{n}" for n in range(word_count)]
        rows += [
            (1000 + word_count, f"one {' '.join(short_words)} end"),
            (2000 + word_count, "\n".join(["two", *short_words])),
        ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    tokenized = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        words[i : i + 51] for words in tokenized for i in range(len(words) - 50)
    )
    expected = []
    for words, (doc_id, size, spans, deduped_bytes) in zip(
        tokenized, reference_substring_dedup(rows, 400), strict=True
    ):
        repeated_positions = {
            n
            for i in range(len(words) - 50)
            if ngram_counts[words[i : i + 51]] > 1
            for n in range(i, i + 51)
        }
        summary = (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        expected.append(
            (*summary, bool(spans or repeated_positions), len(repeated_positions))
        )
    assert [row[5] for row in expected[-4:]] == [False, False, True, True]
    assert to_multiset(substring_dedup(spark, str(tmp_path))) == to_multiset(expected)


def test_frequent_passage_is_deduplicated_across_many_shards(spark, nothing_is_small):
    rng, passage = random.Random(2), prose(3, 3)

    def generate_padding():
        return "".join(rng.choices("01", k=rng.randint(0, 30)))

    rows = [
        (doc_id, generate_padding() + passage + generate_padding())
        for doc_id in range(600)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), min_bytes=32, shard_bytes=500
    )
    assert to_multiset(result) == to_multiset(reference_substring_dedup(rows, 32))


@pytest.mark.parametrize("passage_words", [None, 51])
def test_texts_are_shuffled_once(spark, samples, nothing_is_small, passage_words):
    docs = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    result = remove_repeated_substrings(docs, passage_words=passage_words)
    result.collect()
    assert get_executed_plan(result).count(
        "FileScan parquet"
    ) == 1 and "hashpartitioning(cast(doc" not in get_executed_plan(result)


def test_empty_input_returns_no_rows_and_invalid_min_bytes_raises(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), min_bytes=3)
