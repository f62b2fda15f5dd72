"""Tests for the byte transducer and the filter order audit. All text is synthetic."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import queries, transducer
from emberline.llm.definitions import FILTER_AUDIT_SQL
from emberline.llm.filter_audit import audit_filters, measure_documents
from emberline.llm.transducer import COUNT_COLUMNS, Transducer
from tests.compare import DuckDBTables, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    prose,
    table,
    add_colliding_columns,
)

DOCUMENTS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, quality int, toxic int"
TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x00",
    "\x1c",
    "\xa0",
    "a",
    "A",
    "Z[",
    "#",
    "|",
    "é",
    "漢",
    "😀",
    "eightlet",
    "x" * 31,
]


def counts(text):
    words = text.encode().split()
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(text),
        len(re.findall("[#$%&*|]", text)),
    )


def compute_transducer_counts(texts):
    counts_by_column = Transducer().count(pa.array(texts, pa.binary()))
    return list(
        zip(*(counts_by_column[name].tolist() for name in COUNT_COLUMNS), strict=True)
    )


def reference_filter_audit(rows, labels):
    """Compute the expected audit rows by applying the filters sequentially in every order."""

    def get_failed_filters(doc_id, text):
        num_words, num_distinct, num_uppercase, num_code_points, num_symbols = counts(
            text
        )
        is_duplicate = any(
            (other_text or "") == text
            and None not in (other_id, doc_id)
            and other_id < doc_id
            for other_id, other_text, _ in rows
        )
        failure_flags = (
            num_words < 50,
            100 * num_distinct < 65 * num_words,
            100 * num_uppercase > 5 * num_code_points,
            num_symbols > 0,
            is_duplicate,
        )
        return {
            filter_id
            for filter_id, fails in zip("ABCDE", failure_flags, strict=True)
            if fails
        }

    high_quality_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    audit_rows, shapley = [], Counter()
    for partition in {source or "" for *_, source in rows}:
        docs = [
            (doc_id, get_failed_filters(doc_id, text or ""))
            for doc_id, text, source in rows
            if (source or "") == partition
        ]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant_count = sum(filter_id in failed for _, failed in docs) - len(
                    removed_ids
                )
                exclusive_count = sum(failed == {filter_id} for _, failed in docs)
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (high_quality_ids, toxic_ids)
                )
                audit_rows.append(
                    (
                        partition,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant_count,
                        exclusive_count,
                        *removed_by_label,
                    )
                )
                shapley[partition, filter_id] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in audit_rows]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_transducer_counts_match_string_functions(texts):
    assert compute_transducer_counts([text.encode() for text in texts]) == list(
        map(counts, texts)
    )


def test_word_hash_collisions_are_resolved_by_comparing_bytes(monkeypatch):
    monkeypatch.setattr(transducer, "scrambled", np.zeros_like)
    texts = [
        prose(1, 300),
        "a a\x00 a\x00\x00 longerthaneight1 longerthaneight2 longerthaneight1",
    ]
    assert compute_transducer_counts([text.encode() for text in texts]) == list(
        map(counts, texts)
    )


def test_invalid_utf8_does_not_affect_next_text():
    # These inputs are intentionally invalid UTF-8.
    assert compute_transducer_counts([b"a\xf0\x9f", b"\x80\x80 A", b"\xe2A"]) == [
        (1, 1, 0, 2, 0),
        (2, 2, 1, 4, 0),
        (1, 1, 1, 2, 0),
    ]


def test_edge_case_audit_matches_sequential_filtering(spark, nothing_is_small):
    boundary_texts = [
        prose(1, 49),
        prose(1, 50),
        "A" + "a" * 19,
        "AA" + "a" * 18,
        "a b c d e f g h i j k l" + " m" * 8,
    ]
    id_text_pairs = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [*boundary_texts, prose(2, 80).upper() + " *", *[prose(3, 70)] * 12]
        ),
    ]
    rows = [
        (doc_id, text, ("web", None, "", "books")[i % 4])
        for i, (doc_id, text) in enumerate(id_text_pairs)
    ]
    labels = [
        (9001, 1, None),
        (9001, 0, 1),
        (9009, 1, 1),
        (9009, 1, 1),
        (None, 1, 1),
        (7, 1, 0),
        (5, None, 1),
        (77, 1, 1),
    ]
    docs_df = add_colliding_columns(table(spark, rows, DOCUMENTS)).selectExpr(
        "*", "1 AS part", "2 AS digest", "3 AS failures"
    )
    assert to_multiset(
        audit_filters(docs_df, add_colliding_columns(table(spark, labels, LABELS)))
    ) == to_multiset(reference_filter_audit(rows, labels))


def test_custom_filters_and_partition_column(spark):
    docs_df = table(
        spark,
        [(1, "a a", "x"), (2, "a a", "y"), (3, "b", "y")],
        "doc_id bigint, text string, lang string",
    )
    filters = {"s": "n_words < 2", "c": "nullif(is_copy, false)"}
    result_df = audit_filters(
        docs_df, table(spark, [], LABELS), filters, part="lang"
    ).filter("part = 'y' AND step = 1")
    assert to_multiset(
        result_df.select("filter_order", "kept", "shapley")
    ) == to_multiset([("sc", 1, 2), ("cs", 1, 2)])
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(
            docs_df, table(spark, [], LABELS), {"short": "n_words < 2"}, part="lang"
        )


def test_empty_table_returns_no_rows(spark):
    docs_df = table(spark, [], DOCUMENTS)
    assert (
        measure_documents(docs_df).isEmpty()
        and audit_filters(docs_df, table(spark, [], LABELS)).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.filter_audit(spark, sample), DuckDBTables(sample).sql(FILTER_AUDIT_SQL)
    )
