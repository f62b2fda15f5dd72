import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import bpe
from emberline.llm.queries import bpe_round_trip
from tests.compare import DuckDBTables
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, table


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def in_one_go(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    reference_encoder = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoder.encode_ordinary


@settings(max_examples=1000, deadline=None)
@given(
    st.text("'slre1! \n é", min_size=1, max_size=60),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_merged_chunks_match_full_text_pre_tokenization(text, chunk_size, overlap):
    starts = range(0, max(1, len(text) - overlap), chunk_size)
    scans = [
        bpe.ChunkScan(start, bpe.pre_tokens(text[start : start + chunk_size + overlap]))
        for start in starts
    ]
    assert sum(bpe.merge_chunk_scans(scans), []) == bpe.pre_tokens(text)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("'sl1! \n"), st.integers(1, 40)),
        min_size=1,
        max_size=8,
    ),
    st.integers(1, 20),
)
def test_long_pre_tokens_are_merged_across_chunks(runs, chunk_size):
    text = "".join(character * count for character, count in runs)
    scans = [
        bpe.ChunkScan(start, bpe.pre_tokens(text[start : start + chunk_size + 4]))
        for start in range(0, len(text), chunk_size)
    ]
    assert sum(bpe.merge_chunk_scans(scans), []) == bpe.pre_tokens(text)


def test_long_pre_token_is_rescanned_only_once(monkeypatch):
    scans = [bpe.ChunkScan(100 * n, ["a" * 110]) for n in range(500)]
    scanned_lengths = []
    original_pre_tokens = bpe.pre_tokens
    monkeypatch.setattr(
        bpe,
        "pre_tokens",
        lambda text: scanned_lengths.append(len(text)) or original_pre_tokens(text),
    )
    assert (
        sum(bpe.merge_chunk_scans(scans), []) == ["a" * 50_010]
        and sum(scanned_lengths) < 60_000
    )


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    """With these ranks, a probe merges with the preceding character if and only if both are in the same pre-token."""
    tokens = [
        bytes([byte]) + probe
        for probe in (b"", b"'", b"a", b"1")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoder, presplit_encoder = (
        tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (bpe.SPLIT_PATTERN, "[^|]+")
    )
    for block_start in range(0, 0x110000, 0x800):
        if block_start != 0xD800:
            text = "".join(
                f"{c}'s{c}a{c}1"
                for c in map(chr, range(block_start, block_start + 0x800))
                if c != "|"
            )
            assert presplit_encoder.encode_ordinary(
                "|".join(bpe.pre_tokens(text))
            ) == reference_encoder.encode_ordinary(text)


def test_edge_cases_match_unchunked_encoding_and_round_trip(
    spark, vocabulary, in_one_go
):
    code_points = [
        *range(0x300),
        *range(0x2000, 0x2070),
        0x3000,
        0xFEFF,
        0x558,
        0x33000,
    ]
    unicode_text = " ".join(
        f"a{chr(code)}{chr(code)} 1{chr(code)}'s" for code in code_points
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, unicode_text),
        (2, "a" * 5000 + " " * 900 + "we're <|endoftext|>" + "\n" * 700),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, chunk_chars=200, overlap_chars=20
    )
    expected = [
        (doc_id, in_one_go(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert to_multiset(
        encoded_df.withColumn("decoded", bpe.decoded("token_ids", vocabulary))
    ) == to_multiset(expected)


def test_sample_digests_match_reference(spark, sample, in_one_go):
    def compute_digests(doc_id, text):
        token_ids = in_one_go(text)
        serialized_ids = " ".join(map(str, token_ids))
        return (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (serialized_ids, text)
            ),
        )

    expected = [
        compute_digests(row["doc_id"], row["text"])
        for row in DuckDBTables(sample).rows("documents")
    ]
    assert to_multiset(bpe_round_trip(spark, sample)) == to_multiset(expected)


def test_decoding_returns_raw_bytes_and_null_for_unknown_ids(spark, vocabulary):
    lead_byte_id = vocabulary.tokens.index(b"\xc3")
    cases = [
        ([lead_byte_id], b"\xc3"),
        ([], b""),
        (None, b""),
        ([lead_byte_id, -1], None),
        ([10**6], None),
        ([None], None),
    ]
    ids_df = table(spark, [(ids,) for ids, _ in cases], "ids array<int>")
    assert to_multiset(
        ids_df.select("ids", bpe.decoded("ids", vocabulary))
    ) == to_multiset(cases)


def test_empty_table_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
