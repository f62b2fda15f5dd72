"""Byte-level BPE encoding in overlapping chunks, and decoding.

A text is split into overlapping chunks, and each chunk is pre-tokenised independently. Splits near
the ends of a chunk may be wrong, but the split pattern has no lookbehind, so once two scans share a
boundary they agree from there on. Chunks are stitched at the first such boundary, and the pieces
are then merged into tokens. The ids match those of an encoder that reads the whole text in one pass.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import sys
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain, groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame

from emberline.functions.batches import (
    arrow_udf_column,
    build_list_array,
    flatten_lists,
)
from emberline.llm.arrays import get_bytes_and_offsets, map_partitions
from emberline.llm.documents import with_doc_key

# The pre-tokenisation pattern that matches the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
# Truncating a text can only move the boundaries within this many characters of the cut.
_LOOKAHEAD = 3
# This many trailing characters of a long pre-token are enough to resume scanning.
_RESCANNED_CHARS = 8
# The character classes that the pattern distinguishes, each with a member that has no other role in the pattern.
_CHAR_CLASS_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}
_MAX_CACHED_PIECES = 250_000
_MAX_CACHED_PIECE_CHARS = 64
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token, indexed by rank. A token's rank is also its id."""

    tokens: tuple[bytes, ...]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> Vocabulary:
        """Load a rank file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        tokens_by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls(tuple(tokens_by_rank[rank] for rank in range(len(tokens_by_rank))))


class ChunkScan(NamedTuple):
    """The start offset of a chunk within its text, and the chunk's pre-tokens."""

    start: int
    pieces: list[str]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    audited: bool = False,
) -> DataFrame:
    """Tokenise each row, returning ``doc_id`` and ``token_ids``. Special tokens are treated as ordinary text.

    The chunks of a long text are shuffled so that many tasks can pre-tokenise it. A single-chunk text goes
    through the same steps without a shuffle. Null and empty texts produce no ids, duplicate rows produce
    duplicate results, a null ``doc_id`` stays null, other columns are ignored and an empty table produces no rows.

    ``audited`` adds ``decoded_sha256``, the digest of the decoded ids, without needing a second Python worker.
    """
    texts = with_doc_key(docs).selectExpr("doc.id AS doc_id", "doc.text_hash", "text")
    id_field = f"doc_id {dict(texts.dtypes)['doc_id']}"
    chunk_schema = f"{id_field}, text_hash bigint, start bigint, text string"
    is_short = f"length(text) <= {chunk_chars + overlap_chars}"

    def apply_encoder(
        rows: DataFrame, step: Callable[..., Iterator[tuple]]
    ) -> DataFrame:
        schema = f"{id_field}, token_ids array<int>"
        if not audited:
            return map_partitions(rows, partial(step, vocabulary=vocabulary), schema)
        return map_partitions(
            rows,
            partial(_encode_with_checksum, step=step, vocabulary=vocabulary),
            f"{schema}, decoded_sha256 string",
        )

    split_texts = partial(_split_into_chunks, size=chunk_chars, overlap=overlap_chars)
    chunks = map_partitions(
        texts.filter(f"NOT {is_short}"), split_texts, chunk_schema
    ).repartition("doc_id", "text_hash", "start")
    scanned_chunks = map_partitions(
        chunks, _with_piece_lengths, f"{chunk_schema}, lengths binary"
    )
    sorted_chunks = scanned_chunks.repartition(
        "doc_id", "text_hash"
    ).sortWithinPartitions("doc_id", "text_hash", "start")
    return apply_encoder(texts.filter(is_short), _encode_whole).union(
        apply_encoder(sorted_chunks, _encode_chunks)
    )


def decoded(token_ids: str, vocabulary: Vocabulary) -> Column:
    """Decode a SQL expression of token ids into their concatenated bytes, which may not be valid UTF-8.

    A null list is treated as empty. A list that contains a null or unknown id decodes to null.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        tokens = pa.array(vocabulary.tokens, pa.binary())
        parts = [pa.array([], pa.binary())]
        for offset in range(0, len(id_lists), _DECODE_BATCH_SIZE):
            ids, counts = flatten_lists(id_lists.slice(offset, _DECODE_BATCH_SIZE))
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
            )
            parts.append(
                pc.binary_join(
                    build_list_array(tokens.take(valid_ids), counts), pa.scalar(b"")
                )
            )
        return pa.concat_arrays(parts)

    return arrow_udf_column(decode, "binary", token_ids)


class _PreTokenizer:
    """Splits text by ``SPLIT_PATTERN`` exactly as tiktoken does, even if ``regex`` uses a different Unicode version."""

    def __call__(self, text: str) -> list[str]:
        placeholders, mismatch_pattern = self.corrections
        if text.isascii() or not mismatch_pattern.search(text):
            return regex.findall(SPLIT_PATTERN, text)
        boundaries = accumulate(
            map(len, regex.findall(SPLIT_PATTERN, text.translate(placeholders))),
            initial=0,
        )
        return [text[begin:end] for begin, end in pairwise(boundaries)]

    def __getstate__(self) -> dict[str, object]:
        """Pickle the precomputed corrections so that tasks do not recompute them."""
        return {"corrections": self.corrections}

    @cached_property
    def corrections(self) -> tuple[dict[int, str], re.Pattern]:
        """Placeholders for the characters that tiktoken and ``regex`` classify differently, and a pattern matching those characters."""
        all_chars = "".join(
            map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
        )
        byte_ranks, placeholders = {bytes([byte]): byte for byte in range(256)}, {}
        for char_class, placeholder in _CHAR_CLASS_PLACEHOLDERS.items():
            probe = tiktoken.Encoding(
                "probe",
                pat_str=char_class,
                mergeable_ranks=byte_ranks,
                special_tokens={},
            )
            tiktoken_chars = set(bytes(probe.encode_ordinary(all_chars)).decode())
            regex_chars = set(regex.findall(char_class, all_chars))
            placeholders = (
                dict.fromkeys(regex_chars - tiktoken_chars, "#")
                | placeholders
                | dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
            )
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(sorted(placeholders)), lambda pair: ord(pair[1]) - pair[0]
            )
        )
        char_ranges = "".join(
            f"{re.escape(run[0][1])}-{re.escape(run[-1][1])}" for run in runs
        )
        return str.maketrans(placeholders), re.compile(
            f"[^\0-\x7f](?<=[{char_ranges}])" if char_ranges else "(?!)"
        )


pre_tokens = _PreTokenizer()


def merge_chunk_scans(scans: Iterable[ChunkScan]) -> Iterator[list[str]]:
    """Merge the ordered chunk scans of a text, yielding its pre-tokens in batches.

    When a pre-token extends past the overlap, two scans share no boundary. The text from the last
    stable boundary to the end of the next chunk is then rescanned, skipping the ``prefix`` of that
    pre-token so that the cost stays linear in its length.
    """
    scans = iter(scans)
    (start, pieces), prefix = next(scans), []
    for next_scan in scans:
        boundaries = list(accumulate(map(len, pieces), initial=start))
        stable_boundaries = boundaries[
            : max(1, bisect_right(boundaries, boundaries[-1] - _LOOKAHEAD))
        ]
        index_by_boundary = {
            boundary: index
            for index, boundary in enumerate(
                accumulate(map(len, next_scan.pieces), initial=next_scan.start)
            )
        }
        merge_index = next(
            (
                index
                for index, boundary in enumerate(stable_boundaries)
                if boundary in index_by_boundary
            ),
            len(stable_boundaries) - 1,
        )
        if merge_index:
            yield ["".join([*prefix, pieces[0]]), *pieces[1:merge_index]]
            prefix = []
        start = stable_boundaries[merge_index]
        if start in index_by_boundary:
            pieces = next_scan.pieces[index_by_boundary[start] :]
        else:
            prefix.append(pieces[merge_index][:-_RESCANNED_CHARS])
            remaining_text = (
                "".join(pieces[merge_index:])
                + "".join(next_scan.pieces)[boundaries[-1] - next_scan.start :]
            )
            start = start + len(prefix[-1])
            pieces = pre_tokens(remaining_text[len(prefix[-1]) :])
    yield ["".join([*prefix, pieces[0]]), *pieces[1:]] if prefix else pieces


class _PieceEncoder(dict):
    """Maps pre-tokens to their packed token ids, with a bounded cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._merger.encode_ordinary(piece)).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = ids
        return ids

    def encode(self, scans: Iterable[ChunkScan]) -> np.ndarray:
        return np.frombuffer(
            b"".join(
                b"".join(map(self.__getitem__, pieces))
                for pieces in merge_chunk_scans(scans)
            ),
            np.int32,
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """An encoding that only applies BPE merges, since its pattern matches any input as a single piece."""
        ranks = {token: rank for rank, token in enumerate(self._vocabulary.tokens)}
        return tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )


def _split_into_chunks(
    texts: Iterable[tuple], size: int, overlap: int
) -> Iterator[tuple]:
    for *key, text in texts:
        for start in range(0, len(text) - overlap, size):
            yield *key, start, text[start : start + size + overlap]


def _with_piece_lengths(chunks: Iterable[tuple]) -> Iterator[tuple]:
    for *chunk_key, text in chunks:
        yield *chunk_key, text, array("i", map(len, pre_tokens(text))).tobytes()


def _encode_with_checksum(
    rows: Iterable[tuple], step: Callable[..., Iterator[tuple]], vocabulary: Vocabulary
) -> Iterator[tuple]:
    tokens = pa.array(vocabulary.tokens, pa.large_binary())
    for doc_id, ids in step(rows, vocabulary):
        yield doc_id, ids, hashlib.sha256(
            get_bytes_and_offsets(tokens.take(ids))[0]
        ).hexdigest()


def _encode_whole(texts: Iterable[tuple], vocabulary: Vocabulary) -> Iterator[tuple]:
    encoder = _PieceEncoder(vocabulary)
    for doc_id, _, text in texts:
        yield doc_id, encoder.encode([ChunkScan(0, pre_tokens(text))])


def _encode_chunks(chunks: Iterable[tuple], vocabulary: Vocabulary) -> Iterator[tuple]:
    """Encode documents from sorted chunks. Duplicate rows repeat every chunk; they are encoded once and emitted per copy."""
    encoder, num_copies = _PieceEncoder(vocabulary), 0

    def iter_scans(doc_chunks: Iterable[tuple]) -> Iterator[ChunkScan]:
        nonlocal num_copies
        for (*_, start, text, lengths), duplicates in groupby(doc_chunks):
            num_copies = sum(1 for _ in duplicates)
            boundaries = accumulate(array("i", lengths), initial=0)
            yield ChunkScan(
                start, [text[begin:end] for begin, end in pairwise(boundaries)]
            )

    for (doc_id, _), doc_chunks in groupby(chunks, lambda chunk: chunk[:2]):
        ids = encoder.encode(iter_scans(doc_chunks))
        for _ in range(num_copies):
            yield doc_id, ids
