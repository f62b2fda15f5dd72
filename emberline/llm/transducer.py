"""Count words, uppercase letters, code points and symbols with a single-pass finite-state transducer over UTF-8.

A transition table maps each (state, byte) to the next state and the events to emit. A block of texts is
split into lanes that are processed together, one byte per step. The state depends only on the last three
bytes, so each lane derives its initial state independently. The emitted word spans are deduplicated in a
hash table. Hash matches are verified byte by byte, so collisions do not affect the distinct count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.batches import (
    DerivedBlock,
    blocks,
    flat_map_batches,
    expand_ranges,
    start_offsets,
)
from emberline.llm.arrays import get_bytes_and_offsets, scrambled
from emberline.llm.documents import TEXT_BYTES

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "n_symbols",
)
ASCII_WHITESPACE = b" \t\n\v\f\r"

# Inside a word, the state is the number of continuation bytes still expected for the current character.
_IN_WORD, _BETWEEN_WORDS = 0, 4
_WORD_STARTS, _WORD_HAS_ENDED, _CAPITAL, _CODE_POINT, _SYMBOL = (
    1 << bit for bit in range(5)
)
_LANE_BYTES, _MEMORY_BYTES, _LIMB_BYTES = 32, 3, 8
_LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LIMB_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Transducer:
    """Finite-state transducer that computes text statistics from UTF-8 bytes.

    Words are delimited by ASCII whitespace, uppercase letters are A to Z, and ``symbols`` must be ASCII.
    In invalid UTF-8, a truncated sequence or an unexpected continuation byte counts as one code point.
    """

    symbols: str = "#$%&*|"

    def __post_init__(self) -> None:
        if not self.symbols.isascii() or set(self.symbols.encode()) & set(
            ASCII_WHITESPACE
        ):
            raise ValueError(
                f"Symbols must be ASCII characters other than white space, but are {self.symbols!r}"
            )

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the ``COUNT_COLUMNS`` for each text in a non-empty array."""
        data, offsets = get_bytes_and_offsets(texts)
        # Append a space to each text to terminate its last word and reset the state.
        data = np.insert(data, offsets[1:], ASCII_WHITESPACE[0])
        text_starts = offsets[:-1] + np.arange(len(texts))
        events = self._run(data)
        word_start, word_end = (
            np.flatnonzero(events & (_WORD_STARTS | _WORD_HAS_ENDED) != 0)
            .reshape(-1, 2)
            .T
        )
        n_words, n_capitals, n_code_points, n_symbols = (
            np.add.reduceat(events & event, text_starts, dtype=np.int64) // event
            for event in (_WORD_STARTS, _CAPITAL, _CODE_POINT, _SYMBOL)
        )
        n_distinct = _count_distinct(
            _Spans(data, word_start, word_end - word_start), n_words
        )
        return dict(
            zip(
                COUNT_COLUMNS,
                (n_words, n_distinct, n_capitals, n_code_points - 1, n_symbols),
                strict=True,
            )
        )

    def _run(self, data: np.ndarray) -> np.ndarray:
        """Return the event bitmask emitted for each input byte."""
        padded = np.pad(
            data,
            (_MEMORY_BYTES, -len(data) % _LANE_BYTES),
            constant_values=ASCII_WHITESPACE[0],
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, _MEMORY_BYTES + _LANE_BYTES
        )[::_LANE_BYTES]
        transitions = np.zeros(len(lanes), np.uint16)
        events = np.empty(lanes.shape[::-1], np.uint8)
        for step, column in enumerate(lanes.T):
            events[step] = transitions = self._table.take(transitions & 0xFF00 | column)
        return events[_MEMORY_BYTES:].T.ravel()[: len(data)]

    @cached_property
    def _table(self) -> np.ndarray:
        """Transition table that maps index ``256 * state + byte`` to ``256 * next_state + events``."""
        transitions = (
            self._step(state, byte)
            for state in range(_BETWEEN_WORDS + 1)
            for byte in range(256)
        )
        return np.array(
            [256 * state + events for state, events in transitions], np.uint16
        )

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        if byte in ASCII_WHITESPACE:
            return _BETWEEN_WORDS, _CODE_POINT | _WORD_HAS_ENDED * (
                state != _BETWEEN_WORDS
            )
        if 0x80 <= byte < 0xC0 and _IN_WORD < state < _BETWEEN_WORDS:
            return state - 1, 0
        char_flags = _CAPITAL * ("A" <= chr(byte) <= "Z") | _SYMBOL * (
            chr(byte) in self.symbols
        )
        continuation_bytes = sum(lead <= byte < 0xF8 for lead in (0xC0, 0xE0, 0xF0))
        return continuation_bytes, _CODE_POINT | char_flags | _WORD_STARTS * (
            state == _BETWEEN_WORDS
        )


DEFAULT_TRANSDUCER = Transducer()


def compute_text_stats(
    rows: DataFrame, carried: Sequence[str], transducer: Transducer = DEFAULT_TRANSDUCER
) -> DataFrame:
    """Return the ``carried`` pass-through columns and the ``COUNT_COLUMNS`` of each row's full ``text``.

    All counts are 0 for null or empty text. Memory use is bounded by one block of texts, or by a
    single text if that is larger.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
        texts = batch.column(len(carried)).cast(pa.large_binary())
        for block in blocks(np.diff(get_bytes_and_offsets(texts)[1]) + 1):
            if len(block):
                yield block, transducer.count(texts.slice(block[0], len(block)))

    counts_schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return flat_map_batches(
        rows.selectExpr(*carried, f"{TEXT_BYTES} AS counted_bytes"),
        carried,
        count_batch,
        counts_schema,
    )


class _Spans:
    """Byte ranges of a buffer, each stored as 8-byte limbs (the last zero-padded) for hashing and comparison."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        self.length = length
        self._limb_count = (length + _LIMB_BYTES - 1) // _LIMB_BYTES
        self._first_limb = start_offsets(self._limb_count)
        span_idx, limb_idx = expand_ranges(0, self._limb_count)
        uint64_windows = np.ndarray(
            len(data), "<u8", np.pad(data, (0, _LIMB_BYTES)), strides=1
        )
        masks = _LIMB_MASKS.take(length[span_idx] - _LIMB_BYTES * limb_idx, mode="clip")
        self._limbs = uint64_windows[start[span_idx] + _LIMB_BYTES * limb_idx] & masks
        self.hashes = np.add.reduceat(
            scrambled(self._limbs + scrambled(limb_idx.view(np.uint64))),
            self._first_limb,
        )

    def are_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_equal = (self.hashes[left] == self.hashes[right]) & (
            self.length[left] == self.length[right]
        )
        candidates = np.flatnonzero(is_equal & (left != right))
        pair_idx, limb_idx = expand_ranges(
            self._first_limb[left[candidates]], self._limb_count[left[candidates]]
        )
        shift = self._first_limb[right[candidates]] - self._first_limb[left[candidates]]
        is_equal[
            candidates[
                pair_idx[
                    self._limbs[limb_idx] != self._limbs[limb_idx + shift[pair_idx]]
                ]
            ]
        ] = False
        return is_equal


def _count_distinct(words: _Spans, words_per_text: np.ndarray) -> np.ndarray:
    """Count the distinct words per text using a hash table with vectorized linear probing.

    Each text has its own range of slots, with a load factor below 0.5.
    """
    capacities = 2 * words_per_text + 1
    first_slot = start_offsets(capacities)
    table = np.full(capacities.sum(), -1)
    pending = np.arange(len(words.length))
    base = np.repeat(first_slot, words_per_text)
    capacity = np.repeat(capacities, words_per_text)
    probe = (words.hashes >> np.uint64(2)).view(np.int64)
    while len(pending):
        slot = base + probe % capacity
        is_free = table[slot] < 0
        table[slot[is_free]] = pending[is_free]
        collided = np.flatnonzero(~words.are_equal(pending, table[slot]))
        pending = pending[collided]
        base = base[collided]
        capacity = capacity[collided]
        probe = probe[collided] + 1
    return np.add.reduceat(table >= 0, first_slot, dtype=np.int64)
