"""Conversions between Arrow batches, NumPy arrays and Python rows in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

T = TypeVar("T")

_ROWS_PER_SLICE = 256
_OUTPUT_BATCH_SIZE = 1 << 21
_ROW_OVERHEAD = 256


def batch_by_size(
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches of total size at most ``limit``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size(item)
        if batch and batch_size + item_size > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def values_of(column: pa.Array) -> Iterator:
    """Yield the values of a column as Python objects, converting one slice at a time to bound memory use."""
    for offset in range(0, len(column), _ROWS_PER_SLICE):
        yield from column.slice(offset, _ROWS_PER_SLICE).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values_of, batch.columns), strict=True)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform``, which takes and yields tuples. Data is transferred via Arrow."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(
            transform(iter_rows(batches)), _estimate_row_size, _OUTPUT_BATCH_SIZE
        ):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(transform_batches, schema)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column, and the offsets that delimit each value."""
    _, offsets_buffer, data_buffer = column.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashed_words: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` consecutive word hashes. Shorter input gives one shingle; empty input gives none."""
    size = max(1, min(size, len(hashed_words)))
    hashes = np.zeros(len(hashed_words) - size + 1, np.uint64)
    for offset in range(size):
        hashes = scrambled(hashes + hashed_words[offset : offset + len(hashes)])
    return hashes


def scrambled(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser, which is a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _estimate_row_size(row: tuple) -> int:
    return _ROW_OVERHEAD + sum(len(value) for value in row if hasattr(value, "__len__"))
