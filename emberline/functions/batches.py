"""Helpers for running vectorized NumPy code over Arrow batches inside Spark tasks.

Spark interprets the lambdas of its higher-order array functions, which makes per-point arithmetic
on outlines slow. That arithmetic therefore runs on whole batches, with nested lists represented as
flat arrays plus the length of each list. Points are complex numbers, ``x + iy``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import StructType

from emberline.runtime import default_setting

BLOCK_COST = 1 << 17
# Processing a batch takes tens of times its size in memory, and Spark batches thousands of rows regardless of row size.
PORTION_BYTES = 1 << 21
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_POINT_DTYPE = np.dtype("<c16")

DerivedBlock = tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]


def arrow_udf_column(
    func: Callable[..., pa.Array], return_type: str, *input_exprs: str
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it one Arrow array per SQL expression in ``input_exprs``."""

    def process_batch(arrays: Sequence[pa.Array]) -> pa.Array:
        batch = pa.record_batch(list(arrays), list(input_exprs))
        results = [func(*chunk.columns) for chunk in portions(batch)]
        return results[0] if len(results) == 1 else pa.concat_arrays(results)

    return arrow_udf(lambda *arrays: process_batch(arrays), return_type)(
        *map(expr, input_exprs)
    )


def flat_map_batches(
    rows: DataFrame,
    carried: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[DerivedBlock]],
    derived_ddl: str,
) -> DataFrame:
    """Map each row to zero or more rows with the ``carried`` columns followed by those declared in ``derived_ddl``.

    For each block, ``func`` yields the input row index of every output row and the derived
    columns by name. Spark cannot prune columns here, so select only those needed.
    """
    derived_schema = StructType.fromDDL(derived_ddl)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(portions, batches)):
            for row_indices, columns in func(batch):
                passthrough_arrays = [batch[name].take(row_indices) for name in carried]
                derived_arrays = [columns[name] for name in derived_schema.names]
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + derived_arrays,
                    [*carried, *derived_schema.names],
                )

    return rows.mapInArrow(
        process_batches,
        StructType([rows.schema[name] for name in carried] + derived_schema.fields),
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python workers to ``PORTION_BYTES``.

    Otherwise each worker holds a batch of up to 64 MB and, for a column UDF, all of its output as well.
    """
    return default_setting(spark, _ARROW_BATCH_BYTES_CONF, str(PORTION_BYTES))


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most ``PORTION_BYTES``, in row order. A single row may exceed the limit."""
    stack = [batch]
    while stack:
        chunk = stack.pop()
        if len(chunk) > 1 and chunk.nbytes > PORTION_BYTES:
            stack += [chunk[len(chunk) // 2 :], chunk[: len(chunk) // 2]]
        else:
            # Copy slices, because some Arrow kernels mishandle them.
            yield chunk if chunk is batch else chunk.take(np.arange(len(chunk)))


def numbers(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array to a NumPy array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False)


def flatten_lists(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return list_array.flatten(), numbers(
        list_array.value_lengths().fill_null(0)
    ).astype(np.int64)


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values
    )


def pack_points(points: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize each list of points as one ``binary`` value, which avoids per-element overhead in Spark."""
    offsets = pa.array(
        np.append(0, np.cumsum(counts)) * _POINT_DTYPE.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, offsets, pa.py_buffer(points.astype(_POINT_DTYPE))],
    )


def unpack_points(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed lists, returning the flattened points and the length of each list."""
    _, offsets_buffer, data_buffer = packed.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(packed) + 1, 8 * packed.offset
    )
    return (
        np.frombuffer(data_buffer[offsets[0] : offsets[-1]], _POINT_DTYPE),
        np.diff(offsets) // _POINT_DTYPE.itemsize,
    )


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened array."""
    return np.cumsum(counts) - counts


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each flattened value."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(
    first: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the integer ranges ``[first, first + count)``, returning the range index of each value and the values."""
    range_indices = parent_indices(counts)
    return range_indices, np.arange(len(range_indices)) - np.repeat(
        start_offsets(counts) - first, counts
    )


def blocks(costs: np.ndarray) -> Iterator[np.ndarray]:
    """Split indices into blocks of bounded total cost, since Python workers cannot spill to disk."""
    boundaries = np.flatnonzero(np.diff(start_offsets(costs) // BLOCK_COST)) + 1
    for start, end in pairwise([0, *boundaries, len(costs)]):
        yield np.arange(start, end)
