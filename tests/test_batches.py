"""Tests that batch functions receive a bounded number of bytes per call, regardless of row size."""

import numpy as np
import pyarrow as pa
import pytest

from emberline.functions import batches
from emberline.functions.batches import (
    arrow_udf_column,
    flat_map_batches,
    flatten_lists,
)
from emberline.plans import editions

MAX_BATCH_BYTES = 4 << 20
ARRAY_SIZES = [n % 7 * 10_000 for n in range(60)]


def make_large_array_df(spark):
    return spark.range(len(ARRAY_SIZES), numPartitions=1).selectExpr(
        "id", "array_repeat(id, int(id % 7 * 10000)) AS items"
    )


def test_flat_map_batches_limits_batch_size(spark):
    def measure_batch(batch):
        yield np.arange(len(batch)), {
            "size": flatten_lists(batch["items"])[1],
            "seen": np.full(len(batch), batch.nbytes),
        }

    rows = flat_map_batches(
        make_large_array_df(spark), ["id"], measure_batch, "size bigint, seen bigint"
    ).collect()
    assert [row[:2] for row in rows] == list(enumerate(ARRAY_SIZES))
    assert max(row.seen for row in rows) <= MAX_BATCH_BYTES


def test_arrow_udf_column_limits_batch_size(spark):
    def measure_batch(items):
        return pa.StructArray.from_arrays(
            [flatten_lists(items)[1], np.full(len(items), items.nbytes)],
            ["size", "seen"],
        )

    sizes_df = make_large_array_df(spark).select(
        "id",
        arrow_udf_column(measure_batch, "size bigint, seen bigint", "items").alias(
            "found"
        ),
    )
    rows = sizes_df.select("id", "found.*").collect()
    assert [row[:2] for row in rows] == list(enumerate(ARRAY_SIZES))
    assert max(row.seen for row in rows) <= MAX_BATCH_BYTES


@pytest.fixture
def large_batches_fail(monkeypatch):
    """Fail any task that receives an oversized batch from Spark. The last row of a batch may exceed the limit."""
    chunk_bytes = 8192

    def check_batch_size(batch):
        if batch[:-1].nbytes > 2 * chunk_bytes:
            raise MemoryError(f"Python was sent {batch.nbytes} bytes at once")
        yield batch

    monkeypatch.setattr(batches, "PORTION_BYTES", chunk_bytes)
    monkeypatch.setattr(batches, "portions", check_batch_size)


def test_edition_overlay_uses_small_batches(spark, location, large_batches_fail):
    assert editions.edition_overlay(spark, location).collect()
