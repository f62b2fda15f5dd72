"""Skew-resistant joins and aggregations, and materialization that survives executor loss."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from emberline.functions.sql import aggregate
from emberline.runtime import checkpoint, new_scratch_path, get_scratch_root
from emberline.sources.files import new_folder_name, remove_if_owned

BROADCAST_ROWS = 500_000
# Maximum number of 16-word pages in a Bloom filter, which caps its bit array at 32 MB.
BLOOM_PAGES = 1 << 18
_PAGE_WORDS, _KEYS_PER_PAGE = 16, 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Throttle driver GC: wait at least this multiple of the last collection's duration before forcing another.
WORK_PER_GC = 12
_next_collection = 0.0


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def release_unused_resources(spark: SparkSession) -> None:
    """Trigger driver GC so Spark can clean up unused broadcasts, plans and shuffles, then trim the native heap.

    Spark cleans these up only after garbage collection in both the driver's Python process and its JVM.
    Without an explicit GC the JVM grows its heap instead, so a job with many steps reaches its memory limit.
    """
    global _next_collection
    if (start_time := time.monotonic()) >= _next_collection:
        gc.collect()
        spark._jvm.System.gc()
        _next_collection = start_time + (1 + WORK_PER_GC) * (
            time.monotonic() - start_time
        )
    trim_native_heap(spark)


def trim_native_heap(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS. Return False if the JVM does not support this."""
    jvm = spark._jvm
    args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # Py4J cannot access the implementing class, so look up the method on the interface by reflection.
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
        )
    except Py4JJavaError:
        return False
    return True


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and let Spark delete its upstream shuffle files immediately."""
    release_unused_resources(rows.sparkSession)
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    # A DataFrame reads this setting when it is created, so it can be restored before the job runs.
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        cleanup_enabled_df = rows.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(cleanup_enabled_df)


def stored(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table, by default in shared scratch space, and read it back."""
    spark = rows.sparkSession
    release_unused_resources(spark)
    location = location or new_scratch_path(spark, "table")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``stored`` that writes to a new shared scratch directory, deleted on exit."""
    temp_dir = f"{get_scratch_root(spark)}/{new_folder_name(get_scratch_root(spark))}"
    table_ids = count()
    try:
        yield lambda rows: stored(rows, f"{temp_dir}/{next(table_ids)}")
    finally:
        remove_if_owned(spark, temp_dir)


def is_broadcastable(rows: DataFrame, size: str = "count(*)") -> bool:
    """Return whether a narrow, materialized table is small enough to broadcast.

    ``size`` is a SQL aggregate that counts its entries, including any nested in arrays.
    """
    return (rows.selectExpr(size).first()[0] or 0) <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, size: str = "count(*)") -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small. Larger tables fall back to a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows, size) else rows


def bloom_prefilter(
    rows: DataFrame, lookup_df: DataFrame, key: str, lookup_count: int
) -> DataFrame:
    """Keep rows whose ``key``, a 64-bit hash, may be in ``lookup_df``, without shuffling ``rows``.

    The lookup keys are broadcast as a size-bounded Bloom filter. The false positive rate grows with
    the number of keys: under 0.1% for up to 8 million, and 1% at 20 million.
    """
    page_expr = f"shiftrightunsigned({key}, 34) % {min(BLOOM_PAGES, 1 + lookup_count // _KEYS_PER_PAGE)}"
    word_expr = f"int(shiftright({key}, 30) & {_PAGE_WORDS - 1})"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
        for shift in range(0, 30, 6)
    )
    masks_df = lookup_df.selectExpr(
        f"{page_expr} AS bloom_page", f"{word_expr} AS word", f"{mask_expr} AS bits"
    )
    word_aggs = ", ".join(
        f"bit_or(IF(word = {word_index}, bits, 0L))"
        for word_index in range(_PAGE_WORDS)
    )
    bloom_df = broadcast(
        aggregate(masks_df, ["bloom_page"], f"array({word_aggs}) AS bloom_words")
    )
    return rows.join(
        bloom_df,
        expr(
            f"bloom_page = {page_expr} AND ~bloom_words[{word_expr}] & ({mask_expr}) = 0"
        ),
        "left_semi",
    )


def salt(rows: DataFrame, spread_by: str) -> str:
    """Return SQL for a ``salt`` column that hashes ``spread_by`` into as many buckets as there are shuffle partitions."""
    # With a nullable join key, Spark would push a null filter down to the scan and compute the hash twice.
    return (
        f"coalesce(pmod(hash({spread_by}), {get_shuffle_partitions(rows)}), 0) AS salt"
    )


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    are_few: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on a join key that may be skewed in ``rows``.

    If ``are_few`` is true, broadcast the lookup table. Otherwise use a salted join, replicating each
    lookup row only to the salts that occur with its key.
    """
    if are_few:
        return rows.join(broadcast(lookup_df), key, how)
    salted_df = rows.selectExpr("*", salt(rows, spread_by))
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *agg_exprs: str,
    spread_by: str,
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to a single task.

    Rows are salted by ``spread_by``. Each group's aggregates are replicated only to the salts its rows
    use, so small groups need few copies and hot keys are spread across the cluster. Only groups
    that satisfy ``having`` are joined.
    """
    salted_df = rows.selectExpr("*", salt(rows, spread_by))
    aggregated_df = aggregate(
        salted_df, keys, *agg_exprs, "collect_set(salt) AS salts"
    ).filter(having)
    replicated_df = aggregated_df.selectExpr(
        "* EXCEPT (salts)", "explode(salts) AS salt"
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")
