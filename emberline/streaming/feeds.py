"""File-based streaming sources and an exactly-once sink for stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emberline.runtime import run_concurrently, default_setting
from emberline.sources.files import Folder
from emberline.sources.partitions import upsert
from emberline.sources.store import TableSet

BatchWriter = Callable[[TableSet, DataFrame], object]

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed(
    spark: SparkSession, inbox_path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with an explicit schema."""
    return spark.readStream.schema(schema).parquet(inbox_path)


def make_upsert_writer(table_name: str, keys: Sequence[str]) -> BatchWriter:
    """Return a writer that upserts each micro-batch into the table by key."""
    return lambda tables, batch_df: upsert(tables, table_name, batch_df, keys)


def start_publishing_query(
    updates_df: DataFrame,
    out: str,
    write_batch: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new and updated rows to ``write_batch``, then publishes the tables.

    The batch id is published with the tables, so a batch retried after a failure is not written twice.
    Offsets and state are checkpointed under ``out``, and a restarted query resumes from there. The query
    triggers every ``interval`` if one is given; otherwise it processes the available data and stops.

    State is stored off-heap in RocksDB unless the session configures another state store. Its partition
    count is permanently fixed to the session's number of shuffle partitions when the query first starts.
    """
    spark = updates_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = TableSet(spark, out)
        if batch_id <= tables.notes.get("batch", -1):
            # Spark commits a batch's state only after all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(tables, batch_df)
        tables.notes["batch"] = batch_id
        tables.publish()

    writer = updates_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{out}/progress"
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_setting(spark, STATE_STORE_SETTING, ROCKSDB):
        return triggered_writer.foreachBatch(process_batch).start()


def replay_deliveries(
    spark: SparkSession,
    deliveries: Mapping[str, Sequence[DataFrame]],
    out: str,
    start_query: Callable[..., StreamingQuery],
) -> TableSet:
    """Backfill a streaming query's tables by replaying a sequence of historical deliveries per feed.

    ``start_query`` receives one stream per feed. The query stops after each delivery and restarts for
    the next, like a scheduled job. Later deliveries can be written to the same ``inbox`` directories.
    The replay is idempotent: rerunning it after an interruption delivers only the missing data.
    """
    batches = list(zip(*deliveries.values(), strict=True))
    delivery_log = Folder(spark, f"{out}/deliveries")
    if any(
        not name.endswith(f"-of-{len(batches)}")
        for name in delivery_log.names("*-of-*")
    ):
        raise FileExistsError(
            f"{out} has received another series of deliveries, which this one would repeat"
        )
    for batch_number, batch in enumerate(batches, 1):
        dfs_by_feed = dict(zip(deliveries, batch, strict=True))
        label = f"{batch_number}-of-{len(batches)}"
        run_concurrently(
            spark,
            *(
                partial(_deliver_to_inbox, df, out, feed, label)
                for feed, df in dfs_by_feed.items()
            ),
        )
        streams = (
            read_feed(spark, f"{out}/inbox/{feed}", df.schema)
            for feed, df in dfs_by_feed.items()
        )
        start_query(*streams).awaitTermination()
    return TableSet(spark, out)


def _deliver_to_inbox(rows: DataFrame, out: str, feed: str, label: str) -> None:
    """Write rows to a feed's inbox exactly once: stage them, log the attempt, then move any remaining staged files."""
    spark = rows.sparkSession
    marker_name = f"{feed}-{label}"
    delivery_log = Folder(spark, f"{out}/deliveries")
    if not delivery_log.holds(marker_name):
        attempt_id = uuid.uuid4().hex
        rows.write.parquet(f"{out}/staged/{attempt_id}")
        delivery_log.create(marker_name, attempt_id)
    staging_dir = Folder(spark, f"{out}/staged/{delivery_log.read(marker_name)}")
    inbox_dir = Folder(spark, f"{out}/inbox/{feed}")
    for filename in staging_dir.names("part-*"):
        staging_dir.move(filename, inbox_dir, filename)
