"""Tests that streaming queries match the batch results despite stopping and restarting between input batches."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from emberline.runtime import PARTITIONS_SETTING, create_small_dataframe
from emberline.sources.files import Folder
from emberline.sources.partitions import append
from emberline.sources.store import TableSet
from emberline.sources.tables import Inputs
from emberline.streaming import backfill, trackers
from emberline.streaming.feeds import (
    ROCKSDB,
    STATE_STORE_SETTING,
    start_publishing_query,
    read_feed,
)
from tests import brute_force
from tests.compare import assert_same_rows, index_by_key
from tests.expected import validate_revisions


def test_stream_cover_totals(spark, location, tables, out):
    assert_same_rows(
        backfill.stream_cover_totals(spark, location, out=out),
        tables.expected("polygon_totals"),
    )
    assert TableSet(spark, out).version == backfill.DEFAULT_NUM_BATCHES
    with pytest.raises(FileExistsError):
        backfill.stream_cover_totals(spark, location, out=out, batches=2)


@pytest.mark.parametrize(("owner", "step"), [(Folder, "move"), (TableSet, "publish")])
def test_interrupted_backfill_completes_on_rerun(
    spark, location, tables, out, monkeypatch, owner, step
):
    original_method = getattr(owner, step)
    call_counter = count()

    def fail_after_first_call(*args):
        if next(call_counter):
            raise OSError("a made-up failure")
        original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException)
    ):
        patch.setattr(owner, step, fail_after_first_call)
        backfill.stream_cover_totals(spark, location, out=out)
    assert_same_rows(
        backfill.stream_cover_totals(spark, location, out=out),
        tables.expected("polygon_totals"),
    )


def test_stream_intermix_state_uses_rocksdb_state_store(
    spark, location, tables, out, configure
):
    configure({PARTITIONS_SETTING: "3"})
    assert_same_rows(
        backfill.stream_intermix_state(spark, location, out=out),
        tables.expected("intermix_state"),
    )
    assert len(list(Path(out, "progress/state/0").glob("[0-9]*"))) == 3
    assert (
        ROCKSDB in Path(out, "progress/offsets/0").read_text()
        and spark.conf.get(STATE_STORE_SETTING) != ROCKSDB
    )


def test_stream_daily_revisions_deduplicates_replayed_feed(
    spark, location, tables, out
):
    assert_same_rows(
        backfill.stream_daily_revisions(spark, location, out),
        tables.expected("daily_revisions"),
    )
    inputs = Inputs(spark, location)
    revision_logs = {
        "cover": inputs.cover_revisions(),
        "outline": inputs.outline_revisions(),
    }
    revision_logs["cover"].write.parquet(f"{out}/inbox/cover", mode="append")
    feeds = (
        read_feed(spark, f"{out}/inbox/{feed}", log_df.schema)
        for feed, log_df in revision_logs.items()
    )
    trackers.track_daily_revisions(*feeds, out).awaitTermination()
    assert TableSet(spark, out).notes["batch"] == backfill.DEFAULT_NUM_BATCHES
    assert_same_rows(
        TableSet(spark, out).read("daily_revisions"), tables.expected("daily_revisions")
    )


def test_stream_exposure_alerts(spark, location, tables, sources, out):
    residential_ids = {
        row["id_polygon"] for row in tables.expected("residential_observations")
    }
    revisions = validate_revisions(tables)
    expected = []
    for row in revisions:
        if (
            row["is_deleted"]
            or row["reason"]
            or row["id_polygon"] not in residential_ids
        ):
            continue
        candidates, sources_by_band = [
            source
            for polygon_id, source in sources.items()
            if polygon_id != row["id_polygon"]
        ], {}
        revised_pieces = brute_force.extract_pieces(row["geom"])
        for band, distance_m in ((3, 100), (2, 30), (1, 10)):
            candidates = [
                s
                for s in candidates
                if brute_force.buffer_intersects(
                    brute_force.extract_pieces(s["geom"]), distance_m, revised_pieces
                )
            ]
            sources_by_band[band] = candidates
        if sources_by_band[3]:
            alert = {
                name: row[name] for name in ("revision_id", "id_polygon", "revised_at")
            }
            alert["exposure_class"] = min(
                band for band in sources_by_band if sources_by_band[band]
            )
            fuel_ha = sum(
                source["accum_fuel_ha"] or 0.0 for source in sources_by_band[3]
            )
            expected.append(
                alert | {"source_count": len(sources_by_band[3]), "fuel_ha": fuel_ha}
            )
    assert expected
    assert_same_rows(
        backfill.stream_exposure_alerts(spark, location, out=out), expected
    )
    rejected_ids = {row["revision_id"] for row in revisions if row["reason"]}
    assert (
        index_by_key(TableSet(spark, out).read("quarantine"), "revision_id").keys()
        == rejected_ids
    )


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_written_exactly_once_on_failure_before_or_after_publish(
    spark, out, monkeypatch, published
):
    inbox = str(Path(out, "inbox"))
    original_publish = TableSet.publish

    def write_input_and_run_query(*values):
        create_small_dataframe(spark, zip(values), "n int").write.parquet(
            inbox, mode="append"
        )
        deduplicated_df = read_feed(spark, inbox, "n int").dropDuplicates()
        start_publishing_query(
            deduplicated_df,
            out,
            lambda tables, batch_df: append(tables, "seen", batch_df),
        ).awaitTermination()

    def failing_publish(tables):
        if published:
            original_publish(tables)
        raise OSError("a made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableSet, "publish", failing_publish)
        write_input_and_run_query(1, 2)
    write_input_and_run_query(2, 3)
    assert sorted(row.n for row in TableSet(spark, out).read("seen").collect()) == [
        1,
        2,
        3,
    ]
