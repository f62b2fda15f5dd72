"""Tests for the table store: tables are published atomically and written data is immutable."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from emberline.operators import keys
from emberline.operators.keys import KeySet
from emberline.runtime import (
    checkpoint,
    new_scratch_path,
    get_scratch_root,
    create_small_dataframe,
)
from emberline.sources import partitions
from emberline.sources.partitions import (
    BoundingBox,
    append,
    assign_spatial_partitions,
    find_partitions_near,
    read_by_key,
    upsert,
)
from emberline.sources.store import PART, NotPublishedError, TableSet


def table(spark, *rows):
    return create_small_dataframe(spark, rows, "k int, v string")


def test_writes_are_not_visible_until_published(spark, out):
    writer = TableSet(spark, out)
    writer.write_all({"full": table(spark, (1, "a")), "empty": table(spark)})
    with pytest.raises(NotPublishedError):
        TableSet(spark, out).read("full")
    writer.publish()
    reader = TableSet(spark, out)
    writer.write("full", table(spark, (2, "b")))
    writer.publish()
    assert (reader.read("full").collect(), reader.read("empty").columns) == (
        [(1, "a")],
        ["k", "v"],
    )
    assert TableSet(spark, out).read("full").collect() == [(2, "b")]


def test_concurrent_publish_is_rejected(spark, out):
    first_writer = TableSet(spark, out)
    second_writer = TableSet(spark, out)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


@pytest.mark.parametrize(("listed", "broadcast"), [(9, 9), (0, 9), (0, 0)])
def test_upsert_inserts_updates_and_deletes(spark, out, monkeypatch, listed, broadcast):
    monkeypatch.setattr(keys, "MOST_LISTED_KEYS", listed)
    monkeypatch.setattr(keys, "MOST_BROADCAST_KEYS", broadcast)
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 2)
    tables = TableSet(spark, out)
    tables.write("t", table(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    tables.publish()
    delete_keys = KeySet(table(spark, (1, ""), (2, ""), (None, "")).select("k"))
    upsert(tables, "t", table(spark, (1, "f"), (4, "g"), (3, "h")), ["k"], delete_keys)
    upsert(tables, "t", table(spark, (4, "i"), (2, "j")), ["k"])
    tables.publish()
    snapshots = (
        TableSet(spark, out, version).read("t").collect() for version in (1, 2)
    )
    assert ["".join(sorted(row.v for row in rows)) for rows in snapshots] == [
        "abcde",
        "defhij",
    ]


def test_upsert_rewrites_one_partition_and_repartitions_as_table_grows(
    spark, out, monkeypatch, capsys
):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 10)
    tables = TableSet(spark, out)
    for rows in ([(0, "a")], [(k, "a") for k in range(70)], [(0, "b")]):
        upsert(tables, "t", table(spark, *rows), ["k"])
    folders_before = tables.folders("t")
    upsert(
        tables,
        "t",
        create_small_dataframe(spark, [(5, "c")], "k bigint, v string"),
        ["k"],
    )
    assert (
        len(folders_before) == 8
        and len(tables.folders("t").items() - folders_before.items()) == 1
    )
    assert (
        "".join(row.v for row in sorted(tables.read("t").collect()))
        == "baaaac" + "a" * 64
    )
    lookup_df = read_by_key(tables, "t", KeySet(spark.range(5, 6).toDF("k")))
    assert lookup_df.collect() == [(5, "c")] and len(lookup_df.inputFiles()) == 1
    tables.read("t").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_append_compacts_small_batches(spark, out, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 6)
    tables = TableSet(spark, out)
    append(tables, "t", table(spark))
    for key in range(10):
        append(tables, "t", table(spark, (key, "a")))
    assert sorted(row.k for row in tables.read("t").collect()) == list(range(10))
    assert len(tables.read("t").inputFiles()) == 2


def test_write_parts_rejects_rows_for_partitions_not_being_replaced(spark, out):
    tables = TableSet(spark, out)
    df = table(spark, (1, "a"), (2, "b")).withColumnRenamed("v", PART)
    tables.write_parts(["t"], df)
    with pytest.raises(ValueError, match="do not replace"):
        tables.write_parts(["t"], df, replaced=["a"])


def test_spatial_partition_lookup_finds_boxes_of_any_size_by_corner(spark):
    rng = random.Random(1)
    corners = [(rng.randrange(-720, 0) / 4, rng.uniform(-90, 0)) for _ in range(500)]
    boxes = [
        (x, y, x + 2.0 ** rng.randint(-12, 7), y + 2 ** rng.uniform(-12, 6))
        for x, y in corners
    ]
    rows = assign_spatial_partitions(
        create_small_dataframe(
            spark, boxes, "xmin double, ymin double, xmax double, ymax double"
        )
    ).collect()
    partition_ids = {row[PART] for row in rows}
    for west, south, east, north, partition_id in rows:
        for corner in (
            BoundingBox(west, south, west, south),
            BoundingBox(east, north, east, north),
        ):
            nearby_ids = find_partitions_near(partition_ids, [corner])
            assert partition_id in nearby_ids and len(nearby_ids) <= 12


def test_skewed_key_is_split_across_tasks_when_deleting_many_keys(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(keys, "MOST_BROADCAST_KEYS", 0)
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "string(id) AS v"
    )
    remaining_df = KeySet(spark.range(1, 1501).toDF("k")).dropped_from(skewed_df)
    task_stats_df = (
        remaining_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .selectExpr("sum(count)", "max(count)")
    )
    total_rows, max_task_rows = task_stats_df.first()
    assert total_rows == 299_000 and max_task_rows < 50_000


def test_scratch_paths_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert checkpoint_dir in new_scratch_path(
        spark, "any"
    ) and checkpoints_before < set(Path(checkpoint_dir).glob("*/rdd-*"))


def test_get_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
