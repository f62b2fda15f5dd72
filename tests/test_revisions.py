"""Test merging late-arriving, duplicate and invalid revisions into stored tables and products."""

import pytest

from emberline.operators.revisions import (
    split_by_arrival_time,
    validate_outline_revisions,
)
from emberline.plans import updates
from emberline.plans.quality import self_crossing_outlines
from emberline.sources.store import TableSet
from emberline.sources.tables import Inputs
from tests import brute_force
from tests.compare import assert_same_rows, index_by_key
from tests.expected import merge_polygon_revisions, validate_revisions


def test_merge_cover_revisions(spark, location, tables, out):
    assert_same_rows(
        updates.merge_cover_revisions(spark, location, out),
        tables.expected("merged_cover"),
    )
    version = TableSet(spark, out).version
    updates.merge_cover_revisions(spark, location, out, batches=1)
    assert TableSet(spark, out).version == version


def test_merge_handles_out_of_order_batches_and_partial_failure(
    spark, location, tables, out, monkeypatch
):
    inputs = Inputs(spark, location)
    table_set = TableSet(spark, out)
    original_upsert = updates.upsert
    table_set.write(
        "cover", inputs.cover().selectExpr("*", "bigint(NULL) AS revision_id")
    )
    table_set.publish()
    early_batch, late_batch = split_by_arrival_time(inputs.cover_revisions(), 2)

    def upsert_ledger_or_fail(tables, name, *args, **kwargs):
        if name != "ledger":
            raise OSError("a made-up failure")
        return original_upsert(tables, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(updates, "upsert", upsert_ledger_or_fail)
        updates.merge_cover_batch(out, late_batch)
    assert TableSet(spark, out).version == table_set.version
    for batch in (late_batch, early_batch):
        updates.merge_cover_batch(out, batch)
    assert_same_rows(
        TableSet(spark, out).read("cover"), tables.expected("merged_cover")
    )


def test_merge_outline_revisions(spark, location, tables, out):
    assert_same_rows(
        updates.merge_outline_revisions(spark, location, out),
        merge_polygon_revisions(tables),
    )
    table_set = TableSet(spark, out)
    inputs = Inputs(spark, location)
    updates.merge_outline_batch(
        out, validate_outline_revisions(inputs.outline_revisions()), inputs.polygons()
    )
    assert TableSet(spark, out).version == table_set.version
    reasons = {
        revision_id: row["reason"]
        for revision_id, row in index_by_key(
            table_set.read("quarantine"), "revision_id"
        ).items()
    }
    assert reasons == {
        row["revision_id"]: row["reason"]
        for row in validate_revisions(tables)
        if row["reason"]
    }


def test_self_crossing_outlines(spark, location, tables):
    expected = [
        {
            "revision_id": row["revision_id"],
            "id_polygon": row["id_polygon"],
            "edge_count": len(
                brute_force.edges(brute_force.extract_pieces(row["geom"]))
            ),
            "crossing_count": brute_force.count_self_crossings(
                brute_force.extract_pieces(row["geom"])
            ),
            "is_self_crossing": row["reason"] is not None,
        }
        for row in validate_revisions(tables)
        if row["geom"]
    ]
    assert_same_rows(self_crossing_outlines(spark, location), expected)
