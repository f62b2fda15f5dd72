"""Jobs that merge change logs into stored tables.

Each table has a ledger that tracks the latest revision of every revised polygon, including
deletions. Stale and duplicate revisions are filtered out against the ledger, so merges are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.cover import is_intermix_from_array
from emberline.functions.sql import aggregate, union_all
from emberline.operators import revisions
from emberline.operators.keys import KeySet
from emberline.operators.periods import build_true_periods
from emberline.plans.analysis import Analysis
from emberline.runtime import (
    checkpoint,
    checkpoint_all,
    run_concurrently,
    new_scratch_path,
)
from emberline.sources.partitions import append, upsert, write_bucketed_table
from emberline.sources.store import TableSet
from emberline.sources.tables import Inputs

DEFAULT_NUM_BATCHES = 3
MERGE_KEY = ("id_polygon",)
_LEDGER_COLUMNS = ("id_polygon", "revised_at", "revision_id")


def merge_cover_batch(out: str, change_log: DataFrame) -> None:
    """Atomically merge cover revisions into the ``cover`` table at ``out``."""
    tables = TableSet(change_log.sparkSession, out)
    latest_df = checkpoint(
        revisions.get_latest_pending_revisions(change_log, tables.get("ledger"))
    )
    if not latest_df.isEmpty():
        _upsert_revisions(
            tables, "cover", revisions.extract_cover_rows(latest_df), latest_df
        )
        tables.publish()


def merge_outline_batch(
    out: str, validated_df: DataFrame, area_codes: DataFrame
) -> None:
    """Atomically merge validated outline revisions into the ``polygons`` table at ``out``.

    Each rejected revision is appended to ``quarantine`` only once. ``area_codes`` maps each known
    polygon to its area code, which is preserved even if the polygon is deleted and later reinserted.
    """
    tables, rejected_df = TableSet(validated_df.sparkSession, out), revisions.rejected(
        validated_df
    )
    if "quarantine" in tables:
        rejected_df = rejected_df.join(
            tables.read("quarantine"), "revision_id", "left_anti"
        )
    latest_df, rejected_df = checkpoint_all(
        revisions.get_latest_pending_revisions(
            revisions.filter_accepted_revisions(validated_df), tables.get("ledger")
        ),
        rejected_df,
    )
    if latest_df.isEmpty() and rejected_df.isEmpty():
        return
    upserts_df = latest_df.filter("NOT is_deleted").join(
        area_codes.select("id_polygon", "area_code"), "id_polygon", "left"
    )
    run_concurrently(
        tables.spark,
        lambda: _upsert_revisions(
            tables,
            "polygons",
            upserts_df.select("id_polygon", "geom", "area_code", "revision_id"),
            latest_df,
        ),
        lambda: append(tables, "quarantine", rejected_df),
    )
    tables.publish()


def merge_cover_revisions(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Initialize the cover table, merge its change log in arrival order, and return the result."""
    out = out or new_scratch_path(spark, "cover")
    inputs = Inputs(spark, location)
    change_log = inputs.cover_revisions()
    _initialize_base_table(out, "cover", inputs.cover(), change_log)
    for batch in revisions.split_by_arrival_time(change_log, batches):
        merge_cover_batch(out, batch)
    return TableSet(spark, out).read("cover")


def merge_outline_revisions(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Initialize the polygon table, merge its valid revisions in arrival order, and return the result."""
    out, inputs = out or new_scratch_path(spark, "polygons"), Inputs(spark, location)
    polygons = inputs.polygons()
    change_log = inputs.outline_revisions()
    validated_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(revisions.validate_outline_revisions(change_log)),
        lambda: _initialize_base_table(out, "polygons", polygons, change_log),
    )
    for batch in revisions.split_by_arrival_time(validated_df, batches):
        merge_outline_batch(out, batch, polygons)
    return TableSet(spark, out).read("polygons")


def intermix_history(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    out: str | None = None,
) -> DataFrame:
    """Write the periods during which each polygon was intermix, to support point-in-time queries."""
    analysis = Analysis(spark, location, config)
    revision_states = analysis.inputs.cover_revisions().selectExpr(
        "id_polygon",
        "revised_at AS since",
        "revision_id",
        f"{is_intermix_from_array(revisions.CURRENT_OBSERVATIONS, config)} AS holds",
    )
    states = [
        analysis.totals.filter("is_intermix").selectExpr("id_polygon", "true AS holds"),
        aggregate(
            revision_states,
            ["id_polygon", "since"],
            "max_by(holds, revision_id) AS holds",
        ),
    ]
    tables = TableSet(spark, out or new_scratch_path(spark, "history"))
    history = tables.write(
        "intermix_history",
        build_true_periods(checkpoint(union_all(states)), "id_polygon"),
    )
    tables.publish()
    return history


def _initialize_base_table(
    out: str, name: str, base_df: DataFrame, change_log: DataFrame
) -> None:
    tables = TableSet(base_df.sparkSession, out)
    if name not in tables:
        initial_df = base_df.selectExpr(
            "*",
            f"CAST(NULL AS {dict(change_log.dtypes)['revision_id']}) AS revision_id",
        )
        write_bucketed_table(tables, name, initial_df, MERGE_KEY, base_df.count())
        tables.publish()


def _upsert_revisions(
    tables: TableSet, name: str, rows: DataFrame, latest_df: DataFrame
) -> None:
    run_concurrently(
        tables.spark,
        lambda: upsert(
            tables, name, rows, MERGE_KEY, KeySet(latest_df.select(*MERGE_KEY))
        ),
        lambda: upsert(tables, "ledger", latest_df.select(*_LEDGER_COLUMNS), MERGE_KEY),
    )
