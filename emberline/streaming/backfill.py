"""Jobs that backfill a streaming query's output table from historical input data and return it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, Config
from emberline.operators.outlines import with_bounding_box
from emberline.operators.revisions import split_by_arrival_time
from emberline.plans.analysis import Analysis
from emberline.runtime import run_concurrently, rebalance_by_keys, new_scratch_path
from emberline.sources.partitions import assign_spatial_partitions
from emberline.sources.store import PART, TableSet
from emberline.sources.tables import Inputs
from emberline.streaming import trackers
from emberline.streaming.feeds import replay_deliveries

DEFAULT_NUM_BATCHES = 3


def stream_cover_totals(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally aggregate fuel and housing totals per polygon from streamed cover observations."""
    out = out or new_scratch_path(spark, "stream")
    cover_df = Inputs(spark, location).cover()
    batch_expr = f"pmod(hash({', '.join(cover_df.columns)}), {batches})"
    deliveries = {
        "cover": [
            cover_df.filter(f"{batch_expr} = {batch_index}")
            for batch_index in range(batches)
        ]
    }
    start_query = partial(trackers.track_cover_totals, out=out, config=config)
    return replay_deliveries(spark, deliveries, out, start_query).read("cover_totals")


def stream_intermix_state(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return each revised polygon's current intermix status, handling late and duplicate cover revisions."""
    out = out or new_scratch_path(spark, "stream")
    deliveries = {
        "cover": split_by_arrival_time(
            Inputs(spark, location).cover_revisions(), batches
        )
    }
    start_query = partial(trackers.track_intermix_state, out=out, config=config)
    return replay_deliveries(spark, deliveries, out, start_query).read("intermix_state")


def stream_daily_revisions(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Aggregate both revision feeds by revision date to monitor the staleness of stored outputs."""
    out = out or new_scratch_path(spark, "stream")
    inputs = Inputs(spark, location)
    deliveries = {
        "cover": split_by_arrival_time(inputs.cover_revisions(), batches),
        "outline": split_by_arrival_time(inputs.outline_revisions(), batches),
    }
    return replay_deliveries(
        spark, deliveries, out, partial(trackers.track_daily_revisions, out=out)
    ).read("daily_revisions")


def stream_exposure_alerts(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    out: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return an alert for each new housing outline that intersects the exposure zone of a known fuel source."""
    out = out or new_scratch_path(spark, "stream")
    analysis = Analysis(spark, location, config)
    land_tables = TableSet(spark, new_scratch_path(spark, "known-land"))
    _, housing_df = run_concurrently(
        spark,
        lambda: land_tables.write_parts(
            ["fuelpolygons"],
            rebalance_by_keys(
                assign_spatial_partitions(with_bounding_box(analysis.sources)), PART
            ),
        ),
        lambda: land_tables.write(
            "housing", analysis.residential.select("id_polygon").distinct()
        ),
    )
    deliveries = {
        "outline": split_by_arrival_time(analysis.inputs.outline_revisions(), batches)
    }
    start_query = partial(
        trackers.track_exposure_alerts,
        land=land_tables,
        housing=housing_df,
        out=out,
        config=config,
    )
    return replay_deliveries(spark, deliveries, out, start_query).read("alerts")
