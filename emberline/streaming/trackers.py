"""Streaming queries over cover observations and the two change logs.

No query uses a watermark, so late revisions are never dropped. State is one small row per polygon
or revision, stored in RocksDB. See ``feeds.start_publishing_query`` for ``out`` and ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.cover import (
    fuel_share_from_array,
    housing_ha_from_array,
    is_intermix_from_array,
)
from emberline.functions.sql import aggregate, total, union_all
from emberline.operators import revisions
from emberline.operators.exposure import exposure_class_expr, sources
from emberline.operators.keys import KeySet
from emberline.operators.observations import cover_totals
from emberline.operators.outlines import with_bounding_box
from emberline.operators.spatial_join import prefilter_by_distance, proximity_join
from emberline.runtime import checkpoint, run_concurrently
from emberline.sources.partitions import (
    append,
    assign_spatial_partitions,
    compute_partition_extents,
    scan_near,
)
from emberline.sources.store import TableSet
from emberline.streaming.feeds import start_publishing_query, make_upsert_writer

SECONDS_PER_DAY = 86_400


def track_cover_totals(
    cover: DataFrame,
    out: str,
    config: Config = DEFAULT_CONFIG,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``cover_totals``: running fuel and housing totals per polygon."""
    return start_publishing_query(
        cover_totals(cover, config),
        out,
        make_upsert_writer("cover_totals", ["id_polygon"]),
        interval,
    )


def track_intermix_state(
    cover_log: DataFrame,
    out: str,
    config: Config = DEFAULT_CONFIG,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``intermix_state``: each revised polygon's intermix status as of its latest revision."""
    observations_expr = revisions.CURRENT_OBSERVATIONS
    states_df = cover_log.selectExpr(
        "id_polygon",
        f"""struct(revised_at, revision_id, is_deleted,
                   {fuel_share_from_array(observations_expr, config)} AS fuel_share,
                   {housing_ha_from_array(observations_expr, config)} AS housing_ha,
                   {is_intermix_from_array(observations_expr, config)} AS is_intermix) AS state""",
    )
    latest_df = aggregate(states_df, ["id_polygon"], "max(state) AS state").select(
        "id_polygon", "state.*"
    )
    columns = (
        "id_polygon",
        "revision_id",
        "revised_at",
        "is_deleted",
        "fuel_share",
        "housing_ha",
        "is_intermix",
    )
    return start_publishing_query(
        latest_df.select(*columns),
        out,
        make_upsert_writer("intermix_state", ["id_polygon"]),
        interval,
    )


def track_daily_revisions(
    cover_log: DataFrame, outline_log: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_revisions``: revision, polygon, deletion and late-arrival counts per feed and UTC revision date.

    Streaming queries do not support distinct aggregates. Instead, each row is unpivoted into one row
    for its revision id and one for its polygon id, and these are deduplicated before counting.
    """
    unpivoted_df = union_all(
        log_df.selectExpr(
            f"'{feed}' AS feed",
            f"date_from_unix_date(int(floor(unix_seconds(revised_at) / {SECONDS_PER_DAY}))) AS revised_on",
            "is_deleted",
            f"unix_micros(received_at) - unix_micros(revised_at) > {SECONDS_PER_DAY * 10**6} AS is_late",
            "stack(2, true, string(revision_id), false, string(id_polygon)) AS (of_revision, subject)",
        )
        for feed, log_df in (("cover", cover_log), ("outline", outline_log))
    )
    group_keys = ["feed", "revised_on"]
    counts_df = aggregate(
        unpivoted_df.dropDuplicates([*group_keys, "of_revision", "subject"]),
        group_keys,
        "count_if(of_revision) AS revision_count",
        "count_if(NOT of_revision) AS polygon_count",
        "count_if(of_revision AND is_deleted) AS deletion_count",
        "count_if(of_revision AND is_late) AS late_count",
    )
    return start_publishing_query(
        counts_df, out, make_upsert_writer("daily_revisions", group_keys), interval
    )


def track_exposure_alerts(
    outline_log: DataFrame,
    land: TableSet,
    housing: DataFrame,
    out: str,
    config: Config = DEFAULT_CONFIG,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``alerts`` each housing outline revision within exposure distance of a fuel source other than itself.

    ``land`` is a build output, or any table set with a spatially partitioned ``fuelpolygons`` table. Each
    micro-batch reads only the partitions near its outlines. ``housing`` contains the ids of polygons with
    housing. Revisions that fail validation are appended to ``quarantine``.
    """
    revision_keys = ["revision_id", "id_polygon", "revised_at"]

    def write_batch(tables: TableSet, batch_df: DataFrame) -> None:
        # Write the batch and read it back to enable adaptive query execution, which stateful queries do not use.
        validated_df = checkpoint(
            revisions.validate_outline_revisions(tables.write("last_batch", batch_df))
        )
        outlines_df = revisions.filter_accepted_revisions(validated_df).filter(
            "NOT is_deleted"
        )
        housing_ids_df = KeySet(outlines_df.select("id_polygon")).picked_from(housing)
        outlines_df = checkpoint(
            with_bounding_box(
                outlines_df.join(housing_ids_df, "id_polygon", "left_semi")
            )
        )
        nearby_fuel_df = scan_near(
            land,
            "fuelpolygons",
            compute_partition_extents(assign_spatial_partitions(outlines_df)).values(),
            config.widest_distance,
        )
        candidate_sources_df = prefilter_by_distance(
            sources(nearby_fuel_df, config), outlines_df, config.widest_distance
        )
        matches_df = proximity_join(
            candidate_sources_df.selectExpr(
                "id_polygon AS fuel_polygon", "accum_fuel_ha", "geom"
            ),
            outlines_df.select(*revision_keys, "geom"),
            config.widest_distance,
            ["reach_m"],
            where="fuel_polygon != id_polygon",
        )
        alerts_df = aggregate(
            matches_df,
            revision_keys,
            f"{exposure_class_expr('min(reach_m)', config)} AS exposure_class",
            "count(*) AS source_count",
            f"{total('accum_fuel_ha')} AS fuel_ha",
        )
        run_concurrently(
            tables.spark,
            lambda: append(tables, "alerts", alerts_df),
            lambda: append(tables, "quarantine", revisions.rejected(validated_df)),
        )

    return start_publishing_query(
        outline_log.dropDuplicates(["revision_id"]), out, write_batch, interval
    )
