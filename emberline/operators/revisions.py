"""Change log processing. A revision replaces either all cover observations or the outline of one polygon.

Logs can contain late-arriving and duplicate records. Revisions are ordered by edit time, then by revision ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.functions.outlines import outline_status
from emberline.functions.segments import edges_cross
from emberline.functions.sql import aggregate, with_computed_once, union_all
from emberline.functions.wkb import from_wkb
from emberline.operators.spatial_join import edge_join
from emberline.operators.tiles import A, B, P, Q
from emberline.runtime import checkpoint

CURRENT_OBSERVATIONS = "IF(is_deleted, NULL, observations)"


def split_by_arrival_time(change_log: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a change log into batches that cover equal intervals of ``received_at``."""
    min_ts, max_ts = change_log.selectExpr(
        "min(unix_micros(received_at))", "max(unix_micros(received_at))"
    ).first()
    if min_ts is None:
        return [change_log]
    bounds = [
        f"timestamp_micros({min_ts + (max_ts + 1 - min_ts) * n // num_batches})"
        for n in range(num_batches + 1)
    ]
    return [
        change_log.filter(
            f"received_at >= {bounds[n]} AND received_at < {bounds[n + 1]}"
        )
        for n in range(num_batches)
    ]


def get_latest_revisions(change_log: DataFrame) -> DataFrame:
    """Return the latest revision of each polygon. Spark deduplicates within each partition before the shuffle."""
    window = "PARTITION BY id_polygon ORDER BY revised_at DESC, revision_id DESC"
    return (
        change_log.selectExpr("*", f"row_number() OVER ({window}) AS recency")
        .filter("recency = 1")
        .drop("recency")
    )


def get_latest_pending_revisions(
    change_log: DataFrame, applied: DataFrame | None
) -> DataFrame:
    """Return the latest revision of each polygon, if it is newer than the one already applied."""
    return get_pending_revisions(get_latest_revisions(change_log), applied)


def get_pending_revisions(
    change_log: DataFrame, applied: DataFrame | None
) -> DataFrame:
    """Return all revisions that are newer than the one already applied to their polygon."""
    if applied is None:
        return change_log
    current_versions = applied.selectExpr(
        "id_polygon", "struct(revised_at, revision_id) AS standing"
    )
    joined = change_log.join(current_versions, "id_polygon", "left")
    return joined.filter(
        "standing IS NULL OR struct(revised_at, revision_id) > standing"
    ).select(*change_log.columns)


def extract_cover_rows(latest_revisions: DataFrame) -> DataFrame:
    """Explode the observations of the latest revisions into cover rows, each with its ``revision_id``."""
    return latest_revisions.selectExpr(
        "id_polygon", f"inline(array_compact({CURRENT_OBSERVATIONS}))", "revision_id"
    )


def apply_polygon_revisions(
    polygons: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Apply upserts and deletes to ``polygons``, returning ``id_polygon``, ``geom`` and ``revision_id``."""
    unchanged = polygons.select("id_polygon", "geom").join(
        latest_revisions, "id_polygon", "left_anti"
    )
    return union_all(
        [
            unchanged,
            latest_revisions.filter("NOT is_deleted").select(
                "id_polygon", "geom", "revision_id"
            ),
        ]
    )


def decode_outlines(df: DataFrame) -> DataFrame:
    """Decode the WKB in ``geom``, keep the raw bytes as ``wkb`` and add a ``status``, which may be ``'unreadable'``."""
    decoded = df.withColumnRenamed("geom", "wkb").withColumn("geom", from_wkb("wkb"))
    return with_computed_once(
        decoded,
        status=f"IF(wkb IS NOT NULL AND geom IS NULL, 'unreadable', {outline_status('geom')})",
    )


def count_self_intersections(shapes: DataFrame, key: str) -> DataFrame:
    """Return each valid outline's ``edge_count`` and ``crossing_count``, the number of edge pairs that cross."""
    outlines = shapes.select(key, "geom")
    return aggregate(
        edge_join(
            outlines, outlines, within=[key], where="l.first_edge <= r.first_edge"
        ),
        [key],
        "int(count_if(left_edge = right_edge)) AS edge_count",
        f"count_if(left_edge < right_edge AND {edges_cross(A, B, P, Q)}) AS crossing_count",
    )


def validate_outline_revisions(change_log: DataFrame) -> DataFrame:
    """Deduplicate and decode revisions, adding self-intersection counts and a rejection ``reason``, if any.

    Deletions are always accepted. Any other revision must have a valid outline with no self-intersections.
    """
    decoded = checkpoint(decode_outlines(change_log.dropDuplicates(["revision_id"])))
    crossings = count_self_intersections(
        decoded.filter("status = 'ok' AND NOT is_deleted"), "revision_id"
    )
    return decoded.join(crossings, "revision_id", "left").selectExpr(
        "* EXCEPT (status)",
        """CASE WHEN is_deleted THEN NULL
                WHEN status != 'ok' THEN status
                WHEN crossing_count > 0 THEN 'self_crossing' END AS reason""",
    )


def filter_accepted_revisions(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").select(
        "revision_id", "id_polygon", "revised_at", "is_deleted", "geom"
    )


def rejected(validated: DataFrame) -> DataFrame:
    columns = (
        "revision_id",
        "id_polygon",
        "revised_at",
        "received_at",
        "wkb",
        "reason",
    )
    return validated.filter("reason IS NOT NULL").select(*columns)
