"""Ingestion jobs that validate input data, write the valid records and quarantine the rest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, PARAMETERS, Config
from emberline.functions.outlines import (
    SRID,
    all_points,
    is_lon_lat,
    outline,
    outline_status,
)
from emberline.functions.sql import aggregate, with_computed_once, union_all
from emberline.functions.utm import ZONE_SRIDS, is_easting_northing, unproject_pieces
from emberline.operators.keys import require_unique
from emberline.operators.outlines import with_bounding_box, with_status
from emberline.operators.skew import salted_join
from emberline.plans.analysis import Analysis
from emberline.runtime import (
    PARTITIONS_SETTING,
    checkpoint,
    run_concurrently,
    rebalance_by_keys,
    new_scratch_path,
)
from emberline.sources.files import Folder
from emberline.sources.parameters import add_validity_flags
from emberline.sources.store import TableSet, make_partition_value
from emberline.sources.tables import (
    CATALOG_PREFIX,
    COVER,
    POLYGONS,
    Inputs,
    resolve_deliveries,
)


def load_outlines(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Write valid ``outlines`` with element counts and bounding boxes, ``quarantine`` the rest, and return both."""
    validated_df = with_status(Inputs(spark, location).polygons())
    valid_df = validated_df.filter("status = 'ok'").selectExpr(
        "*",
        "size(geom.pieces) AS piece_count",
        "size(flatten(geom.pieces)) AS ring_count",
        f"size({all_points('geom')}) AS point_count",
    )
    tables = TableSet(spark, out or new_scratch_path(spark, "outlines"))
    written_tables = tables.write_all(
        {
            "outlines": with_bounding_box(valid_df),
            "quarantine": validated_df.filter("status != 'ok'"),
        }
    )
    tables.publish()
    return union_all(df.drop("geom", "area_code") for df in written_tables.values())


def import_wkb_outlines(
    spark: SparkSession, location: str, out: str | None = None, edition: int = 2011
) -> DataFrame:
    """Decode an edition's raw WKB export into one validated outline per polygon, and return the status of each id.

    All input rows with a rejected or null id go to ``quarantine``, with their raw bytes and the rejection reason.
    """
    raw_df = Inputs(spark, location).delivered_polygons(edition)
    resolved_df = checkpoint(resolve_deliveries(raw_df))
    rejected_ids = resolved_df.filter("status != 'ok'").selectExpr(
        "id_polygon", "delivered_rows", "status AS reason"
    )
    rejected_df = salted_join(
        raw_df, rejected_ids, "id_polygon", counted_in="delivered_rows"
    ).drop("delivered_rows")
    null_id_df = raw_df.filter("id_polygon IS NULL").selectExpr(
        "*", "'null_id' AS reason"
    )
    tables = TableSet(spark, out or new_scratch_path(spark, "outlines"))
    written_tables = tables.write_all(
        {
            "outlines": resolved_df.filter("status = 'ok'"),
            "quarantine": union_all([rejected_df, null_id_df]),
        }
    )
    tables.publish()
    quarantined_df = (
        written_tables["quarantine"]
        .filter("id_polygon IS NOT NULL")
        .withColumnRenamed("reason", "status")
    )
    status_dfs = [
        written_tables["outlines"],
        aggregate(
            quarantined_df, ["id_polygon", "status"], "count(*) AS delivered_rows"
        ),
    ]
    return union_all(status_dfs).select(
        "id_polygon", "delivered_rows", "status", "geom"
    )


def reproject_outlines(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Reproject UTM outlines to longitude and latitude, and return the status of each outline.

    Valid outlines are published as ``land_polygons`` in ``out``, where a build can read them alongside
    a cover table. Invalid ones are written unchanged to ``quarantine``. Both tables are published atomically,
    and a rerun overwrites them. No values are inferred and no geometries are repaired.
    """

    def is_in_range(point: str) -> str:
        return (
            f"IF(geom.srid = {SRID}, {is_lon_lat(point)}, {is_easting_northing(point)})"
        )

    raw_df = Inputs(spark, location).projected_polygons()
    validated_df = with_computed_once(
        raw_df,
        source_srid="geom.srid",
        status=outline_status("geom", [SRID, *ZONE_SRIDS], is_in_range),
    )
    lon_lat_pieces = unproject_pieces(
        f"IF(source_srid = {SRID}, NULL, geom.pieces)", "source_srid"
    )
    reprojected_df = validated_df.filter("status = 'ok'").withColumn(
        "degrees", lon_lat_pieces
    )
    geom_expr = f"IF(source_srid = {SRID}, geom, {outline('degrees')}) AS geom"
    tables = TableSet(spark, out or new_scratch_path(spark, "reprojected"))
    valid_df, quarantined_df = tables.write_all(
        {
            POLYGONS: reprojected_df.selectExpr(
                "id_polygon", geom_expr, "area_code", "source_srid"
            ),
            "quarantine": validated_df.filter("status != 'ok'"),
        }
    ).values()
    tables.publish()
    status_df = union_all(
        [valid_df.selectExpr("*", "'ok' AS status"), quarantined_df.drop("geom")]
    )
    return status_df.select("id_polygon", "source_srid", "status", "geom")


def bucket_inputs(
    spark: SparkSession,
    location: str,
    namespace: str,
    out: str,
    num_buckets: int | None = None,
) -> str:
    """Save the cover and polygon tables to the catalog, bucketed by id, and return their location for other jobs.

    Downstream jobs can then aggregate cover and join outlines without shuffling either table. ``num_buckets``
    defaults to the number of shuffle partitions. Data files are written to new directories under ``out``.
    """
    inputs, num_buckets = Inputs(spark, location), num_buckets or int(
        spark.conf.get(PARTITIONS_SETTING)
    )
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])

    def write_bucketed_table(name: str, df: DataFrame) -> None:
        # Rebalancing produces one file per bucket, or several for a skewed bucket (e.g. one with a very large forest).
        bucketed_df = df.selectExpr(
            "*", f"pmod(hash(id_polygon), {num_buckets}) AS bucket"
        )
        writer = (
            rebalance_by_keys(bucketed_df, "bucket")
            .drop("bucket")
            .write.bucketBy(num_buckets, "id_polygon")
            .sortBy("id_polygon")
        )
        writer.saveAsTable(
            f"{namespace}.{name}",
            "parquet",
            path=f"{Folder(spark, out).uri()}/{name}-{uuid.uuid4().hex}",
        )

    run_concurrently(
        spark,
        lambda: write_bucketed_table(COVER, inputs.cover()),
        lambda: write_bucketed_table(POLYGONS, inputs.polygons()),
    )
    return f"{CATALOG_PREFIX}{namespace}"


def bucketed_interface_polygons(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    out: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Bucket the input tables into a new namespace, then compute interface polygons without shuffling outlines."""
    namespace = namespace or f"emberline_inputs_{uuid.uuid4().hex}"
    out = out or new_scratch_path(spark, "buckets")
    return Analysis(
        spark, bucket_inputs(spark, location, namespace, out), config
    ).interface_polygons


def validate_configs(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Validate all configs, write the valid ones, and return the validation results with the reloaded parameters.

    Each valid config is written to its own partition directory, a one-row table that ``load_config`` can read.
    """
    validated_df = add_validity_flags(Inputs(spark, location).configs())
    valid_df = validated_df.filter("is_valid").selectExpr(
        "config_name", *PARAMETERS, f"{make_partition_value('config_name')} AS name"
    )
    tables = TableSet(spark, out or new_scratch_path(spark, "configs"))
    reloaded_df = tables.write("configs", valid_df, partition_by=["name"])
    require_unique({"configs": reloaded_df}, ["name"])
    tables.publish()
    return validated_df.drop(*PARAMETERS).join(
        reloaded_df.drop("name"), "config_name", "left"
    )
