"""Build the exposure class history of every housing polygon.

Rather than recomputing the map at each timestamp, all outline versions go through a single spatial join
that only matches versions with overlapping validity periods. Each pair is clipped to the periods in which
its fuel polygon is a source, and the class is derived from the number of active pairs per band over time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.config import BANDS, DEFAULT_CONFIG, Config
from emberline.functions.cover import is_housing, fuel_share_from_array
from emberline.functions.sql import aggregate, double, union_all
from emberline.operators import revisions
from emberline.operators.exposure import exposure_class_expr
from emberline.operators.outlines import filter_valid_outlines
from emberline.operators.periods import (
    TIME_BUCKET,
    clip_to_periods,
    assign_time_buckets,
    period_overlap_condition,
    build_periods,
    count_active_periods,
    intersect_periods,
    build_true_periods,
)
from emberline.operators.spatial_join import proximity_join
from emberline.plans.analysis import Analysis
from emberline.runtime import checkpoint, run_concurrently, new_scratch_path
from emberline.sources.store import TableSet

_PERIOD_COLUMNS = ("valid_from", "valid_to")


def interface_history(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    out: str | None = None,
) -> DataFrame:
    """Write each housing polygon's exposure class history (SCD Type 2), reflecting its own and its neighbours' revisions.

    Revisions take effect at ``revised_at``, and those with the same timestamp are applied together.
    ``valid_from`` is null for the initial state. ``valid_to`` is exclusive, and null for the current state.
    """
    analysis = Analysis(spark, location, config)
    role_history, outline_history = run_concurrently(
        spark,
        lambda: _build_role_history(analysis),
        lambda: _build_outline_history(analysis),
    )
    source_periods, housing_periods = (
        role_history.filter(f"actor.role = '{role}'").selectExpr(
            f"actor.id_polygon AS {id_col}", *_PERIOD_COLUMNS
        )
        for role, id_col in (("source", "fuel_polygon"), ("housing", "id_polygon"))
    )

    def prepare_join_side(role_periods: DataFrame, side: str) -> DataFrame:
        id_col = role_periods.columns[0]
        outline_versions = outline_history.withColumnRenamed("id_polygon", id_col).join(
            role_periods.select(id_col).distinct(), id_col
        )
        return assign_time_buckets(filter_valid_outlines(outline_versions), side)

    join_sides = prepare_join_side(source_periods, "left"), prepare_join_side(
        housing_periods, "right"
    )
    pairs = proximity_join(
        *join_sides,
        config.widest_distance,
        ["reach_m"],
        [TIME_BUCKET],
        period_overlap_condition(f"l.{TIME_BUCKET}"),
    )
    exposure_periods = clip_to_periods(
        checkpoint(intersect_periods(pairs)), source_periods, "fuel_polygon"
    ).selectExpr(
        "id_polygon",
        *_PERIOD_COLUMNS,
        *(
            f"{exposure_class_expr('reach_m', config)} = {band} AS band{band}"
            for band in BANDS
        ),
    )
    all_periods = checkpoint(
        union_all([exposure_periods, housing_periods.selectExpr("*", "true AS housed")])
    )
    active_counts = count_active_periods(
        all_periods, "id_polygon", ["housed", *(f"band{band}" for band in BANDS)]
    )
    when_clauses = " ".join(f"WHEN band{band} > 0 THEN {band}" for band in BANDS)
    states = active_counts.selectExpr(
        "*", f"CASE WHEN housed = 0 THEN NULL {when_clauses} END AS prevalent_exposure"
    )

    tables = TableSet(spark, out or new_scratch_path(spark, "history"))
    history = tables.write(
        "interface_history",
        build_periods(checkpoint(states), "id_polygon", "prevalent_exposure"),
    )
    tables.publish()
    return history


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the history rows that are valid at the given timestamp."""
    starts_later = col("valid_from") > timestamp
    has_ended = col("valid_to") <= timestamp
    return history.filter(~(starts_later | has_ended).eqNullSafe(True))


def _build_role_history(analysis: Analysis) -> DataFrame:
    """Return validity periods per ``actor``, a struct of polygon id and role (``'source'`` or ``'housing'``)."""
    config = analysis.config
    observations_expr = revisions.CURRENT_OBSERVATIONS

    def unpivot_roles(
        df: DataFrame, fuel_share: str, has_housing: str, *ordering_cols: str
    ) -> DataFrame:
        is_source = f"{fuel_share} >= {double(config.interface_min_fuel_area)}"
        roles = df.selectExpr(
            "*",
            f"stack(2, 'source', {is_source}, 'housing', {has_housing}) AS (role, holds)",
        )
        return roles.selectExpr(
            "struct(id_polygon, role) AS actor",
            "holds <=> true AS holds",
            *ordering_cols,
        )

    role_updates = unpivot_roles(
        analysis.inputs.cover_revisions(),
        fuel_share_from_array(observations_expr, config),
        f"exists({observations_expr}, o -> {is_housing(config, 'o.')})",
        "revised_at AS since",
        "revision_id",
    )
    changes = [
        unpivot_roles(
            analysis.totals, "accum_fuel_rel_area", "housing_rows > 0"
        ).filter("holds"),
        aggregate(
            role_updates, ["actor", "since"], "max_by(holds, revision_id) AS holds"
        ),
    ]
    return checkpoint(build_true_periods(checkpoint(union_all(changes)), "actor"))


def _build_outline_history(analysis: Analysis) -> DataFrame:
    """Return each ``geom`` version with its validity period. Periods are computed on ids before joining geometries."""
    accepted_revisions = checkpoint(
        revisions.filter_accepted_revisions(
            revisions.validate_outline_revisions(analysis.inputs.outline_revisions())
        )
    )
    latest_revision_expr = (
        "max_by(IF(is_deleted, NULL, revision_id), revision_id) AS revision_id"
    )
    changes = aggregate(
        accepted_revisions.withColumnRenamed("revised_at", "since"),
        ["id_polygon", "since"],
        latest_revision_expr,
    )
    revision_periods = checkpoint(build_periods(changes, "id_polygon", "revision_id"))
    first_revision_times = aggregate(
        accepted_revisions, ["id_polygon"], "min(revised_at) AS valid_to"
    )
    versions = [
        analysis.polygons.join(first_revision_times, "id_polygon", "left"),
        revision_periods.join(
            accepted_revisions.select("revision_id", "geom"), "revision_id"
        ),
    ]
    return union_all(versions).select("id_polygon", *_PERIOD_COLUMNS, "geom")
