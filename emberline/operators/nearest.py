"""Nearest-neighbour join with no distance limit.

Most shapes have a target nearby and are resolved by an ordinary distance join. For the rest,
widening that join would produce ever more candidate pairs. They instead use a branch-and-bound search
over a hierarchy of the targets' bounding boxes, keeping on each level only the boxes that could still
contain the nearest point (Roussopoulos, Kelley and Vincent, 1995). Each level is an equi-join, which is
salted because a whole region may be nearest to one box.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from emberline.functions.batches import (
    DerivedBlock,
    blocks,
    flat_map_batches,
    parent_indices,
    pack_points,
)
from emberline.functions.geodesy import (
    SEMI_MAJOR_M,
    distance_to_edge,
    to_ecef,
    ground_distance,
)
from emberline.functions.rings import oriented_rings
from emberline.functions.sql import aggregate, with_computed_once, union_all
from emberline.operators.contact import PathBatch
from emberline.operators.skew import salted_join
from emberline.operators.spatial_join import proximity_join
from emberline.operators.tiles import EdgeRuns
from emberline.runtime import checkpoint, run_concurrently

LEAF_CELL_DEG = 1 / 512
LEVEL_BITS = 3
# The top two levels have at most 64 and 4,096 boxes, regardless of the number of targets.
BROADCAST_LEVELS = 2
# Bounds are widened by this factor so that rounding errors never prune the true nearest neighbour.
_TOLERANCE_FACTOR = 1.001


def nearest_join(
    shapes: DataFrame, targets: DataFrame, near_m: float = 150.0
) -> DataFrame:
    """Return the nearest ``target`` by ground distance, and its ``distance_m``, for each ``shape``.

    The inputs need the key columns ``shape`` and ``target`` respectively, and a usable outline in ``geom``. Ties go
    to the smallest target, and the result is empty if there are no targets. ``near_m`` affects performance only.
    """
    nearby_pairs = proximity_join(shapes, targets, near_m, ["distance_m"])
    matched, leaves = run_concurrently(
        shapes.sparkSession,
        lambda: checkpoint(_select_nearest_target(nearby_pairs)),
        lambda: checkpoint(_compute_bounding_spheres(targets, "target")),
    )
    min_cell_x, min_cell_y, cell_span = leaves.selectExpr(
        "min(cell_x)",
        "min(cell_y)",
        "greatest(max(cell_x) - min(cell_x), max(cell_y) - min(cell_y))",
    ).first()
    if cell_span is None:
        return matched
    unmatched = checkpoint(
        _compute_bounding_spheres(shapes.join(matched, "shape", "left_anti"), "shape")
    )

    def node_id_expr(level: int) -> str:
        bits = LEVEL_BITS * level
        return f"shiftleft(shiftright(cell_x - ({min_cell_x}), {bits}), 32) + shiftright(cell_y - ({min_cell_y}), {bits})"

    # The rows are small but each fans out, so set the partition count to stop Spark coalescing by size.
    num_partitions = max(
        unmatched.rdd.getNumPartitions(),
        shapes.sparkSession.sparkContext.defaultParallelism,
    )
    query_spheres = unmatched.selectExpr(
        "shape", "run", "x", "y", "z", "radius", "0L AS parent"
    )
    candidates = query_spheres.repartition(num_partitions, "shape", "run")
    num_levels = max(1, -(-cell_span.bit_length() // LEVEL_BITS))
    for depth, level in enumerate(reversed(range(num_levels))):
        boxes = aggregate(
            leaves.selectExpr(
                "*",
                f"{node_id_expr(level + 1)} AS parent",
                f"{node_id_expr(level)} AS node",
            ),
            ["parent", "node"],
            *(f"min({axis} - radius) AS low_{axis}" for axis in "xyz"),
            *(f"max({axis} + radius) AS high_{axis}" for axis in "xyz"),
            "min(struct(x, y, z)) AS witness",
        )
        children_by_parent = aggregate(
            boxes,
            ["parent"],
            f"collect_list(struct({', '.join(boxes.columns[1:])})) AS children",
        )
        if depth < BROADCAST_LEVELS:
            candidates = _prune_candidates(
                candidates.join(broadcast(children_by_parent), "parent")
            )
        else:
            candidates = _prune_candidates(
                salted_join(checkpoint(candidates), children_by_parent, "parent")
            )

    shape_runs = unmatched.selectExpr("shape", "run", "path AS left_path")
    target_runs = leaves.selectExpr(
        f"{node_id_expr(0)} AS parent",
        "target",
        "(x, y, z, radius) AS ball",
        "path AS right_path",
    )
    pairs = (
        salted_join(checkpoint(candidates), target_runs, "parent")
        .filter(f"{_distance_expr('ball')} - radius - ball.radius <= bound")
        .join(shape_runs, ["shape", "run"])
        .select("shape", "target", "left_path", "right_path")
    )
    return union_all(
        [
            matched,
            _select_nearest_target(
                flat_map_batches(
                    pairs,
                    ["shape", "target"],
                    _compute_run_distances,
                    "distance_m double",
                )
            ),
        ]
    )


def _distance_expr(point: str) -> str:
    return "sqrt({})".format(
        " + ".join(f"pow({point}.{axis} - {axis}, 2D)" for axis in "xyz")
    )


def _select_nearest_target(distances: DataFrame) -> DataFrame:
    return aggregate(
        distances, ["shape"], "min(struct(distance_m, target)) AS best"
    ).select("shape", "best.*")


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Explode ``children`` and prune boxes whose minimum distance to a shape exceeds that of a known target point.

    A box has at most 64 children. Most are pruned by their siblings' upper bound, before any shuffle or sort.
    """
    squared_box_distance = " + ".join(
        f"pow(greatest(0D, low_{axis} - {axis}, {axis} - high_{axis}), 2D)"
        for axis in "xyz"
    )
    with_upper_bound = with_computed_once(
        candidates,
        at_most=f"array_min(transform(children.witness, point -> {_distance_expr('point')}))",
    )
    return (
        with_computed_once(
            with_upper_bound.selectExpr("* EXCEPT (children)", "inline(children)"),
            at_least=f"sqrt({squared_box_distance}) - radius",
        )
        .filter("at_least <= at_most")
        .withColumn("bound", expr("min(at_most) OVER (PARTITION BY shape, run)"))
        .filter("at_least <= bound")
        .selectExpr("shape", "run", "x", "y", "z", "radius", "bound", "node AS parent")
    )


def _compute_bounding_spheres(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per edge run of an outline, with an ECEF bounding sphere centred on one of the run's vertices."""

    def compute_batch_spheres(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
        rings = oriented_rings(batch["pieces"])
        runs = EdgeRuns(rings)
        centres = runs.points[runs.first + runs.sizes // 2]
        centre_distances = ground_distance(
            runs.points, centres[parent_indices(runs.sizes)]
        )
        columns = {
            "run": runs.first_edge,
            "cell_x": np.floor(centres.real / LEAF_CELL_DEG).astype(np.int64),
            "cell_y": np.floor(centres.imag / LEAF_CELL_DEG).astype(np.int64),
            "radius": _TOLERANCE_FACTOR
            * np.maximum.reduceat(centre_distances, runs.first),
            "path": pack_points(runs.points, runs.sizes),
        }
        yield rings.row[runs.ring], columns | dict(
            zip("xyz", to_ecef(centres).T, strict=True)
        )

    sphere_schema = "run bigint, cell_x bigint, cell_y bigint, x double, y double, z double, radius double, path binary"
    return flat_map_batches(
        shapes.selectExpr(key, "geom.pieces"),
        [key],
        compute_batch_spheres,
        sphere_schema,
    )


def _compute_run_distances(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
    """Compute the distance between disjoint runs as the minimum vertex-to-edge distance in either direction."""
    left = PathBatch(batch, "left")
    right = PathBatch(batch, "right")
    min_distances = np.full(len(batch), np.inf)
    left_mask, right_mask = _find_candidate_edges(left, right)
    for block in blocks(left.sizes * right.sizes):
        parent_idx, left_edge = left.edges(block, sealed=True)
        pair_idx, left_edge = (
            block[parent_idx[left_mask[left_edge]]],
            left_edge[left_mask[left_edge]],
        )
        parent_idx, right_edge = right.edges(pair_idx, sealed=True)
        pair_idx, left_edge, right_edge = (
            column[right_mask[right_edge]]
            for column in (pair_idx[parent_idx], left_edge[parent_idx], right_edge)
        )
        for point, side, edge in (
            (left.points[left_edge], right, right_edge),
            (right.points[right_edge], left, left_edge),
        ):
            np.minimum.at(
                min_distances,
                pair_idx,
                distance_to_edge(side.points[edge], side.points[edge + 1], point),
            )
    yield np.arange(len(batch)), {"distance_m": min_distances}


def _find_candidate_edges(left: PathBatch, right: PathBatch) -> list[np.ndarray]:
    """Return a mask per side of the edges that could contain the closest points of their pair.

    Vertices are projected onto the axis between the two runs, and the distance between the two extreme vertices is
    an upper bound. An edge farther than that along the axis from the other run's extreme vertex can be pruned.
    """
    ecef_points = [to_ecef(side.points) for side in (left, right)]
    axis = ecef_points[1][right.first] - ecef_points[0][left.first]
    axis /= np.maximum(1e-9, np.linalg.norm(axis, axis=1, keepdims=True))
    offsets, extreme_points = [], []
    for side, points, direction in zip(
        (left, right), ecef_points, (axis, -axis), strict=True
    ):
        pair_idx = parent_indices(side.sizes)
        projection = (points * direction[pair_idx]).sum(axis=1)
        offsets.append(
            np.maximum.reduceat(projection, side.first)[pair_idx] - projection
        )
        extreme_idx = np.flatnonzero(offsets[-1] == 0)
        extreme_points.append(
            points[extreme_idx[np.searchsorted(extreme_idx, side.first)]]
        )
    max_offset = _TOLERANCE_FACTOR * np.linalg.norm(
        extreme_points[1] - extreme_points[0], axis=1
    ) - ((extreme_points[1] - extreme_points[0]) * axis).sum(axis=1)
    masks = []
    for side, points, offset in zip((left, right), ecef_points, offsets, strict=True):
        curvature_margin = (np.diff(points, axis=0) ** 2).sum(axis=1) / SEMI_MAJOR_M
        masks.append(
            np.minimum(offset[:-1], offset[1:]) - curvature_margin
            <= max_offset[parent_indices(side.sizes)[:-1]]
        )
    return masks
