"""Exact spatial joins.

Every join tiles both sides, equi-joins the tiles on their grid cell, tests each tile pair and
aggregates to one row per pair of shapes. A large shape is distributed across many tasks.

Each side is a DataFrame with valid outlines in ``geom``. Its other columns identify the shape and
are passed through to the result, so they should be few and small, and their names should not
collide with those of the other side.

Common parameters:

* ``within``: additional equi-join keys present on both sides, such as an area code.
* ``where``: a predicate on the passthrough columns, applied before any geometry is compared.
* ``grid``: the partitioning grid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.functions.batches import DerivedBlock, flat_map_batches, numbers
from emberline.functions.geodesy import closest_point, ground_distance
from emberline.functions.outlines import bounding_box
from emberline.functions.segments import on_edge, ray_crossing
from emberline.functions.sql import (
    Point,
    aggregate,
    columns_except,
    double,
    with_computed_once,
    stack,
)
from emberline.functions.vectors import edges_intersect
from emberline.operators.contact import (
    MAX_REACH_FACTOR,
    PathBatch,
    edge_distance,
    edge_reach,
    find_nearby_edge_pairs,
    compute_distance_upper_bounds,
)
from emberline.operators.grid import DEFAULT_GRID, Grid, join_cells, assign_point_cells
from emberline.operators.outlines import BBOX_COLUMNS
from emberline.operators.tiles import A, B, P, Q, explode_path_edges, tile_outlines
from emberline.runtime import checkpoint

MOST_BROADCAST_CELLS = 1_000_000
PATH_COLUMNS = ("l.path AS left_path", "r.path AS right_path")

# Tiles are joined on three channels: runs with runs, and each side's probe points with the other side's paths.
_RUNS, _LEFT_PROBES, _RIGHT_PROBES = range(3)
# The probe is the second point of its path, so only the first two packed points are needed.
_PROBE_BYTES = 32
_MEASURES = {"distance_m": edge_distance, "reach_m": edge_reach}


def intersects_join(
    left: DataFrame,
    right: DataFrame,
    within: Sequence[str] = (),
    where: str = "true",
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return one row per pair of intersecting shapes, including containment and boundary contact."""
    return proximity_join(left, right, 0.0, ["distance_m"], within, where, grid).drop(
        "distance_m"
    )


def proximity_join(
    left: DataFrame,
    right: DataFrame,
    metres: float,
    metrics: Sequence[str],
    within: Sequence[str] = (),
    where: str = "true",
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return one row per pair of shapes whose first metric is at most ``metres``, with all requested ``metrics``.

    Both supported metrics are exactly 0 for intersecting shapes:

    * ``distance_m`` is the ground distance between their closest points.
    * ``reach_m`` is the minimum distance at which the left shape's buffer zone intersects the right
      shape. Zones are nested, so one join also covers every smaller distance, and no zone has to
      be built or shuffled. A value above ``metres`` means only that the zone does not intersect.
    """

    def evaluate_tile_pairs(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
        left_paths = PathBatch(batch, "left")
        right_paths = PathBatch(batch, "right")
        winding = _compute_probe_winding(
            left_paths, right_paths, batch["left_is_probed"]
        ) + _compute_probe_winding(right_paths, left_paths, batch["right_is_probed"])
        upper_bounds = compute_distance_upper_bounds(left_paths, right_paths)
        intersects = upper_bounds == 0
        # Prune edge pairs far beyond the upper bound: they cannot give the minimum distance or reach.
        search_radius = np.where(
            intersects, -1, np.minimum(metres, MAX_REACH_FACTOR * upper_bounds)
        )
        min_values = {name: np.full(len(batch), np.inf) for name in metrics}
        for edges in find_nearby_edge_pairs(
            batch, left_paths, right_paths, search_radius
        ):
            intersects[
                edges.pair[edges_intersect(edges.a, edges.b, edges.p, edges.q)]
            ] = True
            disjoint_edges = edges.take(~intersects[edges.pair] & (metres > 0))
            for name, values in min_values.items():
                np.minimum.at(
                    values, disjoint_edges.pair, _MEASURES[name](disjoint_edges)
                )
        match_indices = np.flatnonzero(
            intersects | (winding != 0) | (min_values[metrics[0]] <= metres)
        )
        distances = {
            name: np.where(intersects, 0.0, values)[match_indices]
            for name, values in min_values.items()
        }
        yield match_indices, {"winding": winding[match_indices], **distances}

    passthrough_cols = get_passthrough_columns(left, right)
    pairs = tile_pairs(left, right, metres, within, where, grid, probed=True)
    tile_results = flat_map_batches(
        pairs,
        passthrough_cols,
        evaluate_tile_pairs,
        ", ".join(["winding bigint", *(f"{m} double" for m in metrics)]),
    )
    min_exprs = (
        f"IF(sum(winding) != 0, 0D, min({name})) AS {name}" for name in metrics
    )
    return aggregate(tile_results, passthrough_cols, *min_exprs).filter(
        f"{metrics[0]} <= {double(metres)}"
    )


def edge_join(
    left: DataFrame,
    right: DataFrame,
    within: Sequence[str] = (),
    where: str = "true",
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return one row per intersecting pair of left edge AB and right edge PQ.

    ``left_edge`` and ``right_edge`` are the zero-based edge indices within each outline.
    """

    def find_intersecting_edges(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
        for edges in find_nearby_edge_pairs(
            batch, PathBatch(batch, "left"), PathBatch(batch, "right"), 0.0
        ):
            matches = edges.take(edges_intersect(edges.a, edges.b, edges.p, edges.q))
            columns = {"left_edge": matches.left_edge, "right_edge": matches.right_edge}
            for endpoint, points in zip(
                (A, B, P, Q), (matches.a, matches.b, matches.p, matches.q), strict=True
            ):
                columns |= {endpoint.x: points.real, endpoint.y: points.imag}
            yield matches.pair, columns

    added_schema = ", ".join(
        [
            "left_edge bigint, right_edge bigint",
            *(f"{name} double" for name in (*A, *B, *P, *Q)),
        ]
    )
    pairs = tile_pairs(left, right, 0.0, within, where, grid)
    return flat_map_batches(
        pairs,
        get_passthrough_columns(left, right),
        find_intersecting_edges,
        added_schema,
    )


def vertex_join(
    left: DataFrame,
    right: DataFrame,
    metres: float,
    where: str = "true",
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return one row per left vertex A and right edge within ``metres`` of it.

    ``distance_m`` is the distance from A to the closest point P on that edge, and ``vertex`` is
    the index of the left edge that starts at A.
    """

    def find_nearby_vertices(batch: pa.RecordBatch) -> Iterator[DerivedBlock]:
        for edges in find_nearby_edge_pairs(
            batch, PathBatch(batch, "left"), PathBatch(batch, "right"), metres
        ):
            closest = closest_point(edges.p, edges.q, edges.a)
            columns = {
                "vertex": edges.left_edge,
                "distance_m": ground_distance(edges.a, closest),
            }
            columns |= {
                A.x: edges.a.real,
                A.y: edges.a.imag,
                P.x: closest.real,
                P.y: closest.imag,
            }
            in_range = columns["distance_m"] <= metres
            yield edges.pair[in_range], {
                name: values[in_range] for name, values in columns.items()
            }

    added_schema = ", ".join(
        ["vertex bigint", *(f"{name} double" for name in ("distance_m", *A, *P))]
    )
    pairs = tile_pairs(left, right, metres, (), where, grid)
    return flat_map_batches(
        pairs, get_passthrough_columns(left, right), find_nearby_vertices, added_schema
    )


def point_join(
    points: DataFrame, shapes: DataFrame, where: str = "true", grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return one row per point ``x``, ``y`` and shape containing it, including boundaries and excluding holes."""
    pairs = join_cells(
        assign_point_cells(points, grid), tile_outlines(shapes, grid), grid, where=where
    )
    return filter_points_in_polygon(
        explode_path_edges(pairs, "r."), get_passthrough_columns(points, shapes)
    )


def filter_points_in_polygon(
    edges: DataFrame, keys: Sequence[str], touches: str | None = None
) -> DataFrame:
    """Return the keys whose shape contains the point, given rows of a point ``x``, ``y`` and a path edge PQ.

    ``touches`` optionally overrides the point-on-edge predicate.
    """
    point = Point("x", "y")
    edge_hits = with_computed_once(
        edges,
        crossing=ray_crossing(P, Q, point),
        touches=f"on_outline AND {touches or on_edge(P, Q, point)}",
    ).filter("crossing != 0 OR touches")
    return (
        aggregate(edge_hits, keys, "sum(crossing) != 0 OR bool_or(touches) AS holds")
        .filter("holds")
        .drop("holds")
    )


def prefilter_by_distance(
    shapes: DataFrame, query_shapes: DataFrame, metres: float, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Drop shapes guaranteed to be more than ``metres`` from all ``query_shapes``, before tiling.

    This keeps it cheap to join a small change set to a full dataset. The cells around ``query_shapes``
    are broadcast if there are at most ``MOST_BROADCAST_CELLS``; otherwise a sort-merge join gives the
    same result. Precomputed bounding box columns are used when present, to avoid reading the geometry.
    """
    neighbour_cells_expr = stack(
        "near_x, near_y",
        [(f"cell_x + {dx}", f"cell_y + {dy}") for dx in (-1, 0) for dy in (-1, 0)],
    )
    cells = checkpoint(
        tile_outlines(query_shapes.select("geom"), grid, metres, packed=True)
        .selectExpr(neighbour_cells_expr)
        .distinct()
    )
    join_strategy = "broadcast" if cells.count() <= MOST_BROADCAST_CELLS else "merge"
    nearby_cells = cells.selectExpr("*", "true AS is_near").hint(join_strategy)
    west, south, east, north = map(
        grid.index,
        (
            BBOX_COLUMNS
            if BBOX_COLUMNS[0] in shapes.columns
            else bounding_box("geom").values()
        ),
    )
    indexed_shapes = with_computed_once(
        shapes, near_x=west, near_y=south, far_x=east, far_y=north
    )
    flagged_shapes = indexed_shapes.join(nearby_cells, ["near_x", "near_y"], "left")
    return flagged_shapes.filter(
        "is_near OR far_x > near_x + 1 OR far_y > near_y + 1"
    ).select(*shapes.columns)


def get_passthrough_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return columns_except(left, "geom") + columns_except(right, "geom", *left.columns)


def tile_pairs(
    left: DataFrame,
    right: DataFrame,
    metres: float,
    within: Sequence[str] = (),
    where: str = "true",
    grid: Grid = DEFAULT_GRID,
    probed: bool = False,
) -> DataFrame:
    """Return candidate tile pairs, with flags for the exact tests that each pair needs.

    Two runs are compared if their bounding boxes overlap, and only in their first shared cell.
    Shapes whose edges never intersect can still overlap if one contains the other. With ``probed``,
    the first point of every ring (its probe) is therefore also tested for containment in the other
    shape, in that point's cell.
    """
    in_first_shared_cell = (
        "(l.is_westmost OR r.is_westmost) AND (l.is_southmost OR r.is_southmost)"
    )
    predicates = {
        "runs_are_near": f"l.channel = {_RUNS} AND {in_first_shared_cell}",
        "left_is_probed": (
            _probe_condition("l.", "r.", _LEFT_PROBES) if probed else "false"
        ),
        "right_is_probed": (
            _probe_condition("r.", "l.", _RIGHT_PROBES) if probed else "false"
        ),
    }
    tiles = (
        _explode_to_channels(
            tile_outlines(left, grid, metres, packed=True),
            grid,
            probed,
            _LEFT_PROBES,
            _RIGHT_PROBES,
        ),
        _explode_to_channels(
            tile_outlines(right, grid, packed=True),
            grid,
            probed,
            _RIGHT_PROBES,
            _LEFT_PROBES,
        ),
    )
    # Prevent predicate pushdown into the join condition, which is evaluated for every pair in a cell.
    pairs = with_computed_once(
        join_cells(
            *tiles, grid, [*within, "channel"], where, metres, f"channel != {_RUNS}"
        ),
        **predicates,
    )
    return pairs.filter(" OR ".join(predicates)).selectExpr(
        *(
            f"l.{name}" if name in within else name
            for name in get_passthrough_columns(left, right)
        ),
        *predicates,
        *PATH_COLUMNS,
        "l.next_x",
        "l.next_y",
        "coalesce(l.first_edge, 0L) AS left_first_edge",
        "coalesce(r.first_edge, 0L) AS right_first_edge",
    )


def _explode_to_channels(
    tiles: DataFrame,
    grid: Grid,
    probed: bool,
    own_probe_channel: int,
    other_probe_channel: int,
) -> DataFrame:
    """Replicate each tile to its join channels, with the bounding box that applies to each channel.

    A single-run ring skips the other side's probe channel, because it already joins the tiles
    containing those probes on the run channel.
    """
    channel_conditions = {_RUNS: "first_edge IS NOT NULL"}
    if probed:
        channel_conditions |= {
            own_probe_channel: "probe_x IS NOT NULL",
            other_probe_channel: "NOT is_whole",
        }
    channels = ", ".join(
        f"IF({condition}, {channel}, NULL)"
        for channel, condition in channel_conditions.items()
    )
    probe_target_bounds = {
        "xmin": "xmin",
        "xmax": "xmax",
        "ymin": "greatest(ymin, path_ymin)",
        "ymax": "least(ymax, path_ymax)",
    }
    exploded_tiles = tiles.selectExpr(
        "*", f"explode(array({channels})) AS channel"
    ).filter("channel IS NOT NULL")
    tiles_with_bounds = exploded_tiles.selectExpr(
        f"* EXCEPT ({', '.join(probe_target_bounds)}, path)",
        *(
            f"CASE channel WHEN {_RUNS} THEN run_{name} WHEN {own_probe_channel} THEN probe_{name[0]} "
            f"ELSE {bound} END AS {name}"
            for name, bound in probe_target_bounds.items()
        ),
        f"IF(channel = {own_probe_channel}, substring(path, 1, {_PROBE_BYTES}), path) AS path",
    )
    return tiles_with_bounds.filter(
        f"ymin <= ymax AND cell_y BETWEEN {grid.index('ymin')} AND {grid.index('ymax')}"
    )


def _probe_condition(own: str, other: str, channel: int) -> str:
    in_bbox = (
        f"{own}probe_{axis} >= {other}{axis}min AND {own}probe_{axis} <= {other}{axis}max"
        for axis in "xy"
    )
    in_whole_ring_bbox = (
        f"l.channel = {_RUNS} AND {other}is_whole AND {' AND '.join(in_bbox)}"
    )
    return f"coalesce(l.channel = {channel} OR {in_whole_ring_bbox}, false)"


def _compute_probe_winding(
    own: PathBatch, other: PathBatch, is_probed: pa.Array
) -> np.ndarray:
    pair_indices = np.flatnonzero(numbers(is_probed))
    return other.winding(pair_indices, own.points[own.first[pair_indices] + 1])
