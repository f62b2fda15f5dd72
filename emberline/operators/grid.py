"""A grid-partitioned equi-join that finds overlapping bounding boxes.

Rows are joined on the cells of a longitude and latitude grid (Patel and DeWitt, 1996). A town can
put many small shapes in one cell, so each cell is recursively subdivided into finer *levels*.
A box's *native level* is the finest whose cells are still at least four times its size, and the box
is replicated to the coarser ones. Two boxes are compared only on the native level of the larger, where
a cell fits a bounded number of native boxes. Replicas are never compared with each other, so the
cost scales with the number of true neighbours rather than the square of a cell's row count.

The replicas in a dense cell still share a join key, so skewed cells are split by their measured size.
Adaptive query execution (AQE) does this by shuffle partition size, at no extra cost. If it is disabled,
or ``Grid.census`` is set, rows are counted per cell and each hot cell is salted according to its count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberline.functions.geodesy import MIN_LATITUDE_DEGREE_M
from emberline.functions.sql import aggregate, double, union_all
from emberline.operators.skew import find_hot_keys, with_salts
from emberline.runtime import checkpoint_all

LEVEL_BITS = 3
FINEST_LEVEL = 3
_ADAPTIVE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


@dataclass(frozen=True)
class Grid:
    """A grid of square cells, ``cell_deg`` degrees wide. Cell size affects performance only, never results.

    The default of about 1.5 km suits polygons from a few metres to a few kilometres across.
    Setting ``census`` counts rows per cell and salts cells from ten thousand rows up, well before AQE would split them.
    """

    cell_deg: float = 1 / 64
    census: bool = False

    def __post_init__(self) -> None:
        if not self.cell_deg > 0:
            raise ValueError(f"cell_deg must be positive, but is {self.cell_deg!r}")

    def index(self, coordinate: str) -> str:
        """Return SQL for the index of the grid column or row that contains a coordinate."""
        return f"floor(({coordinate}) / {double(self.cell_deg)})"

    def line(self, index: str) -> str:
        """Return SQL for the coordinate at which a grid column or row begins."""
        return f"(({index}) * {double(self.cell_deg)})"

    def largest_resident(self, level: int) -> float:
        return self.cell_deg / (4 << LEVEL_BITS * level)


DEFAULT_GRID = Grid()


def boxes_overlap(left_prefix: str, right_prefix: str) -> str:
    """Return a SQL predicate for whether two boxes overlap or touch, given the prefix of each box's four columns."""
    return " AND ".join(
        f"{left_prefix}{axis}min <= {right_prefix}{axis}max AND {right_prefix}{axis}min <= {left_prefix}{axis}max"
        for axis in "xy"
    )


def assign_point_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Add the bounding box and cell columns that ``join_cells`` requires to rows with ``x`` and ``y``."""
    return points.selectExpr(
        "*",
        *(f"{axis} AS {axis}{bound}" for axis in "xy" for bound in ("min", "max")),
        *(f"{grid.index(axis)} AS cell_{axis}" for axis in "xy"),
    )


def join_cells(
    left: DataFrame,
    right: DataFrame,
    grid: Grid,
    partition_cols: Sequence[str] = (),
    where: str = "true",
    left_margin_m: float = 0.0,
    force_coarse_expr: str = "false",
) -> DataFrame:
    """Join rows in the same cell whose bounding boxes overlap, emitting each pair once.

    Both sides need ``cell_x``, ``cell_y`` and a box ``xmin``, ``ymin``, ``xmax``, ``ymax`` that
    intersects that cell. The two sides are aliased ``l`` and ``r`` in the result.

    Args:
        partition_cols: Additional equi-join keys.
        where: An additional join condition.
        left_margin_m: The margin by which the left boxes were expanded. Their native level is based on
            their original size, except that levels with cells much smaller than the margin are not used.
        force_coarse_expr: A SQL predicate for rows of either side to pin to the coarsest level, regardless of size.
    """
    margin_deg = left_margin_m / MIN_LATITUDE_DEGREE_M
    max_level = sum(
        margin_deg <= 8 * grid.largest_resident(level)
        for level in range(1, FINEST_LEVEL + 1)
    )

    # The ``lane`` join key encodes the level and which boxes are compared on it.
    # Lane 2n joins left boxes native to level n with all right boxes on that level.
    # Lane 2n + 1 joins left replicas on level n with right boxes native to it.
    def get_left_lanes(native_level: int) -> list[int]:
        return [2 * level + 1 for level in range(native_level)] + [2 * native_level]

    def get_right_lanes(native_level: int) -> list[int]:
        return [2 * level for level in range(native_level + 1)] + (
            [2 * native_level + 1] if native_level < max_level else []
        )

    join_keys = ["cell_x", "cell_y"]
    conditions = [boxes_overlap("l.", "r."), f"({where})"]
    if max_level:
        left = _explode_to_fine_cells(
            left, grid, max_level, get_left_lanes, margin_deg, force_coarse_expr
        )
        right = _explode_to_fine_cells(
            right, grid, max_level, get_right_lanes, 0.0, force_coarse_expr
        )
        join_keys = ["lane", "fine_x", "fine_y"]
        # Deduplicate by emitting a pair only from the south-westernmost fine cell that both boxes cover.
        conditions += [
            f"l.fine_{axis} = greatest(l.first_{axis}, r.first_{axis})" for axis in "xy"
        ]
    join_keys += partition_cols
    if grid.census or any(
        left.sparkSession.conf.get(name).lower() != "true"
        for name in _ADAPTIVE_SETTINGS
    ):
        left, right = _salt_hot_keys(left, right, join_keys)
        join_keys += ["left_salt", "right_salt"]
    join_condition = " AND ".join(
        [f"l.{key} = r.{key}" for key in join_keys] + conditions
    )
    # Force a sort-merge join: both sides grow with the data, and Spark's size estimates ignore the replication into cells.
    return left.alias("l").join(right.hint("merge").alias("r"), expr(join_condition))


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[DataFrame]:
    """Distribute each side's hot-key rows over its own salts, and replicate them across the other side's salts."""
    hashed = checkpoint_all(
        *(
            df.selectExpr("*", f"xxhash64({', '.join(join_keys)}) AS spot")
            for df in (left, right)
        )
    )
    sides = dict(zip(("left", "right"), hashed, strict=True))
    key_occurrences = union_all(
        df.selectExpr("spot", f"true AS on_{side}") for side, df in sides.items()
    )
    key_counts = aggregate(
        key_occurrences,
        ["spot"],
        *(f"count(on_{side}) AS {side}_rows" for side in sides),
    )
    hot_keys = find_hot_keys(key_counts, "spot", left="left_rows", right="right_rows")
    return [with_salts(df, hot_keys, side).drop("spot") for side, df in sides.items()]


def _explode_to_fine_cells(
    df: DataFrame,
    grid: Grid,
    max_level: int,
    get_lanes: Callable[[int], list[int]],
    margin_deg: float,
    force_coarse_expr: str,
) -> DataFrame:
    """Explode each row by lane, then by the fine cells that its bounding box covers within its cell."""

    def lanes_expr(native_level: int) -> str:
        return f"array({', '.join(map(str, get_lanes(native_level)))})"

    padding = double(2 * margin_deg)
    width = (
        f"xmax - xmin - {padding} / cos(radians(ymin))" if margin_deg else "xmax - xmin"
    )
    size = f"greatest({width}, ymax - ymin - {padding})"
    when_clauses = " ".join(
        f"WHEN {size} <= {double(grid.largest_resident(level))} THEN {lanes_expr(level)}"
        for level in range(max_level, 0, -1)
    )
    subdivisions = f"shiftleft(1L, {LEVEL_BITS} * shiftright(lane, 1))"
    row_lanes = f"CASE WHEN {force_coarse_expr} THEN {lanes_expr(0)} {when_clauses} ELSE {lanes_expr(0)} END"
    df = df.selectExpr("*", f"explode({row_lanes}) AS lane")
    for axis in "xy":
        first_cell = f"greatest({grid.index(f'{axis}min * {subdivisions}')}, cell_{axis} * {subdivisions})"
        last_cell = f"least({grid.index(f'{axis}max * {subdivisions}')}, (cell_{axis} + 1) * {subdivisions} - 1)"
        df = df.selectExpr(
            "*",
            f"{first_cell} AS first_{axis}",
            f"explode(sequence({first_cell}, {last_cell})) AS fine_{axis}",
        )
    return df
