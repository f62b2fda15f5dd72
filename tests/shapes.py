"""Builders for small synthetic geometries and tables."""

from __future__ import annotations

import math
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emberline.functions.outlines import OUTLINE_TYPE
from emberline.runtime import create_small_dataframe

Ring = list[tuple[float, float]]

PIECES_ARROW_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)
OUTLINE_ARROW_TYPE = pa.struct({"srid": pa.int32(), "pieces": PIECES_ARROW_TYPE})
COVER_SCHEMA = "id_polygon bigint, id_coberturas smallint, atributos string, superf_por double, superf_ha double"


def ring(*points: tuple[float, float]) -> Ring:
    """Build a closed ring from offsets in metres east and north of an origin at 40° N."""
    return [(-0.05 + x / 85394, 40 + y / 111035) for x, y in (*points, points[0])]


def rectangle(west: float, south: float, east: float, north: float) -> Ring:
    return ring((west, south), (east, south), (east, north), (west, north))


def degree_rectangle(west: float, south: float, east: float, north: float) -> Ring:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def shape(*polygons: list[Ring], srid: int | None = 4258) -> dict:
    coordinates = [
        [[{"x": float(x), "y": float(y)} for x, y in points] for points in polygon]
        for polygon in polygons
    ]
    return {"srid": srid, "pieces": coordinates}


def box(west: float, south: float, east: float, north: float) -> dict:
    return shape([rectangle(west, south, east, north)])


def detailed_ring(x: float, y: float, radius: float, num_vertices: int) -> Ring:
    """Build a circular ring with a sinusoidally perturbed radius and ``num_vertices`` vertices."""
    angles = [2 * math.pi * n / num_vertices for n in range(num_vertices)]
    radii = [radius * (1 + 0.05 * math.sin(40 * angle)) for angle in angles]
    return ring(
        *(
            (x + r * math.cos(angle), y + r * math.sin(angle))
            for r, angle in zip(radii, angles, strict=True)
        )
    )


def star(
    rng: random.Random,
    x: int,
    y: int,
    min_radius: int,
    max_radius: int,
    num_vertices: int,
    grid_step: float,
) -> Ring:
    """Build a star-shaped ring on a grid at 40° N, with random winding order and occasional duplicate vertices."""
    points = []
    for n in range(num_vertices):
        angle = 2 * math.pi * n / num_vertices
        radius = rng.uniform(min_radius, max_radius)
        point = (
            (x + round(radius * math.cos(angle))) * grid_step,
            40 + (y + round(radius * math.sin(angle))) * grid_step,
        )
        points += [point] * rng.choice([1, 1, 1, 2])
    return [*points, points[0]][:: rng.choice([1, -1])]


def generate_random_shapes(seed: int, count: int) -> list[dict]:
    """Generate geometries on a coarse grid spanning the prime meridian, so that many touch exactly.

    Some are concave, have holes, have two parts, are tiny, or have more vertices than fit in one run.
    """
    rng = random.Random(seed)
    grid_step = 2.0**-13
    shapes = []
    for n in range(count):
        x, y = 4 * rng.randrange(-20, 20), 4 * rng.randrange(-20, 20)
        if n % 10 == 0:
            polygons = [
                [
                    star(rng, x, y, 45, 60, 80, grid_step),
                    star(rng, x, y, 22, 30, 40, grid_step),
                ]
            ]
        elif n % 10 == 1:
            polygons = [
                [star(rng, x + offset, y, 4, 8, 6, grid_step)] for offset in (-10, 10)
            ]
        elif n % 10 == 2:
            polygons = [[star(rng, 64 * x, 64 * y, 4, 8, 5, grid_step / 64)]]
        elif n % 2:
            polygons = [[star(rng, x, y, 4, 14, 8, grid_step)]]
        else:
            east = x + 4 * rng.randrange(1, 7)
            north = y + 4 * rng.randrange(1, 7)
            polygons = [
                [
                    degree_rectangle(
                        x * grid_step,
                        40 + y * grid_step,
                        east * grid_step,
                        40 + north * grid_step,
                    )
                ]
            ]
        shapes.append(shape(*polygons))
    return shapes


def make_shapes_df(
    spark: SparkSession, id_column: str, shapes: list[dict | None]
) -> DataFrame:
    return create_small_dataframe(
        spark, enumerate(shapes), f"{id_column} bigint, geom {OUTLINE_TYPE}"
    )


def wkb(
    geom: dict, byte_order: str = "<", srid: int | None = None, multi: bool = True
) -> bytes:
    def encode_header(geometry_type: int, count: int, header_srid: int | None) -> bytes:
        fields = (
            [geometry_type, count]
            if header_srid is None
            else [geometry_type + 0x20000000, header_srid, count]
        )
        return struct.pack(f"{byte_order}B{len(fields)}I", byte_order == "<", *fields)

    def encode_polygon(polygon: list, header_srid: int | None) -> bytes:
        rings = (
            struct.pack(
                f"{byte_order}I{2 * len(r)}d",
                len(r),
                *(p[axis] for p in r for axis in "xy"),
            )
            for r in polygon
        )
        return encode_header(3, len(polygon), header_srid) + b"".join(rings)

    if not multi:
        return encode_polygon(geom["pieces"][0], srid)
    return encode_header(6, len(geom["pieces"]), srid) + b"".join(
        encode_polygon(polygon, None) for polygon in geom["pieces"]
    )


def write_map_tables(
    directory: Path, land: dict, area_codes: dict | None = None, suffix: str = ""
) -> str:
    """Write the land cover and polygon tables from ``{id: (geometry or None, observations)}``."""
    id_type = pa.string() if isinstance(next(iter(land)), str) else pa.int64()
    cover_rows = [
        (polygon_id, *row) for polygon_id, (_, rows) in land.items() for row in rows
    ]
    polygon_rows = [
        (polygon_id, geom, (area_codes or {}).get(polygon_id))
        for polygon_id, (geom, _) in land.items()
        if geom
    ]
    numeric_columns = {"superf_por": pa.float64(), "superf_ha": pa.float64()}
    directory.mkdir(exist_ok=True)
    for name, rows, columns in (
        (
            "land_cover",
            cover_rows,
            {
                "id_polygon": id_type,
                "id_coberturas": pa.int16(),
                "atributos": pa.string(),
                **numeric_columns,
            },
        ),
        (
            "land_polygons",
            polygon_rows,
            {
                "id_polygon": id_type,
                "geom": OUTLINE_ARROW_TYPE,
                "area_code": pa.string(),
            },
        ),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, directory / f"{name}{suffix}.parquet")
    return str(directory)


# Eight polygons whose expected results were calculated by hand.
WORKED_EXAMPLE = {
    1: (
        box(0, 0, 100, 100),
        [
            (312, None, 60, 0.6),
            (316, "", 20, 0.2),
            (101, "21", 5, 0.05),
            (101, " 23", 15, 0.15),
        ],
    ),
    2: (box(105, 0, 155, 100), [(101, "21", 100, 0.5)]),
    3: (box(0, 120, 100, 170), [(101, "22", 50, 0.25), (320, None, 50, 0.25)]),
    4: (box(-160, 0, -60, 100), [(101, "24", 40, 0.4), (313, None, 49, 0.49)]),
    5: (box(175, 0, 275, 100), [(316, None, 75, 0.75)]),
    6: (box(-138, -86, -88, -36), [(101, "21", 100, 0.25)]),
    7: (
        box(0, -55, 100, -5),
        [(101, "21,28", 40, 0.2), (101, "021", 40, 0.2), (101, "25", 20, 0.1)],
    ),
    8: (None, [(312, None, 80, 0.8), (101, "21", 20, 0.2)]),
}
