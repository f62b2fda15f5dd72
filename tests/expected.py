"""Python reference implementations of steps that SQL cannot express: decoding WKB and applying outline revisions."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import asdict

from emberline.config import Config
from tests import brute_force
from tests.compare import DuckDBTables


def parameters(config: Config) -> str:
    """Build a query that overrides the ``parameters`` SQL definition with the values in ``config``."""
    values = {
        name: list(value) if isinstance(value, tuple) else value
        for name, value in asdict(config).items()
    }
    return "SELECT " + ", ".join(f"{value} AS {name}" for name, value in values.items())


def decode(wkb: bytes) -> dict | None:
    remaining = bytearray(wkb)

    def read_values(fmt: str) -> tuple:
        values = struct.unpack_from(fmt, remaining)
        del remaining[: struct.calcsize(fmt)]
        return values

    def read_header() -> tuple[str, int, int]:
        byte_order = "><"[read_values("B")[0]]
        flags, geom_type = divmod(read_values(f"{byte_order}I")[0], 0x20000000)
        return (
            byte_order,
            geom_type if flags < 2 else 0,
            read_values(f"{byte_order}i")[0] if flags else 4258,
        )

    def read_rings(byte_order: str, geom_type: int) -> list:
        if geom_type != 3:
            raise IndexError(geom_type)
        return [
            [
                dict(zip("xy", read_values(f"{byte_order}dd"), strict=True))
                for _ in range(read_values(f"{byte_order}I")[0])
            ]
            for _ in range(read_values(f"{byte_order}I")[0])
        ]

    try:
        byte_order, geom_type, srid = read_header()
        if geom_type == 6:
            pieces = [
                read_rings(*read_header()[:2])
                for _ in range(read_values(f"{byte_order}I")[0])
            ]
        else:
            pieces = [piece for piece in [read_rings(byte_order, geom_type)] if piece]
    except (struct.error, IndexError):
        return None
    return None if remaining else {"srid": srid, "pieces": pieces}


def get_decode_status(wkb: bytes | None) -> str:
    if wkb is None:
        return "missing"
    geom = decode(wkb)
    if geom is None:
        return "unreadable"
    pieces = brute_force.extract_pieces(geom)
    rings = [ring for piece in pieces for ring in piece]
    error_checks = {
        "missing": not pieces,
        "wrong_srid": geom["srid"] != 4258,
        "bad_coordinate": not all(
            abs(x) <= 180 and abs(y) <= 90 for ring in rings for x, y in ring
        ),
        "bad_ring": not all(pieces)
        or any(len(set(ring)) < 3 or ring[0] != ring[-1] for ring in rings),
    }
    return next((status for status, failed in error_checks.items() if failed), "ok")


def import_outlines(tables: DuckDBTables) -> list[dict]:
    wkbs_by_polygon = defaultdict(list)
    for row in tables.rows("land_polygons_2011 WHERE id_polygon IS NOT NULL"):
        wkbs_by_polygon[row["id_polygon"]].append(row["geom"])
    rows = []
    for polygon_id, wkbs in wkbs_by_polygon.items():
        status = "conflict" if len(set(wkbs)) > 1 else get_decode_status(wkbs[0])
        geom = decode(wkbs[0]) if status == "ok" else None
        rows.append(
            {
                "id_polygon": polygon_id,
                "delivered_rows": len(wkbs),
                "status": status,
                "geom": geom,
            }
        )
    return rows


def with_later_edition(tables: DuckDBTables) -> DuckDBTables:
    """Return the tables with the base edition replaced by the 2011 edition."""
    return tables.replacing(
        land_cover=tables.rows("land_cover_2011"), land_polygons=import_outlines(tables)
    )


def validate_revisions(tables: DuckDBTables) -> list[dict]:
    """Return deduplicated, decoded outline revisions, oldest first, with a rejection ``reason`` (None if valid)."""
    validated = []
    for row in tables.rows(
        "(SELECT DISTINCT * FROM outline_revisions) ORDER BY revised_at, revision_id"
    ):
        reason = None if row["is_deleted"] else get_decode_status(row["geom"])
        geom = None
        if reason == "ok":
            geom = decode(row["geom"])
            reason = (
                "self_crossing"
                if brute_force.count_self_crossings(brute_force.extract_pieces(geom))
                else None
            )
        validated.append(row | {"geom": geom, "reason": reason})
    return validated


def merge_polygon_revisions(tables: DuckDBTables) -> list[dict]:
    original = {
        row["id_polygon"]: row | {"revision_id": None}
        for row in tables.rows("land_polygons")
    }
    merged = dict(original)
    for row in validate_revisions(tables):
        polygon_id = row["id_polygon"]
        if row["is_deleted"]:
            merged.pop(polygon_id, None)
        elif row["reason"] is None:
            area_code = original.get(polygon_id, {}).get("area_code")
            merged[polygon_id] = dict(
                id_polygon=polygon_id,
                geom=row["geom"],
                area_code=area_code,
                revision_id=row["revision_id"],
            )
    return list(merged.values())
