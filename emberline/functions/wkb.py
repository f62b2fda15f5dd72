"""Encode and decode polygon geometries as well-known binary (WKB)."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from emberline.functions.batches import (
    arrow_udf_column,
    build_list_array,
    numbers,
    expand_ranges,
    flatten_lists,
)
from emberline.functions.outlines import OUTLINE_TYPE, SRID

# WKB geometry type codes, and the extended WKB (EWKB) flag indicating that an SRID is present.
POLYGON, MULTIPOLYGON, HAS_SRID = 3, 6, 0x20000000
_BYTE_ORDERS = {b"\x00": ">", b"\x01": "<"}
_POINT_BYTES = 16


def from_wkb(binary: str) -> Column:
    """Decode exactly one 2D Polygon or MultiPolygon from WKB or EWKB. Any other input yields null."""
    return arrow_udf_column(_decode_batch, OUTLINE_TYPE, binary)


def to_wkb(geom: str) -> Column:
    """Encode a usable geometry as a little-endian MultiPolygon without an SRID."""
    return arrow_udf_column(_encode_batch, "binary", f"{geom}.pieces")


def _read_bytes(stream: BytesIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("cut off")
    return data


def _read_int(stream: BytesIO, fmt: str) -> int:
    return struct.unpack(fmt, _read_bytes(stream, 4))[0]


def _read_geometry(
    stream: BytesIO, may_nest: bool = True
) -> tuple[int, list[list[np.ndarray]]]:
    byte_order = _BYTE_ORDERS.get(stream.read(1))
    if byte_order is None:
        raise ValueError("unknown byte order")
    type_code = _read_int(stream, f"{byte_order}I")
    srid = _read_int(stream, f"{byte_order}i") if type_code & HAS_SRID else SRID
    members = range(_read_int(stream, f"{byte_order}I"))
    if type_code & ~HAS_SRID == POLYGON:
        rings = [
            _read_bytes(stream, _POINT_BYTES * _read_int(stream, f"{byte_order}I"))
            for _ in members
        ]
        polygon = [np.frombuffer(ring, f"{byte_order}f8") for ring in rings]
        return srid, [polygon] if polygon or not may_nest else []
    if type_code & ~HAS_SRID == MULTIPOLYGON and may_nest:
        return srid, [_read_geometry(stream, may_nest=False)[1][0] for _ in members]
    raise ValueError("no polygon")


def _decode_blob(blob: bytes | None) -> tuple[int | None, list[list[np.ndarray]]]:
    stream = BytesIO(blob)
    try:
        decoded = _read_geometry(stream)
    except ValueError:
        return None, []
    return (None, []) if stream.read(1) else decoded


def _decode_batch(blobs: pa.Array) -> pa.Array:
    """Decode WKB using a vectorised fast path for the common single-ring case, and the rest row by row."""
    blobs = blobs.fill_null(b"").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    data = np.pad(np.frombuffer(data_buffer or b"", np.uint8), (0, 32))
    start = offsets[:-1]
    end = offsets[1:]
    geom_type, srid, member_counts, header_end = _parse_headers(data, start)
    polygon_start = np.where(
        (geom_type == MULTIPOLYGON) & (member_counts == 1), header_end, start
    )
    geom_type, _, ring_counts, header_end = _parse_headers(data, polygon_start)
    point_counts = _read_ints_at(data, header_end, polygon_start)
    is_single_ring = (
        (geom_type == POLYGON)
        & (ring_counts == 1)
        & (header_end + 4 + _POINT_BYTES * point_counts == end)
    )

    fast_rows = np.flatnonzero(is_single_ring)
    fallback_rows = np.flatnonzero(~is_single_ring)
    blob_idx, coord_idx = expand_ranges(0, 2 * point_counts[fast_rows])
    raw_coords = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        header_end[fast_rows][blob_idx] + 4 + 8 * coord_idx
    ]
    coordinates = np.where(
        data[polygon_start[fast_rows][blob_idx]] == 1, raw_coords, raw_coords.byteswap()
    ).view(np.float64)
    ones = np.ones_like(fast_rows)
    fast_decoded = _build_outline_array(
        pa.array(srid[fast_rows].astype(np.int32)),
        coordinates,
        point_counts[fast_rows],
        ones,
        ones,
    )
    return pa.concat_arrays(
        [fast_decoded, _decode_row_by_row(blobs.take(fallback_rows))]
    ).take(np.argsort(np.append(fast_rows, fallback_rows)))


def _parse_headers(
    data: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the geometry type, SRID, member count and end offset of each header. An unknown byte order yields type 0."""
    type_code = _read_ints_at(data, start + 1, start) * (data[start] <= 1)
    has_srid = type_code & HAS_SRID > 0
    count_offset = start + 5 + 4 * has_srid
    srid = np.where(has_srid, _read_ints_at(data, start + 5, start), SRID)
    return (
        type_code & ~HAS_SRID,
        srid,
        _read_ints_at(data, count_offset, start),
        count_offset + 4,
    )


def _read_ints_at(
    data: np.ndarray, offsets: np.ndarray, byte_order_offsets: np.ndarray
) -> np.ndarray:
    little_endian = np.ndarray(len(data) - 3, "<u4", data, strides=1)[offsets]
    return np.where(
        data[byte_order_offsets] == 1, little_endian, little_endian.byteswap()
    ).astype(np.int64)


def _decode_row_by_row(blobs: pa.Array) -> pa.Array:
    decoded = [_decode_blob(blob) for blob in blobs.to_pylist()]
    polygons = [polygon for _, geom in decoded for polygon in geom]
    rings = [ring for polygon in polygons for ring in polygon]
    counts = (
        [len(ring) // 2 for ring in rings],
        [len(polygon) for polygon in polygons],
        [len(geom) for _, geom in decoded],
    )
    srids = pa.array([srid for srid, _ in decoded], pa.int32())
    return _build_outline_array(srids, np.concatenate([np.empty(0), *rings]), *counts)


def _build_outline_array(
    srids: pa.Array, coordinates: np.ndarray, *counts: Sequence[int]
) -> pa.Array:
    """Build a geometry array. ``counts`` holds the points per ring, rings per polygon and polygons per geometry."""
    nested = pa.StructArray.from_arrays(
        [coordinates[0::2], coordinates[1::2]], ["x", "y"]
    )
    for level_counts in counts:
        nested = build_list_array(nested, np.array(level_counts, np.int64))
    return pa.StructArray.from_arrays(
        [srids, nested], ["srid", "pieces"], mask=srids.is_null()
    )


def _encode_batch(shapes: pa.Array) -> pa.Array:
    polygons, polygon_counts = flatten_lists(shapes)
    rings, ring_counts = flatten_lists(polygons)
    points, point_counts = flatten_lists(rings)
    coordinates = BytesIO(
        np.column_stack([numbers(points.field(axis)) for axis in "xy"])
        .astype("<f8")
        .tobytes()
    )
    ring_count_iter = iter(ring_counts.tolist())
    point_count_iter = iter(point_counts.tolist())

    def encode_ring() -> bytes:
        count = next(point_count_iter)
        return struct.pack("<I", count) + coordinates.read(_POINT_BYTES * count)

    def encode_polygon() -> bytes:
        count = next(ring_count_iter)
        return struct.pack("<BII", 1, POLYGON, count) + b"".join(
            encode_ring() for _ in range(count)
        )

    def encode_multipolygon(count: int) -> bytes:
        return struct.pack("<BII", 1, MULTIPOLYGON, count) + b"".join(
            encode_polygon() for _ in range(count)
        )

    return pa.array(
        [encode_multipolygon(count) for count in polygon_counts.tolist()], pa.binary()
    )
