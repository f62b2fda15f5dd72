"""Brute-force reference geometry that shares no code and, where possible, no algorithms with the library."""

from __future__ import annotations

import math
from itertools import combinations, pairwise

import numpy as np

from tests.shapes import Ring, degree_rectangle

RADIUS, E2 = 6378137.0, 0.00669438002290

Point = tuple[float, float]
Pieces = list[list[Ring]]


def extract_pieces(geom: dict) -> Pieces:
    return [
        [[(p["x"], p["y"]) for p in ring] for ring in piece] for piece in geom["pieces"]
    ]


def edges(pieces: Pieces) -> np.ndarray:
    """Return the non-degenerate edges as rows of ``x1, y1, x2, y2``."""
    return np.array(
        [
            (*a, *b)
            for piece in pieces
            for ring in piece
            for a, b in pairwise(ring)
            if a != b
        ],
        float,
    )


def bounds(pieces: Pieces) -> tuple[float, float, float, float]:
    xs, ys = zip(*(point for piece in pieces for point in piece[0]), strict=True)
    return min(xs), min(ys), max(xs), max(ys)


def boxes_near(left: Pieces, right: Pieces, tolerance_deg: float = 0.0) -> bool:
    a, b = bounds(left), bounds(right)
    return max(a[0] - b[2], b[0] - a[2], a[1] - b[3], b[1] - a[3]) <= tolerance_deg


def find_near_pairs(left: dict, right: dict, tolerance_deg: float = 0.0) -> list[tuple]:
    """Return the key pairs of the geometries whose bounding boxes are within ``tolerance_deg`` of each other."""
    a, b = (
        np.array([bounds(pieces) for pieces in side.values()]) for side in (left, right)
    )
    gaps = np.maximum(a[:, None, :2] - b[:, 2:], b[:, :2] - a[:, None, 2:]).max(axis=2)
    left_keys, right_keys = list(left), list(right)
    return [
        (left_keys[i], right_keys[j]) for i, j in np.argwhere(gaps <= tolerance_deg)
    ]


def metres_per_degree(lat: float) -> tuple[float, float]:
    w = math.sqrt(1 - E2 * math.sin(math.radians(lat)) ** 2)
    return math.radians(RADIUS * math.cos(math.radians(lat)) / w), math.radians(
        RADIUS * (1 - E2) / w**3
    )


def covers(pieces: Pieces, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a point-in-polygon mask using the even-odd rule, counting boundary points as inside."""
    covered = np.zeros(len(x), bool)
    for piece in pieces:
        west, south, east, north = bounds([piece])
        candidates = np.flatnonzero(
            (x >= west) & (x <= east) & (y >= south) & (y <= north) & ~covered
        )
        if not len(candidates):
            continue
        (x1, y1, x2, y2), px, py = (
            edges([piece]).T,
            x[candidates, None],
            y[candidates, None],
        )
        side = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on_edge = (
            (side == 0) & ((px - x1) * (px - x2) <= 0) & ((py - y1) * (py - y2) <= 0)
        )
        crosses_ray = ((x1 > px) != (x2 > px)) & ((side < 0) == (x2 > x1))
        covered[candidates] = on_edge.any(axis=1) | (crosses_ray.sum(axis=1) % 2 == 1)
    return covered


def _count_crossings(left_edges: np.ndarray, right_edges: np.ndarray) -> int:
    def straddles(lines: np.ndarray, segments: np.ndarray) -> np.ndarray:
        x1, y1, x2, y2 = lines.T[:, :, None]
        start_side, end_side = (
            np.sign(
                (x2 - x1) * (segments[:, n + 1] - y1)
                - (y2 - y1) * (segments[:, n] - x1)
            )
            for n in (0, 2)
        )
        return start_side * end_side < 0

    return int(
        (
            straddles(left_edges, right_edges) & straddles(right_edges, left_edges).T
        ).sum()
    )


def count_self_crossings(pieces: Pieces) -> int:
    return _count_crossings(edges(pieces), edges(pieces)) // 2


def intersects(left: Pieces, right: Pieces) -> bool:
    if not boxes_near(left, right):
        return False
    a, b = edges(left), edges(right)
    return bool(
        _count_crossings(a, b)
        or covers(right, a[:, 0], a[:, 1]).any()
        or covers(left, b[:, 0], b[:, 1]).any()
    )


def signed_planar_area(ring: Ring) -> float:
    """Return the signed planar area, which is positive for an anticlockwise ring."""
    return (
        sum(
            (a[0] - b[0]) * (a[1] - ring[0][1] + (b[1] - ring[0][1]))
            for a, b in pairwise(ring)
        )
        / 2
    )


def _orient_rings(pieces: Pieces) -> list[Ring]:
    return [
        r if (signed_planar_area(r) >= 0) == (n == 0) else r[::-1]
        for piece in pieces
        for n, r in enumerate(piece)
    ]


def area(pieces: Pieces) -> float:
    """Return the area in square metres, using the cylindrical equal-area projection."""

    def project_latitude(lat: float) -> float:
        sin = math.sin(math.radians(lat))
        e = math.sqrt(E2)
        return (
            RADIUS * (1 - E2) / 2 * (sin / (1 - E2 * sin**2) + math.atanh(e * sin) / e)
        )

    return sum(
        signed_planar_area(
            [(math.radians(x) * RADIUS, project_latitude(y)) for x, y in ring]
        )
        for ring in _orient_rings(pieces)
    )


def zone(pieces: Pieces, buffer_m: float) -> Pieces:
    """Return the buffer as overlapping parts: the polygon, a strip per edge and a triangle per corner arc segment."""

    def normal_angle(a: Point, b: Point, at: Point) -> float:
        x_scale, y_scale = metres_per_degree(at[1])
        return (
            math.atan2((b[1] - a[1]) * y_scale, (b[0] - a[0]) * x_scale) - math.pi / 2
        )

    def offset_point(point: Point, angle: float) -> Point:
        x_scale, y_scale = metres_per_degree(point[1])
        return (
            point[0] + buffer_m * math.cos(angle) / x_scale,
            point[1] + buffer_m * math.sin(angle) / y_scale,
        )

    parts = list(pieces)
    for ring in _orient_rings(pieces) if buffer_m else []:
        vertices = [a for a, b in pairwise(ring) if a != b]
        for a, b, c in zip(
            vertices,
            vertices[1:] + vertices[:1],
            vertices[2:] + vertices[:2],
            strict=True,
        ):
            parts.append(
                [
                    [
                        a,
                        offset_point(a, normal_angle(a, b, a)),
                        offset_point(b, normal_angle(a, b, b)),
                        b,
                        a,
                    ]
                ]
            )
            turn_angle = (normal_angle(b, c, b) - normal_angle(a, b, b)) % (2 * math.pi)
            if 1e-9 < turn_angle < math.pi + 1e-9:
                angles = np.linspace(
                    0, turn_angle, max(1, round(math.degrees(turn_angle) / 45)) + 1
                ) + normal_angle(a, b, b)
                parts += [
                    [[b, offset_point(b, start), offset_point(b, end), b]]
                    for start, end in pairwise(angles)
                ]
    return parts


def buffer_intersects(source: Pieces, buffer_m: float, target: Pieces) -> bool:
    return boxes_near(source, target, buffer_m / 50_000) and intersects(
        zone(source, buffer_m), target
    )


def distance(left: Pieces, right: Pieces) -> float:
    """Return the minimum distance in metres. Only valid for geometries up to a few hundred kilometres apart."""
    if intersects(left, right):
        return 0.0
    min_distance = math.inf
    for points, segments in ((edges(left), edges(right)), (edges(right), edges(left))):
        lat = np.radians((points[:, 1, None] + segments[:, 1]) / 2)
        w = np.sqrt(1 - E2 * np.sin(lat) ** 2)
        scale = np.radians(RADIUS) * np.stack(
            [np.cos(lat) / w, (1 - E2) / w**3], axis=-1
        )
        start = (segments[:, :2] - points[:, None, :2]) * scale
        direction = (segments[:, 2:] - segments[:, :2]) * scale
        t = np.clip(
            -(start * direction).sum(axis=-1) / (direction * direction).sum(axis=-1),
            0,
            1,
        )
        min_distance = min(
            min_distance,
            float(np.linalg.norm(start + t[..., None] * direction, axis=-1).min()),
        )
    return min_distance


def intersection_area(left: Pieces, right: Pieces) -> float:
    """Return the overlap in square metres by clipping one geometry's rings to a signed triangle fan of the other."""
    if not boxes_near(left, right):
        return 0.0

    def clip_to_half_plane(ring: Ring, a: Point, b: Point) -> Ring:
        sides = [
            (b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0]) for x, y in ring
        ]
        vertices = []
        for (p, q), (p_side, q_side) in zip(
            pairwise(ring), pairwise(sides), strict=True
        ):
            if p_side >= 0:
                vertices.append(p)
            if p_side * q_side < 0:
                t = p_side / (p_side - q_side)
                vertices.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        return vertices + vertices[:1]

    right, left = sorted([left, right], key=lambda pieces: len(edges(pieces)))
    square_degrees, rings = 0.0, _orient_rings(left)
    for clip_edge in pairwise(degree_rectangle(*bounds(right))):
        rings = [
            clipped_ring
            for ring in rings
            if (clipped_ring := clip_to_half_plane(ring, *clip_edge))
        ]
    for fan in _orient_rings(right):
        for a, b in pairwise(fan):
            sign = int(np.sign(signed_planar_area([fan[0], a, b, fan[0]])))
            for ring in rings if sign else []:
                for clip_edge in pairwise([fan[0], a, b, fan[0]][::sign]):
                    ring = ring and clip_to_half_plane(ring, *clip_edge)
                square_degrees += sign * signed_planar_area(ring)
    south = max(bounds(left)[1], bounds(right)[1])
    north = min(bounds(left)[3], bounds(right)[3])
    return square_degrees * math.prod(metres_per_degree((south + north) / 2))


def sample_lattice_points(
    pieces: Pieces, num_points: int, margin_deg: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Sample points evenly over a geometry's bounding box using a golden-ratio lattice."""
    west, south, east, north = np.array(bounds(pieces)) + margin_deg * np.array(
        [-1, -1, 1, 1]
    )
    n = np.arange(num_points) + 0.5
    return west + (east - west) * n / num_points, south + (north - south) * (
        n * (math.sqrt(5) - 1) / 2 % 1
    )


def estimate_coverage_fractions(
    targets: dict, zones: list[Pieces], num_samples: int = 10_000
) -> dict:
    """Estimate the fraction of each target covered by any zone, using evenly spaced sample points."""
    parts = dict(enumerate([piece] for pieces in zones for piece in pieces))
    nearby_parts = {key: [] for key in targets}
    for key, part_id in find_near_pairs(targets, parts):
        nearby_parts[key] += parts[part_id]
    fractions = {}
    for key, target in targets.items():
        x, y = sample_lattice_points(target, num_samples)
        inside = covers(target, x, y)
        fractions[key] = float(covers(nearby_parts[key], x[inside], y[inside]).mean())
    return fractions


def estimate_frontage(target: Pieces, others: Pieces, num_samples: int = 1024) -> float:
    """Estimate the boundary length in metres covered by ``others``, sampling each edge at binary fractions."""
    x1, y1, x2, y2 = edges(target).T[:, :, None]
    t = (np.arange(num_samples) + 0.5) / num_samples
    covered = covers(
        others, (x1 + t * (x2 - x1)).ravel(), (y1 + t * (y2 - y1)).ravel()
    ).reshape(-1, num_samples)
    x_scale, y_scale = metres_per_degree(float(y1.mean()))
    return float(
        np.hypot((x2 - x1) * x_scale, (y2 - y1) * y_scale).ravel()
        @ covered.mean(axis=1)
    )


def assert_valid(pieces: Pieces) -> None:
    """Assert that rings are closed and do not cross, holes lie within their shells, and pieces do not overlap."""
    assert pieces and count_self_crossings(pieces) == 0
    for shell, *holes in pieces:
        for ring in (shell, *holes):
            assert ring[0] == ring[-1] and len(set(ring)) >= 3
            assert covers([[shell]], *np.array(ring, float).T).all()
    for left, right in combinations(pieces, 2):
        if boxes_near([left], [right]):
            x, y = sample_lattice_points(
                [min(left, right, key=lambda piece: abs(signed_planar_area(piece[0])))],
                200,
            )
            assert not (covers([left], x, y) & covers([right], x, y)).any()
