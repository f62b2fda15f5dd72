"""Edge-case rows appended to the sample tables. All of them, including the corrupt bytes, are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tests.shapes import box, degree_rectangle, rectangle, ring, shape, wkb

WOOD = (312, None, 80.0, 0.8)
HOMES = (101, "21", 60.0, 0.3)
BOW_TIE = shape([ring((0, 0), (100, 100), (100, 0), (0, 100))])


def _make_revision(
    revision_id: int,
    polygon_id: int,
    day_offset: int,
    days_late: int,
    is_deleted: bool,
    *payload: object,
) -> tuple:
    revised_at = datetime(2006, 1, 1, 23, 30, tzinfo=timezone.utc) + timedelta(
        days=day_offset
    )
    return (
        revision_id,
        polygon_id,
        revised_at,
        revised_at + timedelta(days=days_late),
        is_deleted,
        *payload,
    )


EDGE_CASE_ROWS = {
    "land_polygons": [
        (-1, shape([rectangle(0, 0, 900, 900), rectangle(50, 50, 850, 850)]), ""),
        (-2, box(440, 440, 460, 460), ""),
        (-3, box(55, 400, 80, 430), ""),
        (-4, box(900, 900, 950, 950), "a/b=ñ"),
        (
            -5,
            shape([rectangle(905, 0, 950, 50)], [rectangle(1000, 0, 1050, 50)]),
            "a/b=ñ",
        ),
        (-6, shape([rectangle(0, 0, 10, 10)[:-1]]), None),
        (-7, shape([rectangle(-60, 0, -20, 50)], srid=None), None),
        (-8, {"srid": 4258, "pieces": [None]}, "A0000"),
        (-9, shape([degree_rectangle(0.0, 40.0625, 0.0035, 40.078125)]), None),
        (-10, box(-200, 200, 20, 205), None),
        (-11, None, "A0000"),
    ],
    "land_cover": [
        *[(polygon_id, *WOOD) for polygon_id in (-1, -6, -8, None)],
        *[
            (polygon_id, *HOMES)
            for polygon_id in (-2, -3, -3, -6, -7, -9, -10, -11, -99, None)
        ],
        (-4, None, "22 ", None, None),
        (-5, 320, " 24", 75.0, None),
        (-3, 316, "\t21", -5.0, -0.1),
        (-2, 313, '23, "24"\n', None, 0.0),
    ],
    "land_polygons_2011": [
        *[(-1, wkb(box(0, 0, 900, 900), ">", 4258), "")] * 2,
        (-2, wkb(box(440, 440, 460, 460), multi=False), ""),
        (-3, wkb(box(0, 0, 5, 5)), ""),
        (-3, None, ""),
        (-4, wkb(box(0, 0, 5, 5)) + b"\x00", None),
        (-5, wkb(box(0, 0, 5, 5), srid=4326), None),
        (-6, b"", None),
        (None, wkb(box(0, 0, 5, 5)), None),
    ],
    "land_cover_2011": [
        (-1, *WOOD),
        (-1, *HOMES),
        (-2, *HOMES),
        (-3, *HOMES),
        (-98, None, None, None, None),
    ],
    "districts": [
        (
            -1,
            None,
            None,
            shape([rectangle(-100, -100, 1000, 1000), rectangle(400, 400, 500, 500)]),
        ),
        (-2, "Nowhere", "Elsewhere", None),
        (-3, "Far", "Elsewhere", box(-9000, -9000, -8000, -8000)),
    ],
    "cover_revisions": [
        _make_revision(-1, -1, 20, 0, True, [WOOD], None),
        _make_revision(-2, -1, 10, 300, False, [WOOD, HOMES], None),
        *[_make_revision(-3, -2, 30, 1, False, [WOOD, None, HOMES, HOMES], None)] * 2,
        _make_revision(-4, -2, 30, 0, False, None, None),
        _make_revision(-5, -97, 40, 0, False, [HOMES], None),
    ],
    "outline_revisions": [
        _make_revision(-1, -3, 10, 0, True, None),
        *[_make_revision(-2, -3, 300, 0, False, wkb(box(70, 400, 430, 430)))] * 2,
        _make_revision(-3, -3, 310, 0, False, wkb(BOW_TIE)),
        _make_revision(-4, -4, 20, 0, True, b"junk"),
        _make_revision(-5, -4, 10, 300, False, wkb(box(0, 0, 10, 10))),
        _make_revision(-6, -97, 40, 0, False, wkb(box(465, 440, 480, 460))),
    ],
}
