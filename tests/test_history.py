"""Test exposure history against point-in-time snapshots recomputed at every revision."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import groupby, pairwise

from emberline import DEFAULT_CONFIG
from emberline.operators.periods import (
    TIME_BUCKET,
    clip_to_periods,
    assign_time_buckets,
)
from emberline.plans.history import as_of, interface_history
from emberline.runtime import create_small_dataframe
from tests import brute_force
from tests.compare import assert_same_rows, to_records
from tests.expected import validate_revisions

START = datetime(2006, 1, 1, tzinfo=UTC)
PERIOD_SCHEMA = "k int, valid_from timestamp, valid_to timestamp"


def expected_class_history(tables, outlines):
    """Yield the class of every exposed polygon for the initial state and each revision timestamp."""
    cover = defaultdict(list)
    revisions_by_time = defaultdict(list)
    for row in tables.rows("land_cover"):
        cover[row["id_polygon"]].append(row)
    shapes = {
        (polygon, None): brute_force.extract_pieces(geom)
        for polygon, geom in outlines.items()
    }
    current_versions = {key[0]: key for key in shapes}
    for row in tables.rows("cover_revisions ORDER BY revision_id"):
        observations = (
            []
            if row["is_deleted"]
            else [obs for obs in row["observations"] or () if obs]
        )
        revisions_by_time[row["revised_at"]].append(
            (cover, row["id_polygon"], observations)
        )
    for row in (row for row in validate_revisions(tables) if row["reason"] is None):
        key = None if row["is_deleted"] else (row["id_polygon"], row["revision_id"])
        shapes |= {key: brute_force.extract_pieces(row["geom"])} if key else {}
        revisions_by_time[row["revised_at"]].append(
            (current_versions, row["id_polygon"], key)
        )
    bounds = {key: brute_force.bounds(pieces) for key, pieces in shapes.items()}

    @cache
    def get_exposure_band(source_key, residential_key):
        if any(
            bounds[a][axis] > bounds[b][axis + 2] + 0.002
            for a, b in ((source_key, residential_key), (residential_key, source_key))
            for axis in (0, 1)
        ):
            return None
        matching_bands = (
            band
            for band, metres in DEFAULT_CONFIG.distances.items()
            if brute_force.buffer_intersects(
                shapes[source_key], metres, shapes[residential_key]
            )
        )
        return next(matching_bands, None)

    for timestamp in (None, *sorted(revisions_by_time)):
        for state, polygon, value in revisions_by_time[timestamp]:
            state[polygon] = value
        active_cover = {
            key: cover[polygon] for polygon, key in current_versions.items() if key
        }
        source_keys = [
            key
            for key, rows in active_cover.items()
            if sum(
                row["superf_por"] or 0
                for row in rows
                if row["id_coberturas"] in (312, 313, 316, 320)
            )
            >= 75
        ]
        attribute_codes = {
            key: {(row["atributos"] or "").strip(" ") for row in rows}
            for key, rows in active_cover.items()
        }
        residential_keys = [
            key
            for key in active_cover
            if attribute_codes[key] & {"21", "22", "23", "24"}
        ]
        bands_by_polygon = {
            key[0]: {get_exposure_band(source_key, key) for source_key in source_keys}
            - {None}
            for key in residential_keys
        }
        yield timestamp, {
            polygon: min(bands) for polygon, bands in bands_by_polygon.items() if bands
        }


def test_interface_history(spark, location, tables, merged, outlines, out):
    snapshots, expected = list(expected_class_history(tables, outlines)), []
    for polygon in {polygon for _, classes in snapshots for polygon in classes}:
        runs = [
            (value, next(run)[0])
            for value, run in groupby(
                snapshots, lambda snapshot, p=polygon: snapshot[1].get(p)
            )
        ]
        periods = [
            (value, valid_from, valid_to)
            for (value, valid_from), (_, valid_to) in pairwise([*runs, (None, None)])
            if value
        ]
        expected += [
            (polygon, period_number, *period)
            for period_number, period in enumerate(periods, 1)
        ]
    history_df = interface_history(spark, location, out=out)
    assert max(row[1] for row in expected) > 1
    assert_same_rows(
        history_df,
        [dict(zip(history_df.columns, row, strict=True)) for row in expected],
    )
    for year, snapshot_tables in ((1900, tables), (2100, merged)):
        actual = (
            as_of(history_df, START.replace(year=year))
            .select("id_polygon", "prevalent_exposure")
            .collect()
        )
        assert dict(actual) == {
            row["id_polygon"]: row["prevalent_exposure"]
            for row in snapshot_tables.expected("interface")
        }


def test_clip_to_periods_returns_each_overlap_once_for_any_duration(spark):
    rng = random.Random(2)
    min_time = datetime.min.replace(tzinfo=UTC)
    max_time = datetime.max.replace(tzinfo=UTC)
    timestamps = sorted(
        {
            START
            + timedelta(microseconds=rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 52)))
            for _ in range(300)
        }
    )
    left, right = (
        [
            (key, *period)
            for key, count in enumerate(counts)
            for period in pairwise([None, *sorted(rng.sample(timestamps, count)), None])
        ]
        for counts in ([150, 0, 9, 0], [150, 9, 0, 0])
    )
    overlaps = (
        (
            left_key,
            max(left_from or min_time, right_from or min_time),
            min(left_to or max_time, right_to or max_time),
        )
        for left_key, left_from, left_to in left
        for right_key, right_from, right_to in right
        if left_key == right_key
    )
    expected = sorted(row for row in overlaps if row[1] < row[2])
    actual = to_records(
        clip_to_periods(
            create_small_dataframe(spark, left, PERIOD_SCHEMA),
            create_small_dataframe(spark, right, PERIOD_SCHEMA),
            "k",
        )
    )
    assert (
        sorted(
            (row["k"], row["valid_from"] or min_time, row["valid_to"] or max_time)
            for row in actual
        )
        == expected
    )


def test_time_buckets_avoid_quadratic_join(spark):
    periods_df = spark.range(20_000).selectExpr(
        "timestamp_seconds(600 * id) AS valid_from",
        "timestamp_seconds(600 * id + 600) AS valid_to",
    )
    assert (
        assign_time_buckets(periods_df, "left")
        .join(assign_time_buckets(periods_df, "right"), TIME_BUCKET)
        .count()
        < 10 * 20_000
    )
