"""Tests for greedy maximum coverage against a reference implementation that selects one set at a time."""

import random
from itertools import accumulate

import pytest

from emberline.operators.ranking import greedy_max_coverage
from emberline.plans.reports import treatment_plan
from emberline.runtime import create_small_dataframe

MEMBER_SCHEMA = "choice bigint, item bigint, weight double"


def reference_greedy_selection(members, limit):
    selections = []
    while members and len(selections) < limit:
        weights = {
            choice: [w for c, _, w in members if c == choice]
            for choice in {member[0] for member in members}
        }
        best_choice = min(
            weights, key=lambda choice: (-round(sum(weights[choice]), 6), choice)
        )
        if sum(weights[best_choice]) <= 0:
            break
        selections.append(
            (best_choice, len(weights[best_choice]), sum(weights[best_choice]))
        )
        covered_items = {item for choice, item, _ in members if choice == best_choice}
        members = [member for member in members if member[1] not in covered_items]
    return selections


@pytest.mark.parametrize("items", [30, 400])
def test_greedy_max_coverage_handles_overlaps_ties_and_zero_weights(spark, items):
    rng = random.Random(items)
    members = [
        (choice, item, item % 4 / 2)
        for choice in range(60)
        for item in rng.sample(range(items), 8)
    ]
    assert greedy_max_coverage(
        create_small_dataframe(spark, members, MEMBER_SCHEMA), 20
    ) == reference_greedy_selection(members, 20)


def test_greedy_max_coverage_selects_nothing_when_gain_is_zero(spark):
    assert (
        greedy_max_coverage(
            create_small_dataframe(spark, [(1, 1, 0.0)], MEMBER_SCHEMA), 20
        )
        == []
    )


def test_treatment_plan(spark, location, tables):
    pairs = [row for row in tables.expected("exposure_pairs") if row["band"] == 3]
    selections = reference_greedy_selection(
        [
            (p["fuel_polygon"], p["pop_polygon"], max(0, p["accum_pop_ha"] or 0))
            for p in pairs
        ],
        20,
    )
    rows = sorted(treatment_plan(spark, location).collect())
    assert [row[:3] for row in rows] == [
        (rank, *selection[:2]) for rank, selection in enumerate(selections, 1)
    ]
    assert [row.gained_ha for row in rows] == pytest.approx(
        [selection[2] for selection in selections]
    )
    assert [row.cumulative_ha for row in rows] == pytest.approx(
        list(accumulate(selection[2] for selection in selections))
    )
