"""Tests that cross-edition comparisons match results computed separately for each edition."""

import math
from collections import defaultdict

import pytest

from emberline.plans import editions
from tests import brute_force
from tests.brute_force import extract_pieces
from tests.compare import assert_same_rows, index_by_key
from tests.expected import with_later_edition


@pytest.fixture(scope="module")
def both(tables):
    return tables, with_later_edition(tables)


def sum_hectares(rows, column):
    return math.fsum(row[column] or 0 for row in rows)


def test_edition_class_transitions(spark, location, both):
    earlier, later = (
        index_by_key(edition.expected("housing_classes"), "id_polygon")
        for edition in both
    )
    transitions = defaultdict(list)
    default_row = {"housing_class": "none", "housing_ha": None}
    for polygon_id in earlier.keys() | later.keys():
        before = earlier.get(polygon_id, default_row)
        after = later.get(polygon_id, default_row)
        transitions[before["housing_class"], after["housing_class"]].append(
            (before["housing_ha"], after["housing_ha"])
        )
    columns = (
        "class_2005",
        "class_2011",
        "polygon_count",
        "housing_ha_2005",
        "housing_ha_2011",
    )
    expected = [
        dict(
            zip(
                columns,
                (
                    *classes,
                    len(ha_pairs),
                    sum_hectares(ha_pairs, 0),
                    sum_hectares(ha_pairs, 1),
                ),
                strict=True,
            )
        )
        for classes, ha_pairs in transitions.items()
    ]
    assert_same_rows(editions.edition_class_transitions(spark, location), expected)


def test_district_exposure_trend(spark, location, tables, both):
    exposed = [
        index_by_key(edition.expected("band_summary"), "id_polygon") for edition in both
    ]
    district_lookups = [
        dict(row.values() for row in edition.expected("home_districts"))
        for edition in both
    ]
    expected = []
    for district_id in (row["district_id"] for row in tables.rows("districts")):
        earlier, later = (
            [
                r
                for p, r in exposed[n].items()
                if district_lookups[n].get(p) == district_id
            ]
            for n in (0, 1)
        )
        ha_before = sum_hectares(earlier, "exposed_ha")
        ha_after = sum_hectares(later, "exposed_ha")
        expected.append(
            {
                "district_id": district_id,
                "exposed_2005": len(earlier),
                "exposed_2011": len(later),
                "ha_2005": ha_before,
                "ha_2011": ha_after,
                "newly_exposed": sum(
                    row["id_polygon"] not in exposed[0] for row in later
                ),
                "ha_ratio": ha_after / ha_before if ha_before else None,
            }
        )
    assert_same_rows(editions.district_exposure_trend(spark, location), expected)


def test_edition_overlay(spark, location, both):
    earlier, later = (
        {
            row["id"]: brute_force.extract_pieces(row["geom"])
            for row in edition.expected("usable_polygons")
        }
        for edition in both
    )
    areas = {
        (a, b): brute_force.intersection_area(earlier[a], later[b])
        for a, b in brute_force.find_near_pairs(earlier, later)
    }
    rows = index_by_key(
        editions.edition_overlay(spark, location), "polygon_2005", "polygon_2011"
    )
    assert rows.keys() == {pair for pair, area in areas.items() if area >= 10}
    for (a, b), row in rows.items():
        expected = [
            areas[a, b] / denominator
            for denominator in (
                1,
                brute_force.area(earlier[a]),
                brute_force.area(later[b]),
            )
        ]
        assert [
            row["shared_m2"],
            row["fraction_of_2005"],
            row["fraction_of_2011"],
        ] == pytest.approx(expected, rel=1e-3)


def test_approx_distinct_polygons(spark, location, tables):
    exact_counts = tables.sql("""
        SELECT id_coberturas, count(*) AS observation_count,
               count(DISTINCT id_polygon) FILTER (year = 2005) AS polygons_2005,
               count(DISTINCT id_polygon) FILTER (year = 2011) AS polygons_2011,
               count(DISTINCT id_polygon) AS polygons_either
        FROM (SELECT 2005 AS year, * FROM land_cover UNION ALL SELECT 2011, * FROM land_cover_2011)
        WHERE id_coberturas IS NOT NULL GROUP BY ALL""")
    expected = {
        code: pytest.approx(row, rel=0.03)
        for code, row in index_by_key(exact_counts, "id_coberturas").items()
    }
    assert (
        index_by_key(
            editions.approx_distinct_polygons(spark, location), "id_coberturas"
        )
        == expected
    )


def test_estimates_are_invariant_to_duplicates_and_partitioning(spark, tmp_path):
    def compute_estimates(num_copies, num_partitions):
        cover_df = spark.range(
            60_000 * num_copies, numPartitions=num_partitions
        ).selectExpr(
            "id % 60000 AS id_polygon",
            "smallint(id % 3) AS id_coberturas",
            "'' AS atributos",
            "1D AS superf_por",
        )
        for name in ("land_cover", "land_cover_2011"):
            cover_df.selectExpr("*", "1D AS superf_ha").write.parquet(
                str(tmp_path / str(num_copies) / f"{name}.parquet")
            )
        estimates_df = editions.approx_distinct_polygons(
            spark, tmp_path / str(num_copies)
        )
        return sorted(estimates_df.drop("observation_count").collect())

    baseline = compute_estimates(1, 1)
    assert baseline == compute_estimates(3, 7)
    assert all(row[1:] == pytest.approx([20_000] * 3, rel=0.05) for row in baseline)


def test_exposure_change_causes(spark, location, both):
    exposed = [
        index_by_key(edition.expected("interface_polygons"), "id_polygon")
        for edition in both
    ]
    expected = []
    for exposed_idx, other_idx, change_type in ((0, 1, "lost"), (1, 0, "gained")):
        sources = [
            extract_pieces(row["geom"])
            for row in both[other_idx].expected("mapped_totals")
            if row["is_source"]
        ]
        residential = index_by_key(
            both[other_idx].expected("residential_polygons"), "id_polygon"
        )
        for polygon_id in exposed[exposed_idx].keys() - exposed[other_idx].keys():
            row = exposed[exposed_idx][polygon_id]
            nearby_source_count = sum(
                brute_force.buffer_intersects(source, 100, extract_pieces(row["geom"]))
                for source in sources
            )
            cause = [["both", "housing"], ["fuel", "outline"]][
                polygon_id in residential
            ][nearby_source_count > 0]
            expected.append(
                (
                    polygon_id,
                    change_type,
                    row["prevalent_exposure"],
                    row["exposed_ha"],
                    nearby_source_count,
                    cause,
                )
            )
    actual_df = editions.exposure_change_causes(spark, location)
    assert len({row[-1] for row in expected}) > 1
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row, strict=True)) for row in expected]
    )
