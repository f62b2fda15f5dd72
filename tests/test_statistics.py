"""Test the statistical guarantees of approximate quantiles, stratified samples and models."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from emberline.plans import statistics
from emberline.plans.growth import FEATURES, predict_new_housing
from emberline.plans.typology import exposure_typology, cluster_exposure
from emberline.runtime import create_small_dataframe
from emberline.sources.store import TableSet
from tests.compare import DuckDBTables, index_by_key
from tests.shapes import WORKED_EXAMPLE, write_map_tables

TYPOLOGY_SCHEMA = """id_polygon bigint, prevalent_exposure int, exposed_ha double, exposure1_fuel_ha double,
                      exposure3_fuel_ha double, isoperimetric_quotient double"""


def test_approx_exposure_quantiles(spark, location, tables):
    values = defaultdict(list)
    for row in tables.expected("interface"):
        for measure in statistics.MEASURES:
            if row[measure] is not None:
                values[row["prevalent_exposure"], measure].append(row[measure])
    rows = index_by_key(
        statistics.approx_exposure_quantiles(spark, location),
        "prevalent_exposure",
        "measure",
        "pct",
    )
    assert rows.keys() == {
        (*group, pct) for group in values for pct in (5, 25, 50, 75, 95)
    }
    for (exposure, measure, pct), row in rows.items():
        sorted_values = sorted(values[exposure, measure])
        min_rank = (pct - 1) * len(sorted_values) // 100
        max_rank = math.ceil((pct + 1) * len(sorted_values) / 100)
        assert row["value_count"] == len(sorted_values)
        assert (
            pytest.approx(row["estimate"])
            in sorted_values[max(0, min_rank - 1) : max_rank]
        )


def test_field_check_sample(spark, location, tables):
    area_codes = {
        row["id_polygon"]: row["area_code"] for row in tables.rows("land_polygons")
    }
    strata = {
        r["id_polygon"]: (area_codes[r["id_polygon"]], r["housing_class"])
        for r in tables.expected("housing_classes")
    }
    stratum_sizes = Counter(strata.values())
    sample_dfs = (
        statistics.field_check_sample(spark, location, seed=seed) for seed in (1, 1, 2)
    )
    sample, same_seed_sample, other_seed_sample = (
        index_by_key(df, "id_polygon") for df in sample_dfs
    )
    assert sample == same_seed_sample and sample.keys() != other_seed_sample.keys()
    draws = {(*strata[polygon], row["draw_no"]) for polygon, row in sample.items()}
    assert draws == {
        (*stratum, n + 1)
        for stratum, size in stratum_sizes.items()
        for n in range(min(5, size))
    }
    assert all(
        row["stratum_size"] == stratum_sizes[row["area_code"], row["housing_class"]]
        for row in sample.values()
    )
    assert sum(row["weight"] for row in sample.values()) == pytest.approx(len(strata))


def test_exposure_typology(spark, location, tables, out):
    exposed = tables.expected("interface")
    rows = index_by_key(exposure_typology(spark, location, out=out), "id_polygon")
    column_names = [column.split()[0] for column in TYPOLOGY_SCHEMA.split(",")]
    features = np.array(
        [
            [
                *(math.log1p(max(0, row[n] or 0)) for n in column_names[2:5]),
                row[column_names[5]],
            ]
            for row in exposed
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = np.array([rows[row["id_polygon"]]["cluster"] for row in exposed])
    assert len(rows) == len(exposed) and set(cluster_ids) == set(range(5))

    centroids = np.array([features[cluster_ids == n].mean(axis=0) for n in range(5)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(cluster_ids)), cluster_ids]
    assert [
        rows[row["id_polygon"]]["centre_distance"] for row in exposed
    ] == pytest.approx(assigned_distances, abs=1e-6)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.9 and (
        assigned_distances**2
    ).sum() <= 0.55 * (features**2).sum()
    assert np.array(sorted(TableSet(spark, out).read("centres").collect()))[
        :, 1:
    ] == pytest.approx(centroids, abs=1e-6)

    reordered_df = create_small_dataframe(
        spark,
        ([row[name] for name in column_names] for row in reversed(exposed)),
        TYPOLOGY_SCHEMA,
    )
    rerun_rows = index_by_key(
        cluster_exposure(reordered_df, TableSet(spark, out), 5, 0), "id_polygon"
    )
    assert all(
        rerun_rows[polygon]["cluster"] == row["cluster"]
        for polygon, row in rows.items()
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_cluster_count_is_capped_by_distinct_rows(spark, out, distinct):
    areas_ha = [None, 1e-4, 2e-4, 50.0, 900.0][:distinct]
    rows = [
        (n, 1, area_ha, 1.0, -1.0, 0.5)
        for n, area_ha in enumerate(areas_ha + areas_ha[:1] * 30)
    ]
    clustered_rows = cluster_exposure(
        create_small_dataframe(spark, rows, TYPOLOGY_SCHEMA), TableSet(spark, out), 5, 0
    ).collect()
    assert {row.cluster for row in clustered_rows} == set(range(distinct))
    assert all(row.centre_distance < 1e-9 for row in clustered_rows)


def test_out_of_fold_scores_predict_new_housing(spark, samples, out):
    location = str(samples / "sf0.01")
    tables = DuckDBTables(location)
    rows = index_by_key(predict_new_housing(spark, location, out=out), "id_polygon")
    has_housing_sql = "(SELECT id_polygon, bool_or(trim(atributos, ' ') IN ('21', '22', '23', '24')) IS TRUE FROM {} GROUP BY 1)"
    housing_before, housing_after = (
        dict(row.values() for row in tables.rows(has_housing_sql.format(cover_table)))
        for cover_table in ("land_cover", "land_cover_2011")
    )
    usable_ids = (row["id"] for row in tables.expected("usable_polygons"))
    expected = {
        p: (p % 5, housing_after[p])
        for p in usable_ids
        if housing_before.get(p) is False and p in housing_after
    }
    assert {
        polygon: (row["fold"], row["gained_housing"]) for polygon, row in rows.items()
    } == expected

    scores, labels = (
        np.array([row[name] for row in rows.values()])
        for name in ("score", "gained_housing")
    )
    positive_scores = scores[labels]
    negative_scores = scores[~labels]
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    table_set = TableSet(spark, out)
    assert auc >= 0.65 and table_set.read("quality").first().auc == pytest.approx(
        auc, abs=0.005
    )
    assert {row.term for row in table_set.read("model").collect()} == {
        "intercept",
        *FEATURES,
    }
    rerun_rows = index_by_key(predict_new_housing(spark, location), "id_polygon")
    assert [rerun_rows[polygon]["score"] for polygon in rows] == pytest.approx(
        scores, abs=1e-9
    )


def test_predict_new_housing_without_positive_labels(spark, tmp_path):
    write_map_tables(tmp_path, WORKED_EXAMPLE, suffix="_2011")
    rows = predict_new_housing(
        spark, write_map_tables(tmp_path, WORKED_EXAMPLE)
    ).collect()
    assert sorted(row.id_polygon for row in rows) == [5, 7] and all(
        0 < row.score < 0.5 for row in rows
    )
