"""Tests that every job expressible in SQL matches its reference SQL definition."""

import pytest

from emberline import Config
from emberline.plans import (
    districts,
    editions,
    products,
    reports,
)
from tests.compare import assert_same_rows
from tests.expected import parameters


@pytest.mark.parametrize(
    "job", [products.interface, reports.housing_classes], ids=lambda job: job.__name__
)
def test_job_matches_sql_with_custom_codes_thresholds_and_unsorted_distances(
    spark, location, tables, job
):
    config = Config((300, 312, 312, 320), (23, 25), 30, 60, 0, 180, 55)
    assert_same_rows(
        job(spark, location, config),
        tables.expected(job.__name__, parameters=parameters(config)),
    )
