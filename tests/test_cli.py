"""End-to-end CLI tests, from building the products to querying them with SQL."""

import pyarrow.parquet as pq

from emberline.cli import main
from emberline.plans.stored import TABLE_DESCRIPTIONS
from tests.shapes import WORKED_EXAMPLE, write_map_tables


def test_build_edit_query_and_refresh(spark, tmp_path, out):
    location = write_map_tables(tmp_path / "map", WORKED_EXAMPLE)
    results = []

    def run_query():
        result_path = tmp_path / f"answer{len(results)}"
        query = "SELECT (SELECT count(*) FROM intermix_polygons) AS mixed, count(*) AS exposed FROM interface"
        assert main(["sql", out, query, "--save", str(result_path)]) == 0
        results.append(tuple(pq.read_table(result_path).to_pylist()[0].values()))

    assert (
        main(
            [
                "build",
                location,
                out,
                "--editions",
                "2011",
                "2005",
                "--intermix-min-fuel-area",
                "40",
            ]
        )
        == 0
    )
    run_query()
    assert (
        main(
            [
                "configure",
                out,
                "--intermix-min-fuel-area",
                "60",
                "--exposure-distance3",
                "120",
            ]
        )
        == 0
    )
    run_query()
    assert main(["refresh", out]) == 0
    run_query()
    assert results == [(3, 4), (1, 4), (1, 5)]

    assert main(["catalog", out, "published"]) == 0
    tables = [
        table
        for table in spark.catalog.listTables("published")
        if not table.isTemporary
    ]
    assert {table.name: table.description for table in tables} == TABLE_DESCRIPTIONS
    assert spark.table("published.interface_polygons").count() == 5
    for command in (
        ["polygons", out, "1", "2"],
        ["window", out, "exposure1", "-1", "39", "1", "41"],
        ["search", out, "fuel", "category=312,316", "ha=0.5.."],
        ["diff", out, "1"],
        ["tidy", out],
    ):
        assert main([*command, "--save", str(tmp_path / command[0])]) == 0
        assert len(pq.read_table(tmp_path / command[0]))


def test_list_and_run_jobs(spark, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "nearest_fuel" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "fuel_observations",
                write_map_tables(tmp_path, WORKED_EXAMPLE),
                "--fuel-cover-ids",
                "313",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "313" in stdout and "312" not in stdout


def test_errors_exit_nonzero_and_print_to_stderr(spark, tmp_path, out, capsys):
    assert main(["build", str(tmp_path), out, "--exposure-distance1", "-1"]) == 1
    assert main(["sql", out, "SELECT 1"]) == 1
    assert "must not be negative" in capsys.readouterr().err
