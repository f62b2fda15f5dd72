"""Map the wildland-urban interface: build, update and query the products, or run a single job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from emberline import plans, streaming
from emberline.config import (
    CODE_LISTS,
    DEFAULT_CONFIG,
    PARAMETERS,
    Config,
    InvalidConfigError,
)
from emberline.operators.keys import DuplicateKeyError
from emberline.plans.build import build_areas, build_products, refresh_products
from emberline.plans.lifecycle import describe_build
from emberline.plans.reading import LAYERS, Window, read_polygons, read_window
from emberline.plans.refresh import apply_revisions
from emberline.plans.search import Range, find_rows
from emberline.plans.stored import STORED_PRODUCTS, Build, register_views
from emberline.plans.upkeep import STATISTICS, superseded_folders, tidy_build
from emberline.plans.versions import compare_versions, restore_version
from emberline.runtime import session_builder
from emberline.sources.partitions import CELL_DEG
from emberline.sources.store import NotPublishedError
from emberline.sources.tables import BASE_EDITION, Inputs, NoEditionError, SchemaError

_USER_ERRORS = (
    DuplicateKeyError,
    InvalidConfigError,
    NoEditionError,
    NotPublishedError,
    SchemaError,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions whose only required parameters are ``spark`` and ``location``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                required = [
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                if required == ["spark", "location"] and not name.startswith("_"):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, job in jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        result_df = options.action(session_builder().getOrCreate(), options)
    except _USER_ERRORS as error:
        print(f"emberline: {error}", file=sys.stderr)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows)
    return 0


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build and publish all products, or resume an interrupted build."""
    config = _apply_config_overrides(DEFAULT_CONFIG, options)
    edition = Inputs(spark, options.location).choose_edition(options.editions)
    build_kwargs = {"force": options.force, "cell_deg": options.cell_deg}
    return describe_build(
        build_products(
            spark, options.location, options.out, config, edition, **build_kwargs
        )
    )


def _build_areas(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the products for each area independently."""
    config = _apply_config_overrides(
        Build(spark, options.out).config if options.only else DEFAULT_CONFIG, options
    )
    edition = Inputs(spark, options.location).choose_edition(options.editions)
    return describe_build(
        build_areas(spark, options.location, options.out, config, edition, options.only)
    )


def _configure(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show or edit the parameters stored with a build."""
    build = Build(spark, options.out)
    stored_config = build.config
    if (
        updated_config := _apply_config_overrides(stored_config, options)
    ) != stored_config:
        build.edit_config(updated_config)
    else:
        build.switch_names()
    return build.read("config")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild all products with the stored parameters, keeping applied revisions."""
    return describe_build(refresh_products(spark, options.out))


def _revise(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the change logs to a build, updating only the affected rows."""
    inputs = Inputs(spark, options.location)
    return describe_build(
        apply_revisions(
            options.out, inputs.cover_revisions(), inputs.outline_revisions()
        )
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the products of a build."""
    register_views(Build(spark, options.out).relations())
    return spark.sql(options.query)


def _catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Register the products in the catalog, with descriptions, under persistent names that track the build."""
    build = Build(spark, options.out)
    build.name_in_catalog(options.namespace)
    return describe_build(build)


def _window(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read one layer of a build, filtered to a bounding box."""
    return read_window(
        spark,
        options.out,
        options.layer,
        Window(*(getattr(options, bound) for bound in Window._fields)),
    )


def _polygons(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Look up all data in a build for the given polygon ids."""
    has_string_ids = ("id_polygon", "string") in Build(spark, options.out).read(
        "fuel"
    ).dtypes
    return read_polygons(
        spark,
        options.out,
        options.ids if has_string_ids else list(map(int, options.ids)),
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Filter a stored product by the values of its numeric columns."""
    return find_rows(spark, options.out, options.product, dict(options.conditions))


def _condition(written: str) -> tuple[str, Range | list[float]]:
    def parse_number(text: str) -> float:
        return int(text) if text.removeprefix("-").isdigit() else float(text)

    column, value_spec = written.split("=")
    if ".." not in value_spec:
        return column, [parse_number(value) for value in value_spec.split(",")]
    low, high = (
        parse_number(bound) if bound else None for bound in value_spec.split("..")
    )
    return column, Range(at_least=low, at_most=high)


def _diff(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the product rows that differ between two versions of a build, by default the last two."""
    new_version = options.new or Build(spark, options.out).version
    return compare_versions(
        spark, options.out, options.old or new_version - 1, new_version
    )


def _restore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Republish an earlier version of a build."""
    return describe_build(restore_version(spark, options.out, options.version))


def _tidy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute column statistics for a build and list the folders referenced only by older versions."""
    build = tidy_build(spark, options.out)
    for folder in superseded_folders(build):
        print(f"unused: {folder}")
    return build.read(STATISTICS)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job on the input tables."""
    job = jobs()[options.job]
    config = _apply_config_overrides(DEFAULT_CONFIG, options)
    job_kwargs = {
        "out": options.out,
        "config": None if config == DEFAULT_CONFIG else config,
    }
    job_kwargs = {
        name: value for name, value in job_kwargs.items() if value is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise InvalidConfigError(
            f"{options.job} takes no {' and no '.join(sorted(unsupported))}"
        )
    return job(spark, options.location, **job_kwargs)


def _apply_config_overrides(config: Config, options: argparse.Namespace) -> Config:
    return replace(
        config,
        **{
            name: value
            for name in PARAMETERS
            if (value := getattr(options, name)) is not None
        },
    )


def _build_parser() -> argparse.ArgumentParser:
    location_args, out_args, edition_args, config_args, result_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    location_args.add_argument(
        "location", help="folder of the input tables, or catalog:<namespace>"
    )
    out_args.add_argument("out", help="folder of the build")
    edition_args.add_argument(
        "--editions",
        type=int,
        nargs="+",
        default=[BASE_EDITION],
        help="years, in search order",
    )
    for name in PARAMETERS:
        arg_kwargs = (
            {"type": int, "nargs": "*", "metavar": "CODE"}
            if name in CODE_LISTS
            else {"type": float, "metavar": "N"}
        )
        default = getattr(DEFAULT_CONFIG, name)
        config_args.add_argument(
            f"--{name.replace('_', '-')}", help=f"standard: {default}", **arg_kwargs
        )
    result_args.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    result_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="emberline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[*parents, result_args],
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        return subparser

    build_parser = add_command(
        "build", _build, location_args, out_args, edition_args, config_args
    )
    build_parser.add_argument(
        "--force",
        action="store_true",
        help="start afresh even if this build is finished or under way",
    )
    build_parser.add_argument(
        "--cell-deg",
        type=float,
        default=CELL_DEG,
        help="width of the partitions by place, in degrees",
    )
    add_command(
        "build-areas", _build_areas, location_args, out_args, edition_args, config_args
    ).add_argument("--only", nargs="+", metavar="AREA", help="rebuild just these areas")
    add_command("configure", _configure, out_args, config_args)
    add_command("refresh", _refresh, out_args)
    add_command("revise", _revise, location_args, out_args)
    add_command("sql", _sql, out_args).add_argument("query")
    add_command("catalog", _catalog, out_args).add_argument("namespace")
    add_command("polygons", _polygons, out_args).add_argument(
        "ids", nargs="+", metavar="id"
    )
    add_command("tidy", _tidy, out_args)
    add_command("restore", _restore, out_args).add_argument("version", type=int)
    diff_parser = add_command("diff", _diff, out_args)
    for version in ("old", "new"):
        diff_parser.add_argument(
            version, type=int, nargs="?", help="a version, counted from 1"
        )
    search_parser = add_command("search", _search, out_args)
    search_parser.add_argument("product", choices=STORED_PRODUCTS)
    search_parser.add_argument(
        "conditions",
        type=_condition,
        nargs="+",
        help="column=1,2 or column=low..high, ends optional",
    )
    window_parser = add_command("window", _window, out_args)
    window_parser.add_argument("layer", choices=LAYERS)
    for bound in Window._fields:
        window_parser.add_argument(bound, type=float)
    run_parser = add_command("run", _run, config_args)
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument(
        "location", help="folder of the input tables, or catalog:<namespace>"
    )
    run_parser.add_argument("--out", help="where a job that stores tables keeps them")
    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(action=None)
    return parser
