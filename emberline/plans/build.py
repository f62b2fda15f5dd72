"""Build the eight stored products from an edition's cover and outlines.

A build has three stages: land classification, exposure pairs and the exposure summary. Only the
first reads the input tables. Each stage is saved as a draft, so an interrupted build resumes after
its last completed stage, and nothing is visible to readers until all stages are complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, Config, InvalidConfigError
from emberline.functions.sql import is_in, text
from emberline.operators import exposure
from emberline.operators.keys import require_unique
from emberline.operators.skew import salted_join
from emberline.plans.analysis import Analysis
from emberline.plans.stored import (
    CONFIG,
    OBSERVATION_TABLES,
    ORDER,
    PAIR_TABLES,
    SPATIAL_COLUMNS,
    POLYGON_TABLES,
    STORED_PRODUCTS,
    Build,
    BuildSpec,
    build_stored_interface,
    with_spatial_columns,
)
from emberline.runtime import (
    checkpoint,
    run_concurrently,
    default_setting,
    rebalance_by_keys,
    create_small_dataframe,
)
from emberline.sources.parameters import config_to_dataframe
from emberline.sources.partitions import (
    CELL_DEG,
    collect_partition_values,
    write_bucketed_table,
)
from emberline.sources.store import PART, NotPublishedError, make_partition_value
from emberline.sources.tables import BASE_EDITION, Inputs

AREA = "area_code"
_AREAS_EDITION_KEY = "areas_of_edition"
# Unless this is disabled, Spark reshuffles join inputs that are partitioned by only a subset of the join keys.
_CO_PARTITION_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


class _Stage(NamedTuple):
    """A build stage that writes ``products`` together, then checks that ``key`` is unique in ``keyed_products``."""

    products: Sequence[str]
    keyed_products: Sequence[str]
    key: Sequence[str]
    write: Callable[[], object]

    def run(self, build: Build, partitions: set[str] | None = None) -> None:
        self.write()
        require_unique(
            {name: build.scan(name, partitions) for name in self.keyed_products},
            self.key,
        )


def _plan_stages(
    build: Build,
    write_land: Callable[[], object],
    config: Config,
    within: Sequence[str] = (),
    partitions: set[str] | None = None,
) -> list[_Stage]:
    """Return the stages that build the given ``partitions``, or all partitions by default."""

    def write_pairs() -> None:
        polygon_dfs = (build.scan(name, partitions) for name in POLYGON_TABLES)
        build.write_pairs(
            exposure.exposure_pairs(*polygon_dfs, config, within, [PART]), partitions
        )

    def write_summary() -> None:
        summary_df = build_stored_interface(
            build.scan_pairs(partitions),
            build.scan("residentialpolygons", partitions),
            within,
        )
        build.write_parts(["interface"], summary_df, ORDER["interface"], partitions)

    pair_tables = list(PAIR_TABLES.values())
    return [
        _Stage(
            [*OBSERVATION_TABLES, *POLYGON_TABLES],
            POLYGON_TABLES,
            ["id_polygon"],
            write_land,
        ),
        _Stage(pair_tables, pair_tables, exposure.PAIR_KEY, write_pairs),
        _Stage(["interface"], ["interface"], ["id_polygon"], write_summary),
    ]


def build_products(
    spark: SparkSession,
    location: str,
    out: str,
    config: Config = DEFAULT_CONFIG,
    edition: int = BASE_EDITION,
    force: bool = False,
    stop_before: str | None = None,
    cell_deg: float = CELL_DEG,
) -> Build:
    """Build and publish all products of an edition at ``out``, along with their parameters.

    A completed build with the same location, edition and parameters is reused, and an incomplete
    one is resumed. Revisions applied to an earlier build of the same location and edition are
    preserved.

    Args:
        force: Rebuild from scratch in either case, for example because the input tables have changed.
        stop_before: A product name. The build stops, without publishing, before the stage that writes it.
        cell_deg: The spatial partition width in degrees. The default gives about a thousand partitions for a large country.

    Raises:
        SchemaError: An input table is missing a column. Nothing has been written.
        DuplicateKeyError: A polygon or pair is duplicated. Nothing has been published.
    """
    if stop_before not in (None, *STORED_PRODUCTS):
        raise ValueError(
            f"{stop_before!r} is none of the products {', '.join(STORED_PRODUCTS)}"
        )
    spec = BuildSpec(str(location), edition, config, cell_deg)
    build = Build(spark, out)
    if build.follows(spec) and not force:
        build.switch_names()
        return build

    base_analysis = Analysis(spark, location, config, edition)
    revision_tables = build.revisions_for(spec)
    analysis = (
        base_analysis.revised(*map(build.read, revision_tables))
        if revision_tables
        else base_analysis
    )

    def write_polygons() -> None:
        land = _partition_land_spatially(analysis, cell_deg)
        fuel_land, housing = (
            land.filter(f"{count_col} > 0").select(
                "id_polygon",
                "geom",
                f"accum_{kind}_rel_area",
                f"accum_{kind}_ha",
                *SPATIAL_COLUMNS,
            )
            for kind, count_col in (("fuel", "fuel_rows"), ("pop", "housing_rows"))
        )
        run_concurrently(
            spark,
            partial(
                build.write_fuel_polygons, fuel_land, config, ORDER["fuelpolygons"]
            ),
            partial(
                build.write_parts,
                ["residentialpolygons"],
                housing,
                ORDER["residentialpolygons"],
            ),
        )

    def write_observations() -> None:
        max_rows = base_analysis.cover.count()
        for name, df in zip(
            OBSERVATION_TABLES, (analysis.fuel, analysis.residential), strict=True
        ):
            write_bucketed_table(build, name, df, ["id_polygon"], max_rows, ORDER[name])
        build.write(CONFIG, config_to_dataframe(spark, config))

    def write_land() -> None:
        run_concurrently(spark, write_polygons, write_observations)

    if force or not build.resume_draft(spec.fingerprint()):
        build.clear(keep=revision_tables)
    for stage in _plan_stages(build, write_land, config):
        if stop_before in stage.products:
            return Build(spark, out)
        if stage.products[0] not in build:
            stage.run(build)
            build.save_draft(spec.fingerprint())
    build.finish(spec)
    return build


def refresh_products(
    spark: SparkSession, out: str, new_config: Config | None = None
) -> Build:
    """Rebuild all products at ``out`` from their input tables, applied revisions and stored parameters.

    If given, ``new_config`` is stored in the draft and published atomically with the products built
    from it, so readers never see one without the other, even if the refresh fails.
    """
    build = Build(spark, out)
    config = new_config or build.config
    spec = build.recipe
    is_config_unchanged = config == spec.config
    return build_products(
        spark,
        spec.location,
        out,
        config,
        spec.edition,
        is_config_unchanged,
        cell_deg=spec.cell_deg,
    )


def build_edition(
    spark: SparkSession,
    location: str,
    out: str,
    search_order: Sequence[int],
    config: Config = DEFAULT_CONFIG,
) -> tuple[int, Build]:
    """Build the first edition in ``search_order`` whose input tables exist, at ``<out>/<edition>``."""
    edition = Inputs(spark, location).choose_edition(search_order)
    return edition, build_products(spark, location, f"{out}/{edition}", config, edition)


def build_areas(
    spark: SparkSession,
    location: str,
    out: str,
    config: Config = DEFAULT_CONFIG,
    edition: int = BASE_EDITION,
    only: Sequence[str] | None = None,
) -> Build:
    """Build the products of every area in one run, processing each area independently.

    Every table has ``area_code`` as its first column and one partition per area. If ``only`` is
    given, just those areas of an existing build are rebuilt, and the other areas' files are untouched.
    """
    build = Build(spark, out)
    if only is not None and build.notes.get(_AREAS_EDITION_KEY) != edition:
        raise NotPublishedError(
            f"No build of the areas of edition {edition} lies at {out}"
        )
    if only is not None and build.config != config:
        raise InvalidConfigError(
            "Some areas cannot be rebuilt with other parameters than the rest"
        )
    analysis = Analysis(spark, location, config, edition)
    polygons = analysis.polygons.filter(
        f"{AREA} IS NOT NULL" if only is None else is_in(AREA, map(text, only))
    )
    partitions = None if only is None else _get_area_partitions(spark, only)

    def assign_areas(observations: DataFrame) -> DataFrame:
        joined_df = salted_join(
            observations, polygons.select("id_polygon", AREA), "id_polygon"
        )
        return _partition_by_area(joined_df.select(AREA, *observations.columns))

    def write_land() -> None:
        fuel_land = _partition_by_area(
            exposure.fuel_land(analysis.fuel, polygons, [AREA])
        )
        tables = {
            "residentialpolygons": _partition_by_area(
                exposure.residential_polygons(analysis.residential, polygons, [AREA])
            ),
            "fuel": assign_areas(analysis.fuel),
            "residential": assign_areas(analysis.residential),
        }
        run_concurrently(
            spark,
            partial(build.write_fuel_polygons, fuel_land, config, (), partitions),
            *(
                partial(build.write_parts, [name], df, (), partitions)
                for name, df in tables.items()
            ),
        )

    if only is None:
        build.clear()
    for stage in _plan_stages(build, write_land, config, [AREA], partitions):
        stage.run(build, partitions)
    build.write(CONFIG, config_to_dataframe(spark, config))
    build.notes[_AREAS_EDITION_KEY] = edition
    build.publish()
    return build


def read_areas(build: Build, product: str, area_code: str | None = None) -> DataFrame:
    """Read a product written by ``build_areas``. If ``area_code`` is given, only its partition is scanned."""
    return build.read(
        product,
        None if area_code is None else _get_area_partitions(build.spark, [area_code]),
    )


def _partition_land_spatially(analysis: Analysis, cell_deg: float) -> DataFrame:
    """Checkpoint the land with its ``SPATIAL_COLUMNS``, co-partitioning totals so outlines are shuffled only once."""
    outlines = with_spatial_columns(
        analysis.outlines.select("id_polygon", "geom"), cell_deg
    )
    partition_cols = [PART, "strip"]
    totals = (
        analysis.totals.join(
            outlines.select("id_polygon", *partition_cols), "id_polygon"
        )
        .repartition(*partition_cols)
        .distinct()
    )
    with default_setting(outlines.sparkSession, _CO_PARTITION_SETTING, "false"):
        return checkpoint(
            totals.hint("shuffle_hash").join(
                outlines.repartition(*partition_cols), [*partition_cols, "id_polygon"]
            )
        )


def _partition_by_area(df: DataFrame) -> DataFrame:
    return rebalance_by_keys(
        df.selectExpr("*", f"{make_partition_value(AREA)} AS {PART}"), PART
    )


def _get_area_partitions(spark: SparkSession, area_codes: Sequence[str]) -> set[str]:
    return collect_partition_values(
        _partition_by_area(
            create_small_dataframe(spark, zip(area_codes), f"{AREA} string")
        )
    )
