"""Lazy DataFrames for the analysis of one edition, shared by the batch jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.sql import union_all
from emberline.operators import exposure, observations, revisions
from emberline.operators.keys import KeySet
from emberline.operators.outlines import (
    filter_valid_outlines,
    with_measures,
    with_outlines,
)
from emberline.sources.tables import BASE_EDITION, Inputs

OUTER_BAND = 3


class Analysis:
    """The pipeline from an edition's input tables to its exposure results. Each step is planned on first access."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        config: Config = DEFAULT_CONFIG,
        edition: int = BASE_EDITION,
    ) -> None:
        self.inputs = Inputs(spark, location)
        self.config = config
        self.edition = edition
        self.outer_metres = config.distances[OUTER_BAND]

    def with_tables(self, cover: DataFrame, polygons: DataFrame) -> Analysis:
        """Return a new analysis with the same settings and the given cover and polygon tables."""
        analysis = Analysis(
            self.inputs.spark, self.inputs.location, self.config, self.edition
        )
        analysis.cover, analysis.polygons = cover, polygons
        return analysis

    def revised(
        self, cover_revisions: DataFrame, outline_revisions: DataFrame
    ) -> Analysis:
        """Return a new analysis with the given deduplicated cover and outline revisions applied."""
        unchanged_cover = KeySet(cover_revisions.select("id_polygon")).dropped_from(
            self.cover
        )
        cover = union_all(
            [unchanged_cover, revisions.extract_cover_rows(cover_revisions)]
        ).select(*self.cover.columns)
        return self.with_tables(
            cover, revisions.apply_polygon_revisions(self.polygons, outline_revisions)
        )

    @cached_property
    def cover(self) -> DataFrame:
        return self.inputs.cover(self.edition)

    @cached_property
    def polygons(self) -> DataFrame:
        return self.inputs.polygons(self.edition)

    @cached_property
    def outlines(self) -> DataFrame:
        """The polygons with a valid outline."""
        return filter_valid_outlines(self.polygons)

    @cached_property
    def fuel(self) -> DataFrame:
        return observations.fuel(self.cover, self.config)

    @cached_property
    def residential(self) -> DataFrame:
        return observations.residential(self.cover, self.config)

    @cached_property
    def totals(self) -> DataFrame:
        """Fuel and housing totals of every polygon that has either, with or without an outline."""
        return observations.cover_totals(self.cover, self.config)

    @cached_property
    def land(self) -> DataFrame:
        """``totals`` joined to valid outlines. Plans that derive both sources and housing from it reuse one shuffle."""
        return with_outlines(self.totals, self.polygons)

    @cached_property
    def fuel_land(self) -> DataFrame:
        return exposure.fuel_land(self.fuel, self.polygons)

    @cached_property
    def sources(self) -> DataFrame:
        return exposure.sources(self.fuel_land, self.config)

    @cached_property
    def housing(self) -> DataFrame:
        return exposure.residential_polygons(self.residential, self.polygons)

    @cached_property
    def pairs(self) -> DataFrame:
        return self._pairs(self.land.filter("housing_rows > 0"))

    @cached_property
    def exposed(self) -> DataFrame:
        """``interface`` without compactness, which avoids computing area and perimeter."""
        return exposure.summarize_exposure(self.pairs)

    @cached_property
    def interface(self) -> DataFrame:
        """The exposure summary. Compactness is passed through the spatial join to avoid rejoining the outlines."""
        compactness_cols = ["isoperimetric_quotient"]
        pairs = self._pairs(
            with_measures(self.land.filter("housing_rows > 0")), compactness_cols
        )
        return exposure.summarize_exposure(pairs, compactness_cols).select(
            *exposure.INTERFACE_COLUMNS
        )

    @cached_property
    def interface_polygons(self) -> DataFrame:
        """``interface`` with geometry. Outlines need no extra shuffle: they are bucketed or already shuffled for ``land``."""
        interface_with_geom = exposure.interface(
            self.pairs, self.polygons.select("id_polygon", "geom"), ["geom"]
        )
        return interface_with_geom.select(*exposure.INTERFACE_COLUMNS, "geom")

    @cached_property
    def classes(self) -> DataFrame:
        """Every housing polygon, classified as ``'intermix'``, ``'interface'``, ``'both'`` or ``'neither'``."""
        housing = self.land.filter("housing_rows > 0")
        return housing.join(self.exposed, "id_polygon", "left").selectExpr(
            "id_polygon",
            """IF(prevalent_exposure IS NULL, IF(is_intermix, 'intermix', 'neither'),
                  IF(is_intermix, 'both', 'interface')) AS housing_class""",
            "prevalent_exposure",
            "accum_pop_ha AS housing_ha",
            "coalesce(accum_fuel_rel_area, 0D) AS fuel_share",
            "area_code",
        )

    def _pairs(
        self, housing: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        return exposure.exposure_pairs(
            self.land, housing, self.config, carried=passthrough_cols
        )
