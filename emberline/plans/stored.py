"""Access to a published build: its product tables, its config and their SQL views."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame

from emberline.config import BANDS, Config
from emberline.functions.sql import text, union_all
from emberline.operators.exposure import (
    INTERFACE_COLUMNS,
    PAIR_KEY,
    summarize_exposure,
    with_zones,
)
from emberline.operators.intermix import intermix, intermix_polygons, intermix_query
from emberline.operators.observations import TOTAL_COLUMNS
from emberline.operators.outlines import BBOX_COLUMNS, with_bounding_box, with_measures
from emberline.runtime import rebalance_by_keys
from emberline.sources.catalog import Names, View
from emberline.sources.parameters import config_to_dataframe, load_config
from emberline.sources.partitions import CELL_DEG, assign_spatial_partitions
from emberline.sources.store import PART, TABLE, NotPublishedError, TableSet

CONFIG = "config"
_RECIPE = "recipe"
_NAMESPACES = "namespaces"
# Ledgers store the latest applied revision of each revised polygon in full, so that a refresh can replay it.
LEDGERS = COVER_LEDGER, OUTLINE_LEDGER = "cover_ledger", "outline_ledger"
OBSERVATION_TABLES = ("fuel", "residential")
POLYGON_TABLES = ("fuelpolygons", "residentialpolygons")
PAIR_TABLES = {band: f"interface{band}" for band in BANDS}
STORED_PRODUCTS = (
    *OBSERVATION_TABLES,
    *POLYGON_TABLES,
    *PAIR_TABLES.values(),
    "interface",
)
# Sort order within each file, which enables Parquet page skipping for value searches and map window queries.
ORDER = {
    **dict.fromkeys(OBSERVATION_TABLES, ("category", "ha")),
    **dict.fromkeys(POLYGON_TABLES, ("strip", "xmin")),
    "interface": ("prevalent_exposure", "exposure1_fuel_ha"),
}
# Spatial index columns stored with each polygon: bounding box, latitude strip and partition key.
SPATIAL_COLUMNS = (*BBOX_COLUMNS, "strip", PART)
_STRIPS_PER_CELL = 16
# The polygon id column and the hectare column of each product.
ID_AND_HECTARE_COLUMNS = {
    "fuel": ("id_polygon", "ha"),
    "residential": ("id_polygon", "ha"),
    "fuelpolygons": ("id_polygon", "accum_fuel_ha"),
    "residentialpolygons": ("id_polygon", "accum_pop_ha"),
    **dict.fromkeys(PAIR_TABLES.values(), ("pop_polygon", "accum_fuel_ha")),
    "interface": ("id_polygon", "exposed_ha"),
    "intermix": ("id_polygon", "pop_ha"),
    "intermix_polygons": ("id_polygon", "accum_pop_ha"),
    "interface_polygons": ("id_polygon", "exposed_ha"),
}

_MIN_INTERMIX_SHARE_SQL = "(SELECT intermix_min_fuel_area FROM {config})"
# Products that are defined as views rather than materialised as tables.
_DERIVED_VIEWS = {
    "intermix": intermix_query(_MIN_INTERMIX_SHARE_SQL),
    "intermix_polygons": f"""
        SELECT id_polygon, {", ".join(TOTAL_COLUMNS)}, housing.geom
        FROM {{residentialpolygons}} AS housing JOIN {{fuelpolygons}} USING (id_polygon)
        WHERE accum_fuel_rel_area >= {_MIN_INTERMIX_SHARE_SQL}""",
    "interface_polygons": f"SELECT {', '.join(INTERFACE_COLUMNS)}, geom FROM {{interface}}",
}

TABLE_DESCRIPTIONS = {
    CONFIG: "The one row of parameters that drives the analysis.",
    "fuel": "Cover observations whose cover code means wildland fuel.",
    "residential": "Cover observations whose attribute text is one housing code.",
    "fuelpolygons": "Polygons with any fuel: outline, exposure zones and fuel totals.",
    "residentialpolygons": "Polygons with any housing: outline and housing totals.",
    **{
        name: f"Sources and the housing that their band {band} zone meets."
        for band, name in PAIR_TABLES.items()
    },
    "interface": "Exposed housing polygons: sources and fuel by band, exposure class and compactness.",
    "intermix": "Housing and fuel observations side by side, in polygons with enough fuel.",
    "intermix_polygons": "Polygons in which housing stands among fuel, with their outlines.",
    "interface_polygons": "Exposed housing polygons with their outlines.",
}
COLUMN_DESCRIPTIONS = {
    "fuel_cover_ids": "Cover codes that mean wildland fuel.",
    "residential_attr_ids": "Attribute codes that mean housing.",
    "intermix_min_fuel_area": "Least fuel share of an intermix polygon, in percent.",
    **{
        f"exposure_distance{band}": f"Reach of band {band}, in metres."
        for band in BANDS
    },
    "interface_min_fuel_area": "Least fuel share of a polygon that exposes housing, in percent.",
    "category": "The cover code of fuel, or the attribute code of housing.",
    "rel_area": "Share of the polygon, in percent.",
    "ha": "Area in hectares.",
}


@dataclass(frozen=True)
class BuildSpec:
    """The inputs and config of a build, and the grid cell size used to partition it."""

    location: str
    edition: int
    config: Config
    cell_deg: float = CELL_DEG

    def fingerprint(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


class Build(TableSet):
    """The published products at a location, all from a single run.

    Observations are hash-partitioned by polygon id, and polygons are partitioned spatially. Pairs and ``interface``
    rows are co-partitioned with their housing polygon. Its outline is denormalised into ``interface``, so that
    ``interface_polygons`` needs no join. ``read`` omits these auxiliary columns; ``scan`` includes them.
    """

    # Ids are uncorrelated with location, so lookups by id rely on Bloom filters to skip row groups.
    # Coordinates rarely repeat, so dictionary encoding is enabled only for the low-cardinality code columns.
    WRITE_OPTIONS: ClassVar[Mapping[str, str]] = {
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        **{f"parquet.enable.dictionary#{name}": "true" for name in ("category", PART)},
        "parquet.page.row.count.limit": "1000",
        "parquet.bloom.filter.adaptive.enabled": "true",
        **{
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in ("id_polygon", *PAIR_KEY)
        },
        # Each candidate is half the size of the previous one. With the default five, a filter can exceed the data size.
        **{
            f"parquet.bloom.filter.candidates.number#{name}": "12"
            for name in ("id_polygon", *PAIR_KEY)
        },
    }

    @property
    def config(self) -> Config:
        """The stored config, which may have been edited since the products were built."""
        return load_config(self.read(CONFIG))

    @property
    def recipe(self) -> BuildSpec:
        """The spec (inputs and config) that the stored products were built from."""
        if _RECIPE not in self.notes:
            raise NotPublishedError(
                f"No finished build of a whole edition lies at {self.location}"
            )
        spec_fields = self.notes[_RECIPE]
        return BuildSpec(
            **spec_fields | {"config": Config.from_mapping(spec_fields["config"])}
        )

    def columns(self, name: str) -> list[str]:
        aux_columns = (
            (*SPATIAL_COLUMNS, "geom") if name == "interface" else SPATIAL_COLUMNS
        )
        return [
            column for column in self.schema(name).names if column not in aux_columns
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        return self.scan(name, partitions).select(*self.columns(name))

    def scan_pairs(self, partitions: Collection[str] | None = None) -> DataFrame:
        return union_bands(
            {name: self.scan(name, partitions) for name in PAIR_TABLES.values()}
        )

    def write_fuel_polygons(
        self,
        land: DataFrame,
        config: Config,
        sort_by: Sequence[str] = (),
        replaced_partitions: Collection[str] | None = None,
    ) -> None:
        """Write ``fuelpolygons`` from rows without zones. Zones are added last, being far larger than outlines."""
        self.write_parts(
            ["fuelpolygons"],
            land,
            sort_by,
            replaced_partitions,
            partial(with_zones, config=config, compact=True),
        )

    def write_pairs(
        self, pairs: DataFrame, replaced_partitions: Collection[str] | None = None
    ) -> None:
        """Write the three pair tables in one pass, from rows with a ``band`` and a partition column."""
        when_clauses = " ".join(
            f"WHEN {band} THEN '{name}'" for band, name in PAIR_TABLES.items()
        )
        routed = pairs.selectExpr(
            "* EXCEPT (band)", f"CASE band {when_clauses} END AS {TABLE}"
        )
        self.write_parts(
            list(PAIR_TABLES.values()),
            rebalance_by_keys(routed, TABLE, PART),
            ["pop_polygon"],
            replaced_partitions,
        )

    def clear(self, keep: Sequence[str] = ()) -> None:
        super().clear([*keep, _NAMESPACES])

    def publish(self, before_switch: Callable[[], object] = lambda: None) -> None:
        """Publish the build, then point the catalog views at the new version."""
        super().publish()
        self.switch_names(before_switch)

    def publish_again(self) -> None:
        """Roll back by republishing this version as the latest. Updates the catalog views without rewriting data."""
        latest = Build(self.spark, self.location)
        self.version, self.notes[_NAMESPACES] = latest.version, latest.notes.get(
            _NAMESPACES, []
        )
        self.publish()

    def switch_names(self, before_switch: Callable[[], object] = lambda: None) -> None:
        """Switch all views in each namespace to this version together. This also repairs a failed switch."""
        for catalog_views in self.names():
            catalog_views.switch(before_switch)

    def names(self) -> list[Names]:
        return [
            self._names_in(namespace) for namespace in self.notes.get(_NAMESPACES, ())
        ]

    def name_in_catalog(self, namespace: str) -> None:
        """Register the config and all eleven products as persistent, commented views that track each publish.

        Registration is idempotent.
        """
        self._names_in(namespace).switch()
        if namespace not in self.notes.setdefault(_NAMESPACES, []):
            self.notes[_NAMESPACES].append(namespace)
            super().publish()

    def revisions_for(self, spec: BuildSpec) -> Sequence[str]:
        """Return the revision ledgers that a rebuild from the same input tables must carry over."""
        if _RECIPE not in self.notes or COVER_LEDGER not in self:
            return ()
        return (
            LEDGERS
            if replace(self.recipe, config=spec.config, cell_deg=spec.cell_deg) == spec
            else ()
        )

    def follows(self, spec: BuildSpec) -> bool:
        return _RECIPE in self.notes and self.recipe == spec

    def finish(self, spec: BuildSpec) -> None:
        """Record the build spec in the metadata and publish the written products."""
        self.notes[_RECIPE] = asdict(spec)
        self.publish()

    def edit_config(self, config: Config) -> None:
        """Update the stored config. The intermix threshold applies immediately; other changes require a refresh."""
        self.write(CONFIG, config_to_dataframe(self.spark, config))
        self.publish()

    def relations(self) -> dict[str, DataFrame]:
        """Return the config and all eleven products as DataFrames keyed by name."""
        tables = {name: self.read(name) for name in (CONFIG, *STORED_PRODUCTS)}
        interface_polygons = self.scan("interface").select(
            *self.columns("interface"), "geom"
        )
        return with_intermix(tables, self.config) | {
            "interface_polygons": interface_polygons
        }

    def _names_in(self, namespace: str) -> Names:
        views = {
            name: View(query, TABLE_DESCRIPTIONS[name], {})
            for name, query in _DERIVED_VIEWS.items()
        }
        for name in (CONFIG, *STORED_PRODUCTS):
            columns = {
                column: COLUMN_DESCRIPTIONS.get(column, "")
                for column in self.columns(name)
            }
            views[name] = View(
                f"SELECT {', '.join(columns)} FROM {{{name}}}",
                TABLE_DESCRIPTIONS[name],
                columns,
            )
        return Names(self, namespace, (CONFIG, *STORED_PRODUCTS), views)


def with_spatial_columns(polygons: DataFrame, cell_deg: float) -> DataFrame:
    """Add the ``SPATIAL_COLUMNS`` for each valid outline."""
    with_bbox = with_bounding_box(polygons).selectExpr(
        "*", f"floor(ymin * {_STRIPS_PER_CELL / cell_deg}D) AS strip"
    )
    return assign_spatial_partitions(with_bbox, cell_deg)


def build_stored_interface(
    pairs: DataFrame, housing: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build ``interface`` in its storage schema from the stored pairs and housing polygons."""
    aux_columns = [
        name for name in ("geom", *SPATIAL_COLUMNS) if name in housing.columns
    ]
    exposed = rebalance_by_keys(
        summarize_exposure(pairs).join(housing, "id_polygon"), PART
    )
    return with_measures(exposed).select(
        *extra_columns, *INTERFACE_COLUMNS, *aux_columns
    )


def union_bands(products: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three pair tables, adding a ``band`` column."""
    return union_all(
        products[name].selectExpr(f"{band} AS band", "*")
        for band, name in PAIR_TABLES.items()
    )


def split_by_band(pairs: DataFrame) -> dict[str, DataFrame]:
    return {
        name: pairs.filter(f"band = {band}").drop("band")
        for band, name in PAIR_TABLES.items()
    }


def with_intermix(
    products: Mapping[str, DataFrame], config: Config
) -> dict[str, DataFrame]:
    """Add the two intermix products, which are derived on each read so that their threshold can be edited."""
    residential = products["residential"]
    fuel = products["fuel"]
    housing = products["residentialpolygons"]
    return {
        **products,
        "intermix": intermix(residential, fuel, config),
        "intermix_polygons": intermix_polygons(
            residential, fuel, housing.select("id_polygon", "geom"), config
        ),
    }


def register_views(relations: Mapping[str, DataFrame]) -> None:
    """Register relations as temporary views with column comments.

    Spark does not store view-level comments for temporary views, so those go in the ``descriptions`` view.
    """
    for name, df in relations.items():
        _with_column_comments(df).createOrReplaceTempView(name)
    values_sql = ", ".join(
        f"({text(name)}, {text(TABLE_DESCRIPTIONS[name])})" for name in relations
    )
    spark = relations[CONFIG].sparkSession
    spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS t(name, description)"
    ).createOrReplaceTempView("descriptions")


def _with_column_comments(df: DataFrame) -> DataFrame:
    for column in COLUMN_DESCRIPTIONS.keys() & df.columns:
        df = df.withMetadata(column, {"comment": COLUMN_DESCRIPTIONS[column]})
    return df
