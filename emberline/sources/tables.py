"""Input table readers and schema validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.config import CODE_LISTS, PARAMETERS
from emberline.functions.outlines import OUTLINE_TYPE
from emberline.functions.sql import aggregate
from emberline.operators.keys import KeySet
from emberline.operators.revisions import decode_outlines
from emberline.runtime import checkpoint
from emberline.sources.files import Folder
from emberline.sources.store import TableSet

CATALOG_PREFIX = "catalog:"
# Table names in the base edition have no suffix. Other editions are suffixed with their year.
BASE_EDITION = 2005
COVER, POLYGONS = "land_cover", "land_polygons"

# Accepted data type prefixes for each column.
_INTEGER = ("bigint", "int", "smallint", "tinyint")
_KEY = (*_INTEGER, "string")
_NUMBER = ("double", "float", "decimal", *_INTEGER)
_COVER_COLUMNS = {
    "id_polygon": _KEY,
    "id_coberturas": _INTEGER,
    "atributos": ("string",),
    "superf_por": _NUMBER,
    "superf_ha": _NUMBER,
}
_POLYGON_COLUMNS = {
    "id_polygon": _KEY,
    "geom": (OUTLINE_TYPE, "binary"),
    "area_code": ("string",),
}
_REVISION_COLUMNS = {
    "revision_id": _INTEGER,
    "id_polygon": _KEY,
    "revised_at": ("timestamp",),
    "received_at": ("timestamp",),
    "is_deleted": ("boolean",),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unsupported type."""


class NoEditionError(LookupError):
    """Raised when no requested edition has both a cover table and a polygon table."""


def require_columns(
    df: DataFrame, table_name: str, columns: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Validate that each required column exists with an accepted type, then select those columns."""
    dtypes = dict(df.dtypes)
    for column, accepted_types in columns.items():
        if column not in dtypes:
            raise SchemaError(f"{table_name} has no column {column}")
        if not dtypes[column].startswith(accepted_types):
            raise SchemaError(
                f"{table_name}.{column} is {dtypes[column]}, but must be one of: {', '.join(accepted_types)}"
            )
    return df if list(dtypes) == list(columns) else df.select(*columns)


def resolve_deliveries(raw_df: DataFrame) -> DataFrame:
    """Deduplicate a raw WKB export by polygon id and decode it, adding ``delivered_rows`` and ``status``.

    An id whose rows have different WKB gets the status ``'conflict'``. ``geom`` is null unless the
    status is ``'ok'``. Duplicates are pre-aggregated before the shuffle and decoded only once.
    """
    deduplicated_df = aggregate(
        raw_df.filter("id_polygon IS NOT NULL"),
        ["id_polygon"],
        "count(*) AS delivered_rows",
        "count(geom) NOT IN (0, count(*)) OR min(geom) != max(geom) AS is_conflict",
        *(f"min({name}) AS {name}" for name in raw_df.columns if name != "id_polygon"),
    )
    return decode_outlines(deduplicated_df).selectExpr(
        "* EXCEPT (is_conflict, wkb, geom, status)",
        "IF(is_conflict, 'conflict', status) AS status",
        "IF(status = 'ok' AND NOT is_conflict, geom, NULL) AS geom",
    )


class Inputs:
    """Reader for the input tables at a location.

    A location is either a directory containing a Parquet file or directory ``<table>.parquet`` per table,
    or ``catalog:<namespace>`` for tables in the session catalog. If a file is missing, the reader falls
    back to a table published in that directory by a job such as ``reproject_outlines``.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, str(location)

    def has(self, name: str) -> bool:
        if self.location.startswith(CATALOG_PREFIX):
            return self.spark.catalog.tableExists(self._qualified(name))
        return self._has_file(name) or name in TableSet(self.spark, self.location)

    def table(self, name: str) -> DataFrame:
        if self.location.startswith(CATALOG_PREFIX):
            return self.spark.table(self._qualified(name))
        if not self._has_file(name) and name in (
            published_tables := TableSet(self.spark, self.location)
        ):
            return published_tables.read(name)
        return self.spark.read.parquet(f"{self.location}/{name}.parquet")

    def choose_edition(self, search_order: Sequence[int]) -> int:
        """Return the first edition that has both a cover table and a polygon table. Editions are never mixed."""
        for edition in search_order:
            if all(
                self.has(_edition_table_name(name, edition))
                for name in (COVER, POLYGONS)
            ):
                return edition
        raise NoEditionError(
            f"None of the editions {list(search_order)} has its tables at {self.location}"
        )

    def cover(self, edition: int = BASE_EDITION) -> DataFrame:
        return self._checked(_edition_table_name(COVER, edition), _COVER_COLUMNS)

    def delivered_polygons(self, edition: int = BASE_EDITION) -> DataFrame:
        """Read the polygon table as stored, with outlines or WKB in ``geom``. ``area_code`` defaults to null."""
        name = _edition_table_name(POLYGONS, edition)
        df = self.table(name)
        df = (
            df
            if "area_code" in df.columns
            else df.selectExpr("*", "string(NULL) AS area_code")
        )
        return require_columns(df, name, _POLYGON_COLUMNS)

    def polygons(
        self, edition: int = BASE_EDITION, key_filter: KeySet | None = None
    ) -> DataFrame:
        """Read ``id_polygon``, ``geom`` and ``area_code``, optionally filtered by key. Outlines may be invalid.

        An analysis reads its polygons several times, so a raw WKB export is eagerly decoded and checkpointed.
        """
        df = self.delivered_polygons(edition)
        df = df if key_filter is None else key_filter.picked_from(df)
        return (
            checkpoint(resolve_deliveries(df).select(*df.columns))
            if ("geom", "binary") in df.dtypes
            else df
        )

    def projected_polygons(self) -> DataFrame:
        """Read the projected outlines, each of which may use a different coordinate reference system."""
        return self._checked(
            f"{POLYGONS}_utm", _POLYGON_COLUMNS | {"geom": (OUTLINE_TYPE,)}
        )

    def districts(self) -> DataFrame:
        columns = {
            "district_id": _KEY,
            "district_name": ("string",),
            "province": ("string",),
            "geom": (OUTLINE_TYPE,),
        }
        return self._checked("districts", columns)

    def cover_revisions(self) -> DataFrame:
        return self._checked(
            "cover_revisions", _REVISION_COLUMNS | {"observations": ("array<struct<",)}
        )

    def outline_revisions(self) -> DataFrame:
        return self._checked(
            "outline_revisions", _REVISION_COLUMNS | {"geom": ("binary",)}
        )

    def configs(self) -> DataFrame:
        parameter_columns = {
            name: ("array<",) if name in CODE_LISTS else _NUMBER for name in PARAMETERS
        }
        return self._checked(
            "analysis_configs", {"config_name": ("string",)} | parameter_columns
        )

    def cover_codes(self) -> DataFrame:
        return self._checked(
            "cover_codes", {"cover_code": _INTEGER, "cover_family": ("string",)}
        )

    def attribute_codes(self) -> DataFrame:
        return self._checked(
            "attribute_codes",
            {"attribute_code": _INTEGER, "attribute_name": ("string",)},
        )

    def _checked(self, name: str, columns: Mapping[str, tuple[str, ...]]) -> DataFrame:
        return require_columns(self.table(name), name, columns)

    def _has_file(self, name: str) -> bool:
        return Folder(self.spark, self.location).holds(f"{name}.parquet")

    def _qualified(self, name: str) -> str:
        return f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"


def _edition_table_name(name: str, edition: int) -> str:
    return name if edition == BASE_EDITION else f"{name}_{edition}"
