"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder under ``tables/``. A small manifest under ``versions/`` then maps
each partition of each table to its folder, and readers scan the folders in the latest manifest. As a
result, a failed job never exposes partial output, files are never overwritten, and a version stays
readable for as long as its folders are retained.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import Any, ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline.runtime import run_concurrently
from emberline.sources.files import Folder, new_folder_name, format_numbered_name

# Columns that identify a row's partition and, in multi-table writes, its target table.
PART, TABLE = "stored_in", "table_name"
_MANIFEST = ".json"


class NotPublishedError(LookupError):
    """Raised when the requested table or version is not published at a location."""


class TableSet:
    """A snapshot of the tables at a location, by default the latest version, plus any writes made through this object.

    Each location supports one writer at a time. Publishing from a stale version raises ``FileExistsError``.

    Attributes:
        version: The snapshot's version number, incremented on each publish.
        notes: JSON-serializable metadata published with the tables.
    """

    WRITE_OPTIONS: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self, spark: SparkSession, location: str, version: int | None = None
    ) -> None:
        self.spark, self.location = spark, location
        self._tables: dict[str, dict[str, Any]] = {}
        self.notes: dict[str, Any] = {}
        self._versions = Folder(spark, f"{location}/versions")
        if version is not None and not self._versions.holds(
            format_numbered_name(version, _MANIFEST)
        ):
            raise NotPublishedError(f"Version {version} is unknown at {location}")
        self.version = self._load(self._versions, version)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> dict[str, str]:
        """Map each partition of a table to its folder. A table created by ``write`` has the single partition ``''``."""
        return {
            part: f"{self.location}/{folder}"
            for part, folder in self._entry(name)["parts"].items()
        }

    def folder(self, name: str) -> str:
        """Return the data folder of a table created by ``write``, for use by tools other than Spark."""
        return self.folders(name)[""]

    def all_folders(self) -> set[str]:
        return {
            folder for name in self._tables for folder in self.folders(name).values()
        }

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def scan(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read all stored columns of a table, optionally limited to the given partitions."""
        schema = self.schema(name)
        selected_parts = None if parts is None else set(parts)
        if folders := [
            folder
            for part, folder in self.folders(name).items()
            if selected_parts is None or part in selected_parts
        ]:
            df = self.spark.read.load(folders, self._entry(name)["format"], schema)
            return df if df.columns == schema.names else df.select(*schema.names)
        return self.spark.createDataFrame([], schema).limit(0)

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        return self.scan(name, parts).drop(PART)

    def get(self, name: str) -> DataFrame | None:
        return self.read(name) if name in self else None

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Create or replace an entire table and return a DataFrame that reads the written files.

        Each ``partition_by`` value gets its own subfolder. Use ``runtime.rebalance_by_keys`` to avoid small files.
        """
        folder = self._save(name, df, partition_by, file_format)
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "format": file_format,
            "parts": {"": folder},
        }
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written_dfs, strict=True))

    def write_parts(
        self,
        names: Sequence[str],
        df: DataFrame,
        order: Sequence[str] = (),
        replaced: Collection[str] | None = None,
        add_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Write rows to the partitions given by their ``PART`` column, sorting each file by the ``order`` columns.

        Overwrites the ``replaced`` partitions, or all partitions by default. With multiple ``names``, the ``TABLE``
        column routes each row to its table. Partial overwrites cast rows to the existing table's column types.
        ``add_columns`` is a row-wise transform applied after the sort, so that large columns never spill to disk.
        """
        if replaced is not None and names[0] in self:
            types = {
                field.name: field.dataType.simpleString()
                for field in self.schema(names[0])
            }
            mismatched_types = types.items() - set(add_columns(df).dtypes)
            df = df.withColumns(
                {name: df[name].cast(dtype) for name, dtype in mismatched_types}
            )
        partition_cols = [TABLE, "part"] if len(names) > 1 else ["part"]
        sorted_df = add_columns(
            df.selectExpr("*", f"{PART} AS part").sortWithinPartitions(
                *partition_cols, *order
            )
        )
        schema = sorted_df.drop(TABLE, "part").schema.jsonValue()
        output_folder = self._save(names[0], sorted_df, partition_cols, "parquet")
        for name in names:
            table_folder = (
                f"{output_folder}/{TABLE}={name}" if len(names) > 1 else output_folder
            )
            part_folders = Folder(self.spark, f"{self.location}/{table_folder}").names(
                "part=*"
            )
            new_parts = {
                unquote(folder.removeprefix("part=")): f"{table_folder}/{folder}"
                for folder in part_folders
            }
            old_parts = (
                self._tables[name]["parts"]
                if replaced is not None and name in self
                else {}
            )
            retained_parts = {
                part: old_parts[part] for part in old_parts.keys() - set(replaced or ())
            }
            if conflicts := retained_parts.keys() & new_parts.keys():
                raise ValueError(
                    f"Rows of {name} belong to partitions that they do not replace: {sorted(conflicts)}"
                )
            self._tables[name] = {
                "schema": schema,
                "format": "parquet",
                "parts": retained_parts | new_parts,
            }

    def publish(self) -> None:
        """Atomically commit all pending writes as a new version."""
        self._versions.create(
            format_numbered_name(self.version + 1, _MANIFEST), self._manifest()
        )
        self.version += 1

    def save_draft(self, label: str) -> None:
        """Save the pending writes in a draft manifest without publishing them."""
        drafts = self._drafts(label)
        drafts.create(
            format_numbered_name(drafts.last_number(_MANIFEST) + 1, _MANIFEST),
            self._manifest(),
        )

    def resume_draft(self, label: str) -> bool:
        """Load the latest draft saved with this label since the last publish, and return whether one was found."""
        return self._load(self._drafts(label)) > 0

    def clear(self, keep: Sequence[str] = ()) -> None:
        """Drop all current tables and notes from the next version, except those in ``keep``."""
        self._tables = {
            name: entry for name, entry in self._tables.items() if name in keep
        }
        self.notes = {name: note for name, note in self.notes.items() if name in keep}

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise NotPublishedError(
                f"No table {name!r} has been published at {self.location}"
            )
        return self._tables[name]

    def _save(
        self, name: str, df: DataFrame, partition_by: Sequence[str], file_format: str
    ) -> str:
        folder = f"tables/{name}/{new_folder_name(f'{self.location}/tables/{name}')}"
        writer = df.write.options(**self.WRITE_OPTIONS)
        writer.save(
            f"{self.location}/{folder}",
            file_format,
            partitionBy=list(partition_by) or None,
        )
        return folder

    def _drafts(self, label: str) -> Folder:
        return Folder(
            self.spark,
            f"{self.location}/drafts/{format_numbered_name(self.version + 1, '-' + label)}",
        )

    def _manifest(self) -> str:
        return json.dumps({"tables": self._tables, "notes": self.notes})

    def _load(self, manifest_folder: Folder, version: int | None = None) -> int:
        version = version or manifest_folder.last_number(_MANIFEST)
        if version:
            manifest = json.loads(
                manifest_folder.read(format_numbered_name(version, _MANIFEST))
            )
            self._tables, self.notes = manifest["tables"], manifest["notes"]
        return version


def make_partition_value(value_expr: str) -> str:
    """Return a SQL expression that encodes any string as a partition value: a readable prefix plus a SHA-256 hash."""
    return (
        f"concat('_', left(url_encode({value_expr}), 40), '-', sha2({value_expr}, 256))"
    )
