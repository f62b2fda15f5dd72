"""Read and write small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from itertools import accumulate
from typing import Any

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_created_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, _HADOOP_PATH_CLASS)
        self._root, self._files = _resolve_hadoop_path(spark, location)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path(self._root, name))

    def names(self, pattern: str = "*", last: int | None = None) -> list[str]:
        """List the names matching a glob pattern in ascending order, optionally only the ``last`` N."""
        statuses = self._files.globStatus(self._path(self._root, pattern)) or ()
        return [
            statuses[i].getPath().getName()
            for i in range(len(statuses))[-(last or 0) :]
        ]

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def last_number(self, suffix: str) -> int:
        """Return the highest number among files named by ``format_numbered_name``, or 0 if there are none."""
        matches = self.names(f"[0-9]*{suffix}", last=1)
        return int(matches[0].removesuffix(suffix)) if matches else 0

    def read(self, name: str) -> str:
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(self._root, f"_{uuid.uuid4().hex}")
        final_path = self._path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename newly written Spark part files so that their extension matches their actual format."""
        for name in self.names(f"part-*{old_suffix}"):
            self.move(name, self, name.removesuffix(old_suffix) + new_suffix)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move a file to a folder on the same file system."""
        target_path = self._path(target._root, new_name)
        self._files.mkdirs(target._root)
        if self._files.exists(target_path) or not self._files.rename(
            self._path(self._root, name), target_path
        ):
            raise FileExistsError(target_path.toString())


def new_folder_name(parent: str) -> str:
    """Generate a unique name for a new folder in ``parent`` and register it as owned by this process."""
    name = uuid.uuid4().hex
    _created_folders.add(f"{parent}/{name}")
    return name


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete a folder only if this process created it, or one of its ancestors, with ``new_folder_name``."""
    if not _created_folders.isdisjoint(accumulate(folder.split("/"), "{}/{}".format)):
        path, fs = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def format_numbered_name(number: int, suffix: str) -> str:
    return f"{number:012d}{suffix}"
