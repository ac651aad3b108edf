"""Path utilities for any file system that Spark is configured to read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path` so that the catalog, executors and later sessions all resolve it the same way."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the whole listing in one call; a JVM round trip per entry takes seconds for a large folder.
    jvm = spark._jvm
    entries = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(jvm, "scala.Predef").genericWrapArray(entries).mkString("\0")
    return [entry.rpartition("/")[2] for entry in listing.split("\0") if entry]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class OwnedFolders:
    """Registry of folders created by this application, which only it may delete."""

    def __init__(self) -> None:
        self._folders: set[str] = set()

    def claim(self, spark: SparkSession, folder: str) -> None:
        """Register a folder before writing to it. Raises `FileExistsError` if it already exists."""
        if path_exists(spark, folder):
            raise FileExistsError(folder)
        self._folders.add(folder)

    def holds(self, folder: str) -> bool:
        return folder in self._folders

    def remove(self, spark: SparkSession, folder: str) -> None:
        self._folders.remove(folder)
        fs, hadoop_path = _hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _create_unique_folder(
    spark: SparkSession, parent: str, purpose: str
) -> tuple[Any, Any]:
    fs, folder = _hadoop_path(spark, f"{parent}/{purpose}-{uuid.uuid4().hex}")
    fs.mkdirs(folder)
    return fs, fs.makeQualified(folder)


def create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    fs, folder = _create_unique_folder(spark, parent, purpose)
    fs.deleteOnExit(folder)
    return folder.toString()


@contextmanager
def folder_for_block(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` that is deleted when the `with` block exits."""
    fs, folder = _create_unique_folder(spark, parent, purpose)
    try:
        yield folder.toString()
    finally:
        fs.delete(folder, True)
