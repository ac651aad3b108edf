"""Direct binary file I/O from Spark tasks, on any file system supported by Arrow."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from seismicspark.paths import absolute_path, list_folder

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, separator, remainder = path.partition(":/")
    if not separator:
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(remainder, safe='/:@')}"
    )


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its absolute path. If it is not empty, raise `FileExistsError` and leave it intact."""
    if list_folder(spark, path):
        raise FileExistsError(f"{path} is not empty.")
    path = absolute_path(spark, path)
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path)
    return path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `path` on success.

    A failed attempt leaves at most a hidden temporary file, and a retry overwrites any earlier output.
    """
    fs, fs_path = _resolve_filesystem(path)
    parent_dir, _, filename = fs_path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
