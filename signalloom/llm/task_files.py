"""Streaming file I/O from within tasks, for formats that Spark has no reader or writer for.

Folders are paths shared by all executors, or URIs of a filesystem that Arrow supports (HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from signalloom.sources.files import HadoopFileSystem


def create_empty_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder. Raise ``FileExistsError`` if it is not empty, to avoid mixing old and new files."""
    if HadoopFileSystem(spark, folder).names(folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)


@contextmanager
def created(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, and rename the file to ``name`` on success.

    A failed task therefore leaves no partial file visible. A retry must write the same bytes under the same name.
    """
    filesystem, root = _resolve_filesystem(folder)
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{root}/{name}")


def open_input_stream(path: str) -> pa.NativeFile:
    """Open a file as a buffered byte stream."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(
        resolved_path, compression=None, buffer_size=1 << 20
    )


def listed(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path`` of every matching file in a folder, partitioned by file size. No content is read."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    local_path = re.sub(r"^file:(//)?", "", path)
    return (
        fs.FileSystem.from_uri(path)
        if "://" in local_path
        else (fs.LocalFileSystem(), local_path)
    )
