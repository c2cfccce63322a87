"""Operations on directories and small metadata files, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def read(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        final_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{path} was created by another writer")

    def mark(self, path: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._path(path), False).close()

    def merge(self, source: str, target: str) -> None:
        """Move a directory, merging into the target if it exists. Never overwrites, and can resume if interrupted."""
        if self.is_file(target):
            raise FileExistsError(f"{target} is in the way of {source}")
        if self.exists(target):
            for name in self.names(source):
                self.merge(f"{source}/{name}", f"{target}/{name}")
        elif self.exists(source):
            destination = self._path(target)
            self._system.mkdirs(destination.getParent())
            if not self._system.rename(self._path(source), destination):
                raise OSError(f"{source} could not be moved to {target}")

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only on directories that the caller created and populated."""
        self._system.delete(self._path(directory), True)
