"""Path utilities for any file system that Spark can read, intended for small metadata files stored with the data."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A file or folder, accessed using the session's Hadoop configuration."""

    spark: SparkSession = field(compare=False, repr=False)
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, using the default file system's scheme and authority if none are given."""
        return self._file_system.makeQualified(self._path).toString()

    def for_arrow(self) -> str:
        """Return the equivalent PyArrow-compatible path or URI."""
        uri = self.qualified()
        return (
            uri.removeprefix("file:")
            if uri.startswith("file:")
            else uri.replace("s3a://", "s3://", 1)
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this folder, that match a glob pattern such as ``*/day=*``."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Like ``publish``, for UTF-8 text."""
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        folder, _, name = self.uri.rpartition("/")
        temp_path = StoragePath(
            self.spark, f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
        )._path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(self.uri)

    def new_folder(self, prefix: str) -> RunOwnedDirectory:
        """Return a uniquely named subfolder for this run, without creating it."""
        return RunOwnedDirectory(self, f"{prefix}{uuid.uuid4().hex}")


@dataclass(frozen=True)
class RunOwnedDirectory:
    """A folder named and written by the current run. Only these folders are ever deleted."""

    parent: StoragePath
    name: str

    @property
    def path(self) -> StoragePath:
        """The folder's storage path."""
        return self.parent / self.name

    def subfolders(self, patterns: Sequence[str]) -> list[RunOwnedDirectory]:
        """List the subfolders matching one glob pattern per level, or this folder itself if ``patterns`` is empty."""
        return [
            RunOwnedDirectory(self.parent, name)
            for name in self.parent.glob("/".join([self.name, *patterns]))
        ]

    def delete(self) -> None:
        """Delete the folder recursively."""
        path = self.path
        if path.exists() and not path._file_system.delete(path._path, True):
            raise OSError(f"Could not delete {path}.")
