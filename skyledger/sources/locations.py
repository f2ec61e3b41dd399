"""Path operations for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike, fspath
from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name(prefix: str) -> str:
    """Return a file name with a UUID suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid4().hex}"


class Location:
    """A file or directory accessed via the Hadoop FileSystem API, at any URI Spark can read."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = fspath(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self._path.getName()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically on every client."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def glob(self, pattern: str) -> Iterator[str]:
        """Iterate over the paths in this directory that match a glob pattern."""
        matches = self._files.globStatus((self / pattern)._path) or ()
        return (match.getPath().toString() for match in matches)

    def read(self) -> bytes:
        """Read a small file into memory, returning empty bytes if it is missing."""
        if not self.exists():
            return b""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes = b"") -> None:
        """Write a small file, creating parent directories as needed."""
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def new_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        subdir = self / generate_unique_name(prefix)
        self._files.mkdirs(subdir._path)
        self._files.deleteOnExit(subdir._path)
        return subdir

    @contextmanager
    def temporary_folder(
        self, prefix: str, keep_on_error: bool = False
    ) -> Iterator[Location]:
        """Yield a unique subdirectory path and delete anything written there on exit."""
        temp_dir = self / generate_unique_name(prefix)
        skip_cleanup = keep_on_error
        try:
            yield temp_dir
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._files.delete(temp_dir._path, True)
