"""File and directory operations for any Hadoop-compatible file system."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Matches the names that Spark reads as data, excluding marker and checksum files.
DATA_FILE_GLOB = "[!_.]*"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._hadoop.exists(self._path(path))

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``; empty if ``directory`` is missing."""
        matches = (
            self._hadoop.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        return sorted(match.getPath().toString() for match in matches)

    def children(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names of the entries in ``directory`` that match ``pattern``."""
        return [path.rpartition("/")[2] for path in self.glob(directory, pattern)]

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, raising ``OSError`` if the target exists."""
        self.make_folder(target.rpartition("/")[0])
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def move_once(self, source: str, target: str) -> None:
        """Move idempotently: succeed if an earlier or concurrent attempt created the target."""
        try:
            self.move(source, target)
        except (OSError, Py4JJavaError):
            if not self.exists(target):
                raise

    def move_data(self, source: str, target: str) -> None:
        """Move data files from ``source`` to ``target``, preserving the partition layout."""
        for name in self.children(source, DATA_FILE_GLOB):
            if "=" in name and self.exists(f"{target}/{name}"):
                self.move_data(f"{source}/{name}", f"{target}/{name}")
            else:
                self.move_once(f"{source}/{name}", f"{target}/{name}")

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)
