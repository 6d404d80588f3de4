"""File operations for any Hadoop-compatible filesystem available to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path, independent of the working directory."""
    fs, path = _resolve(spark, location)
    return location if path.isAbsolute() else fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, path = _resolve(spark, location)
    fs.createNewFile(path)


def unique_token() -> str:
    """Return a random token that prevents path collisions between writes."""
    return uuid.uuid4().hex[:16]


class ManagedFolder:
    """A directory created by this run, named ``prefix`` plus a random suffix.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.location = prefix + unique_token()
        self._storage, self._path = _resolve(spark, self.location)
        self._storage.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._storage.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._storage.deleteOnExit(self._path)
