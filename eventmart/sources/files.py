"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def get_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last of the :func:`glob_paths`, if any, without fetching the rest from the JVM."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, location: str, content: bytes) -> bool:
    """Create a small file atomically via a rename. Return False if the path already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return not file_system.exists(path) and file_system.rename(temp_path, path)


def new_owned_folder(parent: str, prefix: str) -> str:
    """Return a unique folder path, registered so :func:`remove_owned_folders` can delete it."""
    location = f"{parent}/{prefix}-{uuid4().hex[:12]}"
    _owned_folders.add(location)
    return location


def remove_owned_folders(spark: SparkSession, candidates: Iterable[str]) -> list[str]:
    """Delete only the ``candidates`` that this process registered, and return their paths."""
    removed = sorted(_owned_folders.intersection(candidates))
    for location in removed:
        file_system, path = _resolve_hadoop_path(spark, location)
        file_system.delete(path, True)
        _owned_folders.discard(location)
    return removed


class TemporaryFolder:
    """A uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
