"""File I/O from within Spark tasks, on any filesystem that Arrow supports (HDFS, S3, ...)."""

import io
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from eventmart.errors import WarehouseError
from eventmart.sources import files

_BUFFER_BYTES = 2**20


class CorruptFileError(WarehouseError):
    """Raised when a file is truncated, fails a checksum or has an invalid format."""


def prepare_output_folder(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of an output directory, raising if it is not empty."""
    if files.exists(spark, f"{location}/*"):
        raise FileExistsError(f"{location} is not empty")
    return files.qualify_path(spark, location)


def part_file_name(file_index: int) -> str:
    """Return a part file name for the current task. Names sort by partition, then file index."""
    return f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}"


@contextmanager
def creating(location: str) -> Iterator[NativeFile]:
    """Write a file atomically, so that it becomes visible only when complete.

    Each task attempt writes to its own hidden temporary file. A failed attempt leaves nothing
    visible to readers, and a retry overwrites the output of the earlier attempt.
    """
    filesystem, path = _resolve_filesystem(location)
    directory, name = posixpath.split(path)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_for_seeking(location: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def open_buffered_reader(location: str) -> io.BufferedReader:
    """Open a buffered reader for many small, mostly sequential reads."""
    return io.BufferedReader(open_for_seeking(location), _BUFFER_BYTES)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path, URI-encoding first because Spark paths are unescaped."""
    return fs.FileSystem.from_uri(quote(location, safe=":/@"))
