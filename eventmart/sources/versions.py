"""Versioned JSON manifests that record which output folders are current.

Jobs write to new folders and then commit the next manifest. Readers use the latest manifest, so a
job's output becomes visible atomically and a failed job needs no cleanup.
"""

import json
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession

from eventmart.errors import ConcurrentWriteError
from eventmart.sources import files

# Spark can read several partitioned folders together only if they are named like partitions too.
RUN_PREFIX = "run=v"


def new_run_folder(parent: str, version: int) -> str:
    """Return an output folder path for ``version`` that is unique to this attempt."""
    return files.new_owned_folder(parent, f"{RUN_PREFIX}{version}")


def parse_run_version(folder: str) -> int:
    """Extract the version from a :func:`new_run_folder` path."""
    return int(PurePosixPath(folder).name.removeprefix(RUN_PREFIX).partition("-")[0])


def get_latest_version(spark: SparkSession, location: str) -> int:
    """Return the latest version under ``location``, or 0 if none has been published."""
    path = files.get_last_match(spark, f"{location}/_versions/*.json")
    return int(PurePosixPath(path).stem) if path else 0


def list_manifests(spark: SparkSession, location: str) -> dict[int, str]:
    """Return the manifest path of each version, oldest first."""
    paths = files.glob_paths(spark, f"{location}/_versions/*.json")
    return {int(PurePosixPath(path).stem): path for path in paths}


def read(spark: SparkSession, location: str, version: int) -> dict[str, Any]:
    """Read the manifest of a version. Version 0 has an empty manifest."""
    return (
        json.loads(files.read_text(spark, _path(location, version))) if version else {}
    )


def publish(
    spark: SparkSession, location: str, version: int, manifest: dict[str, Any]
) -> None:
    """Commit ``manifest`` as ``version``, failing if another job already published that version."""
    if not files.create(
        spark, _path(location, version), json.dumps(manifest, indent=1).encode()
    ):
        raise ConcurrentWriteError(
            f"another job published version {version} of {location}"
        )


def _path(location: str, version: int) -> str:
    return f"{location}/_versions/{version:012d}.json"
