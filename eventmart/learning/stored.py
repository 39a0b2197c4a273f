"""JSON persistence for small models."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from eventmart.sources import files


class JsonSerializable:
    """Base class for dataclasses that are persisted as small JSON files."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write to a new JSON file. Raise ``FileExistsError`` if ``path`` already exists."""
        if not files.create(spark, path, json.dumps(asdict(self)).encode()):
            raise FileExistsError(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance from a file written by :meth:`save`."""
        return cls(**json.loads(files.read_text(spark, path)))
