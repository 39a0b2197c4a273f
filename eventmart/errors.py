"""Exceptions that abort a job. Nothing is published when one of them is raised."""

from collections.abc import Iterable


class WarehouseError(Exception):
    """Base class for this package's exceptions."""


class MissingColumnsError(WarehouseError):
    """An input lacks required columns; ``columns`` holds their sorted names."""

    def __init__(self, origin: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"{origin} lacks the required columns {self.columns}")


class ConstraintError(WarehouseError):
    """Rows violate the target table's key or NOT NULL constraints."""


class MissingTableError(WarehouseError):
    """A table was read before any job created it."""


class ConcurrentWriteError(WarehouseError):
    """Another job published while this one was running. It is safe to retry."""


class StreamCheckpointError(WarehouseError):
    """A stream's checkpoint is inconsistent with the rows it has written."""
