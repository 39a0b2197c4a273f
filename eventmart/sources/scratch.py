"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of a plan and tells Spark its true size,
so Spark itself decides whether it is small enough to broadcast. Adaptive execution can also split
the hot keys of a join between written tables, which it cannot where a side is an aggregate.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from eventmart.errors import WarehouseError
from eventmart.functions.nulls import null_indicator
from eventmart.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEGACY_PARQUET_CONF = "spark.sql.parquet.writeLegacyFormat"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(64 * 2**20)}

_folders_in_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")


def create_scoped_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is deleted when the enclosing :func:`scope` or the application exits."""
    folder = _make_folder(spark, purpose)
    _folders_in_scope.get([]).append(folder)
    return folder.location


def create_app_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is kept until the application exits, even inside a :func:`scope`."""
    return _make_folder(spark, purpose).location


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    folders: list[TemporaryFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each action in the block as soon as the action completes.

    Otherwise they stay on the executors' disks until garbage collection triggers their cleanup.
    """
    return _temporarily_enable_conf(spark, _SHUFFLE_CLEANUP_CONF)


def legacy_parquet_format(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, write arrays without nulls in Parquet's faster two-level list format."""
    return _temporarily_enable_conf(spark, _LEGACY_PARQUET_CONF)


@contextmanager
def _temporarily_enable_conf(spark: SparkSession, setting: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


class MaterializationSlot:
    """Holds one materialized table at a time; storing a new table deletes the previous one.

    A loop that stores each iteration here keeps at most two tables on disk. The table belongs to
    the scope in which the slot was created, so a slot also lets a result outlive an inner scope.
    Any ``options`` are passed to the Parquet writer.
    """

    def __init__(self, options: Mapping[str, str] | None = None) -> None:
        self._options = options or {}
        self._scope = _folders_in_scope.get([])
        self._held: TemporaryFolder | None = None

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` and replace the current table, which ``rows`` may read from.

        Filtering the result on a ``partition_by`` column benefits from partition pruning.
        """
        spark = rows.sparkSession
        folder = _make_folder(spark, "rows")
        self._scope.append(folder)
        writer = rows.write.mode("append").options(**self._options)
        writer.parquet(folder.location, partitionBy=partition_by or None)
        if self._held:
            self._held.remove()
        self._held = folder
        return spark.read.schema(rows.schema).parquet(folder.location)

    def store_measured(
        self, rows: DataFrame, **totals: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`store`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        metric_exprs = (expr.alias(name) for name, expr in totals.items())
        return self.store(rows.observe(observation, *metric_exprs)), observation.get


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to scratch space and return a DataFrame that reads them back."""
    return MaterializationSlot().store(rows, *partition_by)


def materialize_with_metrics(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return MaterializationSlot().store_measured(rows, **totals)


def materialize_partitioned_by_null(rows: DataFrame, column: str) -> DataFrame:
    """Like :func:`materialize`, but write the rows where ``column`` is null to separate files.

    A filter for those rows can then skip all other files using Parquet statistics.
    """
    flagged = rows.withColumn("_is_null", null_indicator(rows[column]))
    conf = rows.sparkSession.conf
    previous_value = conf.get(_MAX_FILE_WRITERS_CONF)
    # A task falls back to sorting only once this many writers are open, and it opens at most two.
    # With half-size row groups, the two writers buffer no more than a single one would.
    conf.set(_MAX_FILE_WRITERS_CONF, "3")
    try:
        return (
            MaterializationSlot(_ROW_GROUP_OPTIONS)
            .store(flagged, "_is_null")
            .drop("_is_null")
        )
    finally:
        conf.set(_MAX_FILE_WRITERS_CONF, previous_value)


def _make_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_scratch_root(spark), f"eventmart-{purpose}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise WarehouseError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
