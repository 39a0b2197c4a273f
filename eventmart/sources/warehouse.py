"""A versioned warehouse of plain Parquet directories, updated using write-audit-publish.

Every write goes to a new directory, ``<location>/<layer>/<table>/run=<id>``, and each version's
manifest lists the directories that make up each table. Published files are immutable.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from eventmart.errors import MissingTableError
from eventmart.functions.times import to_event_date
from eventmart.operators import constraints
from eventmart.sources import files, versions
from eventmart.sources.versions import RUN_PREFIX
from eventmart.tables import Table

DATE_COL = "event_date"

# Date partitions prune time lookups; within a partition, file statistics prune by type and user.
# event_id comes last so that a skewed (date, type, user) group can still be split across files.
_CLUSTERING_COLUMNS = (DATE_COL, "event_type", "user_id", "event_id")
# A Bloom filter, sized per row group, lets user_id lookups skip row groups. Dictionary encoding is
# disabled because Parquet omits the filter when the column is fully dictionary-encoded.
_USER_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#user_id": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#user_id": 10,
    "parquet.enable.dictionary#user_id": False,
}


class Snapshot:
    """A view of all tables as of one version, isolated from later publishes.

    Attributes:
        marks: Checkpoint state that restartable jobs commit atomically with their data.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = location
        self.version = (
            versions.get_latest_version(spark, location) if version is None else version
        )
        manifest = versions.read(spark, location, self.version)
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._definitions: dict[str, dict] = manifest.get("definitions", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        return {
            name: Table(**definition | {"required": tuple(definition["required"])})
            for name, definition in self._definitions.items()
        }

    def home(self, table: Table) -> str:
        """Return the base path under which ``table`` is written."""
        return f"{self.location}/{table.name.replace('.', '/')}"

    def folders(self, table: Table) -> list[str]:
        """Return all data paths of ``table``."""
        return self.attached(table) + self._runs(table)

    def attached(self, table: Table) -> list[str]:
        """Return the external paths among :meth:`folders`, which the warehouse did not write."""
        return [
            path for path in self._entries(table) if not path.startswith(RUN_PREFIX)
        ]

    def read(
        self, table: Table, days: Column | None = None, skip: Collection[str] = ()
    ) -> DataFrame:
        """Read ``table`` as a DataFrame.

        Args:
            table: The table to read.
            days: For an event table, a predicate on ``event_date``. If the table is partitioned
                or sorted by date, files or pages for other dates are pruned.
            skip: Paths to exclude. Pass an earlier version's paths to read only rows added since.
        """
        external_paths = [path for path in self.attached(table) if path not in skip]
        run_paths = [path for path in self._runs(table) if path not in skip]
        dfs = [
            self.spark.read.schema(table.schema).parquet(path)
            for path in external_paths
        ]
        if run_paths:
            schema = (
                f"{table.schema}, {DATE_COL} date"
                if table.sorted_by_day
                else table.schema
            )
            reader = self.spark.read.schema(schema).option("basePath", self.home(table))
            dfs.append(reader.parquet(*run_paths))
        if not dfs:
            null_cols = (
                lit(None).cast(dtype).alias(name)
                for name, dtype in table.columns.items()
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        if days is not None:
            dfs = [_filter_by_dates(df, days) for df in dfs]
        return reduce(DataFrame.union, (df.select(*table.columns) for df in dfs))

    def seen_by(self, job_name: str, table: Table) -> set[str] | None:
        """Return the paths of ``table`` that the job has already processed and can skip.

        Return None if a full refresh is needed: the job never ran or the table was rewritten since.
        """
        processed = self.marks.get(f"seen/{job_name}/{table.name}")
        return (
            set(processed)
            if processed is not None and set(processed) <= set(self.folders(table))
            else None
        )

    def is_up_to_date(self, job_name: str, table: Table) -> bool:
        """Return whether the job has processed the current contents of ``table``."""
        return self.seen_by(job_name, table) == set(self.folders(table))

    def _entries(self, table: Table) -> list[str]:
        if table.name not in self._folders:
            raise MissingTableError(f"{self.location} has no table {table.name}")
        return self._folders[table.name]

    def _runs(self, table: Table) -> list[str]:
        base_path = self.home(table)
        return [
            f"{base_path}/{name}"
            for name in self._entries(table)
            if name.startswith(RUN_PREFIX)
        ]


class Transaction(Snapshot):
    """The uncommitted next version of the warehouse. Its writes are visible only to itself."""

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not already exist."""
        for table in tables:
            self._definitions.setdefault(table.name, asdict(table))
            self._folders.setdefault(table.name, [])

    def attach(self, table: Table, path: str) -> None:
        """Add existing Parquet data to ``table`` without copying or validating it."""
        self.create(table)
        self._folders[table.name].append(files.qualify_path(self.spark, path))

    def clear(self, table: Table) -> None:
        """Truncate ``table``."""
        self.create(table)
        self._folders[table.name] = []

    def replace(self, table: Table, df: DataFrame, check_key: bool = True) -> int:
        """Overwrite ``table`` with ``df``, which may be derived from it; return the row count."""
        row_count, entries = self._write(table, df, check_key, is_whole=True)
        self._folders[table.name] = entries
        return row_count

    def append(self, table: Table, df: DataFrame, check_key: bool = True) -> int:
        """Append ``df`` and return its row count. Its keys must not already exist in ``table``."""
        row_count, entries = self._write(table, df, check_key, is_whole=False)
        self._folders[table.name] += entries
        return row_count

    def mark_seen(self, job_name: str, *tables: Table) -> None:
        """Record that the job has processed the tables' current paths; see :meth:`seen_by`."""
        for table in tables:
            self.marks[f"seen/{job_name}/{table.name}"] = self.folders(table)

    def jobs_up_to_date(self, table: Table) -> list[str]:
        """Return the names of the jobs that have processed the current contents of ``table``."""
        job_names = {key.split("/")[1] for key in self.marks if key.startswith("seen/")}
        return [
            job_name
            for job_name in sorted(job_names)
            if self.is_up_to_date(job_name, table)
        ]

    def note(self) -> dict[str, Any]:
        """Return the version manifest to publish for this transaction."""
        manifest = {
            "definitions": self._definitions,
            "folders": self._folders,
            "marks": self.marks,
        }
        return deepcopy(manifest)

    def _write(
        self, table: Table, df: DataFrame, check_key: bool, is_whole: bool
    ) -> tuple[int, list[str]]:
        """Write ``df`` to a new run directory and validate the table's constraints.

        Nulls are counted during the write. The uniqueness check re-reads the key column, so callers
        that have just grouped by the key disable it.
        """
        self.create(table)
        run_path = versions.new_run_folder(self.home(table), self.version + 1)
        df = df.select(
            *(col(name).cast(dtype) for name, dtype in table.columns.items())
        )
        observation = Observation()
        metrics = [count("*").alias("_rows"), *constraints.null_counts(table.required)]
        if table.by_day:
            # Range partitioning keeps a date's files from overlapping, but its sampling computes
            # the input twice. Appends therefore only rebalance by date; Spark splits skewed dates.
            df = _with_event_date(df)
            range_df = df.repartitionByRange(*_CLUSTERING_COLUMNS)
            rebalanced_df = df.hint("rebalance", DATE_COL)
            partitioned_df = range_df if is_whole else rebalanced_df
            clustered_df = partitioned_df.observe(
                observation, *metrics
            ).sortWithinPartitions(*_CLUSTERING_COLUMNS)
            clustered_df.write.options(**_USER_BLOOM_FILTER_OPTIONS).partitionBy(
                DATE_COL
            ).parquet(run_path)
        elif table.sorted_by_day:
            dated_df = _with_event_date(df).observe(observation, *metrics)
            dated_df.sortWithinPartitions(DATE_COL, "user_id").write.options(
                **_USER_BLOOM_FILTER_OPTIONS
            ).parquet(run_path)
        else:
            df.observe(observation, *metrics).write.parquet(run_path)

        null_counts = dict(observation.get)
        row_count = null_counts.pop("_rows")
        constraints.raise_on_nulls(table.name, null_counts)
        if row_count and check_key and table.key:
            written_df = self.spark.read.schema(table.schema).parquet(run_path)
            constraints.enforce_key(written_df, table.key, table.name)
        return row_count, [run_path.rpartition("/")[2]] if row_count else []


class Warehouse:
    """A warehouse at a storage location. Supports one writer at a time and concurrent readers.

    Attributes:
        after_publish: Callback given the old and new snapshots whenever this instance publishes.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.after_publish: Callable[[Snapshot, Snapshot], None] | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot, by default the latest. Use one for consistent reads across tables."""
        return Snapshot(self.spark, self.location, version)

    def read(self, table: Table, days: Column | None = None) -> DataFrame:
        """Read the latest published version of a table; see :meth:`Snapshot.read`."""
        return self.snapshot().read(table, days)

    def draft(self) -> Transaction:
        """Begin a transaction on top of the latest version."""
        return Transaction(self.spark, self.location)

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it atomically. Nothing is published if the block fails."""
        txn = self.draft()
        initial_manifest = txn.note()
        yield txn
        if txn.note() != initial_manifest:
            versions.publish(self.spark, self.location, txn.version + 1, txn.note())
            if self.after_publish:
                self.after_publish(
                    self.snapshot(txn.version), self.snapshot(txn.version + 1)
                )


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn(DATE_COL, to_event_date("event_ts"))


def _filter_by_dates(events: DataFrame, days: Column) -> DataFrame:
    """Filter on the stored date for pruning, then on the derived date for files that lack it."""
    if DATE_COL in events.columns:
        events = events.filter(days | isnull(DATE_COL))
    return _with_event_date(events).filter(days)
