"""Test helpers for building and collecting small DataFrames."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventmart import Warehouse
from eventmart.tables import Table, to_ddl
from tests.awkward_data import ARROW_TYPES

BASE_TIMESTAMP = datetime(2024, 1, 1)


def make_ts(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00."""
    return BASE_TIMESTAMP + timedelta(**offset)


def create_df(spark: SparkSession, columns: dict[str, str], rows) -> DataFrame:
    """Create a DataFrame from a mapping of column names to types and the given rows."""
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), to_ddl(columns))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(record.values()) for record in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def count_values(df: DataFrame, column: str) -> dict:
    """Count the occurrences of each value in a column."""
    return dict(Counter(collect_values(df, column)))


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def store(warehouse: Warehouse, table: Table, rows) -> None:
    """Overwrite a table with ``rows``, skipping the key check."""
    with warehouse.publishing() as transaction:
        transaction.replace(
            table, create_df(warehouse.spark, table.columns, rows), check_key=False
        )


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run ``job`` and return the Spark metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = sorted({stage_id for info in jobs for stage_id in info.stageIds})
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of input records read by its file scans."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, job))
