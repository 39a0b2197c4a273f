"""Run this package's Python functions in Spark tasks, using batches of bounded byte size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from eventmart.sources import files, scratch

_BATCH_BYTES = 2**21
_PACKAGE_DIR = Path(__file__).parents[1]
_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def map_values(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: DataType | str,
) -> Column:
    """Apply a function to a column as an Arrow UDF.

    ``func`` is broadcast, so it may hold a model or vocabulary of bounded size.
    """
    broadcast_func = _broadcast_function(spark, func)

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_func.value, _split_large_batches(batches))

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return map_batches.asNondeterministic()(column)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which is broadcast to the executors."""
    broadcast_func = _broadcast_function(df.sparkSession, func)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batch_rows(broadcast_func.value(_iter_tuples(batches))):
            yield pa.record_batch(list(zip(*results)), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    _ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into batches of roughly ``_BATCH_BYTES``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) if isinstance(value, bytes | str) else 8 for value in row
        )
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _broadcast_function(spark: SparkSession, func: Callable) -> Broadcast:
    """Broadcast ``func`` so that workers reuse it, along with its caches, across tasks."""
    _ship_package(spark)
    return spark.sparkContext.broadcast(func)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application so that they can import it.

    A package running from an archive is skipped, as it has already been distributed.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if _PACKAGE_DIR.is_dir() and sc.applicationId not in _shipped_to:
            location = f"{scratch.create_app_folder(spark, 'code')}/{_PACKAGE_DIR.name}-tasks.zip"
            files.create(spark, location, _zip_package())
            sc.addPyFile(files.qualify_path(spark, location))
            _shipped_to.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def _split_large_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Recursively halve batches until each fits in ``_BATCH_BYTES`` or has a single row."""
    for batch in batches:
        if batch.nbytes <= _BATCH_BYTES or len(batch) == 1:
            yield batch
        else:
            half = len(batch) // 2
            yield from _split_large_batches([batch.slice(0, half), batch.slice(half)])


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in _split_large_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))
