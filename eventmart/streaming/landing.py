"""Streaming file sources for landing directories.

Files are processed in modification-time order and must appear atomically, for example by being
renamed into place. Deliveries may be subdirectories.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from eventmart.functions.cells import Layout
from eventmart.sources import csv_files
from eventmart.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat
from eventmart.tables import to_ddl


def csv_stream(
    spark: SparkSession,
    path: str,
    layout: Layout,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    files_per_batch: int | None = None,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Stream typed rows from CSV files sharing one ``header``, by default the ``layout`` columns."""
    reader = _create_stream_reader(spark, files_per_batch)
    return csv_files.read_rows(reader, path, header or list(layout), layout, csv_format)


def parquet_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files, using ``columns`` as the schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(columns))
        .parquet(path)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest; old files must still load.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
