"""Assign consecutive row numbers in file order without shuffling the rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    unix_millis,
    xxhash64,
)

from eventmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_partitioned_by_null,
)

FILE_COL = "_file"
_ARRIVAL_COL = "_arrival"
_OFFSET_COL = "_offset"
SPLIT_COLUMNS = (_ARRIVAL_COL, FILE_COL, _OFFSET_COL)

# Broadcast the row number offsets for up to this many splits (128 TB of input, 20 MB of values).
_MAX_BROADCAST_SPLITS = 1_000_000
# monotonically_increasing_id() stores the partition id above this many row counter bits.
_COUNTER_BITS = 33


def with_split_metadata(scan: DataFrame) -> DataFrame:
    """Add columns that identify the input split of each row in a file scan.

    Files are ordered by path. Streams order by arrival (modification) time first, because that is
    the order in which files are assigned to micro-batches.
    """
    arrival = (
        unix_millis("_metadata.file_modification_time") if scan.isStreaming else lit(0)
    )
    return scan.withColumns(
        {
            _ARRIVAL_COL: arrival,
            FILE_COL: col("_metadata.file_path"),
            _OFFSET_COL: col("_metadata.file_block_start"),
        }
    )


def number_in_file_order(
    df: DataFrame,
    output_col: str,
    first: int = 1,
    null_partition_col: str | None = None,
) -> DataFrame:
    """Number rows from :func:`with_split_metadata` consecutively, however Spark splits the files.

    The files are read once and materialized with a per-task row counter. One offset per split,
    derived from the splits' row counts, then converts those counters into global row numbers.
    Rows where ``null_partition_col`` is null can be read without scanning the others.
    """
    counter = col(output_col)
    split_keys = {
        "_task": shiftright(output_col, _COUNTER_BITS),
        "_split": xxhash64(*SPLIT_COLUMNS),
    }
    with_ids = df.withColumn(output_col, monotonically_increasing_id()).withColumns(
        split_keys
    )
    materialized = (
        materialize_partitioned_by_null(with_ids, null_partition_col)
        if null_partition_col
        else materialize(with_ids)
    )
    # The aggregate has one row per split, so a single task can compute the running total.
    preceding_rows = F.sum("size").over(Window.orderBy(*SPLIT_COLUMNS)) - col("size")
    offsets, metrics = materialize_with_metrics(
        materialized.groupBy(*split_keys, *SPLIT_COLUMNS)
        .agg(count("*").alias("size"), F.min(output_col).alias(output_col))
        .select(*split_keys, (first + preceding_rows - counter).alias("_shift")),
        splits=count("*"),
    )
    if metrics["splits"] <= _MAX_BROADCAST_SPLITS:
        offsets = broadcast(offsets)
    # Every row has a match, but Spark can eliminate a left join when the row numbers are unused.
    return (
        materialized.join(offsets, list(split_keys), "left")
        .withColumn(output_col, counter + col("_shift"))
        .drop("_shift", *split_keys, *SPLIT_COLUMNS)
    )
