"""Binary search of rows against a small sorted list, without a join or a shuffle."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema


class SortedList:
    """A sorted list of bounded size that is available to every task, such as range boundaries.

    Args:
        spark: The session of the DataFrames to be ranked.
        entries: The entries, in any order.
        by: The sort columns. The DataFrames to be ranked must have columns of the same names.
    """

    def __init__(self, spark: SparkSession, entries: pa.Table, by: Sequence[str]):
        schema = from_arrow_schema(entries.schema, prefer_timestamp_ntz=True)
        self.entries = spark.createDataFrame(entries, schema)
        self._size = entries.num_rows
        self._position = struct(*by) if len(by) > 1 else col(by[0])

    def with_rank(self, df: DataFrame, rank_col: str) -> DataFrame:
        """Add the number of entries less than or equal to each row's sort key.

        The binary search is unrolled into one projection per step so that it stays in codegen.
        """
        search_df = df.withColumns(
            {"_list": self._in_order(), "_position": self._position, rank_col: lit(0)}
        )
        for bit in reversed(range(self._size.bit_length())):
            step = 1 << bit
            should_advance = try_element_at("_list", col(rank_col) + step) <= col(
                "_position"
            )
            search_df = search_df.withColumn(
                rank_col, col(rank_col) + when(should_advance, step).otherwise(0)
            )
        # The explode blocks predicate pushdown. Spark would push a later filter on the rank through
        # every step, doubling the expression each time, but never pushes a filter below the
        # generator that produces its column.
        return search_df.select(*df.columns, explode(array(rank_col)).alias(rank_col))

    def _in_order(self) -> Column:
        """Return the ordered sort keys as a scalar subquery, which Spark evaluates only once."""
        # Wrap each sort key in a struct so that collect_list keeps nulls.
        sort_keys = collect_list(struct(self._position.alias("position")))
        return self.entries.coalesce(1).agg(sort_array(sort_keys)["position"]).scalar()
