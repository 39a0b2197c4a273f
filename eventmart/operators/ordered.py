"""Skew-resistant window functions over ordered groups of any size.

A plain window sends a whole group to one task. Here the rows are range-partitioned by group and
sort key into slices of similar size, and the window runs within each slice. Only groups that span
a slice boundary need extra work: a per-slice aggregate is carried forward into their later slices.

A row's slice depends only on its values, so task retries are deterministic.
Rows with equal sort keys share a slice; end ``order_by`` with a unique column to split those too.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from eventmart.operators.search import SortedList
from eventmart.operators.skew import SAMPLES_PER_SPLIT, collect_sorted_sample

_GROUP_COL = "_group"
_SLICE_COL = "_slice"
_TARGET_SLICE_COL = "_into_slice"
_SLICE_AGG_COL = "_in_slice"
_CARRY_COL = "_carried"


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    first: int = 1,
    slices: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group. Without ``keys``, all rows form one group."""
    counted_df = add_preceding_sum(df, keys, order_by, lit(1), output_col, slices)
    return counted_df.withColumn(output_col, col(output_col) + first)


def add_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of the group (0 for its first row)."""
    aggregated_df = _aggregate_preceding(
        df, keys, order_by, amount, F.sum, F.sum(amount), slices
    )
    total = zeroifnull(_SLICE_AGG_COL) + zeroifnull(_CARRY_COL)
    return aggregated_df.select(*df.columns, total.alias(output_col))


def add_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows of the group.

    A struct of columns is never null, so passing one returns their values from the previous row.
    """

    def last_non_null(column: Column) -> Column:
        return last(column, ignorenulls=True)

    last_in_slice = max_by(value, when(value.isNotNull(), struct(*order_by)))
    aggregated_df = _aggregate_preceding(
        df, keys, order_by, value, last_non_null, last_in_slice, slices
    )
    return aggregated_df.select(
        *df.columns, coalesce(_SLICE_AGG_COL, _CARRY_COL).alias(output_col)
    )


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    agg_fn: Callable[[Column], Column],
    slice_agg: Column,
    slices: int | None,
) -> DataFrame:
    """Aggregate ``value`` over preceding rows, separately for a row's own and earlier slices."""
    running_agg = agg_fn(value).over(_preceding_window([*keys, _SLICE_COL], order_by))
    sample = collect_sorted_sample(df.select(*keys, *order_by), slices)
    boundary_rows = sample.take(
        np.arange(SAMPLES_PER_SPLIT, len(sample), SAMPLES_PER_SPLIT)
    )
    if not boundary_rows.num_rows:
        # The row count is known to be too small to split, so use a single slice.
        single_slice_df = df.repartition(1).withColumn(_SLICE_COL, spark_partition_id())
        return single_slice_df.withColumns(
            {_SLICE_AGG_COL: running_agg, _CARRY_COL: lit(None)}
        )

    slice_ids = pa.array(range(1, boundary_rows.num_rows + 1), pa.int32())
    entries = boundary_rows.append_column(_TARGET_SLICE_COL, slice_ids)
    boundaries = SortedList(df.sparkSession, entries, by=[*keys, *order_by])
    group_key = struct(*keys) if keys else lit("all")

    # Both broadcasts are bounded: they have one row per boundary, and the boundary count is capped.
    boundaries_df = boundaries.entries.select(
        group_key.alias(_GROUP_COL), _TARGET_SLICE_COL, lit(True).alias("_is_cut")
    )
    same_group = group_key == col(_GROUP_COL)
    split_groups_df = (
        df.join(broadcast(boundaries_df), same_group, "left_semi") if keys else df
    )
    slice_aggs_df = (
        boundaries.with_rank(split_groups_df.filter(value.isNotNull()), _SLICE_COL)
        .groupBy(
            group_key.alias(_GROUP_COL), (col(_SLICE_COL) + 1).alias(_TARGET_SLICE_COL)
        )
        .agg(slice_agg.alias(_CARRY_COL))
    )
    carry_df = broadcast(
        slice_aggs_df.unionByName(boundaries_df, allowMissingColumns=True)
        .withColumn(
            _CARRY_COL,
            agg_fn(col(_CARRY_COL)).over(
                Window.partitionBy(_GROUP_COL).orderBy(_TARGET_SLICE_COL)
            ),
        )
        .filter("_is_cut")
    )
    return (
        boundaries.with_rank(df, _SLICE_COL)
        .withColumn(_SLICE_AGG_COL, running_agg)
        .join(
            carry_df, same_group & (col(_SLICE_COL) == col(_TARGET_SLICE_COL)), "left"
        )
    )


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
