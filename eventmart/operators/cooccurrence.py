"""Pairwise co-occurrence counts of members within groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
)

from eventmart.operators.ordered import add_row_numbers
from eventmart.operators.skew import HotKeys, get_shuffle_partitions
from eventmart.sources.scratch import materialize

MEMBERS_PER_BLOCK = 256


def count_cooccurrences(
    memberships_df: DataFrame,
    group_col: str,
    member_col: str,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return one row per pair of members ``a`` < ``b`` that share a group.

    ``both`` counts the groups containing both members; ``with_a`` and ``with_b`` count those
    containing each one. ``memberships_df`` must be distinct. Only pairs that belong in the result
    are generated. Groups are split into blocks, and each pair of blocks in a group is a unit of
    work, so no single task has to hold a large group or generate all of its pairs.
    """
    blocks_df = materialize(_blocks(memberships_df, group_col, member_col, block_size))
    intra_block_df = blocks_df.select("_lower", col("_lower").alias("_upper"))
    upper_blocks_df = blocks_df.filter(col("_block") > 0).select(
        group_col,
        col("_lower").alias("_upper"),
        explode(sequence(lit(0), col("_block") - 1)).alias("_block"),
    )
    # An explicit partition count stops Spark from coalescing partitions: these rows are small, but
    # each one explodes into many pairs.
    cross_block_df = (
        upper_blocks_df.join(blocks_df, [group_col, "_block"])
        .select("_lower", "_upper")
        .repartition(
            get_shuffle_partitions(memberships_df.sparkSession), "_lower", "_upper"
        )
    )
    return (
        intra_block_df.union(cross_block_df)
        .select(inline("_lower").alias("a", "with_a"), "_upper")
        .select("a", "with_a", inline("_upper").alias("b", "with_b"))
        .filter(col("a") < col("b"))
        .groupBy("a", "b", "with_a", "with_b")
        .count()
        .select("a", "b", col("count").alias("both"), "with_a", "with_b")
    )


def _blocks(
    memberships_df: DataFrame, group_col: str, member_col: str, block_size: int
) -> DataFrame:
    """Split each group's members, in ascending order, into blocks.

    Each member is stored with its group count, which avoids a join on the pairs.
    """
    numbered_df = add_row_numbers(
        memberships_df, [group_col], [member_col], "_place", first=0
    )
    return (
        HotKeys(memberships_df, member_col)
        .join(
            numbered_df, memberships_df.groupBy(member_col).count(), spread_by=group_col
        )
        .groupBy(group_col, floor(col("_place") / block_size).alias("_block"))
        .agg(collect_list(struct(member_col, "count")).alias("_lower"))
    )
