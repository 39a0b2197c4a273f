"""Exact sets of integer ids, stored as bitmaps with one 64-bit word per row.

Sequential ids fill the words densely, and each task pre-aggregates its own rows. Comparing two
large tables by id therefore shuffles only the bitmaps, a small fraction of the size of the ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    shiftright,
    zeroifnull,
)

WORD_COL = "_word"
IDS_PER_WORD = 64
_BIT_INDEX_BITS = 6


def pack(df: DataFrame, key: str) -> DataFrame:
    """Pack ids into one row per non-empty word, with its ``bits`` and its count of input ``rows``."""
    return df.groupBy(word_index(key).alias(WORD_COL)).agg(
        bit_or(bit_mask(col(key))).alias("bits"), count("*").alias("rows")
    )


def has_duplicates() -> Column:
    """Return a predicate matching the :func:`pack` words built from duplicate or null ids."""
    return col("rows") > zeroifnull(bit_count("bits"))


def word_index(key: str) -> Column:
    """Return the index of the word that holds an id."""
    return shiftright(key, _BIT_INDEX_BITS)


def bit_mask(position: Column) -> Column:
    """Return a word with a single bit set, indexed by the lowest six bits of ``position``."""
    shift = position.bitwiseAND(IDS_PER_WORD - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), shift)
