"""Sampling-based skew detection and salted joins for hot keys."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

# Work is divided into splits: several per shuffle partition to balance the load, and more if a
# split would be too large for one task. A bounded sample is enough to choose the split boundaries.
_SPLITS_PER_PARTITION = 4
_MIN_ROWS_PER_SPLIT = 256
_MAX_ROWS_PER_SPLIT = 5_000_000
MAX_SPLITS = 65_536
SAMPLES_PER_SPLIT = 16

SALT_COL = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def collect_sorted_sample(rows: DataFrame, pieces: int | None = None) -> pa.Table:
    """Collect a sorted sample in which every ``SAMPLES_PER_SPLIT`` rows represent one split.

    ``pieces`` overrides the number of splits. The sample is capped at about a million rows, like
    the one Spark takes for a sort, and is empty if the input is too small to split. It affects only
    partitioning, never results.
    """
    row_count = rows.count()
    if pieces is None:
        splits_for_balance = (
            get_shuffle_partitions(rows.sparkSession) * _SPLITS_PER_PARTITION
        )
        splits_for_size = row_count // _MAX_ROWS_PER_SPLIT
        pieces = min(
            max(splits_for_balance, splits_for_size), row_count // _MIN_ROWS_PER_SPLIT
        )
    if pieces <= 1:
        return to_arrow_schema(rows.schema).empty_table()
    sample_size = min(pieces, MAX_SPLITS) * SAMPLES_PER_SPLIT
    sample_df = rows.sample(fraction=sample_size / max(row_count, sample_size), seed=0)
    return sample_df.orderBy(*rows.columns).limit(2 * sample_size).toArrow()


class HotKeys:
    """Detects the integer or string keys that span several splits of a table and salts their rows.

    Sampling an unfiltered table reads only its key column, and the result can be reused for any
    subset of that table.

    Attributes:
        join_keys: The columns for joining salted rows to a replicated lookup table.
        keys: The hot keys.
    """

    def __init__(self, rows: DataFrame, key: str, pieces: int | None = None):
        sample_counts = Counter(
            collect_sorted_sample(rows.select(key), pieces)[key].drop_null().to_pylist()
        )
        # Salt counts are powers of two, so a few set lookups cover any number of hot keys.
        keys_by_num_salts = defaultdict(list)
        for value, count in sample_counts.items():
            if count >= 2 * SAMPLES_PER_SPLIT:
                keys_by_num_salts[
                    2 ** math.ceil(math.log2(count / SAMPLES_PER_SPLIT))
                ].append(value)
        salt_cases = (
            when(col(key).isin(keys), num_salts)
            for num_salts, keys in keys_by_num_salts.items()
        )
        self._salts = coalesce(*salt_cases, lit(1))
        self.join_keys = [key, SALT_COL] if keys_by_num_salts else [key]
        self.keys = [value for values in keys_by_num_salts.values() for value in values]

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join any subset of the sampled table to a lookup with one row per key, salting hot keys.

        Unlike AQE skew handling, this also works when one side of the join is an aggregate.
        ``how`` may be any join type that does not emit unmatched lookup rows.
        """
        return (
            self.salt(rows, spread_by)
            .join(self.repeat(lookup_df), self.join_keys, how)
            .drop(SALT_COL)
        )

    def salt(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Salt the rows of each hot key by hashing ``spread_by``, which must vary within a key."""
        return self._with_salt(rows, pmod(xxhash64(spread_by), self._salts).cast("int"))

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        return self._with_salt(lookup_df, explode(sequence(lit(0), self._salts - 1)))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with a hot key and the remaining rows."""
        return rows.where(self._salts > 1), rows.where(self._salts == 1)

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return rows.withColumn(SALT_COL, salt) if SALT_COL in self.join_keys else rows


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of ``rows`` and join to ``lookup_df`` with :meth:`HotKeys.join`."""
    return HotKeys(rows, key).join(rows, lookup_df, spread_by, how)
