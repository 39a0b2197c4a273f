"""Deduplication and upsert operators for merging a batch into a keyed table."""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnull,
    when,
    zeroifnull,
)

from eventmart.errors import ConstraintError
from eventmart.operators import id_sets
from eventmart.operators.id_sets import IDS_PER_WORD, WORD_COL
from eventmart.sources.scratch import materialize_with_metrics

# Upper limit on the number of ids to broadcast (8 MB of values).
MAX_BROADCAST_IDS = 1_000_000


class IdRange(NamedTuple):
    """Id statistics of a batch. Callers that already have them can save the merge a scan."""

    size: int
    low: int | None
    high: int | None
    nulls: int = 0

    @classmethod
    def of(cls, batch_df: DataFrame, key: str) -> "IdRange":
        """Compute the id statistics of a batch."""
        return cls(
            *batch_df.agg(*id_range_columns(col(key)), count_if(isnull(key))).first()
        )


def id_range_columns(ids: Column) -> list[Column]:
    """Return the count, min and max aggregates of an :class:`IdRange` over the non-null ids."""
    return [count(ids), F.min(ids), F.max(ids)]


def top_n_per_key(
    rows: DataFrame,
    keys: list[str],
    order: Iterable[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their row number in ``rank_col``.

    Spark applies this limit in every task before the shuffle (a partial ``WindowGroupLimit``), so
    even a heavily skewed key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(rows: DataFrame, keys: list[str], order: Iterable[str]) -> DataFrame:
    """Deduplicate by key, keeping the earliest row."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def last_per_key(rows: DataFrame, keys: list[str], order: Iterable[str]) -> DataFrame:
    """Deduplicate by key, keeping the latest row."""
    return top_n_per_key(rows, keys, map(desc, order), 1, "_place").drop("_place")


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: list[str],
    last_by: Collection[str] = (),
) -> DataFrame:
    """Upsert ``batch_df`` into ``target_df``; with ``last_by``, use only the last row per key.

    A batch row replaces the entire target row, even with nulls or older values. No key is deleted.
    """
    unchanged_df = target_df.join(batch_df.select(*keys).distinct(), keys, "left_anti")
    upserts_df = last_per_key(batch_df, keys, last_by) if last_by else batch_df
    return upserts_df.select(*target_df.columns).unionByName(unchanged_df)


def prune_to_batch(target_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prune ``target_df`` to a superset of the rows whose id is in ``batch_df``, without a shuffle.

    Use it before an outer or anti join, where Spark cannot broadcast the batch and would shuffle
    all of ``target_df`` however small the batch is.
    """
    return _prune_by_ids(
        target_df, batch_df, key, IdRange.of(batch_df, key), MAX_BROADCAST_IDS
    )


def split_by_batch_keys(
    target_df: DataFrame, batch_df: DataFrame, key: str, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``target_df`` into the rows whose key is in the batch and the unmatched rows.

    The target is shuffled only if ``batch_size`` is too large to broadcast.
    """
    keys_df = (
        batch_df.select(key)
        if batch_size > MAX_BROADCAST_IDS
        else broadcast(batch_df.select(key))
    )
    return target_df.join(keys_df, key, "left_semi"), target_df.join(
        keys_df, key, "left_anti"
    )


def find_new_rows(
    batch_df: DataFrame,
    target_df: DataFrame,
    key: str,
    first_by: Collection[str] = (),
    broadcast_ids: int = MAX_BROADCAST_IDS,
    ids: IdRange | None = None,
) -> DataFrame:
    """Return the rows of ``batch_df`` whose integer id is not in ``target_df``.

    With ``first_by``, keep only the first row per id. Neither table is shuffled to find the new
    ids: the target is pruned as in :func:`prune_to_batch`, then compared by broadcast join for a
    small batch or by bitmap for a large one. A null id raises an error at any batch size.
    """
    ids = ids or IdRange.of(batch_df, key)
    if ids.nulls:
        raise ConstraintError(f"{key} is null in {ids.nulls} rows of the batch")
    pruned_ids_df = _prune_by_ids(
        target_df.select(key), batch_df, key, ids, broadcast_ids
    )
    if ids.size > broadcast_ids:
        return _find_new_rows_by_bitmap(batch_df, pruned_ids_df, key, first_by)
    # Safe to broadcast: the pruned ids are all in the batch, so their count is bounded by its size.
    new_rows_df = batch_df.join(broadcast(pruned_ids_df.distinct()), key, "left_anti")
    return first_per_key(new_rows_df, [key], first_by) if first_by else new_rows_df


def _prune_by_ids(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    ids: IdRange,
    broadcast_ids: int,
) -> DataFrame:
    """Filter to the batch's id range, which skips most files, or to a small batch's exact ids."""
    in_range_df = target_df.filter(col(key).between(ids.low, ids.high))
    if ids.size > broadcast_ids:
        return in_range_df
    return in_range_df.join(broadcast(batch_df.select(key).dropna()), key, "left_semi")


def _find_new_rows_by_bitmap(
    batch_df: DataFrame, target_df: DataFrame, key: str, first_by: Collection[str]
) -> DataFrame:
    """Compare id bitmaps first, so rows are shuffled only if some ids are duplicated or exist."""
    target_bitmap_df = id_sets.pack(target_df, key).select(
        WORD_COL, col("bits").alias("known")
    )
    new_bits = col("bits").bitwiseAND(bitwise_not(zeroifnull("known")))
    new_word_index = when(col("_new") != 0, col(WORD_COL))
    words_df, metrics = materialize_with_metrics(
        id_sets.pack(batch_df, key)
        .join(target_bitmap_df, WORD_COL, "left")
        .withColumn("_new", new_bits),
        repeats=bool_or(id_sets.has_duplicates()),
        known=bool_or(col("_new") != col("bits")),
        low=F.min(new_word_index) * IDS_PER_WORD,
        high=F.max(new_word_index) * IDS_PER_WORD + (IDS_PER_WORD - 1),
    )
    if metrics["known"]:
        batch_df = batch_df.filter(col(key).between(metrics["low"], metrics["high"]))
    if metrics["repeats"] and first_by:
        batch_df = first_per_key(batch_df, [key], first_by)
    if metrics["known"]:
        new_words_df = words_df.filter(col("_new") != 0).select(WORD_COL, "_new")
        is_new = col("_new").bitwiseAND(id_sets.bit_mask(col(key))) != 0
        batch_df = batch_df.join(
            new_words_df,
            (id_sets.word_index(key) == col(WORD_COL)) & is_new,
            "left_semi",
        )
    return batch_df
