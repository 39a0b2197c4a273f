"""Aggregate tables maintained incrementally from a stream, including arbitrarily late data.

A watermark would drop late rows, and one bad timestamp could advance it by years. Instead, each
micro-batch is aggregated separately and merged into the table. Executors hold no state.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from eventmart.operators.merge import split_by_batch_keys
from eventmart.sources.scratch import materialize_with_metrics
from eventmart.sources.warehouse import Transaction
from eventmart.streaming.runner import StreamJob
from eventmart.tables import Table


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate table and the function that merges its partial aggregates by ``key``."""

    table: Table
    key: str
    combine: Callable[[DataFrame], DataFrame]

    def maintain(
        self,
        job: StreamJob,
        stream_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Run the stream, merging ``aggregate(batch_df)`` into the table for each micro-batch."""
        job.run(
            stream_df,
            self.table,
            lambda txn, batch_df, _: self._add(txn, aggregate(batch_df)),
        )

    def merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge ``updates_df`` into ``existing_df``, re-aggregating only the affected keys."""
        updates_df, metrics = materialize_with_metrics(
            updates_df.select(*existing_df.columns), size=count("*")
        )
        matched_df, unmatched_df = split_by_batch_keys(
            existing_df, updates_df, self.key, metrics["size"]
        )
        combined_df = self.combine(matched_df.unionByName(updates_df))
        return unmatched_df.unionByName(combined_df.select(*existing_df.columns))

    def _add(self, txn: Transaction, df: DataFrame) -> None:
        if txn.folders(self.table):
            df = self.merged(txn.read(self.table), df)
        txn.replace(self.table, df)
