"""Run streaming queries that write to the warehouse with exactly-once semantics."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventmart.errors import StreamCheckpointError
from eventmart.sources import files, scratch
from eventmart.sources.warehouse import Transaction, Warehouse
from eventmart.tables import Table


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job that writes to a warehouse and resumes from its checkpoint.

    Attributes:
        warehouse: The warehouse that stores the job's tables and checkpoint.
        name: A unique name that identifies the job's checkpoint.
        every: A trigger interval such as ``"5 minutes"``, to run until stopped. If omitted, the
            job processes all available data and terminates.
    """

    warehouse: Warehouse
    name: str
    every: str | None = None

    def run(
        self,
        stream_df: DataFrame,
        target: Table,
        process_batch: Callable[[Transaction, DataFrame, int], object],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch(txn, batch_df, batch_id)`` and commit for each micro-batch.

        Spark replays interrupted micro-batches. The last applied batch ID is committed atomically
        with the data, so a replay of an already committed batch is detected and skipped.
        """
        with self.warehouse.publishing() as txn:
            txn.create(target)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            progress = {"stream": self._stream_id(), "batch": batch_id}
            with scratch.scope(), self.warehouse.publishing() as txn:
                if self._was_applied(progress, txn):
                    # A stateful query only commits its state when the batch is evaluated.
                    batch_df.write.format("noop").mode("append").save()
                else:
                    process_batch(txn, batch_df, batch_id)
                    txn.marks[self._mark] = progress

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
            .awaitTermination()
        )

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the streaming query."""
        return f"{self.warehouse.location}/_streams/{self.name}"

    @property
    def _mark(self) -> str:
        return f"streams/{self.name}"

    def _stream_id(self) -> str:
        metadata = files.read_text(self.warehouse.spark, f"{self.checkpoint}/metadata")
        return json.loads(metadata)["id"]

    def _was_applied(self, progress: dict, txn: Transaction) -> bool:
        last_commit = txn.marks.get(self._mark)
        if last_commit and last_commit["stream"] != progress["stream"]:
            raise StreamCheckpointError(
                f"{self.checkpoint} was lost or replaced; going on would take in old files again"
            )
        return last_commit is not None and progress["batch"] <= last_commit["batch"]
