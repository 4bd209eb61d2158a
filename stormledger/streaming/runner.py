"""Run a streaming query with its checkpoint and tables stored under one folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormledger.sources.deliveries import Deliveries
from stormledger.sources.outage_files import Dataset
from stormledger.storage.files import SharedPath
from stormledger.storage.scratch import ScratchSpace
from stormledger.streaming.upserts import UpsertTable
from stormledger.warehouse.store import Warehouse
from stormledger.warehouse.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled jobs. With
    an ``interval`` such as "5 minutes" it keeps running on a processing-time trigger.
    """

    files_per_batch: int | None = 1000
    interval: str | None = None


def get_stream_table(
    warehouse: Warehouse, stream_name: str, table: Table
) -> UpsertTable:
    """Return a table of the named stream. It can be read while the stream is running."""
    return UpsertTable(
        warehouse.spark, _get_stream_folder(warehouse, stream_name), table
    )


class StreamJob:
    """A named streaming job that ingests a deliveries folder into a warehouse.

    A later run against the same warehouse resumes from the checkpoint.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        folder: str,
        warehouse_folder: str | None,
        pace: Pace,
    ) -> None:
        self.deliveries = Deliveries(spark, folder)
        self.warehouse = Warehouse.create(
            spark, warehouse_folder, self.deliveries.study
        )
        self._name = name
        self._pace = pace

    def raw(self, name: str) -> DataFrame:
        """Read a raw table as a streaming DataFrame."""
        return self.deliveries.read_stream(name, self._pace.files_per_batch)

    def staged(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's staging rows from both source layouts as one streaming DataFrame."""
        return self.deliveries.staged_stream(dataset, self._pace.files_per_batch)

    def table(self, table: Table) -> UpsertTable:
        """Return an upsert table maintained by this stream."""
        return get_stream_table(self.warehouse, self._name, table)

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID until the query terminates."""

        def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            scratch = ScratchSpace(self.warehouse.spark)
            with scratch.in_use():
                process_batch(batch_df, batch_id)
            scratch.free()

        checkpoint = _get_stream_folder(self.warehouse, self._name) / "_checkpoint"
        writer = stream_df.writeStream.foreachBatch(process_and_clean_up)
        writer = writer.option("checkpointLocation", str(checkpoint))
        if self._pace.interval:
            writer = writer.trigger(processingTime=self._pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _get_stream_folder(warehouse: Warehouse, stream_name: str) -> SharedPath:
    return warehouse.folder / "streams" / stream_name
