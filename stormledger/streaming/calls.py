"""Streaming aggregations of service calls, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.columns import sum_columns
from stormledger.model import facts
from stormledger.operators.picking import first_per_key
from stormledger.reports.calls import count_by_hour
from stormledger.sources.outage_files import CALLS
from stormledger.streaming.runner import Pace, StreamJob, get_stream_table
from stormledger.warehouse.store import Warehouse
from stormledger.warehouse.tables import (
    YEAR_PARTITION_COLUMNS,
    STAGING_CALLS,
    TIMESTAMP_TYPE,
    Table,
)

_FIRST_CALLS_STREAM = "first_calls"
_CALL_LOAD_STREAM = "hourly_call_load"

FIRST_CALL = Table(
    "first_call",
    {
        "file_year": "int",
        "occurrence_no": "string",
        "calls": "bigint",
        **{field: STAGING_CALLS.columns[field] for field in facts.CALL_FIELDS},
    },
    keys=(("occurrence_no", "file_year"),),
    partitions=YEAR_PARTITION_COLUMNS,
)

HOURLY_CALL_LOAD = Table(
    "hourly_call_load",
    {
        "municipality_code": "string",
        "hour_start": TIMESTAMP_TYPE,
        "calls": "bigint",
        "open_calls": "bigint",
    },
    keys=(("hour_start", "municipality_code"),),
    partitions=("hour_start",),
)


def stream_first_calls(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the earliest call per occurrence and return the target table.

    An earlier call replaces the stored one regardless of how late it arrives.
    """
    job = StreamJob(_FIRST_CALLS_STREAM, spark, folder, warehouse_folder, pace)
    target_table = job.table(FIRST_CALL)

    def merge_batch(calls: DataFrame, batch_id: int) -> None:
        target_table.merge(facts.first_calls(calls), batch_id, _combine_first_calls)

    job.run(job.staged(CALLS).select(*facts.CALL_INPUTS), merge_batch)
    return read_first_calls(job.warehouse)


def stream_hourly_call_load(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain hourly call counts per municipality for the duty manager and return the table.

    Late-arriving calls are counted in the hour in which they started.
    """
    job = StreamJob(_CALL_LOAD_STREAM, spark, folder, warehouse_folder, pace)
    target_table = job.table(HOURLY_CALL_LOAD)

    def merge_batch(calls: DataFrame, batch_id: int) -> None:
        target_table.merge(count_by_hour(calls), batch_id, _sum_hourly_counts)

    job.run(
        job.staged(CALLS).select("municipality_code", "started_at", "ended_at"),
        merge_batch,
    )
    return read_hourly_call_load(job.warehouse)


def read_first_calls(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by ``stream_first_calls``."""
    return get_stream_table(warehouse, _FIRST_CALLS_STREAM, FIRST_CALL).read()


def read_hourly_call_load(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by ``stream_hourly_call_load``."""
    return get_stream_table(warehouse, _CALL_LOAD_STREAM, HOURLY_CALL_LOAD).read()


def _combine_first_calls(candidates: DataFrame) -> DataFrame:
    total_calls = F.sum("calls")
    return first_per_key(
        candidates, facts.OCCURRENCE_KEY_COLUMNS, facts.CALL_FIELDS, calls=total_calls
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HOURLY_CALL_LOAD.keys[0]).agg(
        *sum_columns("calls", "open_calls")
    )
