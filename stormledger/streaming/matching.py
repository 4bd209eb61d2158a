"""Match streaming interruptions to streaming calls, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.model import facts
from stormledger.operators.frames import union_all
from stormledger.session import cached
from stormledger.sources.outage_files import CALLS, INTERRUPTIONS
from stormledger.streaming.runner import Pace, StreamJob, get_stream_table
from stormledger.streaming.upserts import UpsertTable
from stormledger.warehouse.store import Warehouse
from stormledger.warehouse.tables import (
    YEAR_PARTITION_COLUMNS,
    INTERRUPTION_COLUMNS,
    Table,
)

_STREAM = "interruption_matching"

LINKED_INTERRUPTION = Table(
    "interruption",
    INTERRUPTION_COLUMNS,
    keys=(("order_no", "file_year"),),
    partitions=YEAR_PARTITION_COLUMNS,
)

CALLED_NUMBER = Table(
    "called_number",
    {"occurrence_no": "string", "file_year": "int"},
    keys=(("occurrence_no", "file_year"),),
    partitions=YEAR_PARTITION_COLUMNS,
)


def stream_interruption_matching(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the interruption fact table and return it.

    Each interruption is written immediately, with a surrogate if unmatched, and is relinked when
    its call arrives. A stream-stream join could do neither: it buffers unmatched rows until the
    watermark passes, then permanently evicts them from state.
    """
    job = StreamJob(_STREAM, spark, folder, warehouse_folder, pace)
    calls = job.staged(CALLS).select(*facts.OCCURRENCE_KEY_COLUMNS)
    interruptions = facts.filter_valid_interruptions(job.staged(INTERRUPTIONS)).select(
        "occurrence_no", *facts.INTERRUPTION_INPUTS
    )
    # Union the streams so they share one micro-batch sequence. Calls have a null order_no.
    events = interruptions.unionByName(calls, allowMissingColumns=True)
    linked = job.table(LINKED_INTERRUPTION)
    job.run(events, partial(_link_batch, linked, job.table(CALLED_NUMBER)))
    return read_linked_interruptions(job.warehouse)


def read_linked_interruptions(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by ``stream_interruption_matching``."""
    return get_stream_table(warehouse, _STREAM, LINKED_INTERRUPTION).read()


def _link_batch(
    linked: UpsertTable, called: UpsertTable, batch: DataFrame, batch_id: int
) -> None:
    """Link a batch's interruptions and relink stored ones with the same key or a new call.

    Existing state is read as of the previous batch, so replaying a batch is idempotent.
    """
    is_call = F.col("order_no").isNull()
    calls = batch.filter(is_call)
    interruptions = batch.filter(~is_call)

    with cached(batch):
        known_keys = called.read_matching(
            batch.select(*facts.OCCURRENCE_KEY_COLUMNS), before=batch_id
        )
        unseen_keys = facts.get_call_occurrence_keys(calls).join(
            known_keys, facts.OCCURRENCE_KEY_COLUMNS, "left_anti"
        )
        called.upsert(unseen_keys, batch_id)
        new_keys = called.latest_changes()

        existing = linked.read_matching(
            interruptions.select(*facts.ORDER_KEY_COLUMNS), before=batch_id
        )
        filter_by_new_keys = partial(
            facts.join_by_occurrence, lookup=new_keys, how="left_semi"
        )
        newly_matched = linked.read_matching(
            new_keys, before=batch_id, narrow=filter_by_new_keys
        )
        candidates = union_all(
            df.select(*facts.INTERRUPTION_INPUTS)
            for df in (interruptions, existing, newly_matched)
        )
        linked.upsert(
            facts.interruption_fact(candidates, known_keys.unionByName(new_keys)),
            batch_id,
        )
