"""Build the occurrence and interruption fact tables.

An *occurrence* is an incident that crews respond to; it may have many customer calls. An
*interruption* is a single loss of power, and its order number is prefixed with its occurrence
number. Numbering restarts in each yearly file. An interruption with no matching call gets its own
*surrogate* occurrence, so it is not dropped from the model.

A blackout produces many calls and interruptions for one occurrence, which skews the join key. Both
sides are therefore reduced to one row per key before joining, or the join is salted.

Functions that take ``fields`` or ``columns`` read and shuffle only the required source columns.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.causes import LEVELS, parse_cause_levels
from stormledger.functions.columns import ColumnOrName
from stormledger.model.dimensions import UNKNOWN_CODE, cause_id
from stormledger.operators.joins import (
    join_dimension,
    join_lookup,
    salt_with_partition_id,
)
from stormledger.operators.picking import first_per_key
from stormledger.storage.scratch import materialize
from stormledger.warehouse.tables import INTERRUPTION_COLUMNS, OCCURRENCE_COLUMNS

OCCURRENCE_KEY_COLUMNS = ["occurrence_no", "file_year"]
ORDER_KEY_COLUMNS = ["order_no", "file_year"]

# Call and interruption columns used by the model, in tie-breaking order.
CALL_FIELDS = (
    "started_at",
    "ended_at",
    "municipality_code",
    "prep_min",
    "travel_min",
    "work_min",
)
INTERRUPTION_FIELDS = ("started_at", "set_code", "cause_text", "ended_at", "consumers")
# Sort order that selects an occurrence's first interruption, with or without deduplication.
_FIRST_INTERRUPTION_ORDER = ("power_off_at", "order_no", "set_code", "cause_text")

# All staging columns required to build the fact tables.
CALL_INPUTS = (*OCCURRENCE_KEY_COLUMNS, *CALL_FIELDS)
INTERRUPTION_INPUTS = (*ORDER_KEY_COLUMNS, *INTERRUPTION_FIELDS)


def extract_occurrence_no(order_no_or_key: ColumnOrName) -> Column:
    """Extract the occurrence number prefix from an order number or occurrence key."""
    return F.substring_index(order_no_or_key, "_", 1)


def with_occurrence_no(interruptions: DataFrame) -> DataFrame:
    """Add ``occurrence_no``, the join key between interruptions and calls."""
    return interruptions.withColumn("occurrence_no", extract_occurrence_no("order_no"))


def filter_numbered_calls(staged_calls: DataFrame) -> DataFrame:
    """Return calls with a non-null occurrence number."""
    return staged_calls.filter(F.col("occurrence_no").isNotNull())


def filter_valid_interruptions(staged_interruptions: DataFrame) -> DataFrame:
    """Return staged interruptions that have an order number, adding ``occurrence_no``."""
    return with_occurrence_no(
        staged_interruptions.filter(F.col("order_no").isNotNull())
    )


def get_rejected_interruptions(staged_interruptions: DataFrame) -> DataFrame:
    """Return staged interruptions that have no order number, adding a rejection ``reason``."""
    rejected = staged_interruptions.filter(F.col("order_no").isNull())
    return rejected.withColumn("reason", F.lit("no_order_no"))


def first_calls(
    staged_calls: DataFrame, fields: Collection[str] = CALL_FIELDS
) -> DataFrame:
    """Return each occurrence's ``calls`` count and the ``fields`` of its earliest call."""
    calls = filter_numbered_calls(staged_calls)
    earliest = first_per_key(
        calls, OCCURRENCE_KEY_COLUMNS, CALL_FIELDS, keep=fields, calls=F.count("*")
    )
    return earliest.select("file_year", "occurrence_no", "calls", *fields)


def get_call_occurrence_keys(staged_calls: DataFrame) -> DataFrame:
    """Return the distinct (occurrence number, year) keys that have at least one call."""
    return (
        filter_numbered_calls(staged_calls).select(*OCCURRENCE_KEY_COLUMNS).distinct()
    )


def deduplicate_interruptions(
    staged_interruptions: DataFrame, fields: Collection[str] = INTERRUPTION_FIELDS
) -> DataFrame:
    """Deduplicate by order number and year, keeping the ``fields`` of the earliest record."""
    valid_interruptions = filter_valid_interruptions(staged_interruptions)
    return first_per_key(
        valid_interruptions, ORDER_KEY_COLUMNS, INTERRUPTION_FIELDS, keep=fields
    )


def interruption_fact(
    staged_interruptions: DataFrame, call_keys: DataFrame
) -> DataFrame:
    """Deduplicate interruptions and link each to its occurrence in ``call_keys`` or a surrogate.

    The join co-locates duplicates of an order number, so deduplicating afterwards needs no second
    shuffle unless the join is salted.
    """
    joined = join_by_occurrence(
        filter_valid_interruptions(staged_interruptions),
        call_keys.withColumn("has_call", F.lit(True)),
    )
    keys = [*OCCURRENCE_KEY_COLUMNS, "order_no"]
    earliest = first_per_key(
        joined, keys, INTERRUPTION_FIELDS, matched=F.count("has_call") > 0
    )
    key_prefix = F.when(F.col("matched"), F.col("occurrence_no")).otherwise(
        F.col("order_no")
    )
    return earliest.withColumn("occurrence_key", _natural_key(key_prefix)).select(
        *INTERRUPTION_COLUMNS
    )


def join_by_occurrence(
    interruptions: DataFrame,
    lookup: DataFrame,
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join rows that have an order number to a lookup with one row per occurrence.

    Pass the underlying staged rows as ``probe`` to make hot key detection cheaper.
    """
    return join_lookup(
        with_occurrence_no(interruptions),
        lookup,
        OCCURRENCE_KEY_COLUMNS,
        how,
        spread_by=salt_with_partition_id("order_no"),
        probe=None if probe is None else with_occurrence_no(probe),
    )


def join_small_by_occurrence(interruptions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Like ``join_by_occurrence``, for a small input such as a top-N result.

    Its occurrence numbers are collected into a filter that is pushed down to the scans, so only
    matching lookup rows are computed.
    """
    small_df = materialize(with_occurrence_no(interruptions))
    occurrence_numbers = [
        row.occurrence_no for row in small_df.select("occurrence_no").collect()
    ]
    return small_df.join(
        lookup.filter(F.col("occurrence_no").isin(occurrence_numbers)),
        OCCURRENCE_KEY_COLUMNS,
        "left",
    )


def occurrence_fact(
    staged_interruptions: DataFrame,
    staged_calls: DataFrame,
    municipalities: DataFrame,
    columns: Sequence[str] = tuple(OCCURRENCE_COLUMNS),
) -> DataFrame:
    """Build the occurrence fact table.

    There is one row per occurrence with both a call and an interruption, plus one surrogate row per
    interruption without a call. Location and times come from the first call, so surrogates have
    none. Network set and cause come from the first interruption.
    """
    calls = _first_calls_with_municipality(staged_calls, municipalities, columns)
    joined = join_by_occurrence(
        _first_interruption_candidates(staged_interruptions), calls
    )
    # All interruptions of an occurrence join to the same call, so any_value is safe.
    call_aggregates = {
        field: F.any_value(field) for field in CALL_FIELDS if field in columns
    }
    first_interruptions = first_per_key(
        joined.withColumn(
            "surrogate_no", F.when(F.col("calls").isNull(), F.col("order_no"))
        ),
        [*OCCURRENCE_KEY_COLUMNS, "surrogate_no"],
        _FIRST_INTERRUPTION_ORDER,
        keep=_required_interruption_fields(columns),
        **call_aggregates,
    )
    return _derive_occurrence_columns(
        first_interruptions, columns, F.col("surrogate_no")
    )


def called_occurrences(
    staged_interruptions: DataFrame,
    staged_calls: DataFrame,
    municipalities: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Build the occurrence fact without surrogates. ``columns`` may include ``occurrence_no``.

    This is cheaper than ``occurrence_fact``: both sides are reduced to one row per occurrence
    before the join, so there are no hot keys.
    """
    first_interruptions = first_per_key(
        _first_interruption_candidates(staged_interruptions),
        OCCURRENCE_KEY_COLUMNS,
        _FIRST_INTERRUPTION_ORDER,
        keep=_required_interruption_fields(columns),
    )
    calls = _first_calls_with_municipality(staged_calls, municipalities, columns)
    joined = first_interruptions.join(calls, OCCURRENCE_KEY_COLUMNS)
    return _derive_occurrence_columns(joined, columns, surrogate_no=F.lit(None))


def with_occurrence_ids(occurrences: DataFrame) -> DataFrame:
    """Add ``occurrence_id`` and ``cause_id`` for the warehouse occurrence table."""
    id_columns = {"occurrence_id": _hash_id("occurrence_key"), "cause_id": cause_id()}
    return occurrences.withColumns(id_columns)


def with_interruption_ids(interruptions: DataFrame) -> DataFrame:
    """Add ``interruption_id`` for the warehouse interruption table."""
    return interruptions.withColumn(
        "interruption_id", _hash_id(_natural_key("order_no"))
    )


def _first_interruption_candidates(staged_interruptions: DataFrame) -> DataFrame:
    """Select first-interruption candidates, avoiding name collisions with the call fields."""
    return (
        filter_valid_interruptions(staged_interruptions)
        .withColumnRenamed("started_at", "power_off_at")
        .select(*OCCURRENCE_KEY_COLUMNS, *_FIRST_INTERRUPTION_ORDER)
    )


def _required_interruption_fields(columns: Collection[str]) -> set[str]:
    source_fields = {"set_code": "set_code"} | dict.fromkeys(LEVELS, "cause_text")
    return {source_fields[column] for column in columns if column in source_fields}


def _first_calls_with_municipality(
    staged_calls: DataFrame, municipalities: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Return first calls with the requested fields. Unmatched municipality codes become null."""
    join_key = "municipality_code"
    calls = first_calls(
        staged_calls, [field for field in CALL_FIELDS if field in columns]
    )
    if join_key not in columns:
        return calls
    valid_codes = municipalities.select(join_key, F.col(join_key).alias("listed_code"))
    joined = join_dimension(
        calls,
        valid_codes,
        [join_key],
        "left",
        spread_by="occurrence_no",
        probe=staged_calls,
    )
    return joined.drop(join_key).withColumnRenamed("listed_code", join_key)


def _derive_occurrence_columns(
    df: DataFrame, columns: Sequence[str], surrogate_no: Column
) -> DataFrame:
    """Derive the fact columns. ``surrogate_no`` is the order number for surrogates, else null."""
    derived = {
        "occurrence_key": _natural_key(F.coalesce(surrogate_no, "occurrence_no")),
        "is_surrogate": surrogate_no.isNotNull(),
    }
    for code_column in {"municipality_code", "set_code"}.intersection(columns):
        derived[code_column] = F.coalesce(code_column, F.lit(UNKNOWN_CODE))
    if "cause_text" in df.columns:
        derived |= parse_cause_levels("cause_text")
    return df.withColumns(derived).select(*columns)


def _natural_key(number: ColumnOrName) -> Column:
    """Append the file year to an occurrence or order number to make it unique across years."""
    return F.concat(number, F.lit("_"), F.col("file_year").cast("string"))


def _hash_id(key: ColumnOrName) -> Column:
    """Hash a key to a 128-bit ID that needs no sequence. 64 bits may collide at billions of rows."""
    return F.unhex(F.md5(key))
