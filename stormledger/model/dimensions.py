"""Municipality, cause and network set dimensions. Each includes an unknown member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.causes import LEVELS, parse_cause_levels
from stormledger.functions.columns import alias_columns
from stormledger.functions.text import strip
from stormledger.operators.frames import append_row
from stormledger.operators.picking import first_per_key, last_per_key

# Code and name of the unknown member in the municipality and network set dimensions.
UNKNOWN_CODE = "0000000"
UNKNOWN_NAME = "Não identificado"


def has_municipality() -> Column:
    """Return a predicate for rows with a known municipality."""
    return F.col("municipality_code") != UNKNOWN_CODE


def has_network_set() -> Column:
    """Return a predicate for rows with a known network set."""
    return F.col("set_code") != UNKNOWN_CODE


def cause_id() -> Column:
    """Hash the cause levels into a surrogate key, so fact tables need no dimension lookup."""
    # xxhash64 skips nulls, so hash a null flag for each level too.
    return F.xxhash64(*(part for level in LEVELS for part in (F.isnull(level), level)))


def build_municipality_dimension(entries: DataFrame, default_state: str) -> DataFrame:
    """Build one row per code from entries with ``line_no``, code, name and optional ``state``.

    Codes are trimmed and kept as strings. For duplicate codes, the first line is kept.
    """
    if "state" not in entries.columns:
        entries = entries.withColumn("state", F.lit(default_state))
    valid_entries = entries.withColumn(
        "municipality_code", strip("municipality_code")
    ).filter(~F.col("municipality_code").isin("", UNKNOWN_CODE))
    attributes = ["municipality_name", "state"]
    return append_row(
        first_per_key(
            valid_entries,
            ["municipality_code"],
            ["line_no", *attributes],
            keep=attributes,
        ),
        municipality_code=UNKNOWN_CODE,
        municipality_name=UNKNOWN_NAME,
        state=None,
    )


def build_cause_dimension(staged_interruptions: DataFrame) -> DataFrame:
    """Build one row per combination of the four levels. Null text maps to the unknown cause."""
    texts = append_row(
        staged_interruptions.select("cause_text"), cause_text=None
    ).distinct()
    causes = texts.select(*alias_columns(parse_cause_levels("cause_text"))).distinct()
    return causes.select(cause_id().alias("cause_id"), *LEVELS)


def network_set_dimension(
    staged_interruptions: DataFrame, existing_dimension: DataFrame | None = None
) -> DataFrame:
    """Build one row per set with the name, consumer count and start time of its latest record.

    A record with a null start time counts as the latest. For incremental loads,
    ``existing_dimension`` is merged in place of the records it was built from.
    """
    records = staged_interruptions.select(
        "set_code",
        "set_name",
        F.col("set_consumers").alias("total_consumers"),
        F.col("started_at").alias("latest_start"),
    )
    if existing_dimension is not None:
        records = records.unionByName(existing_dimension)
    latest_records = last_per_key(
        records.filter(has_network_set()).withColumn(
            "undated", F.col("latest_start").isNull()
        ),
        ["set_code"],
        ["undated", "latest_start", "set_name", "total_consumers"],
    )
    return append_row(
        latest_records.select(*records.columns),
        set_code=UNKNOWN_CODE,
        set_name=UNKNOWN_NAME,
        total_consumers=None,
        latest_start=None,
    )
