"""Reliability and topology reports for feeders and network sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.columns import all_of
from stormledger.functions.text import strip
from stormledger.functions.times import (
    duration_min,
    has_valid_time_range,
    minutes_between,
)
from stormledger.model.access import open_model
from stormledger.model.dimensions import has_network_set
from stormledger.model.facts import ORDER_KEY_COLUMNS
from stormledger.operators.frames import with_columns_no_pushdown
from stormledger.operators.memberships import count_connected_members
from stormledger.operators.sequences import merge_intervals, with_lag
from stormledger.operators.statistics import median, summarize
from stormledger.reports.common import with_network_set

_FEEDER = ["substation", "feeder"]


def feeder_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outage count, downtime and median time between outages for each feeder.

    Overlapping or adjacent interruptions are merged into one episode to avoid double counting.
    """
    interruptions = open_model(spark, folder).staged_interruptions.filter(
        has_valid_time_range()
    )
    stripped = with_columns_no_pushdown(
        interruptions, **{name: strip(name) for name in _FEEDER}
    )
    intervals = stripped.filter(all_of(F.col(name) != "" for name in _FEEDER))
    gap = minutes_between("previous_end", "started_at").alias("gap")
    return summarize(
        merge_intervals(intervals, _FEEDER).select(
            *_FEEDER, duration_min().alias("minutes"), gap
        ),
        _FEEDER,
        episodes=F.count("*"),
        outage_min=F.sum("minutes"),
        longest_min=F.max("minutes"),
        median_gap_min=median("gap"),
    )


def network_set_code_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the period during which each network set name used each code.

    ``is_handover`` is true when the previous code was last seen before this one first appeared.
    """
    periods = (
        open_model(spark, folder)
        .staged_interruptions.dropna(subset=["set_name", "set_code", "started_at"])
        .groupBy("set_name", "set_code")
        .agg(
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
            F.count("*").alias("row_count"),
        )
    )
    period = F.struct("set_code", "last_seen")
    return with_lag(
        periods, ["set_name"], ["first_seen", "set_code"], period, "previous"
    ).select(
        *periods.columns,
        F.col("previous.set_code").alias("previous_code"),
        (F.col("previous.last_seen") < F.col("first_seen")).alias("is_handover"),
    )


def network_set_yearly_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return average interruptions and outage hours per consumer, by network set and year."""
    model = open_model(spark, folder)
    consumers = F.col("consumers")
    impact = (
        model.interruptions("set_code", "started_at", "ended_at", "consumers")
        .filter(has_network_set() & has_valid_time_range() & (consumers >= 0))
        .groupBy("set_code", "file_year")
        .agg(
            F.count("*").alias("interruptions"),
            F.sum(consumers).alias("consumers"),
            F.sum(consumers * duration_min() / 60).alias("consumer_hours"),
        )
    )
    total_consumers = F.when(F.col("total_consumers") > 0, F.col("total_consumers"))
    return with_network_set(impact, model, "total_consumers").select(
        *impact.columns,
        "total_consumers",
        (consumers / total_consumers).alias("interruptions_per_consumer"),
        (F.col("consumer_hours") / total_consumers).alias("hours_per_consumer"),
    )


def linked_network_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of network sets linked by shared interruptions.

    Each component is identified by its smallest set code. ``direct_links`` counts a set's
    direct neighbors.
    """
    interruptions = open_model(spark, folder).staged_interruptions.filter(
        has_network_set()
    )
    with_order_no = interruptions.filter(F.col("order_no") != "")
    memberships = with_order_no.select(
        *ORDER_KEY_COLUMNS, F.col("set_code").alias("member")
    )
    components = count_connected_members(
        memberships, ORDER_KEY_COLUMNS
    ).withColumnRenamed("member", "set_code")
    return (
        interruptions.select("set_code")
        .distinct()
        .join(components, "set_code", "left")
        .select(
            "set_code",
            F.coalesce("least_member", "set_code").alias("group_code"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            F.zeroifnull("partners").alias("direct_links"),
        )
    )
