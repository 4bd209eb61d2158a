"""Operators over ordered rows: lags, running sums, interval merging and consecutive runs.

A window partitioned by key would sort all rows of a hot key in one task. These operators use a
distributed sort to split the rows into ranges of bounded size, even when timestamps are skewed.
Each range is processed independently, and only per-range summaries enter the per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stormledger.functions.columns import ColumnOrName, to_column
from stormledger.operators.joins import join_null_safe
from stormledger.operators.sizing import hot_key_condition, materialize_and_check_size
from stormledger.storage.scratch import materialize

Order = Sequence[ColumnOrName]

MAX_WINDOW_ROWS = 200_000
# Each range holds at most 2**_RANGE_BITS rows.
_RANGE_BITS = 15


def preceding_rows_window(partition_by: Sequence[str], order_by: Order) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def consecutive_run_id(keys: Sequence[str], sequence_col: str) -> Column:
    """Return a gaps-and-islands ID for each run of consecutive ``sequence_col`` values per key.

    Intended for one row per key and calendar day or month, which bounds the window size.
    """
    return F.col(sequence_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(sequence_col)
    )


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Sort globally, adding a ``_range`` ID and a ``_position`` that is consecutive per range.

    The result is materialized so that all consumers see the same ranges, even after a retry.
    """
    sorted_df = df.orderBy(*keys, *order_by).withColumn(
        "_position", F.monotonically_increasing_id()
    )
    return materialize(sorted_df).withColumn(
        "_range", F.shiftright("_position", _RANGE_BITS)
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value`` per key, like ``lag`` but for keys of any size."""
    df, is_small = materialize_and_check_size(df, MAX_WINDOW_ROWS)
    if is_small:
        return df.withColumn(
            output_col, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    ranged_df = range_partition_and_sort(df, keys, order_by)
    return _lag_across_ranges(ranged_df, keys, order_by, value, output_col).select(
        *df.columns, output_col
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` over the preceding rows per key, for keys of any size."""
    ranged_df = range_partition_and_sort(df, keys, order_by).withColumn(
        "_step", to_column(value)
    )
    preceding_ranges_sum = F.sum("_step").over(preceding_rows_window(keys, ["_range"]))
    offsets_df = (
        ranged_df.groupBy(*keys, "_range")
        .agg(F.sum("_step").alias("_step"))
        .withColumn("_step", preceding_ranges_sum)
    )
    # Offset rows have a null position, so they sort first within their range.
    running_sum = F.sum("_step").over(
        preceding_rows_window([*keys, "_range"], ["_position"])
    )
    return (
        ranged_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn(output_col, F.zeroifnull(running_sum))
        .filter(F.col("_position").isNotNull())
        .select(*df.columns, output_col)
    )


def merge_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Transitively merge each key's overlapping or adjacent intervals into episodes.

    Both intervals and episodes run from ``started_at`` to ``ended_at``. Episodes also include
    ``previous_end``, the end of the key's previous episode.

    An interval starts a new episode if it begins after all earlier intervals have ended. An
    episode's end is taken from the next episode's ``previous_end``.
    """
    df, is_small = materialize_and_check_size(
        df.select(*keys, "started_at", "ended_at"), MAX_WINDOW_ROWS
    )
    is_hot = None if is_small else hot_key_condition(df, keys)
    if is_hot is None:
        return _merge_intervals_by_key(df, keys)
    non_hot_df = _merge_intervals_by_key(df.filter(~is_hot), keys)
    return non_hot_df.unionByName(_merge_intervals_by_range(df.filter(is_hot), keys))


def _lag_across_ranges(
    ranged_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    # Wrap the value in a struct to distinguish a null previous value from no previous row.
    wrapped_value = F.struct(to_column(value).alias("value"))
    range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    prev_value = F.lag("_value").over(range_window)
    next_value = F.lead("_value").over(range_window)
    # Boundary rows share the null partition, so a range's first row lags into the previous range.
    partition_key = F.when(
        prev_value.isNotNull() & next_value.isNotNull(), F.col("_range")
    )
    boundary_lag = F.lag("_value").over(
        Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    )
    return (
        ranged_df.withColumn("_value", wrapped_value)
        .withColumns({"_previous": prev_value, "_lane": partition_key})
        .select(
            *ranged_df.columns,
            F.coalesce("_previous", boundary_lag)["value"].alias(output_col),
        )
    )


def _merge_intervals_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    starts_df = _filter_episode_starts(
        df.select(
            "*",
            F.max("ended_at")
            .over(preceding_rows_window(keys, ["started_at"]))
            .alias("previous_end"),
            F.max("ended_at").over(key_window).alias("_final_end"),
        )
    )
    episodes_df = starts_df.withColumn(
        "_end", F.lead("previous_end").over(key_window.orderBy("started_at"))
    )
    return _as_episodes(episodes_df, keys)


def _merge_intervals_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Deduplicate start times: range partitioning cannot split ties, and only the longest matters.
    deduped_df = df.groupBy(*keys, "started_at").agg(
        F.max("ended_at").alias("ended_at")
    )
    ranged_df = range_partition_and_sort(deduped_df, keys, ["started_at"])
    range_summary_df = (
        ranged_df.groupBy(*keys, "_range")
        .agg(F.max("ended_at").alias("_reach"))
        .select(
            *keys,
            "_range",
            F.max("_reach")
            .over(preceding_rows_window(keys, ["_range"]))
            .alias("_carried_end"),
            F.max("_reach").over(Window.partitionBy(*keys)).alias("_final_end"),
        )
    )
    max_preceding_end = F.max("ended_at").over(
        preceding_rows_window([*keys, "_range"], ["started_at"])
    )
    joined_df = join_null_safe(ranged_df, range_summary_df, [*keys, "_range"])
    starts_df = _filter_episode_starts(
        joined_df.withColumn(
            "previous_end", F.greatest("_carried_end", max_preceding_end)
        )
    )
    episodes_df = _lag_across_ranges(
        starts_df, keys, [F.desc("started_at")], "previous_end", "_end"
    )
    return _as_episodes(episodes_df, keys)


def _filter_episode_starts(df: DataFrame) -> DataFrame:
    previous_end = F.col("previous_end")
    return df.filter(previous_end.isNull() | (F.col("started_at") > previous_end))


def _as_episodes(starts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    ended_at = F.coalesce("_end", "_final_end").alias("ended_at")
    return starts_df.select(*keys, "started_at", ended_at, "previous_end")
