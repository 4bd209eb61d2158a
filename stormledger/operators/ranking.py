"""Ranking operators that avoid sorting a large table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.joins import join_null_safe
from stormledger.operators.sequences import (
    MAX_WINDOW_ROWS,
    Order,
    preceding_rows_window,
    range_partition_and_sort,
)
from stormledger.operators.sizing import (
    materialize_unless_scan,
    materialize_and_check_size,
)


def top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with ``rank_no`` first. Each task emits only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(_rank([], order_by).alias("rank_no"), "*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``rank_no``.

    Spark also applies a small constant limit before the shuffle, so groups can be any size.
    """
    return df.withColumn("rank_no", _rank(keys, order_by)).filter(
        F.col("rank_no") <= limit
    )


def rank_all(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``rank_no``, the 1-based row number within each group, for groups of any size."""
    df, fits_in_window = materialize_and_check_size(df, MAX_WINDOW_ROWS)
    if fits_in_window:
        return df.withColumn("rank_no", _rank(keys, order_by))
    return _rank_by_ranges(df, keys, order_by)


def with_top_n_rank(
    df: DataFrame,
    key: str,
    order_by: Order,
    limit: int,
    rank_column: str,
    is_eligible: Column,
) -> DataFrame:
    """Add a rank for the top ``limit`` eligible rows, null for the rest. ``key`` must be unique."""
    df = materialize_unless_scan(df)
    top_ranks = top_n(df.filter(is_eligible), order_by, limit).select(
        key, F.col("rank_no").alias(rank_column)
    )
    return join_null_safe(df, F.broadcast(top_ranks), [key], "left")


def _rank(keys: Sequence[str], order_by: Order) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def _rank_by_ranges(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Rank by position in each range partition, offset by the group's rows in earlier partitions."""
    partitioned = range_partition_and_sort(df, keys, order_by)
    preceding_count = F.zeroifnull(
        F.sum("_rows").over(preceding_rows_window(keys, ["_range"]))
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
        .select(
            *keys, "_range", (preceding_count + 1 - F.col("_first")).alias("_shift")
        )
    )
    rank = (F.col("_position") + F.col("_shift")).cast("int")
    with_offsets = join_null_safe(partitioned, offsets, [*keys, "_range"])
    return with_offsets.select(*df.columns, rank.alias("rank_no"))
