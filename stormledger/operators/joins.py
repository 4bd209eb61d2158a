"""Null-safe and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.columns import ColumnOrName, all_of
from stormledger.operators.sizing import (
    has_few_rows,
    hot_key_condition,
    is_small,
    materialize_if_large,
)

MAX_BROADCAST_ROWS = 1_000_000
_MIN_SALTS = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality (inner, left, semi or anti)."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salt_with_partition_id(column: str) -> Column:
    """Build a ``spread_by`` salt that distinguishes exact duplicates by their input partition."""
    return F.hash(F.spark_partition_id(), column)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: ColumnOrName,
    probe: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` with few rows per key (inner, left, semi or anti).

    Delegates to ``join_skewed`` unless the input files are small. In that case skew detection would
    cost more than the join, so hot keys are left to adaptive query execution (AQE).
    """
    if is_small(df):
        return (join_null_safe if null_safe else DataFrame.join)(
            df, lookup, list(keys), how
        )
    return join_skewed(
        df, lookup, keys, how, spread_by=spread_by, probe=probe, null_safe=null_safe
    )


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: ColumnOrName,
    probe: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join without shuffling a hot key of ``df`` into one task (inner, left, semi or anti).

    A small lookup is broadcast. Otherwise, rows with hot keys are salted by ``spread_by`` and their
    lookup rows are replicated for each salt, while other keys join as usual. ``probe`` is an
    optional DataFrame with roughly the same keys as ``df`` that is cheaper to sample.
    """
    join = join_null_safe if null_safe else DataFrame.join
    if has_few_rows(lookup, MAX_BROADCAST_ROWS):
        return join(df, F.broadcast(lookup), list(keys), how)
    is_hot_key = hot_key_condition(df if probe is None else probe, keys)
    if is_hot_key is None:
        return join(df, lookup, list(keys), how)

    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(is_hot_key, max(shuffle_partitions, _MIN_SALTS)).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: ColumnOrName,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_lookup``, for a dimension that can usually be broadcast to avoid a shuffle.

    Spark cannot estimate its size if it is derived from large tables, so it is materialized first.
    """
    lookup = materialize_if_large(dimension)
    return join_lookup(df, lookup, keys, how, spread_by=spread_by, probe=probe)
