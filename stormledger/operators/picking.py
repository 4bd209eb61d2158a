"""Deduplicate to one row per key using an explicit sort order.

These use aggregations rather than windows, so each task shuffles one candidate per key regardless
of the number of duplicates. Selection depends only on values, so it is deterministic across task
retries. List the most selective key first to make sorting cheaper.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.columns import alias_columns


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    keep: Collection[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the ``order_by`` columns of each key's first row (nulls last) and any ``aggregates``.

    ``keep`` limits which sort columns are returned. Sort columns after the last returned one cannot
    affect the result and are not read; Spark could not prune them on its own.
    """
    output_columns = [column for column in order_by if keep is None or column in keep]
    sort_columns = (
        order_by[: order_by.index(output_columns[-1]) + 1] if output_columns else []
    )
    if len(sort_columns) > 1:
        nulls_last = [
            field for column in sort_columns for field in (F.isnull(column), column)
        ]
        first_row = F.min(F.struct(*nulls_last))
        return _aggregate_by_key(
            rows,
            keys,
            aggregates | {column: first_row[column] for column in output_columns},
        )
    return _aggregate_by_key(
        rows, keys, aggregates | {column: F.min(column) for column in output_columns}
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but select the last row. Non-null values are still preferred."""
    last_row = F.max(F.struct(*order_by))
    return _aggregate_by_key(
        rows, keys, aggregates | {column: last_row[column] for column in order_by}
    )


def _aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    if not aggregates:
        return rows.select(*keys).distinct()
    return rows.groupBy(*keys).agg(*alias_columns(aggregates))
