"""DataFrame helpers for literal rows, unions, grand totals and row expansion."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger.functions.columns import ColumnOrName, alias_columns
from stormledger.operators.sizing import materialize_unless_scan

REPEATS_PER_ARRAY = 65_536


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan.

    Unlike ``createDataFrame``, this starts no Python worker, and Spark knows the result's size.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    if not rows:
        return create_literal_df(spark, schema, [[None] * len(schema)]).limit(0)
    literal_rows = [
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return explode_to_rows(spark.range(1, numPartitions=1), [], literal_rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``tag_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(tag).alias(tag_column), "*") for tag, df in dfs.items()
    )


def append_row(rows: DataFrame, **values: str | int | None) -> DataFrame:
    """Append one literal row, such as a dimension's unknown member."""
    new_row = [values[name] for name in rows.columns]
    return rows.union(create_literal_df(rows.sparkSession, rows.schema, [new_row]))


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown so each column is evaluated once.

    Spark inlines a column's expression into every filter on it, unless it comes from a generator.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(
        *other_columns, F.inline(F.array(F.struct(*alias_columns(columns))))
    )


def with_grand_total(rows: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the grand total of ``column`` without moving all rows to a single partition."""
    rows = materialize_unless_scan(rows)
    return rows.withColumn(output_column, rows.agg(F.sum(column)).scalar())


def repeat_rows(rows: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, replacing that column with a 0-based ``index_column``.

    A null or non-positive count yields no rows. Rows with large counts are expanded across tasks.
    """
    rows = materialize_unless_scan(rows)
    last_index = F.col(count_column).cast("bigint") - 1
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(REPEATS_PER_ARRAY)))
    single_chunk = rows.filter(
        F.col(count_column).between(1, REPEATS_PER_ARRAY)
    ).withColumn(index_column, chunk_starts)
    multi_chunk = rows.filter(F.col(count_column) > REPEATS_PER_ARRAY).withColumn(
        index_column, chunk_starts
    )
    chunks = single_chunk.unionByName(
        multi_chunk.repartition(shuffle_partitions, index_column)
    )
    indices = F.sequence(
        index_column, F.least(F.col(index_column) + REPEATS_PER_ARRAY - 1, last_index)
    )
    return chunks.withColumn(index_column, F.explode(indices)).drop(count_column)


def explode_to_rows(
    rows: DataFrame,
    id_columns: Sequence[ColumnOrName],
    projections: Sequence[Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Expand each row into one row per projection. Projections must share column names and types."""
    names = list(projections[0])
    values = [projection[name] for projection in projections for name in names]
    return rows.select(
        *id_columns, F.stack(F.lit(len(projections)), *values).alias(*names)
    )
