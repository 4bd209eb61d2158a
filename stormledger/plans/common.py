"""Shared helpers for warehouse jobs."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.columns import alias_columns
from stormledger.operators.frames import create_literal_df, union_tagged
from stormledger.sources.deliveries import Deliveries
from stormledger.study import Years, collect_years
from stormledger.warehouse.store import Warehouse
from stormledger.warehouse.tables import Table


def open_deliveries_and_warehouse(
    spark: SparkSession, folder: str, warehouse_folder: str | None
) -> tuple[Deliveries, Warehouse]:
    """Open the raw deliveries and a warehouse for their study, creating the warehouse if needed."""
    deliveries = Deliveries(spark, folder)
    return deliveries, Warehouse.create(spark, warehouse_folder, deliveries.study)


def years_to_replace(
    warehouse: Warehouse, tables: Collection[Table], raw_df: DataFrame, years: Years
) -> Years:
    """Return ``years`` if given, otherwise all years in ``raw_df``, even those with no valid rows.

    Returns None without scanning ``raw_df`` if the tables have no existing data to overwrite.
    """
    if years is not None or not any(map(warehouse.years, tables)):
        return years
    return collect_years(raw_df)


def count_rows(
    table_dfs: Mapping[Table, DataFrame], **extra_counts: Column
) -> DataFrame:
    """Return ``row_count`` and any extra count aggregates per table, including empty tables."""
    combined_df = union_tagged(
        "table_name", {table.name: df for table, df in table_dfs.items()}
    )
    table_names = [[table.name] for table in table_dfs]
    return (
        create_literal_df(combined_df.sparkSession, "table_name string", table_names)
        .unionByName(
            combined_df.withColumn("is_row", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("table_name")
        .agg(F.count("is_row").alias("row_count"), *alias_columns(extra_counts))
    )
