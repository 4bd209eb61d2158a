"""Load the yearly service call and interruption files into staging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.columns import sum_columns
from stormledger.operators.frames import union_all, union_tagged
from stormledger.plans.common import open_deliveries_and_warehouse, years_to_replace
from stormledger.session import run_concurrently
from stormledger.sources import outage_files
from stormledger.sources.outage_files import CALLS, DATASETS, INTERRUPTIONS, Dataset
from stormledger.study import Years, filter_years
from stormledger.warehouse.store import Warehouse
from stormledger.warehouse.tables import OUTAGE

# Raw DataFrames by dataset. Each uses either source schema and has a ``file_year`` column.
OutageFiles = Mapping[Dataset, Sequence[DataFrame]]


def load_outage_year(
    warehouse: Warehouse, year: int, calls_path: str, interruptions_path: str
) -> DataFrame:
    """Overwrite one year of both staging tables from published files and return the load report."""
    files = {
        CALLS: [outage_files.read_yearly_file(warehouse.spark, calls_path, year)],
        INTERRUPTIONS: [
            outage_files.read_yearly_file(warehouse.spark, interruptions_path, year)
        ],
    }
    store_outage_files(warehouse, files, [year])
    return build_load_report(warehouse, files, [year])


def load_outage_years(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    years: Years = None,
) -> DataFrame:
    """Load calls and interruptions for ``years`` (default: all) and return the load report."""
    deliveries, warehouse = open_deliveries_and_warehouse(
        spark, folder, warehouse_folder
    )
    files = {dataset: deliveries.outage_files(dataset) for dataset in DATASETS}
    store_outage_files(warehouse, files, years)
    return build_load_report(warehouse, files, years)


def stage_service_calls(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    years: Years = None,
) -> DataFrame:
    """Load the utility's calls from both source schemas and return the staging table."""
    return _stage_dataset(CALLS, spark, folder, warehouse_folder, years)


def stage_interruptions(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    years: Years = None,
) -> DataFrame:
    """Load the utility's interruptions from both source schemas and return the staging table."""
    return _stage_dataset(INTERRUPTIONS, spark, folder, warehouse_folder, years)


def store_outage_files(
    warehouse: Warehouse, files: OutageFiles, years: Years = None
) -> None:
    """Overwrite ``years`` (default: all delivered years) in each dataset's staging table.

    Raises before writing anything if a file matches neither source schema.
    """
    writes = []
    for dataset, staging_df in build_staging_rows(warehouse, files).items():
        source_years_df = union_all(
            raw_df.select("file_year") for raw_df in files[dataset]
        )
        target_years = years_to_replace(
            warehouse, [dataset.table], source_years_df, years
        )
        writes.append(
            partial(warehouse.replace_years, dataset.table, staging_df, target_years)
        )
    warehouse.mark_outdated(OUTAGE)
    run_concurrently(warehouse.spark, *writes)


def build_staging_rows(
    warehouse: Warehouse, files: OutageFiles
) -> dict[Dataset, DataFrame]:
    """Build a staging DataFrame for each dataset, filtered to the warehouse's study."""
    study = warehouse.study
    return {
        dataset: outage_files.stage(raw_dfs, dataset, study)
        for dataset, raw_dfs in files.items()
    }


def build_load_report(
    warehouse: Warehouse, files: OutageFiles, years: Years = None
) -> DataFrame:
    """Count rows read, matched to the utility, out of period and staged, per dataset and file year.

    ``agent_names`` lists every spelling matched to the utility, to help spot false positives.
    """
    agent = F.when(outage_files.is_study_utility(warehouse.study), F.col("agent_name"))
    is_out_of_period = ~outage_files.is_in_period(warehouse.study).eqNullSafe(True)
    source_dfs = {
        dataset.name: union_all(
            outage_files.conform(raw_df, dataset) for raw_df in raw_dfs
        ).select("file_year", agent.alias("agent"), is_out_of_period.alias("is_cut"))
        for dataset, raw_dfs in files.items()
    }
    staged_dfs = {
        dataset.name: warehouse.read(dataset.table, years).select("file_year")
        for dataset in files
    }

    keys = ["dataset", "file_year"]
    count_cols = ["rows_read", "rows_of_agent", "rows_cut"]
    agent_names = F.array_join(F.sort_array(F.collect_list("agent")), "|")
    return (
        filter_years(union_tagged("dataset", source_dfs), years)
        .groupBy(*keys, "agent")
        .agg(
            F.count("*").alias("rows_read"),
            F.count("agent").alias("rows_of_agent"),
            F.count_if(F.col("agent").isNotNull() & F.col("is_cut")).alias("rows_cut"),
        )
        .groupBy(*keys)
        .agg(*sum_columns(*count_cols), agent_names.alias("agent_names"))
        .join(union_tagged("dataset", staged_dfs).groupBy(*keys).count(), keys, "left")
        .select(
            *keys,
            *count_cols,
            F.zeroifnull("count").alias("rows_staged"),
            "agent_names",
        )
    )


def _stage_dataset(
    dataset: Dataset,
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None,
    years: Years,
) -> DataFrame:
    deliveries, warehouse = open_deliveries_and_warehouse(
        spark, folder, warehouse_folder
    )
    store_outage_files(warehouse, {dataset: deliveries.outage_files(dataset)}, years)
    return warehouse.read(dataset.table)
