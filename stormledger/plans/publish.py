"""Publish report results as warehouse tables for dashboards."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stormledger.model.access import StoredModel, open_model
from stormledger.plans.rebuild import rebuild_outage_model
from stormledger.reports.dashboard import duty_dashboard
from stormledger.reports.extract import REPORTED_COLUMNS, ExtractProfile
from stormledger.reports.overview import overview_panels
from stormledger.storage.scratch import new_scratch_folder
from stormledger.warehouse import tables
from stormledger.warehouse.store import Warehouse

_log = logging.getLogger(__name__)


def publish_overview_panels(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Compute the nine overview panels, overwrite the panel table and return it.

    ``folder`` contains raw deliveries or a warehouse, which may also be the target warehouse.
    """
    model = open_model(spark, folder)
    warehouse = Warehouse.create(spark, warehouse_folder, model.study)
    return _publish(warehouse, tables.OVERVIEW_PANELS, overview_panels(model))


def publish_duty_dashboard(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Rebuild the dashboard table from the warehouse's fact tables and return it."""
    warehouse = Warehouse.open(spark, warehouse_folder)
    return _publish(
        warehouse, tables.DUTY_DASHBOARD, duty_dashboard(StoredModel(warehouse))
    )


def rebuild_and_publish_duty_dashboard(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Load raw deliveries, rebuild the outage model and publish its dashboard."""
    warehouse_folder = warehouse_folder or new_scratch_folder(spark)
    rebuild_outage_model(spark, folder, warehouse_folder)
    return publish_duty_dashboard(spark, warehouse_folder)


def publish_extract_report(
    spark: SparkSession,
    path: str,
    warehouse_folder: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Build the full report for a CSV extract of calls, overwrite its table and return it."""
    profile = ExtractProfile.of_files(spark, path, REPORTED_COLUMNS, multi_line)
    warehouse = Warehouse.create(spark, warehouse_folder)
    return _publish(warehouse, tables.EXTRACT_REPORT, profile.report())


def profile_extract(
    spark: SparkSession,
    path: str,
    warehouse_folder: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Return an extract's time statistics by cause group.

    The statistics ignore missing values, so per-column completeness is also stored and a warning
    is logged for each column with missing values.
    """
    profile = ExtractProfile.of_files(spark, path, multi_line=multi_line)
    warehouse = Warehouse.create(spark, warehouse_folder)
    completeness = _publish(warehouse, tables.EXTRACT_GAPS, profile.missing_values())
    for column, row_count, filled_count, _ in completeness.filter(
        "filled < row_count"
    ).collect():
        _log.warning(
            "%s is missing in %d of %d rows",
            column,
            row_count - filled_count,
            row_count,
        )
    return profile.times_by_cause_group()


def _publish(warehouse: Warehouse, table: tables.Table, df: DataFrame) -> DataFrame:
    warehouse.replace(table, df.hint("rebalance"))
    return warehouse.read(table)
