"""Full rebuild of the outage and weather models from the staging tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.causes import UNKNOWN_ORIGIN
from stormledger.functions.numbers import percent
from stormledger.model import dimensions, facts, weather
from stormledger.model.access import DerivedModel
from stormledger.plans.common import count_rows, open_deliveries_and_warehouse
from stormledger.plans.load_outages import store_outage_files
from stormledger.plans.load_weather import store_station_lines
from stormledger.session import run_concurrently
from stormledger.sources.deliveries import Deliveries
from stormledger.sources.outage_files import DATASETS
from stormledger.study import Years
from stormledger.warehouse import tables
from stormledger.warehouse.constraints import require_constraints
from stormledger.warehouse.store import Warehouse

_log = logging.getLogger(__name__)


def run_warehouse_end_to_end(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    years: Years = None,
) -> DataFrame:
    """Load all or selected years of raw deliveries, rebuild both models and return row counts.

    Each year overwrites its own staging partitions, but all years share one pass over the input.
    The two models are independent and are built concurrently.
    """
    deliveries, warehouse = open_deliveries_and_warehouse(
        spark, folder, warehouse_folder
    )
    run_concurrently(
        spark,
        lambda: _load_and_build_outages(deliveries, warehouse, years),
        lambda: _load_and_build_weather(deliveries, warehouse, years),
    )
    return count_table_rows(warehouse)


def rebuild_outage_model(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    years: Years = None,
) -> DataFrame:
    """Load calls and interruptions, rebuild the outage model and return its row counts."""
    deliveries, warehouse = open_deliveries_and_warehouse(
        spark, folder, warehouse_folder
    )
    _load_and_build_outages(deliveries, warehouse, years)
    return count_outage_model_rows(warehouse)


def rebuild_weather_model(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    years: Years = None,
) -> DataFrame:
    """Load the weather files, rebuild the weather model and return its row counts."""
    deliveries, warehouse = open_deliveries_and_warehouse(
        spark, folder, warehouse_folder
    )
    _load_and_build_weather(deliveries, warehouse, years)
    return count_weather_model_rows(warehouse)


def report_weather_rebuild(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    years: Years = None,
) -> DataFrame:
    """Like ``rebuild_weather_model``, but return the stored share of days missing rainfall data."""
    deliveries, warehouse = open_deliveries_and_warehouse(
        spark, folder, warehouse_folder
    )
    _load_and_build_weather(deliveries, warehouse, years)
    return warehouse.read(tables.WEATHER_REPORT)


def build_interruption_fact(
    spark: SparkSession, folder: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Return deduplicated interruptions, each linked to its occurrence or to a surrogate.

    Rows without an order number cannot be linked and are written to the quarantine table.
    """
    deliveries, warehouse = open_deliveries_and_warehouse(
        spark, folder, warehouse_folder
    )
    model = DerivedModel(deliveries)
    rejected = facts.get_rejected_interruptions(model.staged_interruptions)
    warehouse.replace(tables.QUARANTINE_INTERRUPTIONS, rejected)
    call_keys = facts.get_call_occurrence_keys(model.staged_calls)
    return facts.interruption_fact(model.staged_interruptions, call_keys)


def build_outage_tables(warehouse: Warehouse, municipality_list: DataFrame) -> None:
    """Rebuild the three dimensions, the two fact tables and the interruption quarantine table.

    Raises on duplicate keys or foreign key violations, leaving the previous tables in use.
    """
    calls = warehouse.read(tables.STAGING_CALLS)
    interruptions = warehouse.read(tables.STAGING_INTERRUPTIONS)
    municipalities = dimensions.build_municipality_dimension(
        municipality_list, warehouse.study.state
    )

    def build_occurrences() -> DataFrame:
        return facts.with_occurrence_ids(
            facts.occurrence_fact(interruptions, calls, municipalities)
        )

    def build_interruptions() -> DataFrame:
        fact_df = facts.interruption_fact(
            interruptions, facts.get_call_occurrence_keys(calls)
        )
        return facts.with_interruption_ids(fact_df)

    rejected = facts.get_rejected_interruptions(interruptions)
    with warehouse.rebuilding(tables.OUTAGE) as draft:
        run_concurrently(
            warehouse.spark,
            lambda: draft.replace(tables.OCCURRENCE, build_occurrences()),
            lambda: draft.replace(tables.INTERRUPTION, build_interruptions()),
            lambda: draft.replace(tables.MUNICIPALITY, municipalities),
            lambda: draft.replace(
                tables.CAUSE, dimensions.build_cause_dimension(interruptions)
            ),
            lambda: draft.replace(
                tables.NETWORK_SET, dimensions.network_set_dimension(interruptions)
            ),
            lambda: draft.replace(tables.QUARANTINE_INTERRUPTIONS, rejected),
        )
        require_constraints(
            {table: draft.read(table) for table in tables.OUTAGE_MODEL_TABLES}
        )


def build_weather_tables(warehouse: Warehouse, municipality_points: DataFrame) -> None:
    """Rebuild the station, daily weather and station link tables and the missing rainfall report.

    Raises on duplicate keys or foreign key violations, leaving the previous tables in use. Logs a
    warning if any days lack rainfall data, since they make the weather reports less reliable.
    """
    places = weather.located_places(municipality_points)

    def rebuild_stations_and_links(draft: Warehouse) -> None:
        stations = weather.build_station_dimension(draft.read(tables.STAGING_STATIONS))
        draft.replace(tables.STATION, stations)
        links = weather.station_links(places, draft.read(tables.STATION))
        draft.replace(tables.MUNICIPALITY_STATION, links)

    def rebuild_daily_weather(draft: Warehouse) -> Row:
        hourly_readings = draft.read(tables.STAGING_STATION_HOURS)
        draft.replace(
            tables.DAILY_WEATHER, weather.roll_up_days(hourly_readings, draft.study)
        )
        draft.replace(
            tables.WEATHER_REPORT, _count_unmeasured(draft.read(tables.DAILY_WEATHER))
        )
        return draft.read(tables.WEATHER_REPORT).first()

    with warehouse.rebuilding(tables.WEATHER) as draft:
        *_, report = run_concurrently(
            warehouse.spark,
            lambda: rebuild_stations_and_links(draft),
            lambda: draft.replace(tables.MUNICIPALITY_POINT, places),
            lambda: rebuild_daily_weather(draft),
        )
        tables_to_validate = (*tables.WEATHER_MODEL_TABLES, tables.MUNICIPALITY_POINT)
        require_constraints({table: draft.read(table) for table in tables_to_validate})
    if report.unmeasured_days:
        _log.warning("Of %d station-days, %d (%.1f%%) have no measured rain", *report)


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows in the staging tables and in the tables of both models."""
    return count_rows(
        {table: warehouse.read(table).select() for table in tables.MAIN_TABLES}
    )


def count_outage_model_rows(warehouse: Warehouse) -> DataFrame:
    """Count total rows and fallback rows (placeholders for unknown values) per outage table."""
    fallback_conditions = {
        tables.MUNICIPALITY: ~dimensions.has_municipality(),
        tables.CAUSE: (F.col("origin") == UNKNOWN_ORIGIN)
        & F.col("cause_type").isNull(),
        tables.NETWORK_SET: ~dimensions.has_network_set(),
        tables.OCCURRENCE: F.col("is_surrogate"),
        tables.INTERRUPTION: ~F.col("matched"),
    }
    flagged_dfs = {
        table: warehouse.read(table).select(condition.alias("is_fallback"))
        for table, condition in fallback_conditions.items()
    }
    return count_rows(flagged_dfs, fallback_rows=F.count_if("is_fallback"))


def count_weather_model_rows(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct stations per weather table."""
    station_codes = {
        table: warehouse.read(table).select("station_code")
        for table in tables.WEATHER_MODEL_TABLES
    }
    return count_rows(station_codes, stations=F.count_distinct("station_code"))


def _count_unmeasured(daily_weather: DataFrame) -> DataFrame:
    null_count = F.count_if(F.col("rain_mm").isNull())
    return daily_weather.agg(
        F.count("*").alias("station_days"),
        null_count.alias("unmeasured_days"),
        percent(null_count, F.count("*")).alias("unmeasured_pct"),
    )


def _load_and_build_outages(
    deliveries: Deliveries, warehouse: Warehouse, years: Years
) -> None:
    files = {dataset: deliveries.outage_files(dataset) for dataset in DATASETS}
    store_outage_files(warehouse, files, years)
    build_outage_tables(warehouse, deliveries.municipality_list())


def _load_and_build_weather(
    deliveries: Deliveries, warehouse: Warehouse, years: Years
) -> None:
    store_station_lines(warehouse, deliveries.read("station_lines"), years)
    build_weather_tables(warehouse, deliveries.municipality_points())
