"""Load zipped or extracted weather files into staging."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.numbers import percent
from stormledger.plans.common import open_deliveries_and_warehouse, years_to_replace
from stormledger.session import run_concurrently
from stormledger.sources import station_files
from stormledger.sources.archives import UnpackedArchives, read_archive_files, unpack
from stormledger.sources.station_files import FILE_KEY
from stormledger.storage.scratch import materialize
from stormledger.study import Years, filter_years
from stormledger.warehouse import tables
from stormledger.warehouse.store import Warehouse

_LOADED_TABLES = (
    tables.STAGING_STATIONS,
    tables.STAGING_STATION_HOURS,
    tables.QUARANTINE_STATION_FILES,
    tables.QUARANTINE_STATION_LINES,
)

# Member names can collide across archives, so members are staged as member#archive.
_STAGED_NAME_PATTERN = r"(?s)\A(.*)#(-?\d+)\z"


def stage_station_hours(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    years: Years = None,
) -> DataFrame:
    """Load the extracted weather files and return the hourly staging table."""
    deliveries, warehouse = open_deliveries_and_warehouse(
        spark, folder, warehouse_folder
    )
    store_station_lines(warehouse, deliveries.read("station_lines"), years)
    return warehouse.read(tables.STAGING_STATION_HOURS)


def load_weather_archives(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    years: Years = None,
) -> DataFrame:
    """Load the weather archives for ``years`` (default: all) and return the load report."""
    deliveries, warehouse = open_deliveries_and_warehouse(
        spark, folder, warehouse_folder
    )
    return store_archives(warehouse, deliveries.read("weather_archives"), years)


def load_weather_year(
    warehouse: Warehouse, year: int, zip_paths: Sequence[str], strict: bool = False
) -> DataFrame:
    """Overwrite one year of weather staging from published ZIP files and return the load report."""
    archives_df = read_archive_files(warehouse.spark, zip_paths, year)
    return store_archives(warehouse, archives_df, [year], strict)


def store_station_lines(
    warehouse: Warehouse,
    lines_df: DataFrame,
    years: Years = None,
    strict: bool = False,
    rejected_files_df: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``years`` (default: all delivered years) in the station and hourly staging tables.

    Files are validated before anything is written. Malformed files and lines are quarantined with
    a reason; with ``strict``, a non-standard header raises instead. ``rejected_files_df`` holds
    additional rejected files that yielded no lines, with ``status`` and ``detail``. Returns the
    validation results for all files.
    """
    lines_df = filter_years(lines_df, years)
    files_df = station_files.validate_files(lines_df, warehouse.study)
    if rejected_files_df is not None:
        files_df = files_df.unionByName(rejected_files_df, allowMissingColumns=True)
    files_df = materialize(files_df)
    if strict:
        station_files.require_standard_headers(files_df)
    years = years_to_replace(warehouse, _LOADED_TABLES, files_df, years)

    table_dfs = {
        tables.STAGING_STATION_HOURS: station_files.build_station_hours(
            lines_df, files_df, warehouse.study
        ),
        tables.STAGING_STATIONS: station_files.filter_accepted_files(files_df),
        tables.QUARANTINE_STATION_FILES: station_files.filter_malformed_files(files_df),
        tables.QUARANTINE_STATION_LINES: station_files.find_unparseable_lines(
            lines_df, files_df
        ),
    }
    warehouse.mark_outdated(tables.WEATHER)
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.replace_years, table, df, years)
            for table, df in table_dfs.items()
        ),
    )
    return files_df


def store_archives(
    warehouse: Warehouse,
    archives_df: DataFrame,
    years: Years = None,
    strict: bool = False,
) -> DataFrame:
    """Extract ZIP archives and load their contents with ``store_station_lines``.

    Returns one row per member with its status, plus total rainfall and the percentage of missing
    rain readings in its staged hours. An unreadable archive gets one row with an empty member name.
    """
    years = years_to_replace(warehouse, _LOADED_TABLES, archives_df, years)
    blocks_df = unpack(
        filter_years(archives_df, years), warehouse.study.state_tag
    ).blocks
    # Materialize the blocks so archives are decompressed once and large ones parse in parallel.
    unpacked = UnpackedArchives(materialize(blocks_df))
    file_name = _staged_name(F.col("member_name"))
    lines_df = unpacked.lines.select(file_name, "file_year", "line_no", "line_text")
    files_df = store_station_lines(
        warehouse, lines_df, years, strict, _empty_or_unreadable_files(unpacked)
    )
    return _build_archive_report(
        files_df, warehouse.read(tables.STAGING_STATION_HOURS, years)
    )


def _staged_name(member_name: Column) -> Column:
    return F.concat_ws("#", member_name, "archive_id").alias("file_name")


def _empty_or_unreadable_files(unpacked: UnpackedArchives) -> DataFrame:
    """Return unreadable archives and empty members as rejected file records."""

    def mark_rejected(
        df: DataFrame, member_name: Column, status: str, detail: Column
    ) -> DataFrame:
        status_cols = (F.lit(status).alias("status"), detail.alias("detail"))
        return df.select(_staged_name(member_name), "file_year", *status_cols)

    unreadable_df = mark_rejected(
        unpacked.unreadable, F.lit(""), "bad_archive", F.col("error")
    )
    empty_members_df = mark_rejected(
        unpacked.empty_members, F.col("member_name"), "bad_preamble", F.lit("empty")
    )
    return unreadable_df.unionByName(empty_members_df)


def _build_archive_report(files_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    coverage_df = hourly_df.groupBy(*FILE_KEY).agg(
        F.count("*").alias("hour_rows"),
        percent(F.count_if(F.col("rain_mm").isNull()), F.count("*")).alias(
            "missing_rain_pct"
        ),
        F.sum("rain_mm").try_cast(tables.MEASURE_TYPE).alias("rain_mm"),
    )
    member_name, archive_id = (
        F.regexp_extract("file_name", _STAGED_NAME_PATTERN, group) for group in (1, 2)
    )
    return files_df.join(coverage_df, FILE_KEY, "left").select(
        archive_id.cast("bigint").alias("archive_id"),
        member_name.alias("member_name"),
        "file_year",
        "status",
        "station_code",
        F.zeroifnull("hour_rows").alias("hour_rows"),
        "missing_rain_pct",
        "rain_mm",
    )
