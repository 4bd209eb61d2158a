"""Queries for inspecting a folder of raw inputs without loading them into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stormledger.sources import municipality_lists, station_files
from stormledger.sources.archives import UnpackedArchives, unpack
from stormledger.sources.deliveries import Deliveries
from stormledger.storage.scratch import materialize
from stormledger.warehouse.store import Warehouse
from stormledger.warehouse.tables import QUARANTINE_MUNICIPALITY_LISTS

_log = logging.getLogger(__name__)


def unpack_weather_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the state's station files from all archives as numbered lines.

    Corrupt archives are skipped with a logged warning and do not affect the others. Use
    ``unreadable_weather_archives`` to list them.
    """
    return _unpack_weather_archives(spark, folder).lines


def unreadable_weather_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unreadable archives that need redelivery, each with its error."""
    return _unpack_weather_archives(spark, folder).unreadable


def check_station_files(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Return each weather file's status and station, to detect schema drift before loading.

    With ``strict``, a nonstandard header raises an error naming the file and the columns found.
    """
    deliveries = Deliveries(spark, folder)
    files = station_files.validate_files(
        deliveries.read("station_lines"), deliveries.study
    )
    if strict:
        files = materialize(files)
        station_files.require_standard_headers(files)
    return files.drop("detail")


def unreadable_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines of well-formed weather files that a load rejects for an invalid date or hour."""
    deliveries = Deliveries(spark, folder)
    lines = deliveries.read("station_lines")
    return station_files.find_unparseable_lines(
        lines, station_files.parse_file_heads(lines, deliveries.study)
    )


def read_municipality_lists(
    spark: SparkSession, folder: str, *, warehouse_folder: str | None = None
) -> DataFrame:
    """Read the entries of municipality lists in any layout.

    Each rejected file is logged as a warning with the columns found. If ``warehouse_folder`` is
    set, the rejections also overwrite its municipality list quarantine table.
    """
    deliveries = Deliveries(spark, folder)
    files = deliveries.read("municipality_lists")
    rejected_files = municipality_lists.get_rejected_lists(files)
    if warehouse_folder:
        warehouse = Warehouse.create(spark, warehouse_folder, deliveries.study)
        warehouse.replace(QUARANTINE_MUNICIPALITY_LISTS, rejected_files)
        rejected_files = warehouse.read(QUARANTINE_MUNICIPALITY_LISTS)
    for row in rejected_files.toLocalIterator():
        _log.warning("Refused %s (%s); columns found: %s", *row)
    return municipality_lists.parse_lists(files, deliveries.study.state).drop("line_no")


def refused_municipality_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the municipality lists missing a code or name column, with the columns found."""
    return municipality_lists.get_rejected_lists(
        Deliveries(spark, folder).read("municipality_lists")
    )


def _unpack_weather_archives(spark: SparkSession, folder: str) -> UnpackedArchives:
    deliveries = Deliveries(spark, folder)
    return unpack(deliveries.read("weather_archives"), deliveries.study.state_tag)
