"""Read access to the model for reports, whether it is stored or derived on the fly."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.model import dimensions, facts, weather
from stormledger.sources import station_files
from stormledger.sources.deliveries import Deliveries
from stormledger.sources.outage_files import CALLS, INTERRUPTIONS
from stormledger.study import Study
from stormledger.warehouse import tables
from stormledger.warehouse.store import Warehouse
from stormledger.warehouse.tables import OUTAGE, WEATHER


def open_model(spark: SparkSession, folder: str) -> Model:
    """Open the stored model if the folder is a warehouse, else derive it from raw deliveries."""
    if Warehouse.exists(spark, folder):
        return StoredModel(Warehouse.open(spark, folder))
    return DerivedModel(Deliveries(spark, folder))


class Model(ABC):
    """Interface to the tables that reports read. Both implementations return the same rows.

    Callers request fact columns explicitly. Selecting the first row per key couples its columns,
    so Spark cannot prune the unused ones by itself when deriving a fact table.
    """

    study: Study

    @property
    @abstractmethod
    def staged_calls(self) -> DataFrame:
        """The utility's calls as published, including duplicates."""

    @property
    @abstractmethod
    def staged_interruptions(self) -> DataFrame:
        """The utility's interruptions as published, including duplicates."""

    @property
    @abstractmethod
    def staged_hours(self) -> DataFrame:
        """Hourly measurements from the accepted weather files, including duplicates."""

    @property
    @abstractmethod
    def municipalities(self) -> DataFrame:
        """The municipality dimension."""

    @property
    @abstractmethod
    def causes(self) -> DataFrame:
        """The cause dimension."""

    @property
    @abstractmethod
    def network_sets(self) -> DataFrame:
        """The network set dimension."""

    @abstractmethod
    def interruptions(self, *columns: str) -> DataFrame:
        """Return deduplicated interruptions with their order number, year and the given columns."""

    @abstractmethod
    def called_occurrences(self, *columns: str) -> DataFrame:
        """Return the given columns for occurrences that have a call, and therefore timestamps.

        ``occurrence_no`` can also be requested.
        """

    @abstractmethod
    def occurrences(self, *columns: str) -> DataFrame:
        """Return the given columns of the occurrence fact table, or all columns by default."""

    @property
    @abstractmethod
    def places(self) -> DataFrame:
        """The municipalities with known centre coordinates."""

    @property
    @abstractmethod
    def stations(self) -> DataFrame:
        """The station dimension."""

    @property
    @abstractmethod
    def daily_weather(self) -> DataFrame:
        """Weather aggregated by station and local day."""

    @property
    @abstractmethod
    def station_links(self) -> DataFrame:
        """Each municipality's nearest stations per year."""

    def links_and_days(self) -> tuple[DataFrame, DataFrame]:
        """Return ``station_links`` and ``daily_weather`` for reports that need both."""
        return self.station_links, self.daily_weather


class DerivedModel(Model):
    """Model derived lazily from raw deliveries. Only the tables and columns used are computed."""

    def __init__(self, deliveries: Deliveries) -> None:
        self._deliveries = deliveries
        self.study = deliveries.study

    @cached_property
    def staged_calls(self) -> DataFrame:
        return self._deliveries.staged(CALLS)

    @cached_property
    def staged_interruptions(self) -> DataFrame:
        return self._deliveries.staged(INTERRUPTIONS)

    @cached_property
    def staged_hours(self) -> DataFrame:
        files = station_files.parse_file_heads(self._station_lines, self.study)
        return station_files.build_station_hours(self._station_lines, files, self.study)

    @cached_property
    def municipalities(self) -> DataFrame:
        entries = self._deliveries.municipality_list()
        return dimensions.build_municipality_dimension(entries, self.study.state)

    @cached_property
    def causes(self) -> DataFrame:
        return dimensions.build_cause_dimension(self.staged_interruptions)

    @cached_property
    def network_sets(self) -> DataFrame:
        dimension = dimensions.network_set_dimension(self.staged_interruptions)
        return dimension.select(*tables.NETWORK_SET_COLUMNS)

    def interruptions(self, *columns: str) -> DataFrame:
        return facts.deduplicate_interruptions(self.staged_interruptions, columns)

    def called_occurrences(self, *columns: str) -> DataFrame:
        return facts.called_occurrences(
            self.staged_interruptions, self.staged_calls, self.municipalities, columns
        )

    def occurrences(self, *columns: str) -> DataFrame:
        columns = columns or tuple(tables.OCCURRENCE_COLUMNS)
        return facts.occurrence_fact(
            self.staged_interruptions, self.staged_calls, self.municipalities, columns
        )

    @cached_property
    def places(self) -> DataFrame:
        return weather.located_places(self._deliveries.municipality_points())

    @cached_property
    def stations(self) -> DataFrame:
        files = station_files.validate_files(self._station_lines, self.study)
        return weather.build_station_dimension(
            station_files.filter_accepted_files(files)
        )

    @cached_property
    def daily_weather(self) -> DataFrame:
        files = station_files.parse_file_heads(self._station_lines, self.study)
        return weather.station_days(
            weather.roll_up_file_days(self._station_lines, self.study), files
        )

    @cached_property
    def station_links(self) -> DataFrame:
        return weather.station_links(self.places, self.stations)

    def links_and_days(self) -> tuple[DataFrame, DataFrame]:
        stations, daily_weather = weather.build_stations_and_days(
            self._station_lines, self.study
        )
        return weather.station_links(self.places, stations), daily_weather

    @cached_property
    def _station_lines(self) -> DataFrame:
        return self._deliveries.read("station_lines")


class StoredModel(Model):
    """Model backed by warehouse tables. Reading a partially written model raises an error."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.study = warehouse.study

    @cached_property
    def staged_calls(self) -> DataFrame:
        return self._warehouse.read(tables.STAGING_CALLS)

    @cached_property
    def staged_interruptions(self) -> DataFrame:
        return self._warehouse.read(tables.STAGING_INTERRUPTIONS)

    @cached_property
    def staged_hours(self) -> DataFrame:
        return self._warehouse.read(tables.STAGING_STATION_HOURS)

    @cached_property
    def municipalities(self) -> DataFrame:
        return self._read(OUTAGE, tables.MUNICIPALITY)

    @cached_property
    def causes(self) -> DataFrame:
        return self._read(OUTAGE, tables.CAUSE)

    @cached_property
    def network_sets(self) -> DataFrame:
        return self._read(OUTAGE, tables.NETWORK_SET).select(
            *tables.NETWORK_SET_COLUMNS
        )

    def interruptions(self, *columns: str) -> DataFrame:
        return self._read(OUTAGE, tables.INTERRUPTION).select(
            *facts.ORDER_KEY_COLUMNS, *columns
        )

    def called_occurrences(self, *columns: str) -> DataFrame:
        return (
            self._read(OUTAGE, tables.OCCURRENCE)
            .filter(~F.col("is_surrogate"))
            .withColumn("occurrence_no", facts.extract_occurrence_no("occurrence_key"))
            .select(*columns)
        )

    def occurrences(self, *columns: str) -> DataFrame:
        return self._read(OUTAGE, tables.OCCURRENCE).select(
            *(columns or tables.OCCURRENCE_COLUMNS)
        )

    @cached_property
    def places(self) -> DataFrame:
        return self._read(WEATHER, tables.MUNICIPALITY_POINT)

    @cached_property
    def stations(self) -> DataFrame:
        return self._read(WEATHER, tables.STATION)

    @cached_property
    def daily_weather(self) -> DataFrame:
        return self._read(WEATHER, tables.DAILY_WEATHER)

    @cached_property
    def station_links(self) -> DataFrame:
        return self._read(WEATHER, tables.MUNICIPALITY_STATION)

    def _read(self, model_name: str, table: tables.Table) -> DataFrame:
        self._warehouse.require_readable(model_name)
        return self._warehouse.read(table)
