"""Warehouse storage: one folder containing a Parquet table for each table definition.

Every write overwrites whole partitions through Spark's commit protocol, so rerunning an interrupted
job neither loses nor duplicates rows. Each table supports only one writer at a time.

Each model has two build slots. A rebuild writes to the inactive slot and then assigns it the higher
build number, so reports see either the complete previous model or the complete new one.
"""

from __future__ import annotations

import json
import logging
import traceback
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.errors import WarehouseError
from stormledger.operators.frames import create_literal_df
from stormledger.operators.sizing import is_small
from stormledger.storage.files import SharedPath
from stormledger.storage.scratch import new_scratch_folder
from stormledger.study import Study, Years, filter_years
from stormledger.warehouse.tables import (
    ALL_TABLES,
    DELIVERY_COLUMN,
    MODEL_BY_TABLE,
    Table,
)

_log = logging.getLogger(__name__)

MAIN_DELIVERY = "main"

_STUDY_FILE = "_warehouse.json"
_SCHEMAS_FILE = "_schemas.json"
_BUILD_FILE = "_build"
_BUILD_SLOTS = ("a", "b")
_READY_MARKER = "ready"
_OUTDATED_MARKER = "rebuild after a load"

# A partition, identified by its path segments.
_Partition = tuple[str, ...]


class Warehouse:
    """Reads and overwrites the tables in one folder. Instantiate with ``create`` or ``open``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        study: Study,
        drafted_model: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.study = study
        self._drafted_model = drafted_model

    @classmethod
    def exists(cls, spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a warehouse."""
        return (SharedPath(spark, folder) / _STUDY_FILE).exists()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open a warehouse. Raises if its tables were created with other columns than today's."""
        if not cls.exists(spark, folder):
            raise WarehouseError(f"{folder} is not a warehouse")
        root = SharedPath(spark, folder)
        _validate_stored_schemas(root / _SCHEMAS_FILE)
        return cls(spark, folder, Study.from_json((root / _STUDY_FILE).read_text()))

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str | None = None, study: Study | None = None
    ) -> Warehouse:
        """Create a warehouse with empty tables, or open it if it already exists.

        Without a folder, it is created in scratch space for the lifetime of the application. A
        folder with other contents is rejected so that overwrites never affect unrelated files.
        """
        root = SharedPath(spark, folder or new_scratch_folder(spark))
        if not cls.exists(spark, str(root)):
            if any(not entry.name.startswith(".") for entry in root.children()):
                raise WarehouseError(f"{root} is neither empty nor a warehouse")
            (root / _STUDY_FILE).create_text((study or Study()).to_json())
        warehouse = cls.open(spark, str(root))
        if study not in (None, warehouse.study):
            raise WarehouseError(
                f"{root} was loaded for another study: {warehouse.study}"
            )
        if not (root / _SCHEMAS_FILE).exists():
            for table in ALL_TABLES:
                warehouse.location(table).make_folder()
            schemas = {table.name: table.columns for table in ALL_TABLES}
            (root / _SCHEMAS_FILE).create_text(json.dumps(schemas, indent=2))
        return warehouse

    def location(self, table: Table) -> SharedPath:
        """Return the folder containing a table's current data files."""
        model = MODEL_BY_TABLE.get(table)
        if model is None:
            return self.folder / table.name
        inactive_slot, active_slot = sorted(self._sides(model), key=_read_build_number)
        return (
            inactive_slot if model == self._drafted_model else active_slot
        ) / table.name

    def read(self, table: Table, years: Years = None) -> DataFrame:
        """Read a table with its declared schema, optionally filtered to ``years``."""
        return filter_years(self._scan(table), years).select(*table.columns)

    def read_delivery(
        self, table: Table, delivery: str, years: Years = None
    ) -> DataFrame:
        """Read the rows loaded from one delivery."""
        df = filter_years(self._scan(table), years)
        return df.filter(F.col(DELIVERY_COLUMN) == delivery).select(*table.columns)

    def years(self, table: Table, delivery: str | None = None) -> set[int]:
        """Return the years with partitions in a table, optionally for a single delivery."""
        return {
            int(partition[0].removeprefix("file_year="))
            for partition in self._file_per_partition(table)
            if delivery is None or partition[-1] == f"{DELIVERY_COLUMN}={delivery}"
        }

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(table, df, "static", MAIN_DELIVERY)

    def replace_years(self, table: Table, df: DataFrame, years: Years = None) -> None:
        """Overwrite all partitions for ``years``, defaulting to the years present in ``df``.

        Other years are unaffected. Existing rows remain until the new ones are fully written,
        and a requested year with no new rows is truncated.
        """
        written, untouched = self._write_partitions(
            table, filter_years(df, years), MAIN_DELIVERY
        )
        replaced = {year for year, *_ in written} | {
            f"file_year={year}" for year in years or ()
        }
        self._empty(
            table, [partition for partition in untouched if partition[0] in replaced]
        )

    def replace_delivery(
        self, table: Table, df: DataFrame, delivery: str, years: Collection[int]
    ) -> None:
        """Write a late-arriving delivery, overwriting its existing partitions for ``years``."""
        _, untouched = self._write_partitions(table, filter_years(df, years), delivery)
        replaced = {
            (f"file_year={year}", f"{DELIVERY_COLUMN}={delivery}") for year in years
        }
        self._empty(
            table, [partition for partition in untouched if partition in replaced]
        )

    def unfinished_change(self, model: str) -> str | None:
        """Return the model's pending or incomplete operation, or None if it is ready."""
        status_file = self._status_file(model)
        status = status_file.read_text() if status_file.exists() else "first build"
        return None if status == _READY_MARKER else status

    def require_ready(self, model: str) -> None:
        """Raise unless the model is fully built and up to date with staging."""
        operation = self.unfinished_change(model)
        if operation is not None:
            raise WarehouseError(
                f"the {model} model in {self.folder} awaits its {operation}"
            )

    def require_readable(self, model: str) -> None:
        """Like ``require_ready``, but only warn if the model is fully built and outdated."""
        if self.unfinished_change(model) == _OUTDATED_MARKER:
            _log.warning(
                "The %s model in %s does not show the latest load", model, self.folder
            )
        else:
            self.require_ready(model)

    def mark_outdated(self, model: str) -> None:
        """Mark a ready model as outdated before its staging tables change."""
        if self.unfinished_change(model) is None:
            self._status_file(model).write_text(_OUTDATED_MARKER)

    @contextmanager
    def rebuilding(self, model: str) -> Iterator[Warehouse]:
        """Yield a draft warehouse for rebuilding all of a model's tables; activate it on success.

        On failure, the previous build stays active and the traceback is written to ``_errors``.
        """
        with self._keeping_errors(model):
            yield Warehouse(
                self.spark, str(self.folder), self.study, drafted_model=model
            )
        inactive_slot, active_slot = sorted(self._sides(model), key=_read_build_number)
        (inactive_slot / _BUILD_FILE).write_text(
            str(_read_build_number(active_slot) + 1)
        )
        self._status_file(model).write_text(_READY_MARKER)

    @contextmanager
    def changing(self, model: str, operation: str) -> Iterator[None]:
        """Mark a model as unavailable to reports until an in-place update completes.

        On failure, the traceback is written to ``_errors``.
        """
        status_file = self._status_file(model)
        status_file.write_text(operation)
        with self._keeping_errors(model):
            yield
        status_file.write_text(_READY_MARKER)

    @contextmanager
    def _keeping_errors(self, model: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            now = datetime.now(timezone.utc)
            error_file = self.folder / "_errors" / f"{model}-{now:%Y%m%dT%H%M%S.%f}.txt"
            error_file.write_text(traceback.format_exc())
            error.add_note(f"The full error text is in {error_file}")
            raise

    def _sides(self, model: str) -> list[SharedPath]:
        return [self.folder / f"{model}-{slot}" for slot in _BUILD_SLOTS]

    def _status_file(self, model: str) -> SharedPath:
        return self.folder / "_status" / model

    def _scan(self, table: Table) -> DataFrame:
        schema = table.schema + (
            f", {DELIVERY_COLUMN} string" if DELIVERY_COLUMN in table.partitions else ""
        )
        return self.spark.read.schema(schema).parquet(str(self.location(table)))

    def _write(
        self, table: Table, df: DataFrame, overwrite_mode: str, delivery: str
    ) -> None:
        df = table.conform(df)
        if DELIVERY_COLUMN in table.partitions:
            df = df.withColumn(DELIVERY_COLUMN, F.lit(delivery))
        if table.partitions and is_small(df):
            # Avoid small files: write one file per year instead of one per year per task.
            df = df.repartition("file_year")
        df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
            str(self.location(table)), "overwrite", list(table.partitions) or None
        )

    def _write_partitions(
        self, table: Table, df: DataFrame, delivery: str
    ) -> tuple[list[_Partition], list[_Partition]]:
        """Overwrite the partitions present in ``df``; return the written and untouched partitions.

        Spark generates new file names on every write, so comparing them identifies the written
        partitions without a second scan of the data.
        """
        before = self._file_per_partition(table)
        # With no existing data to preserve, static mode avoids moving files partition by partition.
        self._write(table, df, "dynamic" if before else "static", delivery)
        after = self._file_per_partition(table) if before else {}
        untouched = [
            partition
            for partition in after
            if after[partition] == before.get(partition)
        ]
        return [
            partition for partition in after if partition not in untouched
        ], untouched

    def _file_per_partition(self, table: Table) -> dict[_Partition, str]:
        """Map each partition to the name of one of its data files."""
        folders = {(): self.location(table)}
        for column in table.partitions:
            folders = {
                (*partition, child.name): child
                for partition, folder in folders.items()
                for child in folder.children(f"{column}=")
            }
        files = {
            partition: folder.any_data_file() for partition, folder in folders.items()
        }
        return {partition: file.name for partition, file in files.items() if file}

    def _empty(self, table: Table, partitions: Sequence[_Partition]) -> None:
        for partition in partitions:
            empty_df = create_literal_df(self.spark, table.schema).drop(
                *table.partitions
            )
            empty_df.write.parquet(
                str(self.location(table) / "/".join(partition)), "overwrite"
            )


def _read_build_number(side: SharedPath) -> int:
    """Return a slot's build number, or 0 if the build or the write of its number never finished."""
    file = side / _BUILD_FILE
    return int(file.read_text() or 0) if file.exists() else 0


def _validate_stored_schemas(schemas_file: SharedPath) -> None:
    """Raise on schema drift, since Parquet would silently read added or renamed columns as null."""
    stored_schemas = (
        json.loads(schemas_file.read_text()) if schemas_file.exists() else {}
    )
    for table in ALL_TABLES:
        if stored_schemas.get(table.name, table.columns) != table.columns:
            raise WarehouseError(
                f"{table.name} was created with other columns; see {schemas_file}"
            )
