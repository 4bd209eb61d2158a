"""Raw input folder with one Parquet file or directory per table, covering all years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.sources.outage_files import CALLS, INTERRUPTIONS, Dataset, stage
from stormledger.storage.files import SharedPath
from stormledger.study import Study

STUDY_FILE = "study.json"

_OUTAGE_TABLES = {
    CALLS: {"service_calls": CALLS.old_layout, "service_calls_v2": CALLS.new_layout},
    INTERRUPTIONS: {
        "interruptions": INTERRUPTIONS.old_layout,
        "interruptions_v2": INTERRUPTIONS.new_layout,
    },
}

SCHEMAS = {
    **{
        name: dataset.schema(layout)
        for dataset, layouts in _OUTAGE_TABLES.items()
        for name, layout in layouts.items()
    },
    "station_lines": "file_name string, file_year int, line_no bigint, line_text string",
    "weather_archives": "archive_id bigint, file_year int, zip_bytes binary",
    "municipalities": "line_no bigint, municipio string, codigo_ibge string",
    "municipality_points": "codigo_ibge string, nome string, latitude double, longitude double",
    "municipality_lists": "file_name string, file_text string",
}


class Deliveries:
    """Reader for the raw tables stored at ``<folder>/<name>.parquet``.

    The study is configured by ``study.json`` in the folder, or by the ``Study`` defaults if absent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        study_file = self.folder / STUDY_FILE
        self.study = (
            Study.from_json(study_file.read_text()) if study_file.exists() else Study()
        )

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name))

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Streaming treats a plain path as a directory; a glob also matches a single file.
        return reader.parquet(self._location("{" + name + "}"))

    def outage_files(self, dataset: Dataset) -> list[DataFrame]:
        """Read a dataset's raw tables with their actual schemas, so loads can validate them."""
        return [
            self.spark.read.parquet(self._location(name))
            for name in _OUTAGE_TABLES[dataset]
        ]

    def staged(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's staging rows from both layouts."""
        return stage(map(self.read, _OUTAGE_TABLES[dataset]), dataset, self.study)

    def staged_stream(
        self, dataset: Dataset, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return the streaming equivalent of ``staged``."""
        streams = (
            self.read_stream(name, files_per_batch) for name in _OUTAGE_TABLES[dataset]
        )
        return stage(streams, dataset, self.study)

    def municipality_list(self) -> DataFrame:
        """Read the state's municipality list: ``line_no``, code and name."""
        return self.read("municipalities").withColumnsRenamed(
            {"codigo_ibge": "municipality_code", "municipio": "municipality_name"}
        )

    def municipality_points(self) -> DataFrame:
        """Read the municipality centre coordinates: code, ``latitude`` and ``longitude``."""
        points = self.read("municipality_points").drop("nome")
        return points.withColumnRenamed("codigo_ibge", "municipality_code")

    def _location(self, name: str) -> str:
        return str(self.folder / f"{name}.parquet")
