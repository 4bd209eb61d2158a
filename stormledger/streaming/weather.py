"""Aggregate streaming station lines into daily weather, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.model import weather
from stormledger.session import run_concurrently
from stormledger.sources import station_files
from stormledger.sources.station_files import FILE_KEY
from stormledger.storage.scratch import materialize
from stormledger.streaming.runner import Pace, StreamJob, get_stream_table
from stormledger.streaming.upserts import UpsertTable
from stormledger.warehouse.store import Warehouse
from stormledger.warehouse.tables import (
    YEAR_PARTITION_COLUMNS,
    DAILY_MEASURES,
    DAILY_WEATHER,
    Table,
)

_STREAM = "daily_weather"
_FILE = {"file_name": "string", "file_year": "int"}

HEAD_LINE = Table(
    "head_line",
    {**_FILE, "line_no": "bigint", "line_text": "string"},
    keys=((*FILE_KEY, "line_no"),),
    partitions=YEAR_PARTITION_COLUMNS,
)

FILE_DAY = Table(
    "file_day",
    {**_FILE, "local_date": "date", **DAILY_MEASURES},
    keys=((*FILE_KEY, "local_date"),),
    partitions=(*YEAR_PARTITION_COLUMNS, "local_date"),
)

# A late-arriving header line can remove a file, and therefore entire days, from a station. Those
# rows are soft-deleted by setting is_current to false.
STATION_DAY = Table(
    DAILY_WEATHER.name,
    {**DAILY_WEATHER.columns, "is_current": "boolean"},
    DAILY_WEATHER.keys,
    partitions=("local_date",),
)


def stream_daily_weather(
    spark: SparkSession,
    folder: str,
    warehouse_folder: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the daily weather table and return the stored result.

    A file's measurements may arrive before the header that identifies its station, so the stream
    persists each file's header lines and daily aggregates. Each batch uses both to recompute the
    station-days for the affected dates and upserts those that changed.
    """
    job = StreamJob(_STREAM, spark, folder, warehouse_folder, pace)
    study = job.deliveries.study
    headers, file_days, station_days = map(
        job.table, (HEAD_LINE, FILE_DAY, STATION_DAY)
    )
    combine = partial(weather.combine_days, keys=FILE_KEY)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: headers.upsert(
                station_files.filter_head_lines(lines_df).distinct(), batch_id
            ),
            lambda: file_days.merge(
                weather.roll_up_file_days(lines_df, study), batch_id, combine
            ),
        )
        dates_df = materialize(_get_affected_dates(headers, file_days))
        affected_df = file_days.read_matching(dates_df)
        files_df = station_files.parse_file_heads(
            headers.read_matching(affected_df.select(*FILE_KEY)), study
        )
        after_df = weather.station_days(affected_df, files_df)
        before_df = _current(station_days.read_matching(dates_df, before=batch_id))
        station_days.upsert(_diff_station_days(before_df, after_df), batch_id)

    job.run(job.raw("station_lines"), process_batch)
    return read_daily_weather(job.warehouse)


def read_daily_weather(warehouse: Warehouse) -> DataFrame:
    """Read the current rows written so far by ``stream_daily_weather``."""
    return _current(get_stream_table(warehouse, _STREAM, STATION_DAY).read())


def _get_affected_dates(headers: UpsertTable, file_days: UpsertTable) -> DataFrame:
    """Return the dates with new measurements, plus all dates in files with new header lines."""
    affected_df = file_days.read_matching(headers.latest_changes().select(*FILE_KEY))
    return (
        file_days.latest_changes()
        .unionByName(affected_df)
        .select("local_date")
        .distinct()
    )


def _diff_station_days(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return inserted and updated station-days, plus soft deletes for those that were removed."""
    join_keys = list(DAILY_WEATHER.keys[0])
    measures = F.struct(*DAILY_MEASURES)
    return (
        before_df.select(*join_keys, measures.alias("before"))
        .join(after_df.select(*join_keys, measures.alias("after")), join_keys, "full")
        .filter(~F.equal_null("before", "after"))
        .select(*join_keys, "after.*", F.col("after").isNotNull().alias("is_current"))
    )


def _current(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_current")).drop("is_current")
