"""Weather model: yearly station dimension, daily aggregates and municipality-station links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.numbers import is_finite
from stormledger.operators.picking import first_per_key, last_per_key
from stormledger.operators.spatial import find_nearest_neighbors
from stormledger.session import run_concurrently
from stormledger.sources.station_files import (
    FILE_KEY,
    filter_accepted_files,
    parse_readings,
    parse_file_heads,
)
from stormledger.storage.scratch import materialize
from stormledger.study import Study
from stormledger.warehouse.tables import MEASURE_TYPE, MUNICIPALITY_STATION, STATION

STATIONS_PER_MUNICIPALITY = 3

_ROLLED_UP_MEASURES = ("rain_mm", "gust_ms", "temp_max_c", "temp_min_c")


def build_station_dimension(station_files: DataFrame) -> DataFrame:
    """Build one row per station and year (stations can move), using the last file by name."""
    latest = last_per_key(
        station_files,
        ["station_code", "file_year"],
        ["file_name", "station_name", "latitude", "longitude", "altitude"],
        file_count=F.count("*"),
    )
    return latest.select(*STATION.columns)


def roll_up_days(
    readings: DataFrame, study: Study, keys: Sequence[str] = ("station_code",)
) -> DataFrame:
    """Aggregate hourly UTC readings by local date within the study period.

    A local day can span two yearly files, so pass all years together. Missing measurements stay
    null, and the hour counts give the number of readings behind each aggregate.
    """
    dated_readings = readings.withColumn("local_date", _local_date(study))
    return _summarize_days(dated_readings.filter(study.covers("local_date")), keys)


def combine_days(partial_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial daily aggregates from different files or batches."""
    return partial_days.groupBy(*keys, "local_date").agg(
        F.sum("rain_mm").try_cast(MEASURE_TYPE).alias("rain_mm"),
        F.sum("rain_hours").alias("rain_hours"),
        F.max("gust_max_ms").alias("gust_max_ms"),
        F.sum("gust_hours").alias("gust_hours"),
        F.max("temp_max_c").alias("temp_max_c"),
        F.min("temp_min_c").alias("temp_min_c"),
        F.sum("temp_hours").alias("temp_hours"),
    )


def roll_up_file_days(lines: DataFrame, study: Study) -> DataFrame:
    """Aggregate raw weather lines by file and local date, regardless of file status."""
    return roll_up_days(
        parse_readings(lines, study, _ROLLED_UP_MEASURES), study, FILE_KEY
    )


def build_stations_and_days(
    lines: DataFrame, study: Study
) -> tuple[DataFrame, DataFrame]:
    """Build the station dimension and daily weather in a single pass over the readings."""
    readings = parse_readings(lines, study, _ROLLED_UP_MEASURES)
    # Filter to the study period later, since dates outside it still show that a file has data.
    days_by_file, files = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            _summarize_days(
                readings.withColumn("local_date", _local_date(study)), FILE_KEY
            )
        ),
        lambda: materialize(parse_file_heads(lines, study)),
    )
    files_with_data = filter_accepted_files(files).join(
        days_by_file.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
    )
    return build_station_dimension(files_with_data), station_days(
        days_by_file.filter(study.covers("local_date")), files
    )


def station_days(days_by_file: DataFrame, files: DataFrame) -> DataFrame:
    """Merge the daily aggregates of accepted files by station.

    Each file has at most one row per day here, regardless of line count, so there are no hot keys.
    """
    stations = filter_accepted_files(files).select(*FILE_KEY, "station_code")
    return combine_days(days_by_file.join(stations, FILE_KEY), ["station_code"])


def located_places(points: DataFrame) -> DataFrame:
    """Return municipalities whose centre has finite coordinates."""
    return points.filter(is_finite("latitude") & is_finite("longitude"))


def station_links(
    municipalities: DataFrame,
    stations: DataFrame,
    count: int = STATIONS_PER_MUNICIPALITY,
) -> DataFrame:
    """Find the nearest stations per municipality and year, using that year's coordinates."""
    links = find_nearest_neighbors(
        municipalities,
        "municipality_code",
        stations,
        "station_code",
        count=count,
        per=["file_year"],
    )
    return links.select(*MUNICIPALITY_STATION.columns)


def municipality_days(
    links: DataFrame,
    daily_weather: DataFrame,
    max_distance_km: float,
    required_column: str | None = None,
) -> DataFrame:
    """Return daily weather per municipality from the nearest linked station with data that day.

    If ``required_column`` is set, rows where it is null are ignored. All values for a day come from
    the same station. Days with no station within ``max_distance_km`` are omitted.
    """
    valid_days = (
        daily_weather.filter(F.col(required_column).isNotNull())
        if required_column
        else daily_weather
    )
    candidates = links.filter(F.col("distance_km") <= max_distance_km).join(
        valid_days.withColumn("file_year", F.year("local_date")),
        ["station_code", "file_year"],
    )
    return first_per_key(
        candidates,
        ["municipality_code", "local_date"],
        ["rank_no", "station_code", "distance_km", "rain_mm", "gust_max_ms"],
    )


def _local_date(study: Study) -> Column:
    local_hour = F.substring("hour_utc", 1, 2).try_cast("int") + study.utc_offset_hours
    return F.date_add("date_utc", F.floor(local_hour / 24).cast("int"))


def _summarize_days(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return readings.groupBy(*keys, "local_date").agg(
        F.sum("rain_mm").try_cast(MEASURE_TYPE).alias("rain_mm"),
        F.count("rain_mm").alias("rain_hours"),
        F.max("gust_ms").alias("gust_max_ms"),
        F.count("gust_ms").alias("gust_hours"),
        F.max("temp_max_c").alias("temp_max_c"),
        F.min("temp_min_c").alias("temp_min_c"),
        F.count("temp_max_c").alias("temp_hours"),
    )
