"""Warehouse table definitions: schemas, unique keys, foreign keys and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stormledger.functions.causes import LEVELS

MEASURE_TYPE = "decimal(18,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

# A year's main load and each of its late-arriving deliveries are stored in separate partitions.
DELIVERY_COLUMN = "delivery"
YEAR_PARTITION_COLUMNS = ("file_year",)
YEAR_DELIVERY_PARTITION_COLUMNS = ("file_year", DELIVERY_COLUMN)


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A foreign key from ``columns`` to the columns of the same name in ``target``."""

    columns: tuple[str, ...]
    target: Table


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema, key constraints and partition columns."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[tuple[str, ...], ...] = ()
    links: tuple[ForeignKey, ...] = ()
    partitions: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        return df.select(*self.columns).to(StructType.fromDDL(self.schema))


STAGING_CALLS = Table(
    "staging_calls",
    {
        "file_year": "int",
        "published_on": "date",
        "agent_name": "string",
        "agent_tax_id": "string",
        "occurrence_no": "string",
        "set_code": "string",
        "started_at": TIMESTAMP_TYPE,
        "channel": "string",
        "ended_at": TIMESTAMP_TYPE,
        "cause_text": "string",
        "interruption_ref": "string",
        "prep_min": "double",
        "travel_min": "double",
        "work_min": "double",
        "vehicle": "string",
        "municipality_code": "string",
    },
    partitions=YEAR_DELIVERY_PARTITION_COLUMNS,
)

STAGING_INTERRUPTIONS = Table(
    "staging_interruptions",
    {
        "file_year": "int",
        "published_on": "date",
        "set_code": "string",
        "set_name": "string",
        "feeder": "string",
        "substation": "string",
        "order_no": "string",
        "interruption_type": "string",
        "reason_code": "string",
        "started_at": TIMESTAMP_TYPE,
        "ended_at": TIMESTAMP_TYPE,
        "cause_text": "string",
        "voltage": "double",
        "consumers": "bigint",
        "set_consumers": "bigint",
        "report_year": "bigint",
        "agent_name": "string",
        "agent_short_name": "string",
        "agent_tax_id": "string",
    },
    partitions=YEAR_DELIVERY_PARTITION_COLUMNS,
)

STAGING_STATIONS = Table(
    "staging_stations",
    {
        "file_name": "string",
        "file_year": "int",
        "status": "string",
        "station_code": "string",
        "station_name": "string",
        "state": "string",
        "latitude": "double",
        "longitude": "double",
        "altitude": "double",
        "founded": "string",
    },
    partitions=YEAR_PARTITION_COLUMNS,
)

# Must match the field order of a raw weather line, after the date and hour.
HOURLY_MEASURES = (
    "rain_mm",
    "pressure_mb",
    "pressure_max_mb",
    "pressure_min_mb",
    "radiation_kj_m2",
    "temp_c",
    "dew_c",
    "temp_max_c",
    "temp_min_c",
    "dew_max_c",
    "dew_min_c",
    "humidity_max_pct",
    "humidity_min_pct",
    "humidity_pct",
    "wind_direction_deg",
    "gust_ms",
    "wind_speed_ms",
)

STAGING_STATION_HOURS = Table(
    "staging_station_hours",
    {
        "file_name": "string",
        "file_year": "int",
        "line_no": "bigint",
        "station_code": "string",
        "date_utc": "date",
        "hour_utc": "string",
        **dict.fromkeys(HOURLY_MEASURES, MEASURE_TYPE),
    },
    partitions=YEAR_PARTITION_COLUMNS,
)

MUNICIPALITY = Table(
    "municipality",
    {"municipality_code": "string", "municipality_name": "string", "state": "string"},
    keys=(("municipality_code",),),
)

CAUSE = Table(
    "cause",
    {"cause_id": "bigint", **dict.fromkeys(LEVELS, "string")},
    keys=(LEVELS, ("cause_id",)),
)

NETWORK_SET_COLUMNS = {
    "set_code": "string",
    "set_name": "string",
    "total_consumers": "bigint",
}

# Merges use the start time of a set's latest record to decide whether a late one supersedes it.
NETWORK_SET = Table(
    "network_set",
    {**NETWORK_SET_COLUMNS, "latest_start": TIMESTAMP_TYPE},
    keys=(("set_code",),),
)

OCCURRENCE_COLUMNS = {
    "occurrence_key": "string",
    "file_year": "int",
    "is_surrogate": "boolean",
    "municipality_code": "string",
    "set_code": "string",
    **dict.fromkeys(LEVELS, "string"),
    "started_at": TIMESTAMP_TYPE,
    "ended_at": TIMESTAMP_TYPE,
    "prep_min": "double",
    "travel_min": "double",
    "work_min": "double",
}

OCCURRENCE = Table(
    "occurrence",
    {"occurrence_id": "binary", **OCCURRENCE_COLUMNS, "cause_id": "bigint"},
    keys=(("occurrence_key",),),
    links=(
        ForeignKey(("municipality_code",), MUNICIPALITY),
        ForeignKey(("cause_id",), CAUSE),
        ForeignKey(("set_code",), NETWORK_SET),
    ),
    partitions=YEAR_PARTITION_COLUMNS,
)

INTERRUPTION_COLUMNS = {
    "file_year": "int",
    "order_no": "string",
    "occurrence_key": "string",
    "matched": "boolean",
    "started_at": TIMESTAMP_TYPE,
    "ended_at": TIMESTAMP_TYPE,
    "consumers": "bigint",
    "set_code": "string",
    "cause_text": "string",
}

INTERRUPTION = Table(
    "interruption",
    {"interruption_id": "binary", **INTERRUPTION_COLUMNS},
    keys=(("order_no", "file_year"),),
    links=(ForeignKey(("occurrence_key",), OCCURRENCE),),
    partitions=YEAR_PARTITION_COLUMNS,
)

STATION = Table(
    "station",
    {
        "station_code": "string",
        "file_year": "int",
        "station_name": "string",
        "latitude": "double",
        "longitude": "double",
        "altitude": "double",
        "file_count": "bigint",
    },
    keys=(("station_code", "file_year"),),
)

DAILY_MEASURES = {
    "rain_mm": MEASURE_TYPE,
    "rain_hours": "bigint",
    "gust_max_ms": MEASURE_TYPE,
    "gust_hours": "bigint",
    "temp_max_c": MEASURE_TYPE,
    "temp_min_c": MEASURE_TYPE,
    "temp_hours": "bigint",
}

DAILY_WEATHER = Table(
    "daily_weather",
    {"station_code": "string", "local_date": "date", **DAILY_MEASURES},
    keys=(("station_code", "local_date"),),
)

MUNICIPALITY_POINT = Table(
    "municipality_point",
    {"municipality_code": "string", "latitude": "double", "longitude": "double"},
    keys=(("municipality_code",),),
)

MUNICIPALITY_STATION = Table(
    "municipality_station",
    {
        "municipality_code": "string",
        "file_year": "int",
        "rank_no": "int",
        "station_code": "string",
        "distance_km": "decimal(18,1)",
    },
    keys=(("municipality_code", "file_year", "rank_no"),),
    links=(
        ForeignKey(("station_code", "file_year"), STATION),
        ForeignKey(("municipality_code",), MUNICIPALITY_POINT),
    ),
)

QUARANTINE_INTERRUPTIONS = Table(
    "quarantine_interruptions",
    {**STAGING_INTERRUPTIONS.columns, "reason": "string"},
    partitions=YEAR_PARTITION_COLUMNS,
)

QUARANTINE_STATION_FILES = Table(
    "quarantine_station_files",
    {"file_name": "string", "file_year": "int", "reason": "string", "detail": "string"},
    partitions=YEAR_PARTITION_COLUMNS,
)

QUARANTINE_STATION_LINES = Table(
    "quarantine_station_lines",
    {
        "file_name": "string",
        "file_year": "int",
        "line_no": "bigint",
        "line_text": "string",
        "reason": "string",
    },
    partitions=YEAR_PARTITION_COLUMNS,
)

QUARANTINE_MUNICIPALITY_LISTS = Table(
    "quarantine_municipality_lists",
    {"file_name": "string", "reason": "string", "columns_found": "string"},
)

WEATHER_REPORT = Table(
    "weather_report",
    {"station_days": "bigint", "unmeasured_days": "bigint", "unmeasured_pct": "double"},
)

OVERVIEW_PANELS = Table(
    "overview_panels", {"panel": "string", "label": "string", "figure": "double"}
)

DUTY_DASHBOARD = Table(
    "duty_dashboard",
    {
        "place_kind": "string",
        "place_code": "string",
        "month_no": "int",
        "all_causes": "boolean",
        "cause_group": "string",
        "occurrences": "bigint",
        "weather_occurrences": "bigint",
        "interruptions": "bigint",
        "consumers": "bigint",
        "peak_hour": "int",
        "median_prep_min": "double",
        "median_travel_min": "double",
        "median_work_min": "double",
        "median_total_min": "double",
    },
)

EXTRACT_REPORT = Table(
    "extract_report",
    {"section": "string", "label": "string", "statistic": "string", "figure": "double"},
)

EXTRACT_GAPS = Table(
    "extract_gaps",
    {
        "column_name": "string",
        "row_count": "bigint",
        "filled": "bigint",
        "missing_pct": "double",
    },
)

# The two data models, which are built independently.
OUTAGE = "outage"
WEATHER = "weather"

STAGING_TABLES = (
    STAGING_CALLS,
    STAGING_INTERRUPTIONS,
    STAGING_STATIONS,
    STAGING_STATION_HOURS,
)
OUTAGE_MODEL_TABLES = (MUNICIPALITY, CAUSE, NETWORK_SET, OCCURRENCE, INTERRUPTION)
WEATHER_MODEL_TABLES = (STATION, DAILY_WEATHER, MUNICIPALITY_STATION)
MAIN_TABLES = (*STAGING_TABLES, *OUTAGE_MODEL_TABLES, *WEATHER_MODEL_TABLES)
# Maps each table to the model whose rebuild overwrites it.
MODEL_BY_TABLE = {
    **dict.fromkeys((*OUTAGE_MODEL_TABLES, QUARANTINE_INTERRUPTIONS), OUTAGE),
    **dict.fromkeys(
        (*WEATHER_MODEL_TABLES, MUNICIPALITY_POINT, WEATHER_REPORT), WEATHER
    ),
}
INPUT_QUARANTINE_TABLES = (
    QUARANTINE_STATION_FILES,
    QUARANTINE_STATION_LINES,
    QUARANTINE_MUNICIPALITY_LISTS,
)
PUBLISHED_TABLES = (OVERVIEW_PANELS, DUTY_DASHBOARD, EXTRACT_REPORT, EXTRACT_GAPS)
ALL_TABLES = (
    *STAGING_TABLES,
    *MODEL_BY_TABLE,
    *INPUT_QUARANTINE_TABLES,
    *PUBLISHED_TABLES,
)
