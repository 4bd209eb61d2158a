"""Parse weather files from numbered lines: a preamble, a header, then one line per UTC hour.

Lines are parsed independently, so a file can be split across any number of tasks. Only its first
nine lines need to be grouped in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.errors import LayoutError
from stormledger.functions.columns import any_of
from stormledger.functions.numbers import parse_comma_number, parse_decimal_fields
from stormledger.functions.text import strip
from stormledger.operators.frames import with_columns_no_pushdown
from stormledger.operators.joins import join_dimension, join_lookup
from stormledger.operators.sizing import repartition_small_input
from stormledger.study import Study
from stormledger.warehouse.tables import (
    HOURLY_MEASURES,
    MEASURE_TYPE,
    STAGING_STATION_HOURS,
)

FILE_KEY = ["file_name", "file_year"]
HEADER_LINE = 9

# Maps each output column to its key in the preamble.
PREAMBLE_KEYS = {
    "station_code": "CODIGO (WMO)",
    "station_name": "ESTACAO",
    "state": "UF",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "altitude": "ALTITUDE",
    "founded": "DATA DE FUNDACAO",
}
_NUMERIC_PREAMBLE_FIELDS = ("latitude", "longitude", "altitude")

# Column names in the source files, in order.
HEADER_COLUMNS = (
    "Data",
    "Hora UTC",
    "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)",
    "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)",
    "PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB)",
    "PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB)",
    "RADIACAO GLOBAL (Kj/m²)",
    "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)",
    "TEMPERATURA DO PONTO DE ORVALHO (°C)",
    "TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C)",
    "TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C)",
    "TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C)",
    "TEMPERATURA ORVALHO MIN. NA HORA ANT. (AUT) (°C)",
    "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)",
    "UMIDADE REL. MIN. NA HORA ANT. (AUT) (%)",
    "UMIDADE RELATIVA DO AR, HORARIA (%)",
    "VENTO, DIREÇÃO HORARIA (gr) (° (gr))",
    "VENTO, RAJADA MAXIMA (m/s)",
    "VENTO, VELOCIDADE HORARIA (m/s)",
)
STANDARD_HEADER = ";".join(HEADER_COLUMNS)

# These statuses mark malformed files; other rejected files are just out of scope.
MALFORMED_STATUSES = ("bad_archive", "bad_preamble", "bad_header")

_DATE = r"\A(?!0000)\d{4}/\d\d/\d\d"
_DATE_FIELD = _DATE + r"(?:;|\z)"
_DATE_AND_HOUR = _DATE + r";(?:[01]\d|2[0-3])"
_FIRST_MEASURE_FIELD = 2
# Repartition in blocks of consecutive lines, so a day's hours can be aggregated map-side.
_LINES_PER_BLOCK = 1024


def filter_head_lines(lines: DataFrame) -> DataFrame:
    """Return only the preamble and header lines."""
    return lines.filter(_is_in_head())


def parse_file_heads(lines: DataFrame, study: Study) -> DataFrame:
    """Derive each file's ``status``, station metadata and ``header`` from its first lines only.

    Files are assumed to have data, which is sufficient when only files with measurements affect
    the result. Files with no preamble or header lines are omitted.
    """
    return _extract_file_metadata(filter_head_lines(lines)).withColumn(
        "status", _status(study, has_data=F.lit(True))
    )


def validate_files(lines: DataFrame, study: Study) -> DataFrame:
    """Return one row per file with its ``status`` and, if that is 'ok', its station metadata.

    For a malformed file, ``detail`` lists the missing preamble keys or the header found.
    """
    is_usable = (
        _is_in_body()
        & _starts_with(_DATE_AND_HOUR)
        & (_parse_line_date() <= _last_utc_day(study))
    )
    # In one pass, keep the preamble and header lines and aggregate the rest into one row per file.
    head_cols = (
        F.when(_is_in_head(), F.col(name)).alias(name)
        for name in ("line_no", "line_text")
    )
    aggregated = lines.groupBy(*FILE_KEY, *head_cols).agg(
        F.count_if(is_usable).alias("usable")
    )

    is_ok = F.col("status") == "ok"
    station_cols = (
        F.when(is_ok, F.col(column)).alias(column) for column in PREAMBLE_KEYS
    )
    return (
        _extract_file_metadata(aggregated, F.sum("usable").alias("usable"))
        .withColumn("status", _status(study, has_data=F.col("usable") > 0))
        .select(*FILE_KEY, "status", *station_cols, _error_detail().alias("detail"))
    )


def filter_accepted_files(files: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return files.filter(F.col("status") == "ok")


def filter_malformed_files(files: DataFrame) -> DataFrame:
    """Return the files that validation marked as malformed, with ``reason`` and ``detail``."""
    malformed = files.filter(F.col("status").isin(*MALFORMED_STATUSES))
    return malformed.select(*FILE_KEY, F.col("status").alias("reason"), "detail")


def require_standard_headers(files: DataFrame) -> None:
    """Raise ``LayoutError`` if a validated file has a bad header, naming it and its columns."""
    invalid_file = (
        files.filter(F.col("status") == "bad_header").orderBy(*FILE_KEY).first()
    )
    if invalid_file is not None:
        raise LayoutError(
            f"{invalid_file.file_name} ({invalid_file.file_year}) does not have the standard header;"
            f" columns found: {invalid_file.detail.split(';')}"
        )


def parse_readings(
    lines: DataFrame, study: Study, measures: Sequence[str] = HOURLY_MEASURES
) -> DataFrame:
    """Parse usable measurement lines into typed columns, regardless of file status."""
    positions = (
        _FIRST_MEASURE_FIELD + HOURLY_MEASURES.index(measure) for measure in measures
    )
    values = parse_decimal_fields("line_text", positions, MEASURE_TYPE)
    hour = F.substring_index(F.substring_index("line_text", ";", 2), ";", -1)
    block_id = F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    body = repartition_small_input(lines.filter(_is_in_body()), *FILE_KEY, block_id)
    return (
        with_columns_no_pushdown(
            body, date_utc=F.when(_starts_with(_DATE_AND_HOUR), _parse_line_date())
        )
        .filter(F.col("date_utc") <= _last_utc_day(study))
        .select(*FILE_KEY, "line_no", "date_utc", hour, *values)
        .toDF(*FILE_KEY, "line_no", "date_utc", "hour_utc", *measures)
    )


def build_station_hours(lines: DataFrame, files: DataFrame, study: Study) -> DataFrame:
    """Build hourly staging rows by joining readings from accepted files to their station code."""
    stations = filter_accepted_files(files).select(*FILE_KEY, "station_code")
    readings = parse_readings(lines, study)
    joined = join_dimension(
        readings, stations, FILE_KEY, "inner", spread_by="line_no", probe=lines
    )
    return joined.select(*STAGING_STATION_HOURS.columns)


def find_unparseable_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return lines of well-formed files that have an invalid date or hour, with the ``reason``."""
    is_valid_date = _parse_line_date().isNotNull()
    reason = F.when(_starts_with(_DATE_FIELD) & is_valid_date, "bad_hour").otherwise(
        "bad_date"
    )
    invalid_lines = lines.filter(
        _is_in_body() & ~(_starts_with(_DATE_AND_HOUR) & is_valid_date)
    ).select(*FILE_KEY, "line_no", "line_text", reason.alias("reason"))
    valid_files = files.filter(F.col("status").isin("ok", "no_data")).select(*FILE_KEY)
    return join_lookup(
        invalid_lines,
        valid_files,
        FILE_KEY,
        "left_semi",
        spread_by="line_no",
        probe=lines,
    )


def _extract_file_metadata(head_lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Extract each file's ``header`` and the last value of each preamble key."""
    is_header = F.col("line_no") == HEADER_LINE
    parts = F.when(~is_header, F.split(strip("line_text"), ";", 2))
    key = F.when(F.size(parts) == 2, F.rtrim(F.get(parts, 0), F.lit(":")))
    entry = F.struct("line_no", "value")

    def get_last_value(column: str) -> Column:
        text = F.max(F.when(F.col("key") == PREAMBLE_KEYS[column], entry))["value"]
        return (
            parse_comma_number(text) if column in _NUMERIC_PREAMBLE_FIELDS else text
        ).alias(column)

    header = F.max(F.when(is_header, F.rtrim("line_text", F.lit(";"))))
    return (
        head_lines.withColumns({"key": key, "value": F.get(parts, 1)})
        .groupBy(*FILE_KEY)
        .agg(*map(get_last_value, PREAMBLE_KEYS), header.alias("header"), *aggregates)
    )


def _error_detail() -> Column:
    missing_keys = (
        F.when(F.isnull(column), key) for column, key in PREAMBLE_KEYS.items()
    )
    preamble_error = F.concat(F.lit("no usable "), F.concat_ws(", ", *missing_keys))
    header = F.coalesce("header", F.lit(""))
    status = F.col("status")
    return F.when(status == "bad_preamble", preamble_error).when(
        status == "bad_header", header
    )


def _status(study: Study, has_data: Column) -> Column:
    return (
        F.when(~F.col("file_name").contains(study.state_tag), "other_state")
        .when(any_of(map(F.isnull, PREAMBLE_KEYS)), "bad_preamble")
        .when(~F.col("header").eqNullSafe(STANDARD_HEADER), "bad_header")
        .when(~has_data, "no_data")
        .otherwise("ok")
    )


def _is_in_head() -> Column:
    return F.col("line_no").between(1, HEADER_LINE)


def _is_in_body() -> Column:
    return F.col("line_no") > HEADER_LINE


def _starts_with(pattern: str) -> Column:
    return F.col("line_text").rlike(pattern)


def _parse_line_date() -> Column:
    """Parse the date at the start of a line. Invalid calendar dates become null."""
    return F.replace(F.substring("line_text", 1, 10), F.lit("/"), F.lit("-")).try_cast(
        "date"
    )


def _last_utc_day(study: Study) -> date:
    """Return the day after the study ends, since its last local hours fall on that UTC date."""
    return study.last_day + timedelta(days=1)
