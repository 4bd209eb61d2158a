"""Parse municipality lists from delimited text whose separator and column names vary by file.

Each input row holds a ``file_name`` and ``file_text``. Spark's CSV reader requires the same
separator and header for all files, so records and fields are extracted with per-file regexes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.errors import LayoutError
from stormledger.functions.numbers import parse_number
from stormledger.functions.text import empty_to_null, strip, strip_to_null
from stormledger.operators.frames import with_columns_no_pushdown
from stormledger.operators.picking import first_per_key

# Each tuple is ordered by precedence, highest first.
SEPARATORS = ("\t", ";", ",")
CODE_HEADERS = ("codigo_ibge", "cod_ibge", "codigoibge", "ibge", "codigo")
NAME_HEADERS = ("nome_municipio", "municipio", "nome")
STATE_HEADERS = ("uf", "estado")

# Java regexes; {sep} is a placeholder for the file's separator.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"(?:{_QUOTED})?+[^{{sep}}\n]*+"
_RECORD = rf"({_FIELD}(?:{{sep}}{_FIELD})*+)\n"
_FIELD_AND_SEPARATOR = rf"({_FIELD}){{sep}}"
_QUOTED_PART_AND_REST = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'
_BYTE_ORDER_MARK_AND_BLANK_LINES = r"\A\x{FEFF}?(?:\r?\n)*+"


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at ``path``, one row per file."""
    files = spark.read.text(path, wholetext=True)
    return files.select("_metadata.file_name", F.col("value").alias("file_text"))


def read_municipality_file(
    spark: SparkSession, path: str, default_state: str
) -> DataFrame:
    """Read a municipality list, raising ``LayoutError`` if its code or name column is missing."""
    files = read_list_files(spark, path)
    rejected = get_rejected_lists(files).first()
    if rejected is not None:
        raise LayoutError(
            f"{rejected.file_name}: {rejected.reason}; columns found: {rejected.columns_found}"
        )
    return parse_lists(files, default_state)


def read_coordinates_file(spark: SparkSession, path: str) -> DataFrame:
    """Read municipality centres from a CSV with codigo_ibge, latitude and longitude columns."""
    df = spark.read.csv(path, header=True, escape='"')
    missing = {"codigo_ibge", "latitude", "longitude"} - {
        name.lower() for name in df.columns
    }
    if missing:
        raise LayoutError(
            f"{path} lacks {sorted(missing)}; columns found: {df.columns}"
        )
    return df.select(
        F.col("codigo_ibge").alias("municipality_code"),
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
    )


def parse_lists(files: DataFrame, default_state: str) -> DataFrame:
    """Parse code, name, state and position (``line_no``), keeping each file's first per code."""
    records = F.regexp_extract_all("text", _substitute_separator(_RECORD))
    state = F.when(F.col("state_at").isNull(), default_state).otherwise(
        _field_at("state_at")
    )
    entries = (
        _with_header(files)
        .filter(_rejection_reason().isNull())
        .select("*", F.posexplode(records).alias("line_no", "record"))
        .filter(F.col("line_no") > 0)
        .withColumn("fields", _split_fields("record"))
        .select(
            "file_name",
            "line_no",
            strip_to_null(_field_at("code_at")).alias("municipality_code"),
            _field_at("name_at").alias("municipality_name"),
            state.alias("state"),
        )
        .filter(F.col("municipality_code").isNotNull())
    )
    return first_per_key(
        entries,
        ["file_name", "municipality_code"],
        ["line_no", "municipality_name", "state"],
    )


def get_rejected_lists(files: DataFrame) -> DataFrame:
    """Return files missing a required column, with the rejection reason and the columns found."""
    validated = _with_header(files).select(
        "file_name",
        _rejection_reason().alias("reason"),
        F.array_join("titles", ", ").alias("columns_found"),
    )
    return validated.filter(F.col("reason").isNotNull())


def _with_header(files: DataFrame) -> DataFrame:
    """Return each file's ``text`` from the header onward, its separator and column positions."""
    text = F.regexp_replace("file_text", _BYTE_ORDER_MARK_AND_BLANK_LINES, "")
    aliases = {
        "code_at": CODE_HEADERS,
        "name_at": NAME_HEADERS,
        "state_at": STATE_HEADERS,
    }
    column_names = F.transform(
        _split_fields("header"), lambda name: F.lower(strip(name))
    )
    header_df = (
        files.select("file_name", F.concat(text, F.lit("\n")).alias("text"))
        .withColumn("header", F.substring_index("text", "\n", 1))
        .withColumn("separator", _detect_separator("header"))
    )
    positions = {
        name: _find_header_position(candidates) for name, candidates in aliases.items()
    }
    return with_columns_no_pushdown(header_df, titles=column_names).withColumns(
        positions
    )


def _detect_separator(header: str) -> Column:
    counts = [F.regexp_count(header, F.lit(sep)) for sep in SEPARATORS]
    max_count = F.greatest(*counts)
    return F.coalesce(
        *(F.when(count == max_count, sep) for count, sep in zip(counts, SEPARATORS))
    )


def _find_header_position(candidates: Sequence[str]) -> Column:
    """Return the 1-based header position of the highest-precedence candidate present, or null."""
    positions = (F.nullifzero(F.array_position("titles", name)) for name in candidates)
    return F.coalesce(*positions).cast("int")


def _rejection_reason() -> Column:
    missing_code = F.col("code_at").isNull()
    missing_name = F.col("name_at").isNull()
    return F.when(missing_code, "no_code_column").when(missing_name, "no_name_column")


def _field_at(position: str) -> Column:
    return empty_to_null(F.try_element_at("fields", position))


def _split_fields(record: str) -> Column:
    """Split a record into an array of unquoted fields."""
    terminated_record = F.concat(F.regexp_replace(record, r"\r\z", ""), "separator")
    fields = F.regexp_extract_all(
        terminated_record, _substitute_separator(_FIELD_AND_SEPARATOR)
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, _QUOTED_PART_AND_REST, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.rlike(_QUOTED_PART_AND_REST), unquoted).otherwise(field)


def _substitute_separator(pattern: str) -> Column:
    return F.replace(F.lit(pattern), F.lit("{sep}"), "separator")
