"""Read and write the CSV extracts of service calls exchanged with analysts outside the warehouse.

Each row is written on a single line so that large files are splittable across tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from stormledger.errors import LayoutError
from stormledger.functions.causes import call_cause_detail, call_cause_group
from stormledger.functions.columns import quoted_col
from stormledger.warehouse.tables import TIMESTAMP_TYPE

# Data types of the non-string columns.
TYPES = {
    "started_at": TIMESTAMP_TYPE,
    "ended_at": TIMESTAMP_TYPE,
    "prep_min": "double",
    "travel_min": "double",
    "work_min": "double",
}
BASIC_COLUMNS = (*TYPES, "cause_group")

# Quotes are escaped by doubling, as spreadsheets expect.
_CSV_OPTIONS = {"header": "true", "escape": '"'}
# Escape sequences for line breaks in values. The prefix is the Unicode "symbol for escape", which,
# unlike a backslash, is unlikely to appear in external extracts.
_ESCAPES = (("␛", "␛e"), ("\n", "␛n"), ("\r", "␛r"))


def write_call_extract(
    staged_calls: DataFrame, folder: str, columns: Sequence[str] = ("*",)
) -> None:
    """Add ``cause_group`` and ``cause_detail`` to the calls and write the selected columns as CSV.

    The folder must not already exist. Microseconds and whitespace are preserved.
    """
    extract = staged_calls.select(
        "*",
        call_cause_group("cause_text").alias("cause_group"),
        call_cause_detail("cause_text").alias("cause_detail"),
    )
    _replace_in_string_columns(extract.select(*columns), _ESCAPES).write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(folder)


def read_call_extract(
    spark: SparkSession,
    path: str,
    required_columns: Collection[str] = BASIC_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Read an extract whose header contains at least ``required_columns``, in any order.

    Empty values are read as null. Missing columns, headers that differ from the first file's and
    malformed values raise an error. Set ``multi_line`` for files with line breaks inside quotes;
    each file is then read by a single task.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    columns = spark.read.options(**options).csv(path).columns
    missing = [name for name in required_columns if name not in columns]
    if missing:
        raise LayoutError(f"{path} lacks {missing}; columns found: {columns}")
    fields = [
        StructField(name, DataType.fromDDL(TYPES.get(name, "string")))
        for name in columns
    ]
    df = spark.read.schema(StructType(fields)).options(**options).csv(path)
    return _replace_in_string_columns(
        df, [(escaped, raw) for raw, escaped in reversed(_ESCAPES)]
    )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    exprs = {
        name: quoted_col(name) for name, data_type in df.dtypes if data_type == "string"
    }
    for old, new in replacements:
        exprs = {
            name: F.replace(expr, F.lit(old), F.lit(new))
            for name, expr in exprs.items()
        }
    return df.withColumns(exprs)
