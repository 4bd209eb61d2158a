"""Compare Spark results with reference SQL run by DuckDB on the same raw tables."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stormledger.definitions import build_sql_statement
from tests.support.rows import assert_same_rows

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@cache
def _get_connection(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def query_definition_rows(folder: str, name: str) -> list[dict]:
    """Run the named SQL definition and return its rows as dicts keyed by column name."""
    result = _get_connection(folder).cursor().sql(build_sql_statement(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(actual: DataFrame, folder: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected = _get_connection(folder).cursor().sql(statement)
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ], f"{actual.dtypes} != {list(zip(expected.columns, expected.types))}"
    assert_same_rows(actual, expected.fetchall())


def assert_matches_definition(actual: DataFrame, folder: str, name: str) -> None:
    assert_matches_sql(actual, folder, build_sql_statement(name))
