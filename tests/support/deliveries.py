"""Test data builders for raw deliveries. All names, numbers and measurements are synthetic."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stormledger.sources.deliveries import SCHEMAS
from stormledger.sources.outage_files import (
    CALLS,
    INTERRUPTIONS,
    CompositeField,
    Layout,
)
from stormledger.sources.station_files import STANDARD_HEADER

UTILITY = "LUZ DE PERNAMBUCO"
NOON = datetime(2023, 5, 10, 12)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
    return pa.Table.from_pylist(list(rows), schema)


def write_delivery(folder: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given raw table. Create any other missing tables empty."""
    for table_name in SCHEMAS:
        table_dir = folder / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])), part_path
            )
    return str(folder)


def make_call(occurrence_no: str | None, **values) -> dict:
    """Build an old-layout call row from values keyed by staging column name."""
    return _make_raw_row(CALLS.old_layout, {"occurrence_no": occurrence_no, **values})


def make_new_layout_call(occurrence_no: str | None, **values) -> dict:
    """Build a new-layout call row. Pass ``cause_text`` as a sequence of its four levels."""
    return _make_raw_row(CALLS.new_layout, {"occurrence_no": occurrence_no, **values})


def interruption(order_no: str | None, **values) -> dict:
    return _make_raw_row(INTERRUPTIONS.old_layout, {"order_no": order_no, **values})


def make_new_layout_interruption(order_no: Sequence[str | None], **values) -> dict:
    return _make_raw_row(INTERRUPTIONS.new_layout, {"order_no": order_no, **values})


def municipalities(*entries: tuple[str | None, str | None]) -> list[dict]:
    return [
        {"line_no": line_no, "codigo_ibge": code, "municipio": name}
        for line_no, (code, name) in enumerate(entries, 1)
    ]


def make_municipality_point(
    code: str, latitude: float | None, longitude: float | None
) -> dict:
    return {"codigo_ibge": code, "latitude": latitude, "longitude": longitude}


def make_station_header(
    code: str,
    latitude: object = "-8,0",
    longitude: object = "-35,0",
    header: str = STANDARD_HEADER,
) -> list[str]:
    return [
        "REGIAO:;NE",
        "UF:;PE",
        f"ESTACAO:;VÁRZEA {code}",
        f"CODIGO (WMO):;{code}",
        f"LATITUDE:;{latitude}",
        f"LONGITUDE:;{longitude}",
        "ALTITUDE:;10,5",
        "DATA DE FUNDACAO:;22/12/04",
        header + ";",
    ]


def make_reading_line(
    day: str, hour: str = "1200 UTC", rain: str = "", gust: str = "", temp: str = ""
) -> str:
    measurements = [rain, *[""] * 6, temp, temp, *[""] * 6, gust, ""]
    return ";".join([day, hour, *measurements]) + ";"


def make_station_file_rows(
    file_name: str, file_year: int, lines: Sequence[str]
) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "file_year": file_year,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, 1)
    ]


def zip_bytes(
    *members: tuple[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, text in members:
            archive.writestr(name, text.encode("iso-8859-1"))
    return buffer.getvalue()


def _make_raw_row(layout: Layout, values: dict) -> dict:
    row = {}
    defaults = {"file_year": NOON.year, "agent_name": UTILITY, "started_at": NOON}
    for name, value in (defaults | values).items():
        source = layout.fields[name]
        if isinstance(source, CompositeField):
            row.update(zip(source.columns, value, strict=True))
        else:
            row[source] = value
    return row
