"""Tests for weather station files and their archives. The corrupt files used here are synthetic."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stormledger.errors import LayoutError
from stormledger.model.queries import build_daily_weather
from stormledger.plans.load_weather import load_weather_archives, store_archives
from stormledger.sources import queries
from stormledger.sources.archives import unpack
from stormledger.warehouse import tables
from stormledger.warehouse.store import Warehouse
from tests.support import deliveries as build
from tests.support.deliveries import (
    make_reading_line,
    make_station_file_rows,
    make_station_header,
    zip_bytes,
)
from tests.support.rows import assert_same_rows, collect_sorted_rows


def make_archive_rows(*contents: bytes) -> list[dict]:
    return [
        {"archive_id": archive_id, "file_year": 2023, "zip_bytes": content}
        for archive_id, content in enumerate(contents, 1)
    ]


def make_archives_df(spark, *contents: bytes):
    return spark.createDataFrame(
        build.make_arrow_table("weather_archives", make_archive_rows(*contents))
    )


def test_each_file_gets_first_matching_status(spark, tmp_path):
    readings = [make_reading_line("2023/05/10")]
    files = {
        "_PE_ok": make_station_header("A") + readings,
        "_pe_other_state": make_station_header("A", header="") + readings,
        "_PE_bad_preamble": make_station_header("A", latitude="", header="") + readings,
        "_PE_bad_header": make_station_header("A", header="Data;Hora") + readings,
        "_PE_no_data": make_station_header("A")
        + [make_reading_line("2023/02/29"), make_reading_line("2026/07/02")],
    }
    lines = [
        line
        for name, file_lines in files.items()
        for line in make_station_file_rows(name, 2023, file_lines)
    ]
    folder = build.write_delivery(tmp_path, station_lines=lines)

    assert_same_rows(
        queries.check_station_files(spark, folder).select(
            "file_name", "status", "altitude"
        ),
        [(name, name[4:], 10.5 if name == "_PE_ok" else None) for name in files],
    )
    with pytest.raises(
        LayoutError, match=r"_PE_bad_header \(2023\).*\['Data', 'Hora'\]"
    ):
        queries.check_station_files(spark, folder, strict=True)


def test_local_days_span_yearly_files_and_missing_rain_stays_null(spark, tmp_path):
    december = [
        make_reading_line("2022/12/30", rain="0"),
        make_reading_line("2022/12/31", "2300 UTC", rain="1,5"),
    ]
    january = [
        make_reading_line("2023/01/01", "0200 UTC", rain=",2"),
        make_reading_line("2023/01/01", "0300 UTC"),
    ]
    lines = make_station_file_rows("_PE_", 2022, make_station_header("A") + december)
    lines += make_station_file_rows("_PE_", 2023, make_station_header("A") + january)
    daily_df = build_daily_weather(
        spark, build.write_delivery(tmp_path, station_lines=lines)
    )
    assert collect_sorted_rows(daily_df, "local_date", "rain_mm", "rain_hours") == [
        (date(2022, 12, 30), 0, 1),
        (date(2022, 12, 31), Decimal("1.7"), 2),
        (date(2023, 1, 1), None, 0),
    ]


@pytest.mark.parametrize("block_bytes", [1, 7, 1 << 20])
def test_line_splitting_is_independent_of_block_size(spark, block_bytes):
    content = zip_bytes(
        ("a_PE_", "outdated\n"),
        ("2023_PE_/b", "ação\x85\r\n\r\nx\ry\r\r\nlast\r"),
        ("a_PE_", "\n\nsame\nsame\n"),
        ("empty_PE_", ""),
        ("a_ZZ_", "other state\n"),
    )
    expected = {
        "2023_PE_/b": ["ação\x85", "", "x\ry\r", "last\r"],
        "a_PE_": ["", "", "same", "same"],
    }
    assert_same_rows(
        unpack(make_archives_df(spark, content), "_PE_", block_bytes).lines,
        [
            (1, name, line_no, 2023, text)
            for name, lines in expected.items()
            for line_no, text in enumerate(lines, 1)
        ],
    )


def test_corrupt_archive_yields_no_lines_and_is_reported(spark):
    valid_zip = zip_bytes(
        ("a_PE_", "first\n"), ("b_PE_", "second\n"), compression=zipfile.ZIP_STORED
    )
    corrupt_zips = [valid_zip[:-30], valid_zip.replace(b"second", b"sec0nd"), b""]
    unpacked = unpack(make_archives_df(spark, valid_zip, *corrupt_zips), "_PE_")
    assert collect_sorted_rows(unpacked.lines, "archive_id", "line_text") == [
        (1, "first"),
        (1, "second"),
    ]
    assert collect_sorted_rows(unpacked.unreadable, "archive_id") == [(2,), (3,), (4,)]


def test_unpacked_sample_matches_python_reference(spark, sample):
    expected_lines, expected_unreadable = [], []
    for row in pq.read_table(f"{sample}/weather_archives.parquet").to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
        except zipfile.BadZipFile:
            expected_unreadable.append([row["archive_id"]])
            continue
        for name in {name for name in archive.namelist() if "_PE_" in name}:
            *lines, remainder = re.split(
                "\r?\n", archive.read(name).decode("iso-8859-1")
            )
            numbered_lines = enumerate(lines + [remainder] * bool(remainder), 1)
            expected_lines += [
                (row["archive_id"], name, n, row["file_year"], text)
                for n, text in numbered_lines
            ]
    assert_same_rows(queries.unpack_weather_archives(spark, sample), expected_lines)
    unreadable_df = queries.unreadable_weather_archives(spark, sample)
    assert_same_rows(unreadable_df.select("archive_id"), expected_unreadable)


def test_archive_load_reports_status_quarantines_bad_data_and_overwrites_year(
    spark, tmp_path
):
    readings = [
        make_reading_line("2023/05/10", rain=rain) for rain in ("1,5", "1,5", "", "0")
    ]
    bad_timestamp_readings = [
        make_reading_line("2023/13/01"),
        make_reading_line("2023/05/10", ""),
    ]
    valid_header_text = "\n".join(
        make_station_header("A") + readings + bad_timestamp_readings
    )
    bad_header_text = "\n".join(make_station_header("B", header="Data;Hora") + readings)
    mixed_zip = zip_bytes(
        ("a#_PE_", valid_header_text), ("b_PE_", bad_header_text), ("c_PE_", "")
    )
    archive_rows = make_archive_rows(
        mixed_zip, zip_bytes(("a#_PE_", valid_header_text)), b"cut off"
    )
    folder = build.write_delivery(tmp_path / "raw", weather_archives=archive_rows)

    assert collect_sorted_rows(
        load_weather_archives(spark, folder, str(tmp_path / "warehouse"))
    ) == [
        (1, "a#_PE_", 2023, "ok", "A", 4, 25.0, 3),
        (1, "b_PE_", 2023, "bad_header", None, 0, None, None),
        (1, "c_PE_", 2023, "bad_preamble", None, 0, None, None),
        (2, "a#_PE_", 2023, "ok", "A", 4, 25.0, 3),
        (3, "", 2023, "bad_archive", None, 0, None, None),
    ]
    warehouse = Warehouse.open(spark, str(tmp_path / "warehouse"))
    quarantined_files = collect_sorted_rows(
        warehouse.read(tables.QUARANTINE_STATION_FILES), "reason"
    )
    assert quarantined_files == [("bad_archive",), ("bad_header",), ("bad_preamble",)]
    quarantined_lines = collect_sorted_rows(
        warehouse.read(tables.QUARANTINE_STATION_LINES), "line_no", "reason"
    )
    assert quarantined_lines == [(14, "bad_date")] * 2 + [(15, "bad_hour")] * 2

    with pytest.raises(LayoutError):
        store_archives(warehouse, make_archives_df(spark, mixed_zip), strict=True)
    assert warehouse.read(tables.STAGING_STATION_HOURS).count() == 8

    store_archives(
        warehouse, make_archives_df(spark, zip_bytes(("a_ZZ_", valid_header_text)))
    )
    assert warehouse.read(tables.STAGING_STATION_HOURS).count() == 0
    assert warehouse.read(tables.STAGING_STATIONS).count() == 0
