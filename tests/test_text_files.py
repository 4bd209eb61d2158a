"""Tests for municipality lists and call extracts. All edge-case inputs are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from random import Random

import pytest

from stormledger.errors import LayoutError
from stormledger.plans.publish import profile_extract, publish_extract_report
from stormledger.session import default_settings
from stormledger.sources import municipality_lists
from stormledger.sources.call_extract import (
    BASIC_COLUMNS,
    read_call_extract,
    write_call_extract,
)
from stormledger.sources.queries import (
    read_municipality_lists,
    refused_municipality_lists,
)
from stormledger.warehouse import tables
from stormledger.warehouse.store import Warehouse
from tests.support.deliveries import write_delivery
from tests.support.rows import assert_same_rows, make_df, collect_sorted_rows


def write_municipality_lists(folder, files: dict[str, str]) -> str:
    rows = [{"file_name": name, "file_text": text} for name, text in files.items()]
    return write_delivery(folder, municipality_lists=rows)


def test_municipality_list_reader_detects_delimiters_and_headers(
    spark, tmp_path, caplog
):
    folder = write_municipality_lists(
        tmp_path,
        {
            "tabs": "Municipio\tCodigo_IBGE\n Alto \t 010\xa0\n\nAgain\t010\nNo code\t\n\t020",
            "sheet": '\ufeff\r\n" COD_IBGE ";Nome;ESTADO\r\n1;"a;""b""";ZY\r\n2\r\n',
            "choice": "codigo,ibge,nome,municipio\n1,2,seat,town\n",
            "tie": "ibge;nome;a,b,c\n1;x,y;z\n",
            "no rows": "codigo,nome\n\n",
            "no code": "Chave,nome\n1,x\n",
            "no name": "codigo\n1\n",
            "blank": "",
        },
    )
    assert collect_sorted_rows(read_municipality_lists(spark, folder)) == [
        ("choice", "2", "town", "PE"),
        ("sheet", "1", 'a;"b"', "ZY"),
        ("sheet", "2", None, None),
        ("tabs", "010", " Alto ", "PE"),
        ("tabs", "020", None, "PE"),
        ("tie", "1", "x,y", "PE"),
    ]
    assert "columns found: chave, nome" in caplog.text
    assert collect_sorted_rows(refused_municipality_lists(spark, folder)) == [
        ("blank", "no_code_column", ""),
        ("no code", "no_code_column", "chave, nome"),
        ("no name", "no_name_column", "codigo"),
    ]


def test_all_rejected_lists_are_logged_and_quarantined(spark, tmp_path, caplog):
    folder = write_municipality_lists(
        tmp_path / "raw", {f"list {n}": f"chave{n},nome\n" for n in range(150)}
    )
    read_municipality_lists(spark, folder, warehouse_folder=str(tmp_path / "warehouse"))
    assert caplog.text.count("Refused list") == 150
    warehouse = Warehouse.open(spark, str(tmp_path / "warehouse"))
    assert_same_rows(
        warehouse.read(tables.QUARANTINE_MUNICIPALITY_LISTS),
        [(f"list {n}", "no_code_column", f"chave{n}, nome") for n in range(150)],
    )


def test_csv_writer_output_round_trips(spark, tmp_path):
    rng = Random(1)
    files, expected = {}, []
    for name, delimiter, line_terminator in [
        ("a", "\t", "\n"),
        ("b", ";", "\r\n"),
        ("c", ",", "\n"),
    ]:
        lengths = rng.choices(range(9), k=200)
        names = ["".join(rng.choices('aç \t;,"\n\\', k=length)) for length in lengths]
        entries = [
            (str(code), text) for code, text in enumerate([*names, 'long"' * 20_000])
        ]
        buffer = io.StringIO()
        writer = csv.writer(buffer, delimiter=delimiter, lineterminator=line_terminator)
        writer.writerows([("codigo", "nome"), *entries])
        files[name] = buffer.getvalue()
        expected += [(name, code, text or None, "PE") for code, text in entries]
    assert_same_rows(
        read_municipality_lists(spark, write_municipality_lists(tmp_path, files)),
        expected,
    )


def test_missing_required_columns_raise_layout_error(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text("chave,nome\n1,x\n")
    with pytest.raises(LayoutError, match="chave, nome"):
        municipality_lists.read_municipality_file(spark, str(path), "PE")
    with pytest.raises(LayoutError, match="latitude"):
        municipality_lists.read_coordinates_file(spark, str(path))


def test_extract_round_trips_across_multiple_input_partitions(spark, tmp_path, caplog):
    start = datetime(2023, 3, 26, 1, 30, 0, 123_456)
    end = datetime(2023, 3, 26, 2, 30, 0, 123_456)
    groups = [
        "AÇÃO",
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\",
        '""',
        "#",
        "null",
        "␛n␛e",
        None,
    ]
    rows = [(start, end, 0.1 + 0.2, -1e-7, None, group) for group in groups] + [
        (None,) * 6
    ]
    timestamp_fields = "started_at timestamp_ntz, ended_at timestamp_ntz"
    schema = f"{timestamp_fields}, prep_min double, travel_min double, work_min double, named string"
    calls_df = make_df(spark, schema, rows * 50).selectExpr(
        "*", "';;' || named AS cause_text"
    )
    folder = str(tmp_path / "extract")
    warehouse_folder = str(tmp_path / "warehouse")
    write_call_extract(calls_df.coalesce(1), folder, BASIC_COLUMNS)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        extract_df = read_call_extract(spark, folder)
        assert collect_sorted_rows(extract_df) == collect_sorted_rows(
            calls_df.drop("cause_text")
        )
        assert extract_df.selectExpr("spark_partition_id()").distinct().count() > 5

    assert_same_rows(
        profile_extract(spark, folder, warehouse_folder),
        [
            (group, 50, 50, 60.0, 60.0, 60.0, 60.0, 0.3, -1e-7, None)
            for group in groups
            if group
        ],
    )
    completeness_df = Warehouse.open(spark, warehouse_folder).read(tables.EXTRACT_GAPS)
    non_null_counts = dict(
        collect_sorted_rows(completeness_df, "column_name", "filled")
    )
    assert (
        non_null_counts["started_at"],
        non_null_counts["work_min"],
        non_null_counts["cause_group"],
    ) == (550, 0, 500)
    assert "cause_group is missing in 100 of 600 rows" in caplog.text


def test_extract_report_profiles_external_csv(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text(
        "crew.note,channel,work_min,travel_min,prep_min,cause_detail,cause_group,"
        "ended_at,started_at\n"
        '"two\nlines",phone,,4,1,WIND,NATURE,2023-01-31 23:30:00,2023-01-31 23:00:00\n'
        ",phone,,4,3,,nature,2023-02-01 01:30:00,2023-02-01 00:00:00\n"
        ",,,4,-1,WIND,,,\n"
        ",app,,,5,WIND,NATURE,,2023-02-02 00:00:00\n"
    )
    report_df = publish_extract_report(spark, str(path), multi_line=True)
    metrics = {tuple(row[:3]): row.figure for row in report_df.collect()}

    def get_counts(section: str) -> dict:
        return {
            key[1]: n for key, n in metrics.items() if key[::2] == (section, "count")
        }

    assert get_counts("cause_group") == {"NATURE": 2, "nature": 1}
    assert get_counts("cause_detail") == {"WIND": 3, None: 1}
    assert get_counts("channel") == {"phone": 2, "app": 1}
    assert get_counts("month") == {"2023-01": 1, "2023-02": 2}
    assert get_counts("minutes") == {
        "prep_min": 4,
        "travel_min": 3,
        "work_min": 0,
        "duration_min": 2,
    }
    assert (
        len(get_counts("missing")) == 11
        and metrics["missing", "crew.note", "pct"] == 75
    )
    prep_stats = [
        metrics["minutes", "prep_min", stat]
        for stat in ("min", "p25", "p50", "p75", "max", "std")
    ]
    assert prep_stats == pytest.approx([-1, 0.5, 2, 3.5, 5, (20 / 3) ** 0.5])
    assert metrics["minutes", "duration_min", "mean"] == 60
    assert metrics["minutes", "work_min", "mean"] is None

    path.write_text("started_at,channel\n")
    with pytest.raises(LayoutError, match="lacks .*cause_detail"):
        publish_extract_report(spark, str(path))
