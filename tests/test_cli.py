"""End-to-end CLI tests, from published source files to a saved report."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from stormledger.cli import main
from tests.support import deliveries as build


def write_yearly_file(path, table_name: str, rows: list[dict]) -> None:
    """Write a yearly file in the published format: PascalCase column names and no ``file_year``."""
    table = build.make_arrow_table(table_name, rows).drop_columns("file_year")
    published_names = [name.title().replace("_", "") for name in table.column_names]
    pq.write_table(table.rename_columns(published_names), path)


def test_loads_published_files_and_writes_report(spark, tmp_path):
    station_lines = build.make_station_header("A") + [
        build.make_reading_line("2023/05/10", rain="7,5")
    ]
    (tmp_path / "2023.zip").write_bytes(
        build.zip_bytes(("NE_PE_A.CSV", "\r\n".join(station_lines)))
    )
    (tmp_path / "list.csv").write_text(
        "Municipio\tCodigo_IBGE\nVárzea\t100\n", encoding="utf-8"
    )
    (tmp_path / "points.csv").write_text(
        "codigo_ibge,nome,latitude,longitude\n100,V,-8.1,-35.0\n"
    )
    write_yearly_file(
        tmp_path / "calls",
        "service_calls",
        [build.make_call("1", municipality_code="100")],
    )
    write_yearly_file(
        tmp_path / "late",
        "service_calls_v2",
        [build.make_new_layout_call("2", municipality_code="100")],
    )
    write_yearly_file(
        tmp_path / "outages",
        "interruptions",
        list(map(build.interruption, ["1_a", "2_a"])),
    )

    commands = [
        "load-outages {0}/warehouse --year 2023 --calls {0}/calls --interruptions {0}/outages",
        "load-weather {0}/warehouse --year 2023 --zip {0}/2023.zip --strict",
        "rebuild-outages {0}/warehouse --municipalities {0}/list.csv",
        "rebuild-weather {0}/warehouse --coordinates {0}/points.csv",
        "merge {0}/warehouse june --year 2023 --calls {0}/late",
        "report {0}/warehouse weather_on_event_days",
        "report {0}/warehouse occurrence_day_weather --output {0}/result",
    ]
    for command in commands:
        assert main([arg.format(tmp_path) for arg in command.split()]) == 0

    result = pq.read_table(tmp_path / "result").to_pylist()
    assert sorted((row["occurrence_key"], row["rain_mm"]) for row in result) == [
        ("1_2023", 7.5),
        ("2_2023", 7.5),
    ]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "report anywhere top_municipalities --set size=5",
            "its options are ['limit']",
        ),
        ("report anywhere top_municipalities --set limit", "is not like limit=5"),
        ("merge anywhere june --year 2023", "merge needs --calls"),
    ],
)
def test_invalid_command_exits_with_usage_hint(capsys, command, message):
    with pytest.raises(SystemExit):
        main(command.split())
    assert message in capsys.readouterr().err


def test_handled_error_prints_message_and_returns_nonzero(spark, tmp_path, capsys):
    assert main(["rebuild-outages", str(tmp_path), "--municipalities", "list.csv"]) == 1
    assert "is not a warehouse" in capsys.readouterr().err


def test_list_prints_reports_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "top_municipalities: The municipalities" in capsys.readouterr().out
