"""Random deliveries with frequent edge cases: nulls, ties, duplicates, padding and skewed keys.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from tests.support import deliveries as build

_AGENTS = [build.UTILITY] * 12 + [" luz-pernambuco ", "PERNAMBUCANA", None]
_MUNICIPALITY_CODES = ["100"] * 5 + ["200"] * 3 + ["300", "400", "500"]
_MUNICIPALITY_CODES += ["0100", " 100", "", "999", "0000000", None]
_SET_CODES = ["A"] * 5 + ["B"] * 3 + ["C", "D", "a", "", "0000000", None]
_CAUSE_LEVELS = (
    ["INTERNA"] * 4 + ["EXTERNA", " INTERNA\t", "NAO IDENTIFICADA", ""],
    ["IMPREVISTA"] * 4 + ["-", ""],
    ["NATUREZA"] * 5
    + ["Natureza", "AÇÃO", "ação", "\xa0AÇÃO", "SEM TRIAGEM", 'a,"b"\n${c}\\', ""],
    ["VENTO"] * 5 + ["Inundação", "EVENTO", "CABO", "CABO ", "🌩", "Ａ", ""],
)
_DAYS = [
    *(
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2021, 3, 1),
        date(2021, 3, 2),
        date(2021, 4, 9),
    ),
    *(date(2022, 10, 30), date(2022, 11, 4), date(2022, 12, 31), date(2023, 1, 1)),
    *(date(2024, 2, 29), date(2025, 10, 1), date(2025, 12, 31), date(2026, 1, 1)),
    *(date(2026, 6, 30), date(2026, 7, 1)),
]
_SECONDS_OF_DAY = [0, 1800, 3600, 3600, 43200.25, 86399, 86399.5]
_DURATIONS_MIN = [-5, 0, 0.01, 30, 30, 120, 359.99, 1440, 90_000]
_MINUTES = [
    None,
    nan,
    inf,
    -1.0,
    0.0,
    0.1,
    0.2,
    7.5,
    30.0,
    30.0,
    45.25,
    61.0,
    127.99,
    900.0,
]
_NUMERIC_TEXTS = [
    None,
    "",
    "abc",
    "7,5",
    "NaN",
    "1e999",
    "12d",
    "9" * 20,
    "2.5",
    " 45 ",
    "12.0",
]
_CONSUMERS = [None, -3, 0, 1, 1, 1, 1, 2, 5, 24, 90, 402, 5000]
_MEASURES = ["", "", "0", "0", ",2", "5", "25,0", " 51.5 ", "1,00005", "-,5"]
_MEASURES += ["n/d", "1e1", "9" * 15]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the raw tables, keyed by table name."""
    rng = Random(seed)
    return {
        "service_calls": _add_duplicates(
            rng, [_generate_call(rng) for _ in range(1500)]
        ),
        "service_calls_v2": _add_duplicates(
            rng, [_generate_new_layout_call(rng) for _ in range(300)]
        ),
        "interruptions": _add_duplicates(
            rng, [_generate_interruption(rng) for _ in range(1500)]
        ),
        "interruptions_v2": _add_duplicates(
            rng, [_generate_new_layout_interruption(rng) for _ in range(300)]
        ),
        "station_lines": _station_lines(rng),
        "municipalities": build.municipalities(
            ("100\xa0", "Alto"),
            ("100", "Repetido"),
            ("200", " Baixo "),
            ("300", "Alto"),
            ("400", None),
            ("500", ""),
            ("0000000", "Zero"),
            (None, "Sem código"),
            (" ", "Em branco"),
        ),
        "municipality_points": [
            build.make_municipality_point("100", -8.0, -35.0),
            build.make_municipality_point("200", -8.3, -35.2),
            build.make_municipality_point("300", -8.6, -35.4),
            build.make_municipality_point("400", -3.8, -32.4),
            build.make_municipality_point("500", nan, -35.0),
            build.make_municipality_point("600", None, None),
            build.make_municipality_point("0000000", -8.1, -35.0),
        ],
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_common_fields(rng: Random) -> dict:
    day = rng.choice(_DAYS)
    start = datetime(day.year, day.month, day.day) + timedelta(
        0, rng.choice(_SECONDS_OF_DAY)
    )
    end = start + timedelta(minutes=rng.choice(_DURATIONS_MIN))
    return {
        "file_year": day.year if rng.random() < 0.9 else rng.randint(2020, 2027),
        "published_on": rng.choice([None, date(2024, 6, 30), date(2024, 7, 1)]),
        "agent_name": rng.choice(_AGENTS),
        "set_code": rng.choice(_SET_CODES),
        "started_at": start if rng.random() < 0.93 else None,
        "ended_at": end if rng.random() < 0.93 else None,
    }


def _generate_occurrence_no(rng: Random) -> str | None:
    return rng.choice(
        ["7"] * 3 + [None, "", "07", *map(str, rng.sample(range(130), 12))]
    )


def _generate_cause_levels(rng: Random) -> list[str | None]:
    return [rng.choice([*level, None]) for level in _CAUSE_LEVELS]


def _generate_cause_text(rng: Random, separator: str) -> str | None:
    levels = [rng.choice(level) for level in _CAUSE_LEVELS] + ["nota"]
    return (
        separator.join(levels[: rng.choice([0, 1, 2, 3, 4, 4, 4, 4, 4, 4, 5])]) or None
    )


def _generate_call_values(rng: Random, duration_choices: list) -> dict:
    return {
        **_generate_common_fields(rng),
        "channel": rng.choice(["APP", "APP", " APP ", "app", "\t", " ", None]),
        "municipality_code": rng.choice(_MUNICIPALITY_CODES),
        **{
            name: rng.choice(duration_choices)
            for name in ("prep_min", "travel_min", "work_min")
        },
    }


def _generate_call(rng: Random) -> dict:
    values = _generate_call_values(rng, _MINUTES)
    return build.make_call(
        _generate_occurrence_no(rng),
        cause_text=_generate_cause_text(rng, ";"),
        **values,
    )


def _generate_new_layout_call(rng: Random) -> dict:
    values = _generate_call_values(rng, _NUMERIC_TEXTS)
    return build.make_new_layout_call(
        _generate_occurrence_no(rng), cause_text=_generate_cause_levels(rng), **values
    )


def _generate_interruption(rng: Random) -> dict:
    occurrence_no = _generate_occurrence_no(rng)
    return build.interruption(
        (
            None
            if occurrence_no is None
            else occurrence_no + rng.choice(["", "_1", "_1", "_2", "_1_R"])
        ),
        **_generate_common_fields(rng),
        set_name=rng.choice(["Norte", "Norte", "Sul", "", None]),
        substation=rng.choice(["SE 1", "SE 1", " SE 1", "SE 2", " ", None]),
        feeder=rng.choice(["F1", "F1", "F1\t", "f1", "F2", "", None]),
        cause_text=_generate_cause_text(rng, " - "),
        voltage=rng.choice([None, 220]),
        consumers=rng.choice(_CONSUMERS),
        set_consumers=rng.choice([None, -5, 0, 800, 16_000]),
    )


def _generate_new_layout_interruption(rng: Random) -> dict:
    numeric_fields = ("voltage", "consumers", "set_consumers", "report_year")
    return build.make_new_layout_interruption(
        (_generate_occurrence_no(rng), rng.choice(["1", "2", "", None])),
        **_generate_common_fields(rng),
        set_name=rng.choice(["Norte", "Leste", None]),
        cause_text=_generate_cause_levels(rng),
        **{name: rng.choice(_NUMERIC_TEXTS) for name in numeric_fields},
    )


def _station_lines(rng: Random) -> list[dict]:
    headers = {
        "A_PE_1": build.make_station_header("S1"),
        "B_PE_1": build.make_station_header("S1", "-8.05"),
        "A_PE_2": build.make_station_header("S0"),
        "A_PE_3": build.make_station_header("S3", "-8,3", " -35,1\xa0"),
        "A_PE_4": [
            "LATITUDE:;0",
            *reversed(build.make_station_header("S4", "-8,9")[1:8]),
        ]
        + build.make_station_header("S4")[8:],
        "A_PE_far": build.make_station_header("S5", "60", "179,9"),
        "A_ZZ_other": build.make_station_header("S6"),
        "A_PE_preamble": build.make_station_header("S7", "NaN"),
        "A_PE_header": build.make_station_header("S8", header="Data;Hora"),
    }
    rows = []
    for year in range(2021, 2027):
        for file_name in rng.sample(sorted(headers), 2 if year == 2024 else 8):
            days = [day for day in _DAYS if day.year == year and rng.random() < 0.8]
            lines = [
                _generate_reading_line(rng, day)
                for day in days
                for _ in range(rng.randint(1, 5))
            ]
            rows += build.make_station_file_rows(
                file_name, year, headers[file_name] + lines
            )
    post_study_lines = build.make_station_header("S9") + [
        build.make_reading_line("2026/07/02", rain="1")
    ]
    return rows + build.make_station_file_rows("A_PE_late", 2026, post_study_lines)


def _generate_reading_line(rng: Random, day: date) -> str:
    line = build.make_reading_line(
        rng.choice(
            [f"{day:%Y/%m/%d}"] * 12 + ["2023/02/29", f"{day}", f" {day:%Y/%m/%d}"]
        ),
        rng.choice(
            ["0200 UTC", "0300 UTC", "1200 UTC", "1200 UTC", "23:00", "2400", "3", ""]
        ),
        *(rng.choice(_MEASURES) for _ in range(3)),
    )
    return rng.choice([line] * 10 + [line[:21], line[:10], line + "1;2", ""])
