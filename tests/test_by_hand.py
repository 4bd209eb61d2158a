"""Check reports against hand-computed results on small inputs, including ties and boundaries."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stormledger.catalog import get_read_only_queries
from tests.support import deliveries as build
from tests.support.deliveries import NOON, make_call, interruption
from tests.support.rows import collect_sorted_rows

MUNICIPALITY_ROWS = build.municipalities(
    ("1", "Alto"), ("2", "Baixo"), ("3", "Alto"), ("4", "Cabo")
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a factory that writes raw tables and returns a function to run reports on them."""

    def make_report_runner(**raw_tables):
        folder = build.write_delivery(
            tmp_path, municipalities=MUNICIPALITY_ROWS, **raw_tables
        )

        def run_report(name: str, *columns: str, **options) -> list[tuple]:
            return collect_sorted_rows(
                get_read_only_queries()[name](spark, folder, **options), *columns
            )

        return run_report

    return make_report_runner


def make_time_range(start_min: float, end_min: float) -> dict[str, datetime]:
    start, end = (NOON + timedelta(minutes=offset) for offset in (start_min, end_min))
    return {"started_at": start, "ended_at": end}


def occurrences(*cases: tuple[dict, dict]) -> dict[str, list[dict]]:
    """Build a matching call and interruption from each (call values, interruption values) pair."""
    return {
        "service_calls": [
            make_call(str(n), **values) for n, (values, _) in enumerate(cases)
        ],
        "interruptions": [
            interruption(f"{n}_a", **values) for n, (_, values) in enumerate(cases)
        ],
    }


def make_values_with_cause(
    code: str, detail: str, group: str = "g", **call_values
) -> tuple[dict, dict]:
    return {"municipality_code": code, **call_values}, {
        "cause_text": f"o - t - {group} - {detail}"
    }


def station(code: str, *readings: str) -> list[dict]:
    return build.make_station_file_rows(
        f"_PE_{code}", 2023, [*build.make_station_header(code), *readings]
    )


def test_peak_consumers_includes_overnight_and_sub_minute_outages(deliver):
    outages = [
        (datetime(2023, 5, 1, 23), datetime(2023, 5, 3, 2), 10_000),
        (datetime(2023, 5, 3, 10), datetime(2023, 5, 4), 1),
        (datetime(2023, 5, 6, 8, 0, 5), datetime(2023, 5, 6, 8, 0, 50), 500),
        (datetime(2023, 5, 6, 8, 0, 50), datetime(2023, 5, 6, 9), 500),
    ]
    rows = [
        interruption(str(n), started_at=start, ended_at=end, consumers=consumers)
        for n, (start, end, consumers) in enumerate(outages)
    ]
    assert deliver(interruptions=rows)("peak_consumers_out") == [
        (date(2023, 5, 1), 1, datetime(2023, 5, 1, 23), 10_000),
        (date(2023, 5, 2), 0, datetime(2023, 5, 2), 10_000),
        (date(2023, 5, 3), 1, datetime(2023, 5, 3), 10_000),
        (date(2023, 5, 6), 2, datetime(2023, 5, 6, 8, 0, 5), 500),
    ]


def test_municipality_and_cause_shares_and_rankings(deliver):
    wind, other = "Vento forte", "Falha"
    cases = [
        make_values_with_cause("1", wind),
        make_values_with_cause("1", other),
        make_values_with_cause("1", other, "H"),
    ]
    cases += [
        make_values_with_cause("2", wind),
        make_values_with_cause("2", wind),
        make_values_with_cause("2", other, "h"),
    ]
    cases += [make_values_with_cause("3", wind)] * 2 + [
        make_values_with_cause("4", wind),
        *[make_values_with_cause("4", other)] * 2,
    ]
    run_report = deliver(**occurrences(*cases))

    columns = "municipality_code", "weather_pct", "share_rank"
    assert run_report(
        "weather_share_by_municipality", *columns, limit=2, min_occurrences=3
    ) == [
        ("1", Decimal("33.3"), 2),
        ("2", Decimal("66.7"), 1),
        ("3", Decimal("100.0"), None),
        ("4", Decimal("33.3"), None),
    ]
    assert run_report("top_municipalities") == [
        (1, "Alto", 5),
        (2, "Baixo", 3),
        (3, "Cabo", 3),
    ]
    assert run_report("cause_group_shares") == [
        ("G", 9, Decimal("81.82")),
        ("H", 2, Decimal("18.18")),
    ]
    assert run_report(
        "cause_tree_ranking", "dataset", "rank_no", "cause_path", "events"
    )[1:] == [
        ("interruptions", 1, "o / t / g / Vento forte", 6),
        ("interruptions", 2, "o / t / g / Falha", 3),
        ("interruptions", 3, "o / t / H / Falha", 1),
        ("interruptions", 4, "o / t / h / Falha", 1),
    ]


def test_column_profile_prints_first_ten_occurrences(deliver, capsys):
    run_report = deliver(**occurrences(*[make_values_with_cause("1", "d")] * 12))
    assert set(run_report("occurrence_column_profile", "row_count")) == {(12,)}
    lines = capsys.readouterr().out.splitlines()
    first_column = [line.split("|")[1].strip() for line in lines if "|" in line]
    assert first_column == [
        "occurrence_key",
        *sorted(f"{n}_2023" for n in range(12))[:10],
    ]


def test_grouping_by_set_name_merges_codes_and_preserves_counts(deliver):
    set_rows = [
        ("A", "Old", 1),
        ("B", "Old", 5),
        ("C", "Own", 2),
        ("C", "Own", 8),
        ("C", "Own", None),
    ]
    cases = [
        ({"prep_min": prep_min}, {"set_code": code, "set_name": name})
        for code, name, prep_min in set_rows
    ]
    run_report = deliver(**occurrences(*cases))
    columns = ("set_name", "occurrences", "median_prep_min")
    by_code = run_report("service_time_by_network_set", *columns, min_occurrences=1)
    assert by_code == [("Old", 1, 1), ("Old", 1, 5), ("Own", 2, 5)]
    by_name = run_report(
        "service_time_by_network_set_name", *columns, min_occurrences=1
    )
    assert by_name == [("Old", 2, 3), ("Own", 2, 5)]


def test_severity_thresholds_are_inclusive_and_adjacent_outages_merge(deliver):
    consumers = [-1, None, 0, *range(1, 22)]
    base_ranges = [
        make_time_range(0, 10),
        make_time_range(10, 20),
        make_time_range(5, 6),
        make_time_range(50, 60),
        {"started_at": None},
    ]
    time_ranges = base_ranges + [make_time_range(100, 101)] * (
        len(consumers) - len(base_ranges)
    )
    run_report = deliver(
        interruptions=[
            interruption(
                str(n), consumers=count, substation="S", feeder="F", **time_range
            )
            for n, (count, time_range) in enumerate(zip(consumers, time_ranges))
        ]
    )
    expected_classes = [
        (1, 1, 21),
        (2, 4, 74),
        (3, 5, 70),
        (4, 11, 66),
        (5, 1, 0),
        (6, 2, 0),
    ]
    assert (
        run_report("severity_summary", "class_no", "events", "consumers")
        == expected_classes
    )
    assert run_report("feeder_recurrence") == [("S", "F", 3, 31, 20, 35)]
    assert run_report("interruptions_by_hour") == [(None, 1), (12, 4), (13, 19)]


def test_reports_weather_match_losses_by_reason_and_rain_gaps(deliver):
    readings = [
        build.make_reading_line("2023/05/10", rain="0"),
        build.make_reading_line("2023/05/11", gust="9"),
    ]
    cases = [
        make_values_with_cause("1", "vento", started_at=NOON + timedelta(day_offset))
        for day_offset in (0, 0, 1, 2)
    ]
    run_report = deliver(
        station_lines=station(
            "A", *readings, build.make_reading_line("2023/05/14", rain="1")
        ),
        municipality_points=[
            build.make_municipality_point("1", -8.1, -35.0),
            build.make_municipality_point("2", -9.0, -35.0),
        ],
        **occurrences(
            *cases,
            make_values_with_cause("2", "vento"),
            *[make_values_with_cause("4", "vento")] * 3,
            make_values_with_cause("1", "x"),
        ),
    )
    assert run_report("weather_match_losses") == [(2023, 8, 3, 1, 1, 3, 1, 37.5)]
    assert run_report("station_rain_gaps") == [
        ("A", date(2023, 5, 11), date(2023, 5, 13), 3, 2)
    ]


def test_weather_audit_counts_duplicate_conflicting_and_missing_hours(deliver):
    def make_reading(day: int, hour: str, rain: str = "", radiation: str = "") -> str:
        return f"2023/05/{day};{hour};{rain};;;;{radiation};"

    lines = [
        make_reading(10, "1400 UTC", "1", ",1"),
        make_reading(10, "14:00", "2", ",1"),
    ]
    lines += [make_reading(11, "1400 UTC", "", ",1")]
    lines += [
        make_reading(10, "1500 UTC", "0", ",1"),
        make_reading(10, "1500 UTC"),
        make_reading(10, "1500 UTC", "0"),
    ]
    run_report = deliver(
        station_lines=station("A", *lines) + station("B", make_reading(10, "0000 UTC"))
    )
    assert run_report("audit_staged_weather") == [
        ("A", 2023, 6, 3, 1, 22, 1, 14),
        ("B", 2023, 1, 0, 0, 0, 1, None),
    ]


def test_reconciles_staged_fields_with_national_files(deliver):
    run_report = deliver(
        service_calls=[
            make_call("1", channel="  "),
            make_call("2", vehicle="V", agent_name="OTHER"),
        ],
        service_calls_v2=[
            build.make_new_layout_call(
                "3", prep_min="abc", work_min="5", cause_text=(None, "", "\t", None)
            ),
            build.make_new_layout_call(
                "4", file_year=2026, started_at=datetime(2026, 7, 1)
            ),
        ],
        interruptions_v2=[
            build.make_new_layout_interruption(("1", None)),
            build.make_new_layout_interruption(("1", "a")),
        ],
    )
    reconciled = {row[:3]: row[3:] for row in run_report("reconcile_staged_fields")}
    assert len(reconciled) == 15 + 15 + 18
    assert reconciled["calls", 2023, "occurrence_no"] == (3, 2, 0, "ok")
    assert reconciled["calls", 2023, "cause_text"] == (1, 1, 0, "ok")
    assert reconciled["calls", 2023, "work_min"] == (1, 1, 0, "ok")
    assert reconciled["calls", 2023, "channel"] == (0, 0, 0, "not_published")
    assert reconciled["calls", 2023, "vehicle"] == (1, 0, 0, "not_kept")
    assert reconciled["calls", 2026, "occurrence_no"] == (1, 0, 0, "not_kept")
    assert reconciled["calls", 2023, "prep_min"] == (1, 1, 1, "values_lost")
    assert reconciled["interruptions", 2023, "order_no"] == (2, 2, 1, "values_lost")
    assert reconciled["interruptions", 2023, "feeder"] == (0, 0, 0, "not_published")
