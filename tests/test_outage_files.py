"""Tests for staging call and interruption files in both source layouts."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import pytest

from stormledger.errors import LayoutError
from stormledger.sources.deliveries import STUDY_FILE, Deliveries
from stormledger.sources.outage_files import CALLS, INTERRUPTIONS, stage
from stormledger.study import Study
from tests.support import deliveries as build
from tests.support.rows import assert_same_rows, collect_sorted_rows


def staged(spark, folder, dataset, **tables):
    return Deliveries(spark, build.write_delivery(folder, **tables)).staged(dataset)


def test_staging_filters_by_utility_and_preserves_duplicates(spark, tmp_path):
    agents = ["X PERNAMBUCO", "X PERNAMBUCO", " x-Pernambuco ", "PERNAMBUCANA", None]
    calls = [build.make_call("1", agent_name=agent) for agent in agents]
    staged_df = staged(spark, tmp_path, CALLS, service_calls=calls)
    assert_same_rows(staged_df.select("agent_name"), zip(agents[:3]))


def test_study_end_date_filter_applies_only_to_final_year_file(spark, tmp_path):
    calls = [
        build.make_new_layout_call(
            "last second", file_year=2026, started_at=datetime(2026, 6, 30, 23, 59, 59)
        ),
        build.make_new_layout_call(
            "too late", file_year=2026, started_at=datetime(2026, 7, 1)
        ),
        build.make_new_layout_call("undated", file_year=2026, started_at=None),
        build.make_new_layout_call(
            "other file", file_year=2025, started_at=datetime(2026, 7, 1)
        ),
        build.make_new_layout_call("other undated", file_year=2025, started_at=None),
    ]
    staged_df = staged(spark, tmp_path, CALLS, service_calls_v2=calls)
    assert collect_sorted_rows(staged_df, "occurrence_no") == [
        ("last second",),
        ("other file",),
        ("other undated",),
    ]


def test_minutes_are_finite_numbers_or_null(spark, tmp_path):
    calls_df = staged(
        spark,
        tmp_path,
        CALLS,
        service_calls=[
            build.make_call("1", prep_min=nan, travel_min=-inf, work_min=-1.0)
        ],
        service_calls_v2=[
            build.make_new_layout_call(
                "2", prep_min=" 45 ", travel_min="7,5", work_min=""
            )
        ],
    )
    minutes = collect_sorted_rows(calls_df, "prep_min", "travel_min", "work_min")
    assert minutes == [(None, None, -1.0), (45.0, None, None)]


def test_staging_reconstructs_order_number_and_cause_text_for_new_layout(
    spark, tmp_path
):
    rows = [
        build.make_new_layout_interruption(
            ("7", "1"), cause_text=("a", None, "c", "d"), consumers="12.0"
        ),
        build.make_new_layout_interruption(
            ("7", None), cause_text=(None,) * 4, consumers="12.5"
        ),
    ]
    interruptions_df = staged(spark, tmp_path, INTERRUPTIONS, interruptions_v2=rows)
    assert collect_sorted_rows(
        interruptions_df, "order_no", "cause_text", "consumers", "feeder"
    ) == [
        (None, " -  -  - ", None, None),
        ("7_1", "a -  - c - d", 12, None),
    ]


def test_staging_normalizes_source_column_names_and_types(spark):
    table = build.make_arrow_table(
        "interruptions", [build.interruption("7_1", consumers=3)]
    )
    raw_df = spark.createDataFrame(table)
    string_df = raw_df.selectExpr(
        *(
            f"string({name}) AS {name.title().replace('_', '')}"
            for name in raw_df.columns
        )
    )
    assert "NumOrdemInterrupcao" in string_df.columns
    assert_same_rows(
        stage([string_df], INTERRUPTIONS, Study()),
        stage([raw_df], INTERRUPTIONS, Study()),
    )


def test_unknown_layout_raises_error_listing_missing_columns(spark):
    raw_df = spark.createDataFrame(
        build.make_arrow_table("service_calls_v2", [build.make_new_layout_call("1")])
    )
    with pytest.raises(LayoutError, match=r"missing \['cod_municipio_ibge'\]"):
        stage([raw_df.drop("cod_municipio_ibge")], CALLS, Study())


def test_study_file_configures_utility_and_period(spark, tmp_path):
    (tmp_path / STUDY_FILE).write_text(
        Study("bahia", last_day=date(2023, 5, 10)).to_json()
    )
    calls = [
        build.make_call("1", agent_name="LUZ DA BAHIA"),
        build.make_call(
            "2", agent_name="LUZ DA BAHIA", started_at=datetime(2023, 5, 11)
        ),
        build.make_call("3"),
    ]
    assert collect_sorted_rows(
        staged(spark, tmp_path, CALLS, service_calls=calls), "occurrence_no"
    ) == [("1",)]
