"""Test the outage model's business rules on a dataset small enough to verify manually."""

from __future__ import annotations

from datetime import timedelta

import pytest

from stormledger.model import facts
from stormledger.model.access import open_model
from tests.support import deliveries as build
from tests.support.deliveries import NOON, make_call, interruption
from tests.support.rows import collect_sorted_rows

EARLIER = NOON - timedelta(hours=1)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = build.write_delivery(
        tmp_path_factory.mktemp("facts"),
        municipalities=build.municipalities((" 100 ", "Alto"), ("200", "Baixo")),
        service_calls=[
            make_call("1", municipality_code="200", prep_min=9.0),
            make_call("1", municipality_code="100", started_at=EARLIER),
            make_call("1", municipality_code="200", started_at=None),
            make_call("2", municipality_code="999"),
            make_call("no interruption", municipality_code="100"),
        ],
        interruptions=[
            interruption(
                "1_a", set_code="S", set_name="Old", cause_text="a - b - late"
            ),
            interruption(
                "1_b",
                set_code="T",
                set_name="Other",
                started_at=EARLIER,
                cause_text="x",
            ),
            interruption("1_b", set_code="S", set_name="Undated", started_at=None),
            interruption("1_a", file_year=2024),
            interruption("2"),
            interruption(None),
        ],
    )
    return open_model(spark, folder)


def test_interruptions_are_deduplicated_and_matched_within_year(model):
    call_keys_df = facts.get_call_occurrence_keys(model.staged_calls)
    interruptions_df = facts.interruption_fact(model.staged_interruptions, call_keys_df)
    assert collect_sorted_rows(
        interruptions_df, "order_no", "occurrence_key", "matched", "set_code"
    ) == [
        ("1_a", "1_2023", True, "S"),
        ("1_a", "1_a_2024", False, None),
        ("1_b", "1_2023", True, "T"),
        ("2", "2_2023", True, None),
    ]


def test_occurrence_uses_earliest_call_and_interruption(model):
    call_columns = ["municipality_code", "started_at", "prep_min"]
    assert collect_sorted_rows(
        model.occurrences(), "occurrence_key", *call_columns, "set_code", "origin"
    ) == [
        ("1_2023", "100", EARLIER, None, "T", "x"),
        ("1_a_2024", "0000000", None, None, "0000000", "NAO IDENTIFICADA"),
        ("2_2023", "0000000", NOON, None, "0000000", "NAO IDENTIFICADA"),
    ]


def test_network_set_name_prefers_record_with_null_start_time(model):
    assert collect_sorted_rows(model.network_sets, "set_code", "set_name") == [
        ("0000000", "Não identificado"),
        ("S", "Undated"),
        ("T", "Other"),
    ]
