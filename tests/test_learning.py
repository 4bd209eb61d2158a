"""Tests that models beat baselines on held-out rows and handle sparse or empty training data."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from math import isfinite, log
from statistics import fmean

import pytest

from stormledger.learning import cause_group, profiles, service_time, weather_risk
from tests.support.deliveries import NOON
from tests.support.plain_sql import query_definition_rows
from tests.support.rows import make_df, collect_sorted_rows

OCCURRENCES_SCHEMA = (
    "municipality_code string, set_code string, cause_group string, cause_detail string,"
    " started_at timestamp_ntz, actual_min double"
)
CALLS_SCHEMA = (
    "known_group string, channel string, started_at timestamp_ntz,"
    " prep_min double, travel_min double, work_min double"
)
DAYS_SCHEMA = "municipality_code string, rain_mm double, gust_max_ms double, actual_occurrences bigint"
PLACES_SCHEMA = "municipality_code string, latitude double, longitude double"
SERVICE_TIMES_SCHEMA = (
    "municipality_code string, cause_group string, started_at timestamp_ntz,"
    " prep_min double, travel_min double, work_min double"
)


def test_service_time_handles_unseen_values_nulls_and_empty_training_data(spark):
    train_df = make_df(spark, OCCURRENCES_SCHEMA, [("1", "S", "A", "a", NOON, 30.0)])
    unseen_df = make_df(
        spark, OCCURRENCES_SCHEMA, [(None,) * 6, ("2", "T", "B", "b", NOON, 1e9)]
    )
    predicted = collect_sorted_rows(
        service_time.predict_minutes(train_df, unseen_df), "predicted_min"
    )
    assert predicted == [(pytest.approx(30),)] * 2
    untrained_predictions_df = service_time.predict_minutes(
        train_df.limit(0), unseen_df
    )
    assert (
        collect_sorted_rows(untrained_predictions_df, "predicted_min") == [(None,)] * 2
    )


def test_cause_group_model_beats_majority_class_baseline(
    spark, sample, sample_warehouse
):
    def parse_cause_group(call: dict) -> str | None:
        group = ((call["cause_text"] or "") + ";;").split(";")[2].strip().upper()
        return None if group in ("", "SEM TRIAGEM") else group

    calls = [
        (call["file_year"], parse_cause_group(call))
        for call in query_definition_rows(sample, "staged_calls")
    ]
    train_label_counts = Counter(
        group for year, group in calls if group and year <= 2024
    )

    predictions_df = cause_group.predict_missing_cause_group(spark, sample_warehouse)
    actual = collect_sorted_rows(
        predictions_df, "file_year", "known_group", "predicted_group"
    )
    expected = [(year, group) for year, group in calls if year == 2025 or not group]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert {predicted for *_, predicted in actual} <= train_label_counts.keys()
    accuracy = fmean(label == predicted for _, label, predicted in actual if label)
    majority_class = train_label_counts.most_common(1)[0][0]
    assert accuracy >= 0.05 + fmean(
        label == majority_class for _, label, _ in actual if label
    )


def test_cause_group_handles_null_features_and_unlabeled_training_data(spark):
    train_df = make_df(
        spark, CALLS_SCHEMA, [("O'${X}", "APP", NOON, -1.0, 0.0, 1e300), (None,) * 6]
    )
    unlabeled_df = train_df.filter("known_group IS NULL")
    assert collect_sorted_rows(
        cause_group.predict_groups(train_df, unlabeled_df), "predicted_group"
    ) == [("O'${X}",)]
    assert collect_sorted_rows(
        cause_group.predict_groups(unlabeled_df, unlabeled_df), "predicted_group"
    ) == [(None,)]


def test_cause_group_uses_most_specific_feature_match_with_min_votes(spark, any_size):
    def make_calls(
        group: str | None, channel: str | None, work_min: float, count: int = 1
    ) -> list:
        return [(group, channel, NOON, None, None, work_min)] * count

    min_votes = cause_group.MIN_VOTES
    train_rows = make_calls("FUSE", "APP", 10.0, 2 * min_votes) + make_calls(
        "BIRD", None, 10.0, min_votes
    )
    train_rows += make_calls("RARE", "MAIL", 10.0, min_votes - 1) + make_calls(
        "POLE", "APP", 600.0, 3 * min_votes
    )
    expected = {"APP": "FUSE", None: "BIRD", "MAIL": "FUSE", "NEW": "POLE"}
    calls = [
        call
        for channel in ("APP", None, "MAIL")
        for call in make_calls(None, channel, 10.0)
    ]
    predictions_df = cause_group.predict_groups(
        make_df(spark, CALLS_SCHEMA, train_rows),
        make_df(spark, CALLS_SCHEMA, calls + make_calls(None, "NEW", 1.0)),
    )
    assert (
        dict(collect_sorted_rows(predictions_df, "channel", "predicted_group"))
        == expected
    )


@pytest.mark.parametrize(
    "history",
    [
        [("1", 0.0, None, 0)],
        [("1", 0.0, None, 3)],
        [("1", 0.0, 3.0, 0), ("1", 80.0, 25.0, 9), ("2", 0.0, 3.0, 0)],
    ],
)
def test_weather_risk_is_finite_and_non_negative_for_extreme_inputs(spark, history):
    days_df = make_df(
        spark, DAYS_SCHEMA, [("new", -5.0, None, 0), ("1", 1e13, 1e13, 0)]
    )
    predictions_df = weather_risk.predict_occurrences(
        make_df(spark, DAYS_SCHEMA, history), days_df
    )
    predicted = [
        value
        for (value,) in collect_sorted_rows(predictions_df, "expected_occurrences")
    ]
    assert len(predicted) == 2 and all(
        isfinite(value) and value >= 0 for value in predicted
    )


def test_weather_risk_is_null_without_training_data(spark):
    days_df = make_df(spark, DAYS_SCHEMA, [("1", 1.0, 1.0, 0)])
    predictions_df = weather_risk.predict_occurrences(days_df.limit(0), days_df)
    assert collect_sorted_rows(predictions_df, "expected_occurrences") == [(None,)]


def test_clustering_recovers_synthetic_regions(spark):
    coast = [
        (f"coast{n}", "vento", datetime(2023, 2, 1), 10.0, 5.0, 5.0) for n in range(5)
    ]
    inland = [
        (f"inland{n}", "FOGO", datetime(2023, 11, 1), 300.0, 0.0, 0.0) for n in range(4)
    ]
    places_df = make_df(
        spark, PLACES_SCHEMA, [("coast0", -8.0, -35.0), ("inland0", -8.0, -40.0)]
    )
    clusters_df = profiles.cluster_municipalities(
        make_df(spark, SERVICE_TIMES_SCHEMA, (coast + inland) * 40),
        places_df,
        2,
        seed=0,
    )
    assert collect_sorted_rows(clusters_df) == [
        *((row[0], 1, 40, "VENTO", 1, pytest.approx(20)) for row in coast),
        *((row[0], 2, 40, "FOGO", 4, pytest.approx(300)) for row in inland),
    ]


@pytest.mark.parametrize("common_groups", [6, 40])
def test_globally_rare_cause_is_leading_cause_of_its_own_cluster(spark, common_groups):
    causes_by_code = {
        f"usual{n}": [f"G{m:02}" for m in range(common_groups)] * 30 for n in range(5)
    }
    causes_by_code |= {"burning": ["FIRE"] * 99 + ["G00"], "unnamed": [None, ""]}
    rows = [
        (code, cause, NOON, 1.0, 1.0, 1.0)
        for code, causes in causes_by_code.items()
        for cause in causes
    ]
    clusters_df = profiles.cluster_municipalities(
        make_df(spark, SERVICE_TIMES_SCHEMA, rows),
        make_df(spark, PLACES_SCHEMA),
        2,
        seed=0,
    )
    assert collect_sorted_rows(
        clusters_df, "municipality_code", "region_no", "leading_cause_group"
    ) == [
        ("burning", 2, "FIRE"),
        ("unnamed", 1, None),
        *((f"usual{n}", 1, "G00") for n in range(5)),
    ]
