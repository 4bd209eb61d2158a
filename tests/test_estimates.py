"""Check that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict
from math import ceil, floor

import pytest

from stormledger.reports import estimates
from tests.support import deliveries as build
from tests.support.plain_sql import query_definition_rows
from tests.support.rows import collect_sorted_rows


def is_within_rank_error(
    estimate: float, values: list, quantile: float, error: float
) -> bool:
    sorted_values, n = sorted(values), len(values)
    min_rank = max(floor((quantile - error) * n), 1)
    max_rank = min(ceil((quantile + error) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_service_time_percentiles_are_within_rank_error(spark, sample):
    service_times = defaultdict(list)
    for call in query_definition_rows(sample, "staged_calls"):
        prep = call["prep_min"]
        travel = call["travel_min"]
        work = call["work_min"]
        if None not in (prep, travel, work):
            service_times[call["municipality_code"]].append(prep + travel + work)

    actual_rows = collect_sorted_rows(
        estimates.approx_service_time_percentiles(spark, sample)
    )
    assert {row[:2] for row in actual_rows} == {
        (code, len(durations)) for code, durations in service_times.items()
    }
    for code, _, *percentiles in actual_rows:
        for estimate, quantile in zip(percentiles, (0.5, 0.75, 0.9), strict=True):
            assert is_within_rank_error(
                estimate, service_times[code], quantile, error=0.01
            )


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark, tmp_path):
    calls = [
        build.make_call(str(number), municipality_code="big")
        for number in range(30_000)
    ]
    calls += [
        build.make_call("1"),
        build.make_call("1", file_year=2024),
        build.make_call(None),
    ]
    columns = ("area_level", "municipality_code", "approx_occurrences")

    folder = build.write_delivery(tmp_path, service_calls=calls)
    baseline = collect_sorted_rows(
        estimates.approx_distinct_occurrences(spark, folder), *columns
    )
    assert baseline == [
        ("municipality", None, 2),
        ("municipality", "big", pytest.approx(30_000, rel=0.04)),
        ("state", None, pytest.approx(30_001, rel=0.04)),
    ]
    build.write_delivery(tmp_path, service_calls=calls[::-2])
    assert (
        collect_sorted_rows(
            estimates.approx_distinct_occurrences(spark, folder), *columns
        )
        == baseline
    )


def test_empty_input_returns_default_rows(spark, empty):
    assert collect_sorted_rows(estimates.approx_distinct_occurrences(spark, empty)) == [
        ("state", None, 0, 0)
    ]
    thresholds = collect_sorted_rows(estimates.approx_severity_thresholds(spark, empty))
    assert thresholds == [(50, 0, None, 0), (75, 0, None, 0), (95, 0, None, 0)]
