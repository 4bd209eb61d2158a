"""Unit tests for row-level column expressions, using hand-picked inputs."""

from __future__ import annotations

import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.errors import StudyError
from stormledger.functions import causes, columns, geo, numbers, text, times
from stormledger.study import Study
from tests.support.rows import make_df


def evaluate(spark, *expressions: Column) -> list:
    return list(spark.range(1).select(*expressions).first())


def apply(spark, function, cases: dict) -> dict:
    """Apply a column function to each key of ``cases`` and return an input-to-output mapping."""
    return dict(
        make_df(spark, "text string", zip(cases))
        .select("text", function("text"))
        .collect()
    )


def test_parse_number_accepts_only_numeric_text(spark):
    cases = {"12.0": 12.0, " 45 ": 45.0, "-.5": -0.5, "1e3": 1000.0}
    cases |= dict.fromkeys(
        ["", "abc", "7,5", "NaN", "inf", "1e999", "12d", "0x1p3", "1 2", None]
    )
    assert apply(spark, numbers.parse_number, cases) == cases


def test_parse_whole_number_rejects_fractions_and_overflow(spark):
    cases = {"12.0": 12, " -3 ": -3, "1e2": 100, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(["12.5", str(2**63), "1e300", "n/d", "", None])
    assert apply(spark, numbers.parse_whole_number, cases) == cases


def test_decimal_fields_accept_decimal_comma_and_round_half_away_from_zero(spark):
    cases = {
        ",2": Decimal("0.2"),
        " 5, ": 5,
        "-1,00005": Decimal("-1.0001"),
        "+3.5": 3.5,
    }
    cases |= dict.fromkeys(["", ",", "1e1", "1,2,3", "٣", "1" + "0" * 14, None])
    cases |= dict.fromkeys(["\t1", "1 2", "-", " ", "?", "n/d", "NaN", "1-"])

    def parse_as_middle_field(column: str) -> Column:
        line = F.concat(F.lit("n/d;"), column, F.lit(";7"))
        return numbers.parse_decimal_fields(line, [1], "decimal(18,4)")[0]

    assert apply(spark, parse_as_middle_field, cases) == cases


def test_ratio_rounds_ties_exactly_and_is_null_for_zero_or_null_denominator(spark):
    ratios = [(1005, 1000, 2), (-1, 20, 1), (1, 0, 1), (1, None, 1)]
    expressions = (
        numbers.rounded_ratio(F.lit(num), F.lit(denom), scale)
        for num, denom, scale in ratios
    )
    results = evaluate(spark, *expressions)
    assert results == [Decimal("1.01"), Decimal("-0.1"), None, None]


def test_whitespace_matches_unicode_definition():
    characters = map(chr, range(sys.maxunicode))
    separators = {
        char for char in characters if unicodedata.category(char).startswith("Z")
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_parse_cause_levels_distinguishes_missing_from_empty(spark):
    cases = {
        "a - b": ["a", "b", None, None],
        "\ta - b\xa0 - c - d - e": ["a", "b", "c", "d"],
        " -  -  - ": ["", "", "", ""],
        "a - - b": ["a", "- b", None, None],
        None: ["NAO IDENTIFICADA", None, None, None],
    }

    def parse_levels(column: str) -> Column:
        return F.array(*causes.parse_cause_levels(column).values())

    assert apply(spark, parse_levels, cases) == cases


def test_contains_any_matches_literals_case_insensitively(spark):
    cases = {
        "INUNDAÇÃO": True,
        "um evento": True,
        "s.a.": True,
        "sxax": False,
        None: None,
    }
    keywords = ["inundação", "VENTO", "S.A."]
    assert (
        apply(spark, lambda column: text.contains_any(column, keywords), cases) == cases
    )


def test_local_times_ignore_dst_in_session_time_zone(spark):
    before_dst = datetime(2023, 3, 26, 0, 30)
    in_dst_gap = datetime(2023, 3, 26, 1, 30, 0, 600_000)
    assert evaluate(
        spark,
        times.minutes_between(
            times.timestamp_ntz_lit(before_dst), times.timestamp_ntz_lit(in_dst_gap)
        ),
        times.hour_start(times.timestamp_ntz_lit(in_dst_gap)),
    ) == [pytest.approx(60.01), datetime(2023, 3, 26, 1)]


def test_great_circle_km_matches_known_distances(spark):
    pairs = [(0, 0, 0, 1), (0, 179.5, 0, -179.5), (10, 20, -10, -160)]
    distances = evaluate(
        spark, *(geo.great_circle_km(*map(F.lit, pair)) for pair in pairs)
    )
    assert distances == pytest.approx([111.195, 111.195, 20015.087], abs=1e-3)


def test_study_computes_last_complete_year_and_round_trips_through_json():
    assert (Study().days, Study().last_complete_year) == (2007, 2025)
    custom_study = Study(utility="BAHIA", state="BA", last_day=date(2024, 12, 31))
    assert custom_study.last_complete_year == 2024
    assert Study.from_json(custom_study.to_json()) == custom_study


@pytest.mark.parametrize(
    "settings",
    ["", '{"county": "PE"}', '{"last_day": "June"}', '{"last_day": "2020-12-31"}'],
)
def test_rejects_invalid_study_settings(settings):
    with pytest.raises(StudyError):
        Study.from_json(settings)


def test_label_at_returns_null_for_null_position(spark):
    position = F.nullifzero(F.col("id"))
    labels = (
        spark.range(3).select(columns.label_at(position, ["first", "last"])).collect()
    )
    assert labels == [(None,), ("first",), ("last",)]
