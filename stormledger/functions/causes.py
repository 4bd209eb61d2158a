"""Parsing of the four-level cause hierarchy from delimited strings in calls and interruptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.columns import ColumnOrName
from stormledger.functions.text import (
    contains_any,
    empty_to_null,
    pieces,
    strip,
    strip_to_null,
)

LEVELS = ("origin", "cause_type", "cause_group", "cause_detail")

# Level delimiters used in the published files.
CALL_SEPARATOR = ";"
INTERRUPTION_SEPARATOR = " - "

UNKNOWN_ORIGIN = "NAO IDENTIFICADA"

# Substrings of the cause detail that indicate wind, lightning, flooding and vegetation.
WEATHER_KEYWORDS = ("VENTO", "DESCARGA ATMOSF", "INUNDA", "VEGETA")


def is_weather_caused() -> Column:
    """Check whether ``cause_detail`` mentions wind, lightning, flooding or vegetation."""
    return contains_any("cause_detail", WEATHER_KEYWORDS)


def parse_cause_levels(cause_text: ColumnOrName) -> dict[str, Column]:
    """Split an interruption's cause into stripped levels. Null input sets only a default origin."""
    levels = _split_levels(
        F.coalesce(cause_text, F.lit(UNKNOWN_ORIGIN)), INTERRUPTION_SEPARATOR
    )
    return {level: strip(value) for level, value in levels.items()}


def parse_reported_levels(
    cause_text: ColumnOrName, separator: str
) -> dict[str, Column]:
    """Split a reported cause into levels, trimming only ASCII spaces. Blank levels become null."""
    levels = _split_levels(cause_text, separator)
    return {level: empty_to_null(F.trim(value)) for level, value in levels.items()}


def reported_specific_cause(cause_text: ColumnOrName, separator: str) -> Column:
    """Concatenate the reported cause group and detail into one label; null if either is blank."""
    levels = parse_reported_levels(cause_text, separator)
    return F.concat(levels["cause_group"], F.lit(" / "), levels["cause_detail"])


def call_cause_group(cause_text: ColumnOrName) -> Column:
    """Extract a call's cause group and strip whitespace; null if it is missing or blank."""
    return strip_to_null(_split_levels(cause_text, CALL_SEPARATOR)["cause_group"])


def call_cause_detail(cause_text: ColumnOrName) -> Column:
    """Extract a call's cause detail and strip whitespace; null if it is missing or blank."""
    return strip_to_null(_split_levels(cause_text, CALL_SEPARATOR)["cause_detail"])


def _split_levels(cause_text: ColumnOrName, separator: str) -> dict[str, Column]:
    return dict(zip(LEVELS, pieces(cause_text, separator, len(LEVELS))))
