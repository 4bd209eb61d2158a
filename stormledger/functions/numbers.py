"""Numeric parsing for dirty strings, and ratios that handle division by zero."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.columns import ColumnOrName, to_column

# Stricter than Spark's cast, which also accepts 'NaN', '12d' and hexadecimal numbers.
_NUMERIC_TEXT = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?0*\d{1,3})? *\z"


def is_finite(col: ColumnOrName) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(col) < math.inf


def finite(col: ColumnOrName) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    value = to_column(col).try_cast("double")
    return F.when(is_finite(value), value)


def clamp(col: ColumnOrName, min_value: float, max_value: float) -> Column:
    """Clamp a non-null number to the range ``[min_value, max_value]``."""
    return F.least(F.greatest(col, F.lit(min_value)), F.lit(max_value))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, allowing surrounding spaces; null if invalid."""
    text = to_column(text)
    return F.when(text.rlike(_NUMERIC_TEXT), finite(text))


def parse_comma_number(text: ColumnOrName) -> Column:
    """Parse like ``parse_number``, accepting a comma or a point as the decimal separator."""
    return parse_number(_with_decimal_points(text))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a string such as '12' or '12.0' as a bigint; null for non-integers or on overflow."""
    text = to_column(text)
    decimal_value = text.try_cast("decimal(38,19)")
    return F.when(
        text.rlike(_NUMERIC_TEXT) & (decimal_value % 1 == 0),
        decimal_value.try_cast("bigint"),
    )


def parse_decimal_fields(
    line: ColumnOrName, indices: Iterable[int], decimal_type: str
) -> list[Column]:
    """Parse the fields at the given 0-based indices of a semicolon-delimited line as decimals.

    A valid field has digits with an optional sign and decimal comma or point, such as ',2'.
    Missing, empty, out-of-range and malformed fields become null.
    """
    # Spark's cast also accepts exponents and non-ASCII digits. Flagging invalid characters across
    # the whole line takes one regex pass instead of one per field.
    fields = F.split(F.regexp_replace(line, "[^0-9;,.+ -]+", "?"), ";")

    def parse_field(field: Column) -> Column:
        value = _with_decimal_points(field).try_cast(decimal_type)
        return F.when((field != "") & ~field.contains("?"), value)

    return [parse_field(F.get(fields, index)) for index in indices]


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * to_column(part), total)


def exact_mean(col_name: str, weight: Column | int = 1) -> Column:
    """Aggregate decimals into a weighted mean as a double. ``avg`` would lose precision."""
    value = F.col(col_name)
    total_weight = F.sum(F.when(value.isNotNull(), weight))
    return F.try_divide(F.sum(value * weight).cast("double"), total_weight)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int, per: int = 1
) -> Column:
    """Return ``per * numerator / denominator`` as a decimal, or null if the denominator is zero.

    Inputs must be integers. Unlike doubles, decimal division reliably rounds ties away from zero.
    """
    scaled_numerator = to_column(numerator).cast("decimal(20,0)") * per
    ratio = F.try_divide(scaled_numerator, to_column(denominator).cast("decimal(19,0)"))
    return ratio.cast(f"decimal(18,{scale})")


def _with_decimal_points(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))
