"""Helpers for cleaning, splitting and searching string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.columns import ColumnOrName, to_column

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def fill_empty(text: ColumnOrName, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return F.coalesce(empty_to_null(text), F.lit(default))


def pieces(text: ColumnOrName, separator: str, num_fields: int) -> list[Column]:
    """Split out the first ``num_fields`` fields. Empty fields are kept; missing ones are null."""
    fields = F.split(text, _escape_regex(separator), num_fields + 1)
    return [F.get(fields, index) for index in range(num_fields)]


def concat_keeping_positions(cols: Sequence[ColumnOrName], separator: str) -> Column:
    """Concatenate strings with a separator, treating nulls as empty to preserve field positions."""
    return F.array_join(F.array(*cols), separator, null_replacement="")


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether the string contains any keyword, ignoring case; null for null input."""
    return to_column(text).rlike("(?iu)" + "|".join(map(_escape_regex, keywords)))


def _escape_regex(text: str) -> str:
    """Escape Java regex metacharacters so the string is matched literally."""
    return "".join("\\" + char if char in r"\.^$|?*+()[]{}" else char for char in text)
