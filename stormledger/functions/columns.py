"""Helpers for referencing, aliasing and combining columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoted since headers may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in ``select``, ``groupBy`` or ``agg``."""
    return [col.alias(name) for name, col in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_true_position(conditions: Sequence[Column]) -> Column:
    """Return the 1-based position of the first true condition; ``len(conditions) + 1`` if none."""
    case_expr = F.when(conditions[0], 1)
    for position, condition in enumerate(conditions[1:], 2):
        case_expr = case_expr.when(condition, position)
    return case_expr.otherwise(len(conditions) + 1)


def label_at(position: ColumnOrName, labels: Iterable[str | int]) -> Column:
    """Return the label at a 1-based position, or null if the position is null."""
    return F.get(F.lit(list(labels)), to_column(position).cast("int") - 1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda reuses it."""
    return F.transform(F.array(value), body)[0]
