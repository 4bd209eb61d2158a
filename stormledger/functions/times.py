"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Spark's ``timestampdiff`` and ``date_trunc`` convert these values via the session time zone, so
daylight saving time transitions can shift the results. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.columns import ColumnOrName, to_column


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from ``start`` to ``end``; negative if ``end`` is earlier."""
    seconds = (to_column(end) - to_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 60


def duration_min() -> Column:
    """Return the duration in minutes from ``started_at`` to ``ended_at``."""
    return minutes_between("started_at", "ended_at")


def has_valid_time_range() -> Column:
    """Check that ``started_at`` and ``ended_at`` are non-null and in chronological order."""
    return F.col("ended_at") >= F.col("started_at")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return _start_of_day(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return 12 * F.year(timestamp) + F.month(timestamp)


def _start_of_day(timestamp: ColumnOrName) -> Column:
    return F.to_date(timestamp).cast("timestamp_ntz")
