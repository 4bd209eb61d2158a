"""Study configuration: the utility, state and date range to analyze."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.errors import StudyError
from stormledger.functions.columns import ColumnOrName, to_column

# A filter on file years; None selects all years.
Years = Collection[int] | None


@dataclass(frozen=True)
class Study:
    """The analysis scope shared by loads and reports.

    ``utility`` is a case-insensitive substring of the utility's name. ``utc_offset_hours`` converts
    weather station hours from UTC to local time; outage times are already local. ``reach_km`` is
    the maximum distance at which a station can be matched to a municipality.
    """

    utility: str = "PERNAMBUCO"
    state: str = "PE"
    first_day: date = date(2021, 1, 1)
    last_day: date = date(2026, 6, 30)
    utc_offset_hours: int = -3
    reach_km: float = 50.0

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise StudyError(f"the study ends on {self.last_day}, before it begins")

    @property
    def days(self) -> int:
        """The number of days in the period, including the first and last."""
        return (self.last_day - self.first_day).days + 1

    @property
    def state_tag(self) -> str:
        """The substring that identifies the state in weather file names."""
        return f"_{self.state}_"

    @property
    def last_complete_year(self) -> int:
        """The last year that the period covers through 31 December."""
        return (self.last_day + timedelta(days=1)).year - 1

    def covers(self, day: ColumnOrName) -> Column:
        """Return a predicate for dates within the study period."""
        return to_column(day).between(self.first_day, self.last_day)

    def is_complete_year(self, year: ColumnOrName) -> Column:
        """Return a predicate for comparable years: the first through the last complete year."""
        return to_column(year).between(self.first_day.year, self.last_complete_year)

    def is_before_partial_year(self, timestamp: ColumnOrName) -> Column:
        """Return a predicate for dates or timestamps before the trailing partial year."""
        return to_column(timestamp) < date(self.last_complete_year + 1, 1, 1)

    def to_json(self) -> str:
        """Serialize the settings to JSON that ``from_json`` can parse."""
        return json.dumps(asdict(self), default=date.isoformat, indent=2)

    @classmethod
    def from_json(cls, text: str) -> Study:
        """Parse a study from JSON, using defaults for omitted settings."""
        try:
            settings = dict(json.loads(text))
            for name in {"first_day", "last_day"} & settings.keys():
                settings[name] = date.fromisoformat(settings[name])
            return cls(**settings)
        except (TypeError, ValueError) as error:
            raise StudyError(f"the study cannot be read: {error}") from error


def filter_years(df: DataFrame, years: Years) -> DataFrame:
    """Filter rows by ``file_year``, keeping all rows if ``years`` is None."""
    return df if years is None else df.filter(F.col("file_year").isin(sorted(years)))


def collect_years(df: DataFrame) -> list[int]:
    """Collect the distinct ``file_year`` values to the driver."""
    return [row.file_year for row in df.select("file_year").distinct().collect()]
