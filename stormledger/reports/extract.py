"""Data profiling for CSV extracts of service calls. Does not require a warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.columns import ColumnOrName, to_column
from stormledger.functions.times import duration_min
from stormledger.operators.frames import explode_to_rows, union_all
from stormledger.operators.profiling import column_profile, describe, value_counts
from stormledger.operators.statistics import median, summarize
from stormledger.reports.common import STAGE_MINUTES, stage_means
from stormledger.sources.call_extract import BASIC_COLUMNS, read_call_extract
from stormledger.storage.scratch import materialize

REPORTED_COLUMNS = (*BASIC_COLUMNS, "cause_detail", "channel")
LEADING_DETAILS = 10

# Maps each statistic name in the report to its column in the duration summary.
_MINUTE_STATISTICS = {
    "count": "measured",
    "mean": "mean_min",
    "std": "stddev_min",
    "min": "least_min",
    "max": "greatest_min",
    "p25": "q1_min",
    "p50": "median_min",
    "p75": "q3_min",
}


@dataclass(frozen=True)
class ExtractProfile:
    """Data profile of a call extract. Each section is computed on demand."""

    calls: DataFrame

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        path: str,
        required_columns: Collection[str] = BASIC_COLUMNS,
        multi_line: bool = False,
    ) -> ExtractProfile:
        """Create a profile of the CSV files at ``path``, parsing them once for all sections."""
        return cls(
            materialize(read_call_extract(spark, path, required_columns, multi_line))
        )

    def missing_values(self) -> DataFrame:
        """Return the data type and missing-value rate of each column."""
        return column_profile(self.calls)

    def report(self) -> DataFrame:
        """Return a long-format report: one ``figure`` per ``section``, ``label`` and ``statistic``.

        Sections cover missing values per column (including the derived ``duration_min`` and
        ``month``); call counts by cause group, channel and month; the ten most frequent cause
        details (counting null as a value); and duration distributions in minutes.
        """
        month = F.date_format(F.to_date("started_at"), "yyyy-MM")
        calls = self.calls.withColumns({"duration_min": duration_min(), "month": month})
        labels = {
            name: F.col(name)
            for name in ("cause_group", "cause_detail", "channel", "month")
        }
        counts = materialize(
            value_counts(calls.select(*labels, F.lit(1).alias("count")), labels)
        )
        is_detail = F.col("panel") == "cause_detail"
        detail_counts = counts.filter(is_detail).orderBy(
            F.desc("events"), F.asc_nulls_last("label")
        )
        other_counts = counts.filter(~is_detail & F.col("label").isNotNull())
        reported_counts = other_counts.unionByName(detail_counts.limit(LEADING_DETAILS))

        null_stats = {
            "count": F.col("row_count") - F.col("filled"),
            "pct": "missing_pct",
        }
        duration_columns = {
            name: F.col(name) for name in (*STAGE_MINUTES, "duration_min")
        }
        duration_stats = describe(calls, duration_columns, "label", "min")
        return union_all(
            [
                _unpivot_statistics(
                    column_profile(calls), F.lit("missing"), "column_name", null_stats
                ),
                _unpivot_statistics(
                    reported_counts, "panel", "label", {"count": "events"}
                ),
                _unpivot_statistics(
                    duration_stats, F.lit("minutes"), "label", _MINUTE_STATISTICS
                ),
            ]
        )

    def times_by_cause_group(self) -> DataFrame:
        """Return call duration statistics and mean stage times per non-null cause group."""
        classified = self.calls.filter(F.col("cause_group").isNotNull())
        return summarize(
            classified.select(
                "cause_group", *STAGE_MINUTES, duration_min().alias("minutes")
            ),
            ["cause_group"],
            calls=F.count("*"),
            timed_calls=F.count("minutes"),
            mean_min=F.avg("minutes"),
            median_min=median("minutes"),
            least_min=F.min("minutes"),
            greatest_min=F.max("minutes"),
            **stage_means(),
        )


def _unpivot_statistics(
    df: DataFrame,
    section: ColumnOrName,
    label: str,
    statistics: Mapping[str, ColumnOrName],
) -> DataFrame:
    rows = [
        {"statistic": F.lit(name), "figure": to_column(value).cast("double")}
        for name, value in statistics.items()
    ]
    id_columns = [to_column(section).alias("section"), F.col(label).alias("label")]
    return explode_to_rows(df, id_columns, rows)
