"""The full cause hierarchy reported in calls and interruptions, and seasonality of its top paths.

The two datasets describe the same events, so their counts are reported separately, never summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.causes import (
    CALL_SEPARATOR,
    INTERRUPTION_SEPARATOR,
    LEVELS,
    parse_reported_levels,
)
from stormledger.functions.columns import alias_columns, label_at, sum_columns
from stormledger.functions.numbers import percent
from stormledger.model.access import Model, open_model
from stormledger.operators.frames import union_tagged
from stormledger.operators.ranking import rank_all, top_n_per_group
from stormledger.reports.common import NOT_STATED

# Month abbreviations used by the dashboards.
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)

_CAUSE_PATH_COLUMNS = ["dataset", *LEVELS]
_INDEX_TOLERANCE = 1e-9


def cause_tree_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls and interruptions per month and cause path, for complete years only."""
    counts = _monthly_counts(open_model(spark, folder))
    return counts.groupBy("dataset", "start_year", "month_no", *LEVELS).agg(
        *sum_columns("events")
    )


def cause_tree_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all cause paths by frequency within each dataset, with their share of its total."""
    path_counts = (
        _monthly_counts(open_model(spark, folder))
        .groupBy(*_CAUSE_PATH_COLUMNS)
        .agg(*sum_columns("events"))
    )
    ranked = rank_all(path_counts, ["dataset"], [F.desc("events"), *LEVELS])
    dataset_totals = ranked.groupBy("dataset").agg(F.sum("events").alias("total"))
    share = percent("events", "total").alias("share_pct")
    return ranked.join(F.broadcast(dataset_totals), "dataset").select(
        "dataset", "rank_no", *LEVELS, _cause_path(), "events", share
    )


def cause_seasonal_index(
    spark: SparkSession, folder: str, *, causes: int = 6
) -> DataFrame:
    """Compute the monthly seasonal index of each dataset's top causes; 1 is an average month.

    Each year is first normalized by its own total, so years have equal weight regardless of volume.
    """
    month_no = (F.col("offset") + 1).alias("month_no")
    return (
        _compute_seasonal_indices(open_model(spark, folder), causes)
        .select("*", F.posexplode("indices").alias("offset", "seasonal_index"))
        .select("dataset", "rank_no", month_no, "cause_path", "seasonal_index")
    )


def cause_peak_month(spark: SparkSession, folder: str, *, causes: int = 6) -> DataFrame:
    """Return the month with the highest seasonal index for each top cause, the earliest on ties."""
    peak_threshold = F.array_max("indices") - _INDEX_TOLERANCE
    is_peak = F.transform("indices", lambda index: index >= peak_threshold)
    return (
        _compute_seasonal_indices(open_model(spark, folder), causes)
        .withColumn("peak_month", F.array_position(is_peak, True).cast("int"))
        .select(
            "dataset",
            "rank_no",
            "cause_path",
            "peak_month",
            label_at("peak_month", MONTH_NAMES).alias("peak_month_name"),
            F.element_at("indices", F.col("peak_month")).alias("seasonal_index"),
            "events",
        )
    )


def _monthly_counts(model: Model) -> DataFrame:
    """Count ``events`` per dataset, month and cause text, and parse each text into its levels.

    Different texts may map to the same cause path.
    """
    year = F.year("started_at")
    month = F.month("started_at")
    in_complete_year = model.study.is_complete_year(
        "file_year"
    ) & model.study.is_complete_year(year)

    def count_by_cause_text(staged: DataFrame, separator: str) -> DataFrame:
        levels = {
            level: F.coalesce(value, F.lit(NOT_STATED))
            for level, value in parse_reported_levels("cause_text", separator).items()
        }
        # Aggregate before parsing, since a few distinct texts account for most rows.
        return (
            staged.filter(in_complete_year)
            .groupBy("cause_text", year.alias("start_year"), month.alias("month_no"))
            .agg(F.count("*").alias("events"))
            .select("start_year", "month_no", "events", *alias_columns(levels))
        )

    counts_by_dataset = {
        "calls": count_by_cause_text(model.staged_calls, CALL_SEPARATOR),
        "interruptions": count_by_cause_text(
            model.staged_interruptions, INTERRUPTION_SEPARATOR
        ),
    }
    return union_tagged("dataset", counts_by_dataset)


def _compute_seasonal_indices(model: Model, causes: int) -> DataFrame:
    """Return one row per top cause with its rank, ``events`` and twelve monthly ``indices``."""
    events = F.col("events")
    month_no = F.col("month_no")
    monthly_sums = {
        f"month{i}": F.sum(F.when(month_no == i, events)) for i in range(1, 13)
    }
    indices = F.array(
        *(F.avg(12 * F.zeroifnull(column) / events) for column in monthly_sums)
    )
    path_stats = (
        _monthly_counts(model)
        .groupBy(*_CAUSE_PATH_COLUMNS, "start_year")
        .agg(*alias_columns(monthly_sums), *sum_columns("events"))
        .groupBy(*_CAUSE_PATH_COLUMNS)
        .agg(indices.alias("indices"), *sum_columns("events"))
    )
    top_causes = top_n_per_group(
        path_stats, ["dataset"], [F.desc("events"), *LEVELS], causes
    )
    return top_causes.select("dataset", "rank_no", _cause_path(), "indices", "events")


def _cause_path() -> Column:
    return F.concat_ws(" / ", *LEVELS).alias("cause_path")
