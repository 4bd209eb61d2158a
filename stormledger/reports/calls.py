"""Volume, duration and outlier reports on service calls as published, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.causes import CALL_SEPARATOR, reported_specific_cause
from stormledger.functions.columns import first_true_position, label_at
from stormledger.functions.numbers import percent
from stormledger.functions.text import fill_empty
from stormledger.functions.times import (
    duration_min,
    has_valid_time_range,
    hour_start,
    month_start,
)
from stormledger.model.access import Model, open_model
from stormledger.operators.profiling import describe
from stormledger.operators.ranking import top_n
from stormledger.operators.statistics import median, compute_percentiles, summarize
from stormledger.reports.common import (
    MIN_GROUP_SIZE,
    STAGES,
    slowest_first,
    with_municipality_name,
)
from stormledger.study import Years, filter_years

# Dashboard labels, and the exclusive upper bound in minutes of every band but the last.
DURATION_BANDS = (
    "Até 30 min",
    "30 min a 2 h",
    "2 h a 6 h",
    "6 h a 24 h",
    "24 h ou mais",
)
DURATION_LIMITS_MIN = (30, 120, 360, 1440)
CAUSE_NOT_STATED = "Não informada"
UNNAMED_MUNICIPALITY = "Município sem nome"

_OUTLIER_TOLERANCE_MIN = 1e-6


def call_time_summary(
    spark: SparkSession, folder: str, *, years: Years = None
) -> DataFrame:
    """Summarize the distribution of stage durations and overall duration across all calls."""
    return describe_call_times(
        filter_years(open_model(spark, folder).staged_calls, years)
    )


def travel_time_outliers(
    spark: SparkSession,
    folder: str,
    *,
    min_calls: int = MIN_GROUP_SIZE,
    years: Years = None,
) -> DataFrame:
    """Report how often crew travel times exceed the statewide outlier threshold, per municipality.

    The threshold is Tukey's upper fence: Q3 + 1.5 * IQR.
    """
    model = open_model(spark, folder)
    trips = (
        filter_years(model.staged_calls, years)
        .filter(F.col("municipality_code").isNotNull() & (F.col("travel_min") > 0))
        .select("municipality_code", "travel_min")
    )
    q1, q3 = compute_percentiles(trips, "travel_min", [0.25, 0.75])
    upper_fence = F.lit(None if q1 is None else q3 + 1.5 * (q3 - q1)).cast("double")
    is_outlier = F.col("travel_min") - upper_fence > _OUTLIER_TOLERANCE_MIN
    municipality_stats = summarize(
        trips,
        ["municipality_code"],
        calls=F.count("*"),
        median_travel_min=median("travel_min"),
        max_travel_min=F.max("travel_min"),
        outliers=F.count_if(is_outlier),
    ).filter(F.col("calls") >= min_calls)
    return with_municipality_name(municipality_stats, model).withColumns(
        {
            "municipality_name": fill_empty("municipality_name", UNNAMED_MUNICIPALITY),
            "outlier_pct": percent("outliers", "calls"),
            "limit_min": upper_fence,
        }
    )


def call_duration_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls per duration band, for complete years only."""
    return count_by_duration(get_complete_year_calls(open_model(spark, folder)))


def longest_call_causes(
    spark: SparkSession, folder: str, *, limit: int = 8, min_calls: int = 100
) -> DataFrame:
    """Return the specific causes with the longest median call duration, for complete years only."""
    return rank_causes_by_duration(
        get_complete_year_calls(open_model(spark, folder)), limit, min_calls
    )


def monthly_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls per month, for complete years only."""
    return count_by_month(get_complete_year_calls(open_model(spark, folder)))


def open_calls_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and open calls per file year and municipality.

    A high number of open calls indicates that the year needs a corrected delivery.
    """
    calls = open_model(spark, folder).staged_calls
    return _count_open_calls(calls, "file_year", "municipality_code")


def get_complete_year_calls(model: Model) -> DataFrame:
    """Return the calls whose file year is fully covered by the study."""
    return model.staged_calls.filter(model.study.is_complete_year("file_year"))


def describe_call_times(calls: DataFrame) -> DataFrame:
    """Return one row of summary statistics per stage and one for the overall call duration."""
    durations = {stage: F.col(f"{stage}_min") for stage in STAGES} | {
        "duration": duration_min()
    }
    return describe(calls, durations, label="stage", unit="min")


def count_by_duration(calls: DataFrame) -> DataFrame:
    """Count calls per duration band, excluding those with a null timestamp or negative duration."""
    band_no = first_true_position(
        [F.col("minutes") < bound for bound in DURATION_LIMITS_MIN]
    )
    return (
        calls.filter(has_valid_time_range())
        .select(duration_min().alias("minutes"))
        .groupBy(band_no.alias("band_no"))
        .agg(F.count("*").alias("calls"))
        .select("band_no", label_at("band_no", DURATION_BANDS).alias("band"), "calls")
    )


def rank_causes_by_duration(
    calls: DataFrame, limit: int = 8, min_calls: int = 100
) -> DataFrame:
    """Return the top specific causes by median duration, among those with at least ``min_calls``."""
    cause = fill_empty(
        reported_specific_cause("cause_text", CALL_SEPARATOR), CAUSE_NOT_STATED
    )
    durations = calls.filter(has_valid_time_range()).select(
        cause.alias("specific_cause"), duration_min().alias("minutes")
    )
    cause_stats = summarize(
        durations, ["specific_cause"], calls=F.count("*"), median_min=median("minutes")
    )
    order_by = [slowest_first("median_min"), "specific_cause"]
    return top_n(cause_stats.filter(F.col("calls") >= min_calls), order_by, limit)


def count_by_month(calls: DataFrame) -> DataFrame:
    """Count calls by the calendar month in which they started."""
    label = F.date_format("month_start", "yyyy-MM")
    return (
        calls.filter(F.col("started_at").isNotNull())
        .groupBy(month_start("started_at").alias("month_start"))
        .agg(F.count("*").alias("calls"))
        .select("month_start", label.alias("month_label"), "calls")
    )


def count_by_hour(calls: DataFrame) -> DataFrame:
    """Count total and open calls by municipality and start time truncated to the hour."""
    calls_with_start = calls.filter(F.col("started_at").isNotNull())
    calls_with_hour = calls_with_start.withColumn(
        "hour_start", hour_start("started_at")
    )
    return _count_open_calls(calls_with_hour, "municipality_code", "hour_start")


def _count_open_calls(calls: DataFrame, *keys: str) -> DataFrame:
    return calls.groupBy(*keys).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("ended_at").isNull()).alias("open_calls"),
    )
