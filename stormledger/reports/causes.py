"""Outage frequency and service time by cause. Causes are normalized to upper case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.numbers import rounded_ratio
from stormledger.model.access import Model, open_model
from stormledger.operators.frames import with_grand_total
from stormledger.operators.ranking import rank_all, top_n
from stormledger.operators.statistics import Percentile, median, summarize
from stormledger.reports.common import (
    MIN_GROUP_SIZE,
    STAGE_MINUTES,
    get_occurrences_before_partial_year,
    slowest_first,
    stage_means,
    total_min,
)

_GROUP = ["cause_group"]
_SPECIFIC_CAUSE = ["cause_group", "cause_detail"]


def cause_group_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of occurrences for each cause group."""
    return _compute_shares(
        get_occurrences_before_partial_year(open_model(spark, folder), *_GROUP), _GROUP
    )


def top_specific_causes(
    spark: SparkSession, folder: str, *, limit: int = 20
) -> DataFrame:
    """Return the most frequent specific causes and their share of occurrences that have one."""
    occurrences = get_occurrences_before_partial_year(
        open_model(spark, folder), *_SPECIFIC_CAUSE
    )
    shares = _compute_shares(
        occurrences.filter(F.col("cause_detail").isNotNull()), _SPECIFIC_CAUSE
    )
    return top_n(shares, [F.desc("occurrences"), *_SPECIFIC_CAUSE], limit)


def service_time_by_cause_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean and median service time per cause group, plus mean prep, travel and work time."""
    return summarize(
        _get_fully_timed_occurrences(open_model(spark, folder), _GROUP),
        _GROUP,
        occurrences=F.count("*"),
        mean_total_min=F.avg("total_min"),
        median_total_min=median("total_min"),
        **stage_means(),
    )


def service_time_by_specific_cause(
    spark: SparkSession, folder: str, *, min_occurrences: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Rank specific causes by frequency, with their service time means and percentiles."""
    occurrences = _get_fully_timed_occurrences(
        open_model(spark, folder), _SPECIFIC_CAUSE
    )
    with_cause_detail = occurrences.filter(F.col("cause_detail").isNotNull())
    time_aggs = {
        **stage_means(),
        "mean_total_min": F.avg("total_min"),
        "p50_min": Percentile("total_min", 0.5),
        "p75_min": Percentile("total_min", 0.75),
        "p90_min": Percentile("total_min", 0.9),
    }
    cause_stats = summarize(
        with_cause_detail, _SPECIFIC_CAUSE, occurrences=F.count("*"), **time_aggs
    )
    order_by = [F.desc("occurrences"), slowest_first("p50_min"), *_SPECIFIC_CAUSE]
    return rank_all(
        cause_stats.filter(F.col("occurrences") >= min_occurrences), [], order_by
    ).select(
        *_SPECIFIC_CAUSE,
        "occurrences",
        F.col("rank_no").alias("frequency_rank"),
        *time_aggs,
    )


def _uppercase_levels(df: DataFrame, levels: list[str]) -> DataFrame:
    return df.withColumns({level: F.upper(level) for level in levels})


def _compute_shares(occurrences: DataFrame, levels: list[str]) -> DataFrame:
    partial_counts = _uppercase_levels(occurrences.groupBy(*levels).count(), levels)
    counts = partial_counts.groupBy(*levels).agg(F.sum("count").alias("occurrences"))
    share = rounded_ratio("occurrences", "total", 2, per=100).alias("share_pct")
    return with_grand_total(counts, "occurrences", "total").select(
        *levels, "occurrences", share
    )


def _get_fully_timed_occurrences(model: Model, levels: list[str]) -> DataFrame:
    return (
        _uppercase_levels(
            get_occurrences_before_partial_year(model, *levels, *STAGE_MINUTES), levels
        )
        .select(*levels, *STAGE_MINUTES, total_min().alias("total_min"))
        .filter(F.col("total_min").isNotNull())
    )
