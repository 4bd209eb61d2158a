"""Outage seasonality reports: hourly and monthly patterns and their drivers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.causes import parse_cause_levels
from stormledger.functions.columns import sum_columns
from stormledger.functions.numbers import rounded_ratio
from stormledger.model import facts
from stormledger.model.access import Model, open_model
from stormledger.operators.frames import explode_to_rows
from stormledger.operators.ranking import top_n

MARCH = 3
OCTOBER = 10


def interruptions_by_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count interruptions and affected consumers by month, for complete years and for all years.

    Months are comparable only across complete years, since a partial year inflates those it covers.
    """
    model = open_model(spark, folder)
    monthly = _count_by_month(
        model.interruptions("started_at", "consumers"), *sum_columns("consumers")
    )
    is_complete = model.study.is_complete_year("start_year")
    populations = [
        {"population": F.lit("complete_years"), "belongs": is_complete},
        {"population": F.lit("all_years"), "belongs": F.lit(True)},
    ]
    return (
        explode_to_rows(monthly, ["*"], populations)
        .filter(F.col("belongs"))
        .groupBy("population", "month_no")
        .agg(*sum_columns("interruptions", "consumers"))
    )


def interruptions_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count interruptions by local hour of day, for shift planning.

    Interruptions without a start time are grouped under a null hour.
    """
    return (
        open_model(spark, folder)
        .interruptions("started_at")
        .groupBy(F.hour("started_at").alias("hour_no"))
        .agg(F.count("*").alias("interruptions"))
    )


def interruptions_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count interruptions by year and month to show whether seasonal patterns recur."""
    return _count_by_month(open_model(spark, folder).interruptions("started_at"))


def largest_october_interruptions(
    spark: SparkSession, folder: str, *, limit: int = 20
) -> DataFrame:
    """Return the October interruptions that affected the most consumers.

    Shows whether a few outliers make October the highest-impact month.
    """
    return largest_interruptions_in_month(open_model(spark, folder), OCTOBER, limit)


def cause_groups_october_vs_march(spark: SparkSession, folder: str) -> DataFrame:
    """Count interruptions by cause group in October (highest impact) and March (most events)."""
    months = {"october_interruptions": OCTOBER, "march_interruptions": MARCH}
    return cause_groups_by_month(open_model(spark, folder), months)


def consumers_per_cause_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean number of consumers affected per interruption, by occurrence cause group."""
    model = open_model(spark, folder)
    mean_consumers = rounded_ratio(F.sum("consumers"), F.count("consumers"), 1)
    return (
        _with_occurrence_cause(
            _get_complete_year_interruptions(model, "consumers"), model
        )
        .groupBy("cause_group")
        .agg(
            F.count("*").alias("interruptions"), mean_consumers.alias("mean_consumers")
        )
    )


def largest_interruptions_in_month(model: Model, month: int, limit: int) -> DataFrame:
    """Return the top interruptions by affected consumers in ``month``, across complete years."""
    in_month = _get_complete_year_interruptions(model, "consumers").filter(
        F.month("started_at") == month
    )
    order_by = [F.desc("consumers"), "file_year", "order_no"]
    largest = top_n(in_month.filter(F.col("consumers").isNotNull()), order_by, limit)
    return facts.join_small_by_occurrence(largest, _get_call_causes(model)).select(
        "rank_no",
        "file_year",
        "order_no",
        "consumers",
        F.year("started_at").alias("start_year"),
        _occurrence_cause().alias("cause_group"),
    )


def cause_groups_by_month(model: Model, months: Mapping[str, int]) -> DataFrame:
    """Count interruptions in complete years by cause group, with one named column per month."""
    month = F.month("started_at")
    interruptions = _get_complete_year_interruptions(model).filter(
        month.isin(*months.values())
    )
    counts = [
        F.count_if(month == month_no).alias(name) for name, month_no in months.items()
    ]
    return (
        _with_occurrence_cause(interruptions, model).groupBy("cause_group").agg(*counts)
    )


def _count_by_month(interruptions: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        interruptions.filter(F.col("started_at").isNotNull())
        .groupBy(
            F.year("started_at").alias("start_year"),
            F.month("started_at").alias("month_no"),
        )
        .agg(F.count("*").alias("interruptions"), *aggregates)
    )


def _get_complete_year_interruptions(model: Model, *columns: str) -> DataFrame:
    interruptions = model.interruptions("started_at", "cause_text", *columns)
    return interruptions.filter(model.study.is_complete_year(F.year("started_at")))


def _get_call_causes(model: Model) -> DataFrame:
    return model.called_occurrences(
        *facts.OCCURRENCE_KEY_COLUMNS, "cause_group", "is_surrogate"
    )


def _occurrence_cause() -> Column:
    """Return the matched called-in occurrence's cause group, falling back to the interruption's."""
    fallback_group = parse_cause_levels("cause_text")["cause_group"]
    return F.when(~F.col("is_surrogate"), F.col("cause_group")).otherwise(
        fallback_group
    )


def _with_occurrence_cause(interruptions: DataFrame, model: Model) -> DataFrame:
    joined = facts.join_by_occurrence(
        interruptions, _get_call_causes(model), probe=model.staged_interruptions
    )
    return joined.withColumn("cause_group", _occurrence_cause())
