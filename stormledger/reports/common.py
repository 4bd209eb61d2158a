"""Base queries, aggregates and labels shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.causes import is_weather_caused
from stormledger.model.access import Model
from stormledger.model.dimensions import has_municipality
from stormledger.operators.statistics import Percentile, median

# Dashboard labels for missing values.
NOT_STATED = "Não informado"
UNKNOWN_MUNICIPALITY = "Município não identificado"

# Medians and rates of smaller groups are too noisy to compare.
MIN_GROUP_SIZE = 30

STAGES = ("prep", "travel", "work")
STAGE_MINUTES = ("prep_min", "travel_min", "work_min")

MUNICIPALITY_DAY = ["municipality_code", "local_date"]


def total_min() -> Column:
    """Return the total service time in minutes, or null if any stage duration is null."""
    return F.col("prep_min") + F.col("travel_min") + F.col("work_min")


def stage_means() -> dict[str, Column]:
    """Return a mean aggregate for each stage duration, keyed by output column."""
    return {f"mean_{column}": F.avg(column) for column in STAGE_MINUTES}


def stage_medians() -> dict[str, Percentile]:
    """Return a median for each stage duration and ``total_min``, keyed by output column."""
    return {
        f"median_{column}": median(column) for column in (*STAGE_MINUTES, "total_min")
    }


def slowest_first(duration_column: str) -> Column:
    """Return a descending, nulls-first sort key, rounded so floating-point noise cannot break ties."""
    return F.round(duration_column, 4).desc_nulls_first()


def get_occurrences_before_partial_year(model: Model, *columns: str) -> DataFrame:
    """Return ``started_at`` and ``columns`` for occurrences that began before the partial year."""
    occurrences = model.called_occurrences("started_at", *columns)
    return occurrences.filter(model.study.is_before_partial_year("started_at"))


def get_occurrences_with_municipality(model: Model, *columns: str) -> DataFrame:
    """Return occurrences before the partial year with a known municipality, including its code."""
    return get_occurrences_before_partial_year(
        model, "municipality_code", *columns
    ).filter(has_municipality())


def count_daily_occurrences(model: Model) -> DataFrame:
    """Count total and weather-caused occurrences per municipality and day, omitting empty days."""
    return (
        model.called_occurrences("municipality_code", "started_at", "cause_detail")
        .filter(F.col("started_at").isNotNull())
        .groupBy("municipality_code", F.to_date("started_at").alias("local_date"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_weather_caused()).alias("weather_occurrences"),
        )
    )


def with_municipality_name(aggregated_df: DataFrame, model: Model) -> DataFrame:
    """Join municipality names onto already aggregated rows, where the join key is not skewed."""
    return _join_dimension_attributes(
        aggregated_df, model.municipalities, "municipality_code", "municipality_name"
    )


def with_network_set(
    aggregated_df: DataFrame, model: Model, *attributes: str
) -> DataFrame:
    """Join ``attributes`` of the network set dimension onto already aggregated rows."""
    return _join_dimension_attributes(
        aggregated_df, model.network_sets, "set_code", *attributes
    )


def _join_dimension_attributes(
    df: DataFrame, dimension: DataFrame, join_key: str, *attributes: str
) -> DataFrame:
    measures = [column for column in df.columns if column != join_key]
    return df.join(dimension.select(join_key, *attributes), join_key, "left").select(
        join_key, *attributes, *measures
    )
