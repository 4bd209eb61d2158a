"""Outage reports by municipality and network set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.columns import sum_columns
from stormledger.functions.numbers import rounded_ratio
from stormledger.model.access import open_model
from stormledger.model.dimensions import has_municipality, has_network_set
from stormledger.model.facts import OCCURRENCE_KEY_COLUMNS, with_occurrence_no
from stormledger.operators.ranking import top_n
from stormledger.operators.statistics import median, summarize
from stormledger.reports.common import (
    MIN_GROUP_SIZE,
    STAGE_MINUTES,
    get_occurrences_with_municipality,
    get_occurrences_before_partial_year,
    total_min,
    with_municipality_name,
    with_network_set,
)


def dashboard_occurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all occurrences, including surrogates, by municipality name and network set name."""
    model = open_model(spark, folder)
    group_keys = ["municipality_code", "set_code"]
    by_code = model.occurrences(*group_keys).groupBy(*group_keys).count()
    return (
        with_network_set(with_municipality_name(by_code, model), model, "set_name")
        .groupBy("municipality_name", "set_name")
        .agg(F.sum("count").alias("occurrences"))
    )


def top_municipalities(
    spark: SparkSession, folder: str, *, limit: int = 20
) -> DataFrame:
    """Return the municipalities with the most occurrences, grouped by name."""
    model = open_model(spark, folder)
    by_code = (
        get_occurrences_with_municipality(model).groupBy("municipality_code").count()
    )
    return _rank_by_occurrences(
        with_municipality_name(by_code, model), "municipality_name", limit
    )


def top_network_set_names(
    spark: SparkSession, folder: str, *, limit: int = 20
) -> DataFrame:
    """Return the network sets with the most occurrences.

    Groups by name so that a set whose code changed is not split across rows.
    """
    model = open_model(spark, folder)
    occurrences = get_occurrences_before_partial_year(model, "set_code").filter(
        has_network_set()
    )
    by_code = occurrences.groupBy("set_code").count()
    return _rank_by_occurrences(
        with_network_set(by_code, model, "set_name"), "set_name", limit
    )


def top_municipalities_by_consumers(
    spark: SparkSession, folder: str, *, limit: int = 20
) -> DataFrame:
    """Return the municipalities with the most affected consumers, grouped by name.

    Municipalities whose consumer counts are all null sort first to highlight the missing data.
    """
    model = open_model(spark, folder)
    interruptions = with_occurrence_no(model.interruptions("consumers"))
    impact = interruptions.groupBy(*OCCURRENCE_KEY_COLUMNS).agg(
        *sum_columns("consumers")
    )
    by_code = (
        get_occurrences_with_municipality(model, *OCCURRENCE_KEY_COLUMNS)
        .join(impact, OCCURRENCE_KEY_COLUMNS)
        .groupBy("municipality_code")
        .agg(F.count("*").alias("occurrences"), *sum_columns("consumers"))
    )
    by_name = (
        with_municipality_name(by_code, model)
        .groupBy("municipality_name")
        .agg(*sum_columns("occurrences", "consumers"))
    )
    order_by = [F.desc_nulls_first("consumers"), F.asc_nulls_last("municipality_name")]
    return top_n(by_name, order_by, limit)


def network_set_failure_rate(
    spark: SparkSession, folder: str, *, min_occurrences: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return occurrences per 1,000 consumers and median service time for each network set.

    Normalizing by consumer count makes sets of different sizes comparable.
    """
    model = open_model(spark, folder)
    occurrences = model.called_occurrences(
        "municipality_code", "set_code", *STAGE_MINUTES
    )
    by_set = summarize(
        occurrences.filter(has_municipality()).select(
            "set_code", total_min().alias("total_min")
        ),
        ["set_code"],
        occurrences=F.count("*"),
        median_total_min=median("total_min"),
    ).filter(F.col("occurrences") >= min_occurrences)
    return with_network_set(by_set, model, "set_name", "total_consumers").select(
        "set_code",
        "set_name",
        "total_consumers",
        "occurrences",
        rounded_ratio("occurrences", "total_consumers", 1, per=1000).alias(
            "per_1000_consumers"
        ),
        "median_total_min",
    )


def _rank_by_occurrences(counts: DataFrame, name_column: str, limit: int) -> DataFrame:
    by_name = counts.groupBy(name_column).agg(F.sum("count").alias("occurrences"))
    return top_n(by_name, [F.desc("occurrences"), F.asc_nulls_last(name_column)], limit)
