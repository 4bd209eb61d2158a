"""Reports on the relative severity of interruptions and the location of severe ones.

These reports count staged rows, so duplicate interruptions are counted separately. If ``years`` is
given, both the severity thresholds and the counts are computed from those yearly files only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.columns import (
    alias_columns,
    all_of,
    first_true_position,
    label_at,
    sum_columns,
)
from stormledger.functions.numbers import percent
from stormledger.functions.text import fill_empty, strip_to_null
from stormledger.model import facts
from stormledger.model.access import Model, open_model
from stormledger.operators.frames import create_literal_df, explode_to_rows
from stormledger.operators.joins import join_dimension
from stormledger.operators.ranking import rank_all, top_n
from stormledger.operators.sizing import materialize_if_large
from stormledger.operators.statistics import median, compute_percentiles, summarize
from stormledger.reports.common import UNKNOWN_MUNICIPALITY, with_municipality_name
from stormledger.study import Years, filter_years

# Severity labels used by the dashboards, most severe first.
SEVERITIES = ("Crítica", "Alta", "Moderada", "Baixa", "Sem impacto", "Sem dado")
CRITICAL, HIGH = SEVERITIES[:2]
# Upper bounds of the low, moderate and high classes, as percentiles of affected consumers.
SEVERITY_PERCENTILES = (50, 75, 95)

ASSET_LEVELS = {
    "substation": ["substation"],
    "feeder": ["feeder"],
    "pair": ["substation", "feeder"],
}


def classify_interruption_severity(
    spark: SparkSession, folder: str, *, years: Years = None
) -> DataFrame:
    """Return each staged interruption with its severity and the municipality of its first call."""
    model = open_model(spark, folder)
    locations = join_dimension(
        _get_first_call_municipalities(model, years),
        model.municipalities,
        ["municipality_code"],
        "left",
        spread_by="occurrence_no",
        probe=model.staged_calls,
    )
    return facts.join_by_occurrence(
        _get_classified_interruptions(model, years), locations
    ).select("file_year", "order_no", "consumers", "severity", *_municipality_columns())


def severity_summary(
    spark: SparkSession, folder: str, *, years: Years = None
) -> DataFrame:
    """Summarize interruptions and affected consumers per severity class, including empty ones."""
    staged = filter_years(open_model(spark, folder).staged_interruptions, years)
    histogram = materialize_if_large(staged.groupBy("consumers").count())
    by_class = summarize(
        classify_severity(histogram, weight="count"),
        ["severity"],
        weight="count",
        events=F.sum("count"),
        consumers=F.sum(F.col("consumers") * F.col("count")),
        median_consumers=median("consumers"),
    )
    share = percent("events", F.sum("events").over(Window.partitionBy()))
    return (
        create_literal_df(
            spark, "class_no int, severity string", enumerate(SEVERITIES, 1)
        )
        .join(by_class, "severity", "left")
        .fillna(0, ["events", "consumers"])
        .select("class_no", *by_class.columns, share.alias("events_pct"))
    )


def severe_impact_by_municipality(
    spark: SparkSession, folder: str, *, years: Years = None
) -> DataFrame:
    """Rank all municipalities by consumers affected in high and critical interruptions."""
    model = open_model(spark, folder)
    impact_aggs = _impact_aggregates(times=F.lit(1))
    by_municipality = (
        facts.with_occurrence_no(_get_classified_interruptions(model, years))
        .groupBy(*facts.OCCURRENCE_KEY_COLUMNS)
        .agg(*alias_columns(impact_aggs))
        .join(
            _get_first_call_municipalities(model, years),
            facts.OCCURRENCE_KEY_COLUMNS,
            "left",
        )
        .groupBy("municipality_code")
        .agg(*sum_columns(*impact_aggs))
    )
    ranked = rank_all(
        by_municipality,
        [],
        [*_most_severe_first(), F.asc_nulls_last("municipality_code")],
    )
    share = percent("severe_events", "events").alias("severe_pct")
    return with_municipality_name(ranked, model).select(
        *_municipality_columns(), *impact_aggs, share, "rank_no"
    )


def largest_critical_interruptions(
    spark: SparkSession, folder: str, *, limit: int = 20, years: Years = None
) -> DataFrame:
    """Return the top critical interruptions by affected consumers, with their municipality."""
    model = open_model(spark, folder)
    critical = _get_classified_interruptions(model, years).filter(
        F.col("severity") == CRITICAL
    )
    order = [F.desc("consumers"), "file_year", F.asc_nulls_last("order_no")]
    largest = top_n(critical.select("file_year", "order_no", "consumers"), order, limit)
    enriched = facts.join_small_by_occurrence(
        largest, _get_first_call_municipalities(model, years)
    )
    return with_municipality_name(enriched, model).select(
        *largest.columns, *_municipality_columns()
    )


def infrastructure_ranking(
    spark: SparkSession, folder: str, *, years: Years = None
) -> DataFrame:
    """Rank substations, feeders and their pairs by severe impact, for maintenance planning."""
    return rank_assets(
        _get_classified_interruptions(open_model(spark, folder), years), ASSET_LEVELS
    )


def classify_severity(interruptions: DataFrame, weight: str | None = None) -> DataFrame:
    """Add a ``severity`` column based on percentiles of the positive consumer counts.

    Negative consumer counts are source data errors and are set to null. For pre-aggregated input,
    ``weight`` names the column holding the number of interruptions per row.
    """
    consumers = F.col("consumers")
    fractions = [percentile / 100 for percentile in SEVERITY_PERCENTILES]
    thresholds = compute_percentiles(
        interruptions.filter(consumers > 0), "consumers", fractions, weight
    )
    # On integer input these percentiles have at most two decimals; round off floating-point noise.
    within_thresholds = [
        consumers <= round(threshold or 0, 2) for threshold in thresholds
    ]
    severity_level = first_true_position(
        [consumers.isNull(), consumers == 0, *within_thresholds]
    )
    cleaned = interruptions.withColumn("consumers", F.when(consumers >= 0, consumers))
    return cleaned.withColumn(
        "severity", label_at(severity_level, reversed(SEVERITIES))
    )


def rank_assets(
    classified: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank assets by severe impact. ``levels`` maps each asset level to its grouping columns."""
    asset_columns = list(
        dict.fromkeys(column for columns in levels.values() for column in columns)
    )
    counts = (
        classified.groupBy(*asset_columns, "consumers", "severity")
        .count()
        .withColumns({asset: strip_to_null(asset) for asset in asset_columns})
    )
    grouping_sets = [
        {
            "asset_level": F.lit(level),
            **{
                asset: asset if asset in columns else F.lit(None)
                for asset in asset_columns
            },
            "is_known": all_of(map(F.isnotnull, columns)),
        }
        for level, columns in levels.items()
    ]
    exploded = explode_to_rows(
        counts, ["consumers", "severity", "count"], grouping_sets
    )
    impact_aggs = _impact_aggregates(times=F.col("count"))
    summary = summarize(
        exploded.filter(F.col("is_known")),
        ["asset_level", *asset_columns],
        weight="count",
        **impact_aggs,
        severe_pct=percent(impact_aggs["severe_events"], impact_aggs["events"]),
        median_consumers=median("consumers"),
    )
    return rank_all(summary, ["asset_level"], [*_most_severe_first(), *asset_columns])


def _get_classified_interruptions(model: Model, years: Years) -> DataFrame:
    return classify_severity(filter_years(model.staged_interruptions, years))


def _impact_aggregates(times: Column) -> dict[str, Column]:
    """Build impact aggregates that count each classified row as ``times`` interruptions."""
    is_severe = F.col("severity").isin(CRITICAL, HIGH)
    consumers = F.col("consumers") * times
    return {
        "events": F.sum(times),
        "consumers": F.zeroifnull(F.sum(consumers)),
        "severe_events": F.sum(F.when(is_severe, times).otherwise(0)),
        "severe_consumers": F.sum(F.when(is_severe, consumers).otherwise(0)),
    }


def _most_severe_first() -> list[Column]:
    return [F.desc("severe_consumers"), F.desc("severe_events")]


def _get_first_call_municipalities(model: Model, years: Years) -> DataFrame:
    """Return the municipality code of each occurrence's first call, including unknown codes."""
    calls = filter_years(model.staged_calls, years).filter(F.col("occurrence_no") != "")
    return facts.first_calls(calls, ["municipality_code"]).drop("calls")


def _municipality_columns() -> list[Column]:
    name = fill_empty("municipality_name", UNKNOWN_MUNICIPALITY)
    return [F.col("municipality_code"), name.alias("municipality_name")]
