"""Data profiling: column completeness, summary statistics and value distributions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.columns import alias_columns, quoted_col
from stormledger.functions.numbers import percent
from stormledger.operators.frames import explode_to_rows
from stormledger.operators.statistics import Percentile, summarize


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null percentage, in a single pass."""
    non_null_counts = F.array(*(F.count(quoted_col(name)) for name in df.columns))
    counts = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    position = F.col("place")
    return counts.select(
        "row_count", F.posexplode("filled").alias("place", "filled")
    ).select(
        (position + 1).alias("ordinal_no"),
        names[position].alias("column_name"),
        types[position].alias("column_type"),
        "row_count",
        "filled",
        percent(F.col("row_count") - F.col("filled"), "row_count").alias("missing_pct"),
    )


def describe(
    df: DataFrame, measures: Mapping[str, Column], label: str, unit: str
) -> DataFrame:
    """Return one row per measure with its non-null count, mean, stddev, min, quartiles and max.

    ``label`` names the first column, and ``unit`` is the suffix for the statistic columns.
    """
    statistics, projections = {}, []
    for measure in measures:
        measure_stats = {
            "measured": F.count(measure),
            f"mean_{unit}": F.avg(measure),
            f"stddev_{unit}": F.stddev_samp(measure),
            f"least_{unit}": F.min(measure),
            f"q1_{unit}": Percentile(measure, 0.25),
            f"median_{unit}": Percentile(measure, 0.5),
            f"q3_{unit}": Percentile(measure, 0.75),
            f"greatest_{unit}": F.max(measure),
        }
        statistics |= {
            f"{measure}_{name}": stat for name, stat in measure_stats.items()
        }
        projections.append(
            {label: F.lit(measure)}
            | {name: f"{measure}_{name}" for name in measure_stats}
        )
    return explode_to_rows(
        summarize(df.select(*alias_columns(measures)), [], **statistics),
        [],
        projections,
    )


def value_counts(counts: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Sum ``count`` by several labels in one pass, returning ``panel``, ``label`` and ``events``.

    ``labels`` maps each panel name to its label expression. Null labels form their own group.
    """
    panels = [
        {"panel": F.lit(panel), "label": label} for panel, label in labels.items()
    ]
    return (
        explode_to_rows(counts, ["count"], panels)
        .groupBy("panel", "label")
        .agg(F.sum("count").alias("events"))
    )
