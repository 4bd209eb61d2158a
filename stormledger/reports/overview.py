"""Exploratory summary of staged data for complete years: missing values, top labels, nine panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.causes import (
    INTERRUPTION_SEPARATOR,
    parse_reported_levels,
    reported_specific_cause,
)
from stormledger.functions.columns import ColumnOrName
from stormledger.functions.text import empty_to_null, fill_empty
from stormledger.model.access import Model, open_model
from stormledger.operators.frames import union_all, union_tagged
from stormledger.operators.profiling import column_profile, value_counts
from stormledger.operators.ranking import top_n_per_group
from stormledger.operators.statistics import median, summarize
from stormledger.reports.calls import (
    get_complete_year_calls,
    count_by_duration,
    count_by_month,
    rank_causes_by_duration,
)
from stormledger.reports.common import (
    NOT_STATED,
    STAGE_MINUTES,
    STAGES,
    UNKNOWN_MUNICIPALITY,
    with_municipality_name,
)
from stormledger.session import run_concurrently

LABELS_PER_PANEL = 8
MUNICIPALITIES_PER_PANEL = 10


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null-or-blank rate of the fields used in the analyses, per dataset."""
    return _profile_missing_values(open_model(spark, folder))


def overview_top_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top interruption origins and causes, and top call channels and municipalities."""
    return _get_top_labels(open_model(spark, folder))


def overview_panels(model: Model) -> DataFrame:
    """Return the metrics for all nine panels as rows of ``panel``, ``label`` and ``figure``."""
    calls = get_complete_year_calls(model)
    missing, top_labels, slowest_causes, stage_medians = run_concurrently(
        calls.sparkSession,
        lambda: _profile_missing_values(model),
        lambda: _get_top_labels(model),
        lambda: rank_causes_by_duration(calls),
        lambda: _compute_stage_medians(calls),
    )
    field = F.concat_ws(".", "dataset", "field_name")
    return union_all(
        [
            _build_panel(missing, F.lit("missing"), field, "missing_pct"),
            _build_panel(top_labels, F.col("panel"), "label", "events"),
            _build_panel(
                count_by_duration(calls), F.lit("duration_bands"), "band", "calls"
            ),
            _build_panel(
                slowest_causes,
                F.lit("duration_by_cause"),
                "specific_cause",
                "median_min",
            ),
            _build_panel(
                count_by_month(calls), F.lit("monthly_calls"), "month_label", "calls"
            ),
            _build_panel(stage_medians, F.lit("stage_medians"), "stage", "median_min"),
        ]
    )


def _build_panel(
    df: DataFrame, panel: Column, label: ColumnOrName, metric: str
) -> DataFrame:
    return df.select(panel, label, F.col(metric).cast("double")).toDF(
        "panel", "label", "figure"
    )


def _get_complete_year_interruptions(model: Model) -> DataFrame:
    return model.staged_interruptions.filter(model.study.is_complete_year("file_year"))


def _profile_missing_values(model: Model) -> DataFrame:
    def blanks_to_null(*columns: str) -> list[Column]:
        return [empty_to_null(F.trim(column)).alias(column) for column in columns]

    calls = get_complete_year_calls(model).select(
        "started_at",
        "ended_at",
        *blanks_to_null("channel", "municipality_code"),
        *STAGE_MINUTES,
        (F.col("ended_at") - F.col("started_at")).alias("duration"),
    )
    interruptions = _get_complete_year_interruptions(model).select(
        "started_at",
        "ended_at",
        "consumers",
        *blanks_to_null("cause_text", "substation", "feeder"),
    )
    profiles = {
        "calls": column_profile(calls),
        "interruptions": column_profile(interruptions),
    }
    return (
        union_tagged("dataset", profiles)
        .filter(F.col("row_count") > 0)
        .select(
            "dataset",
            F.col("column_name").alias("field_name"),
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("missing"),
            "missing_pct",
        )
    )


def _get_top_labels(model: Model) -> DataFrame:
    cause_counts = _get_complete_year_interruptions(model).groupBy("cause_text").count()
    causes = {
        "origins": parse_reported_levels("cause_text", INTERRUPTION_SEPARATOR)[
            "origin"
        ],
        "specific_causes": reported_specific_cause(
            "cause_text", INTERRUPTION_SEPARATOR
        ),
    }
    cause_labels = {
        panel: fill_empty(label, NOT_STATED) for panel, label in causes.items()
    }

    call_counts = (
        get_complete_year_calls(model).groupBy("municipality_code", "channel").count()
    )
    call_labels = {
        "channels": fill_empty(F.trim("channel"), NOT_STATED),
        "municipalities": fill_empty(F.trim("municipality_name"), UNKNOWN_MUNICIPALITY),
    }

    counts = value_counts(cause_counts, cause_labels).unionByName(
        value_counts(with_municipality_name(call_counts, model), call_labels)
    )
    max_labels = max(LABELS_PER_PANEL, MUNICIPALITIES_PER_PANEL)
    is_municipality = F.col("panel") == "municipalities"
    panel_limit = F.when(is_municipality, MUNICIPALITIES_PER_PANEL).otherwise(
        LABELS_PER_PANEL
    )
    return (
        top_n_per_group(counts, ["panel"], [F.desc("events"), "label"], max_labels)
        .filter(F.col("rank_no") <= panel_limit)
        .select("panel", "rank_no", "label", "events")
    )


def _compute_stage_medians(calls: DataFrame) -> DataFrame:
    medians = {stage: median(f"{stage}_min") for stage in STAGES}
    wide_medians = summarize(calls.select(*STAGE_MINUTES), [], **medians)
    return wide_medians.unpivot([], list(STAGES), "stage", "median_min")
