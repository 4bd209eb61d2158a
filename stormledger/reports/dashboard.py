"""The duty manager's dashboard, pre-aggregated for every combination of its three filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.causes import is_weather_caused
from stormledger.model import facts
from stormledger.model.access import Model
from stormledger.operators.frames import explode_to_rows
from stormledger.operators.statistics import summarize
from stormledger.reports.common import (
    STAGE_MINUTES,
    get_occurrences_before_partial_year,
    stage_medians,
    total_min,
)
from stormledger.storage.scratch import materialize

ALL_MONTHS = 0


def duty_dashboard(model: Model) -> DataFrame:
    """Compute counts, peak hour and median service times by place, month and cause group.

    Each occurrence in the complete years contributes to twelve grouping sets: (state, municipality,
    network set) x (month, all months) x (cause group, all causes). Medians are not additive, so
    they are computed per group rather than rolled up from a finer grain.
    """
    null_value = F.lit(None)
    filters = [
        [
            {"place_kind": F.lit("state"), "place_code": null_value},
            {"place_kind": F.lit("municipality"), "place_code": "municipality_code"},
            {"place_kind": F.lit("network_set"), "place_code": "set_code"},
        ],
        [{"month_no": "month"}, {"month_no": F.lit(ALL_MONTHS)}],
        [
            {"all_causes": F.lit(False), "cause_group": "cause"},
            {"all_causes": F.lit(True), "cause_group": null_value},
        ],
    ]
    # Materialize before exploding, since computing the medians scans these rows several times.
    df = materialize(_occurrences_with_impact(model))
    for options in filters:
        df = explode_to_rows(df, df.columns, options)
    return summarize(
        df.withColumn("total_min", total_min()),
        [column for options in filters for column in options[0]],
        occurrences=F.count("*"),
        weather_occurrences=F.count_if("is_weather_caused"),
        interruptions=F.sum("interruptions"),
        consumers=F.sum("consumers"),
        peak_hour=_peak_hour(),
        **stage_medians(),
    )


def _peak_hour() -> Column:
    """Return an aggregate expression for the most frequent ``hour``, the earliest on ties.

    Per-hour counts allow hash aggregation, whereas Spark's ``mode`` makes a task sort and spill all
    its rows.
    """
    hourly_counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in range(24)))
    return (F.array_position(hourly_counts, F.array_max(hourly_counts)) - 1).cast("int")


def _occurrences_with_impact(model: Model) -> DataFrame:
    impact = (
        facts.with_occurrence_no(model.interruptions("consumers"))
        .groupBy(*facts.OCCURRENCE_KEY_COLUMNS)
        .agg(F.count("*").alias("interruptions"), F.sum("consumers").alias("consumers"))
    )
    passthrough_columns = ["municipality_code", "set_code", *STAGE_MINUTES]
    occurrences = get_occurrences_before_partial_year(
        model,
        *facts.OCCURRENCE_KEY_COLUMNS,
        "cause_group",
        "cause_detail",
        *passthrough_columns,
    )
    return occurrences.join(impact, facts.OCCURRENCE_KEY_COLUMNS).select(
        *passthrough_columns,
        "interruptions",
        "consumers",
        F.month("started_at").alias("month"),
        F.hour("started_at").alias("hour"),
        F.upper("cause_group").alias("cause"),
        is_weather_caused().alias("is_weather_caused"),
    )
