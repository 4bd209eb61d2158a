"""Reports on crew preparation, travel and work times per occurrence.

Pass ``years`` to restrict a report to those file years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.numbers import percent
from stormledger.functions.times import month_index
from stormledger.model.access import Model, open_model
from stormledger.model.dimensions import has_municipality
from stormledger.operators.frames import explode_to_rows
from stormledger.operators.joins import join_dimension
from stormledger.operators.ranking import with_top_n_rank
from stormledger.operators.sequences import consecutive_run_id
from stormledger.operators.statistics import median, summarize
from stormledger.reports.common import (
    MIN_GROUP_SIZE,
    STAGE_MINUTES,
    STAGES,
    get_occurrences_before_partial_year,
    slowest_first,
    stage_medians,
    total_min,
    with_municipality_name,
    with_network_set,
)
from stormledger.reports.weather import band_no, with_day_weather
from stormledger.study import Years, filter_years

_MINUTES = (*STAGE_MINUTES, "total_min")
_SLOW_TOLERANCE_MIN = 1e-6


def occurrence_service_times(
    spark: SparkSession, folder: str, *, years: Years = None
) -> DataFrame:
    """Return each timed occurrence's municipality, stage times and total, for review or export."""
    model = open_model(spark, folder)
    return join_dimension(
        _get_timed_occurrences(model, years, "occurrence_key", "municipality_code"),
        model.municipalities,
        ["municipality_code"],
        "left",
        spread_by="occurrence_key",
    ).select("occurrence_key", "municipality_name", *_MINUTES)


def service_time_summary(
    spark: SparkSession, folder: str, *, years: Years = None
) -> DataFrame:
    """Return the statewide mean, median and share of total time, per stage and overall."""
    occurrences = _get_timed_occurrences(open_model(spark, folder), years)
    statistics, rows = {"timed": F.count("*")}, []
    for stage, column in zip((*STAGES, "total"), _MINUTES):
        statistics[f"mean_{stage}"] = F.avg(column)
        statistics[f"median_{stage}"] = median(column)
        statistics[f"share_{stage}"] = percent(F.sum(column), F.sum("total_min"))
        rows.append(
            {
                "stage": F.lit(stage),
                "occurrences": "timed",
                "mean_min": f"mean_{stage}",
                "median_min": f"median_{stage}",
                "share_pct": f"share_{stage}",
            }
        )
    return explode_to_rows(
        summarize(occurrences.select(*_MINUTES), [], **statistics), [], rows
    )


def service_time_by_year(
    spark: SparkSession, folder: str, *, years: Years = None
) -> DataFrame:
    """Return median service times per file year to show drift over time."""
    return _compute_medians_by(
        _get_timed_occurrences(open_model(spark, folder), years), "file_year"
    )


def service_time_by_municipality(
    spark: SparkSession,
    folder: str,
    *,
    limit: int = 20,
    min_occurrences: int = MIN_GROUP_SIZE,
    years: Years = None,
) -> DataFrame:
    """Return counts and median service times per municipality; ``slow_rank`` ranks the slowest."""
    model = open_model(spark, folder)
    occurrences = _get_occurrences(model, years, "municipality_code").filter(
        has_municipality()
    )
    ranked = _rank_slowest_groups(
        occurrences, "municipality_code", limit, min_occurrences
    )
    return with_municipality_name(ranked, model)


def service_time_by_network_set(
    spark: SparkSession,
    folder: str,
    *,
    limit: int = 20,
    min_occurrences: int = MIN_GROUP_SIZE,
    years: Years = None,
) -> DataFrame:
    """Return median service times per network set code; ``slow_rank`` ranks the slowest."""
    model = open_model(spark, folder)
    occurrences = _get_timed_occurrences(model, years, "set_code")
    ranked = _rank_slowest_groups(occurrences, "set_code", limit, min_occurrences)
    eligible_sets = ranked.filter(F.col("occurrences") >= min_occurrences)
    return with_network_set(eligible_sets, model, "set_name")


def service_time_by_network_set_name(
    spark: SparkSession,
    folder: str,
    *,
    min_occurrences: int = MIN_GROUP_SIZE,
    years: Years = None,
) -> DataFrame:
    """Return median service times per network set name, so code changes do not split a set.

    Uses the same timed occurrences as ``service_time_by_network_set``.
    """
    model = open_model(spark, folder)
    occurrences = _get_timed_occurrences(model, years, "occurrence_key", "set_code")
    joined = join_dimension(
        occurrences,
        model.network_sets,
        ["set_code"],
        "left",
        spread_by="occurrence_key",
    )
    return _compute_medians_by(joined, "set_name").filter(
        F.col("occurrences") >= min_occurrences
    )


def service_time_by_rain_band(
    spark: SparkSession, folder: str, *, years: Years = None
) -> DataFrame:
    """Return median service times by daily rainfall band to show which stages rain slows down."""
    model = open_model(spark, folder)
    occurrences = _get_timed_occurrences(
        model, years, "occurrence_key", "municipality_code", "started_at"
    )
    with_rain = with_day_weather(occurrences, model, measured="rain_mm")
    return _compute_medians_by(
        with_rain.withColumn("band_no", band_no("rain_mm")), "band_no"
    )


def persistently_slow_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each municipality's number of slow months and longest consecutive run of them.

    A month is slow when the municipality's median service time exceeds the statewide median.
    Unlike an overall median, this distinguishes a persistent problem from a few bad months.
    """
    return (
        _flag_slow_months(open_model(spark, folder))
        .withColumn(
            "run", consecutive_run_id(["municipality_code", "is_slow"], "month")
        )
        .groupBy("municipality_code", "is_slow", "run")
        .agg(F.count("*").alias("months"), F.count_if("is_slow").alias("slow"))
        .groupBy("municipality_code")
        .agg(
            F.sum("months").alias("active_months"),
            F.sum("slow").alias("slow_months"),
            percent(F.sum("slow"), F.sum("months")).alias("slow_pct"),
            F.max("slow").alias("longest_slow_run"),
        )
    )


def _flag_slow_months(model: Model) -> DataFrame:
    """Return an ``is_slow`` flag for each municipality and ``month`` with timed occurrences."""
    # Emit each occurrence twice: for its municipality, and with a null code for the state rollup.
    service_times = (
        get_occurrences_before_partial_year(model, "municipality_code", *STAGE_MINUTES)
        .filter(total_min().isNotNull())
        .select(
            F.explode(F.array("municipality_code", F.lit(None))).alias(
                "municipality_code"
            ),
            month_index("started_at").alias("month"),
            total_min().alias("total_min"),
        )
    )
    group_median = F.col("median_min")
    is_state = F.col("municipality_code").isNull()
    state_median = F.max(F.when(is_state, group_median)).over(
        Window.partitionBy("month")
    )
    return (
        summarize(
            service_times,
            ["municipality_code", "month"],
            median_min=median("total_min"),
        )
        .withColumn("is_slow", group_median - state_median > _SLOW_TOLERANCE_MIN)
        .filter(has_municipality())
    )


def _get_occurrences(model: Model, years: Years, *columns: str) -> DataFrame:
    occurrences = model.called_occurrences("file_year", *STAGE_MINUTES, *columns)
    return filter_years(occurrences, years).withColumn("total_min", total_min())


def _get_timed_occurrences(model: Model, years: Years, *columns: str) -> DataFrame:
    return _get_occurrences(model, years, *columns).filter(
        F.col("prep_min").isNotNull()
    )


def _compute_medians_by(occurrences: DataFrame, key: str) -> DataFrame:
    return summarize(
        occurrences.select(key, *_MINUTES),
        [key],
        occurrences=F.count("*"),
        **stage_medians(),
        mean_total_min=F.avg("total_min"),
    )


def _rank_slowest_groups(
    occurrences: DataFrame, key: str, limit: int, min_size: int
) -> DataFrame:
    order_by = [slowest_first("median_total_min"), key]
    is_eligible = F.col("occurrences") >= min_size
    return with_top_n_rank(
        _compute_medians_by(occurrences, key),
        key,
        order_by,
        limit,
        "slow_rank",
        is_eligible,
    )
