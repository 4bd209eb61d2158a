"""Reports on the relationship between outages and weather.

Reports that do not need individual occurrences pre-aggregate them by municipality and day before
joining to the weather, which avoids skew from hot keys such as a stormy day in the capital.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.causes import is_weather_caused
from stormledger.functions.columns import sum_columns
from stormledger.functions.numbers import exact_mean, percent, rounded_ratio
from stormledger.functions.times import month_start
from stormledger.model.access import Model, open_model
from stormledger.model.weather import municipality_days
from stormledger.operators.frames import union_tagged
from stormledger.operators.ranking import with_top_n_rank, top_n
from stormledger.operators.sizing import materialize_if_large, materialize_unless_scan
from stormledger.reports.common import (
    MUNICIPALITY_DAY,
    count_daily_occurrences,
    get_occurrences_with_municipality,
    with_municipality_name,
)
from stormledger.reports.weather import band_no, get_local_weather, with_day_weather

_DAILY_WEATHER_COLUMNS = ("station_code", "distance_km", "rain_mm", "gust_max_ms")
_ZERO_TOLERANCE = 1e-9


def occurrence_day_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join each occurrence to that day's weather from the nearest in-range station that reported.

    Measurements may be null; ``occurrence_day_rain`` falls back to the next station for null rain.
    """
    return _get_occurrence_weather(open_model(spark, folder), measured=None)


def occurrence_day_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Join occurrences to that day's weather from the nearest in-range station with rain data."""
    return _get_occurrence_weather(open_model(spark, folder), measured="rain_mm")


def weather_hotspot_months(
    spark: SparkSession, folder: str, *, limit: int = 30
) -> DataFrame:
    """Return top municipality-months by weather-caused occurrences, with mean event-day weather."""
    model = open_model(spark, folder)
    months = (
        with_municipality_name(
            _get_event_day_weather(model, *model.links_and_days()), model
        )
        .groupBy("municipality_name", month_start("local_date").alias("month_start"))
        .agg(*sum_columns("occurrences"), *_mean_weather(F.col("occurrences")))
    )
    order = [
        F.desc("occurrences"),
        F.asc_nulls_last("municipality_name"),
        "month_start",
    ]
    return top_n(months, order, limit)


def weather_on_event_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean rain and gusts for weather-caused occurrences against all station-days."""
    model = open_model(spark, folder)
    links, daily_weather = model.links_and_days()
    all_days = materialize_if_large(
        daily_weather.filter(model.study.is_before_partial_year("local_date")).select(
            "station_code", "local_date", "rain_mm", "gust_max_ms"
        )
    )

    def compute_means(days: DataFrame, weight: Column) -> DataFrame:
        return days.agg(
            F.zeroifnull(F.sum(weight)).alias("observations"), *_mean_weather(weight)
        )

    populations = {
        "event_days": compute_means(
            _get_event_day_weather(model, links, all_days), F.col("occurrences")
        ),
        "all_days": compute_means(all_days, F.lit(1)),
    }
    return union_tagged("population", populations)


def weather_match_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count weather-caused occurrences per year by the outcome of the daily weather join.

    An occurrence is unmatched if its municipality has no linked station, only out-of-range
    stations, or no in-range station that reported that day.
    """
    model = open_model(spark, folder)
    links, daily_weather = model.links_and_days()
    links = materialize_unless_scan(links)
    reach_km = model.study.reach_km
    min_distances = links.groupBy(
        "municipality_code", F.col("file_year").alias("year_no")
    ).agg(F.min("distance_km").alias("nearest_km"))
    days = municipality_days(links, daily_weather, reach_km)
    nearest_km = F.col("nearest_km")
    is_matched = F.col("rank_no").isNotNull()
    outcomes = {
        "no_link": nearest_km.isNull(),
        "too_far": nearest_km > reach_km,
        "no_report": (nearest_km <= reach_km) & ~is_matched,
        "matched": is_matched,
        "matched_without_rain": is_matched & F.col("rain_mm").isNull(),
    }
    counts = (
        F.sum(F.when(condition, F.col("occurrences")).otherwise(0)).alias(name)
        for name, condition in outcomes.items()
    )
    return (
        _count_by_day(_get_weather_caused_occurrences(model))
        .join(days, MUNICIPALITY_DAY, "left")
        .withColumn("year_no", F.year("local_date"))
        .join(min_distances, ["municipality_code", "year_no"], "left")
        .groupBy("year_no")
        .agg(*sum_columns("occurrences"), *counts)
        .withColumn("match_pct", percent("matched", "occurrences"))
    )


def weather_occurrences_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences caused by wind, lightning, flooding or vegetation, by month of year."""
    return (
        _get_weather_caused_occurrences(open_model(spark, folder))
        .groupBy(F.month("started_at").alias("month_no"))
        .agg(F.count("*").alias("occurrences"))
    )


def weather_share_by_municipality(
    spark: SparkSession, folder: str, *, limit: int = 20, min_occurrences: int = 1000
) -> DataFrame:
    """Compute the weather-caused share of occurrences per municipality, regardless of its size.

    ``share_rank`` ranks the top ``limit`` shares among those with at least ``min_occurrences``.
    """
    model = open_model(spark, folder)
    shares = (
        get_occurrences_with_municipality(model, "cause_detail")
        .groupBy("municipality_code")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_weather_caused()).alias("weather_occurrences"),
        )
        .filter(F.col("weather_occurrences") > 0)
        .withColumn(
            "weather_pct",
            rounded_ratio("weather_occurrences", "occurrences", 1, per=100),
        )
    )
    order = [F.desc("weather_pct"), "municipality_code"]
    is_eligible = F.col("occurrences") >= min_occurrences
    ranked = with_top_n_rank(
        shares, "municipality_code", order, limit, "share_rank", is_eligible
    )
    return with_municipality_name(ranked, model)


def outage_rate_by_rain_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occurrences per municipality-day by rain band, including zero-occurrence days."""
    return _rate_by_band(open_model(spark, folder), "rain_mm")


def outage_rate_by_gust_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute occurrences per municipality-day by max gust band, including zero-occurrence days."""
    return _rate_by_band(open_model(spark, folder), "gust_max_ms")


def rain_outage_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of daily occurrences on rainfall (mm) per municipality."""
    model = open_model(spark, folder)
    x = F.col("rain_mm").cast("double")
    y = F.col("occurrences").cast("double")
    slope = F.try_divide(F.covar_pop(x, y), _variance(x))
    return (
        join_weather_and_occurrences(model, "rain_mm")
        .filter(model.study.is_before_partial_year("local_date"))
        .groupBy("municipality_code")
        .agg(
            F.count("*").alias("observed_days"),
            _snap_to_zero(slope).alias("slope"),
            _snap_to_zero(F.avg(y) - slope * F.avg(x)).alias("intercept"),
            _snap_to_zero(_correlation(x, y)).alias("correlation"),
        )
    )


def join_weather_and_occurrences(model: Model, measured: str) -> DataFrame:
    """Left join municipality-days with a ``measured`` value to occurrence counts (0 if none)."""
    days = get_local_weather(model, measured).join(
        count_daily_occurrences(model), MUNICIPALITY_DAY, "left"
    )
    return days.fillna(0, ["occurrences", "weather_occurrences"])


def _get_occurrence_weather(model: Model, measured: str | None) -> DataFrame:
    occurrences = model.called_occurrences(
        "occurrence_key", "municipality_code", "started_at"
    )
    matched = with_day_weather(occurrences, model, measured)
    return matched.select("occurrence_key", *MUNICIPALITY_DAY, *_DAILY_WEATHER_COLUMNS)


def _rate_by_band(model: Model, measure: str) -> DataFrame:
    return (
        join_weather_and_occurrences(model, measure)
        .filter(model.study.is_before_partial_year("local_date"))
        .groupBy(band_no(measure).alias("band_no"))
        .agg(
            F.count("*").alias("municipality_days"),
            *sum_columns("occurrences", "weather_occurrences"),
            F.avg("occurrences").alias("occurrences_per_day"),
            F.avg("weather_occurrences").alias("weather_per_day"),
        )
    )


def _get_weather_caused_occurrences(model: Model) -> DataFrame:
    return get_occurrences_with_municipality(model, "cause_detail").filter(
        is_weather_caused()
    )


def _get_event_day_weather(
    model: Model, links: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Return the weather for municipality-days with weather-caused ``occurrences``."""
    days = municipality_days(links, daily_weather, model.study.reach_km)
    return _count_by_day(_get_weather_caused_occurrences(model)).join(
        days, MUNICIPALITY_DAY
    )


def _count_by_day(occurrences: DataFrame) -> DataFrame:
    by_day = occurrences.groupBy(
        "municipality_code", F.to_date("started_at").alias("local_date")
    )
    return by_day.agg(F.count("*").alias("occurrences"))


def _mean_weather(weight: Column) -> list[Column]:
    return [
        exact_mean("rain_mm", weight).alias("mean_rain_mm"),
        exact_mean("gust_max_ms", weight).alias("mean_gust_ms"),
    ]


def _variance(value: Column) -> Column:
    """Return the population variance, or null rather than near zero for a constant column."""
    return F.when(F.min(value) < F.max(value), F.var_pop(value))


def _correlation(x: Column, y: Column) -> Column:
    """Like Spark's ``corr``, but return null instead of raising if either column is constant."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(_variance(x) * _variance(y)))


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
