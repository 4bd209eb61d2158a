"""Reports on weather observations and station coverage across the state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.columns import first_true_position
from stormledger.functions.numbers import exact_mean, percent
from stormledger.model.access import Model, open_model
from stormledger.model.dimensions import has_municipality
from stormledger.model.weather import municipality_days
from stormledger.operators.joins import join_dimension
from stormledger.operators.statistics import median, summarize
from stormledger.reports.common import MUNICIPALITY_DAY

# Inclusive upper bounds of all bands but the last: dry, light, moderate and heavy rain, and gusts
# of force 4, 5, 6 and 7 on the Beaufort scale.
BAND_LIMITS = {"rain_mm": (0, 5, 25, 50), "gust_max_ms": (7.9, 10.7, 13.8, 17.1)}


def nearest_station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize nearest-station distances per year and count the municipalities out of range."""
    model = open_model(spark, folder)
    reach_km = model.study.reach_km
    return summarize(
        model.station_links.filter(F.col("rank_no") == 1).select(
            "file_year", "distance_km"
        ),
        ["file_year"],
        municipalities=F.count("*"),
        median_km=median("distance_km"),
        max_km=F.max("distance_km"),
        **{f"beyond_{reach_km:.0f}_km": F.count_if(F.col("distance_km") > reach_km)},
    )


def municipality_daily_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily rainfall per municipality from the nearest in-range station with a value."""
    return get_local_weather(open_model(spark, folder), measured="rain_mm").select(
        "municipality_code",
        "local_date",
        "station_code",
        "rank_no",
        "rain_mm",
        "gust_max_ms",
    )


def station_rain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges with no rain measurement between each station's first and last day."""
    day = F.col("local_date")
    is_missing = F.col("rain_mm").isNull()
    # A station has at most one row per day, so the date range bounds the window partition size.
    station_window = Window.partitionBy("station_code").orderBy(day)
    # Gaps and islands: each measured day starts a group, and the group's other days form a gap.
    days = open_model(spark, folder).daily_weather.withColumns(
        {
            "missing_from": F.when(is_missing, day).otherwise(F.date_add(day, 1)),
            "covers_until": F.coalesce(
                F.date_sub(F.lead(day).over(station_window), 1), day
            ),
            "stretch": F.count("rain_mm").over(station_window),
        }
    )
    first_day = F.min("missing_from")
    last_day = F.max("covers_until")
    missing_days = F.datediff(last_day, first_day).cast("bigint") + 1
    return (
        days.groupBy("station_code", "stretch")
        .agg(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            missing_days.alias("missing_days"),
            (missing_days - F.count_if(is_missing)).alias("days_without_row"),
        )
        .filter(F.col("missing_days") > 0)
        .drop("stretch")
    )


def station_rain_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of reported days with no rain measurement, per station and year."""
    return (
        open_model(spark, folder)
        .daily_weather.groupBy("station_code", F.year("local_date").alias("local_year"))
        .agg(
            F.count("*").alias("station_days"),
            F.count_if(F.col("rain_mm").isNull()).alias("unmeasured_days"),
        )
        .withColumn("unmeasured_pct", percent("unmeasured_days", "station_days"))
    )


def monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate station-day temperature, rain and gusts by month, using complete years only."""
    model = open_model(spark, folder)
    return (
        model.daily_weather.filter(model.study.is_complete_year(F.year("local_date")))
        .groupBy(F.month("local_date").alias("month_no"))
        .agg(
            exact_mean("temp_max_c").alias("mean_temp_max_c"),
            exact_mean("temp_min_c").alias("mean_temp_min_c"),
            exact_mean("rain_mm").alias("mean_rain_mm"),
            exact_mean("gust_max_ms").alias("mean_gust_ms"),
            F.max("gust_max_ms").alias("max_gust_ms"),
            F.count("rain_mm").alias("rain_measured_days"),
            F.count("*").alias("station_days"),
        )
    )


def get_local_weather(model: Model, measured: str | None = None) -> DataFrame:
    """Return the weather for each municipality-day on which an in-range station reported.

    If ``measured`` is given, only reports with a value in that column are considered.
    """
    reach_km = model.study.reach_km
    return municipality_days(*model.links_and_days(), reach_km, measured)


def with_day_weather(
    occurrences: DataFrame, model: Model, measured: str | None
) -> DataFrame:
    """Inner join occurrences to ``get_local_weather`` on municipality and start date."""

    def prepare_join_keys(df: DataFrame) -> DataFrame:
        return df.filter(has_municipality()).withColumn(
            "local_date", F.to_date("started_at")
        )

    return join_dimension(
        prepare_join_keys(occurrences),
        get_local_weather(model, measured),
        MUNICIPALITY_DAY,
        "inner",
        spread_by="occurrence_key",
        probe=prepare_join_keys(model.staged_calls),
    )


def band_no(measure: str) -> Column:
    """Return the band number for daily rainfall or maximum gust, starting at 1 for the mildest."""
    return first_true_position(
        [F.col(measure) <= limit for limit in BAND_LIMITS[measure]]
    )
