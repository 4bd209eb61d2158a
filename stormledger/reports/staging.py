"""Reconciliation and data quality reports for the staging loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.columns import alias_columns, all_of, sum_columns
from stormledger.model.access import open_model
from stormledger.operators.frames import union_all, union_tagged
from stormledger.sources import outage_files
from stormledger.sources.deliveries import Deliveries
from stormledger.sources.outage_files import DATASETS, Dataset
from stormledger.warehouse.tables import HOURLY_MEASURES

# Scales measures to integers so that equal means also compare equal as doubles.
_MEASURE_UNITS = 10_000


def reconcile_staged_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Count values populated in the national files and lost on load, per year and staging field.

    Distinguishes fields that are not published, are left empty by the studied utility, or have
    unparseable values. Requires the raw deliveries and scans them once.
    """
    deliveries = Deliveries(spark, folder)
    status = (
        F.when(F.col("national_filled") == 0, "not_published")
        .when(F.col("kept_filled") == 0, "not_kept")
        .when(F.col("lost") > 0, "values_lost")
        .otherwise("ok")
    )
    counts = {
        dataset.name: _count_populated_fields(deliveries, dataset)
        for dataset in DATASETS
    }
    return union_tagged("dataset", counts).withColumn("status", status)


def audit_staged_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, conflicting, missing and all-null hourly readings per station and year.

    ``solar_peak_hour`` is a sanity check on the station's clock: in UTC, solar radiation should
    peak at about 12:00 minus the study's ``utc_offset_hours``.
    """
    station_keys = ["station_code", "file_year"]
    hour = F.substring("hour_utc", 1, 2).cast("int")
    epoch_hour = 24 * F.unix_date("date_utc").cast("bigint") + hour
    mean_radiation = F.try_divide(
        F.sum("radiation").cast("double"), F.sum("radiation_rows")
    )
    peak_sort_key = F.when(
        F.col("radiation").isNotNull(), F.struct(-F.col("radiation"), "hour")
    )
    return (
        open_model(spark, folder)
        .staged_hours.groupBy(
            *station_keys, hour.alias("hour"), epoch_hour.alias("slot")
        )
        .agg(
            F.count("*").alias("hour_rows"),
            (F.min("rain_mm") != F.max("rain_mm")).alias("conflicts"),
            F.count_if(all_of(map(F.isnull, HOURLY_MEASURES))).alias("empty_rows"),
            F.sum(F.col("radiation_kj_m2") * _MEASURE_UNITS).alias("radiation"),
            F.count("radiation_kj_m2").alias("radiation_rows"),
        )
        .groupBy(*station_keys, "hour")
        .agg(
            *sum_columns("hour_rows", "empty_rows"),
            F.count("*").alias("slots"),
            F.count_if("conflicts").alias("conflicting_slots"),
            F.min("slot").alias("first"),
            F.max("slot").alias("last"),
            mean_radiation.alias("radiation"),
        )
        .groupBy(*station_keys)
        .agg(
            *sum_columns("hour_rows"),
            (F.sum("hour_rows") - F.sum("slots")).alias("repeated_rows"),
            *sum_columns("conflicting_slots"),
            (F.max("last") - F.min("first") + 1 - F.sum("slots")).alias("absent_slots"),
            *sum_columns("empty_rows"),
            F.min(peak_sort_key)["hour"].alias("solar_peak_hour"),
        )
    )


def _count_populated_fields(deliveries: Deliveries, dataset: Dataset) -> DataFrame:
    study = deliveries.study
    flagged = union_all(
        outage_files.conform_with_presence_flags(raw, dataset)
        for raw in deliveries.outage_files(dataset)
    ).withColumn(
        "is_kept",
        outage_files.is_study_utility(study) & outage_files.is_in_period(study),
    )

    fields = []
    for name in (column for column in dataset.table.columns if column != "file_year"):
        is_populated = F.col("published")[name]
        counts = {
            "national_filled": F.count_if(is_populated),
            "kept_filled": F.count_if(is_populated & F.col("is_kept")),
            "lost": F.count_if(is_populated & F.col("is_kept") & F.isnull(name)),
        }
        fields.append(F.struct(F.lit(name).alias("field_name"), *alias_columns(counts)))
    by_year = flagged.groupBy("file_year").agg(F.array(*fields).alias("fields"))
    return by_year.select("file_year", F.inline("fields"))
