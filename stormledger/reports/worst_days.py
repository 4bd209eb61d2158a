"""Reports on the worst outage days, for crew sizing and separating outliers from normal days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.columns import sum_columns
from stormledger.functions.times import duration_min
from stormledger.model.access import Model, open_model
from stormledger.operators.frames import explode_to_rows
from stormledger.operators.sequences import with_preceding_sum
from stormledger.operators.sizing import materialize_unless_scan

_LOG_TOLERANCE = 1e-9


def major_event_days(
    spark: SparkSession, folder: str, *, deviations: float = 2.5
) -> DataFrame:
    """Compute daily lost consumer-hours and flag the major event days of each year.

    Follows the IEEE 1366 "2.5 beta" rule: a day is major if the log of its loss is more than
    ``deviations`` standard deviations above the mean. Interruptions count toward their start date.
    """
    log_loss = F.ln("consumer_hours")
    year_window = Window.partitionBy(F.year("local_date"))
    log_threshold = F.avg(log_loss).over(year_window) + deviations * F.stddev_samp(
        log_loss
    ).over(year_window)
    return (
        _get_interruptions_with_impact(open_model(spark, folder))
        .groupBy(F.to_date("started_at").alias("local_date"))
        .agg(
            F.count("*").alias("interruptions"),
            F.sum(F.col("consumers") * duration_min() / 60).alias("consumer_hours"),
        )
        .withColumns(
            {
                "limit_hours": F.exp(log_threshold),
                "is_major": log_loss - log_threshold > _LOG_TOLERANCE,
            }
        )
    )


def peak_consumers_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outage day's peak number of consumers without power and when it first occurred.

    An interruption is active from its start up to its end, including across midnight. Consumers
    in overlapping interruptions are counted once for each. ``interruptions`` counts those that
    started on the day.
    """
    boundary_events = [
        {"moment": "started_at", "change": "consumers"},
        {"moment": "ended_at", "change": -F.col("consumers")},
    ]
    deltas = materialize_unless_scan(
        explode_to_rows(
            _get_interruptions_with_impact(open_model(spark, folder)),
            [],
            boundary_events,
        )
        .groupBy("moment")
        .agg(
            F.count_if(F.col("change") > 0).alias("interruptions"),
            *sum_columns("change"),
        )
    )
    day = F.to_date("moment")
    midnights = (
        deltas.agg(F.sequence(F.min(day), F.max(day)).alias("days"))
        .select(F.explode("days").alias("day"))
        .select(F.col("day").cast("timestamp_ntz"), F.lit(0), F.lit(0))
    )
    timeline = (
        deltas.union(midnights)
        .groupBy("moment")
        .agg(*sum_columns("interruptions", "change"))
    )
    running_total = F.col("before") + F.col("change")
    return (
        with_preceding_sum(timeline, [], ["moment"], "change", "before")
        .groupBy(day.alias("local_date"))
        .agg(
            *sum_columns("interruptions"),
            F.min_by("moment", F.struct(-running_total, "moment")).alias("peak_at"),
            F.max(running_total).alias("consumers_out"),
        )
        .filter(F.col("consumers_out") > 0)
    )


def _get_interruptions_with_impact(model: Model) -> DataFrame:
    interruptions = model.interruptions("started_at", "ended_at", "consumers")
    return interruptions.filter(
        (F.col("consumers") > 0) & (F.col("ended_at") > F.col("started_at"))
    )
