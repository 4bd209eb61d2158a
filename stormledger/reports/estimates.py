"""Single-pass approximations using mergeable sketches, for when exact reports are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.model.access import open_model
from stormledger.model.facts import OCCURRENCE_KEY_COLUMNS, filter_numbered_calls
from stormledger.operators.frames import explode_to_rows, union_tagged
from stormledger.reports.common import total_min
from stormledger.reports.severity import SEVERITY_PERCENTILES

SERVICE_TIME_PERCENTILES = {"p50_min": 0.5, "p75_min": 0.75, "p90_min": 0.9}


def approx_service_time_percentiles(
    spark: SparkSession, folder: str, *, accuracy: int = 1_000
) -> DataFrame:
    """Estimate call service time percentiles per municipality.

    The relative rank error is ``1 / accuracy``.
    """
    percentiles = F.percentile_approx(
        total_min(), list(SERVICE_TIME_PERCENTILES.values()), accuracy
    )
    estimates = (
        percentiles[i].alias(name) for i, name in enumerate(SERVICE_TIME_PERCENTILES)
    )
    timed_calls = open_model(spark, folder).staged_calls.filter(total_min().isNotNull())
    return timed_calls.groupBy("municipality_code").agg(
        F.count("*").alias("calls"), *estimates
    )


def approx_distinct_occurrences(
    spark: SparkSession, folder: str, *, sketch_bits: int = 13
) -> DataFrame:
    """Estimate the distinct occurrence count from calls, per municipality and statewide.

    A theta sketch retains the ``2 ** sketch_bits`` smallest hashes. It is exact up to that
    cardinality, has about 1% error above it, and is unaffected by row order or duplicates.
    The statewide estimate is computed by merging the per-municipality sketches.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(*OCCURRENCE_KEY_COLUMNS), sketch_bits)
    municipality_sketches = (
        filter_numbered_calls(open_model(spark, folder).staged_calls)
        .groupBy("municipality_code")
        .agg(F.count("*").alias("calls"), sketch.alias("sketch"))
    )
    state_sketch = municipality_sketches.agg(
        F.lit(None).cast("string").alias("municipality_code"),
        F.zeroifnull(F.sum("calls")).alias("calls"),
        F.theta_union_agg("sketch", sketch_bits).alias("sketch"),
    )
    return (
        union_tagged(
            "area_level", {"municipality": municipality_sketches, "state": state_sketch}
        )
        .withColumn("approx_occurrences", F.theta_sketch_estimate("sketch"))
        .drop("sketch")
    )


def approx_severity_thresholds(
    spark: SparkSession, folder: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Return approximate severity class thresholds and the exact event count above each."""
    consumers = F.col("consumers")
    events = open_model(spark, folder).staged_interruptions.filter(consumers > 0)
    quantiles = [percentile / 100 for percentile in SEVERITY_PERCENTILES]
    # Estimates depend on merge order, so collect them once before comparing rows against them.
    estimates = events.agg(F.percentile_approx(consumers, quantiles, accuracy)).first()[
        0
    ]
    thresholds = {
        percentile: F.lit(estimate).cast("double")
        for percentile, estimate in zip(
            SEVERITY_PERCENTILES, estimates or [None] * len(quantiles)
        )
    }
    counts = events.agg(
        F.count("*").alias("all_events"),
        *(
            F.count_if(consumers > value).alias(f"above_{p}")
            for p, value in thresholds.items()
        ),
    )
    rows = [
        {
            "percentile_no": F.lit(percentile),
            "events": "all_events",
            "limit_consumers": threshold,
            "events_above": f"above_{percentile}",
        }
        for percentile, threshold in thresholds.items()
    ]
    return explode_to_rows(counts, [], rows)
